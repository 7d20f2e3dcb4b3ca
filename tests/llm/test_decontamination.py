import random

import numpy as np
import pyarrow as pa
import pytest

from sunledger.llm import queries
from sunledger.llm.decontamination import (
    BenchmarkIndex,
    MatchConfig,
    drop_contaminated,
    find_contamination,
)
from sunledger.llm.simhash import HammingIndex, compute_window_fingerprints
from tests.llm.brute_force import best_window_similarity
from tests.llm.corpora import (
    assert_rows_preserved,
    make_corpus,
    random_text,
    random_words,
)

ITEM = random_text(1, 40)
OTHER_ITEM = random_text(2, 15)
BENCHMARK_ITEMS = [
    (1, ITEM),
    (1, ITEM),
    (None, OTHER_ITEM),
    (3, None),
    (4, ""),
    (5, "two words"),
]
CLEAN_DOCS = [
    (20, None),
    (21, ""),
    (22, "two words"),
    (23, random_text(1, 12)),
    (23, random_text(1, 12)),
    (None, random_text(9, 80)),
]
CONTAMINATED_DOCS = [
    (1, ITEM),
    (2, f"{random_text(3, 50_000)} {ITEM}"),
    (3, "Q: " + ITEM.upper().replace(" ", ",\n")),
    (
        4,
        " ".join(
            [
                *random_words(4, 30),
                *random_words(1, 20),
                "changed",
                *random_words(1, 40)[21:],
                *random_words(5, 30),
            ]
        ),
    ),
    (5, random_text(1, 36)),
    (None, f"{OTHER_ITEM} {ITEM} {ITEM}"),
    (1, ITEM),
]


def make_benchmark(spark, items):
    return make_corpus(spark, items).withColumnRenamed("doc_id", "item_id")


def test_flags_sample_documents_containing_benchmark_items(
    spark, sample_corpus, sample_texts
):
    items = queries.read_table(spark, sample_corpus, "benchmark").collect()
    expected = {
        (doc_id, item.item_id)
        for doc_id, text in sample_texts.items()
        for item in items
        if item.text in text
    }
    rows = queries.benchmark_overlap(spark, sample_corpus).collect()
    assert len(rows) == len(sample_texts) and expected
    assert {
        (row.doc_id, match.item_id) for row in rows for match in row.matches
    } == expected


@pytest.mark.parametrize("shard_bytes", [1024, 1 << 20])
def test_edge_case_rows_with_single_or_multiple_benchmark_shards(spark, shard_bytes):
    config = MatchConfig(shard_bytes=shard_bytes)
    result_df = find_contamination(
        make_corpus(spark, CONTAMINATED_DOCS + CLEAN_DOCS),
        make_benchmark(spark, BENCHMARK_ITEMS),
        config,
    )
    rows = result_df.collect()
    assert len(rows) == len(CONTAMINATED_DOCS + CLEAN_DOCS) and sum(
        row.contaminated for row in rows
    ) == len(CONTAMINATED_DOCS)
    matches = {
        row.doc_id: list(map(tuple, row.matches)) for row in rows if row.contaminated
    }
    assert [matches[doc_id] for doc_id in (1, 2, 3)] == [
        [(1, 0, 1.0)],
        [(1, 50_000, 1.0)],
        [(1, 1, 1.0)],
    ]
    assert matches[None] == [(None, 0, 1.0), (1, 15, 1.0)]
    assert all(0.8 < matches[doc_id][0][2] < 1 for doc_id in (4, 5))


def test_drop_contaminated_preserves_clean_rows(spark):
    assert_rows_preserved(
        drop_contaminated(
            make_corpus(spark, CONTAMINATED_DOCS + CLEAN_DOCS),
            make_benchmark(spark, BENCHMARK_ITEMS),
        ),
        CLEAN_DOCS,
    )


def test_empty_tables(spark):
    assert (
        find_contamination(
            make_corpus(spark, []), make_benchmark(spark, BENCHMARK_ITEMS)
        ).collect()
        == []
    )
    assert_rows_preserved(
        drop_contaminated(make_corpus(spark, CLEAN_DOCS), make_benchmark(spark, [])),
        CLEAN_DOCS,
    )


def make_contaminated_texts(count: int) -> tuple[list[str], list[str]]:
    """Generate benchmark items and, for each, a text containing it with up to five words replaced, inserted or deleted."""
    rng, items, texts = random.Random(0), [], []
    for seed in range(count):
        item = random_words(seed, rng.randint(14, 50))
        items.append(" ".join(item))
        for _ in range(seed % 6):
            position = rng.randrange(len(item))
            item[position : position + rng.randint(0, 1)] = random_words(
                rng.randrange(10**9), rng.randint(0, 1)
            )
        texts.append(
            " ".join(
                [
                    *random_words(1000 + seed, seed % 9),
                    *item,
                    *random_words(2000 + seed, seed % 4),
                ]
            )
        )
    return items, texts


def test_best_windows_recall_against_brute_force():
    items, texts = make_contaminated_texts(240)
    expected = {
        (i, i): best_window_similarity(text, item)
        for i, (text, item) in enumerate(zip(texts, items))
    }
    expected = {
        pair: similarity for pair, similarity in expected.items() if similarity >= 0.6
    }
    table = pa.table({"item_id": range(len(items)), "text": items})

    exhaustive_matches = BenchmarkIndex(MatchConfig(radius=64), table).best_windows(
        pa.array(texts)
    )
    assert {
        pair: similarity for pair, (similarity, _) in exhaustive_matches.items()
    } == expected

    matches = BenchmarkIndex(MatchConfig(), table).best_windows(pa.array(texts))
    assert (
        {pair for pair, similarity in expected.items() if similarity >= 0.8}
        <= set(matches)
        <= set(expected)
    )
    assert len(matches) >= 0.95 * len(expected)


@pytest.mark.parametrize("radius", [0, 5, 17])
def test_hamming_index_returns_exactly_the_fingerprints_within_radius(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(1 << 64, size=300, dtype=np.uint64)
    flip_masks = [
        sum(1 << int(bit) for bit in rng.choice(64, radius + i % 2, replace=False))
        for i in range(300)
    ]
    probes = fingerprints ^ np.array(flip_masks, np.uint64)
    classes = np.arange(300) % 3
    expected = np.nonzero(
        (np.bitwise_count(probes[:, None] ^ fingerprints) <= radius) & (classes == 1)
    )
    assert np.array_equal(
        HammingIndex(fingerprints, classes, radius).search(probes, 1), expected
    )


def test_sliding_window_fingerprints_match_per_window_computation():
    rng = np.random.default_rng(0)
    hashes = rng.integers(1 << 64, size=90, dtype=np.uint64)
    weights = rng.integers(1, 40, 90)
    starts = np.array([0, 1, 5, 40, 80])
    ends = np.array([20, 21, 25, 60, 90])
    expected = [
        compute_window_fingerprints(
            hashes, weights, starts[i : i + 1], ends[i : i + 1]
        )[0]
        for i in range(5)
    ]
    assert (
        compute_window_fingerprints(hashes, weights, starts, ends).tolist() == expected
    )
