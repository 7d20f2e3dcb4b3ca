import random
from collections import Counter

import numpy as np
import pytest

from sunledger.llm import queries
from sunledger.llm.difference_cover import flag_repeated_prefixes
from sunledger.llm.sample_sort import (
    BlockItems,
    SampleSorter,
    count_smaller_tuples,
    pack,
    unpack,
)
from sunledger.llm.substring_dedup import remove_repeated_passages
from sunledger.llm.workspace import Workspace
from tests.llm.brute_force import remove_repeated_substrings
from tests.llm.corpora import make_corpus, random_text, sha256


def collect_dedup_results(documents, **options) -> list[tuple]:
    rows = remove_repeated_passages(documents, **options).collect()
    return [
        (row.doc_id, (list(map(tuple, row.removed)), bytes(row.kept))) for row in rows
    ]


def test_sample_corpus_matches_brute_force(spark, sample_corpus, sample_texts):
    expected = {
        (
            doc_id,
            len(sample_texts[doc_id].encode()),
            sum(end - start for start, end in spans),
            len(spans),
            sha256(remaining),
        )
        for doc_id, (spans, remaining) in remove_repeated_substrings(
            sample_texts, 100
        ).items()
    }
    assert (
        set(map(tuple, queries.repeated_passages(spark, sample_corpus).collect()))
        == expected
    )


def test_edge_cases_match_brute_force_with_small_blocks(spark):
    passage = random_text(1, 60)
    long_text = random_text(2, 20_000)
    window_sized_text = "".join(random.Random(3).choices("0123456789", k=100))
    texts = [
        None,
        "",
        "x" * 100,
        "y" * 101,
        "ab" * 400,
        "\0" * 150,
        passage,
        f"{random_text(4, 9)} {passage} {random_text(5, 30)} {passage[:200]}",
        f"<{window_sized_text}>",
        f"[{window_sized_text}]",
        f"({window_sized_text[:99]})",
        window_sized_text[:50],
        window_sized_text[50:],
        "é" + "€" * 7 + passage[:90] + "é",
        "©" + "€" * 7 + passage[:90] + "è",
        long_text,
        long_text[:70_000] + "!" + long_text[70_000:],
        *[passage] * 20,
    ]
    texts_by_id = dict(enumerate(texts, -4))
    assert dict(
        collect_dedup_results(make_corpus(spark, texts_by_id.items()), block_bytes=8192)
    ) == remove_repeated_substrings(texts_by_id, 100)


@pytest.mark.parametrize("window", [1, 4, 6, 17])
def test_random_binary_alphabet_texts_match_brute_force(spark, window):
    rng = random.Random(window)
    texts = {
        doc_id: "".join(rng.choices("ab", k=rng.randrange(300))) for doc_id in range(30)
    }
    actual = collect_dedup_results(
        make_corpus(spark, texts.items()), window=window, block_bytes=600
    )
    assert dict(actual) == remove_repeated_substrings(texts, window)


def test_null_ids_sort_last_and_duplicate_rows_count_as_one_document(spark):
    rows = collect_dedup_results(
        make_corpus(
            spark, [(None, "abcd"), (7, "abcd"), (7, "abcd"), (8, "uvwx"), (8, "uvwy")]
        ),
        window=3,
    )
    assert [remaining for doc_id, (_, remaining) in rows if doc_id == 7] == [
        b"abcd",
        b"abcd",
    ]
    assert [remaining for doc_id, (_, remaining) in rows if doc_id is None] == [b""]
    assert sorted(len(remaining) for doc_id, (_, remaining) in rows if doc_id == 8) == [
        1,
        4,
    ]


@pytest.mark.parametrize("rows", [[], [(1, "no repeats here")]])
def test_corpus_without_repeats_is_unchanged(spark, rows):
    assert collect_dedup_results(make_corpus(spark, rows), window=5) == [
        (doc_id, ([], text.encode())) for doc_id, text in rows
    ]


@pytest.mark.parametrize("fan_out", [6, 4096])
def test_suffix_sort_finds_all_repeats_without_candidate_filter(spark, fan_out):
    strings = np.random.default_rng(0).choice(3, (6, 500), p=[0.01, 0.9, 0.09])
    blocks_df = spark.createDataFrame(
        list(enumerate(map(pack, strings))), "block long, values binary"
    )
    with Workspace(spark, "test") as workspace:
        flags = dict(
            flag_repeated_prefixes(
                SampleSorter(workspace, 200, fan_out), blocks_df, alphabet=3, depth=20
            ).collect()
        )
    seen = set()
    for block, symbols in enumerate(strings.tolist()):
        for start, flag in enumerate(unpack(flags[block])[0]):
            prefix = tuple(symbols[start : start + 20])
            assert flag == (prefix in seen and len(prefix) == 20 and 0 not in prefix)
            seen.add(prefix)


@pytest.mark.parametrize(
    ("question", "fan_out"), [("name", 5), ("earlier", 5), ("elsewhere", 12)]
)
def test_multi_level_sort_is_exact_and_bounds_range_sizes(
    spark, monkeypatch, question, fan_out
):
    range_sizes = Counter()
    original_settle = SampleSorter._settle

    def spy_settle(sorter, question, count_smaller, messages_df):
        for message in messages_df.where("range >= 0").collect():
            range_sizes[message.range] += unpack(message.payload).shape[1]
        return original_settle(sorter, question, count_smaller, messages_df)

    def to_block_items(numbers):
        return BlockItems(
            len(numbers),
            np.arange(len(numbers)),
            lambda positions: numbers[None, positions],
        )

    monkeypatch.setattr(SampleSorter, "_settle", spy_settle)
    numbers = np.random.default_rng(0).integers(30_000, size=(40, 300))
    numbers[:, ::3] = 15_000
    blocks_df = spark.createDataFrame(
        list(enumerate(map(pack, numbers))), "block long, values binary"
    )
    with Workspace(spark, "test") as workspace:
        result_df = SampleSorter(workspace, 200, fan_out).ask(
            question, blocks_df, to_block_items, count_smaller_tuples
        )
        results = np.concatenate(
            [unpack(values)[0] for _, values in sorted(result_df.collect())]
        )

    _, first_indices, ranks, counts = np.unique_all(numbers.ravel())
    expected = {
        "name": ranks,
        "earlier": first_indices[ranks] < np.arange(numbers.size),
        "elsewhere": counts[ranks] > 1,
    }
    actual = (
        np.unique_inverse(results).inverse_indices if question == "name" else results
    )
    assert (actual == expected[question]).all()
    assert max(range_sizes.values()) < 2 * 200


@pytest.mark.parametrize("count", [0, 1, 500])
def test_packs_and_ranks_wide_tuples(count):
    tuples = np.random.default_rng(count).choice(
        [0, 1, 1 << 33, (1 << 62) + 5], (4, count)
    )
    assert (unpack(pack(tuples)) == tuples).all()
    rows = tuples.T.tolist()
    assert count_smaller_tuples(tuples).tolist() == [
        sum(other < row for other in rows) for row in rows
    ]
