import random

import numpy as np
import pytest

from sunledger.llm import near_dedup, queries
from sunledger.llm.arrays import mix64, lengths_to_offsets
from sunledger.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from sunledger.llm.setsketch import JointLikelihood, merge_sketches, compute_sketches
from sunledger.llm.tiles import SimilarityConfig
from sunledger.llm.words import RaggedArray
from tests.llm.brute_force import near_duplicate_components, shingle_set
from tests.llm.corpora import (
    assert_rows_preserved,
    bag,
    make_corpus,
    random_text,
    random_words,
)


def assert_matches_brute_force(result_df, texts, shingle_size):
    components = near_duplicate_components(texts, shingle_size)
    expected = [
        (
            doc_id,
            len(shingle_set(texts[doc_id], shingle_size)),
            components[doc_id],
            components[doc_id] == doc_id,
        )
        for doc_id in sorted(texts)
    ]
    assert sorted(map(tuple, result_df.collect())) == expected


def apply_random_edits(seed: int, original: list[str], num_edits: int) -> str:
    edited = list(original)
    for position, word in zip(
        random.Random(seed).sample(range(len(edited)), num_edits),
        random_words(seed, num_edits),
    ):
        edited[position] = word
    return " ".join(edited)


def sketches(*sets: range) -> np.ndarray:
    elements = mix64(
        np.array([element for members in sets for element in members], np.uint64)
    )
    return compute_sketches(
        RaggedArray(elements, lengths_to_offsets([len(members) for members in sets])),
        128,
    )


def test_sample_corpus_components_match_brute_force(spark, sample_corpus, sample_texts):
    assert_matches_brute_force(
        queries.near_duplicates(spark, sample_corpus), sample_texts, 4
    )


def test_near_threshold_groups_match_brute_force_with_small_tiles(spark, as_if_huge):
    original = random_words(1, 120)
    chain = random_words(2, 400)
    long_words = random_words(3, 30_000)
    boilerplate = random_text(4, 90)
    texts = [
        *(
            apply_random_edits(100 + seed, original, 2 + seed % 3)
            for seed in range(150)
        ),
        " ".join(original),
        *(" ".join(chain[start : start + 100]) for start in range(0, 300, 10)),
        *(f"{boilerplate} {random_text(300 + count, count)}" for count in range(8, 60)),
        *(
            random_text(5, count) for count in (84, 104)
        ),  # Exactly at the threshold: 80 of 100 shingles shared
        *(random_text(6, count) for count in (83, 104)),
        " ".join(long_words),
        apply_random_edits(7, long_words, 300),
        " ".join(long_words[:20_000] + random_words(8, 10_000)),
        *[
            None,
            "",
            " \t\n",
            "Two Words",
            "two\x0b\x0cwords ",
            "two\xa0words",
            "É",
            "é",
            "a a a a a a",
            "a a a a a",
        ],
    ]
    texts_by_id = dict(enumerate(texts, -3))
    result_df = find_near_duplicates(
        make_corpus(spark, texts_by_id.items()), SimilarityConfig(block_bytes=40_000)
    )
    assert_matches_brute_force(result_df, texts_by_id, 5)


def test_shared_boilerplate_avoids_all_pairs_comparison(spark, monkeypatch):
    max_group_sizes = []
    original_verified_links = near_dedup.verified_links

    def spy_verified_links(workspace, members, *args):
        max_group_sizes.append(
            members.groupBy("group").count().agg({"count": "max"}).first()[0] or 0
        )
        return original_verified_links(workspace, members, *args)

    monkeypatch.setattr(near_dedup, "verified_links", spy_verified_links)
    texts = [
        f"{random_text(0, 150)} {random_text(seed, 25)}" for seed in range(1, 1001)
    ]
    documents = make_corpus(spark, enumerate([*texts, f"{texts[500]} more"]))
    result_df = find_near_duplicates(documents, SimilarityConfig(block_bytes=80_000))
    assert bag(result_df.where("NOT kept"), "doc_id", "component_id") == {
        (1000, 500): 1
    }
    assert max_group_sizes[0] > 500 and max_group_sizes[1] <= 20


def test_null_ids_and_duplicate_rows(spark):
    text = random_text(1, 100)
    other_text = random_text(2, 50)
    rows = [
        (None, text),
        (5, f"{text} more"),
        (5, f"{text} more"),
        (6, text),
        (None, other_text),
        (8, None),
        (9, None),
    ]
    actual = bag(
        find_near_duplicates(make_corpus(spark, rows)), "doc_id", "component_id", "kept"
    )
    assert actual == {(5, 5, True): 2} | dict.fromkeys(
        [
            (None, 5, False),
            (6, 5, False),
            (None, None, True),
            (8, 8, True),
            (9, 9, True),
        ],
        1,
    )
    assert_rows_preserved(
        drop_near_duplicates(make_corpus(spark, rows)), [rows[1], *rows[4:]]
    )


def test_empty_corpus(spark):
    assert find_near_duplicates(make_corpus(spark, [])).collect() == []


def test_merged_sketches_equal_sketch_of_union():
    left, right, union, empty = sketches(
        range(700), range(500, 2000), range(2000), range(0)
    )
    assert (merge_sketches(left, right) == union).all()
    assert (merge_sketches(left, empty) == left).all()


@pytest.mark.parametrize("shift", [0, 50, 300, 900])
def test_likelihood_estimate_approximates_jaccard_similarity(shift):
    starts = range(0, 400_000, 2000)
    left, right = (
        sketches(*(range(start + offset, start + offset + 900) for start in starts))
        for offset in (0, shift)
    )
    sizes = np.full(len(starts), 900)
    errors = JointLikelihood(left, right, sizes, sizes).estimate() - (900 - shift) / (
        900 + shift
    )
    assert abs(errors.mean()) < 0.01 and errors.std() < 0.05
