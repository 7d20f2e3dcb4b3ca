import pytest

import corpus_pipeline
from sunledger.llm.queries import quality_scores, read_table
from tests.llm.brute_force import near_duplicate_components
from tests.llm.corpora import assert_rows_preserved, bag, make_corpus


def test_pipeline_matches_reference_implementation(
    spark, sample_corpus, sample_texts, library
):
    accepted_ids = sorted(
        row.doc_id
        for row in quality_scores(spark, sample_corpus).where("predicted = 1").collect()
    )
    max_id_by_text = {
        sample_texts[doc_id].encode().lower(): doc_id for doc_id in accepted_ids
    }
    components = near_duplicate_components(
        {doc_id: sample_texts[doc_id] for doc_id in max_id_by_text.values()}, 5
    )
    items = [
        row.text for row in read_table(spark, sample_corpus, "benchmark").collect()
    ]
    clean_ids = [
        doc_id
        for doc_id in set(components.values())
        if not any(item in sample_texts[doc_id] for item in items)
    ]
    assert (
        len(sample_texts)
        > len(accepted_ids)
        > len(components)
        > len(set(components.values()))
        > len(clean_ids)
    )

    expected_tokens = {
        doc_id: library.encode(sample_texts[doc_id]).ids for doc_id in sorted(clean_ids)
    }
    actual = sorted(map(tuple, corpus_pipeline.run(spark, sample_corpus).collect()))
    assert actual == [
        (doc_id, len(ids), ids, True) for doc_id, ids in expected_tokens.items()
    ]


def test_every_stage_handles_edge_case_rows(spark, sample_corpus, sample_texts):
    text = sample_texts[
        quality_scores(spark, sample_corpus)
        .sort("score", ascending=False)
        .first()
        .doc_id
    ]
    rows = [(1, text), (1, text), (None, text), (2, None), (3, "")]
    expected_by_stage = {
        "quality": rows[:3],
        "exact_dedup": rows[::4],
        "near_dedup": [rows[0], *rows[3:]],
        "decontamination": rows,
    }
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert_rows_preserved(
            stage(spark, make_corpus(spark, rows), sample_corpus),
            expected_by_stage[name],
        )
    encoded_df = corpus_pipeline.encode(spark, make_corpus(spark, rows), sample_corpus)
    assert bag(encoded_df, "decodes_to_text") == {(True,): len(rows)}


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_returns_empty_output_for_empty_input(spark, sample_corpus, name):
    assert (
        dict(corpus_pipeline.STAGES)[name](
            spark, make_corpus(spark, []), sample_corpus
        ).collect()
        == []
    )
