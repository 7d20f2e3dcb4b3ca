import duckdb
import pyarrow as pa
import pytest
from pyspark.sql.functions import substring

from sunledger import SunledgerError
from sunledger.llm import exact_dedup, queries
from sunledger.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.compare import assert_same_rows
from tests.llm.corpora import assert_rows_preserved, bag, make_corpus, random_text

LONG_TEXT = random_text(1, 50_000)
EDGE_CASE_DOCS = [
    *[
        (1, "Same"),
        (2, "sAME"),
        (2, "sAME"),
        (None, "same"),
        (3, "same "),
        (4, "É"),
        (5, "é"),
        (6, None),
        (7, ""),
    ],
    *[
        (None, "alone"),
        (8, LONG_TEXT),
        (9, LONG_TEXT),
        (10, LONG_TEXT + "."),
        (11, "one id"),
        (11, "two texts"),
        (-(1 << 63), "é"),
    ],
]


def run_reference_sql(documents: pa.Table) -> pa.Table:
    with duckdb.connect() as conn:
        return pa.table(
            conn.register("documents", documents).sql(queries.EXACT_DUPLICATES_SQL)
        )


def test_sample_corpus_matches_reference_sql(spark, sample_corpus):
    documents = queries.read_table(spark, sample_corpus, "documents").toArrow()
    assert_same_rows(
        queries.exact_duplicates(spark, sample_corpus), run_reference_sql(documents)
    )


def test_deep_merge_tree_with_many_partitions_matches_reference_sql(
    spark, as_if_huge, monkeypatch
):
    monkeypatch.setattr(exact_dedup, "RUN_ENTRIES", 16)
    rows = [
        *EDGE_CASE_DOCS,
        *((n, "hot" if n % 3 else f"text {n % 40}") for n in range(100, 500)),
    ]
    documents = make_corpus(spark, rows, partitions=21)
    expected = run_reference_sql(documents.select("doc_id", "text").toArrow())
    assert_same_rows(
        find_exact_duplicates(documents, keep="largest", fold_case=True), expected
    )


def test_default_is_case_sensitive_and_keeps_smallest_id(spark):
    result_df = find_exact_duplicates(
        make_corpus(spark, [(3, "a"), (2, "a"), (1, "A")])
    )
    assert bag(result_df, "doc_id", "keep_id") == {(3, 2): 1, (2, 2): 1, (1, 1): 1}


def test_drop_exact_duplicates_preserves_one_row_per_text(spark):
    deduplicated_df = drop_exact_duplicates(
        make_corpus(spark, EDGE_CASE_DOCS), keep="largest", fold_case=True
    )
    assert_rows_preserved(
        deduplicated_df,
        [EDGE_CASE_DOCS[index] for index in (1, 4, 5, 6, 8, 9, 11, 12, 13, 14)],
    )


def test_empty_corpus(spark):
    assert find_exact_duplicates(make_corpus(spark, [])).collect() == []


def test_raises_on_hash_collision(spark, monkeypatch):
    original_fingerprint = exact_dedup.fingerprint
    monkeypatch.setattr(
        exact_dedup,
        "fingerprint",
        lambda text: original_fingerprint(substring(text, 1, 1)),
    )
    with pytest.raises(SunledgerError, match="different texts"):
        find_exact_duplicates(make_corpus(spark, [(1, "apple"), (2, "apricot")]))
