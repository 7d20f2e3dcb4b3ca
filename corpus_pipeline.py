"""Corpus preprocessing pipeline: quality filtering, exact and near deduplication, decontamination and tokenization.

Each stage takes a SparkSession, the previous stage's output and the input table directory. All stages except the
last are row filters: they leave every column unchanged and return an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from sunledger.llm import bpe_automaton
from sunledger.llm.corpus import text_or_empty
from sunledger.llm.decontamination import drop_contaminated
from sunledger.llm.exact_dedup import drop_exact_duplicates
from sunledger.llm.near_dedup import drop_near_duplicates
from sunledger.llm.quality import drop_low_quality
from sunledger.llm.queries import TOKENIZER_FILENAME, train_quality_model, read_table
from sunledger.llm.tiles import SimilarityConfig
from sunledger.llm.tokenizer import resolve_tokenizer_path
from sunledger.llm.workspace import Workspace


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with null text or no words, and those rejected by a classifier trained on ``sf_dir``."""
    return drop_low_quality(docs, train_quality_model(spark, sf_dir))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the largest id. Null text is treated as empty."""
    return drop_exact_duplicates(docs, keep="largest", fold_case=True)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (80% five-word shingle similarity) and texts with no words."""
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, threshold=0.8))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark in ``sf_dir``. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``ids`` and a round-trip check per document. Null text is treated as empty."""
    round_trip = bpe_automaton.encode_and_decode(
        spark, resolve_tokenizer_path(TOKENIZER_FILENAME)
    ).alias("both")
    return docs.select("doc_id", "text", round_trip).select(
        "doc_id",
        size("both.ids").cast("long").alias("n_tokens"),
        "both.ids",
        (col("both.decoded") == text_or_empty()).alias("decodes_to_text"),
    )


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", decontaminate),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output in shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    *filters, (_, last_stage) = STAGES
    with Workspace(spark, "corpus-pipeline") as workspace:
        for stage_index, (_, stage) in enumerate(filters):
            previous_docs, docs = docs, workspace.store(stage(spark, docs, sf_dir))
            if stage_index:
                workspace.release(previous_docs)
        return workspace.result(last_stage(spark, docs, sf_dir))
