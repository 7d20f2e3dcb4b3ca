"""A quality classifier trained on trusted documents and unlabelled text, with no negative examples.

The corpus is hash-partitioned into shards of bounded size. Each task estimates its shard's class prior and fits a
model on that shard and the trusted examples, then the models are averaged. Every document contributes to training,
but only a few signals per document are shuffled, and the tasks return only model parameters.
"""

from __future__ import annotations

import math
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from sunledger.llm.arrays import build_list_array
from sunledger.llm.batches import make_arrow_udf, map_groups
from sunledger.llm.corpus import text_or_empty
from sunledger.llm.positive_unlabelled import fit_classifier, sigmoid
from sunledger.llm.quality_signals import compute_text_signals
from sunledger.llm.workspace import Workspace

DEFAULT_THRESHOLD = 0.7
# Minimum number of trusted documents needed for a representative sample of high-quality text.
MIN_TRUSTED_DOCS = 20

# The model is piecewise linear in each signal, with knots at these values.
_KNOTS = np.array([0, 0.05, 0.1, 0.2, 0.4, 0.7], np.float32)


class QualityModel(NamedTuple):
    """A linear quality classifier. Without weights, it accepts any text that contains words.

    ``prior`` is the estimated fraction of high-quality documents.
    """

    weights: tuple[float, ...] = ()
    prior: float = 1.0

    def scores(self, texts: pa.Array) -> pa.Array:
        signals = compute_text_signals(texts)
        scores = (
            sigmoid((_build_hinge_features(signals) * self.weights).sum(axis=1))
            if self.weights
            else 1.0
        )
        return pa.array(np.where(signals[:, 0] > 0, scores, 0.0))


def fit_quality_model(
    documents: DataFrame,
    trusted_ids: DataFrame,
    max_trusted: int = 20_000,
    shard_rows: int = 40_000,
) -> QualityModel:
    """Train a classifier to identify documents similar to those whose ``doc_id`` is in ``trusted_ids``.

    All documents are used as unlabelled examples. The positives are a hash-based sample of at most ``max_trusted``
    trusted documents. Texts without words are excluded, and duplicate rows count once. Null, duplicate and unmatched
    trusted ids have no effect. With fewer than ``MIN_TRUSTED_DOCS`` positives (for example, on empty inputs), the
    model accepts any text that contains words.
    """
    spark = documents.sparkSession
    signals_udf = make_arrow_udf(spark, _compute_signal_lists, "array<float>")
    with Workspace(spark, "quality") as workspace:
        signals_df = workspace.store(
            documents.select(
                "doc_id", signals_udf(text_or_empty()).alias("signals")
            ).distinct()
        )
        examples_df = signals_df.where(col("signals")[0] > 0).withColumn(
            "draw", xxhash64("doc_id", "signals")
        )
        trusted_df = examples_df.join(
            trusted_ids.select("doc_id"), "doc_id", "left_semi"
        )
        positives = trusted_df.orderBy("draw").limit(max_trusted).toArrow()
        if positives.num_rows < MIN_TRUSTED_DOCS:
            return QualityModel()

        shard_col = pmod(
            "draw", lit(math.ceil(examples_df.count() / shard_rows))
        ).alias("shard")
        fit_fn = partial(_fit_shard, _to_signal_matrix(positives))
        params_df = map_groups(
            examples_df.select(shard_col, "draw", "signals"),
            "shard",
            fit_fn,
            "number long, value double",
        )
        *weights, prior = (
            mean
            for _, mean in sorted(params_df.groupBy("number").avg("value").collect())
        )
    return QualityModel(tuple(weights), prior)


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` column with values from 0 to 1, replacing any existing column of that name.

    The score depends only on the document's full text. Text that is null, empty or has no words scores 0. Null ids,
    duplicate rows and other columns pass through, and an empty corpus returns no rows.
    """
    return documents.withColumn(
        "score",
        make_arrow_udf(documents.sparkSession, model.scores, "double")(text_or_empty()),
    )


def drop_low_quality(
    documents: DataFrame, model: QualityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return the rows that score at least ``threshold``, preserving all columns."""
    return documents.where(
        make_arrow_udf(documents.sparkSession, model.scores, "double")(text_or_empty())
        >= threshold
    )


def _compute_signal_lists(texts: pa.Array) -> pa.Array:
    signals = compute_text_signals(texts)
    return build_list_array(
        signals.ravel(), np.arange(len(signals) + 1) * signals.shape[1]
    )


def _to_signal_matrix(examples: pa.Table) -> np.ndarray:
    signals = examples.sort_by("draw")["signals"].combine_chunks()
    return signals.flatten().to_numpy().reshape(examples.num_rows, -1)


def _build_hinge_features(signals: np.ndarray) -> np.ndarray:
    hinges = [np.maximum(signals - knot, 0) for knot in _KNOTS]
    return np.hstack([np.ones((len(signals), 1), np.float32), *hinges])


def _fit_shard(positives: np.ndarray, shard: pa.Table) -> pa.Table:
    """Fit a model on one shard and return its weights followed by its prior, as indexed rows.

    A single-row shard returns no rows because it cannot be split for prior estimation.
    """
    params = []
    if shard.num_rows > 1:
        weights, prior = fit_classifier(
            _build_hinge_features(positives),
            _build_hinge_features(_to_signal_matrix(shard)),
        )
        params = [*weights.tolist(), prior]
    return pa.table(
        {"number": np.arange(len(params)), "value": np.array(params, np.float64)}
    )
