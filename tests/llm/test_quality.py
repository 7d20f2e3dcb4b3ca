import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, crc32, when

from sunledger.llm import queries
from sunledger.llm.positive_unlabelled import fit_classifier
from sunledger.llm.quality import (
    QualityModel,
    drop_low_quality,
    fit_quality_model,
    score_quality,
)
from tests.llm.corpora import assert_rows_preserved, bag, make_corpus, random_text

# Synthetic documents. The low-quality ones are either all uppercase or a single repeated word.
HIGH_QUALITY_DOCS = [(n, random_text(n, 40 + n % 200)) for n in range(900)]
LOW_QUALITY_DOCS = [
    (n, random_text(n, 100).upper() if n % 2 else "buy " * (n % 150 + 30))
    for n in range(1000, 1300)
]


def test_accuracy_on_held_out_labels(spark, sample_corpus, sample_texts):
    scores = {
        row.doc_id: row
        for row in queries.quality_scores(spark, sample_corpus).collect()
    }
    assert scores.keys() == sample_texts.keys()
    for doc_id, row in scores.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
    all_labels = queries.read_table(spark, sample_corpus, "labels").collect()
    held_out_labels = [row for row in all_labels if scores[row.doc_id].held_out]
    for quality, min_recall in ((1, 0.97), (0, 0.75)):
        assert (
            np.mean(
                [
                    scores[row.doc_id].predicted == quality
                    for row in held_out_labels
                    if row.quality == quality
                ]
            )
            >= min_recall
        )


def test_held_out_labels_do_not_leak_into_training(spark, sample_corpus, tmp_path):
    is_held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    flipped_quality = when(is_held_out, 1 - col("quality")).otherwise(col("quality"))
    labels_df = queries.read_table(spark, sample_corpus, "labels")
    labels_df.withColumn("quality", flipped_quality).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{sample_corpus}/documents.parquet")
    assert queries.train_quality_model(
        spark, str(tmp_path)
    ) == queries.train_quality_model(spark, sample_corpus)


def test_sharded_training_detects_low_quality_without_negative_labels(spark):
    trusted_df = make_corpus(
        spark, [*HIGH_QUALITY_DOCS[::2], *HIGH_QUALITY_DOCS[:9], (None, ""), (-5, "")]
    )
    model = fit_quality_model(
        make_corpus(spark, [*HIGH_QUALITY_DOCS, *LOW_QUALITY_DOCS, (0, None)]),
        trusted_df,
        max_trusted=400,
        shard_rows=500,
    )
    assert model.prior == pytest.approx(0.75, abs=0.07)

    accepted = [
        (None, random_text(5000, 90)),
        (1, random_text(5001, 120)),
        (1, random_text(5001, 120)),
    ]
    rejected = [
        (2, random_text(5002, 90).upper()),
        (3, None),
        (4, ""),
        (5, " \n"),
        (6, random_text(1, 100) + " buy" * 100_000),
    ]
    assert_rows_preserved(
        drop_low_quality(make_corpus(spark, accepted + rejected), model), accepted
    )
    assert bag(score_quality(make_corpus(spark, rejected[1:4]), model), "score") == {
        (0.0,): 3
    }


@pytest.mark.parametrize(
    ("rows", "trusted"),
    [
        ([], []),
        (HIGH_QUALITY_DOCS[:50], []),
        (HIGH_QUALITY_DOCS[:50], HIGH_QUALITY_DOCS[:3]),
    ],
)
def test_keeps_all_non_blank_documents_when_trusted_set_is_too_small(
    spark, rows, trusted
):
    model = fit_quality_model(make_corpus(spark, rows), make_corpus(spark, trusted))
    assert model == QualityModel()
    assert_rows_preserved(drop_low_quality(make_corpus(spark, rows), model), rows)


@pytest.mark.parametrize("prior", [0.2, 0.5, 0.9])
def test_recovers_prior_and_labels_of_known_mixture(prior):
    rng = np.random.default_rng(0)

    def sample_features(is_positive: np.ndarray) -> np.ndarray:
        points = rng.normal(4.0 * is_positive, size=(2, len(is_positive)))
        return np.column_stack([np.ones(len(is_positive)), *points])

    true_labels = rng.random(8000) < prior
    unlabelled = sample_features(true_labels)
    weights, estimated_prior = fit_classifier(
        sample_features(np.ones(3000)), unlabelled
    )
    assert estimated_prior == pytest.approx(prior, abs=0.03)
    assert np.mean((unlabelled @ weights > 0) == true_labels) > 0.98
