"""Tests for Bradley-Terry quality ranking. The low-quality texts are synthetic."""

from random import Random
from statistics import fmean
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from forecourt.llm.logistic import fit_logistic
from forecourt.llm.quality import (
    fit_weights,
    build_preference_pairs,
    rank_by_labels,
    rank_quality,
    extract_text_features,
)
from forecourt.llm.queries import quality_scores
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, to_records, values


def generate_text_with_uppercase(seed, num_uppercase):
    """Generate a 100-word text whose first ``num_uppercase`` words are uppercased and suffixed with "!!"."""
    words = generate_text(seed, 100).split()
    return " ".join(
        [f"{word.upper()}!!" for word in words[:num_uppercase]] + words[num_uppercase:]
    )


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, quality int").coalesce(1)


def test_logistic_fit_recovers_weights_from_noisy_preferences():
    rng = np.random.default_rng(1)
    true_weights = np.array([2.0, -1.0, 0.0])
    differences = rng.standard_normal((20_000, 3))
    first_wins = rng.random(20_000) < 1 / (1 + np.exp(-differences @ true_weights))
    assert fit_logistic(
        differences * np.where(first_wins, 1, -1)[:, None], 1e-6
    ) == pytest.approx(true_weights, abs=0.07)


def test_features_are_bounded_and_independent_of_batching():
    texts = [text or "" for text in EDGE_CASE_TEXTS] + ["x x", "x", ""]
    batch_features = extract_text_features(pa.array(texts))
    assert (
        batch_features
        == np.vstack([extract_text_features(pa.array([text])) for text in texts])
    ).all()
    assert (
        batch_features.min() == 0
        and batch_features.max() <= 1
        and not batch_features[0].any()
    )


def test_pairwise_model_ranks_unseen_texts_and_applies_quantile_threshold(spark):
    docs_df = create_documents_df(
        spark,
        [
            generate_text_with_uppercase(doc_id, 10 * (doc_id % 10))
            for doc_id in range(200)
        ],
    )
    rng = Random(2)
    pairs = [
        sorted(rng.sample(range(100), 2), key=lambda doc_id: doc_id % 10)
        for _ in range(600)
    ]
    weights = fit_weights(
        docs_df,
        spark.createDataFrame([*pairs, (None, 1), (1, 999)], "winner int, loser int"),
    )
    ranking = rank_quality(docs_df.filter("doc_id >= 100"), weights, drop_share=0.7)
    assert ranking.drop_share == 0.7
    assert values(ranking.scores(), "doc_id", "predicted") == [
        (doc_id, doc_id % 10 < 3) for doc_id in range(100, 200)
    ]


def test_preference_pairs_are_capped_and_rank_positive_over_negative(spark):
    labels_df = create_labels_df(
        spark,
        [(doc_id, int(doc_id >= 10)) for doc_id in range(500)]
        + [(None, 1), (600, None), (601, 7)],
    )
    pairs = values(
        build_preference_pairs(labels_df, max_per_label=50, rivals=3), "winner", "loser"
    )
    assert len(set(pairs)) == 150 and all(
        loser < 10 <= winner < 500 for winner, loser in pairs
    )


def test_handles_edge_case_rows(spark):
    texts = [
        generate_text_with_uppercase(doc_id, 100 * (doc_id % 2)) for doc_id in range(20)
    ] + EDGE_CASE_TEXTS
    docs_df = with_conflicting_columns(
        create_documents_df(
            spark, [*texts, texts[0], texts[1]], [*range(len(texts)), 0, None]
        )
    )
    ranking = rank_by_labels(
        docs_df,
        create_labels_df(
            spark, [(doc_id, 1 - doc_id % 2) for doc_id in (*range(10), 0, 999)]
        ),
    )
    scores = values(ranking.scores(), "doc_id", "score", "predicted")

    assert (
        len(scores) == len(texts) + 2
        and scores[1] == scores[2]
        and scores[0][1:] == scores[3][1:]
    )
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.7)
        for _, score, predicted in scores
    )
    assert [predicted for _, _, predicted in scores[2:22]] == [1, 0] * 10
    filtered_df = ranking.keep(docs_df)
    assert filtered_df.columns == docs_df.columns and values(filtered_df, "doc_id") == [
        (doc_id,) for doc_id, _, predicted in scores if predicted
    ]


@pytest.mark.parametrize(
    "texts, labels", [([], []), (["a", None], []), (["a", "B!!"], [(0, 1), (1, 1)])]
)
def test_keeps_all_rows_when_a_label_class_is_missing(spark, texts, labels):
    docs_df = create_documents_df(spark, texts)
    assert rank_by_labels(docs_df, create_labels_df(spark, labels)).keep(
        docs_df
    ).count() == len(texts)


def test_predicts_held_out_sample_labels_without_leakage(spark, sample, tmp_path):
    def is_held_out(row):
        return crc32(str(row["doc_id"]).encode()) % 4 == 2

    scored_rows = to_records(quality_scores(spark, sample))
    labels = read_table_rows(sample, "labels")
    predictions = {row["doc_id"]: row["predicted"] for row in scored_rows}
    assert all(row["held_out"] == is_held_out(row) for row in scored_rows)
    assert (
        fmean(
            predictions[label["doc_id"]] == label["quality"]
            for label in labels
            if is_held_out(label)
        )
        > 0.97
    )

    flipped_labels = [
        label | {"quality": 1 - label["quality"]} if is_held_out(label) else label
        for label in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    pq.write_table(
        pq.read_table(f"{sample}/documents.parquet"), tmp_path / "documents.parquet"
    )
    assert_same_rows(quality_scores(spark, str(tmp_path)), scored_rows)
