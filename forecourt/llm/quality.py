"""Document quality scoring with a Bradley-Terry model, thresholded at a corpus quantile.

A text's strength is linear in its features, and text a is preferred to text b with probability
``sigmoid(strength(a) - strength(b))``. The weights minimise the logistic loss on the feature differences of
preference pairs. Pairs only determine the relative order of texts, so the threshold is chosen separately, as a
quantile of the strengths of all documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, exp, expr, floor

from forecourt.llm.batches import (
    lists_to_matrix,
    map_text,
    matrix_to_lists,
    lengths_to_offsets,
    offsets_to_row_indices,
)
from forecourt.llm.characters import (
    CLASS_COUNT,
    LINE_BREAK,
    classify_code_points,
    to_code_points,
)
from forecourt.llm.logistic import fit_logistic
from forecourt.llm.sampling import collect_sample
from forecourt.llm.shingles import build_shingle_sets, hash_words
from forecourt.session import repartition_for_parsing
from forecourt.sources.scratch import materialize

# Score of a document whose strength equals the threshold.
PASS_SCORE = 0.7
FEATURE_COUNT = CLASS_COUNT**2 + 4
# Bin width of the strength histogram. Features are in [0, 1], so the weights bound the number of bins.
_BIN_WIDTH = 2**-10


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return a row of language-independent features in [0, 1] for each full text, all zero for an empty text.

    The features are the square roots of the relative frequencies of each character-class bigram, consecutive
    repeated characters, consecutive repeated words and duplicate word trigrams, plus a length feature.
    """
    num_rows = len(texts)
    code_points, offsets = to_code_points(texts)
    classes = classify_code_points(code_points)
    char_counts = np.maximum(np.diff(offsets), 1)
    prev_classes = np.concatenate([np.uint8([LINE_BREAK]), classes])
    prev_classes[offsets] = LINE_BREAK
    bigrams = offsets_to_row_indices(offsets) * CLASS_COUNT**2 + (
        prev_classes[:-1] * CLASS_COUNT + classes
    )
    bigram_counts = np.bincount(bigrams, minlength=num_rows * CLASS_COUNT**2).reshape(
        num_rows, CLASS_COUNT**2
    )

    word_hashes, word_offsets = hash_words(texts)
    word_counts = np.diff(word_offsets)
    duplicate_trigrams = np.maximum(
        word_counts - 2 - np.diff(build_shingle_sets(word_hashes, word_offsets, 3)[1]),
        0,
    )
    ratios = [
        bigram_counts / char_counts[:, None],
        _count_consecutive_repeats(code_points, offsets) / char_counts,
        _count_consecutive_repeats(word_hashes, word_offsets)
        / np.maximum(word_counts, 1),
        duplicate_trigrams / np.maximum(word_counts, 1),
        word_counts / (word_counts + 50),
    ]
    return np.sqrt(np.column_stack(ratios))


def build_preference_pairs(
    labels: DataFrame, max_per_label: int = 10_000, rivals: int = 4
) -> DataFrame:
    """Build preference pairs (``winner``, ``loser``) from ``doc_id`` and ``quality``, where 1 is preferred to 0.

    Up to ``max_per_label`` ids per label are sampled by hash, and each is paired with at least ``rivals`` ids of
    the other label. Null ids and other labels are ignored. The result is empty unless both labels are present.
    """

    def sample_ids(quality: int) -> np.ndarray:
        ids_df = (
            labels.filter(col("quality") == quality)
            .select(col("doc_id").cast("bigint"))
            .dropna()
        )
        return collect_sample(ids_df, max_per_label, "doc_id")["doc_id"].to_numpy()

    positive_ids = sample_ids(1)
    negative_ids = sample_ids(0)
    size = (
        max(len(positive_ids), len(negative_ids))
        if len(positive_ids) and len(negative_ids)
        else 0
    )
    losers = np.concatenate(
        [np.resize(np.roll(negative_ids, shift), size) for shift in range(rivals)]
    )
    return labels.sparkSession.createDataFrame(
        pa.table(
            {"winner": np.tile(np.resize(positive_ids, size), rivals), "loser": losers}
        )
    )


def fit_weights(
    docs: DataFrame, pairs: DataFrame, max_pairs: int = 40_000, penalty: float = 1e-5
) -> np.ndarray:
    """Fit the feature weights on up to ``max_pairs`` id pairs (``winner``, ``loser``), sampled by hash.

    Pairs with a null id or an id missing from ``docs`` are skipped, and the features of rows with the same id
    are averaged. With no pairs the weights are zero, so all texts tie.
    """
    pairs = pairs.selectExpr("CAST(winner AS bigint)", "CAST(loser AS bigint)").dropna()
    sample = collect_sample(pairs, max_pairs, "winner", "loser")
    ids, indices = np.unique(
        [sample["winner"].to_numpy(), sample["loser"].to_numpy()], return_inverse=True
    )
    sampled_ids_df = broadcast(
        docs.sparkSession.createDataFrame(pa.table({"doc_id": ids}))
    )
    features_df = docs.join(sampled_ids_df, "doc_id", "left_semi").select(
        "doc_id",
        map_text(
            "text",
            lambda texts: matrix_to_lists(extract_text_features(texts)),
            "array<double>",
        ).alias("row"),
    )
    mean_expr = expr(
        f"array({', '.join(f'avg(row[{index}])' for index in range(FEATURE_COUNT))}) AS row"
    )
    mean_features = features_df.groupBy("doc_id").agg(mean_expr).toArrow()

    features = np.full((len(ids), FEATURE_COUNT), np.nan)
    features[np.searchsorted(ids, mean_features["doc_id"].to_numpy())] = (
        lists_to_matrix(mean_features["row"], FEATURE_COUNT)
    )
    indices = indices.reshape(2, len(sample))
    winners, losers = indices[:, ~np.isnan(features[indices, 0]).any(axis=0)]
    return fit_logistic(features[winners] - features[losers], penalty)


@dataclass(frozen=True)
class QualityRanking:
    """Document ``strengths`` under ``weights``, and the threshold ``cut`` that drops ``drop_share`` of the corpus."""

    weights: np.ndarray
    strengths: DataFrame
    drop_share: float
    cut: float

    def scores(self) -> DataFrame:
        """Return ``doc_id``, ``score`` in [0, 1], ``predicted`` (1 if at least :data:`PASS_SCORE`) and ``strength``."""
        score = self._score(col("strength"))
        predicted = (score >= PASS_SCORE).cast("int")
        return self.strengths.select(
            "doc_id", score.alias("score"), predicted.alias("predicted"), "strength"
        )

    def keep(self, docs: DataFrame) -> DataFrame:
        """Filter ``docs`` to the passing rows, unchanged. Scoring is partition-local, so no text is shuffled."""
        return docs.filter(self._score(_compute_strength(self.weights)) >= PASS_SCORE)

    def _score(self, strength: Column) -> Column:
        """Return the probability of being preferred to a reference text slightly below the threshold."""
        return PASS_SCORE / (PASS_SCORE + (1 - PASS_SCORE) * exp(self.cut - strength))


def rank_quality(
    docs: DataFrame,
    weights: np.ndarray,
    drop_share: float | None = None,
    labels: DataFrame | None = None,
) -> QualityRanking:
    """Rank all ``docs`` and set the threshold at the ``drop_share`` quantile of their strengths.

    Pass either ``drop_share``, or ``labels`` (``doc_id``, ``quality``) to pick the fraction that misclassifies
    the fewest labelled rows; if no labels apply, nothing is dropped. Every row is scored on its own text only,
    including duplicates and null ids, and null text is treated as empty. Texts tied at the threshold all pass.
    """
    if (drop_share is None) == (labels is None):
        raise ValueError("give either drop_share or labels")
    strengths = materialize(
        repartition_for_parsing(docs).select(
            "doc_id", _compute_strength(weights).alias("strength")
        )
    )
    binned_df = strengths.select(
        "doc_id", floor(col("strength") / _BIN_WIDTH).alias("bin")
    )
    histogram = binned_df.groupBy("bin").count().toArrow().sort_by("bin")
    bins = histogram["bin"].to_numpy()
    cumulative_counts = lengths_to_offsets(histogram["count"].to_numpy())
    if not len(bins):
        return QualityRanking(weights, strengths, 0.0, 0.0)

    # Threshold i is midway between the non-empty bins i - 1 and i, and is the drop_shares[i] quantile.
    edges = (
        np.concatenate(
            [[bins[0] - 1 / _BIN_WIDTH], bins + 0.5, [bins[-1] + 1 / _BIN_WIDTH]]
        )
        * _BIN_WIDTH
    )
    thresholds = (edges[:-1] + edges[1:]) / 2
    drop_shares = cumulative_counts / cumulative_counts[-1]
    if drop_share is None:
        drop_share = drop_shares[
            _find_best_threshold(
                binned_df.join(labels.select("doc_id", "quality"), "doc_id"),
                bins,
                thresholds,
            )
        ]
    threshold_index = np.searchsorted(drop_shares, drop_share, side="right") - 1
    return QualityRanking(
        weights,
        strengths,
        float(drop_shares[threshold_index]),
        float(thresholds[threshold_index]),
    )


def rank_by_labels(docs: DataFrame, labels: DataFrame) -> QualityRanking:
    """Rank ``docs``, fitting both the weights and the drop fraction on the ``labels`` that match a document."""
    labels = materialize(
        labels.select("doc_id", "quality").join(
            docs.select("doc_id"), "doc_id", "left_semi"
        )
    )
    return rank_quality(
        docs, fit_weights(docs, build_preference_pairs(labels)), labels=labels
    )


def _find_best_threshold(
    labelled_df: DataFrame, bins: np.ndarray, thresholds: np.ndarray
) -> int:
    """Return the index of the threshold with the fewest errors. Ties go to the most central, for the widest margin."""
    count_exprs = expr("count_if(quality = 1) AS good"), expr(
        "count_if(quality = 0) AS bad"
    )
    counts = labelled_df.groupBy("bin").agg(*count_exprs).toArrow()
    bin_indices = np.searchsorted(bins, counts["bin"].to_numpy())
    cum_positives, cum_negatives = (
        lengths_to_offsets(np.bincount(bin_indices, counts[name].to_numpy(), len(bins)))
        for name in ("good", "bad")
    )
    if not cum_positives[-1] or not cum_negatives[-1]:
        return 0
    errors = cum_positives + cum_negatives[-1] - cum_negatives
    best = np.flatnonzero(errors == errors.min())
    return best[
        np.abs(
            thresholds[best] - (thresholds[best[0]] + thresholds[best[-1]]) / 2
        ).argmin()
    ]


def _compute_strength(weights: np.ndarray) -> Column:
    # Use a row sum rather than a matrix product so identical texts get exactly the same strength in any batch.
    return map_text(
        "text",
        lambda texts: pa.array((extract_text_features(texts) * weights).sum(axis=1)),
        "double",
    )


def _count_consecutive_repeats(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the values that equal the previous value in each row of a ragged array."""
    is_repeat = np.zeros(len(values) + 1, bool)
    is_repeat[1:-1] = values[1:] == values[:-1]
    is_repeat[offsets] = False
    return np.diff(np.searchsorted(np.flatnonzero(is_repeat), offsets))
