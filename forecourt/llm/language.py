"""Language identification with bit-sliced Bloom filters over character n-grams.

Each language has a Bloom filter of its n-grams. All filters share the same slots and are interleaved, so each
slot is a bitmask of languages, and ANDing an n-gram's slots gives every language that contains it. A text is assigned
the language with the highest hit rate, after correcting for each filter's false positive rate.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, desc, expr, get, lit

from forecourt.llm.batches import (
    HASH_MULTIPLIER,
    map_text,
    mix_hash64,
    offsets_to_row_indices,
    iter_text_slices,
    sanitize_text,
)
from forecourt.llm.characters import MARK, classify_code_points, to_code_points
from forecourt.session import repartition_for_parsing
from forecourt.sources.scratch import materialize, scratch_scope

UNDETERMINED_LANGUAGE = "und"
# Three probes of at most 21 bits each are derived from one 64-bit hash.
PROBES, MAX_SLOT_BITS = 3, 21
# Caps the model sent to the executors at 128 MB.
MAX_LANGUAGES = 512
# Each task pre-aggregates n-gram counts over this many bytes of text before emitting them to Spark.
_COUNT_BUFFER_BYTES = 4 * 1024 * 1024
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)


@dataclass(frozen=True)
class LanguageFilters:
    """Bloom filters, most training text first. Bit ``i % 8`` of ``masks[i // 8, slot]`` belongs to ``languages[i]``."""

    languages: tuple[str, ...]
    orders: tuple[int, ...]
    masks: np.ndarray
    false_positive_rates: np.ndarray

    def identify(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's predicted language and its n-gram hit rate, corrected for false positives."""
        predictions = np.full(len(texts), UNDETERMINED_LANGUAGE, object)
        scores = np.zeros(len(texts))
        if self.languages:
            has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            fp_rates = self.false_positive_rates
            hit_rates = (
                (self._hit_shares(texts) - fp_rates) / np.maximum(1 - fp_rates, 1e-9)
            )[has_letters]
            predictions[has_letters] = np.array(self.languages, object)[
                hit_rates.argmax(axis=1)
            ]
            scores[has_letters] = hit_rates.max(axis=1).clip(0, 1)
        return pa.StructArray.from_arrays(
            [pa.array(predictions, pa.string()), pa.array(scores)],
            ["lang_pred", "score"],
        )

    def _hit_shares(self, texts: pa.Array) -> np.ndarray:
        """Return, per text and language, the fraction of the text's n-grams that hit the language's filter."""
        num_rows = len(texts)
        num_slots = self.masks.shape[1]
        hits = np.zeros((num_rows, len(self.masks), 8))
        totals = np.zeros(num_rows)
        for row_indices, ngrams in _iter_ngram_hashes(texts, self.orders):
            hashes = mix_hash64(ngrams).view(np.int64)
            probes = [
                (hashes >> (MAX_SLOT_BITS * probe)) & (num_slots - 1)
                for probe in range(PROBES)
            ]
            totals += np.bincount(row_indices, minlength=num_rows)
            for byte_index, masks in enumerate(self.masks):
                hit_masks = np.bitwise_and.reduce(
                    [masks.take(probe) for probe in probes]
                )
                # A histogram of mask values yields the popcounts of eight languages at once.
                hits[:, byte_index] += (
                    np.bincount(
                        row_indices * 256 + hit_masks, minlength=num_rows * 256
                    ).reshape(num_rows, 256)
                    @ _BYTE_TO_BITS
                )
        return (
            hits.reshape(num_rows, 8 * len(self.masks))[:, : len(self.languages)]
            / np.maximum(totals, 1)[:, None]
        )


def fit_language_filters(
    docs: DataFrame,
    orders: Sequence[int] = (2, 3, 5),
    min_rate: float = 2e-6,
    min_relative_rate: float = 0.1,
    slot_bits: int = MAX_SLOT_BITS,
) -> LanguageFilters:
    """Fit Bloom filters of ``2 ** slot_bits`` slots on the ``text`` and ``lang`` columns of ``docs``.

    An n-gram is added to a language's filter if its relative frequency in that language is at least ``min_rate``
    and at least ``min_relative_rate`` times its highest frequency in any language. This excludes quotations and
    mislabelled text, and limits each filter to ``1 / min_rate`` n-grams regardless of corpus size.
    Rows with a null language or no letters are ignored. Duplicate rows are counted each time they occur.
    """
    if not 6 <= slot_bits <= MAX_SLOT_BITS:
        raise ValueError(f"slot_bits must lie between 6 and {MAX_SLOT_BITS}")
    with scratch_scope(docs.sparkSession):
        counts = materialize(_count_ngrams(docs, orders))
        totals = (
            counts.groupBy("lang")
            .agg(F.sum("count").alias("total"))
            .orderBy(desc("total"), "lang")
        )
        totals = dict(totals.limit(MAX_LANGUAGES + 1).collect())
        if len(totals) > MAX_LANGUAGES:
            raise ValueError(f"lang has over {MAX_LANGUAGES} distinct values")
        filters = np.zeros((len(totals), 2**slot_bits // 64), "<i8")
        if totals:
            words = _build_filter_words(
                _select_filter_ngrams(counts, totals, min_rate, min_relative_rate),
                slot_bits,
            ).toArrow()
            filters[words["language"].to_numpy(), words["word"].to_numpy()] = words[
                "bits"
            ].to_numpy()

    masks = np.zeros(((len(totals) + 7) // 8, 2**slot_bits), np.uint8)
    fill_ratios = np.zeros(len(totals))
    for language_index, packed in enumerate(filters):
        bits = np.unpackbits(packed.view(np.uint8), bitorder="little")
        masks[language_index // 8] |= bits << (language_index % 8)
        fill_ratios[language_index] = bits.mean()
    return LanguageFilters(tuple(totals), tuple(orders), masks, fill_ratios**PROBES)


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and a ``score`` from 0 to 1 for every row, including duplicates and null ids.

    The prediction is ``und`` with score 0 if the text is null or has no letters, or if ``filters`` has no languages.
    Ties are broken in favour of the language with the most training text.
    """
    predictions = repartition_for_parsing(docs).select(
        "doc_id", _predict_language(filters).alias("found")
    )
    return predictions.select("doc_id", "found.*")


def filter_by_language(
    docs: DataFrame,
    filters: LanguageFilters,
    min_score: float = 0.3,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Keep rows predicted as one of ``languages`` (default: any fitted language) with at least ``min_score``.

    If ``filters`` has no languages and ``languages`` is not given, only texts without letters are dropped.
    """
    if languages is None and not filters.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    prediction = _predict_language(filters)
    allowed_languages = filters.languages if languages is None else languages
    return docs.filter(
        prediction["lang_pred"].isin(*allowed_languages)
        & (prediction["score"] >= min_score)
    )


def _predict_language(filters: LanguageFilters) -> Column:
    return map_text("text", filters.identify, "struct<lang_pred:string,score:double>")


def _iter_ngram_hashes(
    texts: pa.Array, orders: Sequence[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each n-gram's row index and 64-bit hash, per order. Words are lowercased and delimited by single spaces."""
    code_points, offsets = to_code_points(
        pc.binary_join_element_wise(
            " ", pc.utf8_lower(texts.cast(pa.string())), " ", ""
        )
    )
    in_word = classify_code_points(code_points) <= MARK
    keep_mask = in_word | np.roll(in_word, 1)
    keep_mask[offsets[:-1]] = True
    row_indices = offsets_to_row_indices(offsets)[keep_mask]
    chars = np.where(in_word, code_points, ord(" "))[keep_mask].astype(np.uint64)
    hashes = np.zeros(len(chars) + 1, np.uint64)
    for order in range(1, max(orders) + 1):
        hashes = hashes[:-1] * HASH_MULTIPLIER + chars[order - 1 :]
        if order in orders:
            same_row = row_indices[: len(hashes)] == row_indices[order - 1 :]
            yield row_indices[: len(hashes)][same_row], hashes[same_row]


def _count_ngrams(docs: DataFrame, orders: Sequence[int]) -> DataFrame:
    """Count each ``gram`` per ``lang``. Tasks pre-aggregate their counts so frequent n-grams do not become hot keys."""

    def count_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        chunks = (
            ngrams
            for rows in iter_text_slices(texts)
            for _, ngrams in _iter_ngram_hashes(texts[rows], orders)
        )
        ngrams, counts = map(
            np.concatenate,
            zip(*(np.unique(chunk, return_counts=True) for chunk in chunks)),
        )
        ngrams, inverse = np.unique(ngrams, return_inverse=True)
        return mix_hash64(ngrams).view(np.int64), np.bincount(inverse, counts).astype(
            np.int64
        )

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                for rows in iter_text_slices(texts, _COUNT_BUFFER_BYTES):
                    ngrams, counts = count_texts(texts[rows])
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(lang, len(ngrams)),
                            "gram": ngrams,
                            "count": counts,
                        }
                    )

    labelled = repartition_for_parsing(docs).filter("lang IS NOT NULL")
    labelled = labelled.select(
        col("lang").cast("string"), sanitize_text("text").alias("text")
    )
    partial_counts = labelled.mapInArrow(
        count_batches, "lang string, gram bigint, count bigint"
    )
    return partial_counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))


def _select_filter_ngrams(
    counts: DataFrame, totals: dict[str, int], min_rate: float, min_relative_rate: float
) -> DataFrame:
    """Select the ``gram`` values to insert into each language's filter. ``language`` is an index into ``totals``."""
    language_index = (array_position(lit(list(totals)), col("lang")) - 1).cast("int")
    rate = col("count") / get(
        lit([float(total) for total in totals.values()]), language_index
    )
    frequent_ngrams = counts.select(
        "gram", language_index.alias("language"), rate.alias("rate")
    ).filter(col("rate") >= min_rate)
    with_max_rate = frequent_ngrams.withColumn(
        "highest", F.max("rate").over(Window.partitionBy("gram"))
    )
    return with_max_rate.filter(col("rate") >= min_relative_rate * col("highest"))


def _build_filter_words(ngrams: DataFrame, slot_bits: int) -> DataFrame:
    """Return the non-zero 64-bit words of each language's Bloom filter."""
    probes = (
        f"shiftright(gram, {MAX_SLOT_BITS * probe}) & {2**slot_bits - 1}"
        for probe in range(PROBES)
    )
    slots = ngrams.selectExpr(
        "language", f"explode(array({', '.join(probes)})) AS slot"
    )
    bits = expr("bit_or(shiftleft(1L, CAST(slot % 64 AS int))) AS bits")
    return slots.groupBy("language", expr("slot DIV 64 AS word")).agg(bits)
