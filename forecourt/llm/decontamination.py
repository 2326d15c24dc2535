"""Detect benchmark questions in documents, even with different numbers, names and units. Uses only Spark SQL.

Texts are normalised to templates in which those values become typed slots: "Tom ran 5 km" and "Ana Lee ran twelve
miles" both become ``<name> ran <number> <unit>``. Sliding windows over the document and question templates are joined
on their hash. Windows that align a question at the same document offset must then fill its slots consistently: equal
values in the question must be equal in the document, and distinct names must stay distinct.

A dense window, made up almost entirely of slots, would match any list of numbers or names, so it is compared only
where an anchor, a window with enough plain words, has already aligned its question. Questions with dense windows, and
very short questions, are also searched in two stricter views: ``named``, which treats names as plain words, and
``literal``, which matches verbatim. In the literal view, every window is an anchor.

A document's excerpt is the set of windows it shares with the benchmark. Documents are deduplicated by excerpt before
alignment, so a passage common to many documents and many questions does not cause a many-to-many join explosion.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    broadcast,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    regexp_extract_all,
    when,
    xxhash64,
)

from forecourt.operators.joins import broadcast_if_small, lookup_join
from forecourt.session import repartition_for_parsing
from forecourt.sources.scratch import materialize, materialize_result

# Spelled-out English numbers.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()
# Units of length, mass, volume, time, currency and so on. They are treated as units only next to a number.
UNIT_NAMES = """
    millimeter millimetre centimeter centimetre meter metre kilometer kilometre yard mile acre hectare
    milligram gram kilogram kilo ton tonne ounce pound milliliter millilitre liter litre cup pint quart gallon
    second minute hour day week month year cent dollar euro peso rupee degree watt volt joule calorie
""".split()
UNIT_FORMS = """
    mm cm m km inch inches foot feet ft yd mi mg g kg oz lb lbs ml l gal ms s sec min h hr hrs mph kph
    usd eur gbp yen yuan percent kb mb gb tb kw kwh
""".split()
UNIT_SYMBOLS = "$€£¥₹%°"
# Pronouns change along with names, so they are all normalised to the same template token.
PRONOUNS = ("he", "she", "him", "her", "his", "hers", "himself", "herself")

# Bloom filter size in 64-bit words. With ten million windows, the false positive rate is below 1%.
_BLOOM_FILTER_WORDS = 2**21
_TEMPLATE_VIEWS = ["slotted", "named", "literal"]
_CAPITALISED_WORD_PATTERN = r"\p{Lu}\p{Ll}[\p{L}\p{M}]*+"
_TOKEN_PATTERN = "|".join(
    [
        r"[\x{3040}-\x{30FF}\x{4E00}-\x{9FFF}]",
        rf"{_CAPITALISED_WORD_PATTERN}(?: {_CAPITALISED_WORD_PATTERN}){{0,3}}",
        r"[\p{L}\p{M}]++",
        r"[0-9](?:[0-9.,/:]*[0-9])?",
        rf"[{UNIT_SYMBOLS}](?:(?=[0-9])|(?<=[0-9].))",
    ]
)


@dataclass(frozen=True)
class TemplateMatchConfig:
    """Thresholds for deciding whether a document contains a question.

    Windows are ``window`` tokens long; a shorter question is a single window. To match on its own with different slot
    values, a window needs ``min_words`` plain words and a question of at least ``min_question`` tokens. Other windows
    match only verbatim or when aligned with such an anchor. Consistent windows must cover ``min_tokens`` tokens of the
    question, or a ``min_share`` fraction of it. An alignment is consistent if at least a ``min_consistency`` fraction
    of its repeated slot values agree, or if that fraction of its slots is unchanged.
    """

    window: int = 8
    min_words: int = 3
    min_question: int = 5
    min_tokens: int = 13
    min_share: float = 0.8
    min_consistency: float = 0.85


def with_template(df: DataFrame) -> DataFrame:
    """Replace ``text`` with two parallel arrays: its lowercased ``tokens`` and its ``template``.

    Punctuation is dropped. Consecutive capitalised words are treated as one name, even at the start of a sentence,
    where names are indistinguishable from other words. Each Chinese or Japanese character is a token.
    """

    def is_number_sql(token_sql: str) -> str:
        return f"({token_sql} < ':' AND {token_sql} >= '0' OR {token_sql} IN {tuple(NUMBER_WORDS)})"

    units = (
        *UNIT_NAMES,
        *(f"{name}s" for name in UNIT_NAMES),
        *UNIT_FORMS,
        *UNIT_SYMBOLS,
    )
    placeholder_sql = rf"""CASE
        WHEN {is_number_sql("token")} THEN '<number>'
        WHEN token IN {units} AND (token IN {tuple(UNIT_SYMBOLS)} OR {is_number_sql("get(tokens, i - 1)")}) THEN '<unit>'
        WHEN token != written[i] AND written[i] RLIKE r'^\p{{Lu}}\p{{Ll}}' THEN '<name>'
        WHEN token IN {PRONOUNS} THEN 'they'
        ELSE token END"""
    return (
        df.withColumn(
            "written",
            regexp_extract_all(
                expr("coalesce(string(text), '')"), lit(_TOKEN_PATTERN), 0
            ),
        )
        .withColumn("tokens", expr("transform(written, token -> lower(token))"))
        .withColumn(
            "template", expr(f"transform(tokens, (token, i) -> {placeholder_sql})")
        )
        .drop("text", "written")
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: TemplateMatchConfig = TemplateMatchConfig(),
) -> DataFrame:
    """Return one row per ``doc_id`` and benchmark ``item_id`` whose ``text`` the document contains.

    ``matched_tokens`` and ``coverage`` measure how much of the question matched, and ``reparameterised`` is true if
    any slot has a different value. Among questions that differ only in slot values, the lowest id is reported; a short
    or slot-heavy question is also reported where its own wording appears. There is no minimum question length.
    Null texts and texts without words or numbers never match. Rows with the same id, even null, form one document.
    """

    def find_matches() -> DataFrame:
        doc_excerpts, matches = _match_excerpts(docs, benchmark, config)
        return lookup_join(
            doc_excerpts, materialize(matches), ["excerpt"], "inner"
        ).drop("excerpt")

    return materialize_result(docs.sparkSession, find_matches)


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: TemplateMatchConfig = TemplateMatchConfig(),
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated``, ``n_items`` and longest :func:`find_contamination` match."""
    contaminated = broadcast_if_small(
        _find_contaminated_documents(docs, benchmark, config).withColumnRenamed(
            "doc_id", "leaking"
        )
    )
    return (
        docs.select("doc_id")
        .join(contaminated, expr("doc_id <=> leaking"), "left")
        .selectExpr(
            "doc_id",
            "n_items IS NOT NULL AS contaminated",
            "coalesce(n_items, 0) AS n_items",
            "best.item_id",
            "coalesce(best.matched_tokens, 0) AS matched_tokens",
            "coalesce(best.reparameterised, false) AS reparameterised",
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: TemplateMatchConfig = TemplateMatchConfig(),
) -> DataFrame:
    """Drop all rows of the documents that :func:`find_contamination` matches, leaving other rows unchanged."""
    contaminated = broadcast_if_small(
        _find_contaminated_documents(docs, benchmark, config).select("doc_id")
    )
    return docs.join(
        contaminated, docs["doc_id"].eqNullSafe(contaminated["doc_id"]), "left_anti"
    )


def _find_contaminated_documents(
    docs: DataFrame, benchmark: DataFrame, config: TemplateMatchConfig
) -> DataFrame:
    """Return each contaminated ``doc_id`` with its matched question count, ``n_items``, and its ``best`` match."""

    def summarise_matches() -> DataFrame:
        doc_excerpts, matches = _match_excerpts(docs, benchmark, config)
        best_match_sql = "min_by(struct(item_id, matched_tokens, reparameterised), struct(-matched_tokens, item_id)) AS best"
        summaries = materialize(
            matches.groupBy("excerpt").agg(
                count("*").alias("n_items"), expr(best_match_sql)
            )
        )
        return lookup_join(doc_excerpts, summaries, ["excerpt"], "inner").drop(
            "excerpt"
        )

    return materialize_result(docs.sparkSession, summarise_matches)


def _match_excerpts(
    docs: DataFrame, benchmark: DataFrame, config: TemplateMatchConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the ``excerpt`` hash of each ``doc_id`` with shared windows, and the questions matched per excerpt."""
    question_windows = materialize(_build_question_windows(benchmark, config))
    anchors = question_windows.filter("anchor")
    dense_windows = question_windows.filter("NOT anchor")
    dense_windows = None if dense_windows.isEmpty() else dense_windows
    shared_windows = _find_shared_windows(docs, anchors, dense_windows, config)
    digest = array(
        *(
            bit_xor(xxhash64(lit(seed), "window", "found_at", "found"))
            for seed in range(2)
        )
    )
    doc_excerpts = materialize(
        shared_windows.groupBy("doc").agg(digest.alias("excerpt"))
    )
    excerpt_windows = lookup_join(
        shared_windows,
        doc_excerpts.groupBy("excerpt").agg(F.min("doc").alias("doc")),
        ["doc"],
        "inner",
    )
    anchor_hits = lookup_join(excerpt_windows, anchors, ["window"], "inner")
    alignments = _build_alignments(anchor_hits, config)
    if dense_windows is not None:
        # Align separately, so a list with inconsistent slot values cannot invalidate the match of the surrounding text.
        all_hits = anchor_hits.unionByName(
            _find_aligned_dense_hits(anchor_hits, excerpt_windows, dense_windows)
        )
        alignments = alignments.unionByName(_build_alignments(all_hits, config))
    return doc_excerpts.select("doc.doc_id", "excerpt"), _merge_alignments(
        alignments, config
    )


def _find_shared_windows(
    docs: DataFrame,
    anchors: DataFrame,
    dense_windows: DataFrame | None,
    config: TemplateMatchConfig,
) -> DataFrame:
    """Return each ``window`` a ``doc`` shares with a question, its ``found`` tokens and its offset from the first one.

    ``dense_windows`` count only when aligned with an anchor, so only documents with an anchor are searched for them.
    """
    texts = repartition_for_parsing(docs).select("doc_id", "text")
    occurrences = _find_window_occurrences(texts, anchors, config)
    if dense_windows is not None:
        anchored_docs = materialize(
            occurrences.filter("view != 'literal'").select("doc").distinct()
        )
        texts = texts.join(
            broadcast_if_small(anchored_docs),
            expr("doc_id <=> doc.doc_id"),
            "left_semi",
        )
        occurrences = occurrences.unionByName(
            _find_window_occurrences(texts, dense_windows, config)
        )
    with_first_start = lookup_join(
        occurrences,
        occurrences.groupBy("doc", "view").agg(F.min("start").alias("first")),
        ["doc", "view"],
    )
    return materialize(
        with_first_start.selectExpr(
            "doc", "window", "start - first AS found_at", "found"
        )
    )


def _find_window_occurrences(
    texts: DataFrame, question_windows: DataFrame, config: TemplateMatchConfig
) -> DataFrame:
    """Return the ``doc``, ``view``, ``start`` and ``found`` tokens for each occurrence of a question ``window``.

    The document id is wrapped in a struct to make joins on it null-safe.
    """
    shapes = question_windows.select("view", "width").distinct().collect() or [
        (_TEMPLATE_VIEWS[0], config.window)
    ]
    shapes_sql = ", ".join(
        f"struct('{view}' AS view, {width} AS width)" for view, width in shapes
    )
    windows = _explode_windows(
        _render_template_view(
            with_template(texts).selectExpr("*", f"inline(array({shapes_sql}))")
        )
    ).selectExpr(
        "struct(doc_id) AS doc",
        "view",
        "window",
        "start",
        "slice(tokens, start, width) AS found",
    )
    candidates = materialize(_apply_bloom_filter(windows, question_windows).distinct())
    return lookup_join(
        candidates,
        question_windows.select("window").distinct(),
        ["window"],
        "left_semi",
    )


def _render_template_view(templates: DataFrame) -> DataFrame:
    """Expand slots to their original words according to ``view``: none if slotted, names if named, all if literal."""
    words_sql = "split(array_join(tokens, ' '), ' ')"
    named_sql = (
        "zip_with(template, tokens, (kind, token) -> if(kind = '<name>', token, kind))"
    )
    template_sql = f"""CASE view
        WHEN 'slotted' THEN template
        WHEN 'named' THEN split(array_join({named_sql}, ' '), ' ')
        ELSE {words_sql} END"""
    tokens_sql = f"if(view = 'slotted', tokens, {words_sql})"
    return templates.withColumns(
        {"tokens": expr(tokens_sql), "template": expr(template_sql)}
    )


def _explode_windows(templates: DataFrame) -> DataFrame:
    """Emit a row per ``width``-token window, with its 1-based ``start`` and a ``window`` hash of view and content."""
    starts = expr(
        "explode(if(size(template) < width, array(), sequence(1, size(template) - width + 1)))"
    )
    window_hash = expr("xxhash64(view, slice(template, start, width))")
    return templates.withColumn("start", starts).withColumn("window", window_hash)


def _apply_bloom_filter(windows: DataFrame, question_windows: DataFrame) -> DataFrame:
    """Drop nearly all windows that occur in no question, using a blocked Bloom filter (four bits of one word per key).

    The filter's size is bounded, so the corpus is not shuffled even when the benchmark is too large to broadcast.
    """
    word_index_sql = f"window & {_BLOOM_FILTER_WORDS - 1}"
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(window, {shift}) & 63))"
        for shift in (32, 40, 48, 56)
    )
    bloom_filter = question_windows.groupBy(expr(f"{word_index_sql} AS word")).agg(
        expr(f"bit_or({mask_sql}) AS bits")
    )
    return windows.join(
        broadcast(bloom_filter),
        expr(f"({word_index_sql}) = word AND (({mask_sql}) & ~bits) = 0"),
    ).drop("word", "bits")


def _token_key_sql(token_sql: str) -> str:
    """Return SQL for a token's comparison key. Names compare by their last word, so "If Tom" equals "Tom"."""
    return f"substring_index({token_sql}, ' ', -1)"


def _has_enough_words_sql(
    kinds_sql: str, length_sql: str, config: TemplateMatchConfig
) -> str:
    """Return a SQL predicate for whether a window's plain word count and question length make it distinctive."""
    word_count_sql = f"size(filter({kinds_sql}, kind -> NOT startswith(kind, '<')))"
    return f"({length_sql} >= {config.min_question} AND {word_count_sql} >= {config.min_words})"


def _select_views(config: TemplateMatchConfig) -> Column:
    """Return the views to search for a question: only slotted if all its windows are anchors there, otherwise all."""
    starts_sql = f"sequence(1, greatest(size(template) - {config.window} + 1, 1))"
    is_anchor_sql = _has_enough_words_sql(
        f"slice(template, start, {config.window})", "size(template)", config
    )
    return when(
        expr(f"forall({starts_sql}, start -> {is_anchor_sql})"),
        lit(_TEMPLATE_VIEWS[:1]),
    ).otherwise(lit(_TEMPLATE_VIEWS))


def _deduplicate_questions(
    benchmark: DataFrame, config: TemplateMatchConfig
) -> DataFrame:
    """Keep one question per ``form``, a hash of the view, the template and which positions hold equal values."""
    # Add text variants: names are undetectable in single-case copies, and adjacent names merge without punctuation.
    variants_sql = r"array(string(text), lower(text), upper(text), regexp_replace(text, r'[\p{P}\s]+', ' '))"
    by_value_sql = f"sort_array(transform(tokens, (token, place) -> struct({_token_key_sql('token')} AS value, place)))"
    previous_equal_sql = (
        "if(get(by_value, i - 1).value = one.value, by_value[i - 1].place, -1)"
    )
    equality_pattern_sql = f"sort_array(transform(by_value, (one, i) -> struct(one.place, {previous_equal_sql})))"
    templates = with_template(
        benchmark.selectExpr("item_id", f"explode({variants_sql}) AS text")
    ).filter("size(tokens) > 0")
    return (
        _render_template_view(
            templates.withColumn("view", explode(_select_views(config)))
        )
        .withColumn("by_value", expr(by_value_sql))
        .groupBy(
            "view", expr(f"xxhash64(view, template, {equality_pattern_sql}) AS form")
        )
        .agg(expr("min(struct(item_id, tokens, template)) AS question"))
        .selectExpr("form", "view", "question.*", "size(question.tokens) AS length")
    )


def _build_question_windows(
    benchmark: DataFrame, config: TemplateMatchConfig
) -> DataFrame:
    """Return the question windows to search for, each with its slots and an ``anchor`` flag.

    A window repeated within a question is kept only at its first position and counts once towards ``length``.
    Each document window therefore joins to a question at most once, however repetitive both are. Forms without an
    anchor are dropped, since the question's stricter views cover them.
    """
    forms = materialize(_deduplicate_questions(benchmark, config))
    parts_sql = "struct(start, slice(template, start, width) AS kinds, slice(tokens, start, width) AS values) AS parts"
    windows = _explode_windows(
        forms.withColumn("width", least("length", lit(config.window)))
    )
    group_keys = ["form", "view", "window", "item_id", "width"]
    # Materialize first, or Spark would carry the whole question through the aggregation with each of its windows.
    windows = materialize(windows.selectExpr(*group_keys, "length", parts_sql))
    is_anchor = expr(
        f"view = 'literal' OR {_has_enough_words_sql('first.kinds', 'length', config)}"
    )
    windows = (
        windows.groupBy(*group_keys, "length")
        .agg(F.min("parts").alias("first"))
        .withColumn("anchor", is_anchor)
    )
    slots_sql = "transform(first.kinds, (kind, i) -> struct(first.start + i AS place, kind, first.values[i] AS value))"
    windows = windows.selectExpr(
        *group_keys,
        "anchor",
        "first.start",
        "count(*) OVER (PARTITION BY form) + width - 1 AS length",
        "bool_or(anchor) OVER (PARTITION BY form) AS anchored",
        f"filter({slots_sql}, slot -> startswith(slot.kind, '<')) AS slots",
    )
    return windows.filter("anchored").drop("anchored")


def _find_aligned_dense_hits(
    anchor_hits: DataFrame, excerpt_windows: DataFrame, dense_windows: DataFrame
) -> DataFrame:
    """Return the ``dense_windows`` that occur in an excerpt at the offset implied by their question's anchor hits."""
    shifts = materialize(
        anchor_hits.selectExpr(
            "excerpt", "form", "found_at - start AS shift"
        ).distinct()
    )
    expected = (
        lookup_join(shifts, dense_windows, ["form"], "inner")
        .withColumn("found_at", expr("start + shift"))
        .drop("shift")
    )
    return expected.join(
        excerpt_windows.hint("merge"), ["excerpt", "window", "found_at"]
    )


def _build_alignments(hits: DataFrame, config: TemplateMatchConfig) -> DataFrame:
    """Group hits by excerpt, question and offset (at most one per question token), and keep the consistent groups."""
    filled_slots_sql = f"""transform(slots, slot -> struct(
        slot.place, slot.kind,
        {_token_key_sql("slot.value")} AS asked,
        {_token_key_sql("get(found, slot.place - start)")} AS given))"""
    alignments = hits.groupBy(
        "excerpt", "form", "item_id", "length", expr("found_at - start AS shift")
    ).agg(
        expr(
            "array_distinct(flatten(collect_set(sequence(start, start + width - 1)))) AS places"
        ),
        expr(f"array_distinct(flatten(collect_set({filled_slots_sql}))) AS slots"),
    )

    def count_repeats_sql(value_sql: str) -> str:
        return f"(size(slots) - size(array_distinct(transform(slots, slot -> array(slot.kind, {value_sql})))))"

    # Distinct numbers or units may map to the same value in the document, but distinct names may not.
    doc_repeats = count_repeats_sql(
        "slot.given, if(slot.kind = '<name>', '', slot.asked)"
    )
    question_repeats = count_repeats_sql("slot.asked")
    shared_repeats = count_repeats_sql("slot.asked, slot.given")
    unchanged_count = "size(filter(slots, slot -> slot.asked = slot.given))"
    return alignments.filter(
        f"{shared_repeats} >= {config.min_consistency} * greatest({question_repeats}, {doc_repeats})"
        f" OR {unchanged_count} >= {config.min_consistency} * size(slots)"
    ).withColumn("reparameterised", expr(f"{unchanged_count} < size(slots)"))


def _merge_alignments(alignments: DataFrame, config: TemplateMatchConfig) -> DataFrame:
    """Merge a question's alignments within an excerpt, since every inserted or deleted word starts a new one."""
    matches = (
        alignments.withColumn("place", explode("places"))
        .groupBy("excerpt", "item_id", "form", "length")
        .agg(
            expr("size(collect_set(place)) AS matched_tokens"),
            expr("bool_or(reparameterised) AS changed"),
        )
        .withColumn("coverage", expr("least(matched_tokens / length, 1)"))
        .filter(
            f"matched_tokens >= {config.min_tokens} OR coverage >= {config.min_share}"
        )
    )
    best_match = expr(
        "max(struct(coverage, matched_tokens, NOT changed AS verbatim)) AS best"
    )
    return (
        matches.groupBy("excerpt", "item_id")
        .agg(best_match)
        .withColumn("reparameterised", ~col("best.verbatim"))
        .select(
            "excerpt",
            "item_id",
            "best.matched_tokens",
            "best.coverage",
            "reparameterised",
        )
    )
