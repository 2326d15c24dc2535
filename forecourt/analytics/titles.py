"""Parses free-text ad titles into make, model and trim.

Titles have the form ``<make> <model> <trim> <sales phrase>``, with a year in any position. The model boundary is
inferred per make: it is the first word after which the titles diverge, and never later than the engine size or gearbox.
Manually labelled titles, if provided, take precedence for the makes and models they cover, even when a seller
abbreviates the make, omits it or drops a letter.
Sales phrases are detected from a list of common prefixes and from the words that the labels omit. They are also learned
from the titles: a suffix appended to otherwise complete titles across several makes is not specific to any car.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr

from forecourt.functions.money import UNKNOWN, exact_mean
from forecourt.functions.text import fold_sql
from forecourt.operators.joins import lookup_join, lookup_join_all
from forecourt.operators.marts import aggregate_totals_by
from forecourt.schemas import TITLE_LABELS
from forecourt.session import run_concurrently
from forecourt.sources.scratch import materialize

# Makes whose name has two words.
TWO_WORD_MAKES = (
    "alfa romeo",
    "aston martin",
    "land rover",
    "mercedes benz",
    "rolls royce",
)
# Normalised (lowercase, unaccented) words that can precede the make. In English: first owner, need to, sell,
# urgently, clearance, family car, car.
TITLE_PREFIXES = ("chinh chu", "can", "ban", "gap", "thanh ly", "xe gia dinh", "xe")
# The year pattern, and the words that can precede a year: generation, produced, year.
YEAR = "^(19[5-9]|20[0-3])[0-9]$"
YEAR_WORDS = ("doi", "sx", "nam")
# Normalised sales phrase prefixes: first owner, good price, like new, spotless, instalments, nice car.
SALES_PHRASE_PREFIXES = (
    "chinh chu",
    "gia tot",
    "nhu moi",
    "sieu luot",
    "tra gop",
    "xe dep",
)
# The first word of a trim: an engine size such as 1.6 or 2.0L, or a gearbox.
TRIM_START_PATTERN = r"^([0-9][.,][0-9].*|at|mt|cvt|dct|amt)$"
# Minimum number of distinct makes a title suffix must appear with to count as a sales phrase.
MIN_MAKES_PER_PHRASE = 3
# Minimum number of labels required to trust a name, since some manual labels are wrong.
MIN_LABELS_PER_NAME = 3
# Minimum prefix length for matching an abbreviated make.
MIN_ABBREVIATION_LENGTH = 3
# Names in this length range still match with one inner letter missing. Other names get no typo tolerance.
MIN_MISSPELT_LENGTH, MAX_MISSPELT_LENGTH = 5, 40
# A word counts as a sales word if the labels omit it for at least this fraction of the titles that contain it.
MIN_OMISSION_RATE = 0.9

_TITLE_PARTS = ("make", "model", "trim")
# Whitespace, including any combining marks that have no base letter.
_WHITESPACE_PATTERN = r"(?U)(?:^\p{Mn}+|\s\p{Mn}*)+"


def canonicalize_models(
    dim_model: DataFrame, labels: DataFrame | None = None
) -> DataFrame:
    """Return ``make``, ``model``, ``trim``, ``sales_phrase`` and ``canonical_name`` for each dimension member.

    Spellings that differ in case, accents, spaces or hyphens map to the most frequent variant and share
    ``canonical_sk``, the lowest surrogate key among them. Blank titles yield nulls. ``labels`` holds
    manually labelled example titles.
    """
    members = dim_model.select("model_sk", "model_name", "model_year")
    titles = members.groupBy("model_name").agg(
        expr("count(*) AS members"), expr("min(model_sk) AS first_sk")
    )
    spark = dim_model.sparkSession
    labels = TITLE_LABELS.empty(spark) if labels is None else labels
    inputs = _tokenise(titles), _get_known_models(labels), _learn_sales_words(labels)
    titles, known_models, sales_words = run_concurrently(
        spark, (partial(materialize, df) for df in inputs)
    )
    parsed = materialize(
        _split_titles(
            materialize(_with_make_end(titles, known_models)), known_models, sales_words
        )
    )

    # Use the most frequent spelling of each part among titles with the same keys for it and all preceding parts.
    spelling_lookups = []
    for depth, part in enumerate(_TITLE_PARTS, 1):
        keys = [f"{name}_key" for name in _TITLE_PARTS[:depth]]
        counts = parsed.groupBy(*keys, part).agg(
            expr("sum(members) AS votes"), expr("min(first_sk) AS first_sk")
        )
        agg_exprs = expr(f"min(struct(-votes, {part})).{part} AS {part}"), expr(
            f"min(first_sk) AS {part}_sk"
        )
        spelling_lookups.append((counts.groupBy(*keys).agg(*agg_exprs), keys))
    canonical = lookup_join_all(
        parsed.drop(*_TITLE_PARTS), spelling_lookups
    ).selectExpr(
        "model_name",
        "trim_sk AS canonical_sk",
        "trim(concat_ws(' ', make, nullif(model, ''), trim)) AS canonical_name",
        *(f"nullif({name}, '') AS {name}" for name in (*_TITLE_PARTS, "sales_phrase")),
    )
    return lookup_join(members, materialize(canonical), ["model_name"]).selectExpr(
        *members.columns, *canonical.columns[1:]
    )


def _normalize_text_sql(text: str) -> str:
    """Return SQL that lowercases text and strips accents. Sellers who omit accents also type "d" for "đ"."""
    return f"translate({fold_sql(text)}, 'đ', 'd')"


def _join_words_sql(words: str, start: str, end: str) -> str:
    return f"array_join(slice({words}, {start} + 1, greatest({end} - {start}, 0)), ' ')"


def _name_key_sql(normalized_text: str) -> str:
    """Return SQL for a name's join key: normalised text without spaces or hyphens, and with commas as decimal points."""
    return f"translate({normalized_text}, ',- ', '.')"


def _get_known_models(labels: DataFrame) -> DataFrame:
    """Return the models that have enough labels, with the most frequent spelling of ``make`` and ``model``."""
    clean_exprs = (
        f"trim(regexp_replace({part}, r'{_WHITESPACE_PATTERN}', ' ')) AS {part}"
        for part in ("make", "model")
    )
    key_exprs = (
        f"{_name_key_sql(_normalize_text_sql(part))} AS {part}_key"
        for part in ("make", "model")
    )
    valid_labels = (
        labels.selectExpr(*clean_exprs)
        .selectExpr("*", *key_exprs)
        .filter("make_key != '' AND model_key != ''")
    )
    agg_exprs = (
        expr("count(*) AS labels"),
        expr("mode(make, true) AS make"),
        expr("mode(model, true) AS model"),
    )
    return (
        valid_labels.groupBy("make_key", "model_key")
        .agg(*agg_exprs)
        .filter(f"labels >= {MIN_LABELS_PER_NAME}")
    )


def _build_prefix_lookup(known_models: DataFrame) -> DataFrame:
    """Build a lookup from each unambiguous title prefix key (``opening``) to a known ``make`` and ``model``.

    If several candidates match, the one with the fewest inexact parts is chosen. Typo variants never drop a digit,
    because CX-3 and CX-30 are different models.
    """

    def variants_sql(
        key: str, start_pos: int, variant_expr: str, condition: str
    ) -> str:
        positions = f"filter(sequence({start_pos}, {MAX_MISSPELT_LENGTH}), at -> at < length({key}) AND {condition})"
        return f"transform({positions}, at -> {variant_expr})"

    def typos_sql(key: str) -> str:
        in_range = (
            f"length({key}) BETWEEN {MIN_MISSPELT_LENGTH} AND {MAX_MISSPELT_LENGTH}"
        )
        return variants_sql(
            key,
            2,
            f"overlay({key}, '', at, 1)",
            f"{in_range} AND substr({key}, at, 1) BETWEEN 'a' AND 'z'",
        )

    abbreviations = variants_sql(
        "make_key", MIN_ABBREVIATION_LENGTH, "left(make_key, at)", "true"
    )
    candidates = (
        known_models.selectExpr(
            "*",
            f"explode(array(make_key, '') || {abbreviations} || {typos_sql('make_key')}) AS typed_make",
        )
        .selectExpr(
            "*", f"explode(array(model_key) || {typos_sql('model_key')}) AS typed_model"
        )
        .selectExpr(
            "*", "int(typed_make != make_key) + int(typed_model != model_key) AS faults"
        )
        .groupBy(expr("typed_make || typed_model AS opening"))
        .agg(
            expr("min(struct(faults, make, model)) AS first"),
            expr("max(struct(-faults, make, model)) AS last"),
        )
    )
    unambiguous = candidates.filter(
        "first.make = last.make AND first.model = last.model"
    )
    return unambiguous.select("opening", "first.make", "first.model")


def _learn_sales_words(labels: DataFrame) -> DataFrame:
    """Return each normalised ``word`` that the labels almost always omit, across several makes."""
    label_text = _normalize_text_sql("concat_ws(' ', make, model, trim)")
    titles = labels.selectExpr(
        "title AS model_name", f"split({label_text}, '[ -]') AS reading"
    )
    words = (
        _tokenise(titles)
        .selectExpr("reading", "explode(keys) AS word")
        .filter("word NOT RLIKE '[0-9]'")
    )
    omission_rate = expr("avg(int(NOT array_contains(reading, word))) AS left_out")
    word_stats = words.groupBy("word").agg(
        omission_rate, expr("count(DISTINCT reading[0]) AS makes")
    )
    return word_stats.filter(
        f"left_out >= {MIN_OMISSION_RATE} AND makes >= {MIN_MAKES_PER_PHRASE}"
    ).select("word")


def _tokenise(titles: DataFrame) -> DataFrame:
    """Split each title into ``words`` and their normalised ``keys``, dropping years and prefixes before the make."""
    cleaned_title = f"trim(regexp_replace(model_name, r'{_WHITESPACE_PATTERN}', ' '))"
    engine_size_split = (
        rf"regexp_replace({cleaned_title}, r'\b([0-9][.,][0-9])-?(?=\p{{L}})', '$1 ')"
    )
    prefix_len = f"size(split(regexp_extract(array_join(keys, ' '), '^(?:(?:{'|'.join(TITLE_PREFIXES)}) )*', 0), ' ')) - 1"

    def is_year_sql(index: str) -> str:
        """In "Peugeot 2008 1.2" the number is all there is between make and trim, so it names the model."""
        is_model_name = f"{index} = 1 AND keys[0] NOT IN {YEAR_WORDS} AND coalesce(get(keys, 2) RLIKE r'{TRIM_START_PATTERN}', true)"
        return f"coalesce(get(keys, {index}) RLIKE '{YEAR}' AND NOT ({is_model_name}), false)"

    keep_condition = f"NOT ({is_year_sql('at')} OR get(keys, at) IN {YEAR_WORDS} AND {is_year_sql('at + 1')})"
    array_cols = ("words", "keys")
    return (
        titles.selectExpr("*", f"{engine_size_split} AS spaced")
        .filter("spaced != ''")
        .selectExpr(
            "*",
            "split(spaced, ' ') AS words",
            f"split({_normalize_text_sql('spaced')}, ' ') AS keys",
        )
        .selectExpr(
            *titles.columns,
            *(
                f"filter({name}, (word, at) -> {keep_condition}) AS {name}"
                for name in array_cols
            ),
        )
        .selectExpr(
            *titles.columns,
            *(
                f"slice({name}, {prefix_len} + 1, size({name})) AS {name}"
                for name in array_cols
            ),
        )
    )


def _with_make_end(titles: DataFrame, known_models: DataFrame) -> DataFrame:
    """Add ``make_end``, the make's word count, and replace any known model prefix with its labelled spelling."""
    prefix_lookup = materialize(_build_prefix_lookup(known_models))
    max_prefix_len = prefix_lookup.selectExpr("max(length(opening))").first()[0] or 1
    candidates = titles.withColumn(
        "cut", expr(f"explode(sequence(1, least(size(keys), {max_prefix_len})))")
    )
    matches = lookup_join(
        candidates.withColumn(
            "opening", expr(_name_key_sql(_join_words_sql("keys", "0", "cut")))
        ),
        prefix_lookup,
        ["opening"],
        "inner",
    )
    longest_matches = matches.groupBy("model_name").agg(
        expr("max(struct(cut, make, model)) AS car")
    )
    known_makes = known_models.groupBy(col("make_key").alias("two_words")).agg(
        expr("true AS is_make")
    )

    def replace_prefix_sql(array_col: str, replacement: str) -> str:
        """Return SQL that replaces the matched prefix and drops any year previously kept as a possible model name."""
        suffix = f"filter(slice({array_col}, car.cut + 1, size(keys)), (word, at) -> keys[car.cut + at] NOT RLIKE '{YEAR}')"
        return f"coalesce(split({replacement}, ' ') || {suffix}, {array_col}) AS {array_col}"

    labelled_name = "car.make || ' ' || car.model"
    first_two_words = _join_words_sql("keys", "0", "2")
    is_two_word_make = (
        f"size(keys) > 1 AND (is_make OR {first_two_words} IN {TWO_WORD_MAKES})"
    )
    return (
        lookup_join(
            titles.withColumn("two_words", expr(_name_key_sql(first_two_words))),
            known_makes,
            ["two_words"],
        )
        .join(longest_matches, "model_name", "left")
        .selectExpr(
            *titles.drop("words", "keys").columns,
            replace_prefix_sql("words", labelled_name),
            replace_prefix_sql("keys", _normalize_text_sql(labelled_name)),
            f"if(car IS NULL, if({is_two_word_make}, 2, 1), size(split(car.make, ' '))) AS make_end",
        )
    )


def _split_titles(
    titles: DataFrame, known_models: DataFrame, sales_words: DataFrame
) -> DataFrame:
    """Split each title into make, model and trim (as text and as join keys), plus its sales phrase."""
    words = titles.selectExpr(
        "model_name", "make_end", "posexplode(keys) AS (at, word)"
    )
    sales_start_expr = expr("max(greatest(at, make_end)) + 1 AS talk_start")
    sales_starts = (
        lookup_join(words, sales_words, ["word"], "anti")
        .groupBy("model_name")
        .agg(sales_start_expr)
    )
    phrase_pattern = rf"r'^(.*?)(?: [-,|])? (?:{'|'.join(SALES_PHRASE_PREFIXES)})\b'"
    phrase_start = f"size(split(nullif(regexp_extract(array_join(keys, ' '), {phrase_pattern}, 1), ''), ' '))"
    trim_start = f"array_position(transform(keys, (key, at) -> at > make_end AND key RLIKE r'{TRIM_START_PATTERN}'), true)"
    part_bounds = {
        "make": ("0", "make_end"),
        "model": ("make_end", "model_end"),
        "trim": ("model_end", "car_end"),
    }
    titles_with_bounds = materialize(
        titles.join(_find_sales_phrase_starts(titles), "model_name", "left")
        .join(sales_starts, "model_name", "left")
        .selectExpr(
            "*",
            f"least(size(keys), learned_end, talk_start, nullif({phrase_start}, -1)) AS car_end",
        )
        .selectExpr(
            "*", f"least(car_end, CAST(nullif({trim_start}, 0) AS int) - 1) AS name_end"
        )
    )
    return (
        titles_with_bounds.join(
            _find_model_ends(titles_with_bounds, known_models), "model_name", "left"
        )
        .withColumn("model_end", coalesce("model_end", "name_end"))
        .selectExpr(
            "model_name",
            "members",
            "first_sk",
            *(
                f"{_join_words_sql('words', *bounds)} AS {part}"
                for part, bounds in part_bounds.items()
            ),
            *(
                f"{_name_key_sql(_join_words_sql('keys', *bounds))} AS {part}_key"
                for part, bounds in part_bounds.items()
            ),
            f"btrim({_join_words_sql('words', 'car_end', 'size(words)')}, ' -,|') AS sales_phrase",
        )
    )


def _find_model_ends(titles: DataFrame, known_models: DataFrame) -> DataFrame:
    """Find each title's model boundary: after the longest known model, or else where the make's titles first diverge.

    "Ranger Wildtrak" and "Ranger XLS" diverge after "Ranger", but "Land" is always followed by "Cruiser". A standalone
    number, as in "CX 5", is always grouped with the preceding word.
    """
    join_keys = ["make_key", "model_key"]
    prefixes = titles.filter("name_end > make_end").withColumn(
        "cut", expr("explode(sequence(make_end + 1, name_end))")
    )
    prefixes = prefixes.selectExpr(
        "model_name",
        "cut",
        f"{_name_key_sql(_join_words_sql('keys', '0', 'make_end'))} AS make_key",
        f"{_name_key_sql(_join_words_sql('keys', 'make_end', 'cut'))} AS model_key",
        "if(cut < name_end, keys[cut], '') AS next_word",
    ).filter("next_word NOT RLIKE '^[0-9]+$'")
    branch_flags = prefixes.groupBy(*join_keys).agg(
        expr("min(next_word) != max(next_word) AS is_fork")
    )
    model_end = expr(
        "coalesce(max(if(labels > 0, cut, NULL)), min(if(is_fork, cut, NULL))) AS model_end"
    )
    return (
        lookup_join_all(
            prefixes, [(branch_flags, join_keys), (known_models, join_keys)]
        )
        .groupBy("model_name")
        .agg(model_end)
    )


def _find_sales_phrase_starts(titles: DataFrame) -> DataFrame:
    """Return the word offset of the learned sales phrase for each title that ends in one.

    A title's specification ends at the last word that contains a digit or names a gearbox. A sales phrase can
    start right after it or one word later, since that word may be the trim. A candidate needs at least two words,
    an accent in some spelling (trims such as ``Black Edition`` have none), and occurrences across several makes.
    """
    spec_flags = f"transform(keys, key -> key RLIKE '[0-9]' OR key RLIKE r'{TRIM_START_PATTERN}')"
    last_spec_pos = f"size(keys) + 1 - CAST(nullif(array_position(reverse({spec_flags}), true), 0) AS int)"
    suffixes = (
        titles.selectExpr("*", f"greatest({last_spec_pos}, make_end + 1) AS specs_end")
        .selectExpr("*", "explode(array(specs_end, specs_end + 1)) AS learned_end")
        .filter("size(keys) - learned_end >= 2")
        .selectExpr(
            "model_name",
            "learned_end",
            "keys[0] AS make",
            f"{_join_words_sql('keys', '0', 'learned_end')} AS head",
            f"{_join_words_sql('keys', 'learned_end', 'size(keys)')} AS phrase",
            f"{_join_words_sql('words', 'learned_end', 'size(keys)')} RLIKE '[^ -~]' AS has_accent",
        )
    )
    full_titles = titles.selectExpr(
        "array_join(keys, ' ') AS head", "true AS is_title"
    ).distinct()
    suffixes = materialize(lookup_join(suffixes, full_titles, ["head"]))
    sales_phrases = (
        suffixes.groupBy("phrase")
        .agg(
            expr("count(DISTINCT make) AS makes"),
            expr("any(has_accent) AND any(is_title) AS is_talk"),
        )
        .filter(f"is_talk AND makes >= {MIN_MAKES_PER_PHRASE}")
    )
    matches = lookup_join(suffixes, sales_phrases, ["phrase"], "semi")
    # Prefer the split whose prefix is an existing title, then the one that removes fewer words.
    best_split = (
        "max(struct(is_title IS NOT NULL, learned_end)).learned_end AS learned_end"
    )
    return matches.groupBy("model_name").agg(expr(best_split))


def aggregate_prices_by_canonical_model(
    snapshot: DataFrame, canonical_models: DataFrame
) -> DataFrame:
    """Aggregate listings and prices by make, model, trim and year, counting the dimension members in each group."""
    return (
        aggregate_totals_by(snapshot, "model_sk")
        .join(canonical_models, "model_sk", "left")
        .fillna({"make": UNKNOWN, "model": "", "trim": "", "model_year": 0})
        .groupBy(*_TITLE_PARTS, "model_year")
        .agg(
            expr("count(model_name) AS spellings"),
            expr("sum(listings) AS listings"),
            exact_mean("sum(price_sum)", "sum(priced)").alias("avg_price"),
            expr("min(lowest_price) AS min_price"),
            expr("max(highest_price) AS max_price"),
        )
    )
