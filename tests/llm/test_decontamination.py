"""Tests for template matching of benchmark questions. The questions and the people in them are fictional."""

import re

import pytest
from pyspark.sql.functions import col

from forecourt.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    flag_contaminated,
    with_template,
)
from forecourt.llm.queries import benchmark_leaks
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support.compare import values

DISTANCE_TEMPLATE = "On the way to school {} walks {} {} while {} rides {} {}. How much further than {} does {} travel each day?"
QUESTION = DISTANCE_TEMPLATE.format("Tom", 3, "km", "Mary", 5, "km", "Tom", "Mary")
SHORT_QUESTION = "name the largest prime below 100"
LONG_QUESTION = generate_text(9, 60)
# Each case is (document text, expected item_id, expected reparameterised flag).
CONTAMINATED_CASES = [
    (QUESTION, 1, False),
    (f"{generate_text(1)} Then {QUESTION}\n{generate_text(2)}", 1, False),
    (QUESTION.upper(), 1, False),
    (QUESTION.lower().replace(" ", " | "), 1, False),
    (
        DISTANCE_TEMPLATE.format(
            "Ana Lee", "twelve", "miles", "Bo", "1,200.5", "miles", "Ana Lee", "Bo"
        ),
        1,
        True,
    ),
    (
        DISTANCE_TEMPLATE.format("Ana", 7, "yards", "Bo", 7, "yards", "Ana", "Bo"),
        1,
        True,
    ),
    ("Who won Ida Max or nobody in the race", 10, False),
    (f"{generate_text(3)} name the largest prime below 50 {generate_text(4)}", 2, True),
    (generate_text(9, 20), 3, False),
    (re.sub(r"((?:\w+ ){10})", r"\1inserted ", LONG_QUESTION), 3, False),
    (f"{EDGE_CASE_TEXTS[-1]} {LONG_QUESTION}", 3, False),
    ("yes or no", 8, False),
]
CLEAN_TEXTS = [
    DISTANCE_TEMPLATE.format("Ana", 4, "miles", "Bo", 9, "miles", "Carl", "Dee"),
    DISTANCE_TEMPLATE.format("Ana", 4, "miles", "Ana", 9, "miles", "Ana", "Ana"),
    DISTANCE_TEMPLATE.format("Ana", 4, "miles", "Bo", 9, "hours", "Ana", "Bo"),
    "On the way to school Tom walks 3 km and sings.",
    generate_text(9, 12),
    "yes or maybe no",
    "1 2 3 4 5 6 7 8 9 10 11 12 13 14",
    *EDGE_CASE_TEXTS,
]
WEIGHT_TEMPLATE = "{} has {} kg, {} {} kg, {} {} kg and {} {} kg. Find the total."
TERSE_QUESTIONS = [
    WEIGHT_TEMPLATE.format("Tom", 5, "Mary", 7, "Ana", 9, "Bo", 12),
    "What is the median of 12, 15, 18, 22, 27, 31, 35, 40, 44, 52, 57?",
    "What is 15% of $240?",
    "When did Martin Luther King die?",
    "Who wrote Hamlet",
    "17 + 25 = ?",
    "18 + 26 = ?",
    "2 3 5 7 11 13 17 19 23 29 31 37",
    "Photosynthesis",
]


@pytest.fixture
def benchmark(spark):
    variant = DISTANCE_TEMPLATE.format("Ida", 1, "m", "Max", 2, "m", "Ida", "Max")
    texts = [
        QUESTION,
        SHORT_QUESTION,
        LONG_QUESTION,
        LONG_QUESTION,
        variant,
        None,
        "",
        "yes or no",
        "9 " * 20,
    ]
    texts.append("Who won? Ida, Max, or nobody in the race?")
    return with_conflicting_columns(
        create_documents_df(spark, texts, range(1, 11))
    ).withColumn("item_id", col("doc_id"))


def test_replaces_values_with_typed_placeholders(spark):
    text = "Ana Lee paid $1,200.50 for two kg in her second, 15% OFF 語"
    (row,) = with_template(create_documents_df(spark, [text])).collect()
    expected_template = "<name> paid <unit> <number> for <number> <unit> in they second <number> <unit> off 語"
    assert row.template == expected_template.split()
    assert row.tokens[:4] == ["ana lee", "paid", "$", "1,200.50"]


@pytest.mark.parametrize("huge", [False, True])
def test_detects_consistent_copies_without_false_positives(
    request, spark, benchmark, huge
):
    if huge:
        request.getfixturevalue("as_if_huge")
    docs = create_documents_df(
        spark, [text for text, _, _ in CONTAMINATED_CASES] + CLEAN_TEXTS
    )
    actual = values(
        find_contamination(docs, benchmark), "doc_id", "item_id", "reparameterised"
    )
    assert actual == [
        (doc_id, item_id, reparameterised)
        for doc_id, (_, item_id, reparameterised) in enumerate(CONTAMINATED_CASES)
    ]


@pytest.mark.parametrize("huge", [False, True])
def test_detects_verbatim_copy_of_every_question(request, spark, huge):
    if huge:
        request.getfixturevalue("as_if_huge")
    questions = [*TERSE_QUESTIONS, QUESTION, SHORT_QUESTION, LONG_QUESTION]
    benchmark = create_documents_df(spark, questions).withColumnRenamed(
        "doc_id", "item_id"
    )
    copies = [
        (item_id, copy)
        for item_id, text in enumerate(questions)
        for copy in (
            text,
            text.lower(),
            text.upper(),
            f"{generate_text(1)} Daily Quiz {text} See Below {generate_text(2)}",
        )
    ]
    matches_df = find_contamination(
        create_documents_df(spark, [copy for _, copy in copies]), benchmark
    )
    expected = [
        (doc_id, item_id, 1, False) for doc_id, (item_id, _) in enumerate(copies)
    ]
    assert (
        values(matches_df, "doc_id", "item_id", "coverage", "reparameterised")
        == expected
    )


def test_value_heavy_questions_match_reparameterised_copies_but_not_fragments(spark):
    benchmark = create_documents_df(spark, TERSE_QUESTIONS).withColumnRenamed(
        "doc_id", "item_id"
    )
    texts = [
        WEIGHT_TEMPLATE.format("Ida Lee", 6, "Max", 8, "Eve", 10, "Al", 13),
        "What is the median of 1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11?",
        "What is 20% of $500?",
        WEIGHT_TEMPLATE.format("Ida", 6, "Ida", 8, "Ida", 10, "Ida", 13),
        "we carried 9 kg and Bo 12 kg. Find the total.",
        "Tax is 20% of $500.",
        "When did Ida Lee die? Who wrote that?",
        "1 2 3 4 5 6 7 8 9 10 11 12 13 14",
    ]
    matches_df = find_contamination(
        create_documents_df(spark, texts, [None, *range(1, len(texts))]), benchmark
    )
    expected = [(None, 0, 1, True), (1, 1, 1, True), (2, 2, 1, True)]
    assert (
        values(matches_df, "doc_id", "item_id", "coverage", "reparameterised")
        == expected
    )


def test_distinguishes_questions_with_same_template_by_repeated_name(spark):
    template = "If {} gives {} apples to {}, how many apples does {} have?"
    questions = [
        template.format("Tom", 3, "Mary", "Tom"),
        template.format("Ana", 4, "Bo", "Carl"),
    ]
    benchmark = create_documents_df(spark, questions).withColumnRenamed(
        "doc_id", "item_id"
    )
    docs = create_documents_df(
        spark,
        [
            *questions,
            template.format("Ida", 5, "Max", "Ida"),
            template.format("Ida", 5, "Max", "Eve"),
        ],
    )
    actual = values(
        find_contamination(docs, benchmark), "doc_id", "item_id", "reparameterised"
    )
    assert actual == [(0, 0, False), (1, 1, False), (2, 0, True), (3, 1, True)]


def test_handles_null_and_duplicate_ids_with_conflicting_columns(spark, benchmark):
    texts = [QUESTION, f"{QUESTION} {LONG_QUESTION}", QUESTION, QUESTION, None, None]
    docs = with_conflicting_columns(
        create_documents_df(spark, texts, [None, 1, 2, 2, 3, 3])
    )
    flags = values(
        flag_contaminated(docs, benchmark),
        "doc_id",
        "contaminated",
        "n_items",
        "item_id",
    )
    assert flags == [
        (None, True, 1, 1),
        (1, True, 2, 3),
        *[(2, True, 1, 1)] * 2,
        *[(3, False, 0, None)] * 2,
    ]
    clean_df = drop_contaminated(docs, benchmark)
    assert clean_df.columns == docs.columns and values(clean_df, "doc_id") == [
        (3,),
        (3,),
    ]


def test_shared_passage_matches_every_document_and_question_containing_it(spark):
    preamble = generate_text(6, 15)
    questions = [generate_text(seed, 20) for seed in range(100, 140)]
    benchmark = create_documents_df(
        spark, [f"{preamble} {text}" for text in questions]
    ).withColumnRenamed("doc_id", "item_id")
    texts_with_preamble = [
        f"{generate_text(seed, seed % 9)} {preamble} {generate_text(-seed - 1000, 5)}"
        for seed in range(200, 260)
    ]
    docs = create_documents_df(
        spark,
        [*texts_with_preamble, f"{preamble} {questions[7]}", generate_text(6, 12)],
    )
    assert values(
        flag_contaminated(docs, benchmark),
        "doc_id",
        "n_items",
        "item_id",
        "matched_tokens",
    ) == [
        *((doc_id, 40, 0, 15) for doc_id in range(60)),
        (60, 40, 7, 35),
        (61, 0, None, 0),
    ]


def test_handles_very_long_and_repetitive_questions(spark):
    texts = [generate_text(5, 40_000), "again and " * 40_000]
    benchmark = create_documents_df(spark, texts).withColumnRenamed("doc_id", "item_id")
    matches_df = find_contamination(
        create_documents_df(spark, [*texts, "again and again"]), benchmark
    )
    assert values(matches_df, "doc_id", "item_id", "coverage") == [(0, 0, 1), (1, 1, 1)]


def test_handles_empty_input(spark, benchmark):
    assert flag_contaminated(create_documents_df(spark, []), benchmark).isEmpty()
    assert (
        drop_contaminated(
            create_documents_df(spark, [QUESTION]), benchmark.limit(0)
        ).count()
        == 1
    )


def test_sample_flags_match_naive_substring_search(spark, sample):
    def normalize(text):
        return " ".join(re.findall(r"\w+", (text or "").casefold()))

    questions = [
        normalize(item["text"]) for item in read_table_rows(sample, "benchmark")
    ]
    texts = {
        doc["doc_id"]: normalize(doc["text"])
        for doc in read_table_rows(sample, "documents")
    }
    expected = sorted(
        (doc_id, any(question in text for question in questions))
        for doc_id, text in texts.items()
    )
    assert any(is_contaminated for _, is_contaminated in expected)
    assert values(benchmark_leaks(spark, sample), "doc_id", "contaminated") == expected
