"""End-to-end tests for the corpus pipeline on sample data with injected test cases."""

import pyarrow as pa
import pyarrow.parquet as pq

from corpus_pipeline import STAGES, run
from forecourt.sources.scratch import materialize
from tests.llm.corpus import read_table_rows, with_conflicting_columns
from tests.support.compare import values

INPUT_TABLE_NAMES = ("documents", "labels", "benchmark")


def test_each_stage_drops_its_injected_cases_and_keeps_clean_documents(
    spark, sample, tmp_path, library_ids
):
    docs = read_table_rows(sample, "documents")
    high_quality_ids = {
        label["doc_id"]
        for label in read_table_rows(sample, "labels")
        if label["quality"]
    }
    texts = dict.fromkeys(
        doc["text"]
        for doc in docs
        if doc["doc_id"] in high_quality_ids and 1500 < len(doc["text"]) < 3000
    )
    # Synthetic texts derived from the sample. Reversing the word order preserves quality without creating duplicates.
    clean_text, second_text, third_text = (
        " ".join(text.split(" ")[::-1]) for text in list(texts)[:3]
    )
    texts_by_stage = {
        "language_id": [None, "", "12 345", "ζωή και θάλασσα " * 40],
        "quality_classifier": [second_text.replace(" ", "### ")],
        "near_dedup": [clean_text, f"{clean_text} The end."],
        "decontamination": [
            f"{third_text} {read_table_rows(sample, 'benchmark')[0]['text']}"
        ],
    }
    cases = dict(
        enumerate(
            [
                (None, clean_text),
                *(
                    (name, text)
                    for name in texts_by_stage
                    for text in texts_by_stage[name]
                ),
            ],
            10**6,
        )
    )
    docs += [{"doc_id": doc_id, "text": text} for doc_id, (_, text) in cases.items()]
    pq.write_table(pa.Table.from_pylist(docs), tmp_path / "documents.parquet")

    docs_df = with_conflicting_columns(
        spark.read.parquet(str(tmp_path / "documents.parquet"))
    )
    for name, stage in STAGES[:-1]:
        before = dict(values(docs_df, "doc_id", "text"))
        input_dtypes = docs_df.dtypes
        docs_df = materialize(stage(spark, docs_df, sample))
        after = dict(values(docs_df, "doc_id", "text"))
        assert (
            docs_df.dtypes == input_dtypes
            and after.items() <= before.items()
            and len(after) > 0.8 * len(before)
        )
        assert (before.keys() - after.keys()) & cases.keys() == {
            doc_id for doc_id in cases if cases[doc_id][0] == name
        }

    encoded_df = STAGES[-1][1](spark, docs_df, sample)
    assert values(encoded_df, "doc_id", "ids") == [
        (doc_id, library_ids(text)) for doc_id, text in after.items()
    ]


def test_empty_tables_pass_through_all_stages(spark, sample, tmp_path):
    for name in INPUT_TABLE_NAMES:
        pq.write_table(
            pq.read_table(f"{sample}/{name}.parquet")[:0], tmp_path / f"{name}.parquet"
        )
    encoded_df = run(spark, str(tmp_path))
    assert encoded_df.isEmpty() and encoded_df.columns == [
        "doc_id",
        "n_tokens",
        "ids",
        "decoded_sha256",
    ]
