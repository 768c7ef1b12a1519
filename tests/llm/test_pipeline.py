"""End-to-end pipeline tests on sample data with injected test cases. The credential is fake."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from orderweir.storage import materialize
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    stored,
    with_conflicting_columns,
    random_words,
)
from tests.support import records

ORIGINAL, COPY, NEAR_COPY, TOXIC, LEAK, NULL_TEXT, EMPTY_TEXT, LONG = range(
    10**6, 10**6 + 8
)


@pytest.fixture(scope="module")
def outputs(spark, sample_dir):
    """Return the input rows and each stage's output rows, keyed by stage name."""
    sample = stored(sample_dir, "documents")
    base_words = random_words(400, 1)
    toxic_ids = {row["doc_id"] for row in stored(sample_dir, "labels") if row["toxic"]}
    english_docs = (doc for doc in sample if doc["lang"] == "en")
    toxic_text = next(doc["text"] for doc in english_docs if doc["doc_id"] in toxic_ids)
    injected = [
        (ORIGINAL, " ".join(base_words)),
        (ORIGINAL, " ".join(base_words)),
        (COPY, " ".join(base_words)),
        (NEAR_COPY, " ".join(base_words[:200] + base_words[203:])),
        (TOXIC, " ".join([*random_words(3000, 2), toxic_text])),
        (LEAK, "ba password=madeUp12345x de"),
        (NULL_TEXT, None),
        (EMPTY_TEXT, ""),
        (LONG, " ".join(random_words(100_000, 3))),
        (None, "no id"),
    ]
    input_rows = sample + [
        {"doc_id": doc_id, "text": text} for doc_id, text in injected
    ]
    docs = spark.createDataFrame(pa.Table.from_pylist(input_rows, DOCUMENTS_SCHEMA))
    docs = with_conflicting_columns(
        docs, "score", "key", "cut", "rule", "original", "ids"
    )
    rows_by_stage = {"input": records(docs)}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, sample_dir), name)
        rows_by_stage[name] = records(docs)
    return rows_by_stage


def injected_doc_ids(stage_rows):
    return sorted(
        row["doc_id"] for row in stage_rows if (row["doc_id"] or 0) >= ORIGINAL
    )


def test_all_stages_except_last_preserve_columns(outputs):
    *earlier_columns, final_columns = (
        list(stage_rows[0]) for stage_rows in outputs.values()
    )
    assert all(columns == earlier_columns[0] for columns in earlier_columns)
    assert final_columns == ["doc_id", "ids", "decoded"]


def test_drops_toxic_documents_and_keeps_clean_ones(outputs, sample_dir):
    retained_ids = {row["doc_id"] for row in outputs["toxicity"]}
    assert set(injected_doc_ids(outputs["input"])) - retained_ids == {TOXIC}
    clean_ids = {
        row["doc_id"] for row in stored(sample_dir, "labels") if not row["toxic"]
    }
    assert len(clean_ids & retained_ids) > 0.98 * len(clean_ids)


def test_keeps_one_document_per_duplicate_cluster(outputs):
    assert injected_doc_ids(outputs["near_duplicates"]) == [
        ORIGINAL,
        LEAK,
        NULL_TEXT,
        LONG,
    ]


def test_redacts_secrets_without_dropping_rows(outputs):
    [redacted] = [row for row in outputs["secrets"] if row["doc_id"] == LEAK]
    assert (redacted["text"], redacted["n_chars"]) == ("ba password=<SECRET> de", 23)
    assert len(outputs["secrets"]) == len(outputs["near_duplicates"])


def test_mixed_corpus_meets_budget_and_round_trips_through_tokenizer(outputs):
    words_before, words_after = (
        sum(len((row["text"] or "").split()) for row in outputs[name])
        for name in ("secrets", "mixing")
    )
    assert words_after == pytest.approx(1.5 * words_before, rel=0.1)
    texts = sorted((row["doc_id"] or 0, row["text"] or "") for row in outputs["mixing"])
    assert (
        sorted((row["doc_id"] or 0, row["decoded"]) for row in outputs["sentencepiece"])
        == texts
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    labels_schema = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})
    pq.write_table(DOCUMENTS_SCHEMA.empty_table(), tmp_path / "documents.parquet")
    pq.write_table(labels_schema.empty_table(), tmp_path / "labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
