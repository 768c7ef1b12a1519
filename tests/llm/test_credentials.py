"""Tests for secret scanning against a Python regex reference. All credentials here are fake."""

import hashlib
import random
import re
from operator import itemgetter

from orderweir.llm.credentials import SecretScanConfig, find_secrets, redact_secrets
from orderweir.llm.queries import secret_spans
from tests.llm.corpus import (
    documents,
    uses_python_udf,
    stored,
    with_conflicting_columns,
)
from tests.support import records, rows

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
REFERENCE_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 8),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]

# Fake credentials for testing.
HEX = "9f3a" * 4 + "07c1be52" * 2
ACCESS = "AKIAMADEUP7Q2W9E"
OPAQUE = "zq_Xk29fLm4Qp7Rt1Vb8Nc5"


def reference_spans(text, whole_matches=False):
    spans = [
        (match.start(0 if whole_matches else group), rule_index, match.end(group), kind)
        for rule_index, (kind, pattern, group, min_length) in enumerate(REFERENCE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, end, kind in sorted(spans)]


def test_sample_matches_reference_without_python_udfs(spark, sample_dir):
    result_df = secret_spans(spark, sample_dir)
    rows_by_id = {row["doc_id"]: row for row in records(result_df)}
    assert not uses_python_udf(result_df) and any(
        row["spans"] for row in rows_by_id.values()
    )
    for doc in stored(sample_dir, "documents"):
        spans, row = (
            reference_spans(doc["text"], whole_matches=True),
            rows_by_id[doc["doc_id"]],
        )
        formatted_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert set(formatted_spans) <= set(row["spans"].split(","))
        for kind in ("assign", "access", "hex"):
            assert row[f"n_{kind}"] == sum(span[0] == kind for span in spans)


def test_assignment_span_starts_at_keyword(spark, tmp_path):
    # Fake credentials for testing.
    cases = [
        ("password=madeUp12", "assign:0:17"),
        (f'😀 Token" = "{HEX}" {ACCESS}', "assign:2:44,hex:12:44,access:46:62"),
        (
            "token=short é API_KEY: 'madeUp12' secret=madeUp34",
            "assign:14:32,assign:34:49",
        ),
        (f"{ACCESS}TOKEN={ACCESS}", "access:0:21,assign:16:38,access:22:38"),
        ("token=secret: swallowed1", ""),
        (None, ""),
    ]
    docs_df = documents(spark, [(n, text) for n, (text, _) in enumerate(cases)])
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert rows(
        secret_spans(spark, str(tmp_path)), "doc_id", "spans", "base_sha256"
    ) == [
        (n, expected_spans, hashlib.sha256(expected_spans.encode()).hexdigest())
        for n, (_, expected_spans) in enumerate(cases)
    ]


def test_random_and_edge_case_texts_match_reference(spark):
    parts = [
        "token",
        "SECRET",
        "ſecret",
        "Api_Key",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "😀",
        "é",
        "short",
    ]
    parts += [HEX, HEX[:20], ACCESS, "AKIA", "longer_value"]
    rng = random.Random(1)
    data = [(n, "".join(rng.choices(parts, k=30))) for n in range(300)]
    data += [(300, None), (301, ""), (302, f"é token={HEX} " * 5000), (None, ACCESS)]
    data += [
        (303, "token=secret: swallowed1"),
        (304, HEX),
        (304, HEX),
        (304, f"x {HEX}"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, data), "doc", "spans", "digest", "owner"
    )
    actual = [
        (row["doc_id"], [(s["kind"], s["start"], s["end"]) for s in row["spans"]])
        for row in records(find_secrets(docs_df))
    ]
    non_opaque = [
        (n, [span for span in spans if span[0] != "opaque"]) for n, spans in actual
    ]
    assert sorted(map(repr, non_opaque)) == sorted(
        repr((n, reference_spans(t))) for n, t in data
    )


def test_owner_count_distinguishes_examples_from_live_keys(spark):
    data = [(n, f"{ACCESS} {OPAQUE[::-1]}", f"owner{n}") for n in range(6)]
    data += [(10 + n, f"{HEX} {OPAQUE} file {n}", "one") for n in range(6)]
    data += [(20, "password=changeme123", None)]
    get_classification = itemgetter("kind", "verdict", "owners", "repositories")
    actual = {
        row["doc_id"]: list(map(get_classification, row["spans"]))
        for row in records(find_secrets(documents(spark, data)))
    }
    assert actual[0] == [("access", "example", 6, 6)]
    assert actual[10] == [("hex", "live", 1, 6), ("opaque", "live", 1, 6)]
    assert actual[20] == [("assign", "filler", 1, 1)]

    config = SecretScanConfig(repository_col="lang")
    redacted_texts = dict(
        rows(
            redact_secrets(documents(spark, data), config, "#", True), "doc_id", "text"
        )
    )
    assert (redacted_texts[0], redacted_texts[10]) == (data[0][1], "# # file 0")


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    nested_text = f'😀 token = "x.{HEX}.{HEX}.y" é {ACCESS}'
    data = [
        (1, nested_text),
        (1, nested_text),
        (2, None),
        (3, ""),
        (4, "clean"),
        (None, f"{HEX}!"),
    ]
    docs_df = with_conflicting_columns(documents(spark, data), "cut", "doc")
    redacted_df = redact_secrets(docs_df)
    masked_text = '😀 token = "<SECRET>" é <SECRET>'
    assert redacted_df.columns == docs_df.columns
    assert rows(redacted_df, "doc_id", "text") == [
        (None, "<SECRET>!"),
        (1, masked_text),
        (1, masked_text),
        (2, None),
        (3, ""),
        (4, "clean"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_secrets(documents(spark, [])).count() == 0
    assert redact_secrets(documents(spark, [])).count() == 0
