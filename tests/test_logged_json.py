"""Test that responses and reports are parsed if and only if they are one complete JSON object."""

from orderweir.analysis.runs import progress_table
from orderweir.analysis.writes import audit_writes
from tests.support import make_bulk, make_df, report, rows

# Synthetic JSON, some deliberately malformed; `@` is a placeholder for the fields being parsed.
VALID_JSON_TEMPLATES = [
    "{@}",
    " {@} \r\n",
    '{"x":1,"x":2,@}',
    '{@,"x":{"y":1,"y":1}}',
    "{@,@}",
]
MALFORMED_JSON_TEMPLATES = [
    "{@} junk",
    '{@}{"cut":',
    "{@}{@}",
    "{@}]",
    "{@},1",
    "{@},1]",
    "{@",
    "[{@}]",
    "",
]


def texts(json_fields):
    return enumerate(
        template.replace("@", json_fields)
        for template in VALID_JSON_TEMPLATES + MALFORMED_JSON_TEMPLATES
    )


def test_parses_only_well_formed_bulk_responses(spark):
    json_fields = '"items":[{"index":{"_id":"1"}}]'
    responses = [
        make_bulk(n, [1], batch_id=n, response=text) for n, text in texts(json_fields)
    ]
    audit_df = audit_writes(make_df(spark, responses, "bulk_responses"))
    actual = [row[1:] for row in rows(audit_df, "batch_id", "accepted_items", "passed")]
    assert actual == [(1, True)] * len(VALID_JSON_TEMPLATES) + [(0, False)] * len(
        MALFORMED_JSON_TEMPLATES
    )


def test_parses_only_well_formed_progress_reports(spark):
    reports = [
        report(n, 0, 1) | {"report": text} for n, text in texts('"numInputRows":7')
    ]
    progress_df = progress_table(make_df(spark, reports, "progress_reports"))
    actual = [count for _, count in rows(progress_df, "batch_id", "input_rows")]
    assert actual == [7] * len(VALID_JSON_TEMPLATES) + [None] * len(
        MALFORMED_JSON_TEMPLATES
    )
