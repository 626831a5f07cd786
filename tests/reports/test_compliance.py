from tallygate.model.tables import ACTIVITY_EVENTS, TOOL_CALLS
from tallygate.reports import compliance
from tests.builders import at, make_call_row, make_df, responses
from tests.comparison import values


def events(spark, *rows: dict):
    """Build a DataFrame of activity events for one tenant, spaced one second apart."""
    event_rows = (
        {"tenant_id": "t1", "event_time": at(seconds=n)} | row
        for n, row in enumerate(rows)
    )
    return make_df(spark, ACTIVITY_EVENTS, event_rows)


def test_findings_count_only_valid_integers(spark):
    findings_json = '{"a.b": 9, "a.b": 2, "quoted": "1", "fraction": 1.0, "power": 1e1, "huge": 3000000000}'
    calls_df = make_df(
        spark,
        TOOL_CALLS,
        [
            make_call_row(findings=findings_json),
            make_call_row(findings='{"a.b": 3}'),
            make_call_row(),
        ],
    )
    findings_df = compliance.findings_by_category(
        calls_df, responses(spark, {"tags": "[1]"})
    )
    assert values(findings_df, "category", "finding_count", "row_count") == [
        ("a.b", 5, 2)
    ]


def test_event_counts_once_per_distinct_framework(spark):
    summary_df = compliance.framework_summary(
        events(spark, {"frameworks": ["a", None, "a", "a,b"]})
    )
    assert values(summary_df, "framework", "event_count") == [("a", 1), ("a,b", 1)]


def test_event_is_attributed_to_first_response_of_request(spark):
    event = {"event_type": compliance.COMPLIANCE_PREFIX + "raised", "request_id": "q1"}
    activity_df = events(
        spark, event, event | {"severity": "high"}, event | {"request_id": None}
    )
    response_rows = [
        {"request_event_id": "q1", "model": name} for name in ("first", "retry")
    ]
    result_df = compliance.events_by_model(
        activity_df, responses(spark, *response_rows, {"model": "retry"})
    )
    columns = ("model", "requests", "flagged_requests", "event_count", "severe_events")
    assert values(result_df, *columns) == [("first", 1, 1, 2, 1), ("retry", 2, 0, 0, 0)]


def test_document_funnel_requires_stages_in_order(spark):
    stages_by_document = {
        "complete": ["uploaded", "indexed", "processed", "indexed", "indexed"],
        "out of order": ["failed", "processed", "uploaded", "indexed"],
        "broken": ["uploaded", "processed", "failed"],
        "never uploaded": ["processed", "indexed"],
    }
    rows = (
        {"subject": document, "event_type": compliance.DOCUMENT_PREFIX + stage}
        for document, stages in stages_by_document.items()
        for stage in stages
    )
    columns = ("uploaded", "processed", "indexed", "failed", "mean_seconds_to_index")
    assert values(compliance.document_funnel(events(spark, *rows)), *columns) == [
        (3, 2, 1, 1, 3.0)
    ]
