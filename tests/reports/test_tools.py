from tallygate.model.tables import CATALOGUE, TOOL_CALLS
from tallygate.reports import catalogue, tool_usage
from tests.builders import START, at, make_call_row, make_df
from tests.comparison import values


def calls(spark, *rows: dict):
    """Build a DataFrame of tool calls spaced one minute apart."""
    call_rows = (
        row | {"occurred_at": at(minutes=minute)} for minute, row in enumerate(rows)
    )
    return make_df(spark, TOOL_CALLS, call_rows)


def proxy_catalogue_rows(hour: int, **sizes: int | None) -> list[dict]:
    snapshot = {
        "snapshot_at": at(hours=hour),
        "server_id": "s1",
        "observed_by": "proxy",
    }
    return [
        snapshot | {"tool_name": name, "schema_bytes": size}
        for name, size in sizes.items()
    ]


def gateway_catalogue_rows(hour: int, **sizes: int | None) -> list[dict]:
    overrides = {"server_id": None, "observed_by": "gateway", "tenant_id": "t1"}
    return [row | overrides for row in proxy_catalogue_rows(hour, **sizes)]


def test_merged_call_marks_proxy_and_gateway_tool_names_as_used(spark):
    catalogue_df = make_df(
        spark,
        CATALOGUE,
        proxy_catalogue_rows(0, a=1, b=1)
        + gateway_catalogue_rows(0, s1__a=100, s1__b=300),
    )
    calls_df = calls(
        spark, make_call_row(server_id="s1", tool_name="a", observed_by="both")
    )
    unused = values(
        catalogue.find_unused_tools(catalogue_df, calls_df), "offered_by", "tool_name"
    )
    assert unused == [("s1", "b"), ("t1", "s1__b")]
    assert values(
        catalogue.unused_overhead(catalogue_df, calls_df), "unused_share"
    ) == [0.75]


def test_diffs_consecutive_snapshots_regardless_of_time_gap(spark):
    old_rows = proxy_catalogue_rows(0, same=1, gone=2, grown=3, vague=None)
    new_rows = proxy_catalogue_rows(50, same=1, grown=4, vague=5, new=6)
    changes_df = catalogue.diff_snapshots(
        make_df(spark, CATALOGUE, old_rows + new_rows)
    )
    assert values(changes_df, "tool_name", "change_kind", "old_bytes", "new_bytes") == [
        ("gone", "removed", 2, None),
        ("grown", "resized", 3, 4),
        ("new", "added", None, 6),
    ]


def test_call_is_checked_against_latest_snapshot_as_of_call_time(spark):
    snapshots_df = make_df(
        spark,
        CATALOGUE,
        proxy_catalogue_rows(-9, old=1)
        + proxy_catalogue_rows(0, now=1)
        + proxy_catalogue_rows(1, soon=1),
    )
    call_rows = (
        make_call_row(server_id="s1", tool_name=name) for name in ("now", "old", "soon")
    )
    unlisted_df = catalogue.find_unlisted_calls(
        calls(spark, *call_rows, make_call_row(server_id="s2")), snapshots_df
    )
    assert values(unlisted_df, "tool_name", "snapshot_at") == [
        ("old", START),
        ("soon", START),
    ]


def test_outage_requires_three_consecutive_timeout_or_unreachable_calls(spark):
    outcomes = {"x": "timeout", "u": "unreachable", ".": "ok", "e": "tool_error"}
    call_rows = (
        make_call_row(server_id="s1", outcome=outcomes[code]) for code in "xxexux.xxxx"
    )
    outages_df = tool_usage.detect_outages(calls(spark, *call_rows))
    assert values(outages_df, "episode_no", "first_time", "calls", "recovered_at") == [
        (1, at(minutes=3), 3, at(minutes=6)),
        (2, at(minutes=7), 4, None),
    ]


def test_same_tool_called_after_failure_counts_as_retry(spark):
    steps = [("a", "timeout"), ("a", "ok"), ("b", "ok")]
    call_rows = (
        make_call_row(flow_id="f1", tool_name=name, outcome=outcome)
        for name, outcome in steps
    )
    transitions_df = tool_usage.transitions(
        calls(spark, *call_rows, make_call_row(flow_id="f2"))
    )
    assert values(
        transitions_df, "from_tool", "to_tool", "after_failure", "transition_share"
    ) == [
        ("a", "a", 1, 0.5),
        ("a", "b", 0, 0.5),
    ]


def test_proxy_row_pairs_only_with_immediately_following_gateway_row(spark):
    proxy_rows = [make_call_row(event_id, server_id="s1") for event_id in ("p1", "p2")]
    gateway_rows = [
        make_call_row(event_id, tool_name="s1__search") for event_id in ("g1", "g2")
    ]
    pairs_df = tool_usage.find_unmerged_pairs(calls(spark, *proxy_rows, *gateway_rows))
    assert values(pairs_df, "proxy_event_id", "gateway_event_id") == [("p2", "g1")]


def test_merged_row_counts_as_one_event_per_observer(spark):
    merged_row = make_call_row("p1", observed_by="both", gateway_event_id="g1")
    assert tool_usage.find_reused_ids(
        calls(spark, merged_row, make_call_row("g1"))
    ).isEmpty()
    reused_df = tool_usage.find_reused_ids(
        calls(spark, merged_row, make_call_row("g2"))
    )
    assert values(reused_df, "proxy_events", "gateway_events") == [(1, 2)]
