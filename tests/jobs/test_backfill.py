from tallygate.jobs import backfill
from tallygate.model.tables import CATALOGUE, QUARANTINE, RESPONSES
from tallygate.operators.evolution import union_response_history
from tallygate.workspace import materialize
from tests.builders import (
    START,
    activity,
    at,
    encode,
    make_df,
    messages,
    response,
    tools,
)
from tests.comparison import values

OUTCOME_COLUMNS = ("messages", "rejected", "already_stored", "repeated", "inserted")


def stored_response(response_id: str, **columns) -> dict:
    return {
        "event_time": START,
        "tenant_id": "t1",
        "response_event_id": response_id,
    } | columns


def test_backfill_accounts_for_every_response_and_is_idempotent(spark, new_table):
    table = new_table(RESPONSES).create(
        make_df(spark, RESPONSES, [stored_response("old")])
    )
    quarantine = new_table(QUARANTINE, "quarantine")
    archive = messages(
        spark,
        response("old", model="ignored"),
        response("new", token_accounting={"genuine_post_model_waste_usd": 1.0}),
        response("new", model="first"),
        response("new", model="second"),
        response(None),
    )
    for expected in [(4, 1, 1, 1, 1), (4, 1, 3, 0, 0)]:
        assert values(
            backfill.backfill_responses(archive, table, quarantine), *OUTCOME_COLUMNS
        ) == [expected]
        assert values(table.read(), "model") == [None, "first"]
        assert values(quarantine.read(), "reason") == ["cost_bound", "missing_key"]


def test_replay_inserts_only_missing_gateway_offers(spark, new_table):
    def make_response_df(size: int, minutes: int):
        raw = encode(response(tools_offered=tools("known", "lost", size=size))).decode()
        row = stored_response("r1", event_time=at(minutes=minutes), raw_json=raw)
        return make_df(spark, RESPONSES, [row])

    history = union_response_history(
        make_response_df(size=2, minutes=30), make_response_df(size=1, minutes=10)
    )
    offer = {"snapshot_at": START, "tenant_id": "t1", "observed_by": "gateway"}
    table = new_table(CATALOGUE).create(
        make_df(spark, CATALOGUE, [offer | {"tool_name": "known"}])
    )
    for recovered in (["lost"], []):
        assert (
            values(backfill.replay_catalogue(history, table), "tool_name") == recovered
        )
        assert values(table.read(), "tool_name", "schema_bytes") == [
            ("known", None),
            ("lost", 1),
        ]


def test_replay_does_not_broadcast_catalogue(spark, new_table, monkeypatch, capsys):
    def explain_and_materialize(rows):
        rows.collect()
        rows.explain()
        return materialize(rows)

    monkeypatch.setattr(backfill, "materialize", explain_and_materialize)
    raw = encode(response(tools_offered=tools("known", "lost"))).decode()
    responses = make_df(spark, RESPONSES, [stored_response("r1", raw_json=raw)])
    offer = {"snapshot_at": START, "tenant_id": "t1", "observed_by": "gateway"}
    table = new_table(CATALOGUE).create(
        make_df(spark, CATALOGUE, [offer | {"tool_name": "known"}])
    )
    recovered = backfill.replay_catalogue(
        union_response_history(responses, responses), table
    )
    assert values(recovered, "tool_name") == ["lost"]
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan
    assert "Broadcast" not in plan


def test_invalid_messages_are_quarantined_once_with_raw_bytes(spark, new_table):
    quarantine = new_table(QUARANTINE)
    # Synthetic payload that is not valid UTF-8.
    feeds = messages(spark, b"\xff", response()), messages(spark, activity(None))
    for _ in range(2):
        backfill.quarantine_messages(*feeds, quarantine)
    assert values(quarantine.read(), "feed", "reason", "msg_value") == [
        ("activity", "missing_id", encode(activity(None))),
        ("gateway", "unreadable", b"\xff"),
    ]
