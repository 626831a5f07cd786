from __future__ import annotations

from tallygate.model.events import Field
from tallygate.operators.json_fields import parse_json_fields

FIELDS = [Field("name", ("name",), "string"), Field("count", ("data", "count"), "int")]


def test_parsing_same_fields_twice_in_one_plan_does_not_conflict(spark):
    def parse(text: str):
        return parse_json_fields(
            spark.sql("SELECT 1 AS id, ? AS text", [text]), "text", FIELDS
        )

    left_df = parse('{"name":1.10}')
    right_df = parse('{"data":{"count":2}}')
    joined_df = left_df.join(right_df, "id").select(
        left_df["name"], left_df["count"], right_df["name"], right_df["count"]
    )
    assert list(map(tuple, joined_df.collect())) == [("1.10", None, None, 2)]
