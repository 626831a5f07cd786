"""All malformed messages in this module are synthetic test data."""

import json
import random

from pyspark.sql.functions import col

from tallygate.model.events import ANY_JSON, HELD_JSON, RESPONSE, TOOL_LIST_TYPE, Field
from tallygate.operators.envelopes import decode_envelopes, read_events
from tallygate.operators.json_fields import explode_entries, parse_json_fields
from tests.builders import ARRIVAL_TIME, START, at, encode, messages, request, response
from tests.comparison import records, values

FIELDS = (
    Field("count", ("data", "count"), "int"),
    Field("size", ("data", "size"), "bigint"),
    Field("ratio", ("data", "inner", "ratio"), "double"),
    Field("flag", ("data", "inner", "flag"), "boolean"),
    Field("name", ("name",), "string"),
    Field("tools", ("tools",), TOOL_LIST_TYPE),
)


def texts(spark, documents):
    return spark.createDataFrame(
        list(enumerate(documents)), "position int, text string"
    )


def read(spark, documents, fields=FIELDS) -> list[dict]:
    parsed_df = parse_json_fields(texts(spark, documents), "text", fields).orderBy(
        "position"
    )
    return records(parsed_df.select(*(field.column for field in fields)))


def expected_value(value, data_type):
    """Convert a decoded JSON value to `data_type`, as a pure-Python reference for the parser."""
    if value is None:
        return None
    if data_type == "string":
        return (
            value
            if isinstance(value, str)
            else json.dumps(value, separators=(",", ":"))
        )
    if data_type == TOOL_LIST_TYPE:
        if isinstance(value, list) and all(
            isinstance(tool, dict | None) for tool in value
        ):
            return [None if tool is None else expected_tool(tool) for tool in value]
        return None
    if data_type in ("int", "bigint"):
        limit = 2**31 if data_type == "int" else 2**63
        return value if type(value) is int and -limit <= value < limit else None
    if data_type == "double":
        return float(value) if type(value) in (int, float) else None
    return value if isinstance(value, bool) else None


def expected_tool(tool: dict) -> dict:
    types = {"name": "string", "schema_bytes": "bigint"}
    return {
        name: expected_value(tool.get(name), data_type)
        for name, data_type in types.items()
    }


def expected_field(document, field: Field):
    for key in field.path:
        document = document.get(key) if isinstance(document, dict) else None
    return expected_value(document, field.type)


def random_document(rng: random.Random) -> dict:
    scalars = (
        None,
        True,
        0,
        -7,
        2**31,
        -(2**31),
        2**63,
        0.5,
        3.0,
        "",
        "7",
        "true",
        "NaN",
        'a"\\',
    )

    def random_value():
        nested = (
            [],
            {},
            [1, {"count": 5}],
            {"count": 5, "name": [2]},
            [[{"name": "x"}]],
        )
        return rng.choice(scalars + nested)

    def maybe_corrupt(value):
        return value if rng.random() < 0.8 else random_value()

    def shuffle_keys(**members):
        return dict(rng.sample(list(members.items()), len(members)))

    tools = [
        maybe_corrupt(shuffle_keys(name=random_value(), schema_bytes=random_value()))
        for _ in range(2)
    ]
    inner = maybe_corrupt(
        shuffle_keys(ratio=random_value(), flag=random_value(), other=random_value())
    )
    data = maybe_corrupt(
        shuffle_keys(count=random_value(), size=random_value(), inner=inner, Count=1)
    )
    return shuffle_keys(data=data, name=random_value(), tools=maybe_corrupt(tools))


def test_type_mismatch_yields_null_without_affecting_other_fields(spark):
    rng = random.Random(1)
    documents = [random_document(rng) for _ in range(2000)]
    actual = read(spark, map(json.dumps, documents))
    for document, row in zip(documents, actual, strict=True):
        assert row == {
            field.column: expected_field(document, field) for field in FIELDS
        }, document


def test_duplicate_key_uses_last_value(spark):
    (row,) = read(
        spark, ['{"name": "a", "name": "b", "data": {"count": 1, "count": null}}']
    )
    assert (row["name"], row["count"]) == ("b", None)


class JsonObjectPairs(list):
    """A JSON object stored as key-value pairs to allow duplicate keys."""


class JsonNumberLiteral(str):
    """A JSON number stored as its original source text."""


def written(value) -> str:
    if isinstance(value, JsonObjectPairs):
        return "{%s}" % ",".join(
            f"{json.dumps(key)}:{written(item)}" for key, item in value
        )
    if isinstance(value, list):
        return "[%s]" % ",".join(map(written, value))
    return value if isinstance(value, JsonNumberLiteral) else json.dumps(value)


def test_duplicate_key_uses_last_value_even_on_type_mismatch(spark):
    rng = random.Random(2)

    def merge_with_duplicate_keys(first, second):
        if (
            not (isinstance(first, dict) and isinstance(second, dict))
            or rng.random() < 0.2
        ):
            return second
        nested = {key: first.get(key) for key in ("data", "inner")}
        overrides = (
            (key, merge_with_duplicate_keys(nested.get(key), value))
            for key, value in second.items()
        )
        return JsonObjectPairs([*first.items(), *overrides])

    documents = [
        written(merge_with_duplicate_keys(random_document(rng), random_document(rng)))
        for _ in range(1000)
    ]
    documents += [
        '{"data": {"count": 5, "count": "slow"}}',
        '{"data": {"count": 5}, "data": 7}',
    ]
    documents += [
        '{"tools": [{"schema_bytes": 1, "schema_bytes": "x"}, null], "data": {"count": 1}}'
    ]
    for text, row in zip(documents, read(spark, documents), strict=True):
        assert row == {
            field.column: expected_field(json.loads(text), field) for field in FIELDS
        }, text


def test_numbers_parsed_as_strings_preserve_original_formatting(spark):
    types = {"name": "string", "free": ANY_JSON, "held": HELD_JSON}
    types |= {"labels": "array<string>", "tools": TOOL_LIST_TYPE}
    fields = [
        Field(name, ("data", name), data_type) for name, data_type in types.items()
    ]
    cases = [("free", "n/a", '"n/a"'), ("free", "{}", '"{}"'), ("held", "n/a", None)]
    cases += [
        ("held", "[1.10]", "[1.10]"),
        ("name", "1.10", "1.10"),
        ("name", JsonNumberLiteral("-0"), "-0"),
    ]
    for number in map(
        JsonNumberLiteral,
        "1.10 10e-1 1e999 -2E-7 12345678901234567890.123456789".split(),
    ):
        nested = JsonObjectPairs(
            [
                ("n1", [number, 'n"2.50', None, True]),
                ("s", JsonObjectPairs([("a", number)])),
            ]
        )
        cases += [
            (name, v, written(v)) for name in list(types)[:3] for v in (number, nested)
        ]
        cases += [("labels", ["s", number, None], ["s", number, None])]
        tool = {"name": number, "schema_bytes": 7}
        cases += [("tools", [JsonObjectPairs(tool.items())], [tool])]
    documents = [
        written(JsonObjectPairs([("data", JsonObjectPairs([case[:2]]))]))
        for case in cases
    ]
    escaped = [text.replace("e", "\\u0065", 1) for text in documents]
    actual = read(spark, documents + escaped, fields)
    for (name, _, expected), row in zip(cases * 2, actual, strict=True):
        assert row[name] == expected


def test_specversion_is_compared_as_literal_text(spark):
    payloads = (
        encode(response()).replace(b'"1.0"', text)
        for text in (b"1.0", b"10e-1", b"1.00")
    )
    assert values(read_events(messages(spark, *payloads)), "message_id") == [0]


def test_readable_message_must_be_single_utf8_json_object(spark):
    payload = encode(response())
    malformed = (
        None,
        b"",
        b"null",
        b"[1]",
        payload[:-1],
        payload + b" x",
        payload + payload,
        b"[%s]" % payload,
    )
    bad_ids = (
        payload.replace(b"e1", text)
        for text in (b"e\xff", b"e\\u00", b"e\\q", b"e\x00")
    )
    decoded_df = decode_envelopes(
        messages(spark, b" " + payload + b"\n", *malformed, *bad_ids)
    )
    assert values(decoded_df.filter("readable"), "message_id") == [0]
    assert values(decoded_df.dropna(subset="specversion"), "message_id") == [0]


def test_event_time_falls_back_to_message_timestamp(spark):
    seconds = int(START.timestamp())
    times = ("never", at(minutes=1), seconds, str(seconds), seconds + 0.5, 10**15, None)
    decoded_df = decode_envelopes(
        messages(spark, *(response() | {"time": time} for time in times))
    )
    valid_time_df = decoded_df.filter(col("event_time") != col("msg_time"))
    assert values(valid_time_df, "message_id", "event_time") == [
        (1, at(minutes=1)),
        (2, START),
    ]
    assert values(decoded_df, "message_id", "event_time")[0] == (0, ARRIVAL_TIME)


def test_routing_requires_exact_version_and_type_after_unescaping(spark):
    escaped = encode(response()).replace(b"response.v1", b"respons\\u0065.v1")
    non_matching = (
        response() | {"specversion": "0.3"},
        response() | {"type": RESPONSE.event_type().upper()},
        request(note=RESPONSE.event_type()),
    )
    batch_df = messages(spark, response(), escaped, *non_matching)
    assert values(
        read_events(batch_df, types=[RESPONSE.event_type()]), "message_id"
    ) == [0, 1]


def test_explode_entries_returns_unescaped_keys_and_value_types(spark):
    document = (
        r'{"a": "1", "b": 1, "é\"": [1], "d": {"x": "y"}, "e": null, "f": 1, "f": true}'
    )
    entries_df = explode_entries(
        texts(spark, [document, "[1]", '{"a": 1', '"a"', None]), "text"
    )
    assert values(entries_df, "key_name", "value_kind") == [
        ("a", "string"),
        ("b", "number"),
        ("d", "object"),
        ("e", "null"),
        ("f", "boolean"),
        ('é"', "array"),
    ]


def test_long_strings_are_not_truncated(spark):
    long_text = 'ab"\\' * 50_000
    entries_df = explode_entries(
        texts(spark, [json.dumps({"note": long_text, "n": 1})]), "text"
    )
    assert values(entries_df, "key_name", "value_text") == [
        ("n", "1"),
        ("note", long_text),
    ]
