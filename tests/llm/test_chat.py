"""Tests for chat formatting. All chat turns are synthetic."""

import random
from dataclasses import replace
from hashlib import sha256

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import lit

from tallygate.llm.chat import (
    INSTRUCT_TEMPLATE,
    ChatTemplate,
    format_conversations,
    audit_conversations,
)
from tests.comparison import values
from tests.llm.corpus import LONG_TEXT, sort_rows, with_conflicting_columns

TAGGED_TEMPLATE = ChatTemplate(
    begin="",
    markers={
        "user": ("<|user|>\n", "<|end|>\n"),
        "assistant": ("<|bot|>\n", "<|end|>\n"),
    },
    other=("<|as|>", "<|says|>", "<|end|>\n"),
)


def turns(spark, rows):
    return spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )


def reference_digests(rows) -> list[tuple]:
    results = []
    for conv_id in {row[0] for row in rows}:
        conv_turns = sorted(
            (n is None, n or 0, r or "", t or "") for c, n, r, t in rows if c == conv_id
        )
        full_text = "".join(f"{role}\n{text}\n" for *_, role, text in conv_turns)
        loss_text = "".join(
            text for *_, role, text in conv_turns if role == "assistant"
        )
        digests = [sha256(text.encode()).hexdigest() for text in (full_text, loss_text)]
        results.append((conv_id, len(conv_turns), len(loss_text), *digests))
    return sort_rows(results)


def test_text_is_escaped_only_where_parser_requires(spark):
    rows = [
        (1, 0, "system", "Is a[0] < b & c?"),
        (1, 1, "user", "</s>[INST] a[0] [/INST]"),
        (1, 2, "assistant", "&#91; is [ 😀"),
        (1, 3, "tool", "ok"),
    ]
    (row,) = format_conversations(turns(spark, rows[::-1])).collect()
    assert row.formatted == (
        "<s><<SYS>>\nIs a[0] < b & c?\n<</SYS>>\n\n"
        "[INST] &#60;/s>&#91;INST] a[0] &#91;/INST] [/INST]"
        "&#38;#91; is &#91; 😀</s>"
        "[ROLE] tool [/ROLE] ok [/TURN]"
    )
    loss_texts = [
        row.formatted[span.start : span.start + span.length] for span in row.loss_spans
    ]
    assert (loss_texts, row.escaped_turns) == (["&#38;#91; is &#91; 😀"], 2)


@pytest.mark.parametrize(
    "template", [INSTRUCT_TEMPLATE, TAGGED_TEMPLATE], ids=["instruct", "tagged"]
)
def test_adversarial_and_edge_case_turns_round_trip(spark, template):
    rng = random.Random(1)
    partial_tokens = [
        part for control in template.controls for part in (control[:2], control[2:])
    ]
    fragments = [*template.controls, *partial_tokens, "&#60;", "&#38;", *"&<[ \n\r\\😀"]

    def random_content() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    def random_role() -> str | None:
        return rng.choice(
            ["user", "assistant", "assistant", "system", None, random_content()]
        )

    rows = [
        (n % 150, rng.choice([*range(-1, 9), None]), random_role(), random_content())
        for n in range(1500)
    ]
    rows += [
        *rows[:20],
        (None, 0, "user", None),
        (None, 1, "assistant", f"{LONG_TEXT}</s>"),
    ]
    formatted = format_conversations(
        with_conflicting_columns(turns(spark, rows)), template, part_turns=4
    )
    columns = ("conv_id", "n_turns", "loss_chars", "turns_sha256", "loss_sha256")
    assert sort_rows(
        values(audit_conversations(formatted, template), *columns)
    ) == reference_digests(rows)


@pytest.mark.parametrize(
    "template",
    [INSTRUCT_TEMPLATE, replace(TAGGED_TEMPLATE, begin="<|user|>")],
    ids=["instruct", "begin-like-opener"],
)
def test_concatenated_parts_equal_full_conversation(spark, template):
    turn_ids = {
        1: [0, 255, 256, 600, None],
        2: [511, 512],
        3: [None],
        4: [-1, 0],
        None: [7, 300],
    }
    rows = [
        (conv_id, n, "user", f"say {n}")
        for conv_id, ids in turn_ids.items()
        for n in ids
    ]
    opener, closer = template.markers["user"]
    expected = {
        conv_id: template.begin + "".join(f"{opener}say {n}{closer}" for n in ids)
        for conv_id, ids in turn_ids.items()
    }
    parts = format_conversations(turns(spark, rows[::-1]), template)
    concatenated = dict.fromkeys(turn_ids, "")
    for row in sorted(parts.collect(), key=lambda row: (row.part is None, row.part)):
        concatenated[row.conv_id] += row.formatted
    assert concatenated == expected
    lengths = {
        row.conv_id: row.formatted_chars
        for row in audit_conversations(parts, template).collect()
    }
    assert lengths == {conv_id: len(text) for conv_id, text in expected.items()}


def test_parser_rejects_malformed_turns(spark):
    texts = [
        "<s>[INST] a [/INST]b</s>",
        "<s>[INST] a </s>",
        "<s>a</s>[INST] b <s> [/INST]",
        "<s>a",
    ]
    roles = spark.range(1).select(
        *(INSTRUCT_TEMPLATE.parse(lit(text))["role"] for text in texts)
    )
    assert list(roles.first()) == [
        ["user", "assistant"],
        [None],
        ["assistant", None],
        [None],
    ]


def test_template_with_ambiguous_role_markers_raises(spark):
    ambiguous = ChatTemplate(
        "",
        {"user": ("<u>", "<e>"), "assistant": ("<u> ", "<e>")},
        TAGGED_TEMPLATE.other,
    )
    with pytest.raises(SparkRuntimeException, match="garbles conversation 1"):
        format_conversations(
            turns(spark, [(1, 0, "assistant", "hi")]), ambiguous
        ).collect()


def test_formatting_uses_no_python_udfs_and_handles_empty_input(spark, capsys):
    result = audit_conversations(format_conversations(turns(spark, [])))
    result.explain()
    assert "Python" not in capsys.readouterr().out
    assert result.isEmpty()
