"""Format conversations for training using a chat template, with round-trip validation.

    conversation = begin turn*
    turn         = opener body closer    opener and closer are the role's markers
    body         = any text without a control string; escapes such as `&#91;` encode characters

Each turn is first rendered verbatim and parsed. If it doesn't round-trip, it is retried at the next
escape level. Ordinary text stays unchanged, and text containing template markers can neither end
its turn early nor inject another. The assembled text is parsed again, which also yields its loss
mask. The renderer and parser use only built-in Spark functions.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_remove,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    flatten,
    floor,
    format_string,
    get,
    isnull,
    lit,
    make_valid_utf8,
    raise_error,
    regexp_extract,
    regexp_extract_all,
    replace,
    sha2,
    size,
    sort_array,
    struct,
    substr,
    substring,
    transform,
    when,
    zip_with,
)

TURNS_PER_PART = 256


@dataclass(frozen=True)
class ChatTemplate:
    """A chat template that defines the opening and closing markers for each role.

    Control strings are the markers stripped of surrounding whitespace. A role not in `markers` is
    rendered as `other[0]`, its name, `other[1]`, the text and `other[2]`. At most one role may have
    an empty opener.
    """

    begin: str
    markers: Mapping[str, tuple[str, str]]
    other: tuple[str, str, str]
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        openers = [self.other[0], *(opener for opener, _ in self.markers.values())]
        closers = [*self.other, *(closer for _, closer in self.markers.values())]
        if len(set(openers)) < len(openers) or not all(map(str.strip, closers)):
            raise ValueError("openers must differ, and only one opener may be blank")
        if any(control[0] in "&#;0123456789" for control in self.controls):
            raise ValueError(
                "no marker may start with a character that escapes are made of"
            )

    @property
    def controls(self) -> list[str]:
        markers = [
            self.begin,
            *self.other,
            *(m for pair in self.markers.values() for m in pair),
        ]
        return sorted({marker.strip() for marker in markers} - {""})

    @property
    def _specials(self) -> list[str]:
        """The escapable characters, in unescape order. `&` must be unescaped last."""
        return [*sorted({control[0] for control in self.controls}), "&"]

    def render(self, role: Column, text: Column) -> Column:
        """Render a turn at the lowest escape level that round-trips, or null if none does."""

        def try_level(acc: Column, level: Column) -> Column:
            candidate = array(self._render_at(level, role, text))
            expected = array(_turn_struct(role, text))
            valid = F.filter(
                candidate, lambda rendered: self._turns(rendered) == expected
            )
            return coalesce(acc, get(valid, 0))

        return aggregate(lit([0, 1, 2]), lit(None).cast("string"), try_level)

    def parse(self, formatted: Column, is_first: Column | bool = True) -> Column:
        """Parse formatted text into an array of turns, each with a `role` and `text`.

        Any unparseable remainder becomes a final turn with a null role. The `begin` prefix is
        stripped only when `is_first` marks the text as the first part of its conversation.
        """
        return self._turns(self._without_begin(formatted, is_first))

    def loss_spans(self, formatted: Column, is_first: Column | bool = True) -> Column:
        """Return the trained roles' text spans: zero-based `start` and `length`, in code points."""

        def make_state(offset: Column, spans: Column) -> Column:
            return struct(offset.alias("at"), spans.alias("spans"))

        def accumulate_spans(acc: Column, turn: Column) -> Column:
            spans = acc["spans"]
            for role in self.trained_roles:
                opener, closer = self.markers[role]
                start = acc["at"] + len(opener)
                length = F.length(turn) - len(opener + closer)
                span = struct(start.alias("start"), length.alias("length"))
                matches_role = turn.rlike(self._whole(opener, closer))
                spans = when(matches_role, array_append(acc["spans"], span)).otherwise(
                    spans
                )
            return make_state(acc["at"] + F.length(turn), spans)

        text = self._without_begin(formatted, is_first)
        empty_spans = array().cast("array<struct<start:int,length:int>>")
        initial_state = make_state(F.length(formatted) - F.length(text), empty_spans)
        return aggregate(self._pieces(text), initial_state, accumulate_spans)["spans"]

    def unescape(self, body: Column) -> Column:
        for char in self._specials:
            body = replace(body, lit(_escape_char(char)), lit(char))
        return body

    def _escape(self, level: Column, text: Column) -> Column:
        """Escape nothing at level 0, control strings at 1, and all special characters at 2."""
        minimal = full = text
        for control in self.controls:
            minimal = replace(
                minimal, lit(control), lit(_escape_char(control[0]) + control[1:])
            )
        for char in reversed(self._specials):
            full = replace(full, lit(char), lit(_escape_char(char)))
        return when(level == 0, text).when(level == 1, minimal).otherwise(full)

    def _render_at(self, level: Column, role: Column, text: Column) -> Column:
        opener = concat(
            lit(self.other[0]), self._escape(level, role), lit(self.other[1])
        )
        closer = lit(self.other[2])
        for name, (role_opener, role_closer) in self.markers.items():
            opener = when(role == name, role_opener).otherwise(opener)
            closer = when(role == name, role_closer).otherwise(closer)
        return concat(opener, self._escape(level, text), closer)

    def _without_begin(self, formatted: Column, is_first: Column | bool) -> Column:
        stripped = substr(formatted, lit(len(self.begin) + 1))
        return when(formatted.startswith(self.begin) & is_first, stripped).otherwise(
            formatted
        )

    def _pieces(self, text: Column) -> Column:
        """Split text into turns, left to right. Any unparseable remainder is the last element."""
        formats = sorted(
            [self.other, *self.markers.values()], key=lambda markers: -len(markers[0])
        )
        turn_pattern = "|".join(self._pattern(*markers) for markers in formats)
        return regexp_extract_all(text, lit(f"(?s){turn_pattern}|.+"), 0)

    def _turns(self, text: Column) -> Column:
        def parse_turn(raw: Column) -> Column:
            def extract(pattern: str, group: int) -> Column:
                return self.unescape(regexp_extract(raw, pattern, group))

            other_re = self._whole(*self.other)
            turn = when(
                raw.rlike(other_re),
                _turn_struct(extract(other_re, 1), extract(other_re, 2)),
            )
            for role, markers in self.markers.items():
                role_re = self._whole(*markers)
                turn = turn.when(
                    raw.rlike(role_re), _turn_struct(lit(role), extract(role_re, 1))
                )
            return turn.otherwise(_turn_struct(lit(None).cast("string"), raw))

        return transform(self._pieces(text), parse_turn)

    def _pattern(self, opener: str, *closers: str) -> str:
        """Build a regex that matches `opener` and captures a body before each closer.

        Possessive quantifiers limit backtracking, so each body is scanned once, left to right.
        """
        controls = "|".join(map(re.escape, self.controls))
        first_chars = re.escape(
            "".join(sorted({control[0] for control in self.controls}))
        )
        body = (
            f"((?:[^{first_chars}]*+(?!{controls})[{first_chars}])*+[^{first_chars}]*)"
        )
        return re.escape(opener) + "".join(
            body + re.escape(closer) for closer in closers
        )

    def _whole(self, *markers: str) -> str:
        return rf"(?s)\A{self._pattern(*markers)}\z"


INSTRUCT_TEMPLATE = ChatTemplate(
    begin="<s>",
    markers={
        "system": ("<<SYS>>\n", "\n<</SYS>>\n\n"),
        "user": ("[INST] ", " [/INST]"),
        "assistant": ("", "</s>"),
    },
    other=("[ROLE] ", " [/ROLE] ", " [/TURN]"),
)


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCT_TEMPLATE,
    part_turns: int = TURNS_PER_PART,
) -> DataFrame:
    """Render rows of `conv_id`, `turn`, `role` and `text`; other columns are ignored.

    Returns `conv_id`, `part`, `is_first`, `formatted`, its `loss_spans` and an `escaped_turns`
    count. Each part covers `part_turns` turn numbers, so a very long conversation needn't fit in
    one task. Most conversations have a single part. Only the first part starts with the template's
    `begin`, so concatenating the parts in order gives the full conversation. Span offsets are
    relative to their part.

    A null text or role is treated as an empty string. Rows with a null `conv_id` form one
    conversation. Rows with a null `turn` come last, in a null part. Rows with duplicate turn
    numbers are all kept, ordered by role and text. The job fails if any output doesn't round-trip.
    """
    role, text = (
        make_valid_utf8(coalesce(col(name).cast("string"), lit("")))
        for name in ("role", "text")
    )
    numbered_turn = struct("turn", _turn_struct(role, text).alias("said"))
    part = floor(col("turn") / part_turns)
    turn_rows = turns.select("conv_id", part.alias("part"), numbered_turn.alias("said"))
    # Flag each first part with a sentinel row. A join would shuffle the text a second time.
    sentinels = turn_rows.groupBy("conv_id").agg(F.min("part").alias("part"))
    parts = turn_rows.unionByName(sentinels, allowMissingColumns=True).groupBy(
        "conv_id", "part"
    )
    source_turns = sort_array(collect_list("said"))["said"]
    is_first = col("is_first")
    rendered = (
        parts.agg(
            source_turns.alias("source"), bool_or(isnull("said")).alias("is_first")
        )
        .withColumn(
            "pieces", transform("source", lambda t: template.render(t.role, t.text))
        )
        .withColumn("text", concat_ws("", when(is_first, template.begin), "pieces"))
    )
    round_trips = template.parse(col("text"), is_first) == col("source")
    error = raise_error(
        format_string("the template garbles conversation %s", "conv_id")
    )
    is_verbatim = zip_with(
        "pieces", "source.text", lambda turn, text: turn.contains(text)
    )
    return rendered.select(
        "conv_id",
        "part",
        "is_first",
        when(round_trips, col("text")).otherwise(error).alias("formatted"),
        template.loss_spans(col("text"), is_first).alias("loss_spans"),
        size(array_remove(is_verbatim, True)).alias("escaped_turns"),
    )


def audit_conversations(
    parts: DataFrame, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> DataFrame:
    """Parse formatted conversations and compute counts and SHA-256 digests for each.

    `turns_sha256` hashes each parsed turn's role and text on separate lines. `loss_sha256` hashes
    the unescaped text under the loss mask. Partial SHA-256 digests can't be combined, so all parts
    of a conversation are collected into one row.
    """
    formatted = col("formatted")
    newline = lit("\n")
    parsed = template.parse(formatted, col("is_first"))
    turns = transform(parsed, lambda t: concat(t.role, newline, t.text, newline))
    masked = transform(
        "loss_spans", lambda s: substring(formatted, s.start + 1, s.length)
    )
    decoded = parts.withColumns(
        {"turns": turns, "masked": transform(masked, template.unescape)}
    )

    def concat_parts(col_name: str) -> Column:
        ordered = sort_array(collect_list(struct(isnull("part"), "part", col_name)))
        return array_join(flatten(ordered[col_name]), "")

    return decoded.groupBy("conv_id").agg(
        F.sum(size("turns")).alias("n_turns"),
        sha2(concat_parts("turns"), 256).alias("turns_sha256"),
        F.sum(F.length(array_join("masked", ""))).alias("loss_chars"),
        sha2(concat_parts("masked"), 256).alias("loss_sha256"),
        F.sum(F.length(formatted)).alias("formatted_chars"),
        F.sum("escaped_turns").alias("escaped_turns"),
    )


def _turn_struct(role: Column, text: Column) -> Column:
    return struct(role.alias("role"), text.alias("text"))


def _escape_char(char: str) -> str:
    return f"&#{ord(char)};"
