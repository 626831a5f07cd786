"""CLI option groups, each followed by the functions that build objects from its arguments."""

from __future__ import annotations

import os
from argparse import ArgumentParser, Namespace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tallygate.model.events import STANDARD_DIALECT, Dialect
from tallygate.operators.time_spans import TimeSpans
from tallygate.sinks.parquet import Partitioning
from tallygate.sinks.target import Target
from tallygate.sources.archive import ArchiveSource
from tallygate.sources.kafka import KafkaDump, KafkaSource
from tallygate.sources.subscription import MessageSource, Subscription
from tallygate.streaming.runner import PERIODIC, Trigger

# JDBC properties are read from environment variables to keep credentials out of `ps` output.
DATABASE_ENVIRONMENT = {
    "user": "TALLYGATE_DB_USER",
    "password": "TALLYGATE_DB_PASSWORD",
    "driver": "TALLYGATE_DB_DRIVER",
}

_KAFKA_SCHEME = "kafka://"
_DUMP_SCHEME = "kafka-dump:"


def add_stream(parser: ArgumentParser) -> None:
    add = parser.add_argument_group("stream").add_argument
    add(
        "--source",
        required=True,
        help=f"{_KAFKA_SCHEME}HOSTS, {_DUMP_SCHEME}PATH or an archive",
    )
    add("--checkpoint", required=True, help="folder for the job's progress")
    add(
        "--start",
        help="Kafka: latest (default), earliest or JSON offsets; archive: an ISO time",
    )
    add(
        "--kafka-option",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="reader option",
    )
    add(
        "--files-per-batch",
        type=int,
        metavar="N",
        help="most archive files in one batch",
    )
    add("--topics", help="comma-separated topic names")
    add(
        "--pattern",
        help="regular expression for whole topic names, if --topics isn't given",
    )
    add("--group", help="consumer group")
    add(
        "--every",
        type=int,
        default=PERIODIC.seconds,
        metavar="SECONDS",
        help="trigger interval",
    )
    add("--once", action="store_true", help="stop when the available input is used up")


def source(args: Namespace) -> MessageSource:
    if args.source.startswith(_KAFKA_SCHEME):
        kafka_options = _parse_key_value_pairs(args.kafka_option)
        return KafkaSource(
            args.source.removeprefix(_KAFKA_SCHEME),
            args.start or "latest",
            kafka_options,
        )
    if args.source.startswith(_DUMP_SCHEME):
        return KafkaDump(args.source.removeprefix(_DUMP_SCHEME))
    return ArchiveSource(
        args.source,
        args.start and _parse_iso_datetime(args.start),
        args.files_per_batch,
    )


def build_subscription(args: Namespace, default: Subscription) -> Subscription:
    topics = args.topics or (None if args.pattern else default.topics)
    return Subscription(
        args.group or default.group, topics, args.pattern or default.pattern
    )


def trigger(args: Namespace) -> Trigger:
    return Trigger(args.every, args.once)


def add_archive(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--archive", required=True, help="Parquet archive of gateway messages"
    )


def archive(spark: SparkSession, args: Namespace) -> DataFrame:
    return ArchiveSource(args.archive).read(spark)


def add_target(parser: ArgumentParser) -> None:
    add = parser.add_argument_group("target").add_argument
    add("--target", required=True, help="a folder, jdbc:... or catalog:NAMESPACE")
    add("--daily", action="store_true", help="a Parquet folder per day, not per hour")
    add(
        "--rename",
        action="append",
        default=[],
        metavar="TABLE=NAME",
        help="a table's own name",
    )


def target(spark: SparkSession, args: Namespace) -> Target:
    settings = {
        name: os.environ.get(env_var) for name, env_var in DATABASE_ENVIRONMENT.items()
    }
    properties = {name: value for name, value in settings.items() if value is not None}
    partitioning = Partitioning.DAILY if args.daily else None
    return Target(
        spark,
        args.target,
        partitioning,
        _parse_key_value_pairs(args.rename),
        properties,
    )


def add_period(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--start",
        required=True,
        type=_parse_iso_datetime,
        help="ISO date or time, included",
    )
    parser.add_argument(
        "--end",
        required=True,
        type=_parse_iso_datetime,
        help="ISO date or time, excluded",
    )


def build_time_range(args: Namespace) -> TimeSpans:
    return TimeSpans.between(args.start, args.end)


def add_dialect(parser: ArgumentParser) -> None:
    add = parser.add_argument_group("dialect").add_argument
    add(
        "--namespace",
        default=STANDARD_DIALECT.namespace,
        help="prefix of the event types",
    )
    add(
        "--keys",
        action="append",
        default=[],
        metavar="FIELD=KEY,...",
        help="the JSON keys of a field, as in data.tenant_id=tenant_id,tenantId",
    )


def dialect(args: Namespace) -> Dialect:
    keys = {
        field: names.split(",")
        for field, names in _parse_key_value_pairs(args.keys).items()
    }
    return Dialect(args.namespace, keys)


def add_rollup(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--rollup", action="store_true", help="keep the hourly rollups in step"
    )


def add_report(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--data-dir", required=True, help="folder of archives and stored tables"
    )
    parser.add_argument(
        "--output", help="new Parquet folder; without it the first rows are shown"
    )


def _parse_key_value_pairs(pairs: list[str]) -> dict[str, str]:
    return dict(pair.split("=", 1) for pair in pairs)


def _parse_iso_datetime(text: str) -> datetime:
    """Parse an ISO date or datetime, defaulting to UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)
