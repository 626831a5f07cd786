"""Run the ingestion jobs, live views, repairs and reports from the command line."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser
from collections.abc import Callable, Sequence

from tallygate.cli import commands, options
from tallygate.plans import all_plans
from tallygate.session import build_session
from tallygate.sources.subscription import GATEWAY_CONSUMERS
from tallygate.workspace import scratch_scope


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tallygate").setLevel(logging.INFO)
    with scratch_scope():
        args.handler(build_session(f"tallygate-{args.command}"), args)


def build_parser() -> ArgumentParser:
    """One subcommand per function in `commands`, described by that function's docstring."""
    parser = ArgumentParser(prog="tallygate", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def command(handler: Callable, *option_groups: Callable) -> ArgumentParser:
        name = handler.__name__.replace("_", "-")
        summary = inspect.getdoc(handler)
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(handler=handler)
        for add_options in option_groups:
            add_options(subparser)
        return subparser

    stream = (options.add_stream, options.add_dialect, options.add_target)
    command(commands.ingest_activity, *stream, options.add_rollup)
    gateway = command(commands.ingest_gateway, *stream, options.add_rollup)
    gateway.add_argument(
        "--only",
        nargs="+",
        choices=GATEWAY_CONSUMERS,
        default=GATEWAY_CONSUMERS,
        help="fill only these tables",
    )

    command(commands.follow, *stream).add_argument("view", choices=commands.VIEWS)

    over_archive = (options.add_archive, options.add_dialect, options.add_target)
    command(commands.backfill_responses, *over_archive)
    command(commands.rebuild_calls, *over_archive)
    catch_up = command(commands.catch_up_calls, *over_archive)
    catch_up.add_argument(
        "--log", default="catch_up_log", help="table of the finished days"
    )
    dead_letters = command(commands.collect_dead_letters, *over_archive)
    dead_letters.add_argument(
        "--activity-archive", required=True, help="the other feed's archive"
    )

    over_period = (options.add_period, options.add_target)
    command(commands.fill_columns, *over_period)
    command(commands.replay_catalogue, *over_period)
    command(commands.refresh_rollup, *over_period).add_argument(
        "table", choices=commands.ROLLUPS
    )
    command(commands.compact, *over_period).add_argument(
        "table", choices=commands.TABLES
    )
    command(commands.migrate, options.add_target)

    report = command(commands.report, options.add_report)
    report.add_argument(
        "plan", choices=sorted(all_plans()), metavar="plan", help="%(choices)s"
    )
    return parser
