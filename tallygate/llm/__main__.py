"""Run one corpus query from the command line, and write its result as Parquet."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from tallygate.llm.plans import PLANS
from tallygate.session import build_session
from tallygate.workspace import scratch_scope


def main(argv: Sequence[str] | None = None) -> None:
    plans = {plan.__name__: plan for plan in PLANS}
    parser = ArgumentParser(prog="python -m tallygate.llm", description=__doc__)
    parser.add_argument("plan", choices=plans)
    parser.add_argument("--data-dir", required=True, help="folder of the corpus tables")
    parser.add_argument("--output", required=True, help="new Parquet folder")
    args = parser.parse_args(argv)
    with scratch_scope():
        result = plans[args.plan](
            build_session(f"tallygate-{args.plan}"), args.data_dir
        )
        result.write.parquet(args.output)


if __name__ == "__main__":
    main()
