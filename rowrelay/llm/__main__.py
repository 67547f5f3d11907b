"""Command-line interface for running corpus plans: ``python -m rowrelay.llm PLAN FOLDER OUTPUT``."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from rowrelay.config import new_session
from rowrelay.llm.plans import PLANS


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(
        prog="rowrelay.llm", description="Prepare a corpus for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="PLAN")
    for plan in PLANS:
        subparser = subparsers.add_parser(
            plan.__name__, help=plan.__doc__.splitlines()[0], description=plan.__doc__
        )
        subparser.set_defaults(plan=plan)
        subparser.add_argument("folder", help="the folder with the input tables")
        subparser.add_argument("output", help="a new folder for the result, as Parquet")
    args = parser.parse_args(argv)
    args.plan(new_session({}), args.folder).write.parquet(args.output)


if __name__ == "__main__":
    main()
