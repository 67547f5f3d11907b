"""The command line: ``python -m rowrelay --config FILE COMMAND``, or ``spark-submit rowrelay/__main__.py ...``."""

from __future__ import annotations

import logging
from argparse import ArgumentParser
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from rowrelay import commands
from rowrelay.config import load_config, new_session
from rowrelay.functions.month_files import COLOURS
from rowrelay.jobs.loading import USER_EMAIL_TEMPLATE
from rowrelay.storage.upkeep import GRACE_SECONDS


def main(arguments: Sequence[str] | None = None) -> int:
    """Run a command. The status is 1 if a check found a fault, and 2 if the arguments or settings are wrong."""
    parser = _build_parser()
    options = vars(parser.parse_args(arguments))
    command = options.pop("command")
    config_path = options.pop("config")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("rowrelay").setLevel(logging.INFO)
    if not config_path and command is not commands.plan:
        parser.error("this command needs --config")
    try:
        config = load_config(config_path) if config_path else None
        return (
            command(new_session(config.spark if config else {}), config, **options) or 0
        )
    except (ValueError, FileNotFoundError, FileExistsError) as error:
        parser.error(str(error))


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="rowrelay", description="Change-data replication on Spark."
    )
    parser.add_argument(
        "--config", help="YAML or JSON settings; config/taxi.yml shows every entry"
    )
    choices = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Callable[..., int | None], *positional: str) -> ArgumentParser:
        own = choices.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
        )
        own.set_defaults(command=command)
        for name in positional:
            own.add_argument(name)
        return own

    replicate = add(commands.replicate)
    replicate.add_argument("datasets", nargs="*", help="default: all")
    replicate.add_argument(
        "--once",
        action="store_true",
        help="end when the messages sent so far are applied",
    )
    replicate.add_argument(
        "--take-over",
        metavar="FOLDER",
        help="start where the checkpoints in this folder committed",
    )

    watch = add(commands.watch)
    watch.add_argument("view", choices=commands.VIEWS)
    watch.add_argument("path", help="where the result and its checkpoint are kept")
    watch.add_argument(
        "--once", action="store_true", help="catch up, show the result and end"
    )

    land = add(commands.land)
    land.add_argument("published", help="the folder with the publisher's month files")
    land.add_argument("landing", help="the folder to land them in")
    land.add_argument("--colour", choices=COLOURS, required=True)
    land.add_argument(
        "--months",
        required=True,
        help="months and ranges, such as 2023-10..2023-12,2024-02",
    )
    land.add_argument(
        "--force", action="store_true", help="replace months that were landed before"
    )

    load = add(commands.load, "dataset", "landing")
    load.add_argument("files", nargs="*", help="names of landed files; default: all")
    load.add_argument(
        "--again", action="store_true", help="also load files that were loaded before"
    )

    add(commands.ingest, "inbox", "path").add_argument(
        "--once", action="store_true", help="end when the inbox is read"
    )

    insert_users = add(commands.insert_users, "dataset")
    insert_users.add_argument("--count", type=int, default=10_000)
    insert_users.add_argument("--batch-size", type=int, default=1000)
    insert_users.add_argument(
        "--email",
        default=USER_EMAIL_TEMPLATE,
        help="the address, with %%d for the user's number",
    )

    delete_range = add(commands.delete_range, "dataset")
    delete_range.add_argument("--start", type=int, default=1)
    delete_range.add_argument("--end", type=int, default=100_000)

    maintain = add(commands.maintain, "dataset")
    maintain.add_argument("--forget-deletes-before", type=_instant, metavar="TIME")

    add(commands.leftovers, "dataset", "output").add_argument(
        "--grace-hours", type=float, default=GRACE_SECONDS / 3600
    )
    add(commands.erase, "dataset", "folder").add_argument(
        "copy_topics", nargs="*", help="topics that copy its rows"
    )
    add(commands.seed, "dataset", "rows")
    add(commands.export, "folder")
    add(commands.unify, "published", "output")
    add(commands.roll_back, "dataset").add_argument("since", type=_instant)
    add(commands.peek).add_argument("--limit", type=int, default=50)
    add(commands.plan, "name", "folder").add_argument(
        "--output", help="write the result to this new Parquet folder"
    )
    for command in (
        commands.snapshot,
        commands.backfill,
        commands.resync,
        commands.repair,
        commands.show,
    ):
        add(command, "dataset")
    for command in (commands.health, commands.reconcile, commands.progress):
        add(command)
    return parser


def _instant(text: str) -> datetime:
    """An ISO-8601 date or time, in UTC unless it names a zone."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)
