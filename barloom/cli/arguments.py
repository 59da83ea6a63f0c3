"""The options of every command."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Callable, Collection
from datetime import UTC, datetime

from barloom.cli.commands import (
    BACKFILLS,
    LIVE_STRATEGIES,
    LOADERS,
    STRATEGIES,
    Commands,
)
from barloom.functions.time import Timeframe, utc
from barloom.storage.lake import BUCKETS
from barloom.storage.table import TARGET_FILE_BYTES
from barloom.streaming.runner import FLUSH_INTERVAL

# Adds the command that runs this method of ``Commands``, and returns its parser.
AddCommand = Callable[[Callable], ArgumentParser]


def build_parser() -> ArgumentParser:
    """The parser of the whole command line; it puts the method to run into ``method``."""
    parser = ArgumentParser(prog="barloom", description="Build and explore a lake.")
    parser.add_argument("--lake", required=True, help="the folder of the lake")
    parser.add_argument("--landing", help="the folder of the landed tables")
    parser.add_argument(
        "--clock", type=utc, default=datetime.now(UTC), help="ISO time; now"
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument(
        "--output", help="a new folder for the whole result, as Parquet"
    )
    parser.add_argument(
        "--symbol-folders",
        action="store_true",
        help="lay out new tables by symbol, year and month",
    )
    parser.add_argument(
        "--buckets",
        type=int,
        default=BUCKETS,
        help="folders of symbols per period in new gold",
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(method: Callable) -> ArgumentParser:
        summary = method.__doc__
        command = commands.add_parser(
            method.__name__, help=summary, description=summary
        )
        command.set_defaults(method=method)
        return command

    _add_batch_commands(add)
    _add_live_commands(add)
    _add_exploring_commands(add)
    return parser


def _add_batch_commands(add: AddCommand) -> None:
    for method in (Commands.crops, Commands.splice, Commands.sync):
        add(method)
    add(Commands.refresh).add_argument(
        "--rebuild", action="store_true", help="all gold, in full"
    )
    add(Commands.rasters).add_argument(
        "folder", help="it holds land_cover/<year>/<tile>.asc"
    )

    backfill = add(Commands.backfill)
    topup = add(Commands.topup)
    backfill.add_argument("source", choices=BACKFILLS)
    topup.add_argument(
        "source", nargs="?", choices=("quotes", "exchange"), default="quotes"
    )
    for command in (backfill, topup):
        command.add_argument(
            "--start", type=utc, default="2000-01-01", help="where history begins"
        )

    extent = _add_strategy_arguments(
        add(Commands.gold), STRATEGIES
    ).add_mutually_exclusive_group()
    extent.add_argument(
        "--update", action="store_true", help="rebuild only what has gone stale"
    )
    extent.add_argument(
        "--last-bar", action="store_true", help="add only the bar that just closed"
    )

    add(Commands.train).add_argument(
        "--by-symbol", action="store_true", help="one model for each"
    )
    compact = add(Commands.compact)
    compact.add_argument("--file-mb", type=int, default=TARGET_FILE_BYTES >> 20)
    compact.add_argument(
        "--since", type=utc, help="only the folders from then to the clock"
    )


def _add_live_commands(add: AddCommand) -> None:
    live = _add_strategy_arguments(add(Commands.live), LIVE_STRATEGIES)
    stream = add(Commands.stream)
    live.add_argument(
        "--warm-start", action="store_true", help="continue stored exchange gold"
    )
    live.add_argument(
        "--catch-up", action="store_true", help="first store what an outage missed"
    )
    live.add_argument(
        "--rebuild", action="store_true", help="first rebuild gold from silver"
    )
    live.add_argument(
        "--with-feeds", action="store_true", help="also load the overlays' feeds"
    )
    live.add_argument(
        "--revise", action="store_true", help="correct bars for late minutes"
    )
    stream.add_argument("feed", choices=LOADERS)
    for command in (live, stream):
        command.add_argument("--once", action="store_true", help="stop when caught up")
        command.add_argument(
            "--every", type=int, default=FLUSH_INTERVAL.seconds, help="seconds"
        )
        command.add_argument(
            "--files-per-batch", type=int, help="cut a backlog into pieces"
        )


def _add_exploring_commands(add: AddCommand) -> None:
    add(Commands.tables).add_argument(
        "--with-symbols", action="store_true", help="list them too"
    )
    add(Commands.health)
    extent = _add_table_arguments(add(Commands.extent))
    points = _add_table_arguments(add(Commands.points))
    for command in (extent, points):
        command.add_argument(
            "--series", help="the column that --symbols chooses from; symbol"
        )
        command.add_argument("--time", help="a column; the table's time")
    _add_table_arguments(add(Commands.gaps)).add_argument(
        "--timeframe", type=Timeframe, default="1m"
    )
    _add_table_arguments(add(Commands.profile)).add_argument(
        "--exact", action="store_true"
    )

    show = _add_table_arguments(add(Commands.show))
    show.add_argument("--columns", nargs="*", default=[])
    show.add_argument("--page", type=int, default=1)
    show.add_argument("--size", type=int, default=50)
    show.add_argument("--order-by", help="a column; the table's time")
    show.add_argument("--ascending", action="store_true")

    chart = _add_table_arguments(add(Commands.chart))
    for command in (chart, points):
        command.add_argument("--measures", nargs="+", default=["close"])
        command.add_argument(
            "--points", type=int, default=2_000, help="about so many per series"
        )
    chart.add_argument("--rebase", action="store_true", help="start every curve at 100")


def _add_strategy_arguments(
    command: ArgumentParser, names: Collection[str]
) -> ArgumentParser:
    command.add_argument("strategies", nargs="+", choices=names)
    command.add_argument(
        "--timeframe", type=Timeframe, help="instead of the strategy's own"
    )
    command.add_argument("--symbols", nargs="*", default=[], help="instead of all")
    return command


def _add_table_arguments(command: ArgumentParser) -> ArgumentParser:
    command.add_argument("table", help="such as silver/exchange or gold/momentum/5m")
    command.add_argument("--symbols", nargs="*", default=[])
    command.add_argument("--start", type=utc)
    command.add_argument("--end", type=utc)
    return command
