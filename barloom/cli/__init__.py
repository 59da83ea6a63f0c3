"""Command-line interface: ``python -m barloom --lake DIR --landing DIR <command>``."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from itertools import islice

from pyspark.sql import DataFrame

from barloom.cli.arguments import build_parser
from barloom.cli.commands import Commands
from barloom.functions.values import column
from barloom.session import build_session
from barloom.storage import Lake

_ALIGNED_ROWS = 1_000


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, and print its result or write it to ``--output``."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("barloom").setLevel(logging.INFO)
    layout = {"symbol_folders": options.symbol_folders, "buckets": options.buckets}
    lake = Lake(build_session(options.master), options.lake, **layout)
    result = options.method(Commands(lake, options))
    if result is None:
        return
    if options.output:
        result.write.parquet(options.output)
    else:
        print_all_rows(result)


def print_all_rows(result: DataFrame) -> None:
    """Print every row without truncation, fetching one partition at a time."""
    string_df = result.select(*(column(name).cast("string") for name in result.columns))
    rows = (
        ["NULL" if cell is None else cell for cell in row]
        for row in string_df.toLocalIterator()
    )
    batch = [result.columns, *islice(rows, _ALIGNED_ROWS)]
    while batch:
        widths = [
            max(map(len, cells)) for cells in zip(result.columns, *batch, strict=True)
        ]
        for row in batch:
            print("  ".join(map(str.ljust, row, widths)).rstrip())
        batch = list(islice(rows, _ALIGNED_ROWS))
