"""Macroeconomic series, with each observation timestamped at its release time."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.functions.parsing import iso_date, number
from barloom.functions.values import finite_or_nan
from barloom.sources.json_bodies import json_object_schema, parse_json_records
from barloom.sources.payloads import ENVELOPE_COLUMNS, feed_payloads

FEED = "macro"
FIRST_DAY = date(2010, 1, 1)


@dataclass(frozen=True)
class ReleaseTime:
    """The wall-clock time at which a day's observation is published."""

    time_of_day: str = "16:30"
    zone: str = "America/New_York"

    def __post_init__(self) -> None:
        if not re.fullmatch(r"([01]?\d|2[0-3]):[0-5]\d", self.time_of_day):
            raise ValueError(
                f"the release time must be HH:MM, not {self.time_of_day!r}"
            )

    def on(self, day: Column) -> Column:
        """Return the release timestamp for ``day``, accounting for daylight saving time."""
        hour, minute = map(int, self.time_of_day.split(":"))
        time_parts = [F.lit(value) for value in (hour, minute, 0, self.zone)]
        return F.make_timestamp(
            F.year(day), F.month(day), F.dayofmonth(day), *time_parts
        )


AFTER_MARKET_CLOSE = ReleaseTime()


def decode_releases(
    responses: DataFrame,
    *,
    first_day: date = FIRST_DAY,
    last_day: date = date.max,
    release: ReleaseTime = AFTER_MARKET_CLOSE,
) -> DataFrame:
    """Decode observations dated ``first_day`` through ``last_day``; missing values become NaN.

    Timestamps use the release time, since midnight would introduce look-ahead bias in backtests.
    """
    observations = parse_json_records(
        feed_payloads(responses, FEED),
        ["observations"],
        json_object_schema("date", "value"),
    ).select(
        *ENVELOPE_COLUMNS,
        iso_date(F.col("record.date")).alias("day"),
        number(F.col("record.value")).alias("value"),
    )
    day = F.col("day")
    return observations.select(
        *ENVELOPE_COLUMNS,
        F.col("subject").alias("symbol"),
        F.when(day.between(first_day, last_day), release.on(day)).alias("ts"),
        finite_or_nan("value").alias("value"),
    )
