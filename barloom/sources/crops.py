"""Official crop statistics: planted acreage, weekly progress and county yields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.functions.parsing import (
    grouped_number,
    iso_date,
    empty_to_null,
    number,
    strip,
)
from barloom.functions.values import finite_or_nan, finite_or_null
from barloom.sources.json_bodies import json_object_schema, parse_json_records
from barloom.sources.payloads import (
    ENVELOPE_COLUMNS,
    feed_payloads,
    deduplicate_records,
)

ACREAGE_FEED = "acreage"
PROGRESS_FEED = "crop_progress"
YIELD_FEED = "crop_yield"
FEEDS = (ACREAGE_FEED, PROGRESS_FEED, YIELD_FEED)
FIRST_ACREAGE_YEAR = 2010

# The month and day on which each crop's acreage is published, always at 16:00 UTC.
_RELEASE_DAYS = {
    ("WHEAT", "WINTER"): "01-12",
    ("WHEAT", "SPRING, (EXCL DURUM)"): "06-30",
    ("WHEAT", "DURUM"): "06-30",
    ("CORN", "ALL"): "06-30",
    ("SOYBEANS", "ALL"): "06-30",
}
_DEFAULT_RELEASE_DAY = "07-01"
_RELEASE_TIME = "16:00:00Z"


def decode_reports(responses: DataFrame, feed: str, *fields: str) -> DataFrame:
    """Parse envelope columns, ``state_code`` and ``year``, plus ``Value`` and ``fields`` as text."""
    schema = json_object_schema("state_alpha", "year", "Value", *fields)
    return parse_json_records(feed_payloads(responses, feed), ["data"], schema).select(
        *ENVELOPE_COLUMNS,
        empty_to_null(F.col("record.state_alpha")).alias("state_code"),
        F.col("record.year").try_cast("int").alias("year"),
        *(F.col("record")[field].alias(field) for field in ("Value", *fields)),
    )


def _released_at(commodity: Column, crop_class: Column, year: Column) -> Column:
    release_day_cases = (
        F.when((commodity == commodity_name) & (F.upper(crop_class) == class_name), day)
        for (commodity_name, class_name), day in _RELEASE_DAYS.items()
    )
    day = F.coalesce(*release_day_cases, F.lit(_DEFAULT_RELEASE_DAY))
    return F.format_string(f"%04d-%s {_RELEASE_TIME}", year, day).try_cast("timestamp")


def decode_acreage(
    responses: DataFrame, *, first_year: int = FIRST_ACREAGE_YEAR, last_year: int
) -> DataFrame:
    """Decode annual planted acres per state and crop, with the publication time as ``ts``.

    Forecasts and other partial-year values get a null ``year``, which marks them for rejection.
    Withheld values become NaN.
    """
    records = decode_reports(
        responses, ACREAGE_FEED, "class_desc", "reference_period_desc"
    )
    year = F.col("year")
    has_annual_value = (F.col("reference_period_desc") == "YEAR") & F.col(
        "Value"
    ).isNotNull()
    return records.select(
        *ENVELOPE_COLUMNS,
        "state_code",
        F.upper("subject").alias("commodity"),
        F.coalesce(strip(empty_to_null(F.col("class_desc"))), F.lit("ALL")).alias(
            "class_desc"
        ),
        F.when(has_annual_value & year.between(first_year, last_year), year).alias(
            "year"
        ),
        finite_or_nan(grouped_number(F.col("Value"))).alias("planted_acres"),
    ).withColumn("ts", _released_at(F.col("commodity"), F.col("class_desc"), year))


def weekly_progress(responses: DataFrame, crop: str = "WINTER") -> DataFrame:
    """Return the first reported percentage of a crop at each stage, per state and week.

    ``crop`` is a case-sensitive substring of the description. Invalid percentages become null.
    """
    records = decode_reports(responses, PROGRESS_FEED, "short_desc", "week_ending")
    stages = records.filter(F.col("short_desc").contains(crop)).withColumns(
        {
            "week_ending": iso_date(F.col("week_ending")),
            "pct": finite_or_null(number(strip(F.col("Value")))),
        }
    )
    keys = ("state_code", "year", "short_desc", "week_ending")
    return deduplicate_records(stages.drop("Value"), keys).select(*keys, "pct")


def county_yields(responses: DataFrame, crop: str = "WINTER") -> DataFrame:
    """Return a crop's first valid reported yield per county and year, in bushels per acre."""
    yields = (
        decode_reports(responses, YIELD_FEED, "short_desc", "county_name")
        .filter(F.col("short_desc").contains(crop))
        .select(
            *ENVELOPE_COLUMNS,
            "state_code",
            empty_to_null(F.col("county_name")).alias("county"),
            "year",
            finite_or_null(grouped_number(F.col("Value"))).alias("yield_bu_acre"),
        )
        .filter(F.col("yield_bu_acre").isNotNull())
    )
    return deduplicate_records(yields, ("state_code", "county", "year")).drop(
        "ingested_at"
    )
