"""Specs for the tables maintained by the built-in jobs.

Each partition holds a month or a year of all symbols, so low-frequency series avoid small files
and a streaming micro-batch adds one file rather than one per symbol. ``Lake`` can optionally
partition by symbol too.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from barloom.functions.time import HOUR, Timeframe
from barloom.storage.layout import BY_MONTH, BY_YEAR, TableSpec

BRONZE = "bronze"
SILVER = "silver"
GOLD = "gold"
AUDIT = "audit"
MODELS = "models"
# Layer for internal state that jobs persist between runs.
WORK = "work"

_SERIES_KEY_DDL = "symbol string, ts timestamp"
_PRICES_DDL = "open double, high double, low double, close double"
_GAS_AVERAGES_DDL = "avg_gas double, avg_time double, avg_tx double"
_INGESTED_AT_DDL = "ingested_at timestamp"
# Lets streaming jobs trace a row to its poll; ``payload_id`` is null for rows from other sources.
_POLL_METADATA_DDL = f"{_INGESTED_AT_DDL}, payload_id long"

# Streaming jobs set ``filled``: true for a backfilled minute, false for one from the live feed.
BRONZE_EXCHANGE = TableSpec(
    BRONZE,
    "exchange",
    f"{_SERIES_KEY_DDL}, ts_close timestamp, {_PRICES_DDL}, volume double, {_INGESTED_AT_DDL}, filled boolean",
)
SILVER_EXCHANGE = replace(BRONZE_EXCHANGE, layer=SILVER, tracked=True)

_QUOTE_DDL = f"{_SERIES_KEY_DDL}, {_PRICES_DDL}, volume double, spread_open double, spread_close double, {_INGESTED_AT_DDL}"
# Parent of the per-vendor quote tables, so that a single write can cover multiple vendors.
BRONZE_QUOTES = TableSpec(
    BRONZE,
    "quotes",
    f"vendor string, {_QUOTE_DDL}",
    keys=("vendor", "symbol", "ts"),
    layout=("vendor", *BY_MONTH),
    tracked=True,
)


def bronze_quotes_spec(vendor: str) -> TableSpec:
    """Return the table spec for one quote vendor's mid-price bars."""
    return TableSpec(BRONZE, vendor, _QUOTE_DDL, part_of=BRONZE_QUOTES, tracked=True)


BRONZE_BROKER = bronze_quotes_spec("broker")
BRONZE_DATAFEED = bronze_quotes_spec("datafeed")
SILVER_SPLICED = TableSpec(
    SILVER,
    "spliced",
    f"{_SERIES_KEY_DDL}, {_PRICES_DDL}, {_POLL_METADATA_DDL}",
    tracked=True,
)

BRONZE_MACRO = TableSpec(
    BRONZE,
    "macro",
    f"{_SERIES_KEY_DDL}, value double, {_INGESTED_AT_DDL}",
    layout=BY_YEAR,
)
SILVER_MACRO = replace(BRONZE_MACRO, layer=SILVER, tracked=True)

BRONZE_WEATHER = TableSpec(
    BRONZE,
    "weather",
    f"{_SERIES_KEY_DDL}, temp_max double, temp_min double, precip double, wind_speed_max double, {_INGESTED_AT_DDL}",
    layout=BY_YEAR,
)
SILVER_WEATHER = replace(BRONZE_WEATHER, layer=SILVER)
SILVER_SEASONAL_STRESS = TableSpec(
    SILVER,
    "seasonal_stress",
    "state_code string, ts timestamp, precip_30d double, precip_90d double, "
    "climatology double, stress double",
    keys=("state_code", "ts"),
    layout=BY_YEAR,
)

BRONZE_ACREAGE = TableSpec(
    BRONZE,
    "acreage",
    "state_code string, commodity string, class_desc string, year int, ts timestamp, "
    f"planted_acres double, {_INGESTED_AT_DDL}",
    keys=("state_code", "commodity", "class_desc", "year"),
    layout=BY_YEAR,
)
SILVER_ACREAGE = replace(BRONZE_ACREAGE, layer=SILVER)

BRONZE_GAS_HISTORY = TableSpec(
    BRONZE,
    "gas_history",
    f"{_SERIES_KEY_DDL}, {_PRICES_DDL}, {_INGESTED_AT_DDL}",
    layout=BY_YEAR,
)
BRONZE_GAS_SNAPSHOTS = TableSpec(
    BRONZE,
    "gas_snapshots",
    f"{_SERIES_KEY_DDL}, price double, {_GAS_AVERAGES_DDL}, {_POLL_METADATA_DDL}",
    tracked=True,
)
SILVER_GAS = TableSpec(
    SILVER,
    "gas",
    f"{_SERIES_KEY_DDL}, {_PRICES_DDL}, {_GAS_AVERAGES_DDL}, {_INGESTED_AT_DDL}",
    layout=BY_YEAR,
    tracked=True,
)

BRONZE_PIXELS = TableSpec(
    BRONZE,
    "pixels",
    "area_id long, scene_id long, scene_date date, y int, x int, red int, nir int, scl int",
    keys=("scene_date", "area_id", "scene_id", "y", "x"),
    time="scene_date",
)
SILVER_LAND_COVER = TableSpec(
    SILVER,
    "land_cover",
    "area_id long, crop_year int, first_day date, y int, x int, crop_class int",
    keys=("crop_year", "area_id", "y", "x"),
    layout=BY_YEAR,
    time="first_day",
)
SILVER_VEGETATION = TableSpec(
    SILVER,
    "vegetation",
    "area_id long, scene_date date, ndvi double, n_pixels long",
    keys=("scene_date", "area_id"),
    layout=BY_YEAR,
    time="scene_date",
)
GOLD_CROP_CURVES = replace(
    SILVER_VEGETATION,
    layer=GOLD,
    name="crops/curves",
    columns="area_id long, scene_date date, ndvi_crop double, ndvi_core double, "
    "headed_date date, harvested_date date",
)
GOLD_CROP_ANOMALY = TableSpec(
    GOLD,
    "crops/anomaly",
    "area_id long, day date, season int, season_day int, current_ndvi double, "
    "baseline_ndvi double, anomaly double",
    keys=("day", "area_id"),
    layout=BY_YEAR,
    time="day",
)
GOLD_CROP_HARVESTS = TableSpec(
    GOLD,
    "crops/harvests",
    "area_id long, season int, first_day date, state_code string, county string, "
    "peak_ndvi double, yield_bu_acre double",
    keys=("season", "area_id"),
    layout=BY_YEAR,
    time="first_day",
)

VENDOR_OFFSETS = TableSpec(
    AUDIT,
    "vendor_offsets",
    "symbol string, measured_at timestamp, n_overlap long, median_offset double, "
    "mean_offset double",
    keys=("measured_at", "symbol"),
    layout=BY_YEAR,
    time="measured_at",
)
# Histogram of close price differences between the two vendors, per symbol and month.
VENDOR_DIFFERENCES = TableSpec(
    WORK,
    "vendor_differences",
    f"{_SERIES_KEY_DDL}, diff double, n long",
    keys=("symbol", "ts", "diff"),
)
# Datafeed files that arrived before their day (``ts``) could be stored in full.
PENDING_DAY_FILES = TableSpec(
    WORK,
    "pending_day_files",
    f"{_SERIES_KEY_DDL}, file_id long, file_path string, received_at timestamp, content binary",
    keys=("symbol", "ts", "file_id", "file_path"),
)
# Per symbol, the first and latest candle accepted by the streaming job that publishes revisions.
PUSHED_HIGH_WATER_MARKS = TableSpec(
    WORK, "pushed_reach", f"{_SERIES_KEY_DDL}, last_ts timestamp", layout=BY_YEAR
)
# The polling equivalent: the last completed minute as of a symbol's first and latest page.
POLLED_HIGH_WATER_MARKS = replace(PUSHED_HIGH_WATER_MARKS, name="polled_reach")


def pending_records_spec(job_name: str, keys: Sequence[str]) -> TableSpec:
    """Return the table spec for records that a job decoded before they were due."""
    return TableSpec(WORK, f"waiting/{job_name}", keys=("due_at", *keys), time="due_at")


def unreadable_payloads_spec(source: str) -> TableSpec:
    """Return the audit table spec for a source's undecodable payloads, which may be refetched."""
    return TableSpec(
        AUDIT,
        f"unreadable/{source}",
        f"payload_id long, subject string, {_INGESTED_AT_DDL}",
        keys=("ingested_at", "payload_id", "subject"),
        time="ingested_at",
    )


_FITTED_MODEL_DDL = (
    "trained_at timestamp, intercept double, weights array<double>, n_train long, n_test long, "
    "positive_rate double, train_accuracy double, test_accuracy double"
)
DIRECTION_MODELS = TableSpec(
    MODELS,
    "direction",
    _FITTED_MODEL_DDL,
    keys=("trained_at",),
    layout=BY_YEAR,
    time="trained_at",
)
DIRECTION_MODELS_BY_SYMBOL = replace(
    DIRECTION_MODELS,
    name="direction_by_symbol",
    columns=f"symbol string, {_FITTED_MODEL_DDL}, converged boolean",
    keys=("trained_at", "symbol"),
)


def gold(name: str, timeframe: Timeframe | str) -> TableSpec:
    """Return the gold table spec for a strategy's bars and features at one timeframe."""
    timeframe = Timeframe(timeframe)
    partition_layout = BY_MONTH if timeframe.length < HOUR else BY_YEAR
    return TableSpec(
        GOLD, f"{name}/{timeframe.value}", layout=partition_layout, bucketed=True
    )


def published_revisions_spec(gold_spec: TableSpec) -> TableSpec:
    """Return the audit table spec for all published revisions of a gold table's bars."""
    keys = (*gold_spec.keys, "revision")
    return TableSpec(
        AUDIT, f"publications/{gold_spec.name}", keys=keys, layout=gold_spec.layout
    )


_DECLARED_TABLES = (
    BRONZE_EXCHANGE,
    BRONZE_QUOTES,
    BRONZE_BROKER,
    BRONZE_DATAFEED,
    BRONZE_MACRO,
    BRONZE_WEATHER,
    BRONZE_ACREAGE,
    BRONZE_GAS_HISTORY,
    BRONZE_GAS_SNAPSHOTS,
    BRONZE_PIXELS,
    SILVER_EXCHANGE,
    SILVER_SPLICED,
    SILVER_MACRO,
    SILVER_WEATHER,
    SILVER_SEASONAL_STRESS,
    SILVER_ACREAGE,
    SILVER_GAS,
    SILVER_LAND_COVER,
    SILVER_VEGETATION,
    GOLD_CROP_CURVES,
    GOLD_CROP_ANOMALY,
    GOLD_CROP_HARVESTS,
    VENDOR_OFFSETS,
    DIRECTION_MODELS,
    DIRECTION_MODELS_BY_SYMBOL,
)


def find(layer: str, name: str) -> TableSpec | None:
    """Return the built-in table spec with this layer and name, or None if there is no match."""
    return next(
        (spec for spec in _DECLARED_TABLES if (spec.layer, spec.name) == (layer, name)),
        None,
    )
