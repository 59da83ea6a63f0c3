"""Silver-layer cleaning rules and data quality reports for vendor data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from barloom.functions.values import quoted
from barloom.operators.dedupe import SERIES_KEY

PRICES = ("open", "high", "low", "close")
MEASURES = (*PRICES, "volume")

# SQL predicates for the rules; values must be finite or NaN. NaN sorts above every number, so a
# NaN low with a finite high also counts as an invalid range.
_INVALID_PRICE_RANGE = "high < low OR low < 0"
_NEGATIVE_VOLUME = "volume < 0"
_NAN, _INFINITY = "double('NaN')", "double('inf')"


def _finite_or_nan(df: DataFrame) -> DataFrame:
    doubles = {name: quoted(name) for name, dtype in df.dtypes if dtype == "double"}
    return df.withColumns(
        {
            name: F.expr(f"if(abs({x}) < {_INFINITY}, {x}, {_NAN})")
            for name, x in doubles.items()
        }
    )


def _any_measure(predicate: str) -> str:
    """Build SQL that checks if any measure satisfies ``predicate``; ``{0}`` is the column name."""
    return " OR ".join(map(predicate.format, MEASURES))


def clean(df: DataFrame) -> DataFrame:
    """Replace invalid values with NaN. No rows are dropped, so no gaps are introduced.

    1. Null and infinite values in every double column become NaN.
    2. All prices become NaN if the high is below the low, the low is negative, or the low
       is NaN while the high is not.
    3. A negative volume becomes NaN.

    Rule 2 requires a numeric high and low, and rule 3 a numeric volume. Numeric prices and volumes
    are cast to double so that they can hold NaN. Cleaning is idempotent.
    """
    dtypes = {field.name: field.dataType for field in df.schema}
    numeric_cols = [
        name for name in MEASURES if isinstance(dtypes.get(name), NumericType)
    ]
    if cols_to_cast := [
        name for name in numeric_cols if dtypes[name].typeName() != "double"
    ]:
        df = df.withColumns({name: F.col(name).cast("double") for name in cols_to_cast})
    rule_by_col: dict[str, str] = {}
    if "high" in numeric_cols and "low" in numeric_cols:
        rule_by_col |= {
            name: _INVALID_PRICE_RANGE for name in PRICES if name in numeric_cols
        }
    if "volume" in numeric_cols:
        rule_by_col["volume"] = _NEGATIVE_VOLUME
    return _finite_or_nan(df).withColumns(
        {
            name: F.expr(f"if({rule}, {_NAN}, {name})")
            for name, rule in rule_by_col.items()
        }
    )


def quality_report(deliveries: DataFrame) -> DataFrame:
    """Count deliveries, distinct minutes and minutes that violate each cleaning rule, per symbol.

    Rules are evaluated on a minute's first delivery, and a minute may violate several rules.
    """
    minutes = deliveries.groupBy(*SERIES_KEY).agg(
        F.count("*").alias("deliveries"),
        *(F.min_by(name, "ingested_at").alias(name) for name in MEASURES),
    )
    raw_value_flags = {
        "infinite": F.expr(_any_measure(f"abs({{0}}) <=> {_INFINITY}")),
        "missing": F.expr(_any_measure("{0} IS NULL OR isnan({0})")),
    }
    violations = {
        "n_infinite": "infinite",
        "n_missing": "missing",
        "n_invalid_prices": _INVALID_PRICE_RANGE,
        "n_negative_volume": _NEGATIVE_VOLUME,
    }
    checks = {**violations, "n_clean": f"NOT ({' OR '.join(violations.values())})"}
    return (
        _finite_or_nan(minutes.withColumns(raw_value_flags))
        .groupBy("symbol")
        .agg(
            F.sum("deliveries").alias("n_deliveries"),
            F.count("*").alias("n_minutes"),
            *(
                F.expr(f"count_if({predicate}) AS {name}")
                for name, predicate in checks.items()
            ),
        )
    )


def find_revisions(deliveries: DataFrame) -> DataFrame:
    """Return the minutes whose latest delivery differs from the first (stored) delivery.

    ``repairs`` is true where the vendor has since replaced an invalid candle with a valid one.
    """
    candle = F.struct(*MEASURES)
    revised = (
        deliveries.groupBy(*SERIES_KEY)
        .agg(
            F.min_by(candle, "ingested_at").alias("stored"),
            F.max_by(candle, "ingested_at").alias("latest"),
            F.max("ingested_at").alias("last_delivered_at"),
        )
        .filter("stored != latest")
    )
    is_valid = ~F.expr(_any_measure("isnan({0})"))
    for version in ("stored", "latest"):
        cleaned = clean(revised.select("*", f"{version}.*"))
        revised = cleaned.withColumn(f"{version}_is_sound", is_valid).drop(*MEASURES)
    return revised.selectExpr(
        *SERIES_KEY,
        "last_delivered_at",
        "stored.close AS stored_close",
        "latest.close AS latest_close",
        "latest_is_sound AND NOT stored_is_sound AS repairs",
    )
