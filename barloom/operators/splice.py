"""Compare two vendors' prices and merge them into a single history.

Both inputs must have at most one row per symbol and timestamp.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.functions.values import (
    ColumnOrName,
    finite_or_null,
    is_finite,
    nan_to_null,
    null_to_nan,
)
from barloom.operators.cleaning import PRICES, clean
from barloom.operators.dedupe import (
    SERIES_KEY,
    Deduplicator,
    first_per_key,
    union_by_priority,
)
from barloom.operators.ranks import exact_median
from barloom.operators.slices import top_per_key
from barloom.session import broadcast_if_small, materialise_and_count


def join_overlapping_closes(primary: DataFrame, secondary: DataFrame) -> DataFrame:
    """Join both vendors' finite closes on symbol and time; ``diff`` is primary minus secondary."""

    def select_finite_closes(bars: DataFrame, alias: str) -> DataFrame:
        return bars.filter(is_finite("close")).select(
            *SERIES_KEY, F.col("close").alias(alias)
        )

    return (
        select_finite_closes(primary, "primary_close")
        .join(select_finite_closes(secondary, "secondary_close"), list(SERIES_KEY))
        .withColumn("diff", F.col("primary_close") - F.col("secondary_close"))
    )


def month_start(time: ColumnOrName) -> Column:
    """Truncate ``time`` to the month, the granularity of ``difference_counts``."""
    return F.date_trunc("month", time)


def difference_counts(primary: DataFrame, secondary: DataFrame) -> DataFrame:
    """Count the secondary vendor's rows as ``n``, grouped by symbol, month ``ts`` and ``diff``.

    Rows that ``join_overlapping_closes`` excludes are counted under NaN. Prices move in ticks, so
    the result is much smaller than the input. Months can be computed separately and unioned.
    """
    primary_closes = primary.select(*SERIES_KEY, F.col("close").alias("primary_close"))
    diff = null_to_nan(finite_or_null("primary_close") - finite_or_null("close"))
    return (
        secondary.join(primary_closes, list(SERIES_KEY), "left")
        .groupBy("symbol", month_start("ts").alias("ts"), diff.alias("diff"))
        .agg(F.count("*").alias("n"))
    )


def offsets_from_counts(counts: DataFrame) -> DataFrame:
    """Compute ``price_offsets`` from precomputed ``difference_counts``."""
    counts, _ = materialise_and_count(
        counts.select("symbol", nan_to_null("diff").alias("diff"), "n")
    )
    n_overlap = F.sum(F.when(F.col("diff").isNotNull(), F.col("n")).otherwise(0))
    mean = F.try_divide(F.sum(F.col("diff") * F.col("n")), n_overlap)
    totals = counts.groupBy("symbol").agg(
        n_overlap.alias("n_overlap"), mean.alias("mean_offset")
    )
    medians = exact_median(counts, ["symbol"], "diff", "median", times="n")
    return totals.join(medians, "symbol", "left").select(
        "symbol",
        "n_overlap",
        F.coalesce("median", F.lit(0.0)).alias("median_offset"),
        "mean_offset",
    )


def price_offsets(primary: DataFrame, secondary: DataFrame) -> DataFrame:
    """Compute the close price offset (primary minus secondary) for each secondary vendor symbol.

    Use the exact median as the offset, since a few bad ticks skew the mean; it is 0 if the vendors
    never overlap. It is computed over the full history, so it introduces look-ahead bias.
    """
    return offsets_from_counts(difference_counts(primary, secondary))


def largest_divergences(
    primary: DataFrame, secondary: DataFrame, n: int = 5
) -> DataFrame:
    """Return the ``n`` largest absolute close differences per symbol, ranked in ``place``."""
    order_by = [F.abs("diff").desc(), F.col("ts")]
    return top_per_key(
        join_overlapping_closes(primary, secondary), ["symbol"], order_by, n, "place"
    )


def splice(
    primary: DataFrame,
    secondary: DataFrame,
    offsets: DataFrame,
    deduplicate: Deduplicator = first_per_key,
) -> DataFrame:
    """Merge both vendors into one cleaned history per symbol, at the primary's price level.

    Primary bars take precedence, even when invalid. Gaps are filled with secondary bars adjusted
    by the symbol's ``median_offset``. Volumes and spreads are not comparable across vendors and
    are dropped.
    """
    output_columns = [*SERIES_KEY, *PRICES, "ingested_at"]
    offset = F.coalesce("median_offset", F.lit(0.0))
    adjusted = secondary.join(
        broadcast_if_small(offsets.select("symbol", "median_offset")), "symbol", "left"
    ).withColumns({name: F.col(name) + offset for name in PRICES})
    return clean(
        union_by_priority(
            [primary.select(*output_columns), adjusted.select(*output_columns)],
            choose=deduplicate,
        )
    )
