"""Audit filter interactions: each filter's removals in every order, and its Shapley value.

A filter that runs late appears to have little effect, because earlier filters have already removed
the rows it would reject. The audit therefore evaluates every filter on every document once and
counts the failure patterns. From these it builds a table of removals per coalition of filters, from
which all other metrics are derived:

- A step's removals are those of the coalition including it minus those of the coalition before it.
- A filter's Shapley value, its mean removal count over all orders, is the exact solution of a
  kernel-weighted least-squares fit to the table; see ``shapley``.

No filter order is actually run on the documents, and counts are aggregated before the shuffle, so a
part of any size shuffles one row per pattern and task.
"""

from __future__ import annotations

import json
import math
from collections.abc import Mapping, Sequence
from itertools import permutations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.llm.columns import content_digest, text_or_empty, extract_words
from barloom.llm.execution import PassthroughColumns, materialize
from barloom.llm.shapley import shapley_values

# The report has a row for every step of every order: 35,280 per part at this many filters.
MAX_FILTERS = 7

_STEP_TYPE = (
    "struct<filter_order: string, step: int, filter: string, player: int, before: int>"
)
_RESERVED_COLUMNS = (
    *("part", "filter_order", "step", "filter"),
    *("kept", "removed", "redundant", "unique_fails", "shapley"),
)


def compute_filter_signals(docs: DataFrame) -> DataFrame:
    """Replace ``text`` with the signals that common filters use; null text is treated as empty.

    The signals are ``n_words``, ``n_distinct_words`` (case-sensitive), ``n_chars`` (code points),
    ``n_capitals`` (A to Z), ``has_symbols`` (any of ``#$%&*|``) and ``is_copy``: whether a smaller
    ``doc_id`` has the same text. Rows tied for the smallest id, including duplicate rows, are not
    marked as copies, nor are rows with a null id. Texts are never truncated, other columns pass
    through, and empty input produces empty output.
    """
    passthrough = PassthroughColumns(docs)
    text = text_or_empty()
    char_signals = {
        "n_chars": F.length(text).cast("long"),
        "n_capitals": F.regexp_count(text, F.lit("[A-Z]")).cast("long"),
        "has_symbols": text.rlike("[#$%&*|]"),
    }
    word_signals = {
        "n_words": F.size("words").cast("long"),
        "n_distinct_words": F.size(F.array_distinct("words")).cast("long"),
    }
    join_keys = {"id": F.col("doc_id"), "digest": content_digest(text)}
    signals_df = passthrough.beside(
        **join_keys, words=extract_words(text), **char_signals
    )
    signals_df = materialize(
        signals_df.withColumns(word_signals)
        .drop("words")
        .drop(passthrough.column("text"))
    )
    # Join on both digest and id to avoid skew: duplicates of one text spread across all tasks.
    first_ids = signals_df.groupBy("digest").agg(
        F.min("id").alias("id"), F.lit(True).alias("is_first")
    )
    is_copy = F.col("id").isNotNull() & F.col("is_first").isNull()
    flagged_df = signals_df.join(first_ids, ["digest", "id"], "left")
    return passthrough.without("text").restore(
        flagged_df, *word_signals, *char_signals, is_copy=is_copy
    )


def count_coalition_removals(
    df: DataFrame,
    fail_conditions: Sequence[Column],
    part: Column,
    count_conditions: Sequence[Column] = (),
) -> DataFrame:
    """Count the ``documents`` in each ``part`` and how many each coalition of filters removes.

    ``removals[0][mask]`` is the number that fail any filter whose bit is set in the mask. Each
    later array in ``removals`` counts only the documents that match one of ``count_conditions``,
    in the order given.
    """
    failure_mask = sum(
        F.when(failed, 1 << bit).otherwise(0)
        for bit, failed in enumerate(fail_conditions)
    )
    counts = [F.count("*"), *map(F.count_if, count_conditions)]
    pattern_counts = df.groupBy(part.alias("part"), failure_mask.alias("pattern")).agg(
        F.array(*counts).alias("counts")
    )

    def sum_counts(count_index: int, patterns: Column) -> Column:
        return F.aggregate(
            patterns,
            F.lit(0).cast("long"),
            lambda acc, x: acc + x["counts"][count_index],
        )

    def get_removed_patterns(coalition: Column) -> Column:
        return F.filter("patterns", lambda x: x["pattern"].bitwiseAND(coalition) != 0)

    def build_removal_table(count_index: int) -> Column:
        coalitions = F.sequence(F.lit(0), F.lit((1 << len(fail_conditions)) - 1))
        return F.transform(
            coalitions,
            lambda coalition: sum_counts(count_index, get_removed_patterns(coalition)),
        )

    return (
        pattern_counts.groupBy("part")
        .agg(F.collect_list(F.struct("pattern", "counts")).alias("patterns"))
        .select(
            "part",
            sum_counts(0, F.col("patterns")).alias("documents"),
            F.array(*map(build_removal_table, range(len(counts)))).alias("removals"),
        )
    )


def _scaled_shapley_values(games: pa.Array) -> pa.Array:
    """Return each game's Shapley values, multiplied by the number of orders to give integers."""
    values_per_game = map(shapley_values, games.to_pylist())
    scaled = [
        [int(value * math.factorial(len(values))) for value in values]
        for values in values_per_game
    ]
    return pa.array(scaled, pa.list_(pa.int64()))


def _steps(filter_names: Sequence[str]) -> Column:
    """Build an array of every step of every order, each with a bitmask of filters ``before`` it."""
    separator = "" if all(len(name) == 1 for name in filter_names) else ">"
    steps = [
        {
            "filter_order": separator.join(
                filter_names[filter_index] for filter_index in order
            ),
            "step": position + 1,
            "filter": filter_names[filter_index],
            "player": filter_index,
            "before": sum(1 << earlier_index for earlier_index in order[:position]),
        }
        for order in permutations(range(len(filter_names)))
        for position, filter_index in enumerate(order)
    ]
    return F.from_json(F.lit(json.dumps(steps)), f"array<{_STEP_TYPE}>")


def audit(
    df: DataFrame,
    filters: Mapping[str, Column],
    part: Column,
    losses: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return one row per ``part``, ``filter_order`` and ``step``, including zero counts.

    ``filters`` maps names to failure conditions; a row passes if the condition evaluates to null.
    An order is written as its filter names, joined by ``>`` unless all are single characters.
    The counts are:

    - ``kept`` and ``removed``: rows left after the step, and rows removed by its ``filter``;
    - ``redundant``: rows that fail this filter but were removed earlier;
    - ``unique_fails``: rows that fail only this filter;
    - one column per entry in ``losses``: rows removed at this step that match its condition;
    - ``shapley``: the filter's ``removed``, summed over all orders.

    A null ``part`` forms its own group, duplicate rows are each counted, and empty input produces
    an empty report. Only the columns referenced by the conditions are read.
    """
    losses = losses or {}
    if not 1 <= len(filters) <= MAX_FILTERS:
        raise ValueError(
            f"an audit takes 1 to {MAX_FILTERS} filters, not {len(filters)}"
        )
    if conflicts := [name for name in losses if name.lower() in _RESERVED_COLUMNS]:
        raise ValueError(f"losses need names of their own: {conflicts}")
    removals_df = count_coalition_removals(
        df, list(filters.values()), part, list(losses.values())
    )
    scaled_shapley = F.arrow_udf(_scaled_shapley_values, "array<long>")(
        F.col("removals")[0]
    )
    steps_df = removals_df.withColumn("shapley", scaled_shapley).select(
        "*", F.inline(_steps(list(filters)))
    )

    def get_removals(coalition: Column, count_index: int = 0) -> Column:
        return F.col("removals")[count_index][coalition]

    def get_marginal_removals(coalition: Column, count_index: int = 0) -> Column:
        return get_removals(coalition + filter_mask, count_index) - get_removals(
            coalition, count_index
        )

    filter_mask = F.expr("shiftleft(1, player)")
    preceding_mask = F.col("before")
    others_mask = (1 << len(filters)) - 1 - filter_mask
    return steps_df.select(
        *("part", "filter_order", "step"),
        (F.col("documents") - get_removals(preceding_mask + filter_mask)).alias("kept"),
        get_marginal_removals(preceding_mask).alias("removed"),
        (get_removals(filter_mask) - get_marginal_removals(preceding_mask)).alias(
            "redundant"
        ),
        get_marginal_removals(others_mask).alias("unique_fails"),
        *(
            get_marginal_removals(preceding_mask, index).alias(name)
            for index, name in enumerate(losses, 1)
        ),
        F.col("shapley")[F.col("player")].alias("shapley"),
        "filter",
    )
