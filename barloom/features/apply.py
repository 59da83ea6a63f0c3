"""Feature computation, parallelised across symbols and across time slices within each symbol."""

from __future__ import annotations

import pickle
from collections import Counter
from collections.abc import Iterable, Sequence
from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from barloom.features.base import (
    Bars,
    Feature,
    FrameFeature,
    StatefulFeature,
    WindowFeature,
)
from barloom.functions.time import MINUTE
from barloom.functions.values import quoted
from barloom.operators.dedupe import union_all
from barloom.operators.schema import conform_to_schema
from barloom.operators.slices import (
    BORROWED,
    SLICE,
    slice_span,
    with_lookback,
    with_time_slice,
    slice_window,
)

# Sentinel slice ID for stored bars, chosen to sort before all other slices.
_STORED_SLICE = -(2**62)


def lookback_of(features: Iterable[Feature]) -> int:
    """Return the number of stored bars needed to compute these features incrementally."""
    return max((feature.lookback for feature in features), default=0)


def add_features(
    bars: DataFrame,
    features: Sequence[Feature],
    *,
    step: timedelta = MINUTE,
    stored: DataFrame | None = None,
    short: bool = False,
) -> DataFrame:
    """Append feature columns to ``bars``, which must be unique by ``symbol`` and ``ts``.

    All rows are preserved and symbols are processed independently. ``step`` is the typical bar
    interval; it sizes the time slices and has no effect on the result.

    For an incremental run, ``stored`` must hold each symbol's last ``lookback_of(features)`` bars
    before the new ones, including their feature columns. The result then matches a full recompute.

    Set ``short`` to skip slicing for short series, which gives the same values in fewer passes.
    """
    _validate(bars, features)
    window_features, frame_features, stateful_features = _group_by_execution_mode(
        features
    )

    series = (
        bars.withColumn(SLICE, F.lit(0))
        if short
        else with_time_slice(bars, slice_span(step))
    )
    if stored is not None:
        input_schema = bars.select("symbol", "ts", *_input_columns(features)).schema
        history_df = conform_to_schema(
            stored, _build_output_schema(input_schema, stateful_features)
        )
        series = union_all([series, history_df.withColumn(SLICE, F.lit(_STORED_SLICE))])
    if short:
        series = _run_windowed(
            series, window_features, Window.partitionBy("symbol").orderBy("ts")
        )
        series = (
            _run_per_symbol(series, [*frame_features, *stateful_features])
            if frame_features or stateful_features
            else series
        )
    else:
        series = _run_sliced(series, window_features, frame_features, stateful_features)
    new_bars = (
        series.where(f"{SLICE} != {_STORED_SLICE}") if stored is not None else series
    )
    return new_bars.selectExpr(
        *map(quoted, [*bars.columns, *_output_columns(features)])
    )


def _group_by_execution_mode(
    features: Sequence[Feature],
) -> tuple[list[WindowFeature], list[FrameFeature], list[StatefulFeature]]:
    """Group features by cheapest mode, reusing the stateful pass if any feature requires it."""
    python_features = [
        feature for feature in features if not isinstance(feature, WindowFeature)
    ]
    if all(isinstance(feature, FrameFeature) for feature in python_features):
        return (
            [feature for feature in features if feature not in python_features],
            python_features,
            [],
        )
    stateful_features = [
        feature for feature in features if isinstance(feature, StatefulFeature)
    ]
    return (
        [feature for feature in features if feature not in stateful_features],
        [],
        stateful_features,
    )


def _input_columns(features: Iterable[Feature]) -> list[str]:
    return list(dict.fromkeys(name for feature in features for name in feature.inputs))


def _output_columns(features: Iterable[Feature]) -> list[str]:
    return [name for feature in features for name in feature.outputs]


def _build_output_schema(schema: StructType, features: Iterable[Feature]) -> StructType:
    return StructType(
        [
            *schema,
            *(StructField(name, DoubleType()) for name in _output_columns(features)),
        ]
    )


def _validate(bars: DataFrame, features: Sequence[Feature]) -> None:
    for feature in features:
        if not isinstance(feature, WindowFeature | StatefulFeature):
            raise TypeError(
                f"{feature!r} is neither a WindowFeature nor a StatefulFeature"
            )
    if missing_cols := [
        name for name in _input_columns(features) if name not in bars.columns
    ]:
        raise ValueError(f"features read columns that the bars lack: {missing_cols}")
    name_counts = Counter([*bars.columns, *_output_columns(features)])
    if duplicate_cols := [name for name, count in name_counts.items() if count > 1]:
        raise ValueError(f"feature outputs need names of their own: {duplicate_cols}")


def _run_sliced(
    series: DataFrame,
    window_features: Sequence[WindowFeature],
    frame_features: Sequence[FrameFeature],
    stateful_features: Sequence[StatefulFeature],
) -> DataFrame:
    if window_features or frame_features:
        series = with_lookback(
            series, ["symbol"], lookback_of([*window_features, *frame_features])
        )
        series = _run_windowed(series, window_features, slice_window(["symbol"], "ts"))
        series = _run_framed(series, frame_features) if frame_features else series
        series = series.where(~F.col(BORROWED)).drop(BORROWED)
    return _run_stateful(series, stateful_features) if stateful_features else series


def _run_windowed(
    series: DataFrame, features: Sequence[WindowFeature], window: WindowSpec
) -> DataFrame:
    columns = {
        name: expression.cast("double")
        for feature in features
        for name, expression in zip(
            feature.outputs, feature.columns(window), strict=True
        )
    }
    return series.withColumns(columns)


def _to_numpy_arrays(table: pa.Table, names: Iterable[str]) -> Bars:
    return {
        name: table[name].cast(pa.float64(), safe=False).to_numpy() for name in names
    }


def _run_per_symbol(
    series: DataFrame, features: Sequence[StatefulFeature]
) -> DataFrame:
    """Compute features in a single pass per symbol, initialising state from its stored bars."""
    input_cols = _input_columns(features)
    output_cols = _output_columns(features)

    def process_symbol(table: pa.Table) -> pa.Table:
        table = table.sort_by("ts")
        n_stored = np.count_nonzero(table[SLICE].to_numpy() == _STORED_SLICE)
        if n_stored == len(table):
            return table[:0]
        stored = _to_numpy_arrays(table[:n_stored], [*input_cols, *output_cols])
        table = table[n_stored:].drop_columns(output_cols)
        return _append_feature_values(
            table, features, [feature.start(stored) for feature in features]
        )

    schema = _build_output_schema(
        series.drop(*output_cols).schema.toNullable(), features
    )
    return (
        conform_to_schema(series, schema)
        .groupBy("symbol")
        .applyInArrow(process_symbol, schema)
    )


def _append_feature_values(
    table: pa.Table, features: Sequence[StatefulFeature], states: Sequence
) -> pa.Table:
    """Append feature columns to time-ordered bars, given each feature's initial state."""
    bars = _to_numpy_arrays(table, _input_columns(features))
    for feature, state in zip(features, states, strict=True):
        for name, values in zip(feature.outputs, feature.run(state, bars), strict=True):
            table = table.append_column(
                name, pa.array(np.asarray(values, dtype=np.float64))
            )
    return table


def _run_framed(series: DataFrame, features: Sequence[FrameFeature]) -> DataFrame:
    """Compute each slice from an empty state, using its lookback rows to fill the first windows."""
    input_cols = _input_columns(features)

    def process_slice(table: pa.Table) -> pa.Table:
        table = table.sort_by("ts")
        bars = _to_numpy_arrays(table, input_cols)
        empty_bars = dict.fromkeys(input_cols, np.empty(0))
        for feature in features:
            (values,) = feature.run(feature.start(empty_bars), bars)
            table = table.append_column(feature.output, pa.array(values))
        return table

    return series.groupBy("symbol", SLICE).applyInArrow(
        process_slice, _build_output_schema(series.schema, features)
    )


def _compute_initial_states(
    series: DataFrame, features: Sequence[StatefulFeature]
) -> DataFrame:
    """Return one row per symbol and slice with the pickled initial states of all features."""
    input_cols = _input_columns(features)
    input_and_output_cols = [*input_cols, *_output_columns(features)]

    def summarise_slice(table: pa.Table) -> pa.Table:
        table = table.sort_by("ts")
        if table[SLICE][0].as_py() == _STORED_SLICE:
            stored = _to_numpy_arrays(table, input_and_output_cols)
            payload = [feature.start(stored) for feature in features]
        else:
            bars = _to_numpy_arrays(table, input_cols)
            payload = [feature.summarise(bars) for feature in features]
        key = table.select(["symbol", SLICE]).slice(0, 1)
        return key.append_column("_summaries", pa.array([cloudpickle.dumps(payload)]))

    def propagate_states(slices: pa.Table) -> pa.Table:
        slices = slices.sort_by(SLICE)
        if slices[SLICE][0].as_py() == _STORED_SLICE:
            states = pickle.loads(slices["_summaries"][0].as_py())
            slices = slices.slice(1)
        else:
            empty_bars = dict.fromkeys(input_and_output_cols, np.empty(0))
            states = [feature.start(empty_bars) for feature in features]
        initial_states = []
        for summaries in slices["_summaries"].to_pylist():
            initial_states.append(cloudpickle.dumps(states))
            transitions = zip(features, states, pickle.loads(summaries), strict=True)
            states = [
                feature.advance(state, summary)
                for feature, state, summary in transitions
            ]
        keys = slices.select(["symbol", SLICE])
        return keys.append_column("_states", pa.array(initial_states, pa.binary()))

    return (
        series.groupBy("symbol", SLICE)
        .applyInArrow(
            summarise_slice, f"symbol string, {SLICE} long, _summaries binary"
        )
        .groupBy("symbol")
        .applyInArrow(propagate_states, f"symbol string, {SLICE} long, _states binary")
    )


def _run_stateful(series: DataFrame, features: Sequence[StatefulFeature]) -> DataFrame:
    """Compute each slice from its initial states. Both passes over the bars share one shuffle."""
    passthrough_schema = series.drop(*_output_columns(features)).schema
    passthrough_cols = passthrough_schema.names

    # Use Arrow because pandas would conflate null and NaN in the passthrough columns.
    def process_slice(table: pa.Table, state_table: pa.Table) -> pa.Table:
        if table[SLICE][0].as_py() == _STORED_SLICE:
            return table.slice(0, 0)
        initial_states = pickle.loads(state_table["_states"][0].as_py())
        return _append_feature_values(
            table.select(passthrough_cols).sort_by("ts"), features, initial_states
        )

    series = series.repartition("symbol", SLICE)
    return (
        series.groupBy("symbol", SLICE)
        .cogroup(_compute_initial_states(series, features).groupBy("symbol", SLICE))
        .applyInArrow(process_slice, _build_output_schema(passthrough_schema, features))
    )
