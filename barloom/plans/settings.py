"""Telling whether a strategy is the same as in an earlier run, which another process may have made.

A transform is any Python callable, so its settings are its code and all the values that it can
reach. Whatever cannot be described counts as changed: a needless rebuild costs time, but a missed
one leaves wrong bars.
"""

from __future__ import annotations

import hashlib
import re
import sys
import uuid
from collections.abc import Iterable, Iterator, Mapping
from types import CodeType, FunctionType, MethodType, ModuleType

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.plans.gold import Strategy
from barloom.storage import Lake, Table

# The functions, classes and modules of these packages are known by their names alone.
_LIBRARIES = {
    "barloom",
    "numpy",
    "pandas",
    "pyarrow",
    "pyspark",
    *sys.stdlib_module_names,
}


def _is_library(module: str | None) -> bool:
    return (module or "").partition(".")[0] in _LIBRARIES - {"__main__"}


def _unique_token() -> str:
    return uuid.uuid4().hex


def _referenced_names(code: CodeType) -> Iterator[str]:
    yield from code.co_names
    for constant in code.co_consts:
        if isinstance(constant, CodeType):
            yield from _referenced_names(constant)


def _function_parts(function: FunctionType) -> list[object]:
    """Code, defaults, and the captured and global values; of a user's module, the names used."""
    names = sorted(set(_referenced_names(function.__code__)))

    def used(value: object, above: tuple[object, ...] = ()) -> object:
        if (
            not isinstance(value, ModuleType)
            or _is_library(value.__name__)
            or value in above
        ):
            return value
        own = vars(value)
        return {name: used(own[name], (*above, value)) for name in names if name in own}

    captured = [used(cell.cell_contents) for cell in function.__closure__ or ()]
    scope = function.__globals__
    outer = {name: used(scope[name]) for name in names if name in scope}
    return [
        function.__code__,
        function.__defaults__,
        function.__kwdefaults__,
        captured,
        outer,
    ]


def _class_parts(kind: type) -> list[object]:
    """Bases, methods and constants, without the bookkeeping that Python adds to a class."""
    members = {
        name: member
        for name, member in vars(kind).items()
        if name == "__call__" or not re.fullmatch(r"_\w+_|_abc_impl", name)
    }
    return [kind.__qualname__, kind.__bases__, members]


def _column_parts(expression: Column) -> list[object]:
    # The text of a column names a user-defined function, but does not show its code.
    hides_code = "ExpressionColumnNode" in expression._jc.node().toString()
    return [_unique_token() if hides_code else repr(expression)]


def _frame_parts(rows: DataFrame) -> list[object]:
    digests = F.xxhash64(F.to_json(F.struct("*"))).cast("decimal(38, 0)")
    return [rows.schema.json(), str(rows.agg(F.sum(digests)).first()[0])]


def _parts(value: object) -> Iterable[object]:
    """The values that make up one that is not plain."""
    match value:
        case list() | tuple():
            return value
        case Mapping():
            return value.items()
        case Lake() | SparkSession():
            return [type(value).__name__]
        case Table():
            return [value.spec]
        case Column():
            return _column_parts(value)
        case DataFrame():
            return _frame_parts(value)
        case ModuleType():
            return [value.__name__]
        case CodeType():
            return [value.co_code, value.co_consts, value.co_names]
        case FunctionType() | type() if _is_library(value.__module__) and (
            "<" not in value.__qualname__
        ):
            return [value.__module__, value.__qualname__]
        case FunctionType():
            return _function_parts(value)
        case type():
            return _class_parts(value)
        case MethodType():
            return [value.__func__, value.__self__]
        case property():
            return [value.fget]
        case re.Pattern():
            return [value.pattern, value.flags]
        case object(__wrapped__=FunctionType() as wrapped):
            return [wrapped]
    try:
        # What pickle would store: a name, or a maker with its arguments, state and items.
        made = value.__reduce_ex__(4)
    except TypeError:
        return [_unique_token()]
    parts = [made] if isinstance(made, str) else made
    return [list(part) if isinstance(part, Iterator) else part for part in parts]


def _fingerprint_value(value: object, inside: tuple[int, ...] = ()) -> str:
    """A text that is the same for equal settings in every process."""
    if value is None or isinstance(value, str | bytes | int | float):
        return repr(value)
    if id(value) in inside:
        return "..."
    inside = (*inside, id(value))
    if isinstance(value, set | frozenset):
        return f"{{{', '.join(sorted(_fingerprint_value(member, inside) for member in value))}}}"
    return f"[{', '.join(_fingerprint_value(part, inside) for part in _parts(value))}]"


def signature(strategy: Strategy) -> str:
    """A digest of the source, the symbols, the features and the transform.

    It differs from call to call if one of them holds something that cannot be described, such as
    a connection. What a transform reads from files or services while it runs is not seen.
    """
    covered = [strategy.source.folder, set(strategy.symbols)]
    settings = [*covered, strategy.features, strategy.transform]
    return hashlib.sha256(_fingerprint_value(settings).encode()).hexdigest()
