"""Synthetic documents, reference implementations and assertions for the operator tests."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SYLLABLES = "ba de fi go lu ma ne pi ro su ta vé wi xo zü an er in on ur".split()
DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
# Column names that the operators use internally, plus two that need quoting.
CONFLICTING_COLUMNS = (
    "digest size count group rank node key block start copy point scope spans head entry best "
    "fields carried_0 row_key tokens original payload a.b back`tick"
).split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: object, num_words: int) -> str:
    """Generate sentences of synthetic words. Different seeds share almost no phrases."""
    rng = random.Random(str(seed))
    parts = []
    starts_sentence = True
    for _ in range(num_words):
        word = "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
        separator = rng.choices([" ", ", ", ". ", ".\n"], [85, 6, 6, 3])[0]
        parts.append((word.capitalize() if starts_sentence else word) + separator)
        starts_sentence = "." in separator
    return "".join(parts).strip()


def edited(text: str, seed: object, num_edits: int) -> str:
    """Return the text with `num_edits` randomly chosen words replaced by new ones."""
    words = split_words(text)
    for position in random.Random(str(seed)).sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from (doc_id, text) tuples with optional lang and source."""
    defaults = (None, None, "en", "web")
    padded_rows = [
        dict(zip(DOCUMENT_SCHEMA.names, (*row, *defaults[len(row) :]), strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(padded_rows, DOCUMENT_SCHEMA)
    ).repartition(partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit(f"my {name}").alias(name) for name in CONFLICTING_COLUMNS)
    )


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def assert_conflicting_columns_preserved(rows: list[dict]) -> None:
    assert rows
    assert all(
        row[name] == f"my {name}" for row in rows for name in CONFLICTING_COLUMNS
    )


def assert_no_python_udfs(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|Arrow", plan)


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in each column, empty and long texts, and duplicate IDs and rows."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n "),
        (None, generate_text("no id", 80)),
        (9004, generate_text("no kind", 80), None, None),
        (9005, generate_text("one id", 70)),
        (9005, generate_text("same id", 90)),
        (9006, generate_text("twice", 75)),
        (9006, generate_text("twice", 75)),
        (9007, generate_text("long", 250_000)),
    ]
