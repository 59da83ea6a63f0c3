"""Compare each document's fingerprint with those of an edited version and of the next document.

The edited version shows how much an edit changes a fingerprint. The next document by id gives the
baseline similarity of unrelated texts, a lower bound for any threshold. Only built-in functions are
used, and the texts are shuffled once, into id range partitions of equal byte size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barloom.llm import sketches
from barloom.llm.columns import text_or_empty
from barloom.llm.execution import materialize_with_metrics
from barloom.llm.ranges import (
    key_array,
    find_range_index,
    sample_range_boundaries,
    sort_key,
)
from barloom.session import get_parallelism


def arrange_in_ring(docs: DataFrame) -> DataFrame:
    """Range-partition each document's ``doc_id`` and ``text`` for use with ``next_in_ring``.

    Ids are ordered ascending, nulls last, wrapping around from the last document to the first. Ties
    are broken by a hash of the text, so duplicate rows are adjacent. Null text is treated as empty,
    and other columns are dropped. Each range's first row is also replicated to the previous range,
    where it is flagged as ``guest``.
    """
    df = docs.select("doc_id", text_or_empty().alias("text"))
    df = df.withColumn("key", sort_key(F.col("doc_id"), F.col("text")))
    key_sizes, metrics = materialize_with_metrics(
        df.select("key", (F.octet_length("text") + 1).alias("size")),
        first="min(key)",
        total="coalesce(sum(size), 1)",
    )
    key = F.col("key")
    n_partitions = get_parallelism(docs.sparkSession)
    boundaries = sample_range_boundaries(
        key_sizes, key, F.col("size") / metrics["total"], n_partitions
    )
    first_keys = key_array([metrics["first"] or "", *boundaries])
    is_first = key == F.get(first_keys, F.col("own"))
    return (
        df.withColumn("own", find_range_index(key, boundaries))
        .withColumn(
            "guest", F.explode(F.when(is_first, F.lit([0, 1])).otherwise(F.lit([0])))
        )
        .withColumn("range", F.pmod(F.col("own") - F.col("guest"), len(boundaries) + 1))
        .repartitionById(len(boundaries) + 1, "range")
    )


def next_in_ring(column_name: str) -> Column:
    """Return a column's value for the next document in the output of ``arrange_in_ring``."""
    return F.lead(column_name).over(Window.partitionBy("range").orderBy("guest", "key"))


def compare_versions(ring_df: DataFrame) -> DataFrame:
    """Compare each document with its edited version and with the next document.

    ``ring_df`` is the output of ``arrange_in_ring`` with an added ``edited`` text column. The
    result has one row per document, with ``n_chars``, ``distinct_shingles``, ``edited_sha256``, the
    fingerprints of both full texts, and three estimates from 0 to 1: the Jaccard similarity to the
    edited text (``near_edited``) and to the next document (``near_next``), and the containment of
    the original in the edited text (``kept_in_edited``). Texts with no words are treated as
    identical. Empty input produces empty output.
    """
    sketch = F.col("sketch")
    edited_sketch = F.col("edited_sketch")
    next_sketch = F.col("next_sketch")
    return (
        sketches.with_sketch(ring_df)
        .select(
            *("doc_id", "range", "guest", "key", "sketch"),
            F.length("text").cast("long").alias("n_chars"),
            F.sha2("edited", 256).alias("edited_sha256"),
            sketches.compute_sketch(F.col("edited")).alias("edited_sketch"),
        )
        .withColumn("next_sketch", next_in_ring("sketch"))
        .filter(F.col("guest") == 0)
        .select(
            *("doc_id", "n_chars", "edited_sha256"),
            sketches.to_hex(sketch).alias("fingerprint"),
            sketches.to_hex(edited_sketch).alias("edited_fingerprint"),
            sketches.estimate_jaccard(sketch, edited_sketch).alias("near_edited"),
            sketches.estimate_jaccard(sketch, next_sketch).alias("near_next"),
            sketches.estimate_containment(sketch, edited_sketch).alias(
                "kept_in_edited"
            ),
            sketches.distinct_shingles(sketch).alias("distinct_shingles"),
        )
    )
