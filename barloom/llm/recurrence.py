"""Skew-resistant detection of duplicate fingerprints in a corpus.

A window partitioned by fingerprint would send every occurrence of a hot key to a single task.
Instead, each batch flags its local duplicates and salts all but one occurrence to spread them
across tasks. The unsalted occurrence is used to detect matches in other batches.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barloom.llm.arrays import splitmix64

ROUTING_SCHEMA = "route long, recurs boolean"


def build_routing_columns(
    fingerprints: np.ndarray, occurrence_ids: np.ndarray
) -> dict[str, np.ndarray]:
    """Build a batch's ``ROUTING_SCHEMA`` columns, salting duplicates by their ``occurrence_ids``."""
    order = np.argsort(fingerprints, kind="stable")
    adjacent_matches = np.flatnonzero(np.diff(fingerprints[order]) == 0)
    duplicate_indices = order[adjacent_matches + 1]
    recurs = np.zeros(len(fingerprints), bool)
    recurs[order[adjacent_matches]] = recurs[duplicate_indices] = True
    routing_keys = fingerprints.astype(np.uint64)
    routing_keys[duplicate_indices] += splitmix64(occurrence_ids[duplicate_indices])
    return {"route": routing_keys.view(np.int64), "recurs": recurs}


def filter_recurring(occurrences: DataFrame) -> DataFrame:
    """Keep all rows with a duplicate fingerprint, using columns from ``build_routing_columns``.

    Routing key collisions can cause very rare false positives.
    """
    has_duplicate_key = F.count("*").over(Window.partitionBy("route")) > 1
    return occurrences.withColumn("recurs", F.col("recurs") | has_duplicate_key).filter(
        "recurs"
    )
