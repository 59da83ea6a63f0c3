"""Convert raw documents to training tokens: filter, deduplicate twice, mix and tokenise.

Each stage takes the session, the previous stage's documents and the input table directory. ``run``
writes every stage's output to shared storage, so losing an executor reruns only one stage's tasks.

All stages handle texts of any length without truncation, and return empty output for empty input.
The first four preserve their input columns, including extra columns with any name.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.llm import bpe, jaccard, mixing, quality, queries, repeats
from barloom.llm.columns import WORD_PATTERN
from barloom.llm.execution import PassthroughColumns, releasing_shuffles
from barloom.session import new_scratch_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive or outliers within their group.

    Null and empty texts count as too short, and a null language or source is treated like any other
    value. Identical texts from one source, including duplicate rows, are kept or dropped together.
    """
    return quality.drop_low_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each cluster of exact and near duplicates.

    If several rows share that ID, including duplicate rows, only one is kept. Null and empty texts
    never match other documents and are kept once per ID.
    """
    return jaccard.drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages, recompute ``n_chars``, and drop texts with no words left.

    Null and empty texts are therefore dropped. Every occurrence of a repeated passage is removed,
    so rows with identical text of at least the passage length are all dropped too.
    """
    deduplicated = repeats.remove_repeats(docs).filter(
        F.col("text").rlike(WORD_PATTERN)
    )
    return deduplicated.withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample whole documents, each at most twice, to meet per-source targets, then shuffle.

    Null and empty texts are never sampled, null is a valid source, and duplicate rows count as
    separate documents. The output keeps the document schema, so a shard appears only as consecutive
    rows in one file; ``mixing.mix`` also returns the shard number.
    """
    passthrough = PassthroughColumns(docs)
    required_columns = {name: F.col(name) for name in ("doc_id", "text", "source")}
    mix_config = replace(queries.MIX_CONFIG, cut_to_target=False)
    mixed = mixing.mix(
        passthrough.beside(**required_columns),
        queries.assign_source_weights(docs),
        mix_config,
    )
    return passthrough.restore(mixed, "text")


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token IDs, with digests of the IDs and of their decoded bytes.

    Null and empty texts have no tokens, and duplicate rows are preserved. Of the input columns,
    only ``doc_id``, ``lang`` and ``source`` are kept.
    """
    tokenised = bpe.round_trip(docs, queries.load_default_ranks())
    return tokenised.select(
        "doc_id", "lang", "source", "token_ids", *queries.round_trip_digests()
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", remove_repeated_passages),
    ("source_mix", mix_sources),
    ("byte_bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the stored tokens."""
    scratch_dir = new_scratch_path(spark, "corpus")
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        with releasing_shuffles(spark):
            result.write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs
