"""Mix sources by target weight into shards that are each an unbiased sample of the mix.

1. Each source gets a target word count. Its documents are sampled in seeded random order until the
   target is reached, wrapping around for another epoch if the target exceeds the source size.
2. The sample is split into fixed-length blocks, which gives each source an exact block quota.
3. A binary tree over the shards distributes the quotas. Each node splits its blocks between its
   children with one multivariate hypergeometric draw, equivalent to a global shuffle of the blocks.
4. Each shard gets a contiguous range of each source's permuted blocks, disjoint from all others.
5. Each shard shuffles its own documents.

Every step is deterministic given the rows and the seed, so reruns and retried tasks agree. The plan
does not carry the text, and no source is ever sorted in a single task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barloom.functions.values import quoted
from barloom.llm.arrays import expand_segments, splitmix64
from barloom.llm.columns import (
    BLANK,
    WORD_PATTERN,
    content_digest,
    text_or_empty,
    uniform,
    extract_words,
)
from barloom.llm.execution import PassthroughColumns, materialize
from barloom.session import broadcast_if_small, get_parallelism

# Target number of documents per range bucket of a source; each bucket is sorted by one task.
_ROWS_PER_RANGE = 1_000
_FEISTEL_ROUNDS = 4
# By default to_json truncates timestamps to milliseconds, which could give distinct rows one key.
_TIMESTAMP_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


@dataclass(frozen=True)
class MixConfig:
    """Sampling and sharding settings.

    The mix holds ``volume`` times the total word count, and no source is read more than
    ``max_epochs`` times. One document per source may straddle the target: ``cut_to_target``
    truncates it to meet the target exactly; otherwise it is included in full if at least
    half of it fits.
    """

    volume: float = 1.0
    max_epochs: float = 1.0
    cut_to_target: bool = False
    block_words: int = 4096
    shard_blocks: int = 64
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.volume, self.max_epochs, self.seed) < 0:
            raise ValueError("volume, max_epochs and seed cannot be negative")
        if min(self.block_words, self.shard_blocks) < 1:
            raise ValueError("blocks and shards cannot be empty")


def allocate_by_weight(
    total: float, weights: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Allocate ``total`` by weight, redistributing any excess over a limit to uncapped entries."""
    allocations = np.zeros(len(weights))
    active = weights > 0
    while active.any():
        allocations[active] = (
            (total - allocations[~active].sum())
            * weights[active]
            / weights[active].sum()
        )
        over_limit = allocations > limits
        if not over_limit.any():
            break
        allocations[over_limit] = limits[over_limit]
        active &= ~over_limit
    return allocations


def sample_hypergeometric(
    rng: np.random.Generator, counts: np.ndarray, sample_size: int
) -> np.ndarray:
    """Draw a multivariate hypergeometric sample without NumPy's limit of a billion items.

    Bernoulli sampling gives a uniform subset of roughly ``sample_size`` items. Further rounds add
    the shortfall or remove the excess, each reducing the error to about its square root.
    All items are treated symmetrically, so the final subset is exactly uniform.
    """
    sampled = np.zeros_like(counts)
    while shortfall := sample_size - int(sampled.sum()):
        pool = counts - sampled if shortfall > 0 else sampled
        sampled = sampled + np.sign(shortfall) * rng.binomial(
            pool, abs(shortfall) / pool.sum()
        )
    return sampled


def split_quotas(
    quotas: np.ndarray, num_shards: int, shard_range: range, seed: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield the ID, per-source block offsets and block counts of each shard in ``shard_range``.

    Each node is seeded by its position in the tree, so tasks can traverse subtrees independently.
    Shards differ in size by at most one block.
    """
    total = int(quotas.sum())

    def split_node(
        low: int, high: int, offsets: np.ndarray, counts: np.ndarray
    ) -> Iterator:
        if high <= shard_range.start or low >= shard_range.stop:
            return
        if high - low == 1:
            yield low, offsets, counts
            return
        middle = (low + high) // 2
        left_size = middle * total // num_shards - low * total // num_shards
        left_counts = sample_hypergeometric(
            np.random.default_rng([seed, low, high]), counts, left_size
        )
        yield from split_node(low, middle, offsets, left_counts)
        yield from split_node(middle, high, offsets + left_counts, counts - left_counts)

    return split_node(0, num_shards, np.zeros_like(quotas), quotas)


def permute(indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through a keyed permutation of ``range(size)`` without materialising it.

    Uses a Feistel network over the next power of four, with cycle walking for out-of-range results.
    """
    half_bits = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    mask = (np.uint64(1) << half_bits) - np.uint64(1)
    permuted = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        left = permuted[pending] >> half_bits[pending]
        right = permuted[pending] & mask[pending]
        key = keys[pending]
        for _ in range(_FEISTEL_ROUNDS):
            key = splitmix64(key)
            left, right = right, left ^ (splitmix64(right + key) & mask[pending])
        permuted[pending] = (left << half_bits[pending]) | right
        pending = pending[permuted[pending] >= sizes[pending]]
    return permuted.astype(np.int64)


def _row_key(docs: DataFrame) -> Column:
    other_cols = [F.col(quoted(name)) for name in docs.columns if name != "text"]
    return content_digest(
        F.to_json(
            F.struct(F.sha2("text", 256).alias("text"), *other_cols),
            _TIMESTAMP_JSON_OPTIONS,
        )
    )


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, config: MixConfig
) -> pa.Table:
    """Return one row of word targets per source, in the order used by the quota vector."""
    totals = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("source_rows")
    )
    source_weights = weights.groupBy(F.col("source").alias("weighed")).agg(
        F.max(F.nanvl(F.col("weight").cast("double"), F.lit(0.0))).alias("weight")
    )
    sources = totals.join(
        source_weights, F.col("source").eqNullSafe(F.col("weighed")), "left"
    )
    table = sources.drop("weighed").fillna({"weight": 0.0}).toArrow().sort_by("source")
    sizes = table["source_size"].to_numpy()
    targets = allocate_by_weight(
        config.volume * sizes.sum(),
        table["weight"].to_numpy(),
        config.max_epochs * sizes,
    )
    target_words = np.minimum(np.rint(targets), config.max_epochs * sizes).astype(
        np.int64
    )
    new_columns = {
        "target": targets,
        "wanted": target_words,
        "source_no": np.arange(len(table)),
    }
    return pa.table(
        {**dict(zip(table.column_names, table.columns, strict=True)), **new_columns}
    )


def _with_word_offsets(doc_sizes: DataFrame, seed: int) -> DataFrame:
    """Add ``start``, each document's word offset within its source in seeded random order."""
    sort_key = uniform(F.lit(seed), F.col("row_key"), F.col("copy"))
    num_buckets = F.ceil(F.col("source_rows") / _ROWS_PER_RANGE)
    bucketed = doc_sizes.withColumns(
        {"luck": sort_key, "stretch": F.floor(sort_key * num_buckets)}
    )
    source_window = Window.partitionBy("source_no").orderBy("stretch")
    bucket_offsets = (
        bucketed.groupBy("source_no", "stretch")
        .agg(F.sum("size").alias("words"))
        .withColumn("base", F.sum("words").over(source_window) - F.col("words"))
    )
    bucket_window = Window.partitionBy("source_no", "stretch").orderBy(
        "luck", "row_key", "copy"
    )
    return bucketed.join(bucket_offsets, ["source_no", "stretch"]).withColumn(
        "start", F.col("base") + F.sum("size").over(bucket_window) - F.col("size")
    )


def _explode_epochs(
    doc_offsets: DataFrame, block_words: int, cut_to_target: bool
) -> DataFrame:
    """Explode to one row per sampled epoch; unsampled documents get one row with a null ``epoch``."""
    size = F.col("size")
    source_size = F.col("source_size")
    target_words = F.col("wanted")
    min_words = F.lit(1) if cut_to_target else F.ceil(size / 2)
    remaining = target_words - F.col("start") - min_words
    last_epoch = F.call_function("div", remaining, source_size).cast("int")
    epochs = F.when((size > 0) & (remaining >= 0), F.sequence(F.lit(0), last_epoch))
    position = F.col("epoch") * source_size + F.col("start")
    sampled_words = F.least(size, target_words - position) if cut_to_target else size
    return doc_offsets.withColumn("epoch", F.explode_outer(epochs)).withColumns(
        {
            "taken": F.when(F.col("epoch").isNotNull(), sampled_words).otherwise(0),
            "block": F.call_function("div", position, F.lit(block_words)),
        }
    )


def _assign_blocks_to_shards(
    df: DataFrame, quotas: np.ndarray, config: MixConfig
) -> DataFrame:
    """Assign every block of every source to a shard; ``df`` only provides the Spark session."""
    num_shards = math.ceil(quotas.sum() / config.shard_blocks)
    seed = config.seed
    keys = splitmix64(splitmix64(np.arange(len(quotas))) + np.uint64(seed))

    def assign_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shard_range = range(batch["id"][0].as_py(), batch["id"][-1].as_py() + 1)
            for shard, offsets, counts in split_quotas(
                quotas, num_shards, shard_range, seed
            ):
                source_ids, indices = expand_segments(counts)
                blocks = permute(
                    offsets[source_ids] + indices, quotas[source_ids], keys[source_ids]
                )
                yield pa.record_batch(
                    {
                        "source_no": source_ids,
                        "block": blocks,
                        "shard": np.full(len(blocks), shard),
                    }
                )

    spark = df.sparkSession
    shard_ids = spark.range(
        0, num_shards, 1, max(1, min(num_shards, get_parallelism(spark)))
    )
    return shard_ids.mapInArrow(assign_blocks, "source_no long, block long, shard long")


def plan_mix(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Plan how many times each document is sampled and which shard each sample goes to.

    ``weights`` has ``source`` and ``weight`` columns. Null is treated as a regular source. Sources
    without a positive weight are excluded, and duplicate sources use their maximum weight.

    The plan has one row per sampled occurrence of a document: ``doc_id``, ``source``, ``size`` in
    words, ``source_size``, ``target``, ``epoch``, ``taken`` (words), ``shard`` and ``shuffle_key``.
    An unsampled document, including any without words, has one row with ``taken`` 0 and a null
    epoch and shard. ``row_key`` and ``copy`` identify the input row, even among duplicates.
    """
    doc_sizes = materialize(
        docs.select(
            _row_key(docs).alias("row_key"),
            "doc_id",
            F.col("source").cast("string"),
            F.size(extract_words(text_or_empty())).cast("long").alias("size"),
        )
        .groupBy("row_key", "doc_id", "source", "size")
        .count()
        .withColumn("copy", F.explode(F.sequence(F.lit(1), "count")))
    )
    sources = _compute_source_targets(doc_sizes, weights, config)
    target_words = sources["wanted"].to_numpy()
    block_words = config.block_words
    source_targets = docs.sparkSession.createDataFrame(sources).withColumnRenamed(
        "source", "of"
    )
    doc_sizes = doc_sizes.join(
        broadcast_if_small(source_targets), F.col("source").eqNullSafe(F.col("of"))
    )
    samples = _explode_epochs(
        _with_word_offsets(doc_sizes, config.seed), block_words, config.cut_to_target
    )
    # Salt the join key of unsampled documents with nonexistent block IDs to avoid skew.
    samples = samples.withColumn("block", F.coalesce("block", -1 - F.col("stretch")))
    # Without the hint, Spark would estimate the size from the few input shard IDs and broadcast it.
    block_shards = _assign_blocks_to_shards(
        docs, -(-target_words // block_words), config
    ).hint("shuffle_hash")
    return samples.join(block_shards, ["source_no", "block"], "left").select(
        *("row_key", "copy", "doc_id", "source", "size", "source_size", "target"),
        *("epoch", "taken", "shard"),
        F.xxhash64("row_key", "copy", "epoch", F.lit(config.seed)).alias("shuffle_key"),
    )


def mix(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return the documents sampled by ``plan_mix``, with ``shard``, ``epoch`` and ``taken`` added.

    Each shard is contained in one partition, in shuffled order. The text of a document truncated
    to the target ends at its last sampled word.
    """
    return mix_by_plan(docs, plan_mix(docs, weights, config))


def mix_by_plan(docs: DataFrame, plan: DataFrame, *extra_columns: str) -> DataFrame:
    """Apply a ``plan_mix`` plan built from the same documents, keeping its ``extra_columns`` too."""
    plan = plan.filter(F.col("taken") > 0)
    passthrough = PassthroughColumns(docs)
    unique_docs = passthrough.beside(row_key=_row_key(docs)).dropDuplicates(["row_key"])
    shards = unique_docs.join(plan, "row_key").repartition("shard")
    text = passthrough.column("text")
    words = F.regexp_extract_all(text, F.lit(rf"\G{BLANK}*{WORD_PATTERN}"), 0)
    truncated_text = F.array_join(F.slice(words, 1, F.col("taken").cast("int")), "")
    return passthrough.restore(
        shards.sortWithinPartitions("shard", "shuffle_key"),
        *("shard", "epoch", "taken", *extra_columns),
        text=F.when(F.col("taken") < F.col("size"), truncated_text).otherwise(text),
    )
