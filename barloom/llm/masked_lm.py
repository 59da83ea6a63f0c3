"""Score documents by pseudo-likelihood under a masked language model trained on the corpus itself.

Each word is masked in turn and predicted from its left and right context; the sum of those
log-probabilities is the document's pseudo-log-likelihood. The prediction is hierarchical: a
``WindowNetwork`` predicts the word's class and then each branch on the path to the word within that
class. Both levels are initialised from the corpus counts and learn from the context.

Counting and training cover every word of every document. Training uses local SGD with parameter
averaging: documents are assigned to shards, each shard in a step trains a replica of the network
in a task, and Spark averages the replicas. Sharding depends only on the rows, so reruns produce the
same model.

Texts are tokenised and hashed once into ``word_blocks``, shared by counting, training and scoring.
Every word keeps its own count. Frequent words are shipped to the tasks; the rest stay in a Spark
table, where each block looks up each of its distinct rare words once.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.llm import arrays, word_blocks
from barloom.llm.columns import content_digest, text_or_empty
from barloom.llm.execution import (
    PassthroughColumns,
    prepare_skew_join,
    releasing_shuffles,
    materialize,
    tune_session,
)
from barloom.llm.window_network import WindowNetwork
from barloom.llm.word_blocks import BlockContent, Lexicon
from barloom.llm.word_order import WordOrder

# Input ID used as padding before and after each text.
_BOUNDARY_ID = 0
# Updates are quantised to integer multiples of this, so the sum is independent of order.
_QUANTUM = 2.0**-24
# Updates are shuffled in this many chunks, each of which is summed by one task.
_PARAMETER_CHUNKS = 256
# Counts are bucketed in steps of about 1%; the vocabulary includes a bucket entirely or not at all.
_LEVELS_PER_LOG = 100
# monotonically_increasing_id stores the row number in these low bits and the partition ID above.
_ROW_BITS = 33


@dataclass(frozen=True)
class TrainingConfig:
    """Model size and training schedule.

    Up to ``vocabulary`` frequent words are shipped to the tasks; the rest are looked up by a join.
    An epoch has ``steps`` averaging steps, each over its own part of the corpus, in shards of
    about ``shard_words`` words.
    """

    network: WindowNetwork = WindowNetwork()
    vocabulary: int = 1 << 18
    epochs: int = 1
    steps: int = 4
    shard_words: int = 1_000_000
    learning_rate: float = 0.5
    seed: int = 0


class Vocabulary(NamedTuple):
    """The input ID and ``WordOrder`` rank of each frequent word, sorted by ascending hash.

    ``ranks`` has an extra trailing entry for unseen words.
    """

    hashes: np.ndarray
    inputs: np.ndarray
    ranks: np.ndarray


@dataclass(frozen=True)
class MaskedModel:
    """Model state for scoring; ``rare`` has ``word`` and ``rank`` for out-of-vocabulary words."""

    vocabulary: Vocabulary
    order: WordOrder
    network: WindowNetwork
    parameters: np.ndarray
    rare: DataFrame | None

    def for_tasks(self) -> MaskedModel:
        """Return a copy without the ``rare`` DataFrame, which cannot be serialised to a task."""
        return replace(self, rare=None)


class _Examples(NamedTuple):
    """Texts as one sequence of input IDs with boundary padding, and the target words to predict.

    For each position in ``places``, ``entries`` indexes ``ranks``, which has one rank per distinct word.
    """

    sequence: np.ndarray
    places: np.ndarray
    entries: np.ndarray
    ranks: np.ndarray


def _ranked(word_counts: DataFrame) -> DataFrame:
    """Add each word's ``rank`` by descending shape and count, avoiding a single-partition sort."""
    ordered = word_counts.orderBy(F.desc("shape"), F.desc("count"), "word")
    ordered = materialize(ordered.withColumn("id", F.monotonically_increasing_id()))
    partition_id = F.shiftright("id", _ROW_BITS).cast("int")
    sizes = dict(ordered.groupBy(partition_id).count().collect())
    offsets = arrays.sizes_to_offsets(
        [sizes.get(n, 0) for n in range(max(sizes, default=0) + 1)]
    )
    rank = F.lit(offsets)[partition_id] + F.col("id") % (1 << _ROW_BITS)
    return ordered.select("word", "shape", "count", rank.alias("rank"))


def _is_frequent(word_counts: DataFrame, max_words: int) -> Column:
    """Return a predicate selecting the highest frequency buckets that fit within ``max_words``.

    A top-k would send that many words from every partition to a single task.
    """
    bucket = F.floor(_LEVELS_PER_LOG * F.log("count"))
    histogram = sorted(word_counts.groupBy(bucket).count().collect(), reverse=True)
    num_buckets = np.count_nonzero(
        np.cumsum([size for _, size in histogram]) <= max_words
    )
    return bucket >= histogram[num_buckets - 1][0] if num_buckets else F.lit(False)


def _init_model(blocks: DataFrame, config: TrainingConfig) -> MaskedModel:
    """Initialise a model that predicts each word by its unigram frequency."""
    ranked = _ranked(word_blocks.word_counts(blocks))
    network = config.network
    runs = ranked.groupBy("shape", "count").agg(F.count("*").alias("kinds")).toArrow()
    runs = runs.sort_by([("shape", "descending"), ("count", "descending")])
    shapes, counts, run_lengths = (column.to_numpy() for column in runs.columns)
    # Reserve the last rank for unseen words, with a pseudo-count of 1.
    order = WordOrder.of(
        np.append(shapes, 0),
        np.append(counts, 1),
        np.append(run_lengths, 1),
        network.classes,
    )

    is_frequent = _is_frequent(ranked, config.vocabulary)
    top_words = (
        ranked.filter(is_frequent)
        .toArrow()
        .sort_by([("count", "descending"), ("word", "ascending")])
    )
    hashes = top_words["word"].to_numpy()
    hash_order = np.argsort(hashes)
    ranks = np.append(top_words["rank"].to_numpy()[hash_order], order.last)
    vocabulary = Vocabulary(
        hashes[hash_order], (hash_order + 1).astype(np.int32), ranks
    )

    masses = order.class_masses()
    class_priors = np.pad(masses / masses.sum(), (0, network.classes - len(masses)))
    rare_words = ranked.filter(~is_frequent).select("word", "rank")
    return MaskedModel(
        vocabulary,
        order,
        network,
        network.initial(class_priors, config.seed),
        rare_words,
    )


def _keyed_text_columns(*id_columns: str) -> dict[str, Column]:
    """Return the sanitised ``text`` and a join ``key`` hashed from it and ``id_columns``."""
    text = F.make_valid_utf8(text_or_empty())
    key_input = F.concat_ws(
        " ", *(F.xxhash64(name).cast("string") for name in id_columns), text
    )
    return {"key": content_digest(key_input), "text": text}


def _lookup_rare_words(blocks: DataFrame, model: MaskedModel) -> DataFrame:
    """Return each ``block``'s out-of-vocabulary words as ``rare``: flattened (index, rank) pairs."""
    frequent_hashes = model.vocabulary.hashes

    def extract_rare_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in _iter_rows(batches):
            hashes = Lexicon.read(block["lexicon"]).hashes
            indices = np.flatnonzero(
                arrays.lookup_indices(frequent_hashes, hashes) == len(frequent_hashes)
            )
            block_ids = np.full(len(indices), block["block"].as_py())
            yield pa.record_batch(
                {"block": block_ids, "place": indices, "word": hashes[indices]}
            )

    return materialize(
        blocks.select("block", "lexicon")
        .mapInArrow(extract_rare_words, "block long, place long, word long")
        .join(model.rare.hint("merge"), "word")
        .repartition("block")
        .groupBy("block")
        .agg(F.flatten(F.collect_list(F.array("place", "rank"))).alias("rare"))
    )


def _join_rare_words(blocks: DataFrame, rare_words: DataFrame) -> DataFrame:
    return blocks.join(rare_words.hint("merge"), "block", "left")


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.StructScalar]:
    return (row for batch in batches for row in batch.to_struct_array())


def _build_examples(
    block: pa.StructScalar, content: BlockContent, model: MaskedModel
) -> _Examples:
    lexicon = Lexicon.read(block["lexicon"])
    network = model.network
    vocab_indices = arrays.lookup_indices(model.vocabulary.hashes, lexicon.hashes)
    ranks = model.vocabulary.ranks[vocab_indices]
    if block["rare"].is_valid:
        rare_pairs = block["rare"].values.to_numpy()
        ranks[rare_pairs[::2]] = rare_pairs[1::2]
    # Frequent words get dedicated input IDs; the rest are hashed by their first and last two bytes.
    num_dedicated = network.inputs // 2
    affix_buckets = arrays.splitmix64(lexicon.affixes) % np.uint64(
        network.inputs - num_dedicated
    )
    input_ids = np.append(model.vocabulary.inputs, num_dedicated)[vocab_indices]
    input_ids = np.where(
        input_ids < num_dedicated,
        input_ids,
        num_dedicated + affix_buckets.astype(np.int64),
    )
    input_ids = input_ids.astype(np.min_scalar_type(network.inputs))

    pad_offsets = network.reach * np.arange(1, len(content.offsets) + 1)
    positions = np.arange(len(content.words)) + pad_offsets[:-1].repeat(
        np.diff(content.offsets)
    )
    sequence = np.full(len(positions) + pad_offsets[-1], _BOUNDARY_ID, input_ids.dtype)
    sequence[positions] = input_ids.take(content.words)
    return _Examples(sequence, positions, content.words, ranks)


def _train_shard(
    model: MaskedModel,
    blocks: Iterable[pa.StructScalar],
    learning_rate: float,
    seed: list[int],
) -> tuple[np.ndarray, int]:
    """Train for one pass over a shard and return the parameter update and the word count."""
    parameters = model.parameters.copy()
    rng = np.random.default_rng(seed)
    num_words = 0
    for block in blocks:
        sequence, positions, entries, ranks = _build_examples(
            block, BlockContent.read(block["content"]), model
        )
        order = rng.permutation(len(positions))
        positions = positions.take(order)
        entries = entries.take(order)
        classes = model.order.classes(ranks).take(entries)
        paths = model.order.paths(ranks).take(entries)
        model.network.learn(
            parameters, sequence, positions, classes, learning_rate, paths
        )
        num_words += len(positions)
    if not np.isfinite(parameters).all():
        raise FloatingPointError("training diverged; lower the learning rate")
    return parameters - model.parameters, num_words


def _sum_parameter_updates(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        values, offsets = arrays.flatten_list_array(batch["change"])
        updates = np.split(values, offsets[1:-1])
        for chunk_id, update in zip(batch["piece"].to_pylist(), updates, strict=True):
            sums[chunk_id] = sums.get(chunk_id, 0) + update
    for chunk_id, total in sums.items():
        yield pa.record_batch(
            {
                "piece": [chunk_id],
                "change": arrays.to_list_array(total, [0, len(total)]),
            }
        )


def _train_and_average(
    shards: DataFrame,
    model: MaskedModel,
    learning_rate: float,
    seed: list[int],
    words_per_shard: int,
) -> MaskedModel:
    """Train one replica per shard and apply the average update, weighted by word count."""
    task_model = model.for_tasks()

    def train_replicas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(task_model.parameters) + 1, np.int64)
        for shard, shard_blocks in groupby(
            _iter_rows(batches), lambda block: block["shard"]
        ):
            update, num_words = _train_shard(
                task_model, shard_blocks, learning_rate, [*seed, shard.as_py()]
            )
            total += np.rint(
                np.append(update, 1.0) * (num_words / words_per_shard / _QUANTUM)
            ).astype(np.int64)
        chunks = arrays.to_list_array(
            total, np.arange(_PARAMETER_CHUNKS + 1) * len(total) // _PARAMETER_CHUNKS
        )
        if total.any():
            yield pa.record_batch(
                {"piece": np.arange(_PARAMETER_CHUNKS), "change": chunks}
            )

    updates = shards.mapInArrow(train_replicas, "piece long, change array<long>")
    with releasing_shuffles(shards.sparkSession):
        sums = (
            updates.repartition("piece")
            .mapInArrow(_sum_parameter_updates, updates.schema)
            .toArrow()
        )
    if not len(sums):
        return model
    total = arrays.flatten_list_array(sums.sort_by("piece")["change"].combine_chunks())[
        0
    ]
    mean_update = total[:-1] / max(total[-1], 1)
    return replace(model, parameters=model.parameters + mean_update.astype(np.float32))


def _dealt(texts: DataFrame, config: TrainingConfig, shards_per_step: int) -> DataFrame:
    """Partition texts by ``shard`` in seeded random order; each step uses consecutive shard IDs."""
    key_hash = F.xxhash64(F.lit(config.seed), F.lit(0), "key")
    shard = F.pmod("draw", config.steps) * shards_per_step + F.pmod(
        F.shiftright("draw", 32), shards_per_step
    )
    return (
        texts.withColumn("draw", key_hash)
        .withColumn("shard", shard.cast("int"))
        .repartitionById(config.steps * shards_per_step, "shard")
        .sortWithinPartitions("shard", "draw")
    )


def _train_model(
    docs: DataFrame, config: TrainingConfig
) -> tuple[MaskedModel, DataFrame]:
    """Return the trained model and the blocks with their rare words, keyed by ``doc_id`` and text."""
    tune_session(docs.sparkSession)
    texts = docs.withColumns(_keyed_text_columns("doc_id")).select("key", "text")
    total_words = word_blocks.count_total_words(texts)
    shards_per_step = max(math.ceil(total_words / config.steps / config.shard_words), 1)
    words_per_shard = math.ceil(total_words / config.steps / shards_per_step)
    blocks = word_blocks.encode(_dealt(texts, config, shards_per_step))
    model = _init_model(blocks, config)
    rare_words = _lookup_rare_words(blocks, model)
    shard = word_blocks.get_block_shard(F.col("block"))
    total_steps = config.epochs * config.steps if total_words else 0
    for step in range(total_steps):
        first_shard = step % config.steps * shards_per_step
        in_step = shard.between(first_shard, first_shard + shards_per_step - 1)
        shards = (
            _join_rare_words(blocks.filter(in_step), rare_words.filter(in_step))
            .withColumn("shard", (shard - first_shard).cast("int"))
            .repartitionById(shards_per_step, "shard")
            .sortWithinPartitions("block")
        )
        learning_rate = config.learning_rate * (1 - step / total_steps)
        model = _train_and_average(
            shards, model, learning_rate, [config.seed, step], words_per_shard
        )
    return model, _join_rare_words(blocks, rare_words)


def _score_documents(
    docs: DataFrame, model: MaskedModel, blocks: DataFrame, *id_columns: str
) -> DataFrame:
    task_model = model.for_tasks()

    def score_block(block: pa.StructScalar) -> pa.RecordBatch:
        content = BlockContent.read(block["content"])
        sequence, positions, entries, ranks = _build_examples(
            block, content, task_model
        )
        classes = task_model.order.classes(ranks)[entries]
        paths = task_model.order.paths(ranks).take(entries)
        log_probs = task_model.network.log_probabilities(
            task_model.parameters, sequence, positions, classes, paths
        )
        sizes = np.diff(content.offsets)
        totals = arrays.segment_sums(log_probs, content.offsets)
        return pa.record_batch({"key": content.keys, "n_words": sizes, "total": totals})

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(score_block, _iter_rows(batches))

    scores = (
        blocks.mapInArrow(score_batches, "key binary, n_words long, total double")
        .groupBy("key")
        .agg(F.max("n_words").alias("n_words"), F.max("total").alias("total"))
    )
    passthrough = PassthroughColumns(docs)
    total = F.col("total")
    keyed_docs = passthrough.beside(key=_keyed_text_columns(*id_columns)["key"])
    return passthrough.restore(
        keyed_docs.join(prepare_skew_join(scores).hint("merge"), "key", "left"),
        "n_words",
        pseudo_log_likelihood=total,
        pseudo_perplexity=F.exp(F.try_divide(-total, F.col("n_words"))),
    )


def train(docs: DataFrame, config: TrainingConfig = TrainingConfig()) -> MaskedModel:
    """Train on every word of ``text``; ``doc_id`` only spreads duplicate texts across shards.

    Words are split on ASCII whitespace. Duplicate rows count once per occurrence. A corpus without
    words yields a model that treats every word as the unknown word, with probability 1.
    """
    return _train_model(docs, config)[0]


def score(docs: DataFrame, model: MaskedModel) -> DataFrame:
    """Add ``n_words``, ``pseudo_log_likelihood`` in nats, and ``pseudo_perplexity`` per word.

    The higher the perplexity, the less the text resembles the corpus. A null text, or one without
    words, has log-likelihood 0 and a null perplexity. Duplicate rows are preserved.
    """
    texts = docs.withColumns({**_keyed_text_columns(), "shard": F.spark_partition_id()})
    blocks = word_blocks.encode(texts)
    return _score_documents(
        docs, model, _join_rare_words(blocks, _lookup_rare_words(blocks, model))
    )


def train_and_score(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Compute ``score(docs, train(docs))``, encoding the texts and looking up words only once."""
    return _score_documents(docs, *_train_model(docs, config), "doc_id")
