"""Sentence-level toxicity scoring, trained on document labels by multiple-instance learning.

A document is a bag of sentences and is toxic if any sentence is. Each sentence gets a logistic
score from its words and their stems, and the scores are combined with a noisy-OR:

    P(toxic) = 1 - (1 - leak) * product over sentences of (1 - score)

The leak term accounts for labels that no sentence explains. A sentence with no evidence scores
exactly 0, so length alone never makes a text toxic. Training maximises the likelihood of the
document labels only, but yields sentence scores that locate the toxic content.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.llm import arrays
from barloom.llm.columns import text_or_empty
from barloom.llm.execution import (
    materialize,
    materialize_with_metrics,
    with_struct_fields,
)

_STEM_LETTERS = 5
_SENTENCE_ENDS = np.frombuffer(b".!?", np.uint8)
_SEPARATORS = np.array([byte < 0x80 and not chr(byte).isalnum() for byte in range(256)])

# A sentence scores about 0.5 when its evidence offsets this bias. The bias is fixed because, if it
# were learnt, regularisation would shift it in exchange for smaller weights.
_BIAS = -6.0
# Prior mean (also the initial value) and prior strength for the leak log-odds, to keep it finite.
_PRIOR_LEAK, _PRIOR_STRENGTH = -4.0, 0.25
# Number of toxic documents at which the weight priors from feature selection are halved.
_FEW_TOXIC = 300
_STEPS, _LEARNING_RATE = 400, 0.3


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits, feature selection threshold and regularisation for training.

    The model is fitted to a sample: the ``max_documents`` labelled ids with the smallest hashes,
    further limited to ``max_entries`` feature occurrences in total. A text that exceeds the
    remaining budget is skipped. Features are all words and stems over-represented in toxic
    documents, with a G-test statistic of at least ``min_evidence``. ``penalty`` is the L1 penalty,
    in nats per unit, on a weight's distance from the prior derived from that test.
    """

    max_documents: int = 50_000
    max_entries: int = 2_000_000
    min_evidence: float = 10.83
    penalty: float = 0.5


@dataclass(frozen=True)
class ToxicityModel:
    """Feature hashes in ascending order, their weights, and the leak log-odds."""

    features: np.ndarray
    weights: np.ndarray
    leak: float


class _Sentences(NamedTuple):
    """Sentences of a batch of texts; ``features`` holds word and stem hashes per distinct word."""

    words: arrays.Words
    features: np.ndarray
    first_words: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    stops: np.ndarray


def _split_sentences(texts: pa.Array) -> _Sentences:
    """Split at newlines and whitespace after ``.``, ``!`` or ``?``; drop sentences with no words."""
    data, text_offsets = arrays.flat(texts)
    words = arrays.split_words(texts, _SEPARATORS.take)
    whitespace = np.flatnonzero(arrays.is_blank(data))
    breaks = whitespace[
        (data[whitespace] == ord("\n")) | np.isin(data[whitespace - 1], _SENTENCE_ENDS)
    ]
    breaks = np.union1d(breaks, text_offsets)
    first_words = np.searchsorted(words.starts, breaks)
    nonempty = np.flatnonzero(np.diff(first_words))

    terms = pc.replace_substring_regex(words.spellings, r"[^\pL\pM\pN]+", "")
    terms = pc.utf8_lower(terms)
    stems = pc.utf8_slice_codeunits(terms, 0, _STEM_LETTERS)
    features = np.column_stack(
        [arrays.hash_strings(terms), ~arrays.hash_strings(stems)]
    )
    return _Sentences(
        words,
        features.view(np.int64),
        np.append(first_words[nonempty], len(words.ids)),
        np.searchsorted(breaks[nonempty], text_offsets),
        breaks[nonempty],
        breaks[nonempty + 1],
    )


def _softplus(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to the hazard ``-log(1 - p)``, which turns the noisy-OR into a sum."""
    return np.logaddexp(0, log_odds)


def _hazard(evidence: np.ndarray) -> np.ndarray:
    """Return a sentence's hazard minus the baseline of a sentence with no evidence."""
    return _softplus(_BIAS + evidence) - _softplus(_BIAS)


def _probability(hazard: np.ndarray) -> np.ndarray:
    return -np.expm1(-hazard)


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_documents: int
) -> DataFrame:
    doc_labels = labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull())
    doc_labels = doc_labels.groupBy("doc_id").agg(
        F.bool_or(F.col("toxic").cast("int") > 0).alias("toxic")
    )
    sampled_labels = doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_documents
    )
    return docs.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )


def _count_documents_per_feature(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the total and toxic document frequency of each feature, per batch."""
    for batch in batches:
        counts = []
        for chunk in arrays.chunk_slices(
            pc.binary_length(batch["text"]).to_numpy(), arrays.CHUNK_BYTES
        ):
            words, features, *_ = _split_sentences(batch["text"][chunk])
            ids, uniques = pd.factorize(features.ravel())
            pairs = pd.unique(
                (ids.reshape(-1, 2)[words.ids] << 32 | words.owners[:, None]).ravel()
            )
            is_toxic = np.asarray(batch["toxic"][chunk])[pairs & 0xFFFFFFFF]
            doc_freq = np.bincount(pairs >> 32, minlength=len(uniques))
            toxic_freq = np.bincount(pairs[is_toxic] >> 32, minlength=len(uniques))
            counts.append(
                pa.table({"feature": uniques, "seen": doc_freq, "bad": toxic_freq})
            )
        grouped = pa.concat_tables(counts).group_by("feature", use_threads=False)
        yield from grouped.aggregate([("seen", "sum"), ("bad", "sum")]).to_batches()


def _select_features(
    sample: DataFrame, toxic_fraction: float, config: TrainingConfig
) -> pa.Table:
    """Return each ``feature`` over-represented in toxic documents, sorted, with its ``log_odds``.

    These are the log-odds that the association is not due to chance, corrected for the number of
    features tested.
    """
    counts, metrics = materialize_with_metrics(
        sample.select(F.make_valid_utf8("text").alias("text"), "toxic")
        .mapInArrow(
            _count_documents_per_feature, "feature long, seen_sum long, bad_sum long"
        )
        .groupBy("feature")
        .agg(F.sum("seen_sum").alias("seen"), F.sum("bad_sum").alias("bad")),
        share="coalesce(sum(bad) / sum(seen), 0)",
        tried="count_if(seen > 2) + 1",
    )
    doc_freq = F.col("seen")
    toxic_freq = F.col("bad")
    base_rate = max(metrics["share"], toxic_fraction)

    def g_term(observed: Column, expected: Column) -> Column:
        return F.coalesce(
            observed * F.log(F.try_divide(observed, expected)), F.lit(0.0)
        )

    g_stat = 2 * (
        g_term(toxic_freq, doc_freq * base_rate)
        + g_term(doc_freq - toxic_freq, doc_freq * (1 - base_rate))
    )
    selected = counts.where(
        (toxic_freq > doc_freq * base_rate) & (g_stat >= config.min_evidence)
    )
    selected = selected.withColumn("log_odds", g_stat / 2 - math.log(metrics["tried"]))
    return selected.select("feature", "log_odds").toArrow().sort_by("feature")


def _build_feature_bags(
    sample: DataFrame, features: np.ndarray, config: TrainingConfig
) -> pa.Table:
    """Encode each sampled document as the sentence and feature indices of its feature occurrences."""

    def extract_features(texts: pa.Array) -> pa.Array:
        sentences = _split_sentences(texts)
        feature_ids = arrays.lookup_indices(features, sentences.features)[
            sentences.words.ids
        ]
        word_indices, feature_types = np.nonzero(feature_ids < len(features))
        sentence_ids = (
            np.searchsorted(sentences.first_words, word_indices, side="right") - 1
        )
        bounds = np.searchsorted(sentence_ids, sentences.offsets)
        return arrays.to_struct_array(
            sentence=arrays.to_list_array(
                sentence_ids - np.repeat(sentences.offsets[:-1], np.diff(bounds)),
                bounds,
            ),
            feature=arrays.to_list_array(
                feature_ids[word_indices, feature_types], bounds
            ),
        )

    return_schema = "sentence array<long>, feature array<long>"
    bag = arrays.text_udf(extract_features, return_schema, F.col("text")).alias("bag")
    bags = sample.select(F.xxhash64("doc_id", "text").alias("draw"), "toxic", bag)
    bags = materialize(bags.dropDuplicates(["draw"]))
    sizes = bags.select("draw", F.size("bag.feature").alias("entries"))
    remaining_entries = config.max_entries
    sample_keys = []
    for sample_key, num_entries in (
        sizes.orderBy("draw").limit(config.max_documents).collect()
    ):
        if num_entries <= remaining_entries:
            remaining_entries -= num_entries
            sample_keys.append(sample_key)
    keys_df = sample.sparkSession.createDataFrame(
        pa.table({"draw": pa.array(sample_keys, pa.int64())})
    )
    selected_bags = bags.join(F.broadcast(keys_df), "draw", "left_semi")
    return selected_bags.select("draw", "toxic", "bag.*").toArrow().sort_by("draw")


def _fit(
    bags: pa.Table, features: np.ndarray, priors: np.ndarray, penalty: float
) -> ToxicityModel:
    """Maximise the penalised likelihood with Adam, keeping the weights non-negative."""
    is_toxic = bags["toxic"].to_numpy().astype(bool)
    feature_ids, bounds = arrays.flatten_list_array(bags["feature"].combine_chunks())
    entry_bag_ids = arrays.expand_segments(np.diff(bounds))[0]
    keys = (
        entry_bag_ids << 32
        | arrays.flatten_list_array(bags["sentence"].combine_chunks())[0]
    )
    keys, sentence_ids = np.unique(keys, return_inverse=True)
    bag_ids = keys >> 32

    def compute_gradient(params: np.ndarray) -> np.ndarray:
        weights, leak = params[:-1], params[-1]
        evidence = np.bincount(sentence_ids, weights[feature_ids], len(bag_ids))
        total_hazard = _softplus(leak) + np.bincount(
            bag_ids, _hazard(evidence), len(bags)
        )
        hazard_grad = np.where(is_toxic, 1 - 1 / _probability(total_hazard), 1.0)
        sentence_grad = hazard_grad[bag_ids] * _probability(_softplus(_BIAS + evidence))
        weight_grad = np.bincount(
            feature_ids, sentence_grad[sentence_ids], len(features)
        )
        weight_grad = weight_grad + np.where(weights < priors, -penalty, penalty)
        leak_grad = hazard_grad.sum() * _probability(_softplus(leak))
        return np.append(
            weight_grad, leak_grad + _PRIOR_STRENGTH * (leak - _PRIOR_LEAK)
        )

    # Initialise all weights well above 0, where the gradient would almost vanish.
    params = np.append(np.full(len(features), -_BIAS / 2), _PRIOR_LEAK)
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step in range(1, _STEPS + 1):
        grad = compute_gradient(params)
        first_moment += 0.1 * (grad - first_moment)
        second_moment += 0.05 * (grad**2 - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.95**step)) + 1e-8)
        )
        params -= _LEARNING_RATE * (1 - step / _STEPS) * direction
        params[:-1] = np.maximum(params[:-1], 0)
    is_nonzero = params[:-1] > 0
    return ToxicityModel(
        features[is_nonzero], params[:-1][is_nonzero], float(params[-1])
    )


def train(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on the texts in ``docs`` whose ``doc_id`` has a ``toxic`` label (0 or 1).

    Labels with a null in either column are ignored, an id with conflicting labels counts as toxic,
    and duplicate rows are fitted once. Without usable labels the model flags nothing as toxic.
    """
    sample, metrics = materialize_with_metrics(
        _sample_labelled_docs(docs, labels, config.max_documents),
        toxic="count_if(toxic)",
        share="coalesce(avg(int(toxic)), 0)",
    )
    selected = _select_features(sample, metrics["share"], config)
    features, log_odds = (selected[name].to_numpy() for name in ("feature", "log_odds"))
    # With few labels, shrinking towards 0 would drop toxic terms that only co-occur with others.
    prior_scale = _FEW_TOXIC / (_FEW_TOXIC + metrics["toxic"])
    priors = prior_scale * np.clip(log_odds, 0, -_BIAS / 2)
    return _fit(
        _build_feature_bags(sample, features, config), features, priors, config.penalty
    )


def score(
    docs: DataFrame, model: ToxicityModel, sentence_threshold: float = 0.3
) -> DataFrame:
    """Add ``score``, the probability that the text is toxic, and its ``offending`` sentences.

    Sentences scoring at least ``sentence_threshold`` are listed in document order, each with its
    ``start`` and ``stop`` UTF-8 byte offsets, its ``score`` and the ``sentence`` text. Scores depend
    only on the text. A null text, or one with no words, gets the model's leak probability. Rows are
    scored independently, so duplicates are preserved.
    """
    weights = np.append(model.weights, 0.0)

    def score_batch(texts: pa.Array) -> pa.Array:
        data, text_offsets = arrays.flat(texts)
        sentences = _split_sentences(texts)
        word_weights = weights[
            arrays.lookup_indices(model.features, sentences.features)
        ].sum(axis=1)
        evidence = arrays.segment_sums(
            word_weights[sentences.words.ids], sentences.first_words
        )
        hazards = _hazard(evidence)
        flagged = np.flatnonzero(_probability(hazards) >= sentence_threshold)
        bounds = np.searchsorted(flagged, sentences.offsets)
        starts = sentences.starts[flagged]
        stops = sentences.stops[flagged]
        starts = starts + arrays.is_blank(data[starts])
        text_starts = np.repeat(text_offsets[:-1], np.diff(bounds))
        offending = arrays.to_struct_array(
            start=starts - text_starts,
            stop=stops - text_starts,
            score=_probability(hazards[flagged]),
            sentence=arrays.extract_byte_ranges(data, starts, stops).cast(pa.string()),
        )
        total_hazard = _softplus(model.leak) + arrays.segment_sums(
            hazards, sentences.offsets
        )
        return arrays.to_struct_array(
            score=_probability(total_hazard),
            offending=arrays.to_list_array(offending, bounds),
        )

    sentence_schema = "struct<start: long, stop: long, score: double, sentence: string>"
    return_schema = f"score double, offending array<{sentence_schema}>"
    return with_struct_fields(
        docs, arrays.text_udf(score_batch, return_schema, text_or_empty())
    )
