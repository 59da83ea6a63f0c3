"""Predefined queries that run the text operators on full tables from a dataset directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barloom.llm import (
    alignment,
    bpe,
    filter_audit,
    jaccard,
    masked_lm,
    mixing,
    quality,
    quality_classifier,
    repeats,
    toxicity,
    url_filter,
    warc,
)
from barloom.llm.columns import text_or_empty, extract_words
from barloom.llm.execution import materialize
from barloom.llm.tokenizer_pair import TokenizerPair
from barloom.session import new_scratch_path

# Assigned round-robin to sources sorted by name.
SOURCE_WEIGHTS = (3, 1, 2)
MIX_CONFIG = mixing.MixConfig(volume=1.5, max_epochs=2, cut_to_target=True)

# Each rule is (host, path, verdict).
URL_RULES = (
    ("net", "/", url_filter.BLOCK),
    ("example.net", "/en/", url_filter.ALLOW),
    ("example.com", "/de/", url_filter.BLOCK),
    ("org", "/fr/", url_filter.ALLOW),
)
TOXICITY_THRESHOLD = 0.3
QUALITY_THRESHOLD = 0.3
VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
ALIGNED_TOKENIZERS = ("byte_bpe_50k.json", "piece_bpe_32k.model")


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the dataset directory."""
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def assign_source_weights(docs: DataFrame) -> DataFrame:
    """Assign ``SOURCE_WEIGHTS`` round-robin to distinct sources in code point order, nulls last."""
    sources = docs.select(F.col("source").cast("string")).distinct()
    source_window = Window.partitionBy(F.lit(0)).orderBy(
        F.col("source").asc_nulls_last()
    )
    weight_index = (F.row_number().over(source_window) - 1) % len(SOURCE_WEIGHTS)
    return sources.withColumn("weight", F.lit(list(SOURCE_WEIGHTS))[weight_index])


def load_default_ranks() -> dict[bytes, int]:
    """Load the byte-level BPE vocabulary from ``TOKENIZER_DIR``."""
    return bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's word count and shards in a mix 1.5 times the corpus size.

    Words are counted in the mixed output, so documents left out of the mix have a count of 0.
    """
    docs = read_table(spark, sf_dir, "documents")
    plan = materialize(mixing.plan_mix(docs, assign_source_weights(docs), MIX_CONFIG))
    join_keys = ["row_key", "copy"]
    metadata_cols = ("doc_id", "size", "source_size", "target")
    mixed = mixing.mix_by_plan(docs, plan, *join_keys)
    word_counts = mixed.groupBy(*join_keys).agg(
        F.sum(F.size(extract_words(text_or_empty()))).alias("taken"),
        F.sort_array(F.collect_list("shard")).alias("shards"),
    )
    all_docs = plan.select(*join_keys, "source", *metadata_cols).distinct()
    return all_docs.join(word_counts, join_keys, "left").select(
        *metadata_cols,
        F.coalesce("taken", F.lit(0)).alias("taken"),
        "source",
        F.coalesce("shards", F.array()).alias("shards"),
    )


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the 25% holdout set used for model evaluation."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train on 75% of the labels and return each document's toxicity and offending sentences."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = is_held_out(F.col("doc_id"))
    model = toxicity.train(docs, read_table(spark, sf_dir, "labels").filter(~held_out))
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return toxicity.score(docs, model, TOXICITY_THRESHOLD).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "offending",
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each page's host, path, matching URL rule and allow/block verdict."""
    rule_array = F.array(*(F.struct(*map(F.lit, rule)) for rule in URL_RULES))
    rules = (
        spark.range(0, 1, 1, 1)
        .select(F.inline(rule_array))
        .toDF("host", "path", "verdict")
    )
    classified = url_filter.classify_urls(read_table(spark, sf_dir, "pages"), rules)
    return classified.select("page_id", "host", "path", "rule", "verdict")


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's statistics, distance from its group's profile and filter result."""
    docs = read_table(spark, sf_dir, "documents").select(
        "doc_id", "text", "lang", "source"
    )
    stats_df = materialize(quality.with_statistics(docs).drop("text"))
    return quality.evaluate_quality(stats_df, quality.fit_profiles(stats_df)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "distance"),
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's repeated byte and span counts, and a digest of the remaining bytes."""
    repeats_df = repeats.find_repeats(read_table(spark, sf_dir, "documents"))
    spans = F.col("repeats")
    n_removed = F.aggregate(
        spans, F.lit(0), lambda total, span: total + span.stop - span.start
    )
    return repeats_df.select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        n_removed.cast("long").alias("n_removed"),
        F.size(spans).cast("long").alias("n_spans"),
        F.sha2(repeats.remove_spans(text_or_empty(), spans), 256).alias("kept_sha256"),
    )


def warc_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to a new WARC archive in shared scratch storage and read its records back."""
    output_dir = new_scratch_path(spark, "warc")
    warc.write_warc(read_table(spark, sf_dir, "pages"), output_dir)
    unprefixed_digest = F.substring_index("payload_digest", ":", -1).alias(
        "payload_digest"
    )
    return warc.read_warc(spark, output_dir, payloads=False).select(
        "page_id",
        "payload_bytes",
        unprefixed_digest,
        "record_type",
        "refers_to",
        "file",
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's shingle count and the smallest id in its near-duplicate component."""
    components = jaccard.link_similar(read_table(spark, sf_dir, "documents"))
    return components.select("doc_id", "n_shingles", "component_id")


def round_trip_digests() -> list[Column]:
    """Return token count, id digest and decoded digest columns for ``bpe.round_trip`` output."""
    return [
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    ]


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""
    tokenized = bpe.round_trip(
        read_table(spark, sf_dir, "documents"), load_default_ranks()
    )
    return tokenized.select("doc_id", *round_trip_digests())


def pseudo_likelihoods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document with a masked language model trained on the full corpus."""
    docs = read_table(spark, sf_dir, "documents")
    scored = masked_lm.train_and_score(docs)
    return scored.select(
        "doc_id", "n_words", "pseudo_log_likelihood", "pseudo_perplexity"
    )


def filter_interactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count documents removed per language and step for all 120 orderings of five common filters.

    The filters reject short texts (A), repetitive texts (B), excessive uppercase (C), symbols (D)
    and duplicates (E). Labels are used to count the good and toxic documents removed at each step.
    """
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text", "lang")
    label_flags = (
        F.bool_or(F.col(name) == 1).alias(name) for name in ("quality", "toxic")
    )
    labels = read_table(spark, sf_dir, "labels").groupBy("doc_id").agg(*label_flags)
    filters = {
        "A": F.col("n_words") < 200,
        "B": 100 * F.col("n_distinct_words") < 50 * F.col("n_words"),
        "C": 100 * F.col("n_capitals") > 3 * F.col("n_chars"),
        "D": F.col("has_symbols"),
        "E": F.col("is_copy"),
    }
    return filter_audit.audit(
        filter_audit.compute_filter_signals(docs).join(labels, "doc_id", "left"),
        filters,
        part=text_or_empty("lang"),
        losses={"good_lost": F.col("quality"), "toxic_lost": F.col("toxic")},
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train on 80% of the labels and return each document's probability of being good quality."""
    held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False)
    )
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    stats_df = materialize(quality_classifier.with_statistics_vector(docs).drop("text"))
    labels = read_table(spark, sf_dir, "labels").filter(~held_out)
    scored = quality_classifier.score(
        stats_df, quality_classifier.train(stats_df, labels)
    )
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "ridge_score",
    )


def load_default_tokenizer_pair() -> TokenizerPair:
    """Load the byte-level BPE and SentencePiece tokenizers from ``TOKENIZER_DIR``."""
    tokenizer_dir = os.environ["TOKENIZER_DIR"]
    return TokenizerPair.read(
        *(os.path.join(tokenizer_dir, name) for name in ALIGNED_TOKENIZERS)
    )


def tokenizer_alignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Align two tokenizers on each document and report how common its links are in the corpus."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return alignment.compute_alignment_stats(
        docs, load_default_tokenizer_pair()
    ).documents
