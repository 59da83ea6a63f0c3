"""Allow or block pages against a list of URL prefixes, using only built-in Spark functions.

A URL can only match a rule entry that is a suffix of its host followed by a prefix of its path.
These candidates are probed, within the page's row, against a blocked Bloom filter of the rules,
which is small enough to send to every executor regardless of the number of rules. Pages with no
possible match need no further work and are never shuffled. The rest go through an exact hash join,
which removes the false positives.
"""

from __future__ import annotations

import math
import string
from collections.abc import Callable
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.llm.columns import text_or_empty
from barloom.llm.execution import (
    PassthroughColumns,
    prepare_skew_join,
    materialize,
    materialize_with_metrics,
)
from barloom.session import MAX_BROADCAST_BYTES, size_in_bytes

ALLOW, BLOCK = "allow", "block"

# A block is one cache line of eight 64-bit words, and an entry sets one bit in each of them.
_BLOCK_WORDS = 8
_BLOCK_BYTES = 8 * _BLOCK_WORDS
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def parse_host_and_path(url: Column) -> dict[str, Column]:
    """Extract a URL's ASCII-lowercased host and raw path; both are empty without ``://``."""
    host, path = (
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    return {"host": _ascii_lower(host), "path": path}


def canonicalize(host: Column, path: Column) -> dict[str, Column]:
    """Strip the host's userinfo, port and trailing dot, and collapse repeated path slashes."""
    return {
        "host": F.regexp_replace(host, r"(?s)^.*@|\.?(:\d*)?\z", ""),
        "path": F.regexp_replace(F.concat(F.lit("/"), path), "/+", "/"),
    }


def rules_from_urls(urls: DataFrame, verdict: str = BLOCK) -> DataFrame:
    """Build rules from a ``url`` column, whose values may omit the scheme."""
    url = F.regexp_replace(F.trim("url"), r"^(\w+://)?", "://")
    parts = canonicalize(**parse_host_and_path(url))
    return urls.select(*(part.alias(name) for name, part in parts.items())).withColumn(
        "verdict", F.lit(verdict)
    )


def _block_index(entry: Column, num_blocks: int) -> Column:
    return F.pmod(F.xxhash64(entry), F.lit(num_blocks))


def _bit_masks(entry: Column) -> list[Column]:
    """Return an entry's single-bit mask for each word of its block."""
    entry_hash = F.xxhash64(entry, F.lit("bits"))
    positions = (
        F.shiftright(entry_hash, 6 * word).bitwiseAND(63)
        for word in range(_BLOCK_WORDS)
    )
    one = F.lit(1).cast("long")
    return [
        F.call_function("shiftleft", one, position.cast("int"))
        for position in positions
    ]


def build_bloom_filter(entries: DataFrame, num_blocks: int) -> DataFrame:
    """Build a Bloom filter over ``entry``, as one row with the ``words`` of all its blocks."""
    entry = F.col("entry")
    words = F.array(*map(F.bit_or, _bit_masks(entry)))
    used_blocks = entries.groupBy(_block_index(entry, num_blocks).alias("id")).agg(
        words.alias("words")
    )
    all_blocks = entries.sparkSession.range(num_blocks).join(used_blocks, "id", "left")
    empty_words = F.array_repeat(F.lit(0).cast("long"), _BLOCK_WORDS)
    block = F.struct("id", F.coalesce("words", empty_words).alias("words"))
    return materialize(
        all_blocks.agg(
            F.flatten(F.sort_array(F.collect_list(block))["words"]).alias("words")
        )
    )


def _might_contain(entry: Column, words: Column, num_blocks: int) -> Column:
    offset = (_block_index(entry, num_blocks) * _BLOCK_WORDS).cast("int")
    bits_set = (
        words[offset + i].bitwiseAND(mask) != 0
        for i, mask in enumerate(_bit_masks(entry))
    )
    return reduce(and_, bits_set)


def _apply_bloom_filter(
    df: DataFrame, bloom: DataFrame, predicate: Callable[[Column], Column]
) -> DataFrame:
    """Filter rows with a ``predicate`` over the Bloom filter's words.

    A lambda cannot contain a subquery, so the words are bound to a temporary column. Spark inlines
    that column, so the words are never copied into the rows.
    """
    with_bloom = df.withColumn("bloom_words", bloom.scalar())
    return with_bloom.filter(predicate(F.col("bloom_words"))).drop("bloom_words")


def filter_possible_hits(
    candidates: DataFrame, bloom: DataFrame, num_blocks: int
) -> DataFrame:
    """Keep candidates whose ``entry`` may be in the Bloom filter, with no false negatives."""
    return _apply_bloom_filter(
        candidates,
        bloom,
        lambda words: _might_contain(F.col("entry"), words, num_blocks),
    )


def _deduplicate_rules(rules: DataFrame) -> DataFrame:
    """Deduplicate valid rules by host and path; ``block`` wins if their verdicts conflict."""
    entry = F.struct(
        _ascii_lower(F.col("host")).alias("host"), text_or_empty("path").alias("path")
    )
    valid_rules = rules.filter(
        (F.col("host") != "") & F.col("verdict").isin(ALLOW, BLOCK)
    )
    return valid_rules.groupBy(entry.alias("entry")).agg(
        F.bool_or(F.col("verdict") == BLOCK).alias("blocks")
    )


def _url_variants() -> Column:
    """Return a row's raw ``host`` and ``path``, plus their canonical form if it differs."""
    host, path = F.col("host"), F.col("path")
    canonical_parts = (
        part.alias(name) for name, part in canonicalize(host, path).items()
    )
    return F.array_distinct(F.array(F.struct(host, path), F.struct(*canonical_parts)))


class _RuleLengths(NamedTuple):
    """The distinct host label counts and path lengths found in the rules."""

    host_labels: list[int]
    path_lengths: list[int]

    def entries(self, variant: Column) -> Column:
        """Return a URL variant's distinct (host suffix, path prefix) pairs of these lengths."""

        def substrings(
            lengths: list[int], extract: Callable[[Column], Column]
        ) -> Column:
            return F.array_distinct(
                F.transform(F.lit(sorted(lengths)).cast("array<int>"), extract)
            )

        def host_suffix(num_labels: Column) -> Column:
            return F.call_function(
                "substring_index", variant["host"], F.lit("."), -num_labels
            )

        def entries_for_host(host: Column) -> Column:
            paths = substrings(
                self.path_lengths, lambda length: F.left(variant["path"], length)
            )
            return F.transform(
                paths, lambda path: F.struct(host.alias("host"), path.alias("path"))
            )

        return F.flatten(
            F.transform(substrings(self.host_labels, host_suffix), entries_for_host)
        )

    def candidates(self, urls: DataFrame) -> DataFrame:
        """Explode URLs to one row per candidate ``entry``; ``as_written`` marks the raw variant."""
        return urls.select(
            "host", "path", F.explode(_url_variants()).alias("form")
        ).select(
            *("host", "path"),
            (F.col("form") == F.struct("host", "path")).alias("as_written"),
            F.explode(self.entries(F.col("form"))).alias("entry"),
        )


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    *,
    default: str = ALLOW,
    bits_per_entry: float = 16,
    max_filter_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add each page's ``host`` and ``path``, the ``rule`` matching its URL, and its ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (``allow`` or ``block``); rules without a host
    or a valid verdict are ignored. A rule matches its host and all subdomains if its path is a
    prefix of the URL's. The longest match wins; ties go to the longer host, then to ``block``.

    A URL whose raw form matches no rule has a null ``rule``. Its verdict comes from its canonical
    form (see ``canonicalize``), so that a port or a doubled slash cannot bypass the rules, and
    falls back to ``default``. A null URL, or one without ``://``, has an empty host and path and
    also gets ``default``. Duplicate rows are preserved.

    The Bloom filter never exceeds ``max_filter_bytes``: more rules only raise its false positive
    rate. ``pages`` is scanned twice: once for rows with a possible match and once for the rest.
    """
    entries = _deduplicate_rules(rules)
    entries, metrics = materialize_with_metrics(
        entries,
        count="count(*)",
        size=size_in_bytes(entries),
        host_labels="collect_set(size(split(entry.host, '[.]')))",
        path_lengths="collect_set(length(entry.path))",
    )
    filter_bytes = min(metrics["count"] * bits_per_entry / 8, max_filter_bytes)
    num_blocks = max(1, math.floor(filter_bytes / _BLOCK_BYTES))
    bloom = build_bloom_filter(entries, num_blocks)
    rule_lengths = _RuleLengths(metrics["host_labels"], metrics["path_lengths"])

    def might_match(words: Column) -> Column:
        candidates = F.flatten(F.transform(_url_variants(), rule_lengths.entries))
        return F.exists(
            candidates, lambda entry: _might_contain(entry, words, num_blocks)
        )

    passthrough = PassthroughColumns(pages)
    urls = passthrough.beside(**parse_host_and_path(text_or_empty("url")))
    hinted_entries = entries.hint(
        "broadcast" if metrics["size"] <= MAX_BROADCAST_BYTES else "shuffle_hash"
    )
    matches = filter_possible_hits(
        rule_lengths.candidates(urls), bloom, num_blocks
    ).join(hinted_entries, "entry")

    rule = F.concat("entry.host", "entry.path")
    lengths = (F.length(rule), F.length("entry.host"))
    priority = F.struct("as_written", *lengths, "blocks", rule.alias("rule"))
    best_matches = prepare_skew_join(
        matches.groupBy("host", "path").agg(F.max(priority).alias("best"))
    )
    bloom_positives = _apply_bloom_filter(urls, bloom, might_match)
    joined = bloom_positives.join(
        best_matches.hint("shuffle_hash"), ["host", "path"], "left"
    )
    bloom_negatives = _apply_bloom_filter(
        urls, bloom, lambda words: ~might_match(words)
    )
    is_blocked = F.col("best.blocks")
    return passthrough.restore(
        joined.unionByName(bloom_negatives, allowMissingColumns=True),
        "host",
        "path",
        rule=F.when(F.col("best.as_written"), F.col("best.rule")),
        verdict=F.when(is_blocked, BLOCK).when(~is_blocked, ALLOW).otherwise(default),
    )
