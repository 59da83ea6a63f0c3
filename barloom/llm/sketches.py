"""Document fingerprints: bottom-k sketches of word shingles, in built-in functions only.

A sketch is the ``k`` smallest distinct shingle hashes of a text, ascending. It is a uniform sample
of the text's shingles, and the same hashes are sampled in every text. So sketches of parts merge
into the sketch of their union, and two sketches estimate how far their texts overlap. A sketch with
fewer than ``k`` hashes is the whole set, and estimates from such sketches are exact.

Sketches can be compared or merged only if they were made with the same settings. Everywhere here a
null sketch counts as an empty one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barloom.functions.values import quoted
from barloom.llm.columns import bind, text_or_empty, extract_words

SKETCH_SIZE = 128
SHINGLE_WORDS = 5

_MAX_HASH = (1 << 63) - 1
_HEX_DIGITS = 16


def _or_empty(sketch: Column) -> Column:
    return F.coalesce(sketch, F.array().cast("array<long>"))


def _bottom_k(hashes: Column, k: int) -> Column:
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, k)


def _shingle_hashes(word_hashes: Column, shingle_words: int) -> Column:
    def shingle(first: Column) -> Column:
        words = (F.get(word_hashes, first + place) for place in range(shingle_words))
        return F.shiftrightunsigned(F.xxhash64(*words), 1)

    count = F.size(word_hashes)
    firsts = F.sequence(F.lit(0), F.greatest(count - shingle_words, F.lit(0)))
    return F.when(count > 0, F.transform(firsts, shingle)).otherwise(F.array())


def compute_sketch(
    text: Column, k: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """The sketch of a text, ignoring case and the kind of white space.

    A text shorter than a shingle is one shingle; a null text or one without words has none.
    """
    if k < 2 or shingle_words < 1:
        raise ValueError(
            "a sketch needs at least two hashes, and a shingle at least one word"
        )
    words = extract_words(F.lower(F.coalesce(text, F.lit(""))))
    word_hashes = F.transform(words, lambda word: F.xxhash64(word))
    return _bottom_k(
        bind(word_hashes, lambda hashes: _shingle_hashes(hashes, shingle_words)), k
    )


def merge(first: Column, second: Column, k: int = SKETCH_SIZE) -> Column:
    """The sketch of the union. Parts of one text must overlap by a shingle less one word."""
    return _bottom_k(F.concat(_or_empty(first), _or_empty(second)), k)


def _reach(sketch: Column, k: int) -> Column:
    """The hash up to which a sketch holds every shingle of its text."""
    return F.coalesce(F.get(sketch, k - 1), F.lit(_MAX_HASH))


def _comparable_hashes(sketch: Column, other: Column, k: int) -> Column:
    """The hashes of ``sketch`` for which ``other`` tells whether its own text has them too."""
    return bind(
        _reach(other, k),
        lambda reach: F.filter(_or_empty(sketch), lambda h: h <= reach),
    )


def _intersection_size(first: Column, second: Column) -> Column:
    return F.size(F.array_intersect(_or_empty(first), _or_empty(second)))


def distinct_shingles(sketch: Column, k: int = SKETCH_SIZE) -> Column:
    """An unbiased estimate of the number of distinct shingles, off by about ``1 / sqrt(k)``."""
    size = F.size(_or_empty(sketch))
    covered = (_reach(sketch, k).cast("double") + 1) / float(_MAX_HASH)
    return F.when(size < k, size).otherwise((k - 1) / covered)


def estimate_jaccard(first: Column, second: Column, k: int = SKETCH_SIZE) -> Column:
    """An estimate of the Jaccard similarity of two texts' shingles; 1 if neither has any."""
    sampled = F.size(_comparable_hashes(first, second, k)) + F.size(
        _comparable_hashes(second, first, k)
    )
    share = bind(
        _intersection_size(first, second),
        lambda common: F.try_divide(common, sampled - common),
    )
    return F.coalesce(share, F.lit(1.0))


def estimate_containment(part: Column, whole: Column, k: int = SKETCH_SIZE) -> Column:
    """An estimate of the share of ``part``'s shingles that ``whole`` has too.

    It is 1 for an empty part, and null if the part is so much the smaller that the sample of the
    whole reaches none of its hashes.
    """
    share = F.try_divide(
        _intersection_size(part, whole), F.size(_comparable_hashes(part, whole, k))
    )
    return F.when(F.size(_or_empty(part)) == 0, 1.0).otherwise(share)


def to_hex(sketch: Column) -> Column:
    """A sketch as text, sixteen hexadecimal digits per hash."""
    digits = F.transform(
        _or_empty(sketch), lambda h: F.lpad(F.hex(h), _HEX_DIGITS, "0")
    )
    return F.lower(F.array_join(digits, ""))


def from_hex(fingerprint: Column) -> Column:
    """The sketch that ``to_hex`` wrote."""
    digits = F.regexp_extract_all(fingerprint, F.lit(f".{{{_HEX_DIGITS}}}"), 0)
    return F.transform(digits, lambda one: F.conv(one, 16, 10).cast("long"))


def with_sketch(
    docs: DataFrame, k: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Add the ``sketch`` of every whole text, row by row and without a shuffle."""
    return docs.withColumn("sketch", compute_sketch(text_or_empty(), k, shingle_words))


def merge_by_key(parts: DataFrame, *keys: str, k: int = SKETCH_SIZE) -> DataFrame:
    """One merged ``sketch`` per key, such as a source or a document that is stored in parts.

    Null is a key like any other. Each task keeps only its own ``k`` smallest hashes per key before
    the shuffle, so a key may have any number of parts.
    """
    key = F.struct(*(F.col(quoted(name)) for name in keys))
    ascending = Window.partitionBy("key").orderBy(F.col("hash").asc_nulls_last())
    return (
        parts.select(key.alias("key"), F.explode_outer("sketch").alias("hash"))
        .withColumn("place", F.dense_rank().over(ascending))
        .filter(F.col("place") <= k)
        .groupBy("key")
        .agg(F.sort_array(F.collect_set("hash")).alias("sketch"))
        .select("key.*", "sketch")
    )
