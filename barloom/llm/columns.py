"""Built-in expressions over text that several operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

BLANK = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(name: str = "text") -> Column:
    """A text column with null read as empty."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def extract_words(text: Column) -> Column:
    """The maximal runs of anything but ASCII white space."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def content_digest(content: Column) -> Column:
    """128 bits that stand for a text in joins and groupings.

    It is declared never null. A join then adds no filter of its own below a shuffle by digest, so
    that all readers of that shuffle can share it.
    """
    return F.coalesce(F.unhex(F.substring(F.sha2(content, 256), 1, 32)), F.lit(b""))


def uniform(*values: Column) -> Column:
    """A number in [0, 1) that looks random and depends on nothing but these values."""
    return F.shiftrightunsigned(F.xxhash64(*values), 11) / float(1 << 53)


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, computing ``value`` once even if ``body`` uses it inside a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]
