"""Tokens and hashtags of space-separated text."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def tokens(text: Column, keep_empty: bool = False) -> Column:
    """Split at every single space. Empty tokens (doubled, leading or trailing
    spaces) are dropped unless ``keep_empty``; no case folding or punctuation handling."""
    parts = F.split(text, " ")
    return parts if keep_empty else F.filter(parts, lambda t: t != F.lit(""))


def hashtags(text: Column) -> Column:
    """Lower-cased tokens that start with '#': punctuation stays, a bare '#' counts, 'a#b' does not."""
    return F.transform(F.filter(tokens(text), lambda t: t.startswith("#")), lambda t: F.lower(t))


# All characters that Unicode counts as white space.
WHITE_SPACE = ("\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
               "\u2028\u2029\u202f\u205f\u3000")


def _caseless(names: pa.Array) -> pa.Array:
    def key(name: str) -> str:
        return unicodedata.normalize("NFD", unicodedata.normalize("NFD", name.strip(WHITE_SPACE)).casefold())

    return pa.array([None if x is None else key(x) for x in names.to_pylist()], pa.string())


def caseless(text: Column) -> Column:
    """Equal for texts that differ only in case, outer white space or Unicode form.

    It runs in Python, so apply it to distinct values.
    """
    return F.arrow_udf(_caseless, "string")(text)
