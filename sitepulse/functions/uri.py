"""Parsing of request URIs of the query API.

``/{backend}/{question}?name=value&...``: the path's first two segments after
the leading slash are the backend and the question, taken as exact text. Query
parameters split on ``&``, each at its first ``=``; names and values are
percent-decoded (``%XX`` as UTF-8 bytes, ``+`` as a space).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Signed decimal digits and nothing else.
SIGNED_DIGITS = r"\A[+-]?[0-9]+\z"


def uri_path(uri: Column) -> Column:
    return F.substring_index(uri, "?", 1)


def uri_query(uri: Column) -> Column:
    """Text after the first ``?``, or NULL when there is none."""
    at = F.instr(uri, "?")
    return F.when(at > 0, F.substring(uri, at + 1, 1 << 30))


def _segments(uri: Column) -> Column:
    path = uri_path(uri)
    stripped = F.when(path.startswith("/"), F.substring(path, 2, 1 << 30)).otherwise(path)
    return F.split(stripped, "/", -1)


def backend(uri: Column) -> Column:
    return F.get(_segments(uri), 0)


def question(uri: Column) -> Column:
    return F.get(_segments(uri), 1)


def _decode(text: Column) -> Column:
    # Malformed escapes (a lone % or non-hex digits) leave the text as sent.
    return F.coalesce(F.try_url_decode(text), text)


def query_param(uri: Column, name: str) -> Column:
    """Decoded value of the first parameter called ``name``; NULL when absent.

    A parameter without ``=`` has the empty value.
    """
    pairs = F.split(F.coalesce(uri_query(uri), F.lit("")), "&", -1)
    matching = F.filter(pairs, lambda p: _decode(F.substring_index(p, "=", 1)) == F.lit(name))
    first = F.get(matching, 0)
    value = F.when(F.instr(first, "=") > 0, F.substring(first, F.instr(first, "=") + 1, 1 << 30)).otherwise(F.lit(""))
    return F.when(first.isNotNull(), _decode(value))


def int_param(text: Column, default: int = 0) -> Column:
    """An INT parameter: ``default`` when absent, NULL unless sign and digits in range."""
    return F.when(text.isNull(), F.lit(default)).when(text.rlike(SIGNED_DIGITS), text.try_cast("int"))
