"""Splitting delimited lines into fields, JVM-side.

A line is split on its file's delimiter (any text, e.g. ``,``, a tab or ``~|~``). A field that
starts with ``"`` runs to its closing quote, ``""`` standing for one quote inside; a field whose
closing quote is missing runs to the end of the line. Empty fields are NULL.

A line without quotes, the common case, is cut at its delimiters. Any other line is split by one
``regexp_extract_all`` over ``delimiter + line`` with a pattern built from the delimiter column: every
match starts with the delimiter, so empty fields are never skipped. The pattern uses possessive
quantifiers, so long fields do not backtrack.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def field_pattern(delimiter: Column | str) -> Column:
    """Regex whose group 1 is one raw field, each match starting with the delimiter."""
    d = _col(delimiter)
    first = F.substring(d, 1, 1)
    rest = F.substr(d, F.lit(2))
    unquoted = F.when(
        F.length(d) == 1, F.concat(F.lit("[^\\Q"), first, F.lit("\\E]*+"))
    ).otherwise(F.concat(F.lit("(?:[^\\Q"), first, F.lit("\\E]++|\\Q"), first,
                         F.lit("\\E(?!\\Q"), rest, F.lit("\\E))*+")))
    quoted = F.lit('"(?:[^"]++|"")*+"?')
    return F.concat(F.lit("(?s)\\Q"), d, F.lit("\\E("), quoted, F.lit("|"), unquoted, F.lit(")"))


def raw_fields(line: Column | str, delimiter: Column | str) -> Column:
    """Array of raw field texts (quotes still in place) of a line."""
    d = _col(delimiter)
    return F.regexp_extract_all(F.concat(d, _col(line)), field_pattern(d), F.lit(1))


def unquote(field: Column) -> Column:
    """Remove surrounding quotes and undouble inner quotes; empty text becomes NULL.

    Unquoted fields (the common case) are returned after two cheap tests; only fields that start
    with a quote go through the regex.
    """
    inner = F.replace(F.regexp_replace(field, '^"((?:[^"]++|"")*+)"?$', "$1"),
                      F.lit('""'), F.lit('"'))
    return (F.when(field == "", F.lit(None).cast("string"))
            .when(~field.startswith('"'), field)
            .otherwise(F.nullif(inner, F.lit(""))))


def _literal_pattern(delimiter: Column) -> Column:
    """Regex that matches the delimiter. An escaped single character is searched without a regex engine."""
    letter = delimiter.rlike("^[A-Za-z0-9]$")
    return (F.when(letter, delimiter).when(F.length(delimiter) == 1, F.concat(F.lit("\\"), delimiter))
            .otherwise(F.concat(F.lit("\\Q"), delimiter, F.lit("\\E"))))


def split_fields(line: Column | str, delimiter: Column | str) -> Column:
    """Array of field values of a delimited line (NULL for empty fields)."""
    text, d = _col(line), _col(delimiter)
    plain = F.transform(F.split(text, _literal_pattern(d), -1), lambda field: F.nullif(field, F.lit("")))
    return (F.when(F.contains(text, F.lit('"')) | (d == ""), F.transform(raw_fields(text, d), unquote))
            .otherwise(plain))


def strip_space(c: Column | str) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")
