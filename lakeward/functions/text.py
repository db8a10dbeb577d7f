"""Text handling for source lines and record payloads."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One CSV field per match on the line with one comma put in front: each field
# follows a comma and is either a double-quoted run (a doubled quote stands
# for one quote), with any text between its closing quote and the next comma, or
# any text up to the next comma.  Every match consumes its comma, so none is
# empty and a leading empty field is never skipped.  Possessive repeats keep the
# pattern linear in the line length and its stack flat for fields of any length.
CSV_FIELD_PATTERN = r',("(?:[^"]++|"")*+"[^,]*+|[^,]*+)'

QUOTED_PATTERN = r'\A("(?:[^"]++|"")*+")'


def strip_bom(c: Column) -> Column:
    """Remove one leading byte-order mark (U+FEFF)."""
    return F.regexp_replace(c, "\\A\ufeff", "")


def strip_cr(c: Column) -> Column:
    """Remove one trailing carriage return."""
    return F.regexp_replace(c, "\r\\z", "")


def clean_line(c: Column) -> Column:
    return strip_cr(strip_bom(c))


def csv_raw_fields(line: Column) -> Column:
    """Split a CSV line into its fields, quotes still in place."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(CSV_FIELD_PATTERN), 1)


def csv_fields(line: Column) -> Column:
    """Split a CSV line into field values.

    A quoted field loses its quotes and a doubled quote inside it becomes one;
    text that follows the closing quote stays behind it; an empty field becomes
    null.  Unquoted text is kept exactly.
    """
    def unquote(x: Column) -> Column:
        quoted = F.regexp_extract(x, QUOTED_PATTERN, 1)
        inner = F.replace(F.substring(quoted, F.lit(2), F.length(quoted) - 2), F.lit('""'), F.lit('"'))
        value = F.when(quoted != "", F.concat(inner, F.substring(x, F.length(quoted) + 1, F.length(x)))).otherwise(x)
        return F.nullif(value, F.lit(""))

    return F.transform(csv_raw_fields(line), unquote)


def decode_utf8(data: Column) -> Column:
    """Bytes to text; every invalid byte sequence becomes U+FFFD, valid text is kept."""
    return F.make_valid_utf8(data.cast("string"))


def is_valid_utf8(data: Column) -> Column:
    return F.is_valid_utf8(data.cast("string"))
