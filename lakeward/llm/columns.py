"""Words of a text as an array column, split inside the JVM, and names for helper columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASCII = "".join(map(chr, range(128)))
#: Each ASCII character as it counts in a plain word: letters in lower case, digits, else a blank.
PLAIN = "".join(c.lower() if c.isalnum() else " " for c in ASCII)
WHITE = "\t\n\v\f\r"


def _split(text: Column) -> Column:
    # Splitting at single blanks is several times as fast as matching words by a pattern.
    return F.array_remove(F.split(text, " "), "")


def plain_words(text: str) -> Column:
    """Runs of letters, digits and non-ASCII characters, with A-Z in lower case; null for null."""
    return _split(F.translate(text, ASCII, PLAIN))


def words(text: str) -> Column:
    """Runs of anything but white space (blank, tab, line and page breaks), unchanged; null for null."""
    return _split(F.translate(text, WHITE, " " * len(WHITE)))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores behind it as it takes to differ from every column of ``df``."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
