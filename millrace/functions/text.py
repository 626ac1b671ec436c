"""Column expressions for normalising text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, nullif, substring, when

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005"
    "\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)


def trimmed(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace. Spark's ``trim`` only removes spaces.

    Most strings start and end with visible ASCII, and checking for that is much cheaper than trimming.
    """
    encoded = text.cast("binary")
    visible_ascii_range = (lit(b"!"), lit(b"~"))
    is_trimmed = encoded.between(*visible_ascii_range) & substring(
        encoded, -1, 1
    ).between(*visible_ascii_range)
    return when(is_trimmed, text).otherwise(btrim(text, lit(WHITE_SPACE)))


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))
