"""String cleaning and key normalization.

Throughout the library, "space" means U+0020 only. Tabs and non-breaking spaces are treated as ordinary characters.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def fold(text: Column | str) -> Column:
    """Normalize a key for comparison: uppercase it and trim trailing spaces. Leading spaces are preserved."""
    return F.upper(F.rtrim(text))


def visible_length(text: Column | str) -> Column:
    """Return the number of code points, excluding trailing spaces."""
    return F.length(F.rtrim(text))


def strip_line_breaks(text: Column | str) -> Column:
    """Remove every CR and LF, then trim leading and trailing spaces."""
    return F.trim(F.replace(F.replace(text, F.lit("\r")), F.lit("\n")))


def strip_key_prefix(key: Column, prefix: str) -> Column:
    """Remove one occurrence of `prefix` from the start of a key, ignoring case."""
    has_prefix = F.upper(F.substring(key, 1, len(prefix))) == prefix.upper()
    return F.when(has_prefix, F.substr(key, F.lit(len(prefix) + 1))).otherwise(key)


def strip_key_separator(key: Column | str, separator: str) -> Column:
    """Remove every occurrence of `separator` from a key."""
    return F.replace(key, F.lit(separator))
