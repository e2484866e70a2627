"""Map source codes to labels and coalesce values across source systems."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "n/a"


def map_codes(
    code: Column, labels: Mapping[str, str], otherwise: Column | str | None = UNKNOWN
) -> Column:
    """Map `code` to its label, ignoring case. Null and unmapped codes return `otherwise`.

    The lookup uses a single map literal, so `code` is evaluated once regardless of the number of labels.
    """
    entries = [
        F.lit(item) for key, label in labels.items() for item in (key.upper(), label)
    ]
    return F.coalesce(
        F.try_element_at(F.create_map(*entries), F.upper(code)), F.lit(otherwise)
    )


def fill_null(value: Column | str, default: object) -> Column:
    """Replace nulls with `default`, leaving all other values unchanged."""
    return F.coalesce(value, F.lit(default))


def coalesce_sources(
    primary: Column | str, fallback: Column | str, unknown: str = UNKNOWN
) -> Column:
    """Return `primary` unless it is null or `unknown`; otherwise return `fallback`, or `unknown` if that is null."""
    return F.coalesce(F.nullif(primary, F.lit(unknown)), fallback, F.lit(unknown))
