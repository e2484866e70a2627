"""Lenient normalization of customer attributes for golden records.

Unlike the strict warehouse loads, these functions infer the intended value where it is safe to do so.
Each returns null for a blank or unknown value.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.functions.codes import UNKNOWN, map_codes
from starloom.plans import rules

# Additional abbreviations for known countries, not covered by the load rules.
COUNTRY_ABBREVIATIONS = {
    "AU": "Australia",
    "CA": "Canada",
    "FR": "France",
    "GB": "United Kingdom",
    "UK": "United Kingdom",
}


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse consecutive whitespace into a single space and trim both ends."""
    return F.nullif(F.trim(F.regexp_replace(text, r"[\s\p{Z}]+", " ")), F.lit(""))


def normalize_customer_number(col_name: str) -> Column:
    """Uppercase a customer number from any source and strip non-alphanumeric characters and prefixes."""
    alphanumeric = F.regexp_replace(F.upper(col_name), r"[^\p{L}\p{N}]", "")
    return F.nullif(
        F.regexp_replace(alphanumeric, f"^(?:{rules.DEMOGRAPHICS_PREFIX})+", ""),
        F.lit(""),
    )


def normalize_gender(col_name: str) -> Column:
    """Map a single-letter code or full label to Female or Male."""
    return map_codes(normalize_whitespace(col_name), rules.ERP_GENDERS, otherwise=None)


def marital_status(col_name: str) -> Column:
    """Map a single-letter code or full label to Single or Married."""
    labels = {label: label for label in rules.MARITAL_STATUSES.values()}
    return map_codes(
        normalize_whitespace(col_name), rules.MARITAL_STATUSES | labels, otherwise=None
    )


def normalize_country(cleaned: Column) -> Column:
    """Map a whitespace-normalized value to a known country name, passing other countries through unchanged.

    Matches full names, abbreviations with or without dots, and names at edit distance 1.
    """
    mapping = {
        code: name for code, name in rules.COUNTRIES.items() if name != UNKNOWN
    } | COUNTRY_ABBREVIATIONS
    names = sorted(set(mapping.values()))
    fuzzy_matches = [
        F.when(F.levenshtein(F.upper(cleaned), F.lit(name.upper())) == 1, name)
        for name in names
    ]
    fallback = F.nullif(cleaned, F.lit(UNKNOWN))
    return map_codes(
        F.replace(cleaned, F.lit(".")),
        mapping,
        otherwise=F.coalesce(*fuzzy_matches, fallback),
    )
