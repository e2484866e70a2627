"""Business rules for standardizing CRM and ERP codes and keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.functions.codes import UNKNOWN, map_codes
from starloom.functions.text import (
    strip_key_prefix,
    strip_key_separator,
    strip_line_breaks,
)

# Case-insensitive mappings from source system codes to warehouse labels.
MARITAL_STATUSES = {"S": "Single", "M": "Married"}
CRM_GENDERS = {"F": "Female", "M": "Male"}
ERP_GENDERS = {"F": "Female", "Female": "Female", "M": "Male", "Male": "Male"}
PRODUCT_LINES = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}
FLAGS = {"Yes": "Yes", "No": "No"}
COUNTRIES = {
    "Australia": "Australia",
    "Canada": "Canada",
    "France": "France",
    "DE": "Germany",
    "Germany": "Germany",
    "United Kingdom": "United Kingdom",
    "US": "United States",
    "USA": "United States",
    "United States": "United States",
    "": UNKNOWN,
}

# Source key formats: NASCU0001 and CU-0001 are customer CU0001, and CY-GR-X1 is product X1 in category CY_GR.
DEMOGRAPHICS_PREFIX = "NAS"
KEY_SEPARATOR = "-"
CATEGORY_SEPARATOR = "_"
CATEGORY_LENGTH = 5


def decode_marital_status(code: Column | str) -> Column:
    """Map a marital status code to Single or Married, defaulting to n/a."""
    return map_codes(F.trim(code), MARITAL_STATUSES)


def decode_crm_gender(code: Column | str) -> Column:
    """Map a single-letter CRM gender code to Female or Male. Other values, including full words, become n/a."""
    return map_codes(F.trim(code), CRM_GENDERS)


def decode_erp_gender(code: Column | str) -> Column:
    """Map an ERP gender code (letter or full word) to Female or Male, defaulting to n/a."""
    return map_codes(strip_line_breaks(code), ERP_GENDERS)


def decode_product_line(code: Column | str) -> Column:
    """Map a product line code to its name, defaulting to n/a."""
    return map_codes(F.trim(code), PRODUCT_LINES)


def standardize_country(country: Column | str) -> Column:
    """Standardize known countries and map missing values to n/a. Others pass through so they show up in profiling."""
    return map_codes(
        strip_line_breaks(country),
        COUNTRIES,
        otherwise=F.coalesce(country, F.lit(UNKNOWN)),
    )


def standardize_flag(flag: Column | str) -> Column:
    """Standardize a flag to Yes or No, defaulting to null."""
    return map_codes(strip_line_breaks(flag), FLAGS, otherwise=None)


def split_product_key(product_key: Column | str) -> tuple[Column, Column]:
    """Split a full product key into the ERP category id and the short key used by order lines."""
    category_id = F.replace(
        F.substring(product_key, 1, CATEGORY_LENGTH),
        F.lit(KEY_SEPARATOR),
        F.lit(CATEGORY_SEPARATOR),
    )
    return category_id, F.substr(
        product_key, F.lit(CATEGORY_LENGTH + len(KEY_SEPARATOR) + 1)
    )


def demographics_customer_number(cid: Column) -> Column:
    """Convert an ERP demographics id to the CRM customer number."""
    return strip_key_prefix(cid, DEMOGRAPHICS_PREFIX)


def location_customer_number(cid: Column) -> Column:
    """Convert an ERP location id to the CRM customer number."""
    return strip_key_separator(cid, KEY_SEPARATOR)
