"""Date parsing and calendar arithmetic. All functions are independent of the session time zone."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.functions.measures import integer_divide


def parse_int_date(number: Column, strict: bool = False) -> Column:
    """Parse a `yyyyMMdd` integer as a date. Return null unless it is a valid eight-digit date.

    With `strict`, an eight-character value that is not a valid date, such as 20230231, raises an error instead.
    The date parts are extracted arithmetically, which is several times faster than string parsing.
    """
    year = integer_divide(number, 10_000)
    month = integer_divide(number, 100) % 100
    day = number % 100
    has_valid_month = number.between(10_000_000, 99_999_999) & month.between(1, 12)
    days_in_month = F.dayofmonth(F.last_day(F.make_date(year, month, F.lit(1))))
    parsed = F.when(
        has_valid_month,
        F.when(day.between(1, days_in_month), F.make_date(year, month, day)),
    )
    if not strict:
        # Repeating the expression makes codegen extract it into its own method. When inlined, three dates and a join
        # produce a single method that the JVM's optimising JIT compiler fails to compile.
        return F.greatest(parsed, parsed)
    digits = number.cast("string")
    parse_error = F.raise_error(F.concat(F.lit("Not a yyyyMMdd date: "), digits))
    return F.when(parsed.isNull() & (F.length(digits) == 8), parse_error).otherwise(
        parsed
    )


def timestamp_to_date(timestamp: Column) -> Column:
    """Cast a timestamp to a date."""
    return timestamp.cast("date")


def null_future_date(date_col: Column, as_of: date) -> Column:
    """Replace dates after `as_of` with null. Dates on or before it are unchanged."""
    return F.when(date_col <= date_literal(as_of), date_col)


def date_literal(value: date) -> Column:
    """Return a date literal, discarding the time if given a datetime."""
    return F.make_date(F.lit(value.year), F.lit(value.month), F.lit(value.day))


def timestamp_literal(value: datetime) -> Column:
    """Return a `timestamp_ntz` literal with the same wall-clock time."""
    return F.lit(value.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def month_index(date_col: Column | str) -> Column:
    """Return a month index that increases by one with each calendar month."""
    return F.year(date_col) * 12 + F.month(date_col)


def completed_years(start: Column, end: Column) -> Column:
    """Return the number of whole years from `start` to `end`, or null if `start` is later.

    In non-leap years, the anniversary of 29 February is 1 March.
    """
    before_anniversary = F.struct(F.month(end), F.dayofmonth(end)) < F.struct(
        F.month(start), F.dayofmonth(start)
    )
    return F.when(
        start <= end, F.year(end) - F.year(start) - before_anniversary.cast("int")
    )


def months_before(reference_date: date, months: int) -> date:
    """Return the first day of the month that is `months` months before `reference_date`."""
    year, month = divmod(
        reference_date.year * 12 + reference_date.month - 1 - months, 12
    )
    return date(year, month + 1, 1)
