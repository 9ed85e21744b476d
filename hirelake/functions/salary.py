"""Extract salary amounts from free text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    format_number,
    lit,
    regexp_extract_all,
    regexp_replace,
    rint,
    substring,
    transform,
    translate,
    when,
)

# A number with an optional minus sign, thousands separators, decimals and k or m suffix. A hyphen after
# a digit is a range separator, not a minus sign.
AMOUNT_PATTERN = r"(?U)(?:(?<![0-9])-)?[0-9][0-9,]*(?:\.[0-9]+)?(?:\s*[kKmM])?"

# Smaller numbers without a suffix are hours, years or hourly rates, not annual salaries.
MIN_PLAIN_AMOUNT = 1_000


def extract_salary_amounts(text: Column | str) -> Column:
    """Return one element per number in the text: the parsed amount, or null if it cannot be a salary.

    Currency and pay period are not normalised, and the first letter of a word can be read as a suffix:
    "$5,000 monthly" parses as five billion, which downstream validation rejects.
    """

    def parse_amount(token: Column) -> Column:
        number = regexp_replace(token, "[^0-9.]", "").try_cast("double")
        suffix = substring(token, -1, 1)
        return (
            when(token.startswith("-"), None)
            .when(suffix.isin("k", "K"), number * 1_000)
            .when(suffix.isin("m", "M"), number * 1_000_000)
            .when(number >= MIN_PLAIN_AMOUNT, number)
        )

    return transform(regexp_extract_all(text, lit(AMOUNT_PATTERN), 0), parse_amount)


def midpoint(low: Column, high: Column) -> Column:
    """Return the midpoint of a range, rounded to the nearest cent."""
    mid = (low + high) / 2
    # format_number rounds the exact binary value, whereas bround rounds its shortest decimal representation.
    rounded = translate(format_number(mid, 2), ",", "").try_cast("double")
    return when(mid == rint(mid), mid).otherwise(rounded)
