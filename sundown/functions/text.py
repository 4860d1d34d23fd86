"""Parsers for free-text fields in circuit records and uploaded files."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from sundown.functions.numeric import finite

# Matches one carrier in a comma-separated list, including any ", LLC" suffix.
VENDOR_NAME_PATTERN = r"[^,]+(?:,\s*LLC)?"
# Codes of the carriers that have merged, and the canonical name they map to.
MERGED_CARRIERS = ("QWT", "CTL", "LV3")
MERGED_CARRIER_NAME = "LUM"

WHITESPACE = " \t\n\x0b\f\r"
UNSIGNED_DECIMAL_PATTERN = r"[0-9]+(?:\.[0-9]+)?|\.[0-9]+"
SIGNED_DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
ISO_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def speed_kbps(text: Column) -> Column:
    """Parse the first number in a speed such as ``1.544Mbps`` into integer Kbps. The default unit is Mbps.

    The decimal point is shifted in the string, since floating-point arithmetic would turn 2.01 Mbps into 2009 Kbps.
    Returns 0 for null, text without a number (``None``, ``NA``, NUL characters) and overflow.
    """
    number = F.regexp_extract(text, UNSIGNED_DECIMAL_PATTERN, 0)
    decimal_shift = (
        F.when(text.rlike("(?i)kbps"), 0).when(text.rlike("(?i)gbps"), 6).otherwise(3)
    )
    integer_part = F.substring_index(number, ".", 1)
    fractional_part = F.substr(number, F.length(integer_part) + 2)
    return F.zeroifnull(
        F.concat(integer_part, F.rpad(fractional_part, decimal_shift, "0")).try_cast(
            "bigint"
        )
    )


def unitless_speed_kbps(text: Column) -> Column:
    """Convert the text's digits to Kbps, assuming Mbps regardless of the stated unit, for models trained that way."""
    mbps = F.regexp_replace(text, r"[^0-9.]", "").try_cast("double")
    return F.zeroifnull((mbps * 1000).try_cast("bigint"))


def vendor_count(vendors: Column) -> Column:
    """Count the distinct carriers in a vendor list, returning 0 if it is null or empty."""

    def normalize_carrier(name: Column) -> Column:
        return F.when(
            name.rlike("|".join(MERGED_CARRIERS)), MERGED_CARRIER_NAME
        ).otherwise(F.btrim(name, F.lit(WHITESPACE)))

    names = F.regexp_extract_all(
        F.coalesce(vendors, F.lit("")), F.lit(VENDOR_NAME_PATTERN), 0
    )
    return F.size(F.array_distinct(F.transform(names, normalize_carrier)))


def base_type(circuit_type: Column) -> Column:
    """Strip the multipliers from a circuit type: ``2x4xL1`` becomes ``L1``."""
    return F.substring_index(circuit_type, "x", -1)


def cross_categories(left: Column, right: Column) -> Column:
    """Return the feature cross of two categorical columns, or null if either is null."""
    return F.concat(left, F.lit("_"), right)


def lines(text: Column) -> Column:
    """Split text on LF or CRLF line endings."""
    return F.split(text, r"\r?\n")


def cast_if_matches(text: Column, pattern: str, data_type: str) -> Column:
    """Cast text that fully matches the pattern; anything else becomes null."""
    return F.when(text.rlike(rf"\A(?:{pattern})\z"), text.try_cast(data_type))


def to_number(text: Column) -> Column:
    return finite(cast_if_matches(text, SIGNED_DECIMAL_PATTERN, "double"))


def to_date(text: Column) -> Column:
    return cast_if_matches(text, ISO_DATE_PATTERN, "date")


def to_month(text: Column) -> Column:
    return cast_if_matches(text, "[0-9]{6}", "int")
