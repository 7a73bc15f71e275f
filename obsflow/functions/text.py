"""String formatting for numbers, URL parameters and CSV fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from obsflow.functions import ColumnOrName, any_of, as_column

# Characters that require a CSV field to be quoted.
_CSV_SPECIALS = ',"\r\n'


def _replace(text: Column, old: str, new: str) -> Column:
    return F.replace(text, F.lit(old), F.lit(new))


def _expand_scientific_notation(scientific: Column) -> Column:
    """Convert scientific notation to plain decimal, e.g. '1.2500e-04' to '0.000125'."""
    digits = F.regexp_replace(scientific, r"\.|0*e.*", "")
    decimal_pos = F.substring_index(scientific, "e", -1).cast("int") + 1
    padded = F.rpad(digits, F.greatest(F.length(digits), decimal_pos + 1), "0")
    return F.when(
        decimal_pos <= 0, F.concat(F.rpad(F.lit("0."), 2 - decimal_pos, "0"), digits)
    ).otherwise(F.overlay(padded, F.lit("."), decimal_pos + 1, 0))


def _format_plain_decimal(magnitude: Column) -> Column:
    # A cast may emit more digits than are needed to round-trip, so try lower precisions first.
    candidates = F.array(
        *[F.format_string(f"%.{precision}e", magnitude) for precision in (14, 15, 16)]
    )
    exact_matches = F.filter(
        candidates, lambda candidate: candidate.try_cast("double") == magnitude
    )
    return F.get(F.transform(exact_matches, _expand_scientific_notation), 0)


def plain_decimal(value: ColumnOrName) -> Column:
    """Format a double in its shortest form, with at least one decimal place and no exponent."""
    value = as_column(value)
    magnitude = F.abs(value)
    # Casting to string uses scientific notation for values in these ranges.
    has_exponent = (magnitude > 0) & (magnitude < 1e-3) | (magnitude >= 1e7) & (
        magnitude < float("inf")
    )
    expanded = F.concat(
        F.when(value < 0, "-").otherwise(""), _format_plain_decimal(magnitude)
    )
    return F.when(has_exponent, expanded).otherwise(value.cast("string"))


def url_value(value: ColumnOrName) -> Column:
    """Form-encode a URL parameter, leaving only ASCII letters, digits and ``_.-~`` unescaped."""
    return _replace(_replace(F.url_encode(value), "*", "%2A"), "%7E", "~")


def csv_field(value: ColumnOrName) -> Column:
    """Format a CSV field, quoting it only if it contains a comma, a quote or a line break."""
    value, quote = as_column(value), F.lit('"')
    quoted = F.concat(quote, _replace(value, '"', '""'), quote)
    return F.when(any_of(map(value.contains, _CSV_SPECIALS)), quoted).otherwise(value)
