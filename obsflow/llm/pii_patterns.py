"""Regex patterns and validators for structured PII, as column expressions.

The patterns use possessive quantifiers and start only at the beginning of a character run. They
match the same text as their greedy equivalents, but in linear time and without recursion, even on
very long runs of letters or digits.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class PiiPattern(NamedTuple):
    """A PII regex with a validator. ``clue`` is a required substring, used as a prefilter."""

    name: str
    pattern: str
    clue: str = ""
    is_valid: Callable[[Column], Column] = F.isnotnull

    def matches(self, text: Column) -> Column:
        extracted = F.regexp_extract_all(text, F.lit(self.pattern), 0)
        return F.when(text.contains(self.clue), extracted).otherwise(F.array())

    def occurs_in(self, text: Column) -> Column:
        return F.exists(self.matches(text), lambda match: self.is_valid(match))


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _has_valid_octets(match: Column) -> Column:
    return F.forall(
        F.split(match, r"\."), lambda octet: octet.try_cast("double") <= 255
    )


def _is_card_number(match: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        value = digit.cast("int") * (index % 2 + 1)
        return F.when(value > 9, value - 9).otherwise(value)

    terms = F.transform(F.split(F.reverse(_extract_digits(match)), ""), luhn_term)
    checksum = F.aggregate(terms, F.lit(0), lambda acc, x: acc + x)
    return F.when(
        F.length(_extract_digits(match)).between(12, 19), checksum % 10 == 0
    ).otherwise(False)


def _has_phone_length(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(9, 15)


PII_PATTERNS = (
    PiiPattern(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        clue="@",
    ),
    PiiPattern(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        is_valid=_has_valid_octets,
    ),
    PiiPattern("card", r"[0-9](?:[\x20-]?[0-9])++", is_valid=_is_card_number),
    PiiPattern(
        "phone", r"\+[0-9][\x20().0-9-]+[0-9]", clue="+", is_valid=_has_phone_length
    ),
)
