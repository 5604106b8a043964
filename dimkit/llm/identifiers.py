"""Patterns and validators for detecting personally identifiable information (PII).

Matches are leftmost and non-overlapping within each kind. A match that fails validation is dropped without retrying
its substrings. The patterns use possessive quantifiers and only match from the start of a character run. They find the
same matches as the naive patterns, but in linear time and without recursion, so very long runs of digits or letters
are safe.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    exists,
    forall,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    reverse,
    split,
    transform,
    when,
)


@dataclass(frozen=True)
class Identifier:
    kind: str
    pattern: str
    is_valid: Callable[[Column], Column]
    canonical: Callable[[Column], Column]

    def occurs_in(self, text: Column) -> Column:
        return exists(regexp_extract_all(text, lit(self.pattern), 0), self.is_valid)


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _is_card_number(value: Column) -> Column:
    def luhn_value(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (index % 2 + 1)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    luhn_values = transform(split(reverse(_extract_digits(value)), ""), luhn_value)
    has_valid_checksum = (
        aggregate(luhn_values, lit(0), lambda acc, x: acc + x) % 10 == 0
    )
    return when(
        length(_extract_digits(value)).between(16, 19), has_valid_checksum
    ).otherwise(False)


def _is_phone_number(value: Column) -> Column:
    return length(_extract_digits(value)).between(8, 15)


_LOCAL_PART_CHAR = "[A-Za-z0-9._%+-]"
_EMAIL_PATTERN = rf"(?:\G|(?<!{_LOCAL_PART_CHAR})){_LOCAL_PART_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"

IDENTIFIERS = (
    Identifier("email", _EMAIL_PATTERN, lambda _: lit(True), lower),
    Identifier(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        _is_ip_address,
        lambda value: value,
    ),
    Identifier("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card_number, _extract_digits),
    Identifier(
        "phone", r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone_number, _extract_digits
    ),
)
