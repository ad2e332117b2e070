"""Pattern-based PII detection for email addresses, IP addresses, card numbers and phone numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    concat,
    length,
    lit,
    lower,
    regexp_replace,
    reverse,
    split,
    struct,
    transform,
    translate,
    when,
)

from quotemill.llm.spans import bind_once, located

# Quantifiers are possessive, and matches start only at the beginning of a character run. This
# finds the same matches as the naive patterns, in linear time and without recursion on long runs.
_EMAIL_PATTERN = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP_PATTERN = r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++"
_CARD_PATTERN = r"[0-9](?:[\x20-]?[0-9])++"
_PHONE_PATTERN = r"\+[0-9][\x20().0-9-]+[0-9]"

_OCTET_PATTERN = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    return value.rlike(rf"^(?:{_OCTET_PATTERN}\.){{3}}{_OCTET_PATTERN}$")


def _is_card(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(index % 2 == 0, digit).otherwise(doubled).cast("int")

    def is_valid_card_number(digits: Column) -> Column:
        terms = transform(split(reverse(digits), ""), luhn_term)
        checksum = aggregate(terms, lit(0), lambda acc, term: acc + term)
        return length(digits).between(16, 19) & (checksum % 10 == 0)

    return bind_once(_extract_digits(value), is_valid_card_number)


def _is_phone(value: Column) -> Column:
    return length(_extract_digits(value)).between(8, 15)


# Maps each PII kind to (regex pattern, required substring, match validator).
PII_DETECTORS = {
    "email": (_EMAIL_PATTERN, "@", lambda value: lit(True)),
    "ip": (_IP_PATTERN, ".", _is_ip),
    "card": (_CARD_PATTERN, "", _is_card),
    "phone": (_PHONE_PATTERN, "+", _is_phone),
}


def may_contain_identifier(text: Column) -> Column:
    """Return a cheap prefilter that accepts every text with an identifier and rejects most others."""
    has_number = text.rlike(r"[0-9](?:[\x20().-]*+[0-9]){3}")
    return coalesce(text.contains("@") | has_number, lit(False))


def find_identifier_spans(text: Column) -> Column:
    """Return identifier spans as (kind, start, end, entity) structs, ordered by kind, then start.

    Each kind is matched independently, so spans of different kinds may overlap. A match that fails
    validation is dropped, and its substrings are not retried. ``entity`` is the identifier
    normalised for case and punctuation. Null text is treated as empty.
    """
    text = coalesce(text, lit(""))
    return concat(*(_find_spans_of_kind(text, kind) for kind in PII_DETECTORS))


def _find_spans_of_kind(text: Column, kind: str) -> Column:
    pattern, required_substring, is_valid = PII_DETECTORS[kind]

    def to_span(match: Column) -> Column:
        value = (
            _extract_digits(match["value"])
            if kind in ("card", "phone")
            else lower(match["value"])
        )
        return struct(
            lit(kind).alias("kind"),
            match["start"].alias("start"),
            match["end"].alias("end"),
            concat(lit(f"{kind}:"), value).alias("entity"),
        )

    matches = located(
        when(text.contains(required_substring), text).otherwise(""), pattern
    )
    return transform(F.filter(matches, lambda match: is_valid(match["value"])), to_span)
