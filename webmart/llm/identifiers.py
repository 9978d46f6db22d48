"""PII detection patterns: high-confidence rules and a generic candidate matcher.

The patterns use possessive quantifiers and only start at the beginning of a run of matching
characters. They match the same text as their plain forms, but in linear time and without recursion.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Recogniser:
    """A regex ``pattern`` with a validator. Matches that fail ``is_valid`` are discarded entirely.

    ``hint`` is a much cheaper prefilter implied by every match, so texts without it are skipped.
    """

    kind: str | None
    hint: str
    pattern: str
    is_valid: Callable[[Column], Column] = F.isnotnull


def _extract_digits(value: Column) -> Column:
    return F.regexp_extract_all(value, F.lit("[0-9]"), 0)


def _has_valid_octets(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        term = digit.cast("int") * (1 + index % 2)
        return F.when(term > 9, term - 9).otherwise(term)

    terms = F.transform(F.reverse(_extract_digits(value)), luhn_term)
    checksum = F.aggregate(terms, F.lit(0), lambda acc, x: acc + x)
    return F.size(_extract_digits(value)).between(14, 19) & (checksum % 10 == 0)


EMAIL = Recogniser(
    "email",
    "@",
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
)
IP_ADDRESS = Recogniser(
    "ip", r"\.[0-9]", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _has_valid_octets
)
CARD = Recogniser("card", "[0-9]", r"[0-9](?:[ -]?[0-9]){13,}+", _is_card_number)
PHONE = Recogniser(
    "phone",
    r"\+[0-9]",
    r"\+[0-9][ ().0-9-]+[0-9]",
    lambda value: F.size(_extract_digits(value)).between(10, 15),
)
# An AWS access key id, or a long value containing a digit that is assigned to a credential keyword.
SECRET = Recogniser(
    "secret",
    "[=:]|AKIA",
    r"(?<![\w-])(?=[\w-]{12})(?:AKIA[0-9A-Z]{16}\b"
    r"""|(?<=(?i:password|secret|token|api_key)["']? ?[=:] ?["']?)(?=[\w-]*[0-9])[\w-]++)""",
)
SEED_RULES = (EMAIL, IP_ADDRESS, CARD, PHONE, SECRET)

# Seven or more digits in groups. After a dot or dash separator, a space ends the match.
_GROUPED_NUMBER = (
    r"(?=(?:[ ().+-]{0,2}[0-9]){7})[+(]?[0-9]{1,6}\b(?:[ ()]{1,2}[0-9]{1,8}\b){0,8}+"
    r"(?:[.-][0-9]++){0,8}+(?![._+-]?[\p{L}\p{N}@])"
)
_IDENTIFIER_LIKE_WORD = (
    r"(?=[\p{L}.+-]{0,64}+[0-9@_])[\p{L}\p{N}]++(?:[._@+-][\p{L}\p{N}]++)*+"
)
# Candidate identifiers: a grouped number, or a word containing a digit, "@" or "_".
CANDIDATE = Recogniser(
    None,
    "[0-9@_]",
    rf"(?<![\p{{L}}\p{{N}}])(?:{_GROUPED_NUMBER}|{_IDENTIFIER_LIKE_WORD})",
    lambda value: (F.length(value) >= 6) & value.rlike("[0-9@_]"),
)
