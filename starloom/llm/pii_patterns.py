"""Regex detection of fixed-format PII: email and IP addresses, payment cards and international phone numbers.

Matches of each kind are leftmost and non-overlapping. A match that fails validation is dropped, and no part of it
is rescanned. Every search runs in time linear in the text length, even on long runs of letters or digits.
"""

import re
from collections.abc import Iterator

import regex

BASE_KINDS = ("email", "ip", "card", "phone")

_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_LOCAL_PART_REVERSE = regex.compile(r"(?r)[A-Za-z0-9._%+-]+")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

Span = tuple[str, int, int]


def base_spans(text: str) -> list[Span]:
    """Return pattern matches as (kind, start, end) in code points, sorted by `BASE_KINDS` order, then by start."""
    rules = (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    )
    numeric_spans = [
        (kind, *match.span())
        for kind, pattern, is_valid in rules
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]
    return [*_find_emails(text), *numeric_spans]


def _find_emails(text: str) -> Iterator[Span]:
    """Find each domain, then match its local part backwards, no further than the end of the previous address."""
    last_end = 0
    for domain in _DOMAIN.finditer(text):
        if local_part := _LOCAL_PART_REVERSE.match(text, last_end, domain.start()):
            last_end = domain.end()
            yield "email", local_part.start(), last_end


def _extract_digits(match: str) -> list[int]:
    return [int(char) for char in match if char.isdigit()]


def _is_ip(match: str) -> bool:
    octets = (octet.lstrip("0") for octet in match.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    digits = _extract_digits(match)
    luhn_sum = sum(digits[::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(match: str) -> bool:
    return 8 <= len(_extract_digits(match)) <= 15
