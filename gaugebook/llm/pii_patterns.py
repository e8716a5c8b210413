"""Regex-based PII detection for email addresses, IPv4 addresses, card numbers and phone numbers.

Matches are leftmost and non-overlapping within each kind. A match that fails validation is dropped, and its
substrings are not rescanned. Every search runs in linear time on any input.
"""

import re
import string
from collections.abc import Iterator

Span = tuple[str, int, int]

PATTERN_KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")


def find_pattern_spans(text: str) -> list[Span]:
    """Return each match's kind, start and exclusive end in code points, in ``PATTERN_KINDS`` order, then by start."""
    spans = [("email", *span) for span in _find_emails(text)]
    if any(digit in text for digit in string.digits):
        for kind, pattern, is_valid in (
            ("ip", _IP, _is_ip),
            ("card", _CARD, _is_card),
            ("phone", _PHONE, _is_phone),
        ):
            spans += [
                (kind, *match.span())
                for match in pattern.finditer(text)
                if is_valid(match[0])
            ]
    return spans


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Match each domain, then scan backwards for the local part. A forward search is quadratic in word length."""
    min_start = 0
    for domain in _DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            yield start, domain.end()
        min_start = domain.end() if start < domain.start() else domain.start()


def _is_ip(match: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    """Return whether the match has 16 to 19 digits and passes the Luhn check."""
    digits = [int(digit) for digit in reversed(_DIGIT.findall(match))]
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 16 <= len(digits) <= 19 and (sum(digits[::2]) + sum(doubled)) % 10 == 0


def _is_phone(match: str) -> bool:
    return 8 <= len(_DIGIT.findall(match)) <= 15
