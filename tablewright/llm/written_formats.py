"""Pattern-based PII detection for email addresses, IP addresses, card numbers and phone numbers."""

import re
from collections.abc import Iterator
from string import ascii_letters, digits

from tablewright.llm.entity_examples import Span

EMAIL_LOCAL_CHARACTERS = ascii_letters + digits + "._%+-"
DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# Anchoring to the first digit of a run gives the same matches and keeps the search linear.
IP_ADDRESS_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
CARD_PATTERN = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE_PATTERN = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
FORMAT_KINDS = ("email", "ip", "card", "phone")


def find_pattern_spans(text: str) -> list[Span]:
    """Return each PII kind's leftmost non-overlapping matches that pass validation, ordered by kind and then start."""
    spans = list(_find_emails(text)) if "@" in text else []
    if any(digit in text for digit in digits):
        detectors = (
            ("ip", IP_ADDRESS_PATTERN, _is_ip),
            ("card", CARD_PATTERN, _is_card),
            ("phone", PHONE_PATTERN, _is_phone),
        )
        for kind, pattern, is_valid in detectors:
            spans += [
                (kind, *match.span())
                for match in pattern.finditer(text)
                if is_valid(match[0])
            ]
    return spans


def _find_emails(text: str) -> Iterator[Span]:
    """Find each domain, then scan backwards for the local part. Forward matching is quadratic on long letter runs."""
    search_start = 0
    for domain in DOMAIN_PATTERN.finditer(text):
        start = search_start + len(
            text[search_start : domain.start()].rstrip(EMAIL_LOCAL_CHARACTERS)
        )
        if start < domain.start():
            yield "email", start, domain.end()
        search_start = domain.end() if start < domain.start() else domain.start()


def _is_ip(match: str) -> bool:
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in match.split(".")
    )


def _is_card(match: str) -> bool:
    card_digits = [
        int(character) for character in reversed(match) if character in digits
    ]
    luhn_sum = sum(card_digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in card_digits[1::2]
    )
    return 13 <= len(card_digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(match: str) -> bool:
    return 9 <= sum(character in digits for character in match) <= 15
