"""Strict and loose PII regex patterns, with validation and format augmentation."""

from __future__ import annotations

import re
import string
from collections.abc import Iterable, Iterator
from random import Random
from typing import NamedTuple

KINDS = ("email", "ip", "card", "phone")

_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_NUMERIC_PATTERNS = {
    # The lookbehind is only an optimization: retries inside a run of digits would all fail too.
    "ip": re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
_DIGIT_COUNTS = {"card": range(14, 20), "phone": range(10, 16)}
_LOOSE_PATTERNS = {
    "email": re.compile(r"[\w.%+-]++@[\w-]++(?:\.[\w-]++)++"),
    "ip": re.compile(r"[0-9]++(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9 ./-]++"),
    "phone": re.compile(r"\+?[ ()./0-9-]++"),
}
_OBFUSCATION_PATTERN = re.compile(r"(?i) ?[\[(](at|dot|\.)[\])] ?| (at|dot) ")


class Span(NamedTuple):
    """A PII span from ``start`` (inclusive) to ``end`` (exclusive), in code points."""

    kind: str
    start: int
    end: int


def sort_spans(spans: Iterable[Span]) -> list[Span]:
    return sorted(
        spans, key=lambda span: (span.start, KINDS.index(span.kind), span.end)
    )


def pattern_spans(text: str) -> list[Span]:
    """Return each kind's leftmost, non-overlapping strict pattern matches that pass validation.

    Invalid matches are dropped without retrying their substrings. Spans of different kinds may
    overlap. Runs in time linear in the length of the text.
    """
    numeric_spans = (
        Span(kind, *match.span())
        for kind, pattern in _NUMERIC_PATTERNS.items()
        for match in pattern.finditer(text)
        if _in_range(kind, match[0]) and passes_checksum(kind, match[0])
    )
    return sort_spans([*_find_emails(text), *numeric_spans])


def _find_emails(text: str) -> Iterator[Span]:
    """Match each domain, then scan back for the mailbox; a full regex is slow on long words."""
    cursor = 0
    for match in _EMAIL_DOMAIN_PATTERN.finditer(text):
        start = cursor + len(text[cursor : match.start()].rstrip(_MAILBOX_CHARACTERS))
        if start < match.start():
            yield Span("email", start, match.end())
        cursor = match.end() if start < match.start() else match.start()


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _in_range(kind: str, value: str) -> bool:
    if kind == "ip":
        octets = (octet.lstrip("0") for octet in value.split("."))
        return all(len(octet) <= 3 and int(octet or "0") <= 255 for octet in octets)
    return kind == "email" or len(_extract_digits(value)) in _DIGIT_COUNTS[kind]


def passes_checksum(kind: str, value: str) -> bool:
    """Run the Luhn check to tell cards from order or serial numbers. Other kinds always pass."""
    if kind != "card":
        return True
    digits = _extract_digits(value)
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(doubled) + sum(map(int, digits[::-2]))) % 10 == 0


def is_plausible(kind: str, value: str) -> bool:
    """Check if ``value`` matches any format of ``kind``, such as ``name [at] host [dot] org``."""
    normalized = _OBFUSCATION_PATTERN.sub(
        lambda m: "@" if (m[1] or m[2]).lower() == "at" else ".", value
    )
    return bool(_LOOSE_PATTERNS[kind].fullmatch(normalized)) and _in_range(
        kind, normalized
    )


def augment_pii_format(kind: str, value: str, rng: Random) -> str:
    """Return a random realistic variant of ``value`` so a model learns beyond strict patterns."""
    digits = _extract_digits(value)
    if kind == "email":
        mailbox, _, domain = value.rpartition("@")
        at, dot = rng.choice(
            [
                ("@", "."),
                (" [at] ", " [dot] "),
                ("[at]", "."),
                ("(at)", "(dot)"),
                (" at ", " dot "),
            ]
        )
        if rng.random() < 0.5:
            mailbox, host = (_random_word(rng, 3, 9) for _ in range(2))
            domain = f"{host}.{_random_word(rng, 2, 3)}"
        return mailbox + at + domain.replace(".", dot)
    if kind == "ip":
        return value.replace(".", rng.choice([".", "[.]"]))
    separator = rng.choice(" -.")
    if kind == "card":
        return separator.join(digits[i : i + 4] for i in range(0, len(digits), 4))
    area = digits[-10:-7]
    exchange = digits[-7:-4]
    line = digits[-4:]
    national = rng.choice(
        [f"({area}) {exchange}-{line}", separator.join([area, exchange, line])]
    )
    prefix = rng.choice(["", "", "+", "00"])
    return f"{prefix}{digits[:-10]} {national}" if prefix and digits[:-10] else national


def _random_word(rng: Random, min_length: int, max_length: int) -> str:
    return "".join(
        rng.choices(string.ascii_lowercase, k=rng.randint(min_length, max_length))
    )
