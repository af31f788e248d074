"""PII entity kinds and regex detectors for emails, IP addresses, card numbers and phone numbers."""

import re
from collections.abc import Iterator
from typing import NamedTuple

PATTERN_KINDS = ("email", "ip", "card", "phone")
KINDS = (*PATTERN_KINDS, "name", "address", "birth_date", "iban", "national_id")

# All four run in linear time on any input: _EMAIL consumes a run that is not an address, and _IP skips it.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+)?")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGITS = re.compile(r"[^0-9]+")


class Span(NamedTuple):
    kind: str
    start: int
    end: int

    def moved(self, offset: int) -> "Span":
        return Span(self.kind, self.start + offset, self.end + offset)


def extract_digits(text: str) -> str:
    return _NOT_DIGITS.sub("", text)


def passes_luhn(digits: str) -> bool:
    """Return whether the digits pass the Luhn checksum."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def is_ipv4(text: str) -> bool:
    """Return whether the text is an IPv4 address: four dot-separated octets of at most 255."""
    return bool(_IP.fullmatch(text)) and all(
        int(octet.lstrip("0")[:4] or 0) <= 255 for octet in text.split(".")
    )


def find_pattern_spans(text: str) -> Iterator[Span]:
    """Yield each pattern's leftmost non-overlapping matches. Matches that fail validation are dropped, not retried."""
    if "@" in text:
        yield from (
            Span("email", *match.span()) for match in _EMAIL.finditer(text) if match[1]
        )
    yield from (
        Span("ip", *match.span()) for match in _IP.finditer(text) if is_ipv4(match[0])
    )
    for match in _CARD.finditer(text):
        if 16 <= len(digits := extract_digits(match[0])) <= 19 and passes_luhn(digits):
            yield Span("card", *match.span())
    yield from (
        Span("phone", *match.span())
        for match in _PHONE.finditer(text)
        if 8 <= len(extract_digits(match[0])) <= 15
    )
