"""Linear-time PII detection using regular expressions and validators."""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

PATTERN_KINDS = ("email", "ip", "card", "phone")

_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_MAIL_HOST = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Every numeric match falls inside one of these runs, so the full text is scanned only once.
_NUMERIC_RUN = re.compile(r"[+0-9][ ().0-9-]{6,}")
_NOT_A_DIGIT = re.compile(r"[^0-9]")


class Span(NamedTuple):
    """A PII match of one kind, covering the code points ``[start, end)``."""

    kind: str
    start: int
    end: int


def pattern_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each kind, dropping any that fail validation.

    IP address octets must be at most 255, a card number needs 16 to 19 digits that pass the Luhn
    check, and a phone number needs a plus sign and 8 to 15 digits.
    """
    spans = list(_find_emails(text))
    rules = (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    )
    for run in _NUMERIC_RUN.finditer(text):
        for kind, pattern, is_valid in rules:
            matches = pattern.finditer(text, *run.span())
            spans += [
                Span(kind, *match.span()) for match in matches if is_valid(match[0])
            ]
    return spans


def extract_digits(text: str) -> str:
    """Return only the ASCII digits in ``text``."""
    return _NOT_A_DIGIT.sub("", text)


def passes_luhn(digits: str) -> bool:
    """Return whether ``digits`` passes the Luhn checksum used by payment cards."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def iban_remainder(iban: str) -> int:
    """Return the mod-97 checksum of an ASCII alphanumeric IBAN, which is 1 if it is valid."""
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
    )


def _find_emails(text: str) -> Iterator[Span]:
    # Match the domain first: starting at the local part would rescan a long word from each letter.
    min_start = 0
    for domain in _MAIL_HOST.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_MAILBOX_CHARACTERS)
        )
        if start < domain.start():
            yield Span("email", start, domain.end())
        min_start = domain.end() if start < domain.start() else start


def _is_ip(match: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in match.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    digits = extract_digits(match)
    return 16 <= len(digits) <= 19 and passes_luhn(digits)


def _is_phone(match: str) -> bool:
    return 8 <= len(extract_digits(match)) <= 15
