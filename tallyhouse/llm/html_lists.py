"""Ordered list markers: decimal, alphabetic or Roman, in ascending or descending order."""

from dataclasses import dataclass
from string import ascii_lowercase

# Roman numerals and their values, largest first.
_NUMERALS = {
    "m": 1000,
    "cm": 900,
    "d": 500,
    "cd": 400,
    "c": 100,
    "xc": 90,
    "l": 50,
    "xl": 40,
    "x": 10,
    "ix": 9,
    "v": 5,
    "iv": 4,
    "i": 1,
}


@dataclass
class ListCounter:
    """Counter for an ordered list. ``kind`` is its ``type`` attribute: 1, a, A, i or I."""

    next: int
    step: int
    kind: str

    def mark(self, number: int) -> str:
        """Return the marker for ``number`` and advance the counter from that value.

        Falls back to decimal if the list type cannot represent the number.
        """
        self.next = number + self.step
        label = str(number)
        if self.kind in ("a", "A") and number > 0:
            label = _to_letters(number)
        elif self.kind in ("i", "I") and 0 < number < 4000:
            label = _to_roman(number)
        return f"{label.upper() if self.kind.isupper() else label}. "


def _to_letters(number: int) -> str:
    label = ""
    while number:
        number, letter_index = divmod(number - 1, len(ascii_lowercase))
        label = ascii_lowercase[letter_index] + label
    return label


def _to_roman(number: int) -> str:
    label = ""
    for numeral, value in _NUMERALS.items():
        count, number = divmod(number, value)
        label += numeral * count
    return label
