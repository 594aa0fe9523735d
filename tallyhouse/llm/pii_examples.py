"""Generate synthetic training sentences from templates, for use when no labelled data exists.

All names, numbers and credentials are randomly generated, not taken from real people.
"""

import random
import re
import string

from tallyhouse.llm.pii_features import STREET_WORDS
from tallyhouse.llm.pii_names import GIVEN_NAMES, TITLES
from tallyhouse.llm.pii_patterns import (
    Span,
    extract_digits,
    iban_remainder,
    passes_luhn,
)

# Context prefixes and value templates for each PII kind. ``#`` is a digit, ``%`` a hexadecimal
# digit and ``^`` an uppercase letter or digit. Placeholders in braces are expanded by ``_fill``.
_PII_TEMPLATES = {
    "email": (
        ["", "", "mail ", "Email: ", "<", "mailto:"],
        [
            "{user}@{host}.{tld}",
            "{word} at {word} dot {tld}",
            "{user} [at] {word} [dot] {tld}",
            "{user}(at){word}(dot){tld}",
            "{user} @ {host}.{tld}",
            "{user}@{host}.{tld}",
        ],
    ),
    "ip": (
        ["", "", "from ", "host=", "IP: "],
        [
            "{byte}.{byte}.{byte}.{byte}",
            "2###:%%%:%%%%:%%%%:%%:%%%%:%%%:%%%%",
            "2###:%%%::%%%%:%%#",
        ],
    ),
    "card": (
        ["", "", "card ", "Visa: ", "Amex "],
        [
            "4###############",
            "4### #### #### ####",
            "5###-####-####-####",
            "37## ###### #####",
            "37#############",
            "5###.####.####.####",
        ],
    ),
    "phone": (
        ["", "", "call ", "Phone: ", "Tel. ", "mobile ", "fax "],
        [
            "+1 (###) ###-####",
            "(###) ###-####",
            "###-###-####",
            "###.###.####",
            "1-###-###-####",
            "+## ## #### ####",
            "+###########",
            "+## ### #######",
            "0## #### ####",
            "0# ## ## ## ##",
        ],
    ),
    "national_id": (["", "SSN ", "SSN: ", "number "], ["###-##-####"]),
    "bank_account": (
        ["", "IBAN ", "IBAN: ", "account "],
        [
            "DE00 #### #### #### #### ##",
            "DE00##################",
            "GB00 {bank} #### #### #### ##",
            "ES00 #### #### #### #### ####",
            "NL00{bank}##########",
        ],
    ),
    "address": (
        ["", "at ", "Address: "],
        [
            "## {Word} {street}",
            "### {Word} {street}",
            "#### {Word} {Word} {street}",
            "# {Word} {street}",
            "#### {Word} {street}",
            "## {Word} {Word} {street}",
        ],
    ),
    "person": (
        ["Mr. ", "Mrs. ", "Ms ", "Mx ", "Dr. ", "Prof. ", "Dear ", "my name is "],
        ["{Word} {Word}", "{Word} {Word}", "{Word}", "{Word} {Word}-{Word}"],
    ),
    "credential": (
        [
            "password=",
            "Password: ",
            'token = "',
            "api_key=",
            "secret: ",
            "token=",
            "key = '",
        ],
        [
            "%" * 18,
            "%" * 32,
            "%" * 40,
            "{word}##",
            "{Word}#{word}",
            "{word}_" + "^" * 24,
        ],
    ),
    "access_key": (["", "", "with "], ["AKIA" + "^" * 15 + "#", "ASIA#" + "^" * 15]),
}
# Hard negatives: numbers, dates, codes and names that are not PII.
_NEGATIVE_TEMPLATES = (
    [
        "",
        "",
        "",
        "",
        "order ",
        "invoice ",
        "ISBN ",
        "id=",
        "ticket ",
        "serial ",
        "Version ",
        "page ",
        "commit ",
        "checksum: ",
        "at ",
        "$",
    ],
    [
        "#",
        "##",
        "###",
        "####",
        "#####",
        "########",
        "#.#",
        "#.#.#",
        "#.##.###",
        "##.##",
        "#,###,###",
        "20##-0#-1#",
        "##/##/20##",
        "##.##.20##",
        "##:##",
        "##:##:##",
        "19##-20##",
        "###-###",
        "# # ## #",
        "978-#-##-######-#",
        "## ### ###",
        "3##.{byte}.{byte}.9##",
        "{byte}.{byte}.4##.{byte}",
        "%" * 40,
        "%" * 8,
        "%" * 32,
        "^" * 20,
        "4###############",
        "4### #### #### ####",
        "##########",
        "{word}#",
        "{Word} {Word} ##",
        "## {Word} {Word}",
        "## {Word} 20##",
        "{Word}-{Word} #.#",
        "@{word}",
        "+##",
        "https://{host}.{tld}/####",
        "{word}.{tld} ##",
        "(20##)",
        "### ### ## #### ###",
        "####-####",
        "%%%%%%%%-%%%%-%%%%-%%%%-%%%%%%%%%%%%",
        "20##-0#-1# ##:##",
        "##.####, ##.####",
    ],
)
# Each entry is (is a person's name, prefix template, value templates).
_PROSE_TEMPLATES = [
    (True, "{title} ", ["{Word}", "{Word} {Word}", "{given} {Word}", "{given}"]),
    (True, "", ["{given} {Word}", "{given} {Word} {Word}", "{given} {given} {Word}"]),
    (
        False,
        "",
        ["{Word}", "{Word} {Word}", "{Word} {Word} {Word}", "{bank} {Word}", "{given}"],
    ),
    (
        False,
        "",
        ["{word} dot {word}", "{word} {word} dot {word}", "{word} at the dot {word}"],
    ),
]
_MAILBOX_TEMPLATES = [
    "{word}",
    "{word}.{word}",
    "{word}.##",
    "{word}.#",
    "{word}##",
    "{word}_{word}",
]
_SEPARATORS = [" "] * 8 + [", ", ". ", " | ", "\n"]
_PLACEHOLDER = re.compile(r"[#%^]|\{\w+\}")

KINDS = tuple(_PII_TEMPLATES)


def generate_synthetic_examples(
    count: int, seed: int = 0
) -> list[tuple[str, list[Span]]]:
    """Generate short texts with labelled PII spans. About 40% are hard negatives with no PII."""
    rng = random.Random(seed)
    examples = []
    for _ in range(count):
        kind = rng.choice(KINDS) if rng.random() < 0.6 else None
        context, template = map(
            rng.choice, _PII_TEMPLATES[kind] if kind else _NEGATIVE_TEMPLATES
        )
        value = _with_check_digits(_fill(template, rng), kind)
        prefix = _generate_filler(rng) + context
        suffix = {"<": ">", '"': '"', "'": "'"}.get(context[-1:], "") + rng.choice(
            _SEPARATORS
        )
        spans = [Span(kind, len(prefix), len(prefix) + len(value))] if kind else []
        filler = (
            _generate_filler(rng).lower() if kind == "person" else _generate_filler(rng)
        )
        examples.append((prefix + value + suffix + filler, spans))
    return examples


def generate_synthetic_prose(count: int, seed: int = 0) -> list[tuple[str, list[Span]]]:
    """Generate short texts with a name (signalled by a title or given name) or non-PII words."""
    rng = random.Random(seed)
    examples = []
    for _ in range(count):
        is_name, context, templates = rng.choice(_PROSE_TEMPLATES)
        prefix = _generate_filler(rng) + _fill(context, rng)
        value = _fill(rng.choice(templates), rng)
        spans = (
            [Span("person", len(prefix), len(prefix) + len(value))] if is_name else []
        )
        examples.append(
            (
                prefix
                + value
                + rng.choice(_SEPARATORS)
                + _generate_filler(rng).lower(),
                spans,
            )
        )
    return examples


def _generate_filler(rng: random.Random) -> str:
    words = rng.choices(
        ["{word}", "{word}", "{word}", "{Word}", "at"], k=rng.randrange(4)
    )
    return _fill("".join(word + rng.choice(_SEPARATORS) for word in words), rng)


def _fill(form: str, rng: random.Random) -> str:
    def expand_placeholder(placeholder: re.Match) -> str:
        word = "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 9)))
        choices = {
            "#": string.digits,
            "%": "0123456789abcdef",
            "^": string.ascii_uppercase + "234567",
            "{word}": [word],
            "{Word}": [word.title()],
            "{bank}": [(word * 2)[:4].upper()],
            "{byte}": [str(rng.randrange(256))],
            "{user}": _MAILBOX_TEMPLATES,
            "{host}": ["{word}", "{word}#.{word}", "{word}-{word}"],
            "{tld}": ["com", "org", "net", "de"],
            "{street}": STREET_WORDS,
            "{title}": TITLES,
            "{given}": GIVEN_NAMES,
        }
        return _fill(rng.choice(choices[placeholder[0]]), rng)

    return _PLACEHOLDER.sub(expand_placeholder, form)


def _with_check_digits(value: str, kind: str | None) -> str:
    """Set valid check digits on cards and IBANs, and invalid ones on card-length negatives."""
    if kind == "bank_account":
        return f"{value[:2]}{98 - iban_remainder(value.replace(' ', '')):02}{value[4:]}"
    if (
        kind in ("card", None)
        and len(extract_digits(value)) >= 13
        and value[-1].isdigit()
    ):
        candidates = (value[:-1] + digit for digit in string.digits)
        return next(
            number
            for number in candidates
            if passes_luhn(extract_digits(number)) == (kind == "card")
        )
    return value
