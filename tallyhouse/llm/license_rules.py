"""Reference data for licence detection: normalisations, sentence patterns and matching rules."""

# Keyword prefilter for licence-related sentences. Every known sentence contains at least one.
LEGAL_WORDS = (
    "licen",
    "copyright",
    "rights",
    "permission",
    "warrant",
    "liable",
    "redistribut",
    "under",
    "domain",
    "advertising",
    "misrepresent",
    "subject",
    "endorse",
    "reproduction",
)
# Keywords that flag a sentence as licence-related even if it matches no known pattern.
SUSPECT_WORDS = (
    "licens",
    "licenc",
    "copyright",
    "warranty",
    "warranties",
    "redistribut",
    "public domain",
)

# Regex replacements, applied in order after a sentence is lower-cased and single-spaced.
EQUIVALENTS = {
    r"\b(the|a|an) ": "",
    r"licenc": "licens",
    r"\bunder terms (and conditions )?of\b": "under",
    r"\b(released|distributed|published|provided|available|shared|modify it) under\b": (
        "licensed under"
    ),
    r"\b(gnu )?(lesser|library) (general public license|gpl)\b": "lgpl",
    r"\b(gnu )?affero (general public license|gpl)\b": "agpl",
    r"\b(gnu )?general public license\b": "gpl",
    r"\b(?:gnu )?([al]?gpl)v?([0-9])": "$1 $2",
    r"\bgnu ([al]?gpl)\b": "$1",
    r" as published by free software foundation( either)?": "",
    r"\b(?:version |ver |v ?)([0-9])": "$1",
    r"\b([0-9]) 0\b": "$1",
    r"( of license)? or (at your option )?(any )?later( version)?\b": " or later",
    r"\bcreative commons\b": "cc",
    r"\bcc attribution\b": "cc by",
    r"\bnon ?commercial\b": "nc",
    r"\bshare ?alike\b": "sa",
    r"\bno ?deriv(ative)?s\b": "nd",
    r"\bmozilla public license\b": "mpl",
    r"\beclipse public license\b": "epl",
}

# Patterns for normalised licence names, keyed by SPDX identifier. Longer names come first.
NAMES = {
    "MIT": "mit",
    "ISC": "isc",
    "Zlib": "zlib",
    "Unlicense": "unlicense",
    "Apache-2.0": "apache (?:software )?(?:license )?2",
    "BSD-3-Clause": "bsd 3 clause|(?:3 clause|new|modified) bsd",
    "BSD-2-Clause": "bsd 2 clause|(?:2 clause|simplified) bsd",
    "BSL-1.0": "(?:boost software license|bsl) 1",
    "MPL-2.0": "mpl 2",
    "MPL-1.1": "mpl 1 1",
    "EPL-2.0": "epl 2",
    "EPL-1.0": "epl 1",
    "Artistic-2.0": "artistic (?:license )?2",
    "ODbL-1.0": "odbl|open database license",
    "CC0-1.0": "cc0|cc zero",
    **{
        f"{family}-{version}-{scope}": (
            f"{family.lower()} {version.removesuffix('.0').replace('.', ' ')}{suffix}"
        )
        for family, versions in (
            ("GPL", "2.0 3.0"),
            ("LGPL", "2.1 2.0 3.0"),
            ("AGPL", "3.0"),
        )
        for version in versions.split()
        for scope, suffix in (("or-later", " or later"), ("only", ""))
    },
    **{
        f"CC-{terms}-{version}.0": f"cc {terms.lower().replace('-', ' ')} (?:license )?{version}"
        for terms in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
        for version in (3, 4)
    },
}
GRANT = (
    "(?<!not )(?<!never )(?<!no longer )"
    "(?:licensed under|spdx license identifier|subject to terms of)"
)

# Patterns for distinctive normalised phrases of well-known licence texts, keyed by sentence id.
CLAUSES = {
    "mit-grant": "permission is hereby granted free of charge to any person obtaining copy",
    "mit-notice": "copyright notice and this permission notice shall be included in all copies",
    "mit-as-is": "software is provided as is without warranty of any kind",
    "isc-grant": "permission to use copy modify and (?:or )?distribute this software for any",
    "isc-as-is": "software is provided as is and authors? disclaims? all warranties",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification",
    "bsd-source": "redistributions of source code must retain above copyright notice",
    "bsd-binary": "redistributions in binary form must reproduce above copyright notice",
    "bsd-advertising": "all advertising materials mentioning features or use of this software",
    "bsd-endorsement": "used to endorse or promote products derived from this software",
    "bsd-as-is": "as is and any express(?:ed)? or implied warranties",
    "zlib-grant": "permission is granted to anyone to use this software for any purpose",
    "zlib-origin": "origin of this software must not be misrepresented",
    "unlicense-grant": "this is free and unencumbered software released into public domain",
    "apache-title": "apache license 2 january 2004",
    "apache-terms": "terms and conditions for use reproduction and distribution",
    "gpl-2-title": "gpl 2 june 1991",
    "gpl-3-title": "gpl 3 29 june 2007",
    "lgpl-2.1-title": "lgpl 2 1 february 1999",
    "lgpl-3-title": "lgpl 3 29 june 2007",
    "agpl-3-title": "agpl 3 19 november 2007",
    "gnu-verbatim": "everyone is permitted to copy and distribute verbatim copies of this license",
    "public-domain": "(?<!not )(?:dedicated to|placed in|released into|work is in) public domain",
    "rights-reserved": "all rights reserved",
    "copyright": "copyright (?:c )?[0-9]{4}",
    "no-liability": "be liable for any",
    "no-warranty": "without (?:any warranty|warranties or conditions of any kind)",
    "license-copy": "(?:may obtain|should have received|if) copy of (?:license|[al]?gpl|mpl)",
    "see-license": "see (?:license|[al]?gpl) for (?:specific language|more details)",
}

SENTENCES = {
    f"under-{name}": f"{GRANT} (?:{pattern})" for name, pattern in NAMES.items()
} | CLAUSES

# Each rule pairs a licence with the consecutive sentence ids it requires. Rules are applied in
# order, and a sentence is consumed by the first rule that matches it.
RULES = [
    ("BSD-4-Clause", "bsd-grant bsd-source bsd-binary bsd-advertising bsd-endorsement"),
    ("BSD-3-Clause", "bsd-grant bsd-source bsd-binary bsd-endorsement"),
    ("BSD-2-Clause", "bsd-grant bsd-source bsd-binary bsd-as-is"),
    ("MIT", "mit-grant mit-notice"),
    ("MIT-0", "mit-grant mit-as-is"),
    ("ISC", "isc-grant isc-as-is"),
    ("Zlib", "zlib-grant zlib-origin"),
    ("Unlicense", "unlicense-grant"),
    ("Apache-2.0", "apache-title apache-terms"),
    ("GPL-2.0-only", "gpl-2-title copyright gnu-verbatim"),
    ("GPL-3.0-only", "gpl-3-title copyright gnu-verbatim"),
    ("LGPL-2.1-only", "lgpl-2.1-title copyright gnu-verbatim"),
    ("LGPL-3.0-only", "lgpl-3-title copyright gnu-verbatim"),
    ("AGPL-3.0-only", "agpl-3-title copyright gnu-verbatim"),
    *((name, f"under-{name}") for name in NAMES),
    ("LicenseRef-Public-Domain", "public-domain"),
]
# Many licence texts start with "all rights reserved", so this applies only if no other rule does.
FALLBACK_RULE = ("LicenseRef-All-Rights-Reserved", "rights-reserved")
