"""Licence sentence patterns, and the rules that map sequences of sentences to licences.

Patterns apply to normalised sentences: lowercased, with each run of non-alphanumeric characters
replaced by a single space.
"""

from typing import NamedTuple

# Ordered from least to most restrictive.
FAMILIES = (
    "public_domain",
    "permissive",
    "weak_copyleft",
    "copyleft",
    "restricted",
    "proprietary",
)

# Prefilter: every known sentence contains one of these, so all other sentences can be skipped.
KEYWORDS = "licen[cs]|right|permi[st]|redistribut|domain|under|governed|subject"


class Rule(NamedTuple):
    """A licence, its family, and the ordered sentence identifiers that must match."""

    license: str
    family: str
    sentences: str


def _build_grant_pattern(name: str) -> str:
    """Build a regex for a grant of the named licence, excluding negations and mere mentions."""
    verb = "(?<!not )(?<!never )(?:licensed|released|distributed|available|published|provided)"
    prefix = f"(?:{verb}|modify it) under|governed by|subject to|^license|spdx license identifier"
    alternative = "(?:(?:\\w+ ){1,8}?(?:or|and) )?"
    return f"(?:{prefix}) {alternative}(?:the terms of )?(?:the |an? )?(?:{name})"


def _build_gnu_pattern(name: str, version: str) -> str:
    fsf_clause = "(?: as published by the free software foundation)?(?: either)?"
    return _build_grant_pattern(
        f"(?:gnu )?(?:{name}){fsf_clause} ?(?:version |v ?)?{version}"
    )


def _build_cc_pattern(terms: str) -> str:
    terms_pattern = " ".join(
        f"(?:{term.lower()}|{_CC_TERMS[term]})" for term in terms.split("-")
    )
    return f"(?:cc|creative commons) {terms_pattern}(?! (?:nc|nd|sa|non|no|share))"


_GPL = "general public license|gpl"
_LGPL = "(?:lesser|library) general public license|lgpl"
_CC_TERMS = {
    "BY": "attribution",
    "NC": "non ?commercial",
    "ND": "no ?deriv(?:ative)?s",
    "SA": "share ?alike",
}
_CC_FAMILIES = {
    "BY": "permissive",
    "BY-SA": "copyleft",
    "BY-ND": "restricted",
    "BY-NC": "restricted",
    "BY-NC-SA": "restricted",
    "BY-NC-ND": "restricted",
}

# Licences that a single sentence can grant, as (SPDX identifier, family, sentence pattern).
_GRANTS = [
    ("MIT", "permissive", _build_grant_pattern("mit")),
    ("ISC", "permissive", _build_grant_pattern("isc")),
    (
        "Apache-2.0",
        "permissive",
        _build_grant_pattern("apache (?:software )?(?:license )?(?:version |v ?)?2"),
    ),
    (
        "BSD-3-Clause",
        "permissive",
        _build_grant_pattern("bsd 3 clause|(?:3 clause|new|modified) bsd"),
    ),
    (
        "BSD-2-Clause",
        "permissive",
        _build_grant_pattern("bsd 2 clause|(?:2 clause|simplified) bsd"),
    ),
    ("BSL-1.0", "permissive", _build_grant_pattern("boost software license|bsl 1 0")),
    (
        "MPL-2.0",
        "weak_copyleft",
        _build_grant_pattern("(?:mozilla public license|mpl) (?:version |v ?)?2"),
    ),
    (
        "EPL-2.0",
        "weak_copyleft",
        _build_grant_pattern("(?:eclipse public license|epl) (?:version |v ?)?2"),
    ),
    ("LGPL-2.1", "weak_copyleft", _build_gnu_pattern(_LGPL, "2")),
    ("LGPL-3.0", "weak_copyleft", _build_gnu_pattern(_LGPL, "3")),
    ("GPL-2.0", "copyleft", _build_gnu_pattern(_GPL, "2")),
    ("GPL-3.0", "copyleft", _build_gnu_pattern(_GPL, "3")),
    (
        "AGPL-3.0",
        "copyleft",
        _build_gnu_pattern("affero general public license|agpl", "3"),
    ),
    (
        "CC0-1.0",
        "public_domain",
        _build_grant_pattern("cc ?0|creative commons (?:zero|cc0)"),
    ),
    *[
        (
            f"CC-{terms}-{version}.0",
            family,
            _build_grant_pattern(
                f"{_build_cc_pattern(terms)} (?:license )?(?:version |v ?)?{version}"
            ),
        )
        for terms, family in _CC_FAMILIES.items()
        for version in (3, 4)
    ],
]

# Distinctive phrases from the full texts of common licences, followed by the grant patterns.
SENTENCE_PATTERNS = {
    "rights_reserved": "all rights reserved",
    "mit_permission": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit_notice": "copyright notice and this permission notice shall be included in all copies",
    "isc_permission": "permission to use copy modify and (?:or )?distribute this software for any "
    "purpose with or without fee",
    "bsd_permission": "redistribution and use in source and binary forms with or without",
    "bsd_source": "redistributions of source code must retain the above copyright notice",
    "bsd_binary": "redistributions in binary form must reproduce the above copyright notice",
    "bsd_endorsement": "be used to endorse or promote products derived from this software without "
    "specific prior written permission",
    "zlib_permission": "permission is granted to anyone to use this software for any purpose",
    "unlicense_release": "free and unencumbered software released into the public domain",
    "public_domain": "(?:work|file|code|text) is (?:hereby )?(?:in|dedicated to|placed in|released "
    "into) the public domain",
    "gpl_any_version": _build_grant_pattern(f"(?:gnu )?(?:{_GPL})(?!.{{0,80}}\\d)"),
    **{f"grant_{license}": pattern for license, _, pattern in _GRANTS},
}

_OPEN_RULES = [
    Rule(
        "BSD-3-Clause",
        "permissive",
        "bsd_permission bsd_source bsd_binary bsd_endorsement",
    ),
    Rule("BSD-2-Clause", "permissive", "bsd_permission bsd_source bsd_binary"),
    Rule("BSD-1-Clause", "permissive", "bsd_permission bsd_source"),
    Rule("MIT", "permissive", "mit_permission mit_notice"),
    Rule("MIT-0", "permissive", "mit_permission"),
    Rule("ISC", "permissive", "isc_permission"),
    Rule("Zlib", "permissive", "zlib_permission"),
    Rule("Unlicense", "public_domain", "unlicense_release"),
    Rule("LicenseRef-Public-Domain", "public_domain", "public_domain"),
    Rule("GPL-1.0-or-later", "copyleft", "gpl_any_version"),
    *[Rule(license, family, f"grant_{license}") for license, family, _ in _GRANTS],
]

# "All rights reserved" just before a grant is part of the copyright line, not a proprietary licence.
RULES = (
    *[
        rule._replace(sentences=f"rights_reserved {rule.sentences}")
        for rule in _OPEN_RULES
    ],
    *_OPEN_RULES,
    Rule("LicenseRef-All-Rights-Reserved", "proprietary", "rights_reserved"),
)
