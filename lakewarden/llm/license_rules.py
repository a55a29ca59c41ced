"""Sentence patterns for licence notices, and the sentence sequences that identify each licence.

Sentences are normalised before matching: lower case, American "license", and only letters, digits
and the dots in version numbers, with one space between words. Licences use SPDX identifiers.
"""

from __future__ import annotations

from typing import NamedTuple


class LicenseRule(NamedTuple):
    """A licence and its ordered sentence IDs. ``A|B`` matches either ID and ``A?`` is optional."""

    license: str
    sentences: str


# Regex replacements that normalise spelling variants and symbols.
NORMALISATION_RULES = {
    "licenc": "licens",
    "©": " copyright ",
    r"(?<=[0-9])\+": " or later ",
    r'(?m)^\W{0,12}license"? ?[:=]': " licensed under ",
}
# Prefilter: every sentence of a licence notice contains at least one of these word stems.
LEGAL_STEMS = (
    "licen",
    "copyright",
    "©",
    "rights",
    "rechte",
    "droits",
    "derechos",
    "warrant",
    "liable",
    "permission",
    "redistribut",
    "advertising",
    "misrepresent",
    "domain",
    "commons",
    "gpl",
    "cc\\Wby",
    "under\\W+(?:the\\W+)?(?:cc|mit|apache|bsd|mpl|epl|isc|gfdl|zlib)",
)

_VERSION = (
    "(?: license)?(?: as published by the free software foundation)?"
    "(?: either)? ?(?:version |v ?)?"
)
_OR_LATER = "(?: of the license)? or(?: at your option)?(?: any)? later"
_CC_PREFIX = "(?:cc|creative commons|creativecommons org licenses)"
_NO_VERSION = "(?![^0-9]{0,100}[0-9])"

# Versioned licence families as (SPDX prefix, name pattern, versions).
_GNU_FAMILIES = (
    ("AGPL", "(?:gnu )?(?:affero general public license|agpl)", ("3.0",)),
    (
        "LGPL",
        "(?:gnu )?(?:(?:lesser|library) general public license|lgpl)",
        ("3.0", "2.1", "2.0"),
    ),
    (
        "GPL",
        "(?<!affero |lesser |library )(?:general public license|gpl)",
        ("3.0", "2.0"),
    ),
    ("GFDL", "(?:free documentation license|gfdl)", ("1.3", "1.2")),
)
_OTHER_FAMILIES = (
    ("Apache", "apache(?: software)?", ("2.0", "1.1")),
    ("MPL", "(?:mozilla public license|mpl)", ("2.0", "1.1")),
    ("EPL", "(?:eclipse public license|epl)", ("2.0", "1.0")),
)
_CC_TERMS = {
    "BY": "(?:by|attribution)",
    "NC": "(?:nc|non ?commercial)",
    "SA": "(?:sa|share ?alike)",
    "ND": "(?:nd|no ?deriv(?:ative)?s)",
}
_NO_MORE_CC_TERMS = f"(?! (?:{'|'.join(_CC_TERMS.values())}) )"
_CC_FAMILIES = tuple(
    (
        f"CC-{variant}",
        " ".join([_CC_PREFIX, *map(_CC_TERMS.get, variant.split("-"))])
        + _NO_MORE_CC_TERMS,
        ("4.0", "3.0", "2.5", "2.0"),
    )
    for variant in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
)


def _build_version_pattern(name_pattern: str, version: str) -> str:
    major, minor = version.split(".")
    return (
        name_pattern
        + _VERSION
        + (rf"{major}(?:\.0)?" if minor == "0" else rf"{major}\.{minor}")
    )


# Patterns that match each licence's name in a grant sentence.
LICENSE_NAME_PATTERNS = (
    {
        f"{family}-{version}-{scope}": _build_version_pattern(name_pattern, version)
        + suffix
        for family, name_pattern, versions in _GNU_FAMILIES
        for version in versions
        for scope, suffix in (("or-later", _OR_LATER), ("only", f"(?!{_OR_LATER})"))
    }
    | {
        f"{family}-{version}": _build_version_pattern(name_pattern, version)
        for family, name_pattern, versions in _OTHER_FAMILIES + _CC_FAMILIES
        for version in versions
    }
    | {
        f"LicenseRef-{family}-Unversioned": name_pattern + _NO_VERSION
        for family, name_pattern, _ in _GNU_FAMILIES + _CC_FAMILIES
    }
    | {
        "MIT": "mit",
        "ISC": "isc",
        "BSD-3-Clause": "(?:bsd 3 clause|3 clause bsd|(?:new|modified|revised) bsd)",
        "BSD-2-Clause": "(?:bsd 2 clause|2 clause bsd|simplified bsd)",
        "CC0-1.0": f"(?:cc0|{_CC_PREFIX} (?:zero|cc0))",
        "Unlicense": "unlicense",
        "Zlib": "zlib",
        "BSL-1.0": r"(?:boost software license|bsl 1\.0)",
    }
)

# A sentence that negates a licence grant gets no sentence IDs.
NEGATION_PATTERN = (
    "(?:not|never|no longer|isn t|aren t)(?: be| been)? "
    "(?:licensed|released|distributed|published|available|in the public domain)"
)
# A grant sentence gets the ID ``Under-{licence}`` for each match in `LICENSE_NAME_PATTERNS`.
GRANT_PATTERN = (
    "(?:licensed|released|distributed|published|available|provided|modify it) under"
    "|subject to the terms of|governed by|spdx license identifier"
    r"|creativecommons org licenses|cc by(?: nc)?(?: sa| nd)? [2-4]\.[05]"
)

# Patterns for the remaining known sentences, keyed by sentence ID.
SENTENCE_PATTERNS = {
    "Copyright": "(?:copyright|copyright c) [0-9]{4}",
    "AllRightsReserved": (
        "all rights reserved|alle rechte vorbehalten|tous droits réservés"
        "|todos los derechos reservados"
    ),
    "MitGrant": "permission is hereby granted free of charge to any person obtaining a copy",
    "MitNotice": "this permission notice shall be included in all copies or substantial portions",
    "MitWarranty": "is provided as is without warranty of any kind",
    "MitLiability": "in no event shall the authors or copyright holders be liable",
    "IscGrant": "permission to use copy modify and(?: or)? distribute this software for any",
    "IscWarranty": "the authors? disclaims? all warranties with regard to this software",
    "BsdGrant": "redistribution and use in source and binary forms with or without modification",
    "BsdSource": "redistributions of source code must retain the above copyright notice",
    "BsdBinary": "redistributions in binary form must reproduce the above copyright notice",
    "BsdAdvertising": "all advertising materials mentioning features or use of this software",
    "BsdEndorsement": "used to endorse or promote products derived from this software without",
    "BsdWarranty": "as is and any express or implied warranties including but not limited to",
    "ZlibGrant": "permission is granted to anyone to use this software for any purpose",
    "ZlibOrigin": "the origin of this software must not be misrepresented",
    "ZlibAltered": "altered source versions must be plainly marked as such",
    "ApacheTitle": r"apache license version 2\.0 january 2004",
    "ApacheUse": "you may not use this file except in compliance with the license",
    "ApacheCopy": "you may obtain a copy of the license at",
    "ApacheWarranty": "distributed on an as is basis without warranties or conditions of any kind",
    "Agpl3Title": "gnu affero general public license version 3 19 november 2007",
    "Lgpl3Title": "gnu lesser general public license version 3 29 june 2007",
    "Lgpl2Title": r"gnu lesser general public license version 2\.1 february 1999",
    "Gpl3Title": "gnu general public license version 3 29 june 2007",
    "Gpl2Title": "gnu general public license version 2 june 1991",
    "GnuVerbatim": "everyone is permitted to copy and distribute verbatim copies of this license",
    "GnuWarranty": "in the hope that it will be useful but without any warranty",
    "UnlicenseGrant": "this is free and unencumbered software",
    "PublicDomain": "(?:released into|dedicated to|placed in|(?:is|are) in) the public domain",
}
# Sentence ID for a licence grant that names no known licence.
UNKNOWN_GRANT = "UnknownGrant"

_COPYRIGHT_HEADER = "Copyright? AllRightsReserved?"
_BSD_START = f"{_COPYRIGHT_HEADER} BsdGrant BsdSource BsdBinary"
_TRAILING_SENTENCES = {"Apache": "ApacheUse? ApacheCopy? ApacheWarranty?"} | {
    family: "GnuWarranty?" for family, _, _ in _GNU_FAMILIES
}

# Most specific first. Each rule consumes the sentences it matches, hiding them from later rules, so
# BSD-3-Clause does not also match BSD-2-Clause, nor does its header match All-Rights-Reserved.
RULES = (
    LicenseRule(
        "BSD-4-Clause", f"{_BSD_START} BsdAdvertising BsdEndorsement? BsdWarranty?"
    ),
    LicenseRule("BSD-3-Clause", f"{_BSD_START} BsdEndorsement BsdWarranty?"),
    LicenseRule("BSD-2-Clause", f"{_BSD_START} BsdWarranty?"),
    LicenseRule(
        "MIT", f"{_COPYRIGHT_HEADER} MitGrant MitNotice MitWarranty? MitLiability?"
    ),
    LicenseRule("MIT-0", f"{_COPYRIGHT_HEADER} MitGrant MitWarranty MitLiability?"),
    LicenseRule("ISC", f"{_COPYRIGHT_HEADER} IscGrant IscWarranty"),
    LicenseRule("Zlib", f"{_COPYRIGHT_HEADER} ZlibGrant ZlibOrigin ZlibAltered"),
    LicenseRule("Unlicense", "UnlicenseGrant PublicDomain"),
    LicenseRule("Apache-2.0", "ApacheTitle"),
    LicenseRule("AGPL-3.0-only", "Agpl3Title Copyright? GnuVerbatim"),
    LicenseRule("LGPL-3.0-only", "Lgpl3Title Copyright? GnuVerbatim"),
    LicenseRule("LGPL-2.1-only", "Lgpl2Title Copyright? GnuVerbatim"),
    LicenseRule("GPL-3.0-only", "Gpl3Title Copyright? GnuVerbatim"),
    LicenseRule("GPL-2.0-only", "Gpl2Title Copyright? GnuVerbatim"),
    *(
        LicenseRule(
            name,
            f"{_COPYRIGHT_HEADER} Under-{name} {_TRAILING_SENTENCES.get(name.split('-')[0], '')}",
        )
        for name in LICENSE_NAME_PATTERNS
    ),
    LicenseRule("LicenseRef-Public-Domain", "PublicDomain"),
    LicenseRule("LicenseRef-All-Rights-Reserved", "AllRightsReserved"),
    LicenseRule(
        "LicenseRef-Unknown",
        f"{UNKNOWN_GRANT}|BsdGrant|MitGrant|IscGrant|ApacheUse|GnuWarranty",
    ),
)

# Licence categories and their SPDX identifier patterns, from most to least restrictive.
CATEGORIES = {
    "proprietary": "All-Rights-Reserved",
    "unknown": "Unknown",
    "non_commercial": "-NC-",
    "no_derivatives": "-ND-",
    "copyleft": "GPL-|GFDL-|MPL-|EPL-|-SA-",
    "permissive": "^(?:MIT|ISC|BSD|BSL|Zlib|Apache)|CC-BY",
    "public_domain": "CC0|Unlicense|Public-Domain",
}
