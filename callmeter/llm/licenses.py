"""Licence detection by sentence matching (German, Manabe and Inoue, 2010).

Each text is split into sentences. Those containing a legal keyword are normalised and mapped to the
identifier of a known sentence. Rules are then applied in order to the identifier sequence, and each
consumes its match, so a three-clause BSD notice is not also reported as a two-clause one. The scan
is a single projection of built-in functions, with no shuffle.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callmeter.llm.columns import pack_rows, unpack_rows

UNKNOWN = "UNKNOWN"

# Prefilter: every known sentence contains one of these, so texts and sentences with none are skipped.
KEYWORDS = (
    "licen",
    "copyright",
    "reserved",
    "permission",
    "redistribut",
    "warrant",
    "advertising",
    "endorse",
    "domain",
    "commons",
    "under",
    "©",
)

_GRANT_PATTERN = (
    r"\b(?:licensed|released|distributed|available|published|provided|modify it) under"
)
_LICENSED_UNDER_PATTERN = (
    rf"{_GRANT_PATTERN}(?: the terms(?: and conditions)? of)?(?: the| an?)?"
)
_VERSION_PREFIX_PATTERN = "(?: license)?(?: as published by the free software foundation)?(?: either)?(?: version)? ?v?"
_OR_LATER_PATTERN = r"(?: of the license)? or(?: at your option)?(?: any)? later"

# GNU licences as (SPDX prefix, name pattern, versions).
_GNU_LICENSES = (
    ("AGPL", "affero general public license|agpl", ("3.0",)),
    ("LGPL", "(?:lesser|library) general public license|lgpl", ("3.0", "2.1", "2.0")),
    ("GPL", "general public license|gpl", ("3.0", "2.0")),
)
# Creative Commons variants, longest first, and patterns for each term's short and long names.
_CC_VARIANTS = ("BY-NC-SA", "BY-NC-ND", "BY-NC", "BY-SA", "BY-ND", "BY")
_CC_TERM_PATTERNS = {
    "BY": "(?:by|attribution)",
    "NC": "(?:nc|non ?commercial)",
    "SA": "(?:sa|share ?alike)",
    "ND": "(?:nd|no ?deriv[a-z]*)",
}


def _versioned_license_pattern(name_pattern: str, version: str) -> str:
    version_pattern = version.removesuffix(".0").replace(".", " ")
    return rf"{_LICENSED_UNDER_PATTERN} {name_pattern}{_VERSION_PREFIX_PATTERN}{version_pattern}(?: 0)?\b"


def _creative_commons_pattern(variant: str) -> str:
    return " ".join(
        [
            "(?:cc|creative commons)",
            *(_CC_TERM_PATTERNS[term] for term in variant.split("-")),
        ]
    )


# Patterns for single-sentence licence grants, keyed by SPDX identifier.
_GRANT_PATTERNS_BY_SPDX = {
    **{
        f"{prefix}-{version}-{scope}": _versioned_license_pattern(
            f"(?:gnu )?(?:{name})", version
        )
        + suffix
        for prefix, name, versions in _GNU_LICENSES
        for version in versions
        for scope, suffix in (("or-later", _OR_LATER_PATTERN), ("only", ""))
    },
    **{
        f"CC-{variant}-{version}": _versioned_license_pattern(
            _creative_commons_pattern(variant), version
        )
        for variant in _CC_VARIANTS
        for version in ("4.0", "3.0", "2.5", "2.0")
    },
    "CC0-1.0": rf"{_LICENSED_UNDER_PATTERN} (?:cc0|creative commons (?:zero|cc0))\b",
    "Apache-2.0": _versioned_license_pattern("apache(?: software)?", "2.0"),
    "MPL-2.0": _versioned_license_pattern("(?:mozilla public|mpl)", "2.0"),
    "EPL-2.0": _versioned_license_pattern("(?:eclipse public|epl)", "2.0"),
    "BSD-3-Clause": rf"{_LICENSED_UNDER_PATTERN} (?:bsd 3 clause|(?:3 clause|new|modified) bsd)\b",
    "BSD-2-Clause": rf"{_LICENSED_UNDER_PATTERN} (?:bsd 2 clause|(?:2 clause|simplified) bsd)\b",
    "MIT": rf"{_LICENSED_UNDER_PATTERN} mit(?: license\b|$)",
    "ISC": rf"{_LICENSED_UNDER_PATTERN} isc(?: license\b|$)",
    "Unlicense": rf"{_LICENSED_UNDER_PATTERN} unlicense\b",
}

# Known sentences as (identifier, regex over normalised text). The first matching pattern is used.
SENTENCE_PATTERNS = (
    ("DENIAL", rf"\b(?:not|never|no longer|isn t) (?:be |been )?{_GRANT_PATTERN}"),
    *((f"GRANT:{spdx}", pattern) for spdx, pattern in _GRANT_PATTERNS_BY_SPDX.items()),
    *(
        (
            f"GRANT:{spdx}",
            rf"spdx license identifier {spdx.lower().replace('-', ' ')}\b",
        )
        for spdx in _GRANT_PATTERNS_BY_SPDX
    ),
    (
        "MIT_GRANT",
        "permission is hereby granted free of charge to any person obtaining a copy",
    ),
    (
        "MIT_NOTICE",
        "the above copyright notice and this permission notice shall be included",
    ),
    (
        "ISC_GRANT",
        "permission to use copy modify and (?:or )?distribute this software for any",
    ),
    (
        "BSD_GRANT",
        "redistribution and use in source and binary forms with or without modification",
    ),
    (
        "BSD_SOURCE",
        "redistributions of source code must retain the above copyright notice",
    ),
    (
        "BSD_BINARY",
        "redistributions in binary form must reproduce the above copyright notice",
    ),
    (
        "BSD_ADVERTISING",
        "all advertising materials mentioning features or use of this software",
    ),
    (
        "BSD_ENDORSEMENT",
        "to endorse or promote products derived from this software without",
    ),
    ("MPL_TERMS", "is subject to the terms of the mozilla public license v 2 0"),
    (
        "UNENCUMBERED",
        "this is free and unencumbered software released into the public domain",
    ),
    (
        "PUBLIC_DOMAIN",
        "(?:dedicated to|released into|placed in(?:to)?) the public domain",
    ),
    (
        "NO_WARRANTY",
        "is provided (?:by .{1,80} )?as is|without any warranty|on an as is basis",
    ),
    ("RESERVED", r"\ball rights reserved\b"),
    ("COPYRIGHT", r"\bcopyright (?:c |copyright )?\d{4}\b"),
    (
        UNKNOWN,
        rf"{_LICENSED_UNDER_PATTERN} .{{1,60}} license\b|\blicensed under\b|spdx license identifier",
    ),
)

# Rules as (licence, sentence identifier sequence), most specific first. `?` marks an optional
# sentence.
LICENSE_RULES = (
    (
        "BSD-4-Clause",
        "RESERVED? BSD_GRANT BSD_SOURCE BSD_BINARY BSD_ADVERTISING BSD_ENDORSEMENT",
    ),
    ("BSD-3-Clause", "RESERVED? BSD_GRANT BSD_SOURCE BSD_BINARY BSD_ENDORSEMENT"),
    ("BSD-2-Clause", "RESERVED? BSD_GRANT BSD_SOURCE BSD_BINARY"),
    ("MIT", "RESERVED? MIT_GRANT MIT_NOTICE"),
    ("MIT-0", "MIT_GRANT NO_WARRANTY"),
    ("ISC", "ISC_GRANT NO_WARRANTY"),
    ("MPL-2.0", "MPL_TERMS"),
    ("Unlicense", "UNENCUMBERED"),
    *((spdx, f"GRANT:{spdx}") for spdx in _GRANT_PATTERNS_BY_SPDX),
    ("LicenseRef-public-domain", "PUBLIC_DOMAIN"),
    ("LicenseRef-all-rights-reserved", "RESERVED"),
    *(
        ("LicenseRef-unknown", sentence_id)
        for sentence_id in (UNKNOWN, "MIT_GRANT", "BSD_GRANT", "ISC_GRANT")
    ),
)

# A sentence ends at terminal punctuation (except in "v."), at a blank line, or before a line that
# starts a notice. Other line breaks are not boundaries, because notices are often line-wrapped.
_SENTENCE_END_PATTERN = (
    r"[.!?:](?<!\b[vV]\.)(?<![Ii]dentifier:)\s"
    r"|\n[^\p{L}\p{N}\n]*+(?:\n|(?=Licen[sc]ed |Released |Copyright |All [Rr]ights|SPDX|This ))"
)


def scan_licenses(
    documents: DataFrame,
    sentences: Sequence[tuple[str, str]] = SENTENCE_PATTERNS,
    rules: Sequence[tuple[str, str]] = LICENSE_RULES,
    keywords: Sequence[str] = KEYWORDS,
) -> DataFrame:
    """Add `sentence_ids`, the known sentences in `text` in order, and the detected `licenses`.

    Licences are distinct SPDX identifiers in order of first appearance. A licence that is mentioned
    but not granted is not reported. Notices are detected anywhere in a text of any length, and null
    or empty texts get two empty arrays. Duplicate rows are kept. Empty input is supported.
    Output columns overwrite existing columns of the same name; all other columns pass through.
    """

    def has_legal_keyword(text: Column) -> Column:
        def contains_keyword(lowercased: Column) -> Column:
            return reduce(or_, map(lowercased.contains, keywords))

        return F.exists(F.array(F.lower(text)), contains_keyword)

    def classify_sentence(sentence: Column) -> Column:
        return F.coalesce(
            *(F.when(sentence.rlike(pattern), name) for name, pattern in sentences)
        )

    candidates = F.when(
        has_legal_keyword(F.col("text")), F.split("text", _SENTENCE_END_PATTERN)
    ).otherwise(F.array())
    identifiers = F.transform(
        F.transform(F.filter(candidates, has_legal_keyword), _normalise_sentence),
        classify_sentence,
    )

    id_sequence = F.array_join(
        F.transform("found", lambda name: F.format_string("<%s>", name)), ""
    )
    replacements = F.array(
        *(
            F.array(F.lit(_sequence_pattern(rule)), F.lit(f"[{spdx}]"))
            for spdx, rule in rules
        )
    )
    matched = F.aggregate(
        replacements, id_sequence, lambda acc, r: F.regexp_replace(acc, r[0], r[1])
    )
    licenses = F.array_distinct(F.regexp_extract_all(matched, F.lit(r"\[(.+?)\]")))
    return unpack_rows(
        pack_rows(documents, found=F.array_compact(identifiers)),
        sentence_ids=F.col("found"),
        licenses=F.when(F.size("found") > 0, licenses).otherwise(F.array()),
    )


def _normalise_sentence(sentence: Column) -> Column:
    """Lowercase, standardise spelling and collapse non-alphanumeric runs to single spaces."""
    standardised = F.replace(F.lower(sentence), F.lit("licenc"), F.lit("licens"))
    expanded = F.replace(standardised, F.lit("©"), F.lit(" copyright "))
    return F.trim(F.regexp_replace(expanded, r"[^\p{L}\p{N}]+", " "))


def _sequence_pattern(rule: str) -> str:
    return "".join(
        rf"(?:\Q<{name.removesuffix('?')}>\E){'?' if name.endswith('?') else ''}"
        for name in rule.split()
    )
