"""Sentence patterns for licence notices, and rules that map sentence sequences to licences.

Sentence patterns apply to normalised text: lower case, "licence" spelled "license", and a single
space in place of each run of characters other than ASCII letters and digits.
"""

# Prefilter: every known sentence contains one of these keywords, so all others are skipped.
LEGAL_KEYWORDS = (
    "licen",
    "copyright",
    "reserved",
    "permission",
    "redistribut",
    "warrant",
    "domain",
    "proprietary",
    "under",
    "governed",
    "subject",
    "later",
)

# The subset of keywords that flags an unrecognised sentence as licence-related.
STRONG_KEYWORD_PATTERN = r"licens|redistribut|warrant(?:y|ies)"

_GRANTS = r"(?<!not )(?<!no longer )(?:licensed|released|distributed|available|published|provided)"
_UNDER = (
    rf"(?:{_GRANTS} under|modify it under|spdx license identifier|^license|governed by)"
)
_LICENSE_NAME_PREFIX = rf"{_UNDER} (?:\w+ ){{0,14}}?"
_CC_BY = rf"{_LICENSE_NAME_PREFIX}(?:cc by|creative commons attribution)"
_NC = "(?:nc|non ?commercial)"
_ND = r"(?:nd|no ?deriv\w*)"
_SA = "(?:sa|share ?alike)"
_GPL = rf"{_LICENSE_NAME_PREFIX}(?:gnu general public license(?: \w+){{0,12}}? (?:version |v)|gpl ?v?)"

# Maps sentence identifiers to regexes. A sentence gets every identifier whose pattern it matches.
SENTENCE_PATTERNS = {
    "Copyright": r"^copyright (?:c )?\d{4}",
    "AllRightsReserved": r"all rights reserved",
    "Proprietary": r"proprietary and confidential|confidential and proprietary",
    "MitName": rf"{_UNDER} mit|{_LICENSE_NAME_PREFIX}mit(?: style)?(?: license| or| and|$)",
    "MitPermission": r"permission is hereby granted free of charge to any person obtaining a copy",
    "MitCondition": r"copyright notice and this permission notice shall be included in all copies",
    "IscName": rf"{_LICENSE_NAME_PREFIX}isc",
    "IscPermission": r"permission to use copy modify and(?: or)? distribute this software for any "
    r"purpose with or without fee is hereby granted",
    "Bsd2Name": rf"{_LICENSE_NAME_PREFIX}(?:bsd 2 clause|2 clause bsd|simplified bsd)",
    "Bsd3Name": rf"{_LICENSE_NAME_PREFIX}(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd)",
    "BsdPreamble": r"redistribution and use in source and binary forms with or without "
    r"modification are permitted",
    "BsdSource": r"redistributions of source code must retain",
    "BsdBinary": r"redistributions in binary form must reproduce",
    "BsdEndorse": r"endorse or promote products derived from this software without specific prior "
    r"written permission",
    "ApacheName": rf"{_LICENSE_NAME_PREFIX}apache(?: software)?(?: license)? (?:version |v ?)?2(?: 0)?",
    "ApacheCompliance": r"you may not use this file except in compliance with the license",
    "MplName": rf"(?:{_LICENSE_NAME_PREFIX}|subject to the terms of the )(?:mozilla public license|mpl) "
    r"(?:version |v ?)?2",
    "Gpl2Name": rf"{_GPL}2",
    "Gpl3Name": rf"{_GPL}3",
    "GplName": rf"{_LICENSE_NAME_PREFIX}(?:gnu general public license|gpl)",
    "LgplName": rf"{_LICENSE_NAME_PREFIX}(?:gnu (?:lesser|library) general public license|lgpl(?:v\d)?)",
    "AgplName": rf"{_LICENSE_NAME_PREFIX}(?:gnu affero general public license|agpl(?:v3)?)",
    "LaterVersion": r"or at your option any later version|(?:license|gpl\w*) .{0,40}or later",
    "CcByNcNd": rf"{_CC_BY} {_NC} {_ND}",
    "CcByNcSa": rf"{_CC_BY} {_NC} {_SA}",
    "CcByNc": rf"{_CC_BY} {_NC}(?! {_ND}\b| {_SA}\b)",
    "CcByNd": rf"{_CC_BY} {_ND}",
    "CcBySa": rf"{_CC_BY} {_SA}",
    "CcBy": rf"{_CC_BY}(?! {_NC}\b| {_ND}\b| {_SA}\b)",
    "CcZero": rf"{_LICENSE_NAME_PREFIX}(?:cc0|creative commons zero)",
    "CcVersion4": rf"{_CC_BY}(?: [a-z]+){{0,4}} 4 0",
    "Unlicense": r"free and unencumbered software released into the public domain"
    rf"|{_LICENSE_NAME_PREFIX}unlicense",
    "PublicDomain": r"(?:dedicated to|placed in|this (?:work|file|code) is in) the public domain",
    "NoWarranty": r"as is .{0,80}warrant(?:y|ies)|without any warranty",
    "LicenseCopy": r"(?:obtain|received) a copy of the (?:\w+ ){0,4}license|see the (?:\w+ ){0,4}"
    r"license for",
}

# Ordered from least to most restrictive. A document gets the most restrictive one that applies.
CATEGORIES = ("public_domain", "permissive", "copyleft", "restricted", "proprietary")

_NOTICE = "(AllRightsReserved )?"

# Each rule is (licence, category, regex over space-terminated identifiers). At each position in a
# document the first matching rule consumes its sentences, so longer rules must come first.
RULES = (
    (
        "BSD-3-Clause",
        "permissive",
        f"{_NOTICE}(BsdPreamble BsdSource BsdBinary BsdEndorse )",
    ),
    (
        "BSD-2-Clause",
        "permissive",
        f"{_NOTICE}(BsdPreamble BsdSource BsdBinary |Bsd2Name )",
    ),
    ("BSD-3-Clause", "permissive", f"{_NOTICE}Bsd3Name "),
    ("MIT", "permissive", f"{_NOTICE}(MitPermission MitCondition |MitName )"),
    ("ISC", "permissive", f"{_NOTICE}(IscPermission |IscName )"),
    ("Apache-2.0", "permissive", f"{_NOTICE}ApacheName (ApacheCompliance )?"),
    ("MPL-2.0", "copyleft", f"{_NOTICE}MplName "),
    ("GPL-2.0-or-later", "copyleft", f"{_NOTICE}Gpl2Name (GplName )?LaterVersion "),
    ("GPL-3.0-or-later", "copyleft", f"{_NOTICE}Gpl3Name (GplName )?LaterVersion "),
    ("GPL-2.0", "copyleft", f"{_NOTICE}Gpl2Name (GplName )?"),
    ("GPL-3.0", "copyleft", f"{_NOTICE}Gpl3Name (GplName )?"),
    ("GPL", "copyleft", f"{_NOTICE}GplName "),
    ("LGPL", "copyleft", f"{_NOTICE}LgplName "),
    ("AGPL-3.0", "copyleft", f"{_NOTICE}AgplName "),
    *(
        (f"{name}{version}", category, f"{sentence_id} {version_marker}")
        for name, category, sentence_id in (
            ("CC-BY", "permissive", "CcBy"),
            ("CC-BY-SA", "copyleft", "CcBySa"),
            ("CC-BY-ND", "restricted", "CcByNd"),
            ("CC-BY-NC", "restricted", "CcByNc"),
            ("CC-BY-NC-SA", "restricted", "CcByNcSa"),
            ("CC-BY-NC-ND", "restricted", "CcByNcNd"),
        )
        for version, version_marker in (("-4.0", "CcVersion4 "), ("", ""))
    ),
    ("CC0-1.0", "public_domain", "CcZero "),
    ("Unlicense", "public_domain", "Unlicense "),
    ("Public-Domain", "public_domain", "PublicDomain "),
    ("All-Rights-Reserved", "proprietary", "(AllRightsReserved |Proprietary )"),
)
