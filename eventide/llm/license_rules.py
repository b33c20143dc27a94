"""Signature rules of the license scan, strongest first within a label.

Patterns are regular expressions over text in lower case whose words are joined by single
spaces, so ``Version 2.0`` reads ``version 2 0``. A rule runs only on texts that hold its
keyword, or one of several that a bar separates. The score says how sure a match is; a match inside another one with a higher or
equal score is dropped.
"""

from __future__ import annotations

from typing import NamedTuple


class Rule(NamedTuple):
    label: str
    keyword: str
    pattern: str
    score: float
    base: bool = False


#: Phrases that always count, wherever they stand.
BASE = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Licences that come in versions: label, name as written, keyword, versions.
VERSIONED = [
    ("gpl", "(?:gnu )?(?:general public licen[cs]e|gpl)", "general public|gpl", ["1 0", "2 0", "3 0"]),
    ("lgpl", "(?:gnu )?(?:(?:lesser|library) general public licen[cs]e|lgpl)", "lesser general|library general|lgpl", ["2 0", "2 1", "3 0"]),
    ("agpl", "(?:gnu )?(?:affero general public licen[cs]e|agpl)", "affero|agpl", ["1 0", "3 0"]),
    ("gfdl", "(?:gnu )?(?:free documentation licen[cs]e|gfdl|fdl)", "free documentation|fdl", ["1 1", "1 2", "1 3"]),
    ("apache", "apache(?: software)?(?: licen[cs]e)?", "apache", ["1 0", "1 1", "2 0"]),
    ("mpl", "(?:mozilla public licen[cs]e|mpl)", "mozilla|mpl", ["1 0", "1 1", "2 0"]),
    ("epl", "(?:eclipse public licen[cs]e|epl)", "eclipse|epl", ["1 0", "2 0"]),
    ("eupl", "(?:european union public licen[cs]e|eupl)", "european union public|eupl", ["1 0", "1 1", "1 2"]),
    ("cddl", "(?:common development and distribution licen[cs]e|cddl)", "common development|cddl", ["1 0", "1 1"]),
    ("artistic", "artistic licen[cs]e", "artistic", ["1 0", "2 0"]),
    ("osl", "(?:open software licen[cs]e|osl)", "open software|osl", ["1 0", "1 1", "2 0", "2 1", "3 0"]),
    ("afl", "(?:academic free licen[cs]e|afl)", "academic free|afl", ["1 1", "1 2", "2 0", "2 1", "3 0"]),
    ("apsl", "(?:apple public source licen[cs]e|apsl)", "apple public|apsl", ["1 0", "1 1", "1 2", "2 0"]),
    ("ofl", "(?:sil )?open font licen[cs]e", "open font", ["1 0", "1 1"]),
    ("bsl", "boost software licen[cs]e", "boost", ["1 0"]),
    ("cpl", "common public licen[cs]e", "common public", ["1 0"]),
    ("ecl", "educational community licen[cs]e", "educational", ["1 0", "2 0"]),
    ("lppl", "(?:latex project public licen[cs]e|lppl)", "latex project|lppl", ["1 0", "1 1", "1 2", "1 3"]),
    ("odc", "open data commons (?:attribution|open database) licen[cs]e", "open data", ["1 0"]),
    ("zpl", "zope public licen[cs]e", "zope", ["1 1", "2 0", "2 1"]),
    ("python", "(?:python software foundation|psf) licen[cs]e", "python software|psf", ["2 0"]),
    ("php", "php licen[cs]e", "php", ["3 0", "3 01"]),
    ("cecill", "cecill(?: [bc])?(?: licen[cs]e)?", "cecill", ["1 0", "2 0", "2 1"]),
    ("unicode", "unicode licen[cs]e", "unicode", ["3 0"]),
]

#: Terms of Creative Commons licences, as tags and in words.
CREATIVE_COMMONS = {
    "by": "attribution", "by sa": "attribution share ?alike", "by nd": "attribution no ?deriv(?:ative)?s?",
    "by nc": "attribution non ?commercial", "by nc sa": "attribution non ?commercial share ?alike",
    "by nc nd": "attribution non ?commercial no ?deriv(?:ative)?s?",
}
CREATIVE_COMMONS_VERSIONS = ["1 0", "2 0", "2 5", "3 0", "4 0"]

#: Notices and names written out by hand: label, keyword, pattern, score.
NOTICES = [
    ("mit", "permission is hereby granted", "permission is hereby granted free of charge to any person obtaining a copy", 0.95),
    ("mit", "under mit|under the mit|of the mit", "(?:released|licensed|distributed|available|published) under (?:the )?(?:terms of the )?mit(?: licen[cs]e)?", 0.9),
    ("mit", "mit expat", "(?:the )?mit expat licen[cs]e", 0.9),
    ("mit", "opensource", "opensource org licenses mit", 0.9),
    ("isc", "permission to use copy modify", "permission to use copy modify and or distribute this software for any purpose", 0.95),
    ("isc", "isc licen", "isc licen[cs]e", 0.85),
    ("bsd", "redistribution and use", "redistribution and use in source and binary forms with or without modification are permitted", 0.95),
    ("bsd", "neither the name", "neither the name of .{1,80}? nor the names of its contributors may be used", 0.9),
    ("bsd", "bsd", "(?:new|modified|simplified|revised|original|2 clause|3 clause|4 clause|0 clause) bsd(?: licen[cs]e)?", 0.9),
    ("bsd", "bsd", "bsd (?:2|3|4|0) clause(?: licen[cs]e)?", 0.9),
    ("bsd", "bsd", "(?:under (?:the )?|a )?bsd(?: style)? licen[cs]e", 0.8),
    ("apache", "apache", "licensed under the apache licen[cs]e", 0.9),
    ("apache", "apache org", "www apache org licenses license 2 0", 0.95),
    ("gpl", "gnu org", "www gnu org licenses(?: old licenses)? gpl(?: [123] 0)?(?: html)?", 0.95),
    ("lgpl", "gnu org", "www gnu org licenses(?: old licenses)? lgpl(?: [23] [01])?(?: html)?", 0.95),
    ("agpl", "gnu org", "www gnu org licenses agpl(?: 3 0)?(?: html)?", 0.95),
    ("gpl", "free software", "this program is free software you can redistribute it and or modify it", 0.9),
    ("lgpl", "free software", "this library is free software you can redistribute it and or modify it", 0.9),
    ("mpl", "mozilla", "this source code form is subject to the terms of the mozilla public licen[cs]e", 0.95),
    ("unlicense", "unencumbered", "free and unencumbered software released into the public domain", 0.95),
    ("unlicense", "unlicense", "the unlicense|unlicense org", 0.9),
    ("cc0", "cc0", "cc0(?: 1 0)?(?: universal)?", 0.9),
    ("cc0", "publicdomain", "creativecommons org publicdomain zero(?: 1 0)?", 0.95),
    ("public-domain", "public domain", "(?:released|placed|dedicated) (?:in|into|to) the public domain", 0.85),
    ("public-domain", "public domain", "(?:is|are) (?:in|within) the public domain", 0.7),
    ("zlib", "as is", "this software is provided as is without any express or implied warranty in no event will the authors", 0.9),
    ("zlib", "zlib", "zlib(?: libpng)? licen[cs]e", 0.85),
    ("wtfpl", "wtfpl", "wtfpl", 0.9),
    ("beerware", "beerware|beer ware", "beer ?ware licen[cs]e", 0.9),
    ("curl", "curl", "curl licen[cs]e", 0.8),
    ("openssl", "openssl", "openssl licen[cs]e", 0.85),
    ("ms-pl", "microsoft", "microsoft public licen[cs]e", 0.85),
    ("ms-rl", "microsoft", "microsoft reciprocal licen[cs]e", 0.85),
    ("sspl", "server side", "server side public licen[cs]e", 0.9),
    ("busl", "business source", "business source licen[cs]e", 0.9),
    ("elastic", "elastic", "elastic licen[cs]e(?: 2 0)?", 0.9),
    ("openrail", "rail licen|openrail|open rail", "(?:bigscience )?open ?rail(?: m)?(?: licen[cs]e)?", 0.85),
    ("proprietary", "all rights reserved", "all rights reserved", 0.6),
    ("proprietary", "confidential", "proprietary and confidential", 0.7),
    ("proprietary", "without permission", "(?:may not|must not|no part may) be (?:copied|reproduced|distributed) without permission", 0.7),
    ("proprietary", "written permission", "without (?:the )?(?:express |prior )+written permission of", 0.6),
    ("warranty-disclaimer", "warrant", "without warrant(?:y|ies) (?:or conditions )?of any kind", 0.4),
]

#: Short names that SPDX tags use, apart from the versioned ones.
TAGS = ["mit", "isc", "zlib", "unlicense", "wtfpl", "cc0", "bsd", "curl", "openssl", "ms pl", "ms rl", "0bsd"]


def build_rules() -> list[Rule]:
    """All rules: those above, and one for each form of each version."""
    rules = [Rule(label, phrase, phrase, 0.8, base=True) for phrase, label in BASE.items()]
    rules += [Rule(*notice) for notice in NOTICES]
    for label, name, keyword, versions in VERSIONED:
        rules.append(Rule(label, keyword, f"under (?:the )?(?:terms of )?(?:the )?{name}", 0.8))
        for version in versions:
            major, _, minor = version.partition(" ")
            number = f"{major}(?: {minor})?" if minor == "0" else version
            exact = f"{label}-{version.replace(' ', '.')}"
            rules.append(Rule(exact, keyword, f"{name}(?: licen[cs]e)? (?:version |v ?)?{number}", 0.9))
            rules.append(Rule(f"{exact}-or-later", "later", f"{name} (?:version |v ?)?{number} or (?:\\(?at your option\\)? )?(?:any )?later(?: version)?", 0.95))
            rules.append(Rule(exact, "spdx", f"spdx license identifier {label} {version}(?: only)?", 1.0))
    for tag, words in CREATIVE_COMMONS.items():
        for version in CREATIVE_COMMONS_VERSIONS:
            exact = f"cc-{tag.replace(' ', '-')}-{version.replace(' ', '.')}"
            rules.append(Rule(exact, "cc by", f"cc {tag} {version}", 0.95))
            rules.append(Rule(exact, "creative", f"creative ?commons {words}(?: licen[cs]e)?(?: version)? {version}(?: international| unported)?", 0.95))
            rules.append(Rule(exact, "creativecommons", f"creativecommons org licenses {tag} {version}", 0.95))
    rules += [Rule(tag.replace(" ", "-"), "spdx", f"spdx license identifier {tag}", 1.0) for tag in TAGS]
    return rules
