"""Signatures of public licences, matched on lower-case words joined by single spaces.

Punctuation separates words, so version 2.0 reads ``2 0`` and GPL-3.0 reads ``gpl 3 0``. A rule is
(label, priority, keyword, pattern). The pattern is tried only on texts that contain the keyword,
which must therefore be part of whatever the pattern matches.
Rules stand in order: of two detections with equal spans and priorities the earlier rule's stays.
"""

from __future__ import annotations

from typing import NamedTuple


class Rule(NamedTuple):
    label: str
    priority: int
    keyword: str
    pattern: str


#: Passages of the licence texts themselves: the surest evidence.
_GRANTS = [
    ("mit", "free of charge", r"permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("mit", "sublicense", r"use copy modify merge publish distribute sublicense and or sell copies"),
    ("mit", "without warranty", r"the software is provided as is without warranty of any kind express or implied"),
    ("mit-0", "sublicense", r"sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so the software is provided"),
    ("isc", "without fee", r"permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("hpnd", "without fee", r"permission to use copy modify (?:and )?distribute (?:and sell )?this software and its documentation for any purpose (?:is hereby granted )?without fee"),
    ("bsd", "redistribution and use", r"redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd-3-clause", "endorse or promote", r"neither the names? of .{1,90}? may be used to endorse or promote products"),
    ("bsd-4-clause", "advertising materials", r"all advertising materials mentioning features or use of this software must display"),
    ("apache", "apache", r"licensed under the apache license version 2 0"),
    ("apache", "you may not use this file", r"you may not use this file except in compliance with the license"),
    ("apache", "apache", r"apache license version 2 0 january 2004"),
    ("apache-1.1", "apache", r"this product includes software developed by the apache software foundation"),
    ("gpl", "redistribute it", r"you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("gpl", "copyleft", r"the gnu general public license is a free copyleft license"),
    ("gpl-2.0", "general public", r"gnu general public license version 2 june 1991"),
    ("gpl-3.0", "general public", r"gnu general public license version 3 29 june 2007"),
    ("lgpl", "redistribute it", r"you can redistribute it and or modify it under the terms of the gnu (?:lesser|library) general public license"),
    ("lgpl-2.1", "lesser general", r"gnu lesser general public license version 2 1 february 1999"),
    ("agpl", "redistribute it", r"you can redistribute it and or modify it under the terms of the gnu affero general public license"),
    ("agpl-3.0", "affero", r"gnu affero general public license version 3 19 november 2007"),
    ("gfdl", "free documentation", r"permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license"),
    ("mpl-2.0", "mozilla", r"this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("mpl-1.1", "mozilla", r"the contents of this file are subject to the mozilla public license version 1 1"),
    ("epl", "eclipse", r"this program and the accompanying materials are made available under the terms of the eclipse public license"),
    ("cddl", "common development", r"the contents of this file are subject to the terms of the common development and distribution license"),
    ("unlicense", "public domain", r"this is free and unencumbered software released into the public domain"),
    ("wtfpl", "do what the", r"you just do what the \w+ you want to"),
    ("zlib", "origin of this software", r"the origin of this software must not be misrepresented"),
    ("bsl-1.0", "boost", r"boost software license version 1 0 august 17th 2003"),
    ("cc0-1.0", "waive", r"affirmer hereby overtly fully permanently irrevocably and unconditionally waives"),
    ("ofl-1.1", "open font", r"this font software is licensed under the sil open font license version 1 1"),
    ("artistic", "intent of this document", r"the intent of this document is to state the conditions under which a package may be copied"),
    ("postgresql", "written agreement", r"without fee and without a written agreement is hereby granted"),
    ("openssl", "openssl", r"this product includes software developed by the openssl project"),
    ("python", "psf is making", r"psf is making python available to licensee on an as is basis"),
    ("php", "php", r"this product includes php software freely available"),
    ("json", "used for good", r"the software shall be used for good not evil"),
    ("beerware", "beer", r"if we meet some day and you think this stuff is worth it you can buy me a beer"),
    ("ncsa", "with the software without restriction", r"to deal with the software without restriction"),
    ("proprietary", "unauthori", r"(?:unauthorized|unauthorised) (?:copying|use|reproduction|distribution) of this (?:file|software|document|work)"),
    ("proprietary", "confidential", r"proprietary and confidential"),
]

#: Names of licences: label, then the ways in which texts write the name.
_NAMES = [
    ("mit", "mit", r"(?:the )?mit (?:style )?licen[sc]e"),
    ("mit", "expat", r"(?:the )?expat (?:style )?licen[sc]e"),
    ("mit", "x11", r"(?:the )?x11 (?:style )?licen[sc]e"),
    ("mit", "mit", r"(?:licensed|released|distributed|available) under (?:the )?(?:terms of the )?mit"),
    ("mit", "identifier mit", r"spdx license identifier mit"),
    ("isc", "isc", r"isc licen[sc]e"),
    ("0bsd", "0bsd", r"0bsd"),
    ("bsd", "bsd", r"(?:simplified |modified |revised |new )?bsd (?:style )?licen[sc]e"),
    ("bsd-1-clause", "bsd", r"(?:bsd 1 clause|1 clause bsd|one clause bsd)"),
    ("bsd-2-clause", "bsd", r"(?:bsd 2 clause|2 clause bsd|two clause bsd|freebsd licen[sc]e)"),
    ("bsd-3-clause", "bsd", r"(?:bsd 3 clause|3 clause bsd|three clause bsd)"),
    ("bsd-4-clause", "bsd", r"(?:bsd 4 clause|4 clause bsd|four clause bsd|original bsd licen[sc]e)"),
    ("apache", "apache", r"apache (?:software |public )?licen[sc]e"),
    ("apache", "apache", r"(?:apache 2 0|apache2)"),
    ("apache", "asl 2 0", r"asl 2 0"),
    ("gpl", "general public licen", r"(?:gnu )?general public licen[sc]e"),
    ("gpl", "gpl", r"gnu gpl"),
    ("lgpl", "general public licen", r"(?:gnu )?(?:lesser|library) general public licen[sc]e"),
    ("lgpl", "lgpl", r"(?:gnu )?lgpl"),
    ("agpl", "affero", r"(?:gnu )?affero (?:general )?public licen[sc]e"),
    ("agpl", "agpl", r"(?:gnu )?agpl"),
    ("sspl-1.0", "server side public", r"server side public licen[sc]e"),
    ("gfdl", "documentation licen", r"(?:gnu )?free documentation licen[sc]e"),
    ("mpl", "mozilla", r"mozilla public licen[sc]e"),
    ("epl", "eclipse", r"eclipse public licen[sc]e"),
    ("edl-1.0", "eclipse", r"eclipse distribution licen[sc]e"),
    ("cpl-1.0", "common public", r"common public licen[sc]e"),
    ("ipl-1.0", "ibm", r"ibm public licen[sc]e"),
    ("cddl", "common development", r"common development and distribution licen[sc]e"),
    ("cecill", "cecill", r"cecill(?: b| c)?"),
    ("eupl", "european union public", r"european union public licen[sc]e"),
    ("osl", "open software licen", r"open software licen[sc]e"),
    ("afl", "academic free", r"academic free licen[sc]e"),
    ("apsl", "apple public source", r"apple public source licen[sc]e"),
    ("ms-pl", "microsoft", r"microsoft public licen[sc]e"),
    ("ms-rl", "microsoft", r"microsoft reciprocal licen[sc]e"),
    ("bsl-1.0", "boost", r"boost software licen[sc]e"),
    ("busl-1.1", "business source", r"business source licen[sc]e"),
    ("elastic-2.0", "elastic", r"elastic licen[sc]e"),
    ("zlib", "zlib", r"(?:zlib|zlib libpng) licen[sc]e"),
    ("libpng", "libpng", r"(?:the )?libpng licen[sc]e"),
    ("unlicense", "unlicense", r"(?:the )?unlicense"),
    ("wtfpl", "wtfpl", r"wtfpl"),
    ("ofl", "open font", r"(?:sil )?open font licen[sc]e"),
    ("artistic", "artistic", r"(?:perl )?artistic licen[sc]e"),
    ("postgresql", "postgresql", r"postgresql licen[sc]e"),
    ("openssl", "openssl", r"openssl licen[sc]e"),
    ("python", "python", r"python(?: software foundation)? licen[sc]e"),
    ("python", "psf", r"psf licen[sc]e"),
    ("php", "php", r"php licen[sc]e"),
    ("ruby", "ruby", r"ruby licen[sc]e"),
    ("vim", "vim", r"vim licen[sc]e"),
    ("json", "json", r"json licen[sc]e"),
    ("beerware", "beerware", r"beerware(?: licen[sc]e)?"),
    ("ncsa", "ncsa", r"(?:university of illinois )?ncsa (?:open source )?licen[sc]e"),
    ("w3c", "w3c", r"w3c (?:software (?:notice and )?|document )?licen[sc]e"),
    ("curl", "curl", r"curl licen[sc]e"),
    ("icu", "icu", r"icu licen[sc]e"),
    ("unicode", "unicode", r"unicode (?:data files and software )?licen[sc]e"),
    ("upl-1.0", "universal permissive", r"universal permissive licen[sc]e"),
    ("mulan-psl", "mulan", r"mulan (?:permissive software|psl) ?(?:licen[sc]e)?"),
    ("odbl", "database licen", r"open (?:data commons open )?database licen[sc]e"),
    ("odc-by", "open data commons", r"open data commons attribution licen[sc]e"),
    ("pddl", "public domain dedication", r"(?:open data commons )?public domain dedication and licen[sc]e"),
    ("ogl-uk", "open government", r"open government licen[sc]e"),
    ("etalab", "etalab", r"etalab"),
    ("etalab", "licence ouverte", r"licence ouverte"),
    ("naumen", "naumen", r"naumen public licen[sc]e"),
    ("sleepycat", "sleepycat", r"sleepycat licen[sc]e"),
    ("zpl", "zope", r"zope public licen[sc]e"),
    ("qpl-1.0", "q public", r"q public licen[sc]e"),
    ("nposl-3.0", "non profit open", r"non profit open software licen[sc]e"),
    ("rpl", "reciprocal public", r"reciprocal public licen[sc]e"),
    ("lppl", "latex project", r"latex project public licen[sc]e"),
    ("openrail", "rail", r"(?:creativeml |bigscience )?open ?rail(?: m)?(?: licen[sc]e)?"),
    ("public-domain", "public domain", r"(?:released|placed|dedicated|is|are) (?:in|into|to) (?:the )?public domain"),
    ("all-rights-reserved", "all rights reserved", r"all rights reserved"),
]

#: Licences with numbered versions: label stem, name, short form, versions.
_VERSIONED = [
    ("gpl", r"general public licen[sc]e", "gpl", ("1.0", "2.0", "3.0")),
    ("lgpl", r"(?:lesser|library) general public licen[sc]e", "lgpl", ("2.0", "2.1", "3.0")),
    ("agpl", r"affero general public licen[sc]e", "agpl", ("1.0", "3.0")),
    ("gfdl", r"free documentation licen[sc]e", "gfdl", ("1.1", "1.2", "1.3")),
    ("apache", r"apache (?:software )?licen[sc]e", "apache", ("1.0", "1.1", "2.0")),
    ("mpl", r"mozilla public licen[sc]e", "mpl", ("1.0", "1.1", "2.0")),
    ("epl", r"eclipse public licen[sc]e", "epl", ("1.0", "2.0")),
    ("cddl", r"common development and distribution licen[sc]e", "cddl", ("1.0", "1.1")),
    ("eupl", r"european union public licen[sc]e", "eupl", ("1.0", "1.1", "1.2")),
    ("osl", r"open software licen[sc]e", "osl", ("1.0", "2.0", "2.1", "3.0")),
    ("afl", r"academic free licen[sc]e", "afl", ("1.1", "1.2", "2.0", "2.1", "3.0")),
    ("artistic", r"artistic licen[sc]e", "artistic", ("1.0", "2.0")),
    ("ofl", r"open font licen[sc]e", "ofl", ("1.0", "1.1")),
    ("lppl", r"latex project public licen[sc]e", "lppl", ("1.0", "1.1", "1.2", "1.3")),
    ("zpl", r"zope public licen[sc]e", "zpl", ("1.1", "2.0", "2.1")),
    ("odbl", r"open database licen[sc]e", "odbl", ("1.0",)),
    ("python", r"python (?:software foundation )?licen[sc]e", "psf", ("2.0",)),
    ("php", r"php licen[sc]e", "php", ("3.0", "3.01")),
]

#: Creative Commons: conditions as codes and as texts write them out.
_COMMONS = [
    ("by", "attribution"),
    ("by-sa", "attribution share ?alike"),
    ("by-nd", "attribution no ?deriv(?:ative)?s?(?: works)?"),
    ("by-nc", "attribution non ?commercial"),
    ("by-nc-sa", "attribution non ?commercial share ?alike"),
    ("by-nc-nd", "attribution non ?commercial no ?deriv(?:ative)?s?(?: works)?"),
]
_COMMONS_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")


def license_rules() -> list[Rule]:
    """All rules in order: licence passages, versioned names, Creative Commons, plain names."""
    rules = [Rule(label, 4, keyword, pattern) for label, keyword, pattern in _GRANTS]
    for stem, name, short, versions in _VERSIONED:
        for version in versions:
            number = version.replace(".", " ")
            if version.endswith(".0"):
                number = f"{version[:-2]}(?: 0)?"
            rules += [
                Rule(f"{stem}-{version}", 3, "licen", f"{name} (?:version |v ?)?{number}"),
                Rule(f"{stem}-{version}", 3, short, f"{short} ?(?:version |v ?)?{number}(?: only| or later)?"),
            ]
    for code, words in _COMMONS:
        for version in _COMMONS_VERSIONS:
            number = version.replace(".", " ")
            rules += [
                Rule(f"cc-{code}-{version}", 3, "creative commons", f"creative commons {words} (?:international |unported |generic |licen[sc]e )?(?:version )?{number}"),
                Rule(f"cc-{code}-{version}", 3, "cc by", f"cc {code.replace('-', ' ')} {number}"),
                Rule(f"cc-{code}-{version}", 3, "creativecommons", f"creativecommons org licenses {code.replace('-', ' ')} {number}"),
            ]
        rules.append(Rule(f"cc-{code}", 2, "creative commons", f"creative commons {words}"))
    rules += [
        Rule("cc0-1.0", 3, "cc0", r"cc0(?: 1 0)?"),
        Rule("cc", 1, "creative commons", r"creative commons(?: licen[sc]e)?"),
    ]
    rules += [Rule(label, 2, keyword, pattern) for label, keyword, pattern in _NAMES]
    return rules
