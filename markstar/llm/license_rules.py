"""Signatures of licences and ownership notices, as regular expressions over plain words.

Texts are matched in lower case with one space between words, where anything but letters and
digits separates words: "GPL-2.0" reads ``gpl 2 0``.  The word that a signature starts with
decides where it is tried; a text without any of the ``KEYWORDS`` is not searched at all.
Earlier tables take precedence over later ones.
"""

from __future__ import annotations

import re
from typing import NamedTuple

#: Letters that a text must hold somewhere to be searched; ``cc`` counts as a whole word only.
KEYWORDS = ("licen", "gpl", "copyright", "copyleft", "reserved", "commons", "domain", "redistribution",
            "spdx", "warranty", "cc")

#: Phrases that are always reported, with their labels.
BASE = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Sentences that only the text or the notice of one licence has.
TEXTS = """
mit: permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction
mit: permission is hereby granted free of charge to any person obtaining a copy of this software
mit: the above copyright notice and this permission notice shall be included in all copies
isc: permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright
hpnd: permission to use copy modify and distribute this software and its documentation for any purpose
bsd-2-clause: redistribution and use in source and binary forms with or without modification are permitted
bsd-3-clause: neither the name of .{1,60} nor the names of its contributors may be used
bsd-4-clause: all advertising materials mentioning features or use of this software must display
apache-2.0: licensed under the apache licen[cs]e version 2 0 the license you may not use this file except in compliance
apache-2.0: unless required by applicable law or agreed to in writing software distributed under the license
apache-2.0: you may obtain a copy of the license at http www apache org licenses license 2 0
gpl-2.0: either version 2 of the license or at your option any later version
gpl-3.0: either version 3 of the license or at your option any later version
gpl-2.0: under the terms of the gnu general public license as published by the free software foundation either version 2
gpl-3.0: under the terms of the gnu general public license as published by the free software foundation either version 3
lgpl-2.1: under the terms of the gnu lesser general public license as published by the free software foundation either version 2
lgpl-3.0: under the terms of the gnu lesser general public license as published by the free software foundation either version 3
agpl-3.0: under the terms of the gnu affero general public license as published by the free software foundation either version 3
gpl: you should have received a copy of the gnu general public license
lgpl: you should have received a copy of the gnu (lesser|library) general public license
agpl: you should have received a copy of the gnu affero general public license
gfdl: permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license
mpl-2.0: this source code form is subject to the terms of the mozilla public license v 2 0
mpl-1.1: the contents of this file are subject to the mozilla public license version 1 1
npl: the contents of this file are subject to the netscape public license
cddl-1.0: the contents of this file are subject to the terms of the common development and distribution license
epl-1.0: this program and the accompanying materials are made available under the terms of the eclipse public license v1 0
epl-2.0: this program and the accompanying materials are made available under the terms of the eclipse public license (v 2 0|2 0)
zlib: this software is provided as is without any express or implied warranty in no event will the authors be held liable
boost-1.0: permission is hereby granted free of charge to any person or organization obtaining a copy of the software
boost-1.0: distributed under the boost software license version 1 0
unlicense: this is free and unencumbered software released into the public domain
wtfpl: do what the fuck you want to public license
artistic-2.0: this package is free software you may .*artistic license
ofl-1.1: this font software is licensed under the sil open font license version 1 1
cc0-1.0: to the extent possible under law .* has waived all copyright
cc-by-4.0: this work is licensed under a creative commons attribution 4 0 international license
cc-by-sa-4.0: this work is licensed under a creative commons attribution sharealike 4 0 international license
cc-by-nc-4.0: this work is licensed under a creative commons attribution non ?commercial 4 0 international license
cc-by-nc-sa-4.0: this work is licensed under a creative commons attribution non ?commercial sharealike 4 0 international license
cc-by-nd-4.0: this work is licensed under a creative commons attribution no ?deriv(ative)?s 4 0 international license
cc-by-3.0: this work is licensed under a creative commons attribution 3 0 (unported|united states) license
cc-by-sa-3.0: text is available under the creative commons attribution share ?alike license
gutenberg: this ebook is for the use of anyone anywhere
crown: contains public sector information licensed under the open government licence
"""

#: Names with a version, as used in notices and lists.
VERSIONS = """
apache-2.0: apache (software )?licen[cs]e (version |v )?v?2( 0)?
apache-1.1: apache (software )?licen[cs]e (version |v )?v?1 1
apache-1.0: apache (software )?licen[cs]e (version |v )?v?1 0
gpl-1.0: gnu general public licen[cs]e (version |v )?v?1
gpl-2.0: gnu general public licen[cs]e (version |v )?v?2( 0)?
gpl-3.0: gnu general public licen[cs]e (version |v )?v?3( 0)?
gpl-2.0: gnu gpl (version |v )?v?2( 0)?
gpl-3.0: gnu gpl (version |v )?v?3( 0)?
gpl-2.0: gpl (version |v )?v?2( 0)?( only| or later)?
gpl-3.0: gpl (version |v )?v?3( 0)?( only| or later)?
gpl-2.0: gplv2
gpl-3.0: gplv3
lgpl-2.0: gnu library general public licen[cs]e (version |v )?v?2( 0)?
lgpl-2.1: gnu lesser general public licen[cs]e (version |v )?v?2 1
lgpl-3.0: gnu lesser general public licen[cs]e (version |v )?v?3( 0)?
lgpl-2.1: lgpl (version |v )?v?2 1( only| or later)?
lgpl-3.0: lgpl (version |v )?v?3( 0)?( only| or later)?
lgpl-2.1: lgplv2
lgpl-3.0: lgplv3
agpl-3.0: gnu affero general public licen[cs]e (version |v )?v?3( 0)?
agpl-3.0: agpl (version |v )?v?3( 0)?( only| or later)?
agpl-3.0: agplv3
gfdl-1.2: gnu free documentation licen[cs]e (version |v )?v?1 2
gfdl-1.3: gnu free documentation licen[cs]e (version |v )?v?1 3
mpl-1.0: mozilla public licen[cs]e (version |v )?v?1 0
mpl-1.1: mozilla public licen[cs]e (version |v )?v?1 1
mpl-2.0: mozilla public licen[cs]e (version |v )?v?2( 0)?
epl-1.0: eclipse public licen[cs]e (version |v )?v?1( 0)?
epl-2.0: eclipse public licen[cs]e (version |v )?v?2( 0)?
cpl-1.0: common public licen[cs]e (version |v )?v?1( 0)?
ipl-1.0: ibm public licen[cs]e (version |v )?v?1( 0)?
cddl-1.0: common development and distribution licen[cs]e (version |v )?v?1( 0)?
cddl-1.1: common development and distribution licen[cs]e (version |v )?v?1 1
eupl-1.1: european union public licen[cs]e (version |v )?v?1 1
eupl-1.2: european union public licen[cs]e (version |v )?v?1 2
artistic-1.0: artistic licen[cs]e (version |v )?v?1( 0)?
artistic-2.0: artistic licen[cs]e (version |v )?v?2( 0)?
osl-3.0: open software licen[cs]e (version |v )?v?3( 0)?
afl-3.0: academic free licen[cs]e (version |v )?v?3( 0)?
ofl-1.1: open font licen[cs]e (version |v )?v?1 1
boost-1.0: boost software licen[cs]e (version |v )?v?1( 0)?
lppl-1.3: latex project public licen[cs]e (version |v )?v?1 3
qpl-1.0: q public licen[cs]e (version |v )?v?1( 0)?
php-3.01: php licen[cs]e (version |v )?v?3( 0)?( 01)?
python-2.0: python software foundation licen[cs]e (version |v )?v?2
zpl-2.1: zope public licen[cs]e (version |v )?v?2 1
bsl-1.1: business source licen[cs]e (version |v )?v?1 1
sspl-1.0: server side public licen[cs]e (version |v )?v?1
elastic-2.0: elastic licen[cs]e (version |v )?v?2( 0)?
polyform: polyform (noncommercial|small business|shield|strict|internal use) licen[cs]e
bsd-2-clause: simplified bsd licen[cs]e
bsd-2-clause: freebsd licen[cs]e
bsd-2-clause: bsd (2|two) clause licen[cs]e
bsd-3-clause: bsd (3|three) clause licen[cs]e
bsd-4-clause: bsd (4|four) clause licen[cs]e
bsd-0-clause: bsd (0|zero) clause licen[cs]e
bsd-3-clause: new bsd licen[cs]e
bsd-3-clause: modified bsd licen[cs]e
bsd-3-clause: revised bsd licen[cs]e
bsd-4-clause: original bsd licen[cs]e
cc-by-1.0: creative commons attribution (version |v )?v?1 0
cc-by-2.0: creative commons attribution (version |v )?v?2 0
cc-by-2.5: creative commons attribution (version |v )?v?2 5
cc-by-3.0: creative commons attribution (version |v )?v?3 0
cc-by-4.0: creative commons attribution (version |v )?v?4 0
cc-by-sa-2.0: creative commons attribution share ?alike (version |v )?v?2 0
cc-by-sa-2.5: creative commons attribution share ?alike (version |v )?v?2 5
cc-by-sa-3.0: creative commons attribution share ?alike (version |v )?v?3 0
cc-by-sa-4.0: creative commons attribution share ?alike (version |v )?v?4 0
cc-by-nc-3.0: creative commons attribution non ?commercial (version |v )?v?3 0
cc-by-nc-4.0: creative commons attribution non ?commercial (version |v )?v?4 0
cc-by-nd-3.0: creative commons attribution no ?deriv(ative)?s (version |v )?v?3 0
cc-by-nd-4.0: creative commons attribution no ?deriv(ative)?s (version |v )?v?4 0
cc-by-nc-sa-3.0: creative commons attribution non ?commercial share ?alike (version |v )?v?3 0
cc-by-nc-sa-4.0: creative commons attribution non ?commercial share ?alike (version |v )?v?4 0
cc-by-nc-nd-3.0: creative commons attribution non ?commercial no ?deriv(ative)?s (version |v )?v?3 0
cc-by-nc-nd-4.0: creative commons attribution non ?commercial no ?deriv(ative)?s (version |v )?v?4 0
cc-by-2.0: cc by 2 0
cc-by-2.5: cc by 2 5
cc-by-3.0: cc by 3 0
cc-by-4.0: cc by 4 0
cc-by-sa-2.0: cc by sa 2 0
cc-by-sa-2.5: cc by sa 2 5
cc-by-sa-3.0: cc by sa 3 0
cc-by-sa-4.0: cc by sa 4 0
cc-by-nc-3.0: cc by nc 3 0
cc-by-nc-4.0: cc by nc 4 0
cc-by-nd-3.0: cc by nd 3 0
cc-by-nd-4.0: cc by nd 4 0
cc-by-nc-sa-3.0: cc by nc sa 3 0
cc-by-nc-sa-4.0: cc by nc sa 4 0
cc-by-nc-nd-3.0: cc by nc nd 3 0
cc-by-nc-nd-4.0: cc by nc nd 4 0
cc0-1.0: creative commons (cc0|zero) (version |v )?v?1 0
cc0-1.0: cc 0 1 0
odbl-1.0: open data(base| commons open database) licen[cs]e (version |v )?v?1 0
ogl-3.0: open government licen[cs]e (version |v )?v?3 0
"""

#: Names of families, without a version.
FAMILIES = """
apache: apache (software )?licen[cs]e
mit: mit licen[cs]e
mit: mit x11 licen[cs]e
mit: expat licen[cs]e
x11: x11 licen[cs]e
isc: isc licen[cs]e
zlib: zlib licen[cs]e
zlib: zlib libpng licen[cs]e
gpl: gnu general public licen[cs]e
gpl: gnu gpl
gpl: gpl( licen[cs]e)?
lgpl: gnu (lesser|library) general public licen[cs]e
lgpl: gnu lgpl
lgpl: lgpl
agpl: gnu affero general public licen[cs]e
agpl: affero general public licen[cs]e
agpl: gnu agpl
agpl: agpl
gfdl: gnu free documentation licen[cs]e
gfdl: gfdl licen[cs]e
mpl: mozilla public licen[cs]e
mpl: mpl licen[cs]e
epl: eclipse public licen[cs]e
epl: epl licen[cs]e
cpl: common public licen[cs]e
cddl: common development and distribution licen[cs]e
cddl: cddl licen[cs]e
eupl: european union public licen[cs]e
eupl: eupl licen[cs]e
artistic: artistic licen[cs]e
osl: open software licen[cs]e
afl: academic free licen[cs]e
ofl: sil open font licen[cs]e
ofl: open font licen[cs]e
boost: boost software licen[cs]e
lppl: latex project public licen[cs]e
python: python software foundation licen[cs]e
php: php licen[cs]e
ruby: ruby licen[cs]e
perl: same terms as perl itself
openssl: openssl licen[cs]e
zpl: zope public licen[cs]e
ncsa: university of illinois ncsa open source licen[cs]e
w3c: w3c software (notice and )?licen[cs]e
unicode: unicode licen[cs]e
ecl: educational community licen[cs]e
bsl: business source licen[cs]e
sspl: server side public licen[cs]e
elastic: elastic licen[cs]e
commons-clause: commons clause
bsd: bsd licen[cs]e
bsd: bsd style licen[cs]e
beerware: beerware licen[cs]e
unlicense: unlicense
wtfpl: wtfpl licen[cs]e
cc-by: creative commons attribution
cc-by-sa: creative commons attribution share ?alike
cc-by-nc: creative commons attribution non ?commercial
cc-by-nd: creative commons attribution no ?deriv(ative)?s
cc-by-nc-sa: creative commons attribution non ?commercial share ?alike
cc-by-nc-nd: creative commons attribution non ?commercial no ?deriv(ative)?s
cc-by-sa: cc by sa
cc-by-nc: cc by nc
cc-by-nd: cc by nd
cc-by-nc-sa: cc by nc sa
cc-by-nc-nd: cc by nc nd
cc: creative commons
odbl: open database licen[cs]e
ogl: open government licen[cs]e
gutenberg: project gutenberg licen[cs]e
public-domain: public domain
"""

#: Wording that speaks of rights without naming a licence.
NOTICES = """
licensed: licen[cs]ed under
licensed: released under .{1,40} licen[cs]e
licensed: distributed under .{1,40} licen[cs]e
licensed: subject to .{1,40} licen[cs]e
copyright: copyright (c )?(by )?[0-9]{4}
copyright: copyright notice
copyright: copyright holders?
reserved: (some|no) rights reserved
reserved: rights reserved
proprietary: proprietary licen[cs]e
proprietary: commercial licen[cs]e
proprietary: licen[cs]e key
copyleft: copyleft
no-warranty: without (any )?warranty
no-warranty: no warranty
no-warranty: warranty of merchantability
"""

#: How much a detection says about a text's licence, by table.
CERTAINTY = {"identifier": 1.0, "text": 1.0, "version": 0.9, "family": 0.7, "notice": 0.3, "base": 0.3}


class Rule(NamedTuple):
    """A signature; a lower ``rank`` takes precedence."""
    label: str
    rank: int
    kind: str
    opening: str
    pattern: str


def _rules() -> list[Rule]:
    tables = [("text", TEXTS), ("version", VERSIONS), ("family", FAMILIES), ("notice", NOTICES)]
    entries = [(kind, *line.split(": ", 1)) for kind, table in tables for line in table.strip().splitlines()]
    # Every label that names a version is also an identifier of its licence.
    exact = sorted({label for kind, label, _ in entries if kind in ("text", "version")})
    entries = [("identifier", label, f"spdx license identifier {re.sub('[-.]', ' ', label)}") for label in exact] + entries
    entries += [("base", label, phrase) for phrase, label in BASE.items()]
    ranks = {"identifier": 0, "text": 1, "version": 2, "family": 3, "notice": 4, "base": 4}
    out = []
    for kind, label, pattern in entries:
        for opening in _openings(pattern):
            out.append(Rule(label, ranks[kind], kind, opening, f"^(?:{pattern})(?= )"))
    return out


def _openings(pattern: str) -> list[str]:
    """Words that a signature can start with."""
    if pattern.startswith("("):
        return pattern[1: pattern.index(")")].split("|")
    first = re.match(r"[a-z0-9]+(\[cs\][a-z]+)?", pattern)[0]
    return [first.replace("[cs]", x) for x in "cs"] if "[cs]" in first else [first]


RULES = _rules()
