"""Licence detection with ordered signature rules.

Each licence has names and a machine-readable identifier. Every name makes a rule
for its plain mention, one for a grant under it and one for a reference to it, every
identifier a rule for its tag; explicit forms have higher priority. Characteristic
sentences of the licence texts find a licence that is not named. A rule is only
tried on texts that contain all of its keywords. Where detections overlap, one that
lies within another of at least its priority is suppressed. The plain phrases are
reported wherever they stand.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Phrases that always count, with their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Stands between a name and its version in the headers of the GNU licences.
_PUBLISHED = "(?: as published by the free software foundation(?: inc)?(?: either)?)?"

# Labels with the names of each licence as regular expressions over lower-case words.
SIGNATURES = {
    "0bsd": ("zero clause bsd license", "bsd zero clause license"),
    "afl-3.0": (r"academic free license(?: v(?:ersion)?)? ?3 0",),
    "agpl-3.0": (rf"(?:gnu )?affero general public license{_PUBLISHED}(?: v(?:ersion)?)? ?3", r"agpl ?v?3(?: 0)?"),
    "apache-1.1": (r"apache (?:software )?license(?: version)? 1 1",),
    "apache-2.0": (r"apache (?:software )?license(?: v(?:ersion)?)? ?2(?: 0)?", r"asl ?2 0"),
    "artistic-2.0": (r"artistic license(?: version)? 2 0",),
    "beerware": ("beer ware license",),
    "blueoak-1.0.0": (r"blue oak model license(?: version)? 1 0 0",),
    "bsd-2-clause": (r"(?:simplified|2 clause|two clause|freebsd) bsd license", r"bsd (?:2|two) clause(?: license)?"),
    "bsd-3-clause": (r"(?:new|modified|revised|3 clause|three clause) bsd license", r"bsd (?:3|three) clause(?: license)?"),
    "bsd-4-clause": (r"(?:original|4 clause|four clause) bsd license", r"bsd (?:4|four) clause(?: license)?"),
    "bsl-1.0": (r"boost software license(?: version)?(?: 1 0)?",),
    "busl-1.1": (r"business source license(?: version)?(?: 1 1)?",),
    "cc-by-3.0": (r"cc by 3 0", r"creative commons attribution 3 0(?: \w+)? license"),
    "cc-by-4.0": (r"cc by 4 0", r"creative commons attribution 4 0(?: international)?(?: public)? license"),
    "cc-by-nc-4.0": (r"cc by nc(?: 4 0)?", r"creative commons attribution non ?commercial(?: 4 0)?"),
    "cc-by-nc-nd-4.0": (r"cc by nc nd(?: 4 0)?", r"creative commons attribution non ?commercial no ?deriv\w+(?: 4 0)?"),
    "cc-by-nc-sa-4.0": (r"cc by nc sa(?: 4 0)?", r"creative commons attribution non ?commercial share ?alike(?: 4 0)?"),
    "cc-by-nd-4.0": (r"cc by nd(?: 4 0)?", r"creative commons attribution no ?deriv\w+(?: 4 0)?"),
    "cc-by-sa-3.0": (r"cc by sa 3 0", r"creative commons attribution share ?alike 3 0"),
    "cc-by-sa-4.0": (r"cc by sa(?: 4 0)?", r"creative commons attribution share ?alike(?: 4 0)?"),
    "cc0-1.0": (r"cc0(?: 1 0)?", r"creative commons zero(?: v?1 0)?(?: universal)?"),
    "cddl-1.0": (r"common development and distribution license(?: version)?(?: 1 0)?",),
    "cecill-2.1": (r"cecill (?:free software )?license(?: agreement)?(?: v?2 1)?",),
    "cpl-1.0": (r"common public license(?: version)?(?: 1 0)?",),
    "ecl-2.0": (r"educational community license(?: version)?(?: 2 0)?",),
    "epl-1.0": (r"eclipse public license(?: v(?:ersion)?)? ?1 0",),
    "epl-2.0": (r"eclipse public license(?: v(?:ersion)?)? ?2 0",),
    "eupl-1.2": (r"european union public licen[cs]e(?: v(?:ersion)?)?(?: ?1 2)?",),
    "fdl-1.3": (r"gnu free documentation license(?: version)?(?: 1 3)?",),
    "gpl-2.0": (rf"(?:gnu )?general public license{_PUBLISHED}(?: v(?:ersion)?)? ?2", r"(?:gnu )?gpl ?v?2(?: 0)?"),
    "gpl-3.0": (rf"(?:gnu )?general public license{_PUBLISHED}(?: v(?:ersion)?)? ?3", r"(?:gnu )?gpl ?v?3(?: 0)?"),
    "isc": ("isc license",),
    "lgpl-2.1": (rf"(?:gnu )?lesser general public license{_PUBLISHED}(?: v(?:ersion)?)? ?2 1", r"(?:gnu )?lgpl ?v?2 1"),
    "lgpl-3.0": (rf"(?:gnu )?lesser general public license{_PUBLISHED}(?: v(?:ersion)?)? ?3", r"(?:gnu )?lgpl ?v?3(?: 0)?"),
    "lppl-1.3c": (r"latex project public license(?: version)?(?: 1 3c)?",),
    "mit": (r"(?:mit|expat|mit x11|mit expat) license",),
    "mit-0": ("mit no attribution license", "mit no attribution"),
    "mpl-1.1": (r"mozilla public license(?: v(?:ersion)?)? ?1 1",),
    "mpl-2.0": (r"mozilla public license(?: v(?:ersion)?)? ?2 0", "mpl ?2 0"),
    "ms-pl": ("microsoft public license",),
    "ms-rl": ("microsoft reciprocal license",),
    "ncsa": (r"university of illinois(?: ncsa)? open source license", "ncsa open source license"),
    "odbl-1.0": (r"open database license(?: v?1 0)?",),
    "ofl-1.1": (r"(?:sil )?open font license(?: version)?(?: 1 1)?",),
    "openssl": ("openssl license",),
    "osl-3.0": (r"open software license(?: v(?:ersion)?)?(?: ?3 0)?",),
    "postgresql": ("postgresql license",),
    "psf-2.0": (r"python software foundation license(?: version)?(?: 2)?", "psf license"),
    "ruby": ("ruby license",),
    "sspl-1.0": (r"server side public license(?: version)?(?: 1)?",),
    "unlicense": (r"the unlicense", "unlicense org"),
    "upl-1.0": (r"universal permissive license(?: v?1 0)?",),
    "vim": ("vim license",),
    "w3c": (r"w3c software(?: notice)?(?: and)?(?: document)? license",),
    "wtfpl": (r"do what the f\w* you want to public license", "wtfpl"),
    "x11": ("x11 license",),
    "zlib": ("zlib license", "zlib libpng license"),
    "zpl-2.1": (r"zope public license(?: v(?:ersion)?)?(?: ?2 1)?",),
}

_MIT = (
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation"
    " files the software to deal in the software without restriction including without limitation the rights to use copy modify"
    " merge publish distribute sublicense and or sell copies of the software"
)
_MIT_PERSONS = "(?: and)? to permit persons to whom the software is furnished to do so"
_MIT_NOTICE = (
    r"the above copyright notice(?:s)? and this permission notice(?: including the next paragraph)? shall be included in all"
    " copies or substantial portions of the software"
)
_MIT_WARRANTY = (
    " the software is provided as is without warranty of any kind express or implied including but not limited to the warranties"
    r" of merchantability fitness for a particular purpose and non ?infringement in no event shall the (?:x consortium|open group)"
    " be liable for any claim damages or other liability whether in an action of contract tort or otherwise arising from out of"
    " or in connection with the software or the use or other dealings in the software"
)
_BSD = (
    r"redistribution and use in source and binary forms with or without modification are permitted provided that the following"
    r" conditions are met(?: \w)? redistributions of source code must retain the above copyright notice this list of conditions"
    r" and the following disclaimer(?: \w)? redistributions in binary form must reproduce the above copyright notice this list of"
    r" conditions and the following disclaimer in the documentation and or other materials provided with the distribution(?: \w)?"
)
_ISC = r"permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted"
_AS_IS = "covered {} is provided under this license on an as is basis without warranty of any kind either expressed"

# Labels with sentences that only the licence's own text or notice has, and the addresses
# that notices refer to, as regular expressions over lower-case words.
WORDINGS = {
    "0bsd": (f"{_ISC} the software is provided as is",),
    "agpl-3.0": (
        "the gnu affero general public license is a free copyleft license for software and other kinds of works",
        "gnu org licenses agpl(?: 3 0)?",
    ),
    "apache-1.1": (f"{_BSD} the end user documentation included with the redistribution if any must include the following",),
    "apache-2.0": (
        "each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable copyright"
        " license to reproduce prepare derivative works of publicly display publicly perform sublicense and distribute the work",
        "apache org licenses license 2 0",
    ),
    "artistic-2.0": (
        "this license establishes the terms under which a given free software package may be copied modified distributed and or"
        " redistributed",
    ),
    "beerware": ("as long as you retain this notice you can do whatever you want with this stuff",),
    "bsd-2-clause": (f"{_BSD} this software is provided by", "opensource org licenses? bsd 2 clause"),
    "bsd-3-clause": (
        f"{_BSD} neither the names? of",
        f"{_BSD} the names? of (?:the|its) (?:author|authors|contributors|copyright holder) may not be used to endorse or promote",
        "opensource org licenses? bsd 3 clause",
    ),
    "bsd-4-clause": (f"{_BSD} all advertising materials mentioning features or use of this software must display the following",),
    "bsl-1.0": (
        "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and"
        " accompanying documentation covered by this license",
        "boost org license 1 0 txt",
    ),
    "busl-1.1": (
        "the licensor hereby grants you the right to copy modify create derivative works redistribute and make non production use"
        " of the licensed work",
    ),
    "cc-by-3.0": ("creativecommons org licenses by 3 0",),
    "cc-by-4.0": ("creativecommons org licenses by 4 0",),
    "cc-by-nc-4.0": ("creativecommons org licenses by nc 4 0",),
    "cc-by-nc-nd-4.0": ("creativecommons org licenses by nc nd 4 0",),
    "cc-by-nc-sa-4.0": ("creativecommons org licenses by nc sa 4 0",),
    "cc-by-nd-4.0": ("creativecommons org licenses by nd 4 0",),
    "cc-by-sa-3.0": ("creativecommons org licenses by sa 3 0",),
    "cc-by-sa-4.0": ("creativecommons org licenses by sa 4 0",),
    "cc0-1.0": (
        "affirmer hereby overtly fully permanently irrevocably and unconditionally waives abandons and surrenders all of affirmer s"
        " copyright and related rights",
        "has dedicated the work to the public domain by waiving all of (?:his or her|their) rights to the work worldwide under"
        " copyright law",
        "creativecommons org publicdomain zero 1 0",
    ),
    "cddl-1.0": (_AS_IS.format("software") + " or implied including without limitation warranties that the covered software is",),
    "cpl-1.0": ("the accompanying program is provided under the terms of this common public license",),
    "epl-1.0": ("eclipse org legal epl v10",),
    "epl-2.0": ("secondary license means either the gnu general public license version 2 0", "eclipse org legal epl (?:v20|2 0)"),
    "fdl-1.3": (
        "the purpose of this license is to make a manual textbook or other functional and useful document free in the sense of"
        " freedom",
    ),
    "gpl-2.0": (
        "by contrast the gnu general public license is intended to guarantee your freedom to share and change free software",
        "version 2 of the (?:gnu )?general public license",
        "gnu org licenses(?: old licenses)? gpl 2 0",
    ),
    "gpl-3.0": (
        "the gnu general public license is a free copyleft license for software and other kinds of works",
        "version 3 of the (?:gnu )?general public license",
        "gnu org licenses gpl 3 0",
    ),
    "isc": (f"{_ISC} provided that the above copyright notice and this permission notice appear in all copies",),
    "lgpl-2.1": (
        "this license the lesser general public license applies to some specially designated software packages",
        "version 2 1 of the (?:gnu )?lesser general public license",
        "gnu org licenses(?: old licenses)? lgpl 2 1",
    ),
    "lgpl-3.0": (
        "this version of the gnu lesser general public license incorporates the terms and conditions of version 3 of the gnu"
        " general public license",
        "version 3 of the (?:gnu )?lesser general public license",
        "gnu org licenses lgpl 3 0",
    ),
    "mit": (_MIT, _MIT_NOTICE, "opensource org licenses? mit"),
    "mit-0": (f"{_MIT}{_MIT_PERSONS} the software is provided as is",),
    "mpl-1.1": (_AS_IS.format("code") + " or implied including without limitation warranties that the covered code is free of",),
    "mpl-2.0": (_AS_IS.format("software") + " implied or statutory", "mozilla org mpl 2 0"),
    "ms-rl": (
        "for any file you distribute that contains code from the software in source code or binary format you must provide"
        " recipients the source code to that file",
    ),
    "ncsa": ("to deal with the software without restriction including without limitation the rights to use copy modify merge",),
    "odbl-1.0": ("is a license agreement intended to allow users to freely share modify and use this database",),
    "ofl-1.1": (
        "the goals of the open font license ofl are to stimulate worldwide development of collaborative font projects",
        "scripts sil org ofl",
    ),
    "openssl": ("this product includes software developed by the openssl project for use in the openssl toolkit",),
    "postgresql": (
        "permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a"
        " written agreement is hereby granted",
    ),
    "psf-2.0": ("psf hereby grants licensee a nonexclusive royalty free world wide license to reproduce analyze test",),
    "sspl-1.0": ("if you make the functionality of the program or a modified version available to third parties as a service",),
    "unlicense": (
        "this is free and unencumbered software released into the public domain",
        "anyone is free to copy modify publish use compile sell or distribute this software either in source code form or as a"
        " compiled binary",
    ),
    "upl-1.0": ("any person obtaining a copy of this software associated documentation and or data collectively the software",),
    "vim": ("there are no restrictions on distributing unmodified copies of vim except that they must include this license text",),
    "wtfpl": (r"you just do what the f\w* you want to",),
    "x11": (
        f"{_MIT}{_MIT_PERSONS} subject to the following conditions {_MIT_NOTICE}{_MIT_WARRANTY} except as contained in this notice"
        " the name of the (?:x consortium|open group) shall not be used in advertising",
    ),
    "zlib": (
        "the origin of this software must not be misrepresented you must not claim that you wrote the original software",
        "in no event will the authors be held liable for any damages arising from the use of this software",
    ),
}

# Wordings around a name, with priority and confidence. The first is the plain name.
FORMS = (
    ("{}", 1, 0.6),
    (r"(?:licensed|released|distributed|available|published|redistributed) under (?:the )?(?:terms of )?(?:the )?{}", 3, 0.95),
    (r"(?:see|subject to|governed by|terms of|copy of) the {}", 2, 0.8),
)
# Priority and confidence of a licence's own wording.
_WORDING_RANK = (3, 0.95)
_TAG = "spdx license identifier {}"
_PHRASE_CONFIDENCE = 0.7
_NOT_A_WORD = bytes(i for i in range(128) if not (chr(i).isdigit() or "A" <= chr(i) <= "Z" or "a" <= chr(i) <= "z"))
_TO_SPACE = bytes.maketrans(_NOT_A_WORD, b" " * len(_NOT_A_WORD))


@dataclass(frozen=True)
class Rule:
    label: str
    priority: int
    confidence: float
    pattern: re.Pattern[bytes]
    keywords: frozenset[bytes]


@dataclass(frozen=True)
class Detection:
    start: int
    end: int
    label: str
    priority: int
    confidence: float


def _rule(label: str, wording: str, priority: int, confidence: float) -> Rule:
    """The keywords are pieces of text that every match must contain."""
    fixed = wording
    while (simpler := re.sub(r"\((?:\?:)?[^()]*\)\??", "|", fixed)) != fixed:
        fixed = simpler
    fixed = re.sub(r"\[\w+\]|\\w[+*]|.\?", "|", fixed)
    pattern = re.compile(rf"(?<![^ ]){wording}(?![^ ])".encode())
    return Rule(label, priority, confidence, pattern, frozenset(re.findall(rb"[a-z0-9]{2,}", fixed.encode())))


@lru_cache(maxsize=1)
def rules() -> tuple[Rule, ...]:
    """All signature rules, the highest priority first."""
    found = [_rule(label, _TAG.format(re.sub(r"[-.]", " ", label)), 4, 1.0) for label in SIGNATURES]
    for label, names in SIGNATURES.items():
        found += [_rule(label, form.format(n), p, c) for n in names for form, p, c in FORMS]
    found += [_rule(label, wording, *_WORDING_RANK) for label, wordings in WORDINGS.items() for wording in wordings]
    return tuple(sorted(found, key=lambda rule: -rule.priority))


@lru_cache(maxsize=1)
def _phrases() -> tuple[Rule, ...]:
    return tuple(_rule(label, phrase, 0, _PHRASE_CONFIDENCE) for phrase, label in PHRASES.items())


@lru_cache(maxsize=1)
def _by_keyword() -> dict[bytes, list[Rule]]:
    """Phrases and rules by their longest keyword."""
    found: dict[bytes, list[Rule]] = {}
    for rule in (*_phrases(), *rules()):
        found.setdefault(max(rule.keywords, key=lambda k: (len(k), k)), []).append(rule)
    return found


def scan(text: bytes) -> tuple[int, list[Detection], list[Detection]]:
    """The number of words of a UTF-8 text, its phrases, and its other detections.

    Places count words from 0, the end is exclusive.
    """
    words = text.lower().translate(_TO_SPACE).split()
    joined = b" ".join(words)
    tried = [
        rule
        for keyword, gated in _by_keyword().items()
        if keyword in joined
        for rule in gated
        if all(k in joined for k in rule.keywords)
    ]
    found = [
        Detection(*match.span(), rule.label, rule.priority, rule.confidence)
        for rule in tried
        for match in rule.pattern.finditer(joined)
    ]
    phrases = [d for d in found if d.priority == 0]
    return len(words), _in_words(joined, phrases), _in_words(joined, _outermost([d for d in found if d.priority]))


def _outermost(found: list[Detection]) -> list[Detection]:
    """Drop detections within one of higher priority, or of the same and longer or earlier."""
    kept: list[Detection] = []
    # Kept places that lie in no other kept one, so that both starts and ends increase.
    starts: list[int] = []
    ends: list[int] = []
    for d in sorted(found, key=lambda d: (-d.priority, d.start - d.end, d.start)):
        before = bisect_right(starts, d.start)
        if before and ends[before - 1] >= d.end:
            continue
        kept.append(d)
        first, last = bisect_left(starts, d.start), bisect_right(ends, d.end)
        starts[first:last], ends[first:last] = [d.start], [d.end]
    return kept


def _in_words(joined: bytes, found: list[Detection]) -> list[Detection]:
    out, at, word = [], 0, 0
    for d in sorted(found, key=lambda d: (d.start, d.end)):
        word += joined.count(b" ", at, d.start)
        at = d.start
        end = word + joined.count(b" ", d.start, d.end) + 1
        out.append(Detection(word, end, d.label, d.priority, d.confidence))
    return out


_DETECTION = pa.struct({"label": pa.string(), "first_word": pa.int64(), "end_word": pa.int64(), "score": pa.float64()})


def detected_licenses(text: Column) -> Column:
    """A struct of ``n_words``, ``phrases`` and ``licenses`` for a text column.

    The last two are arrays of ``label``, ``first_word``, ``end_word`` and ``score``, in
    the order of their places. NULL counts as empty; a text without licence has
    empty arrays.
    """
    item = "array<struct<label: string, first_word: bigint, end_word: bigint, score: double>>"

    @F.arrow_udf(f"n_words bigint, phrases {item}, licenses {item}")
    def detect(texts: pa.Array) -> pa.Array:
        rows = [scan(t or b"") for t in texts.cast(pa.binary()).to_pylist()]

        def listed(k: int) -> pa.Array:
            return pa.array(
                [
                    [{"label": d.label, "first_word": d.start, "end_word": d.end, "score": d.confidence} for d in r[k]]
                    for r in rows
                ],
                pa.list_(_DETECTION),
            )

        counts = pa.array([r[0] for r in rows], pa.int64())
        return pa.StructArray.from_arrays([counts, listed(1), listed(2)], ["n_words", "phrases", "licenses"])

    return detect.asNondeterministic()(text)
