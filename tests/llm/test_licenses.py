"""Licence phrases and signature rules."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from touchline.llm import licenses


def _labels(text: str) -> list[str]:
    return [d.label for d in licenses.scan(text.encode())[2]]


def test_there_are_hundreds_of_rules_in_order():
    rules = licenses.rules()
    assert len(rules) > 250 and all(r.keywords for r in rules)
    assert [r.priority for r in rules] == sorted((r.priority for r in rules), reverse=True)


def test_names_tags_and_grants():
    assert _labels("Licensed under the Apache License, Version 2.0 (the License)") == ["apache-2.0"]
    assert _labels("SPDX-License-Identifier: MPL-2.0") == ["mpl-2.0"]
    assert _labels("under CC BY-NC-SA 4.0") == ["cc-by-nc-sa-4.0"]
    assert _labels("the GNU Lesser General Public License version 2.1") == ["lgpl-2.1"]
    assert _labels("GPLv3 or AGPL v3; CC0") == ["gpl-3.0", "agpl-3.0", "cc0-1.0"]
    assert _labels("nothing about a license to drive, version 2.0") == []


def test_versions_in_headers_of_long_texts():
    """A later word that ends in another version's digit changes nothing."""
    header = "under the terms of the GNU {}General Public License as published by the Free Software Foundation{} version {}"
    later = " of the License. Parts are under the Mozilla Public License 2.0. " + "More words. " * 500 + "Written 2012, 2013, part 2, part 3"
    for kind, label in (("", "gpl"), ("Lesser ", "lgpl"), ("Affero ", "agpl")):
        assert _labels(header.format(kind, ", either", 3) + later) == [f"{label}-3.0", "mpl-2.0"]
    assert _labels(header.format("", "; either", 2) + later) == ["gpl-2.0", "mpl-2.0"]
    assert _labels(header.format("", ", Inc.,", 2) + later) == ["gpl-2.0", "mpl-2.0"]
    assert _labels(header.format("Lesser ", "; either", 2.1) + later) == ["lgpl-2.1", "mpl-2.0"]


def test_licence_texts_without_a_name():
    mit = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
        rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
        persons to whom the Software is furnished to do so"""
    notice = """, subject to the following conditions: The above copyright notice and this permission notice shall be included
        in all copies or substantial portions of the Software."""
    bsd = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
        following conditions are met:
        1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
        disclaimer.
        2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
        disclaimer in the documentation and/or other materials provided with the distribution. """
    isc = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
    as_is = 'THE SOFTWARE IS PROVIDED "AS IS"'
    assert set(_labels(f"{mit}{notice} {as_is}")) == {"mit"}
    assert _labels(f"{mit}. {as_is}") == ["mit-0"]
    assert _labels(bsd + "THIS SOFTWARE IS PROVIDED BY THE AUTHOR") == ["bsd-2-clause"]
    assert _labels(bsd + "3. Neither the name of the copyright holder nor") == ["bsd-3-clause"]
    assert _labels(isc + ", provided that the above copyright notice and this permission notice appear in all copies.") == ["isc"]
    assert _labels(f"{isc}. {as_is}") == ["0bsd"]
    assert _labels("SPDX-License-Identifier: MIT") == ["mit"]
    assert _labels("SPDX-License-Identifier: MIT-0") == ["mit-0"]


def test_every_wording_has_a_named_licence():
    assert set(licenses.WORDINGS) <= set(licenses.SIGNATURES)


def test_places_of_phrases(documents):
    texts = ["An MIT\nLicense; the mit-license. Licensee", None, "", "mit licenses", "é " * 50_000 + "cc-by"]
    rows = documents(*texts).select(licenses.detected_licenses(F.col("text")).alias("d")).select("d.*").collect()
    assert [[(p.label, p.first_word, p.end_word) for p in r.phrases] for r in rows] == [
        [("mit", 1, 3), ("mit", 4, 6)], [], [], [], [("cc-by", 50_000, 50_002)],
    ]
    assert [r.n_words for r in rows] == [7, 0, 0, 2, 50_002]


def test_suppression_equals_a_comparison_of_all_pairs():
    rand = random.Random(3)
    for _ in range(300):
        places = {(a := rand.randrange(30), a + rand.randint(1, 12), rand.randint(1, 3)) for _ in range(rand.randrange(25))}
        found = [licenses.Detection(start, end, "x", priority, 1.0) for start, end, priority in places]
        want = {
            d
            for d in found
            if not any(
                o != d and o.start <= d.start and d.end <= o.end
                and (o.priority > d.priority or o.priority == d.priority and o.end - o.start > d.end - d.start)
                for o in found
            )
        }
        kept = licenses._outermost(found)
        assert len(kept) == len(want) and set(kept) == want


def test_many_mentions_in_one_text():
    text = "GPLv3 or MIT License or Apache License 2.0, " * 35_000
    assert len(licenses.scan(text.encode())[2]) == 105_000
