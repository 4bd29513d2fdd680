"""Finding license texts in documents by patience alignment.

Words that occur once in both a text and a license template anchor them to
each other. The longest increasing run of anchors is kept, and the gaps between
them are aligned in the same way, so reflowed, commented and slightly edited
licenses are found and measured by the share of the template that they cover.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The share of a template's words that must be found.
COVERAGE = 0.8

#: Notices and grants as their licenses word them.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "Apache-2.0 notice": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. '
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to "
        'in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, '
        "either express or implied. See the License for the specific language governing permissions and limitations under the License."
    ),
    "MIT": "Released under the MIT License.",
    "MIT grant": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
        '(the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, '
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
        "subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software."
    ),
    "BSD grant": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions "
        "are met: Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer."
    ),
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "GPL notice": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published "
        "by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."
    ),
    "LGPL notice": (
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as "
        "published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."
    ),
    "AGPL notice": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as "
        "published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."
    ),
    "MPL-2.0 notice": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this "
        "file, You can obtain one at https://mozilla.org/MPL/2.0/."
    ),
    "ISC grant": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that "
        "the above copyright notice and this permission notice appear in all copies."
    ),
    "BSL-1.0 notice": (
        "Distributed under the Boost Software License, Version 1.0. (See accompanying file LICENSE_1_0.txt or copy at "
        "https://www.boost.org/LICENSE_1_0.txt)"
    ),
    "Zlib grant": (
        "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages "
        "arising from the use of this software. Permission is granted to anyone to use this software for any purpose, including commercial "
        "applications, and to alter it and redistribute it freely, subject to the following restrictions:"
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, compile, sell, or "
        "distribute this software, either in source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any "
        "means."
    ),
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "All rights reserved": "All rights reserved.",
}

_WORD = re.compile(r"[^\W_]+")


def align(text: list[str], template: list[str], at: int = 0, of: int = 0) -> list[tuple[int, int]]:
    """Pairs of places (in text, in template) of equal words, both ascending; ``at`` and ``of`` are added to them."""
    # Equal words at either end need no anchor.
    head = 0
    while head < min(len(text), len(template)) and text[head] == template[head]:
        head += 1
    tail = 0
    while tail < min(len(text), len(template)) - head and text[-1 - tail] == template[-1 - tail]:
        tail += 1
    found = [(at + k, of + k) for k in range(head)]
    ends = [(at + len(text) - k, of + len(template) - k) for k in range(tail, 0, -1)]
    text, template = text[head : len(text) - tail], template[head : len(template) - tail]
    at, of = at + head, of + head
    once_text, once_template = Counter(text), Counter(template)
    places = {word: k for k, word in enumerate(text) if once_text[word] == 1 and once_template[word] == 1}
    anchors = _longest_run([(places[word], k) for k, word in enumerate(template) if word in places])
    if anchors:
        last = (0, 0)
        for i, j in [*anchors, (len(text), len(template))]:
            found += align(text[last[0] : i], template[last[1] : j], at + last[0], of + last[1])
            if i < len(text):
                found.append((at + i, of + j))
            last = i + 1, j + 1
    return found + ends


def _longest_run(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest subsequence whose first numbers ascend; the second ones already do."""
    tails, tops, below = [], [], []
    for k, (place, _) in enumerate(pairs):
        pile = bisect_left(tails, place)
        tails[pile : pile + 1] = [place]
        tops[pile : pile + 1] = [k]
        below.append(tops[pile - 1] if pile else None)
    run, k = [], tops[-1] if tops else None
    while k is not None:
        run.append(pairs[k])
        k = below[k]
    return run[::-1]


def occurrences(words: list[str], template: list[str], coverage: float = COVERAGE) -> list[tuple[int, int, float]]:
    """Where the template occurs in the text: first word, end, and the share of the template found.

    A copy begins where the template's first three words stand, or after a
    stretch without any of its words that is longer than the template. So each
    copy is aligned by itself, and its words are unique in it.
    """
    places: dict[str, int] = {}
    for k, word in enumerate(template):
        places.setdefault(word, k)
    found, begin, last = [], None, None
    hits = [(k, places[word]) for k, word in enumerate(words) if word in places]
    for k, place in [*hits, (len(words) + 2 * len(template) + 1, 0)]:
        if last is not None and (k - last[0] > len(template) or place == 0 and words[k : k + 3] == template[:3]):
            pairs = align(words[begin : last[0] + 1], template, begin)
            if len(pairs) >= coverage * len(template):
                found.append((pairs[0][0], pairs[-1][0] + 1, len(pairs) / len(template)))
            begin = None
        begin = k if begin is None else begin
        last = k, place
    return found


def find_licenses(docs: DataFrame, templates: Mapping[str, str] = TEMPLATES, coverage: float = COVERAGE) -> DataFrame:
    """Per occurrence: doc_id, license, first_char, end_char and coverage (from the given share on).

    Letters' case, marks and white space don't count. Null texts and those
    without a license give no row; repeated rows and rows without an id each
    give their own. Of licenses found from the same word to the same word, the
    one with most words there is taken, then the one found more completely.
    Others that overlap each give a row.
    """
    known = {name: _WORD.findall(text.lower()) for name, text in templates.items()}
    row = pa.struct([("license", pa.string()), ("first_char", pa.int64()), ("end_char", pa.int64()), ("coverage", pa.float64())])

    @F.arrow_udf("array<struct<license string, first_char bigint, end_char bigint, coverage double>>")
    def scan(texts: pa.Array) -> pa.Array:
        found = []
        for text in texts.to_pylist():
            low = (text or "").lower()
            words = _WORD.findall(low)
            own, here = set(words), {}
            for name, template in known.items():
                if sum(word in own for word in template) < coverage * len(template):
                    continue  # too few of its words anywhere
                for first, end, share in occurrences(words, template, coverage):
                    here[first, end] = max(here.get((first, end), (0, 0, "")), (round(share * len(template)), share, name))
            spans = [m.span() for m in _WORD.finditer(low)] if here else []
            found.append(
                [
                    {"license": name, "first_char": spans[first][0], "end_char": spans[end - 1][1], "coverage": share}
                    for (first, end), (_, share, name) in here.items()
                ]
            )
        return pa.array(found, pa.list_(row))

    return docs.select("doc_id", F.explode(scan("text")).alias("found")).select("doc_id", "found.*")
