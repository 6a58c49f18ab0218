"""License scans by patience alignment of texts with license notices.

Words that occur once in a stretch of text and once in a notice are anchors.
The longest run of anchors in the same order is kept, and the gaps between
them are aligned in the same way.  A notice is found where enough of its words
are aligned, among them all its numbers and telling words such as "lesser" or
"NC", and no other telling word stands between them.  Only stretches around its rarest words are aligned: so many of
them that a notice with enough words aligned must hold one.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panel_analytics.llm.words import slices, split_words

_GNU = "This work is licensed under the GNU {} License, version {}"
_GNU_HEADER = ("it under the terms of the GNU {} License as published by the Free Software Foundation, "
               "either version {} of the License, or (at your option) any later version")
_GNU_NAMES = {"GPL": "General Public", "LGPL": "Lesser General Public", "AGPL": "Affero General Public"}
_CC_NAMES = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
             "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}

#: Common notices, file headers and sentences of license texts by SPDX identifier.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0"],
    "MIT": ["Released under the MIT License",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "BSD-2-Clause": ["Redistributions of source code must retain the above copyright notice, this list of conditions and the "
                     "following disclaimer"],
    "BSD-3-Clause": ["Use of this source code is governed by a BSD-style license that can be found in the LICENSE file",
                     "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
                     "products derived from this software without specific prior written permission"],
    **{f"{short}-{version}": [text.format(name, version.removesuffix(".0")) for text in (_GNU, _GNU_HEADER)]
       for short, name in _GNU_NAMES.items() for version in (["2.0", "3.0"] if short == "GPL" else ["2.1", "3.0"] if short == "LGPL" else ["3.0"])},
    **{f"CC-{short}-{version}": [f"Licensed under CC {short} {version}", f"Creative Commons {name} {version} International License"]
       for short, name in _CC_NAMES.items() for version in ("3.0", "4.0")},
}
#: Words that tell licenses of one family apart, besides numbers.
TELLING_WORDS = ("lesser", "library", "affero", "sa", "nc", "nd", "sharealike", "noncommercial", "noderivatives", "noderivs")
LEAST_COVERAGE = 0.8
_FILTER_BITS = 16


def not_alphanumeric(data: np.ndarray) -> np.ndarray:
    """Everything but ASCII letters and digits and the bytes of non-ASCII characters."""
    return ((data | np.uint8(0x20)) - np.uint8(ord("a")) >= 26) & (data - np.uint8(ord("0")) >= 10) & (data < 0x80)


def _longest_rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest subsequence of pairs (sorted by the first number) whose second numbers rise."""
    piles, top, before = [], [], []
    for i, (_, b) in enumerate(pairs):
        pile = bisect_left(piles, b)
        piles[pile:pile + 1] = [b]
        top[pile:pile + 1] = [i]
        before.append(top[pile - 1] if pile else None)
    run, i = [], top[-1] if top else None
    while i is not None:
        run.append(pairs[i])
        i = before[i]
    return run[::-1]


def align(text: list, notice: list) -> list[tuple[int, int]]:
    """Pairs of places in ``text`` and ``notice`` with equal words, both rising."""
    found, open_ = [], [(0, len(text), 0, len(notice))]
    while open_:
        a, a_end, b, b_end = open_.pop()
        while a < a_end and b < b_end and text[a] == notice[b]:
            found.append((a, b))
            a, b = a + 1, b + 1
        while a < a_end and b < b_end and text[a_end - 1] == notice[b_end - 1]:
            a_end, b_end = a_end - 1, b_end - 1
            found.append((a_end, b_end))
        if a == a_end or b == b_end:
            continue
        in_text, in_notice = Counter(text[a:a_end]), Counter(notice[b:b_end])
        place = {notice[j]: j for j in range(b, b_end) if in_notice[notice[j]] == 1}
        anchors = _longest_rising([(i, place[text[i]]) for i in range(a, a_end) if in_text[text[i]] == 1 and text[i] in place])
        found.extend(anchors)
        if anchors:
            edges = [(a - 1, b - 1), *anchors, (a_end, b_end)]
            open_.extend((i + 1, i_next, j + 1, j_next) for (i, j), (i_next, j_next) in zip(edges, edges[1:]))
    return sorted(found)


def _scan(notices: dict[str, list[str]], least: float):
    names = [name for name, texts in notices.items() for _ in texts]

    def scan(batches):
        telling = set(split_words(pa.array(TELLING_WORDS), not_alphanumeric).hash().tolist())
        own = split_words(pa.array([text for texts in notices.values() for text in texts], pa.string()), not_alphanumeric)
        hashes = own.hash()
        fixed = own.data[own.start] - np.uint8(ord("0")) < 10
        fixed |= np.isin(hashes, np.array(list(telling), np.uint64))
        needed = [set(np.flatnonzero(fixed[a:b]).tolist()) for a, b in zip(own.first[:-1], own.first[1:])]
        templates = [hashes[a:b].tolist() for a, b in zip(own.first[:-1], own.first[1:])]
        maybe = np.zeros(1 << _FILTER_BITS, bool)
        maybe[hashes >> np.uint64(64 - _FILTER_BITS)] = True
        for batch in batches:
            for lo, hi in slices(batch.column("text")):
                words = split_words(batch.column("text").slice(lo, hi - lo), not_alphanumeric)
                all_words = words.hash()
                at = np.flatnonzero(maybe[all_words >> np.uint64(64 - _FILTER_BITS)])
                cuts = np.searchsorted(at, words.first)
                found = [[] for _ in range(hi - lo)]
                for i, (a, b) in enumerate(zip(cuts[:-1].tolist(), cuts[1:].tolist())):
                    places = {}
                    for word, place in zip(all_words[at[a:b]].tolist(), at[a:b].tolist()):
                        places.setdefault(word, []).append(place)
                    of_license = {}
                    for name, template, must in zip(names, templates, needed):
                        n = len(template)
                        known = [j for j, word in enumerate(template) if word in places]
                        if not known or len(known) < least * n:
                            continue
                        rarest = sorted(range(n), key=lambda j: len(places.get(template[j], ())))[:n - ceil(least * n) + 1]
                        near = sorted(place for word in set(template) for place in places.get(word, ()))
                        best = None
                        for shift in sorted({place - j for j in rarest for place in places.get(template[j], ())}):
                            begin = max(int(words.first[i]), shift - n // 2)
                            end = min(int(words.first[i + 1]), shift + n + n // 2)
                            if bisect_left(near, end) - bisect_left(near, begin) < least * n:
                                continue
                            pairs = align(all_words[begin:end].tolist(), template)
                            if len(pairs) < least * n or (best and len(pairs) <= best[0]) or must - {j for _, j in pairs}:
                                continue
                            first, last = begin + pairs[0][0], begin + pairs[-1][0]
                            if telling.intersection(all_words[first:last].tolist()) <= {template[j] for j in must}:
                                best = len(pairs), first, last
                        if best:
                            head = words.data[words.bounds[i]:words.end[best[2]]] & 0xC0 != 0x80
                            start = int(head[:words.start[best[1]] - words.bounds[i]].sum())
                            one = {"license": name, "coverage": best[0] / n, "n_words": best[0], "start": start, "end": int(head.sum())}
                            of_license.setdefault(name, []).append(one)
                    rank = lambda one: (-one["coverage"], -one["n_words"], one["license"])
                    found[i] = sorted((min(own_, key=rank) for own_ in of_license.values()), key=rank)
                yield pa.RecordBatch.from_arrays([batch.column("id").slice(lo, hi - lo), pa.array(found, pa.list_(pa.struct(
                    [("license", pa.string()), ("coverage", pa.float64()), ("n_words", pa.int64()),
                     ("start", pa.int64()), ("end", pa.int64())])))],
                    ["id", "notices"])
    return scan


def scan_licenses(docs: DataFrame, notices: dict[str, list[str]] | None = None, id_col: str = "doc_id",
                  text_col: str = "text", least: float = LEAST_COVERAGE) -> DataFrame:
    """Find license notices in every text.

    Returns the id, ``license`` (of the best covered notice, or null) and
    ``notices``: for each notice of which at least ``least`` of the words are
    aligned its ``license``, ``coverage``, ``n_words`` (aligned) and place
    (character offsets), best first, longer notices before shorter ones.  Of several places for one
    notice, and of several notices for one license, the best covered one counts.

    Words are letters and digits, with ``A-Z`` lower-cased.  Null and blank
    texts have no notices.  Repeated rows are scanned alike, null ids stay null,
    and an empty table gives an empty result.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    found = texts.mapInArrow(_scan(notices or NOTICES, least),
                             "id long, notices array<struct<license:string,coverage:double,n_words:long,start:long,end:long>>")
    return found.select(F.col("id").alias(id_col), F.get("notices", F.lit(0))["license"].alias("license"), "notices")
