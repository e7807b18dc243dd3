"""License notices in texts.

Templates are fingerprinted by winnowing: of every few consecutive word
n-grams, the one with the smallest hash is kept.  An inverted index from
fingerprint to template places names the templates worth comparing and where
they would lie in the text.  Each candidate is then aligned word by word with
the text in a narrow band around that place, which tolerates changed, missing
and added words.  Words that tell one license or version from another are not
tolerated: the passage must have the template's, and no others.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waterbalance.llm import words as W

GRAM = 3       # words of an n-gram
WINNOW = 3     # consecutive n-grams of which one is kept: 5 equal words in a row are always noticed
BAND = 6       # words that an alignment may drift from the expected place
COVERAGE = 0.8  # share of a template's words that a match must have

# Words by which licenses of one family differ, and digits, by which versions do.
TELLING = ("affero", "lesser", "noncommercial", "noderivatives", "noderivs", "sharealike", "nc", "nd", "sa")
DIGITS = tuple("0123456789")

GNU_HEADER = """This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {name}
    as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later
    version."""
GNU_NOTICE = "This work is licensed under the GNU {name}, version {version}."
GNU_LICENSES = {
    "GPL-2.0": ("program", "General Public License", "2"),
    "GPL-3.0": ("program", "General Public License", "3"),
    "LGPL-2.0": ("library", "Library General Public License", "2"),
    "LGPL-2.1": ("library", "Lesser General Public License", "2.1"),
    "LGPL-3.0": ("program", "Lesser General Public License", "3"),
    "AGPL-3.0": ("program", "Affero General Public License", "3"),
}

CREATIVE_COMMONS = ("This work is licensed under a Creative Commons {name} {version} {scope} License.",
                    "Licensed under CC {code} {version}.")
CREATIVE_COMMONS_LICENSES = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# Common notices, as their licenses or usual practice word them; some have several forms.
NOTICES: dict[str, str | tuple[str, ...]] = {
    "MIT": "Released under the MIT License.",
    "MIT-text": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
        Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
        The above copyright notice and this permission notice shall be included in all copies or substantial portions of
        the Software.""",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "Apache-2.0-header": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
        in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0""",
    "BSD": """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
        the following conditions are met""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "EPL-1.0": """This program and the accompanying materials are made available under the terms of the Eclipse Public License
        v1.0 which accompanies this distribution""",
    "EPL-2.0": """This program and the accompanying materials are made available under the terms of the Eclipse Public License
        2.0 which is available at""",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "CC0-1.0": "To the extent possible under law, the author has waived all copyright and related or neighboring rights",
    **{name: GNU_NOTICE.format(name=title, version=version) for name, (_, title, version) in GNU_LICENSES.items()},
    **{f"{name}-header": GNU_HEADER.format(work=work, name=title, version=version)
       for name, (work, title, version) in GNU_LICENSES.items()},
    **{f"CC-{code}-{version}": tuple(form.format(name=name, code=code, version=version, scope=scope) for form in CREATIVE_COMMONS)
       for code, name in CREATIVE_COMMONS_LICENSES.items() for version, scope in (("4.0", "International"), ("3.0", "Unported"))},
}

_MATCH = "array<struct<license:string,coverage:double,start:bigint,end:bigint>>"
_ARROW_MATCH = pa.list_(pa.struct([("license", pa.string()), ("coverage", pa.float64()), ("start", pa.int64()),
                                   ("end", pa.int64())]))


def fingerprints(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Winnowed n-grams of consecutive words: places and hashes."""
    grams = W.windows(codes, GRAM)
    if not len(grams):
        return np.zeros(0, np.int64), grams
    size = min(WINNOW, len(grams))
    runs = np.lib.stride_tricks.sliding_window_view(grams, size)
    place = np.unique(np.arange(len(runs)) + runs.argmin(1))
    return place, grams[place]


class NoticeIndex:
    """Fingerprints of the templates, sorted, with their places."""

    def __init__(self, notices: dict[str, str | tuple[str, ...]]):
        forms = [(name, form) for name, text in notices.items() for form in ([text] if isinstance(text, str) else text)]
        self.names, self.codes = [name for name, _ in forms], []
        codes, template, place = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for part in W.words_of(pa.array([form for _, form in forms], pa.string()), W.ALPHANUMERIC):
            for t in range(part.texts):
                own = part.codes[part.first[t]:part.first[t + 1]]
                at, found = fingerprints(own)
                codes.append(found)
                place.append(at)
                template.append(np.full(len(at), len(self.codes)))
                self.codes.append(own)
        words, digits = (np.concatenate([part.codes for part in W.words_of(pa.array(some), W.ALPHANUMERIC)])
                         for some in (TELLING, DIGITS))
        # A template without a version doesn't mind digits, such as those of a numbered list.
        self.telling = [np.concatenate([words, digits]) if np.isin(own, digits).any() else words for own in self.codes]
        found = np.concatenate(codes)
        order = np.argsort(found, kind="stable")
        self.found, self.template, self.place = (
            x[order] for x in (found, np.concatenate(template), np.concatenate(place)))

    def same_license(self, number: int, passage: np.ndarray) -> bool:
        """Whether a passage has just the telling words of a template."""
        own, telling = self.codes[number], self.telling[number]
        return np.array_equal(own[np.isin(own, telling)], passage[np.isin(passage, telling)])

    def candidates(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Template and expected start of each shared fingerprint."""
        at, found = fingerprints(codes)
        low = np.searchsorted(self.found, found, side="left")
        count = np.searchsorted(self.found, found, side="right") - low
        entry = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low, count)
        return self.template[entry], np.repeat(at, count) - self.place[entry]


def align(template: np.ndarray, text: np.ndarray, start: int, band: int = BAND) -> tuple[int, int, int]:
    """Longest common word sequence of a template and the text near ``start``,
    within a band: number of equal words, and the range of text words from the
    first to the last of them."""
    width = 2 * band + 1
    best = [(0, 0, 0)] * width  # equal words, first, end; the first counts negative, so later ones win
    for i, word in enumerate(template.tolist()):
        row: list[tuple[int, int, int]] = []
        for j in range(width):
            at = start + i + j - band
            options = [row[j - 1]] if j else []
            if j + 1 < width:
                options.append(best[j + 1])
            if 0 <= at < len(text) and int(text[at]) == word:
                equal, first, _ = best[j]
                options.append((equal + 1, first if equal else at, at + 1))
            row.append(max(options, key=lambda o: (o[0], o[1] - o[2]), default=(0, 0, 0)))
        best = row
    return max(best, key=lambda o: (o[0], o[1] - o[2]))


def find_notices(index: NoticeIndex, codes: np.ndarray, coverage: float) -> list[tuple[int, int, int, float]]:
    """(first word, end, template, coverage) of the matches in a text; of
    overlapping ones the one with more equal words, then the first template."""
    template, start = index.candidates(codes)
    found = set()
    for number in np.unique(template).tolist():
        # Words before ``used`` are matched; places before ``tried`` were within the band of a failed alignment.
        used, tried = 0, -len(index.codes[number])
        for place in np.unique(start[template == number]).tolist():
            if place < tried:
                continue
            equal, first, end = align(index.codes[number], codes[used:], place - used)
            first, end = first + used, end + used
            if equal >= coverage * len(index.codes[number]) and index.same_license(number, codes[first:end]):
                found.add((-equal, number, first, end))
                used = end
            else:
                tried = place + BAND // 2 + 1
    kept: list[tuple[int, int, int, float]] = []
    for equal, number, first, end in sorted(found):
        if all(end <= a or b <= first for a, b, _, _ in kept):
            kept.append((first, end, number, -equal / len(index.codes[number])))
    return sorted(kept)


def license_notices(text: Column | str, spark, notices: dict[str, str | tuple[str, ...]] | None = None,
                    coverage: float = COVERAGE) -> Column:
    """Array column of each text's license notices, in order: name, share of
    the template's words found, and the range of code points they span.

    Words are compared without case and punctuation.  Null and wordless texts
    have none.
    """
    shipped = spark.sparkContext.broadcast(NoticeIndex(NOTICES if notices is None else notices))

    @F.arrow_udf(_MATCH)
    def scan(column: pa.Array) -> pa.Array:
        index, rows = shipped.value, []
        for part in W.words_of(column, W.ALPHANUMERIC):
            grams = W.windows(part.codes, GRAM)
            at = np.minimum(np.searchsorted(index.found, grams), max(len(index.found) - 1, 0))
            known = np.flatnonzero(index.found[at] == grams) if len(index.found) else at[:0]
            own: list[list] = [[] for _ in range(part.texts)]
            for t in np.unique(np.searchsorted(part.first, known, side="right") - 1).tolist():
                a, b = part.first[t], part.first[t + 1]
                letters = None
                for first, end, number, share in find_notices(index, part.codes[a:b], coverage):
                    if letters is None:  # code points before each byte
                        raw = part.data[part.text_start[t]:part.text_start[t + 1]]
                        letters = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])
                    span = part.start[a + first], part.end[a + end - 1]
                    own[t].append({"license": index.names[number], "coverage": share,
                                   "start": letters[span[0] - part.text_start[t]],
                                   "end": letters[span[1] - part.text_start[t]]})
            rows += own
        return pa.array(rows, _ARROW_MATCH)

    return scan(text)


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """One row for each license notice found: the document's id, ``license``,
    ``coverage``, ``start`` and ``end``."""
    found = license_notices(F.col(text_col), docs.sparkSession, **options)
    return docs.select(F.col(id_col).alias("id"), F.explode(found).alias("m")).select(F.col("id").alias(id_col), "m.*")
