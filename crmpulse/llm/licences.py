"""Licence notices in texts, by likeness to known templates.

Texts and templates become lower-cased words of letters and digits.  Every
line, every block of lines, the whole text and every window of a template's
size or somewhat more is compared with the templates by Dice's coefficient over
word bigrams: twice the common ones over the sum of both counts.  Two texts whose sizes differ too much can't reach the threshold,
which rules out most templates at once; a segment with too few bigrams of any
template isn't compared at all.  Where segments overlap, the one that explains
most words wins, so that a whole licence beats a sentence it shares with others.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from crmpulse.llm.leaks import plain_words
from crmpulse.llm.words import by_batch, contained, hash_words, shingle_hashes

#: Notices as their licences' publishers word them.
TEMPLATES = {
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ],
    "GPL-2.0": [
        "This work is licensed under the GNU General Public License, version 2.",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
    ],
    "LGPL-3.0": [
        "This work is licensed under the GNU Lesser General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ],
    "LGPL-2.1": [
        "This work is licensed under the GNU Lesser General Public License, version 2.1.",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.",
    ],
    "AGPL-3.0": [
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ],
    # The first sentence alone fits every BSD licence.
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    ],
    "BSD-2-Clause": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution. THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\"",
    ],
    "BSD-3-Clause": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution. 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "CC-BY-ND-4.0": ["Licensed under CC BY-ND 4.0.", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License."],
    "CC-BY-NC-SA-4.0": ["Licensed under CC BY-NC-SA 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License."],
    "CC-BY-NC-ND-4.0": ["Licensed under CC BY-NC-ND 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License."],
}


class LicenceMatcher:
    """Compares segments of texts with templates, given as lists of texts by licence."""

    def __init__(self, templates: dict[str, list[str]], least: float):
        self.least = least
        self.templates = []
        for name, texts in sorted(templates.items()):
            for text in texts:
                grams = shingle_hashes(hash_words(plain_words(text)), 2)
                self.templates.append((name, len(grams), Counter(grams.tolist())))
        self.known = np.unique(np.array([g for *_, grams in self.templates for g in grams], np.uint64))
        self.grams = [np.array(sorted(grams), np.uint64) for *_, grams in self.templates]

    def alike(self, grams: np.ndarray) -> Iterator[tuple[str, float, int]]:
        """Name, likeness and common bigrams of every template that a segment is similar to."""
        n, counts = len(grams), None
        low, high = self.least / (2 - self.least) * n, (2 - self.least) / self.least * n
        for name, size, template in self.templates:
            if low <= size <= high:
                counts = counts or Counter(grams.tolist())
                common = (counts & template).total()
                if 2 * common >= self.least * (n + size):
                    yield name, 2 * common / (n + size), 3 * common - n - size

    def windows(self, grams: np.ndarray) -> Iterator[tuple[str, float, int, int, int]]:
        """Name, likeness, gain, first and last bigram of windows similar to a template, the best from every start.

        Windows begin and end with a bigram of the template and count as at
        least its size, so part of a notice doesn't pass for all of it.
        """
        hits = np.flatnonzero(contained(grams, self.known))
        for (name, size, template), own in zip(self.templates, self.grams):
            places = hits[contained(grams[hits], own)]
            least, longest = int(np.ceil(self.least * size - 1e-9)), (2 - self.least) / self.least * size
            if len(places) < least:
                continue
            near = places[least - 1 :] - places[: len(places) - least + 1] < longest
            values, at = grams[places].tolist(), places.tolist()
            for i in np.flatnonzero(near).tolist():
                left, common, best = dict(template), 0, None
                for j in range(i, len(at)):
                    n = max(size, at[j] - at[i] + 1)
                    if n > longest:
                        break
                    if left[values[j]]:
                        left[values[j]] -= 1
                        common += 1
                        if 2 * common >= self.least * (n + size) and (best is None or 3 * common - n > best[2] + size):
                            best = (name, 2 * common / (n + size), 3 * common - n - size, at[i], at[j])
                if best:
                    yield best

    def scan(self, text: str | None) -> list[tuple[str, float, int, int]]:
        """Licence, likeness, first line and end line of every notice; the best segment of those that overlap."""
        if not text:
            return []
        lines = [plain_words(line) for line in text.split("\n")]
        starts = np.cumsum([0, *map(len, lines)])
        hashes = hash_words([w for line in lines for w in line])
        if len(hashes) < 2:
            return []
        grams = shingle_hashes(hashes, 2)
        known = np.concatenate(([0], np.cumsum(contained(grams, self.known))))
        if not known[-1]:
            return []
        segments = {(i, i + 1) for i, words in enumerate(lines) if words} | {(0, len(lines))}
        blank = [-1, *[i for i, words in enumerate(lines) if not words], len(lines)]
        segments |= {(a + 1, b) for a, b in zip(blank, blank[1:]) if b - a > 1}
        found = [(-gain, -value, first, last + 2, name) for name, value, gain, first, last in self.windows(grams)]
        for a, b in segments:
            first, last = int(starts[a]), int(starts[b])
            n = last - first - 1
            # At best, all known bigrams are common to both and the template has no others.
            if n > 0 and 2 * (common := known[last - 1] - known[first]) >= self.least * (n + common):
                found += [(-gain, -value, first, last, name) for name, value, gain in self.alike(grams[first : last - 1])]
        taken, out = np.zeros(len(hashes), bool), []
        for _, value, first, last, name in sorted(found):
            if not taken[first:last].any():
                taken[first:last] = True
                a, b = np.searchsorted(starts, (first, last - 1), side="right")
                out.append((first, name, -value, int(a) - 1, int(b)))
        return [notice for _, *notice in sorted(out)]


def scan_licences(docs: DataFrame, templates: dict[str, list[str]] | None = None, least: float = 0.8) -> DataFrame:
    """doc_id, licence and notices (licence, likeness, first_line, end_line) of every document.

    ``notices`` lists every segment whose likeness to a template is at least
    ``least``, in order; ``licence`` is that of the most similar one, the
    earliest among equals, or null.  Null and empty texts have none.  Other
    columns of ``docs`` are ignored.
    """
    matcher = LicenceMatcher(templates or TEMPLATES, least)
    notice = pa.struct([("licence", pa.string()), ("likeness", pa.float64()), ("first_line", pa.int32()), ("end_line", pa.int32())])
    schema = pa.schema([("doc_id", pa.int64()), ("licence", pa.string()), ("notices", pa.list_(notice))])

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            found = [matcher.scan(text.as_py()) for text in batch.column("text")]
            yield {"doc_id": batch.column("doc_id"), "licence": [max(f, key=lambda x: x[1])[0] if f else None for f in found],
                   "notices": [[dict(zip(("licence", "likeness", "first_line", "end_line"), x)) for x in f] for f in found]}

    return docs.select("doc_id", "text").mapInArrow(
        lambda b: by_batch(scanned(b), schema),
        "doc_id bigint, licence string, notices array<struct<licence: string, likeness: double, first_line: int, end_line: int>>")
