"""Licences of files: notices found by text similarity, then inherited down the directory tree.

A file's lines and paragraphs are compared with licence notices by the cosine of
their TF-IDF vectors, and licence files as a whole with the full licence texts in
``licence_texts``. Files without a notice take the licence of the nearest directory
above them that holds a licence file.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from importlib.resources import files as resources

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from plume.llm.words import groups, segment_hashes, words
from plume.session import new_scratch_dir

#: Full texts by licence.
TEXTS = {f.name.removesuffix(".txt"): f.read_text("utf-8") for f in sorted(
    resources("plume.llm").joinpath("licence_texts").iterdir(), key=lambda f: f.name) if f.name.endswith(".txt")}
#: The Affero licence is the GPL's text but for its name and one section.
AFFERO = re.compile(r"\s*gnu affero general public license")


def _gnu_headers(licence: str, name: str, version: str) -> list[tuple[str, str]]:
    """The header that the GNU licences ask for in each source file: its first paragraph, and all of it."""
    first = (f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as"
             f" published by the Free Software Foundation, either version {version} of the License, or (at your option) any"
             " later version.")
    rest = (" This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the"
            " implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the"
            f" GNU {name} for more details. You should have received a copy of the GNU {name} along with this program."
            " If not, see <https://www.gnu.org/licenses/>.")
    return [(licence, first), (licence, first + rest)]


#: Notices by licence.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Released into the public domain under CC0 1.0."),
    ("MIT", "MIT License"),
    ("MIT", "The MIT License (MIT)"),
    ("CC-BY-4.0", "Attribution 4.0 International"),
    ("CC-BY-SA-4.0", "Attribution-ShareAlike 4.0 International"),
    ("CC-BY-NC-4.0", "Attribution-NonCommercial 4.0 International"),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in'
                   " compliance with the License. You may obtain a copy of the License at"
                   " http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing,"
                   ' software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR'
                   " CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing"
                   " permissions and limitations under the License."),
    *_gnu_headers("GPL-2.0", "General Public License", "2"),
    *_gnu_headers("GPL-3.0", "General Public License", "3"),
    *_gnu_headers("LGPL-2.1", "Lesser General Public License", "2.1"),
    *_gnu_headers("LGPL-3.0", "Lesser General Public License", "3"),
    *_gnu_headers("AGPL-3.0", "Affero General Public License", "3"),
    # Short licences often stand in full at the top of a source file.
    *((name, TEXTS[name]) for name in ("BSD-2-Clause", "BSD-3-Clause", "ISC", "MIT")),
    ("MIT", next(x for x in TEXTS["MIT"].split("\n\n") if x.startswith("Permission"))),
]
LEAST_COSINE = 0.8
LICENCE_FILE = r"(?i)^(licen[sc]e|copying|notice)([.\-_].*)?$"
TERM = re.compile(r"[a-z0-9]+(?:[.\-][a-z0-9]+)*")
_MARKS = ["", ".", ",", ";", ":", ")", "(", '"']


def _terms(text: str) -> Counter:
    return Counter(TERM.findall(text.lower()))


def term_weights(files: DataFrame, terms: Sequence[str]) -> dict[str, float]:
    """Inverse document frequency of ``terms`` over all files; "" stands for a term in no notice."""
    forms = sorted({(m + t if m in '("' else t + m).encode() for t in terms for m in _MARKS})
    data = np.frombuffer(b"".join(forms), np.uint8)
    ends = np.cumsum([len(f) for f in forms])
    hashes = segment_hashes(data, np.append(0, ends[:-1]), ends)
    order = np.argsort(hashes)
    hashes = hashes[order]
    number = {t: k for k, t in enumerate(terms)}
    owner = np.array([number[f.decode().strip("".join(_MARKS))] for f in forms])[order]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, size = np.zeros(len(terms) + 1, np.int64), 0
        for batch in groups(batches):
            found = words(batch.column("text"))
            at = np.minimum(np.searchsorted(hashes, found.hashes), len(hashes) - 1)
            hit = hashes[at] == found.hashes
            pairs = np.unique(found.text_of[hit] * len(terms) + owner[at[hit]])
            total += np.bincount(pairs % len(terms), minlength=len(terms) + 1)
            total[-1] += batch.num_rows
        yield pa.record_batch({"term": pa.array(np.arange(len(terms) + 1), pa.int32()), "files": pa.array(total)})

    rows = files.select("text").mapInArrow(count, "term int, files long").groupBy("term").agg(F.sum("files")).collect()
    found = dict(map(tuple, rows))
    size = found.get(len(terms), 0)
    weight = {t: math.log((size + 1) / (found.get(k, 0) + 1)) + 1 for t, k in number.items()}
    return weight | {"": math.log(size + 1) + 1}


class Notices:
    """Unit vectors of the notices and full texts, and the terms without which no text is similar to any notice."""

    def __init__(self, notices: Sequence[tuple[str, str]], texts: dict[str, str], weights: dict[str, float], least: float):
        self.weights, self.least = weights, least
        self.vectors = [(licence, self._vector(text)) for licence, text in notices]
        self.texts = [(licence, self._vector(text)) for licence, text in texts.items()]
        anchors = set()
        for _, vector in self.vectors:
            # Without its heaviest terms a notice's cosine with any text is at most what remains of its length.
            left = 1.0
            for term, weight in sorted(vector.items(), key=lambda x: -x[1]):
                if left < least**2:
                    break
                anchors.add(term)
                left -= weight**2
        either = "|".join(map(re.escape, sorted(anchors, key=len, reverse=True)))
        self.anchor = re.compile(f"(?<![a-z0-9])(?:{either})(?![a-z0-9])")

    def _vector(self, text: str) -> dict[str, float]:
        vector = {t: n * self.weights.get(t, self.weights[""]) for t, n in _terms(text).items()}
        norm = math.hypot(*vector.values()) or 1.0
        return {t: w / norm for t, w in vector.items()}

    def _closest(self, text: str, known: list[tuple[str, dict[str, float]]]) -> tuple[float, str | None]:
        """The cosine and licence of the closest of ``known``; ties go to the first by name."""
        vector, found = self._vector(text), (0.0, None)
        for licence, other in known:
            cosine = min(sum(w * other.get(t, 0) for t, w in vector.items()), 1.0)
            if cosine >= self.least and (-cosine, licence) < (-found[0], found[1] or ""):
                found = cosine, licence
        return found

    def whole(self, text: str) -> tuple[float, str | None]:
        """The licence whose full text a licence file holds, or else its closest notice."""
        score, licence = self._closest(text, self.texts)
        if licence == "GPL-3.0" and AFFERO.match(text.lower()):
            licence = "AGPL-3.0"
        return (score, licence) if licence else self.best(text)

    def best(self, text: str) -> tuple[float, str | None]:
        """The closest notice to any line or paragraph of a text; ties go to the first by name."""
        lower, found, seen = text.lower(), (0.0, None), set()
        for hit in self.anchor.finditer(lower):
            for mark in ("\n", "\n\n"):
                start = lower.rfind(mark, 0, hit.start()) + 1
                end = lower.find(mark, hit.end())
                unit = start, end if end >= 0 else len(lower)
                if unit in seen:
                    continue
                seen.add(unit)
                near = self._closest(lower[slice(*unit)], self.vectors)
                if near[1] and (-near[0], near[1]) < (-found[0], found[1] or ""):
                    found = near
        return found


def file_licences(files: DataFrame, path_col: str = "path", text_col: str = "text",
                  notices: Sequence[tuple[str, str]] = NOTICES, least: float = LEAST_COSINE,
                  texts: dict[str, str] = TEXTS) -> DataFrame:
    """One row per file: ``path``, ``license``, ``score`` and ``inherited_from``, the licence file it comes from.

    A file's own notice comes first and leaves ``inherited_from`` null. Files
    without one inherit; where no directory above holds a licence file with a
    notice, ``license`` is null. A null text has no notice; a null path inherits nothing.
    """
    files = files.select(F.col(path_col).alias("path"), F.col(text_col).alias("text"))
    terms = sorted({t for text in [*(text for _, text in notices), *texts.values()] for t in _terms(text)})
    known = Notices(notices, texts, term_weights(files, terms), least)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in groups(batches):
            rows = zip(batch.column("path").to_pylist(), batch.column("text").to_pylist())
            score, licence = zip(*((known.whole if re.match(LICENCE_FILE, (path or "").rpartition("/")[2]) else known.best)(
                text or "") for path, text in rows))
            yield pa.record_batch({"path": batch.column("path"), "license": pa.array(licence, pa.string()),
                                   "score": pa.array(score, pa.float64())})

    folder = new_scratch_dir(files.sparkSession, "licences")
    files.mapInArrow(scan, "path string, license string, score double").write.parquet(f"{folder}/own")
    own = files.sparkSession.read.parquet(f"{folder}/own").withColumn(
        "folder", F.regexp_replace("path", "/?[^/]*$", ""))

    named = F.regexp_extract("path", "[^/]*$", 0).rlike(LICENCE_FILE)
    holders = own.where(named & F.col("license").isNotNull()).groupBy(F.col("folder").alias("above")).agg(
        F.min(F.struct((-F.col("score")).alias("rank"), "path", "license")).alias("held"))
    levels = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(levels)), lambda n: F.struct(
        n.alias("depth"), F.array_join(F.slice(levels, 1, n), "/").alias("above")))
    nearest = (own.where("license is null").select("folder").distinct().select("folder", F.inline(above))
               .join(holders, "above").groupBy("folder").agg(F.max(F.struct("depth", "held")).alias("nearest")))
    held = F.when(F.col("license").isNull(), F.col("nearest.held"))
    return own.join(nearest, "folder", "left").select(
        "path", F.coalesce("license", held["license"]).alias("license"), F.coalesce(-held["rank"], F.col("score")).alias("score"),
        held["path"].alias("inherited_from"))
