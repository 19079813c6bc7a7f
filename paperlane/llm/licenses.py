"""License notices in documents, found by conditional compression.

A notice compresses to almost nothing once the compressor knows the license's
own wording.  Each candidate passage is compressed alone and then with each
template as zstandard raw dictionary; the template that saves most is the likely
license.  The winner is confirmed by the exact differences in wording: the words
that tell licenses apart (names and version numbers) must all be there.

Whole license texts are found in the same way, in blocks of neighbouring lines,
and confirmed by the runs of words that a block shares with the license.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Mapping
from difflib import SequenceMatcher
from functools import lru_cache
from importlib.resources import files

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Usual one-sentence notices by SPDX identifier.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.", "This project is released under the Apache 2.0 license."],
    "MIT": ["Released under the MIT License.", "This software is licensed under the MIT License."],
    "BSD-3-Clause": ["Licensed under the BSD 3-Clause License.", "Released under the new BSD License."],
    "BSD-2-Clause": ["Licensed under the BSD 2-Clause License.", "Released under the simplified BSD License."],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2.", "Released under the GPL version 2."],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3.", "Released under the GPL version 3."],
    "LGPL-3.0": ["This work is licensed under the GNU Lesser General Public License, version 3."],
    "AGPL-3.0": ["This work is licensed under the GNU Affero General Public License, version 3."],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "CC0-1.0": ["This work has been dedicated to the public domain under CC0 1.0."],
}
#: The one-line tag that source files carry, before the identifier.
TAG = "SPDX-License-Identifier: "
#: A passage with none of these can't be a notice.
CUE = r"(?i)licen[sc]e|released\s+under|subject\s+to\s+the\s+terms|public\s+domain|redistribution\s+and\s+use"
#: Words of a notice that say nothing about which license it is.
COMMON_WORDS = frozenset("a an the this that is are has been to of under and or in by for with work software project program code source form released licensed license dedicated subject terms version v new international public spdx identifier".split())
WORDS = re.compile(r"\w+(?:\.\d+)*")
PASSAGES = re.compile(r"[\r\n\f]+|(?<=[.!?])\s+(?=[A-Z])")
#: Neighbouring lines that a wrapped notice may take, as places around the line with the cue.
WRAPPED = ((0, 1), (-1, 0), (-1, 1), (0, 2), (-2, 0))
#: Words in a run, and the part of a license's runs that a block must hold.
RUN, HELD = 5, 0.8
#: Part of its size that a piece of a license text saves at least.
SAVED = 0.4


class Templates:
    """The notices as compression dictionaries."""

    def __init__(self, notices: Mapping[str, list[str]]):
        self.plain = zstandard.ZstdCompressor(level=3, write_content_size=False)
        self.all = []
        for name, texts in notices.items():
            for text in (*texts, TAG + name):
                known = zstandard.ZstdCompressionDict(text.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
                words = WORDS.findall(text.lower())
                self.all.append((name, zstandard.ZstdCompressor(level=3, dict_data=known, write_content_size=False, write_dict_id=False), words))

    def match(self, passage: str) -> list[tuple[str, float, list[str], list[str]]]:
        """(license, part of the size saved, template words that are missing, other words within the notice) of each license named.

        Once a license is found, its name is cut out and the rest is compared again.
        """
        found = []
        while best := self._likeliest(passage):
            *notice, (start, end) = best
            found.append(tuple(notice))
            passage = passage[:start] + passage[end:]
        return found

    def _likeliest(self, passage: str) -> tuple[str, float, list[str], list[str], tuple[int, int]] | None:
        """The license that fits best, with the place of its name in the passage."""
        raw = passage.encode()
        alone = len(self.plain.compress(raw))
        ranked = sorted(((1 - len(c.compress(raw)) / alone, name, words) for name, c, words in self.all), key=lambda x: (-x[0], x[1]))
        places = list(WORDS.finditer(passage))
        own = [m[0].lower() for m in places]
        for saved, name, words in ranked:
            same = [b for b in SequenceMatcher(None, own, words, autojunk=False).get_matching_blocks() if b.size]
            if not same:
                continue
            kept = {k for b in same for k in range(b.b, b.b + b.size)}
            held = {k for b in same for k in range(b.a, b.a + b.size)}
            missing = [w for k, w in enumerate(words) if k not in kept]
            extra = [own[k] for k in range(min(held), max(held)) if k not in held]
            if all(w in COMMON_WORDS for w in missing + extra) and len(missing) + len(extra) <= max(1, len(words) // 3):
                told = min(k for k in held if own[k] not in COMMON_WORDS)
                return name, saved, missing, extra, (places[told].start(), places[max(held)].end())
        return None


class WholeTexts:
    """License texts as compression dictionaries."""

    def __init__(self, texts: Mapping[str, str]):
        self.plain = zstandard.ZstdCompressor(level=3, write_content_size=False)
        self.all = {}
        for name, text in texts.items():
            known = zstandard.ZstdCompressionDict(" ".join(text.split()).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(level=3)
            words = WORDS.findall(text.lower())
            self.all[name] = zstandard.ZstdCompressor(level=3, dict_data=known, write_content_size=False, write_dict_id=False), words, self._runs(words)

    @staticmethod
    def _runs(words: list[str]) -> set[tuple[str, ...]]:
        return set(zip(*(words[k:] for k in range(RUN))))

    def likely(self, passage: str) -> tuple[float, str]:
        """(part of the size saved, license) of the text that saves most."""
        raw = passage.encode()
        alone = len(self.plain.compress(raw))
        return max((1 - len(c.compress(raw)) / alone, name) for name, (c, *_) in self.all.items())

    def find(self, parts: list[str], cued: list[int]) -> list[tuple[int, int, tuple]]:
        """(first part, last part, match) of every license text among the parts of a document."""
        found, tried = [], {}
        for k in cued:
            if found and k <= found[-1][1]:
                continue
            saved, name = self.likely(" ".join(parts[k : k + 4])) if self.all else (0, "")
            if saved < SAVED or k < tried.get(name, 0):
                continue
            # The text lies within its own length around the cue.
            words, runs = self.all[name][1:]
            low, high = k, k + 1
            for step in (-1, 1):
                room, at = 1.2 * len(words), k + step
                while room > 0 and (found[-1][1] if found else -1) < at < len(parts):
                    room -= len(WORDS.findall(parts[at]))
                    low, high, at = min(low, at), max(high, at + 1), at + step
            own = [WORDS.findall(x.lower()) for x in parts[low:high]]
            line = [n for n, x in enumerate(own) for _ in x]
            flat = [w for x in own for w in x]
            same = [n for n, run in enumerate(zip(*(flat[j:] for j in range(RUN)))) if run in runs]
            if same:
                first, last = line[same[0]], line[same[-1] + RUN - 1]
                flat = [w for x in own[first : last + 1] for w in x]
                held = self._runs(flat)
                fits = [(2 * len(held & r) / (len(held) + len(r)), n) for n, (_, _, r) in self.all.items() if len(held & r) >= HELD * len(r)]
                if fits:
                    name = max(fits)[1]
                    words = self.all[name][1]
                    missing, extra = (sorted((Counter(a) - Counter(b)).elements()) for a, b in ((words, flat), (flat, words)))
                    # The Affero license differs from the GNU one in few other words.
                    if "affero" not in extra:
                        block = " ".join(parts[low + first : low + last + 1])
                        saved = 1 - len(self.all[name][0].compress(block.encode())) / len(self.plain.compress(block.encode()))
                        found.append((low + first, low + last, (block, name, saved, missing, extra)))
                        continue
            tried[name] = high
        return found


def license_texts() -> dict[str, str]:
    """The whole license texts that come with the library, by SPDX identifier."""
    return {f.name.removesuffix(".txt"): f.read_text("utf-8") for f in files("paperlane.llm").joinpath("license_texts").iterdir()}


def license_notices(docs: DataFrame, notices: Mapping[str, list[str]] = NOTICES, cue: str = CUE) -> DataFrame:
    """The license notices, identifier tags and license texts in the whole texts of ``docs`` (doc_id, text).

    Returns one row per document and notice: doc_id, license, passage (the line
    or sentence, or the joined lines of a wrapped notice or a license text), saved (the part of its compressed size that the template
    saves), missing and extra (words that differ from the template) and times.
    Passages are lines and sentences that match ``cue``.  Documents without a
    notice, and null or empty texts, have no row.  Repeated rows give one.
    """
    notices = {k: list(v) for k, v in notices.items()}
    texts = license_texts()

    def scan(batches):
        templates = Templates(notices)
        match = lru_cache(maxsize=100_000)(templates.match)
        whole = WholeTexts(texts)
        likely = re.compile(cue)
        for batch in batches:
            out = []
            for row, text in enumerate(batch["text"].to_pylist()):
                breaks = [m.span() for m in PASSAGES.finditer(text)]
                starts = [0, *(b for _, b in breaks)]
                parts = [text[a:b].strip() for a, b in zip(starts, [*(a for a, _ in breaks), len(text)])]
                cued = sorted({bisect_right(starts, m.start()) - 1 for m in likely.finditer(text)})
                used = set()
                for first, last, found in whole.find(parts, cued):
                    used.update(range(first, last + 1))
                    out.append((row, *found))
                alone = {k: found for k in cued if k not in used and (found := match(parts[k]))}
                out.extend((row, parts[k], *notice) for k, found in alone.items() for notice in found)
                used.update(alone)
                # Only line breaks are joined; sentences of one line stand for themselves.
                wraps = [False, *(text[a:b].strip(" \t") in ("\n", "\r\n", "\r") for a, b in breaks)]
                for k in cued:
                    for before, after in WRAPPED:
                        lines = range(k + before, k + after + 1)
                        if lines[0] >= 0 and lines[-1] < len(parts) and all(wraps[n] for n in lines[1:]) and not used.intersection(lines):
                            passage = " ".join(parts[n] for n in lines)
                            if found := match(passage):
                                out.extend((row, passage, *notice) for notice in found)
                                used.update(lines)
            if out:
                row, passage, name, saved, missing, extra = zip(*out)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch["doc_id"].take(pa.array(row)), "license": name, "passage": passage,
                    "saved": pa.array(saved, pa.float64()), "missing": pa.array(missing, pa.list_(pa.string())), "extra": pa.array(extra, pa.list_(pa.string())),
                })

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, license string, passage string, saved double, missing array<string>, extra array<string>"
    found = docs.select("doc_id", "text").where(F.col("text").rlike(cue)).mapInArrow(scan, schema)
    return found.groupBy("doc_id", "license", "passage", "saved", "missing", "extra").agg(F.count("*").alias("times"))
