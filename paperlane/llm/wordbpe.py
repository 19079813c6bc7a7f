"""Fast encoding with a word-end BPE tokenizer file.

Such a tokenizer lower-cases and never merges across white space, so a text's
ids are those of its words, one after the other.  Words repeat a lot; each is
encoded once per worker process and then taken from a table.  New words go
through tiktoken with the file's merges, where a marker byte stands for the end
of a word.  Words with characters that this shortcut can't carry go through the
tokenizer itself, so the ids are always the tokenizer's own.
"""

from __future__ import annotations

import json
import os
import unicodedata
from functools import lru_cache

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

from paperlane.llm.bytetext import SPACE, hashes_at, word_starts

END = b"\x01"
#: Words that the shortcut can't carry: with the marker or other controls, wider white space, or special tokens.
UNUSUAL = regex.compile(r"[\x00-\x1f]|[^\S ]|<\|")
#: Distinct words that a process keeps before it starts its table afresh.
KEPT_WORDS = 2_000_000
TABLE_BITS = 23


def _byte_letters() -> dict[str, int]:
    """The printable letters that stand for the 256 bytes in byte-level vocabularies."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class WordBpe:
    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocab, letters = spec["model"]["vocab"], _byte_letters()
        split = [x["pattern"]["Regex"] for x in spec["pre_tokenizer"]["pretokenizers"] if x["type"] == "Split"]
        suffix = spec["model"]["end_of_word_suffix"]

        def raw(token: str) -> bytes:
            ends = token.endswith(suffix)
            return bytes(letters[c] for c in token.removesuffix(suffix)) + END * ends

        # A last byte first takes up its marker; then the file's merges hold, in their order.
        tokens = [*letters, *(c + suffix for c in letters)]
        for pair in spec["model"]["merges"]:
            tokens.append("".join(pair if isinstance(pair, list) else pair.split(" ")))
        ranks: dict[bytes, int] = {}
        for rank, token in enumerate(tokens):
            ranks.setdefault(raw(token), rank)
        self.ids = np.array([vocab[t] for t in tokens], np.uint32)
        self.space = ranks[b" "]
        self.bpe = tiktoken.Encoding(os.path.basename(path), pat_str=r"[^\x01 ]+\x01| ", mergeable_ranks=ranks, special_tokens={})
        self.words = regex.compile(split[0])
        self._fresh()

    def _fresh(self, room: int = KEPT_WORDS) -> None:
        """Forget all words and make room for this many."""
        self.room = max(room, KEPT_WORDS)
        self.table = np.zeros(1 << TABLE_BITS, np.int32)  # the word that holds a slot; 0 is nobody
        self.hashes = np.zeros(self.room + 1, np.uint64)
        self.edges = np.zeros(self.room + 2, np.int64)
        self.pool = np.zeros(1 << 20, np.uint32)
        self.known = 1
        self.others = np.zeros(0, np.uint64), np.zeros(0, np.int64)  # words that found their slot taken

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each word, or 0."""
        at = self.table[hashes >> np.uint64(64 - TABLE_BITS)].astype(np.int64)
        rest = np.flatnonzero(self.hashes[at] != hashes)
        if len(rest):
            keys, numbers = self.others
            near = np.minimum(np.searchsorted(keys, hashes[rest]), len(keys) - 1)
            at[rest] = np.where(keys[near] == hashes[rest], numbers[near], 0) if len(keys) else 0
        return at

    def _ids(self, words: bytes) -> tuple[np.ndarray, np.ndarray]:
        """(ids, number of ids of each word) of words with a space between."""
        text = words.decode("utf-8", "replace")
        odd = {k: w for k, w in enumerate(text.split(" ")) if UNUSUAL.search(w)} if UNUSUAL.search(text) else {}
        if odd:
            text = " ".join("" if k in odd else w for k, w in enumerate(text.split(" ")))
        plain = unicodedata.normalize("NFC", text).replace("\u03a3", "\u03c3").lower()
        ranks = np.array(self.bpe.encode_ordinary(self.words.sub("\\g<0>\x01", plain)), np.int64)
        apart = np.flatnonzero(ranks == self.space)
        sizes = np.diff(np.concatenate([[-1], apart, [len(ranks)]])) - 1
        ids = self.ids[np.delete(ranks, apart)]
        if odd:
            parts = np.split(ids, np.cumsum(sizes)[:-1])
            for k, word in odd.items():
                parts[k] = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, np.uint32)
            ids, sizes = np.concatenate(parts), np.array([len(x) for x in parts])
        return ids, sizes

    def _learn(self, data: np.ndarray, begins: np.ndarray, hashes: np.ndarray) -> None:
        """Encode new distinct words, which begin at these places, and keep their ids."""
        ends = begins + 1
        open_ = np.arange(len(begins))
        while len(open_):
            open_ = open_[ends[open_] < len(data)]
            open_ = open_[~SPACE[data[ends[open_]]]]
            ends[open_] += 1
        sizes = ends - begins + 1
        last = np.cumsum(sizes)
        joined = data[np.minimum(np.arange(last[-1]) + np.repeat(begins - last + sizes, sizes), len(data) - 1)]
        joined[last - 1] = 0x20
        ids, counts = self._ids(joined[:-1].tobytes())
        first, start = self.known, self.edges[self.known]
        numbers = np.arange(first, first + len(hashes))
        self.known += len(hashes)
        while len(self.pool) < start + len(ids):
            self.pool = np.concatenate([self.pool, np.zeros_like(self.pool)])
        self.pool[start : start + len(ids)] = ids
        self.edges[first + 1 : self.known + 1] = start + np.cumsum(counts)
        self.hashes[numbers] = hashes
        slot = hashes >> np.uint64(64 - TABLE_BITS)
        free = self.table[slot] == 0
        self.table[slot[free]] = numbers[free]
        late = self.table[slot] != numbers
        keys, held = np.concatenate([self.others[0], hashes[late]]), np.concatenate([self.others[1], numbers[late]])
        order = np.argsort(keys)
        self.others = keys[order], held[order]

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts in a row, number of ids of each text); text i is data[offsets[i]:offsets[i+1]]."""
        # A word ends at the next text's start too, so texts are set apart by a space.
        gaps = np.arange(len(offsets))
        apart = np.full(len(data) + len(offsets), 0x20, np.uint8)
        apart[np.arange(len(data)) + np.repeat(gaps[:-1], np.diff(offsets))] = data
        begins, counts = word_starts(apart, offsets + gaps)
        hashes = hashes_at(apart, begins)
        at = self._find(hashes)
        missing = np.flatnonzero(at == 0)
        if len(missing):
            new, first = np.unique(hashes[missing], return_index=True)
            if self.known + len(new) > self.room:
                missing = np.arange(len(hashes))
                new, first = np.unique(hashes, return_index=True)
                self._fresh(len(new) + 1)
            self._learn(apart, begins[missing[first]], new)
            at[missing] = self._find(hashes[missing])
        start = self.edges[at]
        size = self.edges[at + 1] - start
        ends = np.cumsum(size)
        ids = self.pool[np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - ends + size, size)]
        return ids, np.diff(np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(counts)])])


@lru_cache(maxsize=2)
def word_bpe(path: str) -> WordBpe:
    """The encoder of a tokenizer file, made once per process."""
    return WordBpe(path)
