"""Text operators against plain versions, on small rows made up for the tests."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import pytest
from tokenizers import Tokenizer

from paperlane.llm import repeats
from paperlane.llm.components import components
from paperlane.llm.decontaminate import contaminated
from paperlane.llm.langid import identify_languages
from paperlane.llm.lengths import at_limits, context_limits, length_quantile
from paperlane.llm.licenses import NOTICES, license_notices, license_texts
from paperlane.llm.overlap import ngram_join
from paperlane.llm.packing import pack_documents
from paperlane.llm.ppm import score_documents
from paperlane.llm.repeats import remove_repeats

SCHEMA = "doc_id long, text string, lang string, component long"
WORDS = "the river of stone and light will carry every small boat past its old harbour before night falls on them all again".split()


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + pick.choice(["", "s", "ing", "ed"]) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    base = prose(1, 120)
    texts = [base, base, base.replace("river", "lake", 1), prose(2, 90) + " " + base[:300], None, "", " \n", "!!!", "Two words", "two WORDS", "é" * 60, "é" * 61]
    return [(k, t, "en", 1) for k, t in enumerate(texts)] + [(0, base, "en", 1), (None, base, None, None), (50, prose(3, 4000), "en", 2)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def word_set(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()


def test_ngram_join_equals_all_pairs(docs, rows):
    sets = {i: word_set(t, 4) for i, t, *_ in rows if i is not None}
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    got = ngram_join(docs, 4, 85).collect()
    assert len(got) == len(rows)
    assert all((r.n_shingles, r.component_id) == (len(sets[r.doc_id]), group[r.doc_id]) for r in got if r.doc_id is not None)
    assert [r.component_id for r in got if r.doc_id is None] == [None]


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(1, 40)] + [(100, 101), (7, 7)], "a long, b long")
    assert {r.node: r.component for r in components(links).collect()} == {k: 1 for k in range(1, 41)} | {100: 100, 101: 100}


def test_repeats_equal_a_plain_search(docs, rows):
    first = {}
    for i, t, *_ in sorted((r for r in rows if r[0] is not None), key=lambda r: r[0]):
        raw = (t or "").encode()
        for p in range(len(raw) - 49):
            first.setdefault(raw[p : p + 50], i)
    want = []
    for i, t, *_ in rows:
        raw = (t or "").encode()
        gone = set() if i is None else {b for p in range(len(raw) - 49) if first[raw[p : p + 50]] < i for b in range(p, p + 50)}
        spans = sum(b - 1 not in gone for b in gone)
        want.append((i, len(raw), len(gone), spans, hashlib.sha256(bytes(c for k, c in enumerate(raw) if k not in gone)).hexdigest()))
    assert sorted(map(tuple, remove_repeats(docs).collect()), key=str) == sorted(want, key=str)
    assert all("�" not in r.kept for r in remove_repeats(docs, with_text=True).collect())


def test_passages_of_frequent_anchors_are_spread_over_tasks(spark, docs, monkeypatch):
    line = "A line that stands in every document, followed by another text. "
    common = spark.createDataFrame([(k, prose(k, 8) + line + prose(k % 7, 3) + prose(k, 8)) for k in range(60)], "doc_id long, text string").repartition(9)
    held = []
    for some in (docs.select("doc_id", "text"), common):
        want = sorted(map(tuple, remove_repeats(some).collect()), key=str)
        with monkeypatch.context() as m:
            m.setattr(repeats, "SORTED_PASSAGES", 2)
            spread = remove_repeats(some)
            assert sorted(map(tuple, spread.collect()), key=str) == want
        held.append("least" in spread._jdf.queryExecution().analyzed().toString())
    assert held[1]


def test_packing_is_gapless_and_exact(docs, rows, tokenizer):
    pieces = pack_documents(docs, tokenizer).collect()
    plain = Tokenizer.from_file(tokenizer)
    left = [(i, [*plain.encode(t or "", add_special_tokens=False).ids, 1]) for i, t, *_ in rows]
    assert sum(p.length for p in pieces) == sum(len(ids) for _, ids in left)
    texts = {(i, len(ids)): ids for i, ids in left}
    for p in pieces:
        ids = texts[p.doc_id, p.doc_tokens][p.start : p.start + p.length]
        assert zlib.crc32(b"".join(x.to_bytes(4, "little") for x in ids)) == p.ids_crc32
    for sequence in {p.sequence_id for p in pieces}:
        end = 0
        for p in sorted((p for p in pieces if p.sequence_id == sequence), key=lambda p: p.offset):
            assert p.offset == end
            end += p.length
        assert end <= 2048


def test_context_limits(docs, rows, tokenizer):
    plain = Tokenizer.from_file(tokenizer)
    sizes = sorted(len(plain.encode(t or "", add_special_tokens=False).ids) for _, t, *_ in rows)
    limits = context_limits(docs, tokenizer)
    assert {r.length: r.tokens_truncated for r in limits.collect()} == {n: sum(min(n, s) for s in sizes) for n in sizes}
    assert {r.limit: r.tokens_truncated for r in at_limits(limits, [5, 130]).collect()} == {n: sum(min(n, s) for s in sizes) for n in (5, 130)}
    assert length_quantile(limits, 0.5) == sizes[-(-len(sizes) // 2) - 1]


def test_scores_favour_what_was_learned(spark, docs, rows):
    got = {r.doc_id: r for r in score_documents(docs, "doc_id <> 1").collect() if r.doc_id is not None}
    assert got[4].n_tokens == 1 and got[4].n_known == 1 and got[1].held_out and not got[0].held_out
    assert got[1].score > got[1].base_score and all(r.score < 0 for r in got.values())
    none = score_documents(docs, "false").where("doc_id = 4").first()
    assert none.train_tokens == 0 and none.score == pytest.approx(-2.40993, abs=1e-4)  # one of 257 symbols


def plain_ppm(texts, text):
    """log10 probability of a text by a dictionary of contexts."""
    follow = {}
    symbols = lambda x: [256] * 6 + list((x or "").encode()) + [256]
    for x in map(symbols, texts):
        for at in range(6, len(x)):
            for k in range(7):
                own = follow.setdefault(tuple(x[at - k : at]), {})
                own[x[at]] = own.get(x[at], 0) + 1
    out, x = 0.0, symbols(text)
    for at in range(6, len(x)):
        gone = set()
        for k in range(6, -1, -1):
            seen = {s: n for s, n in follow.get(tuple(x[at - k : at]), {}).items() if s not in gone}
            if x[at] in seen:
                out += math.log10((seen[x[at]] - 0.5) / sum(seen.values()))
                break
            if seen:
                out += math.log10(0.5 * len(seen) / sum(seen.values()))
                gone |= set(seen)
        else:
            out -= math.log10(257 - len(gone))
    return out


@pytest.mark.parametrize("share", [1, 2000, 1 << 24])
def test_scores_equal_a_plain_model_whatever_is_sent_to_tasks(docs, rows, share, monkeypatch):
    monkeypatch.setattr("paperlane.llm.ppm.ASKED", 1000)
    learned = [t for i, t, *_ in rows if i is not None and i % 3 != 1]
    words = Counter(w for t in learned for w in [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), None])
    got = score_documents(docs, "doc_id % 3 <> 1", share, share).collect()
    assert len(got) == len(rows)
    texts = {i: t for i, t, *_ in rows}
    for r in got:
        own = [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), texts[r.doc_id] or "")), None]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in words for w in own), words.total())
        assert r.base_score == pytest.approx(sum(math.log10((words[w] + 1) / (words.total() + len(words) + 1)) for w in own))
        assert r.score == pytest.approx(plain_ppm(learned, texts[r.doc_id]))


def test_leaks_are_found_with_changed_words(spark):
    item = prose(9, 40)
    changed = item.split()
    changed[5], changed[20], changed[33] = "x", "y", "z"
    docs = spark.createDataFrame([(1, prose(5, 50) + " " + item), (2, " ".join(changed)), (3, prose(6, 300)), (4, None), (5, "")], "doc_id long, text string")
    tests = spark.createDataFrame([(7, item, 0), (8, item, 0), (9, "too short", 0), (None, item, 0), (10, None, 0)], "item_id long, text string, doc_id int")
    assert {(r.doc_id, r.item_id) for r in contaminated(docs, tests).collect()} == {(1, 7), (2, 7)}
    assert contaminated(docs, tests.limit(0)).count() == 0


def test_long_excerpts_of_longer_items_are_leaks(spark):
    item = [f"w{k}" for k in range(300)]
    pieces = " and ".join(" ".join(item[k : k + 10]) for k in (200, 100, 0))
    texts = [prose(5, 50) + " " + " ".join(item[100:250]) + " " + prose(6, 50), " ".join(item[270:]), " ".join(item[40:52]), pieces]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    tests = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    assert {(r.doc_id, r.held_words) for r in contaminated(docs, tests).collect()} == {(0, 150), (1, 30)}


def test_short_leaks_are_found_with_any_word_changed(spark):
    items = {n: [f"w{n}x{k}" for k in range(n)] for n in (5, 6, 9, 10, 14)}
    texts = [(n, "so “" + " ".join("other" if k == gone else w for k, w in enumerate(item)) + "”, (they) said") for n, item in items.items() for gone in range(n)]
    texts += [(n, " ".join("other" if k in (a, b) else w for k, w in enumerate(item))) for n, item in items.items() if n > 8 for b in range(n) for a in range(b)]
    docs = spark.createDataFrame([(k, t) for k, (_, t) in enumerate(texts)], "doc_id long, text string")
    tests = spark.createDataFrame([(n, " ".join(item) + "?") for n, item in items.items()], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in contaminated(docs, tests).collect()} == {(k, n) for k, (n, _) in enumerate(texts)}


def test_licenses_are_told_apart(spark):
    texts = ["Released under the MIT License.", "x\nThis work is licensed under the GNU General Public License, version 2.\ny", "Take a driving license with you.", None]
    got = license_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {(r.doc_id, r.license) for r in got} == {(0, "MIT"), (1, "GPL-2.0")}


def test_tags_and_several_licenses_in_one_sentence(spark):
    names = [*NOTICES]
    texts = [(f"/* SPDX-License-Identifier: {name} */\nint x;", {name}) for name in names] + [
        ("# SPDX-License-Identifier: MIT OR Apache-2.0", {"MIT", "Apache-2.0"}), ("// SPDX-License-Identifier: GPL-2.0-or-later", {"GPL-2.0"}),
        ("Dual licensed under the MIT License and the Apache License, Version 2.0.", {"MIT", "Apache-2.0"}), ("SPDX-License-Identifier: Unknown-1.0", set()),
    ]
    got = license_notices(spark.createDataFrame([(k, t) for k, (t, _) in enumerate(texts)], "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.license) for r in got) == sorted((k, name) for k, (_, found) in enumerate(texts) for name in found)


def test_license_texts_and_wrapped_notices(spark):
    texts = license_texts()
    rows = [(name, f"{prose(1, 30)}\n\nCopyright (c) 2020 Ada Example\n\n{text}\n{prose(2, 30)}") for name, text in texts.items()]
    rows += [("MIT", " ".join(texts["MIT"].split())), ("Apache-2.0", "x\nLicensed under the Apache License,\nVersion 2.0\ny"), ("GPL-2.0", "Released\nunder the GPL version 2.")]
    docs = spark.createDataFrame([(k, t) for k, (_, t) in enumerate(rows)], "doc_id long, text string")
    assert {(r.doc_id, r.license) for r in license_notices(docs).collect()} == {(k, name) for k, (name, _) in enumerate(rows)}


def test_languages_of_held_out_texts(spark):
    # Two made-up languages with their own letters and endings.
    rows = [(k, prose(k, 40) if k % 2 else prose(k, 40).replace("e", "ö").replace("th", "sz"), "ab"[k % 2], 0) for k in range(80)]
    docs = spark.createDataFrame(rows + [(90, None, "a", 0), (91, "12 34", "b", 0)], SCHEMA)
    got = {r.doc_id: r for r in identify_languages(docs, "doc_id < 60").collect()}
    assert all(got[k].lang_pred == "ab"[k % 2] and 0.5 < got[k].score <= 1 for k in range(60, 80))
    assert got[90].lang_pred == got[91].lang_pred == "und"


def test_empty_tables(spark, tokenizer):
    none = spark.createDataFrame([], SCHEMA)
    for result in (ngram_join(none), remove_repeats(none), pack_documents(none, tokenizer), context_limits(none, tokenizer), score_documents(none, "true"), license_notices(none), identify_languages(none, "true")):
        assert result.count() == 0
