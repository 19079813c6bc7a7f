"""Language-model scores by prediction by partial matching (PPM).

The model is a trie of byte contexts of up to six bytes with the counts of
the byte that followed.  A byte is predicted from its longest known context.
Where it never followed that context, the model pays for an escape (method D:
each different byte seen there gives up half a count) and asks the next
shorter context, in which the bytes already ruled out are excluded.  Below the
empty context all remaining bytes are equally likely.  Each text ends with an
end symbol, so the scores of all texts add up to one.

The trie is counted over the whole training part, keeps every branch and is
then used unchanged.  It grows with the corpus, so it never travels whole:

1. Every different string of seven symbols is counted once, over all texts.
2. Strings whose contexts end in the same three symbols need the same part of
   the trie.  They meet in one task, which works out each one's probability.
3. Texts are scored in place with the strings that make up at least
   1 / MODEL_SHARE of all; those are never more than MODEL_SHARE.  Texts look up
   their other strings by a join, which no frequent string takes part in.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from paperlane.llm.bytetext import slices, word_hashes
from paperlane.llm.lookup import Lookup
from paperlane.llm.storage import written

ORDER = 6
END = 256
SYMBOLS = 257
#: Rarest string and word, as a part of all strings and words, that is sent to every task.
MODEL_SHARE = 1 << 24
WORD_SHARE = 1 << 20
#: Words share one key space with strings, which never set the highest bit; this alone is the end token.
WORD = np.uint64(1 << 63)
#: Keys that a task holds before it sums them up; if half of them are left then, it passes them on.
HELD_KEYS = 5_000_000
#: Contexts shorter than this are known to every task: at most 257 ** 3 branches.
SHORT = 3
#: Strings whose probabilities a task works out at once, if one part of the trie has no more.
WORKED_KEYS = 1_000_000
#: Most strings that one row asks for; a long text takes several rows.
ASKED = 100_000


def _tail(symbols: int) -> np.uint64:
    """Mask of a key's last symbols."""
    return np.uint64((1 << 9 * symbols) - 1)


def _contexts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(key, first key of each text): nine bits each for the symbols before and the symbol itself."""
    sizes = np.diff(offsets)
    starts = np.concatenate([[0], np.cumsum(sizes + ORDER + 1)])
    symbols = np.full(starts[-1], END, np.uint64)
    symbols[np.arange(len(data)) + np.repeat(starts[:-1] - offsets[:-1] + ORDER, sizes)] = data
    keys = np.zeros(len(symbols) - ORDER, np.uint64)
    for k in range(ORDER + 1):
        keys = (keys << np.uint64(9)) | symbols[k : len(symbols) - ORDER + k]
    own = np.ones(len(keys), bool)
    gaps = starts[1:-1]
    for k in range(ORDER):
        own[gaps - ORDER + k] = False
    return keys[own], starts[:-1] - ORDER * np.arange(len(sizes))



def _summed(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Counts, along the last axis, by distinct key."""
    key, count = np.concatenate(keys), np.concatenate(counts, axis=-1)
    if not len(key):
        return key, count
    order = np.argsort(key, kind="stable")
    key, count = key[order], count[..., order]
    first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
    return key[first], np.add.reduceat(count, first, axis=-1)


class Level:
    """All contexts of one length, with their branches in the order of their keys."""

    def __init__(self, order: int, strings: np.ndarray, counts: np.ndarray, shorter: Level | None):
        self.branch, self.count = _summed([strings & _tail(order + 1)], [counts])
        context = self.branch >> np.uint64(9)
        first = np.flatnonzero(np.concatenate([[True], context[1:] != context[:-1]])) if len(context) else np.zeros(0, np.int64)
        self.context = context[first]
        self.kinds = np.diff(np.append(first, len(context)))
        self.n = np.add.reduceat(self.count, first) if len(first) else self.count
        if shorter and len(first):
            # How often the shorter context was followed by the symbols known here.
            self.known = np.add.reduceat(shorter.count[np.searchsorted(shorter.branch, self.branch & _tail(order))], first)

    @staticmethod
    def find(sorted_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Place of each key, or -1."""
        if not len(sorted_keys):
            return np.full(len(keys), -1)
        at = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
        return np.where(sorted_keys[at] == keys, at, -1)


def levels(strings: np.ndarray, counts: np.ndarray, orders: range, shorter: list[Level]) -> list[Level]:
    """``shorter`` and the levels of ``orders``, counted from the strings of a trie or of a part of it."""
    out = list(shorter)
    for order in orders:
        out.append(Level(order, strings, counts, out[-1] if out else None))
    return out


def log_probabilities(trie: list[Level], keys: np.ndarray) -> np.ndarray:
    """log10 probability of each key's last symbol after the symbols before it."""
    out = np.zeros(len(keys))
    left = np.arange(len(keys))
    longer = np.full(len(keys), -1)  # the context, one symbol longer, that was escaped from
    for order in range(ORDER, -1, -1):
        level = trie[order]
        if not len(left) or not len(level.n):
            continue
        key = keys[left] & _tail(order + 1)
        u = level.find(level.context, key >> np.uint64(9))
        n, kinds = level.n[u].astype(float), level.kinds[u].astype(float)
        escaped = longer[left] >= 0
        if escaped.any():
            n[escaped] -= trie[order + 1].known[longer[left][escaped]]
            kinds[escaped] -= trie[order + 1].kinds[longer[left][escaped]]
        at = level.find(level.branch, key)
        found = at >= 0
        out[left[found]] += np.log10((level.count[at[found]] - 0.5) / n[found])
        escape = (u >= 0) & ~found & (kinds > 0)
        out[left[escape]] += np.log10(0.5 * kinds[escape] / n[escape])
        longer[left] = u
        left = left[~found]
    out[left] -= np.log10(SYMBOLS - len(trie[0].branch))
    return out


def corpus_counts(docs: DataFrame) -> DataFrame:
    """(key, n, others) of ``docs`` (text, learned): how often learned and other texts hold a string or word.

    Words, whose keys are negative, are counted in learned texts only.
    """

    def count(batches):
        held = ([], [])

        def passed_on():
            if held[0]:
                key, (n, others) = _summed(*held)
                for k in range(0, len(key), 100_000):
                    yield pa.RecordBatch.from_pydict({"key": key[k : k + 100_000].view(np.int64), "n": n[k : k + 100_000], "others": others[k : k + 100_000]})
            for x in held:
                x.clear()

        for batch in batches:
            for rows, data, offsets in slices(batch, "text"):
                learned = rows["learned"].to_numpy(zero_copy_only=False)
                words, sizes = word_hashes(data, offsets)
                strings, own = _contexts(data, offsets)[0], np.repeat(learned, np.diff(offsets) + 1)
                ends = np.full(learned.sum(), WORD)
                for keys, kind in ((np.concatenate([strings[own], words[np.repeat(learned, sizes)] | WORD, ends]), 0), (strings[~own], 1)):
                    distinct, n = np.unique(keys, return_counts=True)
                    held[0].append(distinct)
                    held[1].append(np.stack([n * (kind == 0), n * (kind == 1)]))
                if sum(map(len, held[0])) > HELD_KEYS:
                    key, n = _summed(*held)
                    held[0][:], held[1][:] = [key], [n]
                    if len(key) > HELD_KEYS // 2:
                        yield from passed_on()
        yield from passed_on()

    # Tasks have summed their keys already, so another sum before the shuffle would only cost memory.
    counted = docs.select("text", "learned").mapInArrow(count, "key long, n long, others long").repartition("key")
    return counted.groupBy("key").agg(F.sum("n").alias("n"), F.sum("others").alias("others"))


def string_values(counts: DataFrame) -> DataFrame:
    """(key, value, uses): log10 probability of the last symbol of every string in ``counts``."""
    strings = counts.where("key >= 0").select("key", "n", (F.col("n") + F.col("others")).alias("uses"))
    short = strings.where("n > 0").groupBy(F.col("key").bitwiseAND(int(_tail(SHORT))).alias("key")).agg(F.sum("n").alias("n")).toArrow()
    known = counts.sparkSession.sparkContext.broadcast((short["key"].to_numpy().view(np.uint64), short["n"].to_numpy()))

    def part(keys: np.ndarray) -> np.ndarray:
        return (keys >> np.uint64(9)) & _tail(SHORT)

    def work_out(batches):
        shorter = levels(*known.value, range(SHORT), [])

        def valued(keys, n, uses):
            trie = levels(keys[n > 0], n[n > 0], range(SHORT, ORDER + 1), shorter)
            value = log_probabilities(trie, keys)
            for k in range(0, len(keys), 100_000):
                yield pa.RecordBatch.from_pydict({"key": keys[k : k + 100_000].view(np.int64), "value": value[k : k + 100_000], "uses": uses[k : k + 100_000]})

        held, size, most = [], 0, WORKED_KEYS
        for batch in batches:
            held.append([batch["key"].to_numpy().view(np.uint64), batch["n"].to_numpy(), batch["uses"].to_numpy()])
            size += batch.num_rows
            if size > most:
                # The last part of the trie may go on in the next batch.
                keys, n, uses = (np.concatenate(x) for x in zip(*held))
                parts = part(keys)
                cut = len(keys) - int(np.argmax(parts[::-1] != parts[-1])) if parts[0] != parts[-1] else 0
                if cut:
                    yield from valued(keys[:cut], n[:cut], uses[:cut])
                held, size = [[keys[cut:], n[cut:], uses[cut:]]], len(keys) - cut
                most = max(WORKED_KEYS, 2 * size)
        if size:
            yield from valued(*(np.concatenate(x) for x in zip(*held)))

    parts = strings.select("key", "n", "uses", F.shiftrightunsigned("key", 9).bitwiseAND(int(_tail(SHORT))).alias("part"))
    return parts.repartition("part").sortWithinPartitions("part").select("key", "n", "uses").mapInArrow(work_out, "key long, value double, uses long")


def _common(values: DataFrame, total: int, share: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys, in order, and values of those with at least 1 / share of all uses: never more than ``share``."""
    got = values.where(F.col("uses") >= total / share).select("key", "value").toArrow()
    keys = got["key"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    return keys[order], got["value"].to_numpy()[order]


def _sums(table: Lookup, values: np.ndarray, keys: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(number, summed value) of each text's keys in the table; the other keys and each text's number of them."""
    at = table.find(keys)
    found, edges = at >= 0, np.concatenate([[0], np.cumsum(sizes)])
    value = np.zeros(len(keys))
    value[found] = values[at[found]]
    number = np.diff(np.concatenate([[0], np.cumsum(found)])[edges])
    # Summed text by text, so that a text's sum does not depend on its neighbours.
    summed = np.zeros(len(sizes))
    full = sizes > 0
    summed[full] = np.add.reduceat(value, edges[:-1][full]) if full.any() else 0
    return number, summed, keys[~found], sizes - number


def score_documents(docs: DataFrame, training: str, model_share: int = MODEL_SHARE, word_share: int = WORD_SHARE) -> DataFrame:
    """Score every text of ``docs`` (doc_id, text) with a model of those for which ``training`` holds.

    ``training`` is a SQL condition; where it is null, a document is not
    learned from.  Returns per row doc_id, held_out, n_tokens and n_known
    (words and one end token; known ones occur in training), train_tokens,
    base_score (word frequencies with one added to each count) and score, the
    PPM model's log10 probability.  A null text is empty and holds just the
    end token.  Without any training text every symbol is equally likely.
    Repeated rows are each scored; other columns are ignored.  The shares set
    how much is sent to every task and change no result.
    """
    docs = docs.select(F.col("doc_id"), "text", F.coalesce(F.expr(training), F.lit(False)).alias("learned"))
    counts = written(corpus_counts(docs), "counts")
    totals = {r["is_word"]: r for r in counts.groupBy((F.col("key") < 0).alias("is_word")).agg(F.sum(F.col("n") + F.col("others")).alias("uses"), F.count("*").alias("kinds")).collect()}
    tokens, kinds = (totals[True]["uses"], totals[True]["kinds"]) if True in totals else (0, 0)
    symbols = totals[False]["uses"] if False in totals else 0
    strings = written(string_values(counts), "strings")
    words = counts.where("key < 0").select("key", F.log10(F.col("n") + 1).alias("value"), F.col("n").alias("uses"))
    send = docs.sparkSession.sparkContext.broadcast
    often, usual = send(_common(strings, symbols, model_share)), send(_common(words, tokens, word_share))

    def score(batches):
        (keys, chances), (tokens, logs) = often.value, usual.value
        # Spark joins on what is not found here.
        common, known = Lookup(keys, chances), Lookup(tokens, logs)
        for batch in batches:
            for rows, data, offsets in slices(batch, "text"):
                hashes, sizes = word_hashes(data, offsets)
                n_known, base, new, n_new = _sums(known, logs, hashes | WORD, sizes)
                _, total, rare, n_rare = _sums(common, chances, _contexts(data, offsets)[0], np.diff(offsets) + 1)
                yield pa.RecordBatch.from_pydict({
                    "row": rows["row"], "doc_id": rows["doc_id"], "learned": rows["learned"], "n_tokens": pa.array(sizes + 1, pa.int64()),
                    "n_known": n_known, "base": base, "score": total, "keys": pa.nulls(rows.num_rows, pa.list_(pa.int64())),
                })
                for asked, each in ((new, n_new), (rare, n_rare)):
                    # Pieces of a text's keys, none longer than ASKED.
                    pieces = -(-each // ASKED)
                    row = np.repeat(np.arange(len(each)), pieces)
                    nth = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                    ends = np.append((np.cumsum(each) - each)[row] + nth * ASKED, len(asked)).astype(np.int32)
                    yield pa.RecordBatch.from_pydict({
                        "row": rows["row"].take(pa.array(row)), **{x: pa.nulls(len(row), t) for x, t in empty.items()},
                        "keys": pa.ListArray.from_arrays(pa.array(ends), pa.array(asked.view(np.int64))),
                    })

    id_type = docs.schema["doc_id"].dataType
    empty = {"doc_id": to_arrow_type(id_type), "learned": pa.bool_(), "n_tokens": pa.int64(), "n_known": pa.int64(), "base": pa.float64(), "score": pa.float64()}
    schema = f"row long, doc_id {id_type.simpleString()}, learned boolean, n_tokens long, n_known long, base double, score double, keys array<long>"
    scored = written(docs.withColumn("row", F.monotonically_increasing_id()).mapInArrow(score, schema), "scored")
    asked = scored.where("keys is not null").select("row", F.explode("keys").alias("key"))
    is_word = F.col("key") < 0
    found = asked.join(strings.select("key", "value").unionByName(words.select("key", "value")), "key").groupBy("row").agg(
        F.count_if(is_word).alias("more_known"), F.sum(F.when(is_word, F.col("value"))).alias("more_base"), F.sum(F.when(~is_word, F.col("value"))).alias("more_score")
    )
    ends = counts.where(F.col("key") == int(WORD.view(np.int64))).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    end_known, end_log = int(ends > 0), float(np.log10(ends + 1))
    plus = lambda one, more: F.col(one) + F.coalesce(more, F.lit(0))
    return scored.where("keys is null").join(found, "row", "left").select(
        "doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", (plus("n_known", "more_known") + end_known).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (plus("base", "more_base") + end_log - F.col("n_tokens") * float(np.log10(tokens + kinds + 1))).alias("base_score"),
        plus("score", "more_score").alias("score"),
    )
