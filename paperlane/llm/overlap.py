"""N-gram Jaccard join: which documents share most of their word n-grams.

Documents and their distinct n-grams form a sparse incidence matrix.  The
join multiplies it by its transpose, but only where a pair can still reach
the wanted similarity:

1. Equal n-gram sets are merged first, so thousands of copies are one row.
2. N-grams are ordered from rare to common by a fixed-size table of counts.
   Two sets of similarity t share one of the first (1-t)*size+1 n-grams in any
   common order; only this part of the matrix is multiplied to find candidates.
3. A candidate is dropped when the places of the shared n-gram in both sets
   leave too few n-grams for the overlap that the sizes demand.
4. The overlap of the others is added up block by block over ranges of n-gram
   hashes.  A pair goes as soon as what is left can't reach that overlap.

Among documents that share an n-gram, each is first compared with one leader.
What is still in different groups after that is compared in full, so no link
between groups is lost while large families of near copies never form all
their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperlane.llm.bytetext import grams, slices, word_hashes
from paperlane.llm.components import components
from paperlane.llm.counting import counted
from paperlane.llm.storage import written

COUNT_BITS = 22
#: Ends of the blocks of n-gram hashes in which overlaps are counted one by one; the last is open.
EDGES = np.arange(1, 4, dtype=np.uint64) << np.uint64(62)


def _sets(batch: pa.RecordBatch, words: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Rows of a batch with the sorted distinct n-gram hashes of each text."""
    for rows, data, offsets in slices(batch, "text"):
        hashes, runs = grams(*word_hashes(data, offsets), words)
        yield rows, [np.unique(x) for x in np.split(hashes, np.cumsum(runs)[:-1])]


def gram_counts(docs: DataFrame, words: int) -> np.ndarray:
    """How common n-grams are, as 4 MB of logarithmic counts by hash, whatever the corpus size.

    The counts only order n-grams; the join is exact with any order.
    """

    def add(table: np.ndarray, batch: pa.RecordBatch) -> None:
        for _, sets in _sets(batch, words):
            table += np.bincount((np.concatenate(sets) >> np.uint64(64 - COUNT_BITS)).astype(np.int64), minlength=len(table))

    return (np.log2(counted(docs.select("text"), 1 << COUNT_BITS, add) + 1.0) * 6).astype(np.uint8)


def signatures(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """(doc_id, n_shingles, mark, size, firsts): a set's fingerprint and its first n-grams from rare to common."""
    common = docs.sparkSession.sparkContext.broadcast(gram_counts(docs, words))

    def sign(batches):
        table = common.value
        for batch in batches:
            for rows, sets in _sets(batch, words):
                firsts = []
                for own in sets:
                    order = (table[(own >> np.uint64(64 - COUNT_BITS)).astype(np.int64)].astype(np.uint64) << np.uint64(56)) | (own >> np.uint64(8))
                    keep = len(own) - -(-percent * len(own) // 100) + 1 if len(own) else 0
                    firsts.append(own[np.argsort(order, kind="stable")[:keep]].view(np.int64))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": rows["doc_id"],
                    "n_shingles": pa.array([len(x) for x in sets], pa.int64()),
                    "mark": pa.array([xxhash.xxh3_128_digest(x.tobytes()) for x in sets], pa.binary()),
                    "firsts": pa.array(firsts, pa.list_(pa.int64())),
                })

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sign, "doc_id long, n_shingles long, mark binary, firsts array<long>")


def reaches(one: np.ndarray, two: np.ndarray, need: int) -> bool:
    """Whether two sorted sets share ``need`` n-grams; counts range by range of hashes until the rest can't reach it."""
    ends = [np.append(np.searchsorted(x, EDGES), len(x)) for x in (one, two)]
    both = i = j = 0
    for to_i, to_j in zip(*ends):
        if both + min(len(one) - i, len(two) - j) < need:
            return False
        both += len(np.intersect1d(one[i:to_i], two[j:to_j], assume_unique=True))
        i, j = to_i, to_j
    return both >= need


def _linked(pairs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Those pairs (a, na, b, nb) whose counted overlap reaches the similarity.

    Texts travel to the pairs, as their n-grams take several times the room;
    a batch makes the n-grams of each of its documents once.
    """

    def rows_of(batch: pa.RecordBatch, side: str) -> tuple[list[np.ndarray], np.ndarray]:
        _, first, which = np.unique(batch[side].to_numpy(), return_index=True, return_inverse=True)
        texts = pa.RecordBatch.from_pydict({"text": batch[f"text_{side}"].take(pa.array(first))})
        return [own for _, sets in _sets(texts, words) for own in sets], which

    def count(batches):
        for batch in batches:
            (one, at_one), (two, at_two) = rows_of(batch, "a"), rows_of(batch, "b")
            sizes = batch["na"].to_numpy() + batch["nb"].to_numpy()
            needs = -(-percent * sizes // (100 + percent))
            keep = [reaches(one[i], two[j], need) for i, j, need in zip(at_one, at_two, needs)]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    pairs = written(pairs, "pairs")
    # Written first, so that Spark knows its size when it chooses how to join the texts.
    asked = written(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "asked")
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(asked, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    one, two = (texts.select(F.col("doc_id").alias(x), F.col("text").alias(f"text_{x}")) for x in ("a", "b"))
    return pairs.join(one, "a").join(two, "b").select("a", "na", "b", "nb", "text_a", "text_b").mapInArrow(count, "a long, b long")


def ngram_join(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every row of ``docs`` (doc_id, text).

    Two documents link when their sets of distinct word n-grams have a Jaccard
    similarity of ``percent`` / 100 or more; component_id is the smallest
    doc_id that links reach.  A text of fewer words is one n-gram.  A null,
    empty or blank text has no n-grams and links with nothing.  A null doc_id
    has a null component, and repeated rows give repeated results.  Other
    columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    signed = written(signatures(docs, words, percent), "signatures")
    known = signed.where("n_shingles > 0 and doc_id is not null")
    # One document stands for all that have the same set.
    distinct = known.groupBy("mark").agg(F.min("doc_id").alias("doc"), F.min_by(F.struct("n_shingles", "firsts"), "doc_id").alias("set"))
    distinct = written(distinct.select("mark", "doc", F.col("set.n_shingles").alias("n"), F.col("set.firsts").alias("firsts")), "sets")
    postings = distinct.select("doc", "n", F.posexplode("firsts").alias("at", "gram"))
    shared = postings.groupBy("gram").count().where("count > 1").select("gram")
    live = written(postings.join(shared, "gram"), "postings")

    # An overlap of at least this share of both sizes is needed; what stands before the shared n-gram is not in it.
    possible = f"least(na - ata, nb - atb) * {100 + percent} >= {percent} * (na + nb)"
    end = lambda side: [F.col("doc").alias(side), F.col("n").alias(f"n{side}"), F.col("at").alias(f"at{side}")]
    leader = live.groupBy("gram").agg(F.min(F.struct("at", "n", "doc")).alias("first"))
    led = live.select("gram", *end("a")).join(leader.select("gram", *[F.col(f"first.{x}").alias(y) for x, y in (("doc", "b"), ("n", "nb"), ("at", "atb"))]), "gram")
    pairs = led.where("a <> b").where(possible).select("a", "na", "b", "nb").distinct()
    links = written(_linked(pairs, docs, words, percent), "links")

    groups = components(links).withColumnRenamed("node", "doc")
    placed = written(live.join(groups, "doc", "left").withColumn("component", F.coalesce("component", "doc")), "placed")
    first = placed.groupBy("gram").agg(F.min(F.struct("at", "n", "doc", "component")).alias("first")).select("gram", F.col("first.component").alias("main"))
    outside = placed.join(first, "gram").where("component <> main").select("gram", *end("a"), F.col("component").alias("ca"))
    rest = outside.join(placed.select("gram", *end("b"), F.col("component").alias("cb")), "gram").where("ca <> cb").where(possible)
    more = _linked(rest.select("a", "na", "b", "nb").distinct(), docs, words, percent)

    groups = components(groups.select(F.col("doc").alias("a"), F.col("component").alias("b")).unionByName(more)).withColumnRenamed("node", "doc")
    classes = distinct.select("mark", "doc").join(groups, "doc", "left").select("mark", F.coalesce("component", "doc").alias("class"))
    return signed.select("doc_id", "n_shingles", "mark").join(classes, "mark", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.when(F.col("n_shingles") > 0, F.col("class")).otherwise(F.col("doc_id"))).alias("component_id"),
    )
