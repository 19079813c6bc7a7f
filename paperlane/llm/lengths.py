"""Exact token counts of a corpus for every context limit.

Documents are counted by their encoded length.  This histogram is small, and
sums over its rows from the longest length down answer any question about a
limit: how many documents exceed it, how many tokens remain if every document
is cut there, and which share of the documents fits.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paperlane.llm.bytetext import slices
from paperlane.llm.storage import written
from paperlane.llm.wordbpe import word_bpe

#: Lengths in one window of the running sums.
SPAN = 4096


def length_histogram(docs: DataFrame, tokenizer: str) -> DataFrame:
    """(length, documents): how many texts encode to each number of tokens; a null text to none."""

    def measure(batches):
        encoder = word_bpe(tokenizer)
        for batch in batches:
            for _, data, offsets in slices(batch, "text"):
                length, n = np.unique(encoder.encode(data, offsets)[1], return_counts=True)
                yield pa.RecordBatch.from_pydict({"length": length, "documents": n})

    return docs.select("text").mapInArrow(measure, "length long, documents long").groupBy("length").agg(F.sum("documents").alias("documents"))


def context_limits(docs: DataFrame, tokenizer: str) -> DataFrame:
    """One row for each length that occurs in ``docs`` (text), taken as a context limit.

    Returns length, documents (of just this length), documents_longer,
    tokens_longer (all tokens of those), tokens_truncated (of the corpus if all
    documents are cut at this length) and share_fitting (documents not longer,
    as a part of all).  Between two lengths the counts of the lower one hold; see
    ``at_limits``.  Repeated rows count each time.  An empty table has no rows.
    """
    counts = written(length_histogram(docs, tokenizer), "lengths").withColumn("span", F.expr(f"length div {SPAN}"))
    spans = counts.groupBy("span").agg(F.sum("documents").alias("d"), F.sum(F.col("length") * F.col("documents")).alias("t"))
    whole = Window.orderBy(F.desc("span"))  # one row for each SPAN lengths
    spans = spans.select("span", (F.sum("d").over(whole) - F.col("d")).alias("d"), (F.sum("t").over(whole) - F.col("t")).alias("t"))
    total = counts.agg(F.sum("documents").alias("d"), F.sum(F.col("length") * F.col("documents")).alias("t")).first()
    inner = Window.partitionBy("span").orderBy(F.desc("length"))
    tokens = F.col("length") * F.col("documents")
    return (
        counts.join(spans, "span")
        .withColumn("documents_longer", F.col("d") + F.sum("documents").over(inner) - F.col("documents"))
        .withColumn("tokens_longer", F.col("t") + F.sum(tokens).over(inner) - tokens)
        .select(
            "length", "documents", "documents_longer", "tokens_longer",
            (F.lit(total["t"]) - F.col("tokens_longer") + F.col("length") * F.col("documents_longer")).alias("tokens_truncated"),
            (1 - F.col("documents_longer") / F.lit(total["d"])).alias("share_fitting"),
        )
    )


def at_limits(limits: DataFrame, wanted: Sequence[int]) -> DataFrame:
    """(limit, documents_longer, tokens_truncated) for any context limits, from the table of ``context_limits``."""
    asked = limits.select("*", F.explode(F.array(*[F.lit(int(x)) for x in wanted])).alias("limit"))
    longer = F.col("length") > F.col("limit")
    return asked.groupBy("limit").agg(
        F.sum(F.when(longer, F.col("documents")).otherwise(0)).alias("documents_longer"),
        F.sum(F.least("length", "limit") * F.col("documents")).alias("tokens_truncated"),
    )


def length_quantile(limits: DataFrame, share: float) -> int | None:
    """The smallest length that at least this share of all documents doesn't exceed."""
    return limits.where(F.col("share_fitting") >= share).agg(F.min("length")).first()[0]
