"""Inbox sources: a folder of files, a table of listed files, merged folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperlane.operators.documents import file_name

INBOX_SCHEMA = "path STRING, modification_time TIMESTAMP, length BIGINT, content BINARY"


def scan_inbox(spark: SparkSession, path: str, glob: str = "*.[pP][dD][fF]",
               recursive: bool = True) -> DataFrame:
    """Files under ``path`` as rows (path, modification_time, length, content).

    Uses Spark's ``binaryFile`` source; the glob keeps PDF names in any
    letter case.  Note that the source skips empty files and names starting
    with '_' or '.', so it may list fewer files than the folder holds.
    """
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", str(recursive).lower())
        .load(path)
        .select("path", F.col("modificationTime").alias("modification_time"), "length", "content")
    )


# Folder prefixes of the inbox sources, in priority order (later wins).
SOURCE_PREFIXES = [("inbox", "/data/inbox/"), ("upload", "/data/upload/")]


def merge_inboxes(listing: DataFrame, sources=None) -> DataFrame:
    """One file set from several folders; a later source wins a file-name clash.

    Within one source the latest modification time wins, then the greatest
    path.  Only metadata moves: the winner is picked with ``max_by`` over
    (priority, time, path), so content never shuffles.  ``replaced`` tells
    whether another source also had the name.  Sources are not changed.
    """
    sources = sources or SOURCE_PREFIXES
    origin = F.lit(None).cast("string")
    prio = F.lit(None).cast("int")
    for i, (name, prefix) in reversed(list(enumerate(sources))):
        hit = F.col("path").startswith(prefix)
        origin = F.when(hit, F.lit(name)).otherwise(origin)
        prio = F.when(hit, F.lit(i)).otherwise(prio)
    files = listing.select(
        "path", "modification_time", origin.alias("origin"), prio.alias("prio"),
        file_name(F.col("path")).alias("filename"),
    ).filter(F.col("origin").isNotNull())
    winner = F.max_by(F.struct("path", "origin"), F.struct("prio", "modification_time", "path"))
    return files.groupBy("filename").agg(
        winner.alias("w"), F.count_distinct("origin").alias("_origins")
    ).select("filename", "w.path", "w.origin", (F.col("_origins") > 1).alias("replaced"))


def origin_counts(merged: DataFrame) -> DataFrame:
    """Files per origin in a merged file set."""
    return merged.groupBy("origin").agg(F.count(F.lit(1)).alias("files"))
