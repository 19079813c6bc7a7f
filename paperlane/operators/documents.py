"""Inbox ingestion, parsing and document excerpts.

Files arrive as rows of (path, modification_time, length, content), the
shape of Spark's ``binaryFile`` source.  Ingestion accepts PDF names in any
letter case, keeps one file per document id and records how many sources
carried it; parsing decodes the text layer (UTF-8, pages separated by form
feeds) entirely with built-in expressions and turns unreadable files into
error rows rather than failures.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperlane.functions.values import in_list

# Accepted file names: ends in .pdf, any letter case.
PDF_NAME = r"(?i)\.pdf$"
PAGE_BREAK = "\x0c"


def file_name(path_col):
    return F.regexp_extract(path_col, r"([^/]*)$", 1)


def document_id(path_col):
    """A document's id: its file name without the extension."""
    return F.regexp_replace(file_name(path_col), PDF_NAME, "")


def accepted_files(inbox: DataFrame, with_content: bool = True, only: DataFrame | None = None) -> DataFrame:
    """One row per document id with the winning file's content.

    A file is accepted when its path ends in .pdf (any case).  Exact repeated
    listings count once.  When one id comes from several paths, the latest
    modification time wins, then the greatest path.  ``max_by`` inside the
    aggregation is combined map-side, so a document listed many times costs
    one partial row per partition.  Without ``with_content`` only file
    metadata is read from the scan.  ``only`` (doc_id) names the documents
    wanted; files of others are dropped before the aggregation.
    """
    fields = ["filename", "path", "modification_time", "length"] + (["content"] if with_content else [])
    files = (
        inbox.filter(F.col("path").rlike(PDF_NAME))
        .withColumn("filename", file_name(F.col("path")))
        .withColumn("doc_id", document_id(F.col("path")))
    )
    if only is not None:
        files = files.join(only, "doc_id", "left_semi")
    winner = F.max_by(F.struct(*fields), F.struct("modification_time", "path"))
    return files.groupBy("doc_id").agg(
        winner.alias("w"), F.count_distinct("path").cast("int").alias("n_sources")
    ).select(
        "doc_id",
        "w.filename",
        "w.path",
        "w.modification_time",
        "w.length",
        "n_sources",
        *(["w.content"] if with_content else []),
    )


def ingest_inbox(inbox: DataFrame) -> DataFrame:
    """The run's document snapshot: one row per accepted document id, no content."""
    return accepted_files(inbox, with_content=False)


def skipped_files(inbox: DataFrame) -> DataFrame:
    """Listed files that are not PDFs (reported, never processed)."""
    return (
        inbox.filter(~F.col("path").rlike(PDF_NAME))
        .select("path", "modification_time", "length")
        .dropDuplicates(["path", "modification_time"])
    )


def parse_documents(files: DataFrame, decoder=None) -> DataFrame:
    """Bytes to text and pages; unreadable files become error rows.

    Content is decoded as UTF-8.  Empty or invalid content gives NULL text
    and pages and a ``parse_error``; otherwise ``n_pages`` counts the
    form-feed separated pages and ``page_lengths`` their lengths in
    characters.  By default no Python runs: validation and decoding are JVM
    expressions.  ``decoder`` (bytes -> text or None) plugs in a codec for
    other formats; it runs once per Arrow batch of files, and a file it
    cannot read, or that raises, becomes an error row.
    """
    if decoder is not None:
        files = decode_with(files, decoder)
    raw = F.col("content").cast("string")
    ok = (F.length("content") > 0) & F.is_valid_utf8(raw)
    error = (
        F.when(F.col("content").isNull() | (F.length("content") == 0), F.lit("empty file"))
        .when(~F.is_valid_utf8(raw), F.lit("content is not valid UTF-8"))
    )
    text = F.when(ok, raw)
    pages = F.split(text, PAGE_BREAK, -1)
    return files.select(
        "doc_id",
        text.alias("text"),
        F.when(ok, F.size(pages)).cast("int").alias("n_pages"),
        F.when(ok, F.transform(pages, lambda p: F.char_length(p))).alias("page_lengths"),
        F.when(~ok, error).alias("parse_error"),
    )


def page_counts(inbox: DataFrame) -> DataFrame:
    """(doc_id, n_pages) as parse_documents counts them; contents are counted where they are read and never shuffled."""
    files = inbox.filter(F.col("path").rlike(PDF_NAME)).withColumn("doc_id", F.struct(document_id(F.col("path")).alias("doc_id"), "modification_time", "path"))
    counted = parse_documents(files).select("doc_id.*", "n_pages")
    return counted.groupBy("doc_id").agg(F.max_by("n_pages", F.struct("modification_time", "path")).alias("n_pages"))


#: Notices that every page of an issued file must carry, and the pages it may have.
PAGE_NOTICES = ["SYNTHETIC DEMO DATA", "Synthetic demonstration document. Not a real record."]
MOST_PAGES = 2


def check_page_marks(issued: DataFrame, notices: Sequence[str] = PAGE_NOTICES, most_pages: int = MOST_PAGES) -> DataFrame:
    """Issued files with a page that lacks a notice, with too many pages, or that can't be read.

    A notice printed twice on one page doesn't stand for another page.
    Returns issue_id, filename, n_pages, unmarked_pages and problems.
    """
    read = parse_documents(issued.withColumn("doc_id", F.struct("issue_id", "filename")))
    marked = lambda page: F.forall(F.array(*map(F.lit, notices)), lambda notice: page.contains(notice))
    unmarked = F.size(F.filter(F.split("text", PAGE_BREAK, -1), lambda page: ~marked(page)))
    checked = read.withColumn("unmarked_pages", F.when(F.col("text").isNotNull(), unmarked))
    problems = F.array_compact(F.array(
        F.when(F.col("text").isNull(), F.lit("unreadable")), F.when(F.col("unmarked_pages") > 0, F.lit("missing page notice")), F.when(F.col("n_pages") > most_pages, F.lit("page count out of range"))
    ))
    return checked.select("doc_id.*", "n_pages", "unmarked_pages", problems.alias("problems")).filter(F.size("problems") > 0)


def decode_with(files: DataFrame, decoder) -> DataFrame:
    """Replace each file's content by the UTF-8 text ``decoder`` returns
    (empty content when it returns None or raises)."""
    import pandas as pd

    cols = files.columns

    def run(batches):
        for pdf in batches:
            out = []
            for b in pdf["content"]:
                try:
                    text = decoder(bytes(b)) if b is not None else None
                except Exception:
                    text = None
                out.append(text.encode("utf-8") if text is not None else b"")
            yield pdf.assign(content=pd.Series(out, index=pdf.index, dtype=object))

    schema = files.schema
    return files.mapInPandas(run, schema).select(*cols)


def document_pages(parsed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per (doc_id, page) with the page's text; pages are 1-based.

    Columns named in ``keep`` are carried along.
    """
    return parsed.filter(F.col("text").isNotNull()).select(
        "doc_id", *keep, F.posexplode(F.split("text", PAGE_BREAK, -1)).alias("pos", "page_text")
    ).select("doc_id", *keep, (F.col("pos") + 1).cast("int").alias("page"), "page_text")


def document_excerpt(parsed: DataFrame, n: int = 3000) -> DataFrame:
    """First ``n`` characters of each parsed document (3000 to classify or mask,
    3500 to extract, 2200 to advise)."""
    excerpt = F.substring("text", 1, n)
    return parsed.select(
        "doc_id", excerpt.alias("excerpt"), F.char_length(excerpt).cast("int").alias("chars")
    )


def labeled_as(labeled: DataFrame, types: Sequence[str]) -> DataFrame:
    """(doc_id, doc_type) of the documents whose resolved type is in ``types``."""
    return labeled.filter(in_list(F.col("doc_type"), types)).select("doc_id", "doc_type")


def documents_of_type(labeled: DataFrame, parsed: DataFrame, types: Sequence[str]) -> DataFrame:
    """Parsed content of documents whose resolved type is in ``types``.

    The type filter runs before the join so only those documents shuffle.
    """
    return labeled_as(labeled, types).join(parsed.select("doc_id", "text", "n_pages"), "doc_id", "inner")


# ---------------------------------------------------------------- SQL statements
# DuckDB statements of what the ingestion jobs return.

INGEST_INBOX_SQL = r"""
WITH f AS (
  SELECT DISTINCT path, modification_time, length,
         regexp_extract(path, '([^/]*)$', 1) AS filename
  FROM inbox_files WHERE regexp_matches(path, '(?i)\.pdf$')
),
k AS (SELECT *, regexp_replace(filename, '(?i)\.pdf$', '') AS doc_id FROM f)
SELECT doc_id, arg_max(filename, (modification_time, path)) AS filename,
       arg_max(path, (modification_time, path)) AS path, max(modification_time) AS modification_time,
       arg_max(length, (modification_time, path)) AS length, CAST(count(DISTINCT path) AS INTEGER) AS n_sources
FROM k GROUP BY doc_id
"""

DOCUMENT_EXCERPT_SQL = r"""
WITH f AS (
  SELECT *, regexp_replace(regexp_extract(path, '([^/]*)$', 1), '(?i)\.pdf$', '') AS doc_id
  FROM inbox_files WHERE regexp_matches(path, '(?i)\.pdf$')
),
w AS (SELECT doc_id, arg_max(content, (modification_time, path)) AS content FROM f GROUP BY doc_id)
SELECT doc_id, substr(t, 1, 3000) AS excerpt, CAST(length(substr(t, 1, 3000)) AS INTEGER) AS chars
FROM (SELECT doc_id, CASE WHEN octet_length(content) > 0 THEN try(decode(content)) END AS t FROM w)
"""

ACCEPTED_FILES_SQL = r"""
SELECT doc_id, arg_max(content, (modification_time, path)) AS content FROM (
  SELECT *, regexp_replace(regexp_extract(path, '([^/]*)$', 1), '(?i)\.pdf$', '') AS doc_id
  FROM inbox_files WHERE regexp_matches(path, '(?i)\.pdf$')
) GROUP BY doc_id
"""

PARSE_DOCUMENTS_SQL = r"""
WITH w AS (""" + ACCEPTED_FILES_SQL + r"""),
t AS (SELECT doc_id, content, CASE WHEN octet_length(content) > 0 THEN try(decode(content)) END AS text FROM w)
SELECT doc_id, text,
       CAST(CASE WHEN text IS NOT NULL THEN len(string_split(text, chr(12))) END AS INTEGER) AS n_pages,
       CASE WHEN text IS NOT NULL THEN list_transform(string_split(text, chr(12)), lambda p: CAST(length(p) AS INTEGER)) END
         AS page_lengths,
       CASE WHEN content IS NULL OR octet_length(content) = 0 THEN 'empty file'
            WHEN text IS NULL THEN 'content is not valid UTF-8' END AS parse_error
FROM t
"""
