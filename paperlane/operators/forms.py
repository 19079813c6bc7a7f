"""Purchase orders and invoices read from their printed text.

A form is a list of lines: captions with a value, and a table of items under a
fixed header.  ``read_lines`` cuts a text once; captions and items are then
looked up in the lines, within each row.  What can't be read stays NULL, and
checks say nothing about it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperlane.functions.values import clean_money, read_iso_date, strip_ws
from paperlane.operators.invoices import SERIAL_PATTERN

ORDER_HEADER = "Item | Qty | Unit price | Amount"
#: Days from an order's date to the day it is needed.
ORDER_DAYS = 21
INVOICE_TITLE = "SUPPLIER INVOICE"


def read_lines(docs: DataFrame) -> DataFrame:
    """Add ``lines``: the trimmed lines of each text; they end at a line feed or a new page."""
    return docs.filter(F.col("text").isNotNull()).withColumn("lines", F.transform(F.split("text", "[\n\f]", -1), strip_ws))


def captioned(caption: str) -> Column:
    """The trimmed value of the first line that begins with this caption; NULL if there is none."""
    first = F.get(F.filter("lines", lambda line: line.startswith(caption)), F.lit(0))
    return strip_ws(F.substr(first, F.lit(len(caption) + 1)))


def table_rows(header: str) -> Column:
    """The cells of each line under this header, up to the first line that is no table row."""
    at = F.array_position("lines", header).cast("int")
    under = F.when(at > 0, F.slice("lines", at + 1, F.size("lines"))).otherwise(F.array().cast("array<string>"))
    end = F.array_position(F.transform(under, lambda line: line.contains("|")), F.lit(False)).cast("int")
    rows = F.slice(under, 1, F.when(end > 0, end - 1).otherwise(F.size(under)))
    return F.transform(rows, lambda row: F.transform(F.split(row, r"\|", -1), strip_ws))


def audit_orders(orders: DataFrame) -> DataFrame:
    """Read each purchase order and name the sums and dates on it that don't add up.

    ``failed`` holds, in this order: line_amount (an item's quantity times its
    price is not its amount), order_total (the amounts don't add up to it; orders
    carry no tax) and need_by (not 21 days after the order date).
    """
    cells = table_rows(ORDER_HEADER)
    item = lambda row: F.struct(
        F.get(row, F.lit(1)).try_cast("decimal(18,0)").alias("qty"), clean_money(F.get(row, F.lit(2))).alias("price"), clean_money(F.get(row, F.lit(3))).alias("amount")
    )
    read = read_lines(orders).select(
        "doc_id",
        captioned("Vendor:").alias("vendor"),
        read_iso_date(captioned("Order date:")).alias("order_date"),
        read_iso_date(captioned("Need by:")).alias("need_by"),
        clean_money(captioned("Order total:")).alias("order_total"),
        F.transform(cells, item).alias("rows"),
    )
    # One unreadable amount makes the sum NULL.
    total = F.aggregate("rows", F.lit(0).cast("decimal(38,2)"), lambda acc, r: (acc + r["amount"]).cast("decimal(38,2)"))
    summed = read.withColumn("items_total", F.when(F.size("rows") > 0, total).try_cast("decimal(18,2)"))
    failed = F.array(
        F.when(F.exists("rows", lambda r: r["qty"] * r["price"] != r["amount"]), F.lit("line_amount")),
        F.when(F.col("order_total") != F.col("items_total"), F.lit("order_total")),
        F.when(F.col("need_by") != F.date_add("order_date", ORDER_DAYS), F.lit("need_by")),
    )
    return summed.select(
        "doc_id", "vendor", "order_date", "need_by", F.size("rows").alias("items"), "items_total", "order_total", F.array_compact(failed).alias("failed")
    )


COMPARED_FIELDS = ["vendor", "invoice_no", "total", "unit_serials"]


def read_invoices(docs: DataFrame, extracted: DataFrame) -> DataFrame:
    """Read issuer, number, total and serials from each supplier invoice and compare them with ``extracted``.

    The vendor is the issuer printed under the title, never the bill-to party.
    ``differs`` names the fields whose extracted value is another one; it is
    NULL for a document without extraction.
    """
    line = lambda k: F.get("lines", F.lit(k))
    serials = F.array_sort(F.array_distinct(F.regexp_extract_all("text", F.lit(SERIAL_PATTERN), 0)))
    printed = read_lines(docs).select(
        "doc_id",
        F.when(line(0) == INVOICE_TITLE, F.nullif(line(1), F.lit(""))).alias("vendor"),
        F.nullif(captioned("Invoice number:"), F.lit("")).alias("invoice_no"),
        clean_money(captioned("Total due:")).alias("total"),
        serials.alias("unit_serials"),
    )
    named = F.regexp_extract_all(F.upper(F.coalesce("unit_serials", F.lit(""))), F.lit(SERIAL_PATTERN), 0)
    hosted = extracted.select("doc_id", F.struct("vendor", "invoice_no", "total", F.array_sort(F.array_distinct(named)).alias("unit_serials")).alias("hosted"))
    differs = F.array_compact(F.array(*[F.when(~F.col(f).eqNullSafe(F.col(f"hosted.{f}")), F.lit(f)) for f in COMPARED_FIELDS]))
    return printed.join(hosted, "doc_id", "left").select("doc_id", *COMPARED_FIELDS, F.when(F.col("hosted").isNotNull(), differs).alias("differs"))


def reading_accuracy(read: DataFrame) -> DataFrame:
    """Per field of ``read_invoices``: documents compared, matched, and their share."""
    fields = read.filter("differs is not null").select("differs", F.explode(F.array(*map(F.lit, COMPARED_FIELDS))).alias("field"))
    counts = fields.groupBy("field").agg(F.count(F.lit(1)).alias("compared"), F.count_if(~F.array_contains("differs", F.col("field"))).alias("matched"))
    return counts.withColumn("accuracy", F.col("matched") / F.col("compared"))
