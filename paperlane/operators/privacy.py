"""Personal data: masking of secure documents and guardrail scans.

Masking replaces e-mail addresses, phone numbers, SSNs and the names printed
after person captions (and every other occurrence of those names in the
same document) with tags.  ``mask_people`` goes further: a name that any
document prints after a caption is masked in all of them.  Both work on the
full text, and masking twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
# Finds the same, but tries each run of characters once: from its start, or from the end of the e-mail before.
WHOLE_EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
PHONE = r"\+1 \(\d{3}\) \d{3}-\d{4}"
SSN = r"\b\d{3}-\d{2}-\d{4}\b"

# Captions that print a person's name.
PERSON_CAPTIONS = ["Employee:", "Inspector:"]
ALL_CAPTIONS = [*PERSON_CAPTIONS, "Customer:", "Vendor contact:"]

TAGS = {"email": "[EMAIL]", "phone": "[PHONE]", "ssn": "[SSN]", "person": "[PERSON]"}

# Permitted fictional ranges: e-mail domains under .example, phones 555-01dd,
# SSNs with an area number 900-999.
PERMITTED = {
    "email": r"(?i)\.example$",
    "phone": r"555-01\d\d$",
    "ssn": r"^9\d\d-",
}


# A word of a name begins with a letter; single spaces part the words, and the last one ends with a letter.
LETTER = r"[\p{L}\p{M}]"
WORD = rf"\p{{L}}(?:{LETTER}|['’-])*"
PERSON = rf"{WORD}(?: {WORD})*(?<={LETTER})"
INITIALS = r"(?:\p{L}\. ?)*"
# Two neighbouring words, by which names are looked up, and every place in a text where two stand.
FIRST_WORDS = rf"{LETTER}+[ '’-]+{LETTER}+"
ALL_WORDS = rf"(?<![\p{{L}}\p{{M}}\p{{Nd}}])(?=({FIRST_WORDS}))"


def printed_names(text, captions, person=PERSON):
    """Names printed after these captions at the start of a line."""
    alt = "|".join(captions)
    return F.array_distinct(F.regexp_extract_all(text, F.lit(rf"(?m)^[ \t]*(?:{alt})[ \t]*({person})"), 1))


def names_pattern(names):
    """A pattern that finds these names where they touch no other letter or digit, longer ones first."""
    longest = F.array_sort(names, lambda a, b: F.length(b) - F.length(a))
    quote = lambda n: F.concat(F.lit(r"\Q"), n, F.lit(r"\E"))
    quoted = F.array_join(F.transform(longest, quote), "|")
    edge = r"[\p{L}\p{M}\p{Nd}]"
    # Most places of a text are passed over by the first character alone.
    begins = F.array_join(F.array_distinct(F.transform(names, lambda n: quote(F.substring(n, 1, 1)))), "")
    return F.when(F.size(names) > 0, F.concat(F.lit("(?=["), begins, F.lit(f"])(?<!{edge})(?:"), quoted, F.lit(f")(?!{edge})"))).otherwise("(?!)")


def without_contacts(text):
    """The text with e-mails, phones and SSNs replaced by tags."""
    # Looking for e-mails takes longest by far, and many texts have none.
    mailed = F.when(F.contains(text, F.lit("@")), F.regexp_replace(text, WHOLE_EMAIL, TAGS["email"])).otherwise(text)
    return F.regexp_replace(F.regexp_replace(mailed, PHONE, TAGS["phone"]), rf"(?=\d){SSN}", TAGS["ssn"])


def secure_documents(docs: DataFrame) -> DataFrame:
    """Masked text of secure documents; a NULL text becomes empty text."""
    text = F.coalesce("text", F.lit(""))
    contacts = sum(F.regexp_count(text, F.lit(p)) for p in (EMAIL, PHONE, SSN))
    # Names are read from the tagged text, so that one ends where an e-mail, phone or SSN beside it began.
    tagged = docs.select("doc_id", without_contacts(text).alias("text"), contacts.alias("contacts"))
    named = tagged.withColumn("people", names_pattern(printed_names(F.col("text"), PERSON_CAPTIONS, INITIALS + PERSON)))
    return named.select(
        "doc_id",
        F.regexp_replace("text", F.col("people"), F.lit(TAGS["person"])).alias("masked"),
        (F.col("contacts") + F.regexp_count("text", "people")).cast("int").alias("n_masked"),
    )


def known_people(parsed: DataFrame) -> DataFrame:
    """(name, words): every name of two or more words that any document prints after a caption."""
    names = parsed.select(F.explode(printed_names(without_contacts(F.col("text")), ALL_CAPTIONS)).alias("name")).filter("name like '% %'").distinct()
    return names.select("name", F.regexp_extract("name", FIRST_WORDS, 0).alias("words"))


def mask_people(docs: DataFrame, people: DataFrame) -> DataFrame:
    """Mask contact data and all known people, wherever they stand in the texts of ``docs`` (doc_id, text).

    ``people`` (name, words) may be as large as the documents: a text asks for
    the names that begin with two neighbouring words of its own, so only those
    reach it.  Returns doc_id, masked, people (distinct names replaced) and
    mentions (their places).
    """
    tagged = docs.select("doc_id", without_contacts(F.col("text")).alias("text"))
    words = tagged.select("doc_id", F.explode(F.array_distinct(F.regexp_extract_all("text", F.lit(ALL_WORDS), 1))).alias("words"))
    present = words.join(people, "words").groupBy("doc_id").agg(F.collect_set("name").alias("names"))
    named = tagged.join(present, "doc_id", "left").select("doc_id", "text", "names", names_pattern(F.col("names")).alias("people"))
    # Only texts with a name to look for are searched, and only those with one found are rewritten.
    nobody = F.when(F.expr("names is null and text is not null"), F.array().cast("array<string>"))
    found = named.withColumn("found", F.coalesce(nobody, F.regexp_extract_all("text", F.col("people"), F.lit(0))))
    return found.select(
        "doc_id",
        F.when(F.size("found") > 0, F.regexp_replace("text", F.col("people"), F.lit(TAGS["person"]))).otherwise(F.col("text")).alias("masked"),
        F.size(F.array_distinct("found")).cast("long").alias("people"),
        F.size("found").cast("long").alias("mentions"),
    )


def scan_guardrails(parsed: DataFrame) -> DataFrame:
    """E-mails, phones and SSNs found outside the permitted fictional ranges."""
    t = F.col("text")
    found = parsed.filter(t.isNotNull()).select(
        "doc_id",
        F.explode(
            F.concat(
                F.transform(F.regexp_extract_all(t, F.lit(EMAIL), 0), lambda v: F.struct(F.lit("email").alias("kind"), v.alias("value"))),
                F.transform(F.regexp_extract_all(t, F.lit(PHONE), 0), lambda v: F.struct(F.lit("phone").alias("kind"), v.alias("value"))),
                F.transform(F.regexp_extract_all(t, F.lit(SSN), 0), lambda v: F.struct(F.lit("ssn").alias("kind"), v.alias("value"))),
            )
        ).alias("f"),
    ).select("doc_id", "f.kind", "f.value")
    permitted = (
        F.when(F.col("kind") == "email", F.col("value").rlike(PERMITTED["email"]))
        .when(F.col("kind") == "phone", F.col("value").rlike(PERMITTED["phone"]))
        .otherwise(F.col("value").rlike(PERMITTED["ssn"]))
    )
    return (
        found.filter(~permitted)
        .groupBy("doc_id", "kind", "value")
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


# ---------------------------------------------------------------- SQL statements
# DuckDB statement of what the guardrail scan returns.


def _guardrails_sql() -> str:
    from paperlane.operators.documents import PARSE_DOCUMENTS_SQL

    return r"""
WITH parsed AS (""" + PARSE_DOCUMENTS_SQL + r"""),
found AS (
  SELECT doc_id, 'email' AS kind, unnest(regexp_extract_all(text, '""" + EMAIL + r"""')) AS value FROM parsed WHERE text IS NOT NULL
  UNION ALL
  SELECT doc_id, 'phone', unnest(regexp_extract_all(text, '""" + PHONE.replace("\\+", "\\+") + r"""')) FROM parsed WHERE text IS NOT NULL
  UNION ALL
  SELECT doc_id, 'ssn', unnest(regexp_extract_all(text, '""" + SSN + r"""')) FROM parsed WHERE text IS NOT NULL
)
SELECT doc_id, kind, value, count(*) AS occurrences FROM found
WHERE NOT ((kind = 'email' AND regexp_matches(value, '(?i)\.example$'))
        OR (kind = 'phone' AND regexp_matches(value, '555-01\d\d$'))
        OR (kind = 'ssn' AND regexp_matches(value, '^9\d\d-')))
GROUP BY doc_id, kind, value
"""


SCAN_GUARDRAILS_SQL = _guardrails_sql()
