import datetime as dt
import re
import time

from pyspark.sql import functions as F

from paperlane.operators import documents, privacy

# Personal details below are made up for the test.
HR = ("HR DOCUMENT\nDocument ID: HR-1\nEmployee: Marlor Kaela\nSSN: 901-67-3790\n"
      "Contact: marlor.kaela@people.example, +1 (659) 555-0176\n\nNotes\nMarlor Kaela moved to Line 2. "
      "Call +1 (212) 555-3824 or mail x@y.com.\nInspector: Wen Lor\nWen Lor signed.")


def test_masking_laws(spark):
    df = spark.createDataFrame([("HR-1", HR), ("SI-1", None)], "doc_id string, text string")
    got = {r.doc_id: r for r in privacy.secure_documents(df).collect()}
    m = got["HR-1"].masked
    for pat in (privacy.EMAIL, privacy.PHONE, privacy.SSN):
        assert not re.search(pat, m)
    assert "Marlor Kaela" not in m and "Wen Lor" not in m
    assert got["HR-1"].n_masked == 9
    assert got["SI-1"].masked == "" and got["SI-1"].n_masked == 0
    twice = privacy.secure_documents(spark.createDataFrame([("HR-1", m)], "doc_id string, text string")).first()
    assert twice.masked == m


def test_names_end_at_punctuation(spark):
    # Made-up people, each followed by something else than a line's end.
    after = [", ann@x.example", " (SSN 900-11-2222)", " - night shift", "; Line 2", ".", ". Moved", " 2nd shift", "", " [PHONE]"]
    rows = [(k, f"Employee: Ann O'Lee-Ray{x}\nThen Ann O'Lee-Ray left, not Ann O'Lee-Rayson. Annual leave.") for k, x in enumerate(after)]
    for r in privacy.secure_documents(spark.createDataFrame(rows, "doc_id int, text string")).collect():
        assert r.masked.startswith("Employee: [PERSON]") and r.masked.endswith("Then [PERSON] left, not Ann O'Lee-Rayson. Annual leave."), r.masked


def test_people_known_from_one_document_vanish_from_all(spark):
    # People made up for the test.
    texts = {
        "HR-1": "Employee: Ann Lee\nInspector: Bo", "INV-1": "Vendor contact: Jo Ann Lee, jo.lee@x.example, +1 (212) 555-0101\nAnn Lee and Jo Ann Lee",
        "MK-1": "Dear Ann Lee-Smith, Ann Leeson, ann lee and Ann\nLee: mail Ann Lee@x.example or ask Bo, 900-11-2222. (Ann Lee)", "CT-1": "No one",
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id string, text string")
    people = privacy.known_people(docs)
    assert {r.name for r in people.collect()} == {"Ann Lee", "Jo Ann Lee"}
    masked = privacy.mask_people(docs, people)
    got = {r.doc_id: r for r in masked.collect()}
    assert got["INV-1"].masked == "Vendor contact: [PERSON], [EMAIL], [PHONE]\n[PERSON] and [PERSON]"
    assert (got["INV-1"].people, got["INV-1"].mentions) == (2, 3)
    assert got["MK-1"].masked == "Dear [PERSON]-Smith, Ann Leeson, ann lee and Ann\nLee: mail Ann [EMAIL] or ask Bo, [SSN]. ([PERSON])"
    assert (got["CT-1"].masked, got["CT-1"].people, got["CT-1"].mentions) == ("No one", 0, 0)
    again = privacy.mask_people(masked.select("doc_id", F.col("masked").alias("text")), people)
    assert all(r.masked == got[r.doc_id].masked and r.mentions == 0 for r in again.collect())


def test_contacts_in_a_text_with_a_very_long_word(spark):
    # Text made up for the test.
    long = "x" * 200_000
    docs = spark.createDataFrame([("MK-1", f"{long} a@b.example_c@d.example, {long}")], "doc_id string, text string")
    began = time.monotonic()
    assert docs.select(privacy.without_contacts(F.col("text"))).first()[0] == f"{long} [EMAIL][EMAIL], {long}"
    assert time.monotonic() - began < 30


def test_guardrails(spark):
    df = spark.createDataFrame([("HR-1", HR)], "doc_id string, text string")
    got = sorted((r.kind, r.value, r.occurrences) for r in privacy.scan_guardrails(df).collect())
    assert got == [("email", "x@y.com", 1), ("phone", "+1 (212) 555-3824", 1)]


def test_parse_keeps_bad_files(spark):
    t = dt.datetime(2026, 1, 1)
    rows = [
        ("/data/inbox/a/WC-1.pdf", t, 3, bytearray("p1\x0cp2é\x0c".encode())),
        ("/data/inbox/a/WC-2.PDF", t, 0, bytearray(b"")),
        ("/data/inbox/a/WC-3.Pdf", t, 8, bytearray(b"%PDF-\xe2\xe3\xcf\xd3")),   # deliberately corrupt bytes
        ("/data/inbox/a/note.txt", t, 2, bytearray(b"hi")),
        ("/data/upload/WC-1.pdf", t + dt.timedelta(days=1), 2, bytearray(b"new")),
        ("/data/upload/WC-1.pdf", t + dt.timedelta(days=1), 2, bytearray(b"new")),
    ]
    inbox = spark.createDataFrame(rows, "path string, modification_time timestamp, length bigint, content binary")
    ing = {r.doc_id: r for r in documents.ingest_inbox(inbox).collect()}
    assert set(ing) == {"WC-1", "WC-2", "WC-3"}
    assert (ing["WC-1"].path, ing["WC-1"].n_sources) == ("/data/upload/WC-1.pdf", 2)
    parsed = {r.doc_id: r for r in documents.parse_documents(documents.accepted_files(inbox)).collect()}
    assert parsed["WC-1"].text == "new" and parsed["WC-1"].n_pages == 1
    assert parsed["WC-2"].text is None and parsed["WC-2"].parse_error
    assert parsed["WC-3"].text is None and parsed["WC-3"].parse_error
    one = documents.parse_documents(documents.accepted_files(inbox.filter("path like '%/a/WC-1.pdf'"))).first()
    assert (one.n_pages, one.page_lengths) == (3, [2, 3, 0])
    assert sum(one.page_lengths) + one.n_pages - 1 == len(one.text)
