from paperlane.operators import documents, labeling
from paperlane.sources import inbox


def test_scan_inbox_folder(spark, tmp_path):
    # Small files made up for the test; one is deliberately not UTF-8.
    root = tmp_path / "inbox" / "2026-01"
    root.mkdir(parents=True)
    (root / "WC-1.pdf").write_bytes("WARRANTY CLAIM\nSerial number: SN-1".encode())
    (root / "WC-2.PDF").write_bytes(b"%PDF-\xe2\xe3\xcf\xd3")
    (root / "note.txt").write_bytes(b"not a document")
    files = inbox.scan_inbox(spark, str(tmp_path / "inbox"))
    got = {r.doc_id: r for r in documents.parse_documents(documents.accepted_files(files)).collect()}
    assert set(got) == {"WC-1", "WC-2"}
    assert got["WC-1"].text.startswith("WARRANTY CLAIM") and got["WC-2"].parse_error


def test_caller_decoder(spark, tmp_path):
    rows = [("/x/A.pdf", None, 3, bytearray(b"ABC")), ("/x/B.pdf", None, 3, bytearray(b"boom"))]
    df = spark.createDataFrame(rows, "path string, modification_time timestamp, length bigint, content binary")

    def decoder(b: bytes):
        if b == b"boom":
            raise ValueError("unreadable")
        return b.decode().lower()

    got = {r.doc_id: r for r in documents.parse_documents(documents.accepted_files(df), decoder).collect()}
    assert got["A"].text == "abc" and got["B"].text is None and got["B"].parse_error


def test_display_labels(spark):
    m = labeling.display_label_map({"warranty_claim": "  Claim  ", "quality_inspection": "claim",
                                    "marketing": "   ", "hr_document": "x" * 60})
    assert m["claim"] == "warranty_claim"
    assert m["marketing"] == "marketing"
    assert m["x" * 48] == "hr_document"
    docs = spark.createDataFrame([("a", "CLAIM"), ("b", "Memo")], "doc_id string, doc_label string")
    got = {r.doc_id: r.doc_type for r in labeling.normalize_labels(docs, {"warranty_claim": "Claim"}).collect()}
    assert got == {"a": "warranty_claim", "b": "unknown"}


def test_command_line_lists_jobs():
    from paperlane.__main__ import job_names

    names = job_names()
    assert "status_digest" in names and "answer_questions" in names
    assert "parsed" not in names and "erase_documents" not in names


def test_only_wanted_documents_are_accepted(spark):
    import datetime as dt

    from paperlane.operators.documents import accepted_files

    day = [dt.datetime(2026, 1, d) for d in (1, 2)]
    inbox = spark.createDataFrame(
        [("/in/A.pdf", day[0], 1, b"a"), ("/up/A.PDF", day[1], 1, b"b"), ("/in/B.pdf", day[0], 1, b"c")],
        "path string, modification_time timestamp, length long, content binary",
    )
    only = spark.createDataFrame([("A",), ("C",)], "doc_id string")
    got = accepted_files(inbox, only=only).collect()
    assert [(r.doc_id, r.path, r.n_sources, bytes(r.content)) for r in got] == [("A", "/up/A.PDF", 2, b"b")]
