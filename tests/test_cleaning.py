import json

from paperlane.operators import cleaning, profiles


def test_screen_statements(spark):
    rows = [
        (1, "SELECT note FROM findings WHERE detail = 'drop the case'"),   # banned word inside a literal
        (2, "SELECT 1 FROM claims; DROP TABLE claims"),
        (3, "SELECT 1 FROM claims -- why"),
        (4, "```sql\nSELECT claim_status, count(*) FROM claims GROUP BY claim_status;\n```"),
        (5, "SELECT ((count(*) FROM claims"),
        (6, "DELETE FROM claims"),
        (7, "SELECT `x` FROM claims"),
        (8, "SELECT 'open FROM claims"),
        (9, None),
        (10, "SELECT unit_serial FROM secret_table"),
        (11, "SELECT reflect('a','b') FROM claims"),
        (12, "select * from (select 1 as a) t, payroll"),
        (13, "select c.a from claims c join findings f on c.a = f.a, payroll"),
        (14, "select * into copied from claims"),
        (15, "select a from claims where b in (select b from findings, payroll where a = 1)"),
        (16, "select a, max(b) from claims join (select a, b from findings where a in (1, 2)) f on claims.a = f.a where c in (1, 2) group by a, c"),
        (17, "select " + "(" * 20 + "1" + ")" * 20 + " from claims"),
    ]
    df = spark.createDataFrame(rows, "question_id bigint, draft_sql string")
    got = {r.question_id: r.reason for r in cleaning.screen_statements(df).collect()}
    assert got[1] is None and got[4] is None
    plain = "more than a plain query: comment, second statement or unusual character"
    assert got[2] == got[3] == got[7] == plain
    assert got[5] == "brackets don't match"
    assert got[6] == "not a query"
    assert got[8] == "quote without an end"
    assert got[9] == "no statement"
    assert got[10] == "table not open to questions: secret_table"
    assert got[11] == "unknown function: reflect"
    assert got[12] == got[13] == got[15] == got[17] == "several tables without a join"
    assert got[14] == "not a query" and got[16] is None


def test_scrub_messages(spark):
    # Log lines made up for the test.
    rows = [
        (1, "Upload failed: permission denied on https://files.example/v1/07fd  RequestId=2018"),
        (2, "Statement 383c8e2e-0b69-a1ce-b891-51c20d4a0137 timed out after 300s. Config: host=node-6"),
        (3, "   ...  "),
        (4, "x" * 300),
        (5, "Upload failed.\nConfig: host=a"),
    ]
    df = spark.createDataFrame(rows, "seq bigint, message string")
    got = {r.seq: r.clean for r in cleaning.scrub_messages(df).collect()}
    assert got[1] == "Upload failed: permission denied on."
    assert got[5] == "Upload failed."
    assert got[2] == "Statement timed out after 300s."
    assert got[3] == "Unknown error."
    assert got[4] == "x" * 180 + "."


def test_unwrap_json_layers(spark):
    obj = {"site": "Plant A", "vendors": ["V"]}
    once = json.dumps(obj)
    rows = [(1, once), (2, json.dumps(once)), (3, json.dumps(json.dumps(once))), (4, "Here it is: " + once),
            (5, None), (6, "[1, 2]"), (8, '{"a":1} {"b":2}'), (7, json.dumps(json.dumps(json.dumps(json.dumps(once)))))]
    df = spark.createDataFrame(rows, "profile_id bigint, raw string")
    got = {r.profile_id: (r.layers, r.kind) for r in cleaning.unwrap_json(df).collect()}
    assert got == {1: (1, "object"), 2: (2, "object"), 3: (3, "object"), 4: (0, "string"), 5: (0, None),
                   6: (1, "array"), 7: (4, "string"), 8: (0, "string")}


def test_profiles_take_one_shape(spark):
    # Profiles made up for the test.
    given = {
        "site": ["Plant A", "Plant B"], "vendors": " Solo ", "line_items": ["pump", "", None, " seal ", "motor"], "carriers": {"a": 1}, "destinations": ["x" * 300],
        "contract": {"late_delivery_penalty": "5.5% a week", "claim_filing_deadline_days": 4000}, "type_labels": {"marketing": " Ads ", "other": " "}, "narratives": "prose",
    }
    rows = [(1, json.dumps(json.dumps(given))), (2, "no JSON"), (3, None), (4, json.dumps({"site": 7, "contract": "prose"})), (5, "[1]"), (6, '{"site":"A"} {"site":"B"}')]
    got = {r.profile_id: r for r in profiles.coerce_profiles(spark.createDataFrame(rows, "profile_id bigint, raw string")).collect()}
    r = got[1]
    assert (r.site, r.vendors, r.line_items, r.carriers, r.destinations) == ("Plant A", ["Solo", "Vendor 2"], ["pump", "seal", "motor"], ["Carrier 1"], ["x" * 100])
    assert (float(r.penalty_pct), int(r.filing_days), r.type_labels, r.narratives) == (5.5, 90, {"marketing": "Ads"}, {})
    assert r.replaced == ["vendors", "carriers", "filing_days", "narratives"]
    assert got[4].site == "7" and "site" not in got[4].replaced
    for k in (2, 3, 5, 6):
        assert got[k].replaced == list(profiles.PROFILE) and got[k].site == "Unnamed site"


def test_sanitize_html(spark):
    # Page markup made up for the test.
    html = ("```html\n<div onclick=\"x()\"><script>alert(1)</script><iframe src='a'></iframe>"
            "<a href=\"javascript:evil()\">link</a>" + "text " * 30 + "</div>\n```")
    df = spark.createDataFrame([(1, html), (2, "<p>short</p>")], "page_id bigint, html string")
    got = {r.page_id: r for r in cleaning.sanitize_html(df).collect()}
    clean = got[1].clean_html
    for bad in ("script", "iframe", "onclick", "javascript:", "```"):
        assert bad not in clean
    assert clean.startswith("<div><a>link</a>text") and got[1].usable and not got[2].usable


def test_sanitize_html_keeps_plain_markup(spark):
    # Page markup made up for the test.
    html = '<P class="x">a < b &amp; c <a href="/x?q=a:b" title=\'t\'>l</a><img src=data:1 alt="p"><blink>old</blink><!-- note --></p><style>p{}'
    got = cleaning.sanitize_html(spark.createDataFrame([(1, html)], "page_id bigint, html string")).first().clean_html
    assert got == '<p>a &lt; b &amp; c <a href="/x?q=a:b" title=\'t\'>l</a><img alt="p">old</p>'


def test_conversation_context(spark):
    # Conversation turns made up for the test.
    rows = [(1, t, "user" if t % 2 else "assistant", f"turn {t}") for t in range(1, 9)] + [(1, 8, "user", None)]
    df = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    r = cleaning.conversation_context(df).first()
    assert r.turns == 6
    assert r.context.startswith("\n[assistant]\nturn 4\n") and r.context.endswith("\n[user]\n\n")
