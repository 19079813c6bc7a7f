import datetime as dt
from decimal import Decimal

from paperlane.operators import cases

FINDINGS = "doc_id string, finding string, severity string, detail string, judge string"
CLAIMS = "doc_id string, claim_amount decimal(18,2)"
ACTIONS = "action_id bigint, case_id string, action string, note string, actor string, taken_at timestamp"


def test_reseed_keeps_decision_and_takes_new_amount(spark):
    f = spark.createDataFrame([("WC-1", "Warranty window exceeded", "HIGH", "d1", "j")], FINDINGS)
    store = cases.seed_cases(f, spark.createDataFrame([("WC-1", Decimal("10.00"))], CLAIMS), now="2026-01-01")
    acts = spark.createDataFrame([(1, "wc-1-warranty-window-exceeded", "approve", None, None,
                                   dt.datetime(2026, 1, 2))], ACTIONS)
    decided = cases.apply_actions(store, acts).select(*cases.CASE_COLUMNS)
    reseeded = cases.seed_cases(f, spark.createDataFrame([("WC-1", Decimal("99.00"))], CLAIMS), decided,
                                now="2026-02-01")
    r = reseeded.first()
    assert (r.status, r.amount_usd, r.opened_at) == ("recovery approved", Decimal("99.00"), dt.datetime(2026, 1, 1))
    again = cases.seed_cases(f, spark.createDataFrame([("WC-1", Decimal("99.00"))], CLAIMS), reseeded,
                             now="2026-03-01")
    assert sorted(again.collect()) == sorted(reseeded.collect())


def test_tie_on_time_goes_to_higher_sequence(spark):
    f = spark.createDataFrame([("WC-1", "Warranty window exceeded", "HIGH", "d", "j"),
                               ("WC-2", "Incomplete extraction", "MEDIUM", "d", "j")], FINDINGS)
    c = spark.createDataFrame([("WC-1", Decimal("5.00")), ("WC-2", None)], CLAIMS)
    t = dt.datetime(2026, 1, 2)
    acts = spark.createDataFrame([
        (2, "wc-1-warranty-window-exceeded", "dismiss", None, "", t),
        (1, "wc-1-warranty-window-exceeded", "escalate", None, None, t),
        (3, "wc-1-warranty-window-exceeded", "Approve", None, None, t),   # not a valid name
        (4, "ghost-case", "approve", None, None, t),                        # no such case
    ], ACTIONS)
    got = {r.case_id: r for r in cases.work_cases(cases.seed_cases(f, c), acts).collect()}
    w1 = got["wc-1-warranty-window-exceeded"]
    assert (w1.status, w1.n_actions, w1.trail, w1.queue_pos) == ("dismissed", 2, ["escalate", "dismiss"], 1)
    w2 = got["wc-2-incomplete-extraction"]
    assert (w2.status, w2.n_actions, w2.trail, w2.last_action_at, w2.amount_usd) == ("open", 0, [], None, Decimal("0.00"))
    assert "ghost-case" not in got
    rejected = cases.rejected_actions(acts).collect()
    assert [r.action_id for r in rejected] == [3]
    assert cases.clean_actions(acts).filter("action_id = 2").first().actor == "the app"
