import datetime as dt
import random

from paperlane.operators import runlog

LOG = "seq bigint, run_id bigint, step string, status string, message string, ts timestamp"


def test_bucketed_segments_equal_one_window(spark):
    random.seed(7)
    t0 = dt.datetime(2026, 1, 1)
    rows = [(i, 1, "hot", random.choice(["run"] * 5 + ["ok", "error"]), f"m{i}",
             t0 + dt.timedelta(seconds=random.randint(0, 20000))) for i in range(3000)]
    df = spark.createDataFrame(rows, LOG)
    small = {tuple(r) for r in runlog.step_segments(df, 600).collect()}
    whole = {tuple(r) for r in runlog.step_segments(df, 10**9).collect()}
    assert small == whole


def test_segments_and_stalls(spark):
    t = dt.datetime(2026, 1, 1, 12)
    s = dt.timedelta(seconds=1)
    rows = [
        (1, 1, "parse", "run", "started", t), (2, 1, "parse", "run", "1 of 2", t + 10 * s),
        (3, 1, "parse", "ok", "done", t + 20 * s), (4, 1, "parse", "run", "again", t + 30 * s),
        (5, 1, "Assistant claims", "run", "started", t), (6, 1, "upload", "run", "started", t + 5 * s),
        (7, 1, "label", "run", "x", t + 300 * s),
    ]
    df = spark.createDataFrame(rows, LOG)
    seg = {(r.step, r.segment): (r.status, r.entries, r.message) for r in runlog.collapse_steps(df).collect()}
    assert seg[("parse", 1)] == ("ok", 3, "done") and seg[("parse", 2)] == ("run", 1, "again")
    stalls = {(r.step, r.silent_s) for r in runlog.stalled_steps(df).collect()}
    assert stalls == {("parse", 270), ("upload", 295)}
