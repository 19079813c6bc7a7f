"""Rule-based quality scores on texts made up for the tests."""

import random

from pyspark.sql import functions as F

from paperlane.llm.quality import STATISTICS, learned_score, paths, quality_scores, with_statistics

WORDS = "the river of stone and light will carry every small boat past its old harbour before night falls on them all again".split()


def text(k):
    """(text, quality): even texts are prose; odd ones shout, stutter or hold signs."""
    pick = random.Random(k)
    words = [pick.choice(WORDS) + pick.choice(["", "s", "ing", "ed"]) for _ in range(30 + k % 50)]
    if k % 2 == 0:
        return " ".join(words).capitalize() + ".", 1
    return [" ".join(words).upper(), " ".join(w for w in words[:6] for _ in range(9)), " ### ".join(words)][k // 2 % 3], 0


def test_held_out_texts_are_told_apart(spark):
    rows = [(k, *text(k)) for k in range(600)]
    docs = spark.createDataFrame([(k, t, "x", 0) for k, t, _ in rows] + [(900, None, "x", 0), (901, " \n", "x", 0), (None, rows[0][1], "x", 0), (0, rows[0][1], "x", 0)], "doc_id long, text string, score string, quality int")
    labels = spark.createDataFrame([(k, q, 1) for k, _, q in rows] + [(3, None, 1), (None, 1, 1), (5000, 0, 1)], "doc_id long, quality int, text int")
    got = quality_scores(docs, labels, "doc_id % 3 <> 0").collect()
    assert len(got) == 604 and all(0 <= r.score <= 1 for r in got)
    held = [r for r in got if r.held_out and r.doc_id is not None and r.doc_id < 600]
    right = sum((r.score >= 0.5) == (r.doc_id % 2 == 0) for r in held)
    assert len(held) == 201 and right >= 0.98 * len(held)


def test_without_two_labels(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    labels = lambda *q: spark.createDataFrame([(1, x) for x in q], "doc_id long, quality int")
    assert {r.score for r in quality_scores(docs, labels(), "true").collect()} == {0.5}
    assert {r.score for r in quality_scores(docs, labels(1, 1), "true").collect()} == {1.0}
    assert quality_scores(docs.limit(0), labels(1), "true").count() == 0
    # Two labels, but nothing tells the texts apart.
    same = with_statistics(spark.createDataFrame([(1.0, "a"), (0.0, "a"), (1.0, "a"), (1.0, "a")], "label double, text string"), "text")
    assert same.select(learned_score(same)).first()[0] == 0.75


def test_statistics_of_a_text(spark):
    rows = with_statistics(spark.createDataFrame([("Ab cd\n\tAb 12 #",), (None,), ("\n ",)], "text string"), "text").collect()
    assert rows[0].asDict() == dict(words=5, word_length=14 / 5, letters=6 / 14, capitals=2 / 6, digits=2 / 14, symbols=1 / 14, distinct_words=4 / 5, distinct_lines=1, line_length=7)
    assert set(rows[1]) == set(rows[2]) == {0.0} and tuple(rows[0].asDict()) == STATISTICS


def test_paths_of_a_tree(spark):
    tree = "\n".join(["DecisionTree depth=2", "  If (feature 0 <= 3.5)", "   If (feature 1 > 1.0E-4)", "    Predict: 0.0", "   Else (feature 1 <= 1.0E-4)", "    Predict: 1.0", "  Else (feature 0 > 3.5)", "   Predict: 1.0"])
    first, second = "words <= 3.5D", "word_length <= 0.0001D"
    assert paths(tree) == {first, "words > 3.5D", f"{second} and {first}", f"word_length > 0.0001D and {first}"}
    assert spark.range(1).select(F.lit(3.0).alias("words"), F.lit(0.0).alias("word_length")).where(f"{second} and {first}").count() == 1
