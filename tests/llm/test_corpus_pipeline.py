"""The stages from raw documents to packed sequences, on a small corpus made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

SHAPE = "doc_id long, text string, lang string, source string, n_chars long, row string, shared int"
WORDS = "the river of stone and light will carry every small boat past its old harbour before night falls on them all again".split()


def prose(seed, n=60):
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + pick.choice(["", "s", "ing", "ed", "er", "ly"]) for _ in range(n))


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(1, prose(70, 30))], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "en", "s", len(t or ""), "x", 1) for i, t in rows], SHAPE)


def texts(df):
    assert df.columns == list(pipeline.COLUMNS)
    return sorted(((r.doc_id, r.text) for r in df.collect()), key=str)


def test_one_of_similar_stays_and_no_other_row_goes(spark, root):
    near = prose(1) + " indeed"
    rows = [(5, prose(1)), (3, near), (None, prose(1)), (7, prose(2)), (7, prose(3)), (7, prose(3)), (None, prose(4)), (8, None), (9, "")]
    want = [(3, near), (7, prose(2)), (7, prose(3)), (None, prose(4)), (8, None), (9, "")]
    assert texts(pipeline.keep_one_of_similar(spark, frame(spark, rows), root)) == sorted(want, key=str)


def test_repeated_passages_leave_ids_and_sources(spark, root):
    shared = prose(5, 30)
    rows = [(1, prose(6) + shared), (2, shared + "|" + prose(7)), (4, shared), (None, prose(8) + shared), (6, prose(9)), (6, prose(10) + shared), (9, "")]
    want = [(1, prose(6) + shared), (2, "|" + prose(7)), (None, prose(8)), (6, prose(9)), (6, prose(10)), (9, "")]
    got = pipeline.remove_repeated_passages(spark, frame(spark, rows), root)
    assert texts(got) == sorted(want, key=str)
    assert all((r.lang, r.source, r.n_chars) == ("en", "s", len(r.text)) for r in got.collect())


def test_leaks_go_whatever_their_id(spark, root):
    leak = prose(11) + " " + prose(70, 30)
    rows = [(1, leak), (None, leak), (3, prose(12)), (3, leak), (None, prose(13)), (4, None)]
    want = [(3, prose(12)), (None, prose(13)), (4, None)]
    assert texts(pipeline.drop_benchmark_leaks(spark, frame(spark, rows), root)) == sorted(want, key=str)


def test_unknown_languages_go(spark, root):
    rows = [(k, prose(k)) for k in range(20)] + [(30, "12 34"), (None, prose(31)), (32, None)]
    assert texts(pipeline.keep_known_languages(spark, frame(spark, rows), root)) == sorted(rows[:20] + [(None, prose(31))], key=str)
    unlabelled = frame(spark, rows).withColumn("lang", F.lit(None).cast("string"))
    assert pipeline.keep_known_languages(spark, unlabelled, root).count() == len(rows)


def test_all_stages_in_a_row(spark, root, tmp_path):
    rows = [(k, prose(k)) for k in range(30)] + [(40, prose(3)), (41, prose(14) + " " + prose(70, 30)), (42, prose(80, 3000))]
    folder = str(tmp_path)
    frame(spark, rows).write.parquet(f"{folder}/documents.parquet")
    spark.read.parquet(f"{root}/benchmark.parquet").write.parquet(f"{folder}/benchmark.parquet")
    pieces = pipeline.run(spark, folder).collect()
    assert {p.doc_id for p in pieces} == {*range(30), 42}
    frame(spark, []).write.mode("overwrite").parquet(f"{folder}/documents.parquet")
    assert pipeline.run(spark, folder).count() == 0
