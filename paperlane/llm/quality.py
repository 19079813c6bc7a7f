"""Quality of texts by a small set of readable rules.

Each text is described by a few statistics, such as the share of capital
letters.  A forest of shallow decision trees, grown on labelled texts, proposes
rules: every path from a root to a node is a condition on some statistics.  A
logistic regression with a lasso penalty then gives each rule a weight and most
rules none.  What is left is one Spark expression, so texts are scored without
any Python.
"""

from __future__ import annotations

import re

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperlane.llm.storage import written

TREES, DEPTH = 20, 3
#: Weight of the lasso penalty; a larger one leaves fewer rules.
PENALTY = 0.001
SPLIT = re.compile(r"^( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$")


#: What a text is described by; all are 0 for an empty text.
STATISTICS = ("words", "word_length", "letters", "capitals", "digits", "symbols", "distinct_words", "distinct_lines", "line_length")


def with_statistics(docs: DataFrame, text: str) -> DataFrame:
    """Replace a column of texts by the columns STATISTICS, each a number that describes the whole text."""

    def of(part: Column, whole: Column) -> Column:
        return F.when(F.col("_size") > 0, part / whole).otherwise(0.0)

    def left(column: str, pattern: str) -> Column:
        return F.length(F.regexp_replace(column, pattern, ""))

    count = {name: F.size(f"_{name}") for name in ("words", "lines")}
    kept = [c for c in docs.columns if c != text]
    text = F.btrim(F.coalesce(F.col(text), F.lit("")), F.lit(" \t\n\x0b\f\r"))
    # Steps of their own, so that no text is split or searched twice.
    return (
        docs.select(*kept, text.alias("_text"))
        .select("*", F.length("_text").alias("_size"), F.split("_text", r"\s+").alias("_words"), F.split("_text", r"\n").alias("_lines"), F.regexp_replace("_text", r"\P{L}+", "").alias("_letters"))
        .select(
            *kept,
            of(count["words"], F.lit(1)).alias("words"),
            of(F.col("_size"), count["words"]).alias("word_length"),
            of(F.length("_letters"), F.col("_size")).alias("letters"),
            of(left("_letters", r"\P{Lu}+"), F.greatest(F.length("_letters"), F.lit(1))).alias("capitals"),
            of(left("_text", r"\P{Nd}+"), F.col("_size")).alias("digits"),
            of(left("_text", r"[\p{L}\p{M}\p{Nd}\s.,;:?'\"()-]+"), F.col("_size")).alias("symbols"),
            of(F.size(F.array_distinct("_words")), count["words"]).alias("distinct_words"),
            of(F.size(F.array_distinct("_lines")), count["lines"]).alias("distinct_lines"),
            of(F.col("_size"), count["lines"]).alias("line_length"),
        )
    )


def paths(tree: str) -> set[str]:
    """The conditions that lead to each node of a printed decision tree, as SQL.

    Conditions are in the order of their text, so one rule found on two paths is the same.
    """
    found, held = set(), {}
    for line in tree.splitlines():
        if split := SPLIT.match(line):
            depth = len(split[1])
            held = {d: c for d, c in held.items() if d < depth} | {depth: f"{STATISTICS[int(split[2])]} {split[3]} {float(split[4])!r}D"}
            found.add(" and ".join(sorted(held.values())))
    return found


def learned_score(labelled: DataFrame) -> Column:
    """Probability that a text is good, as an expression of its statistics.

    ``labelled`` has the columns STATISTICS and label (0 or 1).  If it holds
    one label only, that label is certain; without any the chance is even.
    """
    seen = [r["label"] for r in labelled.select("label").distinct().collect()]
    if len(seen) < 2:
        return F.lit(float(seen[0]) if seen else 0.5)
    rows = VectorAssembler(inputCols=list(STATISTICS), outputCol="statistics").transform(labelled)
    forest = RandomForestClassifier(labelCol="label", featuresCol="statistics", numTrees=TREES, maxDepth=DEPTH, featureSubsetStrategy="sqrt", seed=7).fit(rows)
    rules = sorted(set().union(*[paths(tree.toDebugString) for tree in forest.trees]))
    if not rules:
        return F.lit(labelled.agg(F.avg("label")).first()[0])
    # Texts that keep the same rules are alike to the regression, so each kind is one weighted row.
    kinds = labelled.groupBy("label", F.array(*[F.expr(rule).cast("double") for rule in rules]).alias("holds")).count()
    kinds = written(kinds.select("label", "holds", F.col("count").cast("double").alias("weight")), "rule-patterns")
    fitted = LogisticRegression(labelCol="label", featuresCol="rules", weightCol="weight", regParam=PENALTY, elasticNetParam=1.0, standardization=False).fit(
        kinds.select("label", "weight", array_to_vector("holds").alias("rules"))
    )
    total = F.lit(float(fitted.intercept))
    for rule, weight in zip(rules, fitted.coefficients.toArray().tolist()):
        if weight:
            total += F.when(F.expr(rule), weight).otherwise(0.0)
    return 1 / (1 + F.exp(-total))


def quality_scores(docs: DataFrame, labels: DataFrame, training: str) -> DataFrame:
    """Score every whole text of ``docs`` (doc_id, text) by what ``labels`` (doc_id, quality) calls good.

    Only documents for which the SQL condition ``training`` holds are learned
    from.  Returns doc_id, held_out, score (0 to 1, higher is better) and the
    statistics.  A null text is empty.  Repeated rows and rows without doc_id
    each get a score; labels that are null or belong to no document are passed
    over, and of repeated labels each counts.
    """
    described = with_statistics(docs.select("doc_id", (~F.coalesce(F.expr(training), F.lit(False))).alias("held_out"), "text"), "text")
    described = written(described, "text-statistics")
    known = labels.where("quality is not null").select("doc_id", F.col("quality").cast("double").alias("label"))
    score = learned_score(written(described.where("not held_out").join(known, "doc_id").select("label", *STATISTICS), "labelled-statistics"))
    return described.select("doc_id", "held_out", score.alias("score"), *STATISTICS)
