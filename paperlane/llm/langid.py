"""Language identification by sparse logistic regression on character n-grams.

Texts become TF-IDF weights of their character 1- to 3-grams, hashed into a
fixed number of features.  A multinomial logistic regression is trained on
them with the follow-the-regularised-leader rule, whose elastic-net penalty
keeps most weights at zero.  A temperature, fitted on labelled texts that the
training left out, turns its outputs into honest probabilities.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paperlane.llm.bytetext import slices
from paperlane.llm.counting import counted

FEATURE_BITS = 15
#: Labelled texts of each language that the regression learns from at most; document frequencies come from all.
TEXTS_PER_LANGUAGE = 800
PASSES = 3
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.0005, 0.0001
UNKNOWN = "und"
#: Columns that prediction reads in any case.
KNOWN = ("doc_id", "text")


def features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """(feature numbers, counts) of a text's character 1-, 2- and 3-grams; letter case and white space don't matter."""
    letters = np.frombuffer(f" {' '.join(text.lower().split())} ".encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    key, parts = np.zeros(len(letters), np.uint64), []
    for size in (1, 2, 3):
        key = key[: len(letters) - size + 1] * np.uint64(0x1F3D5B79A2C4E68D) + letters[size - 1 :] + np.uint64(size)
        parts.append((key * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - FEATURE_BITS))
    counts = np.bincount(np.concatenate(parts).astype(np.int64), minlength=1 << FEATURE_BITS)
    own = np.flatnonzero(counts)
    return own, counts[own]


def _texts(batch: pa.RecordBatch):
    """(rows, texts) in runs of bounded size."""
    for rows, _, _ in slices(batch, "text"):
        yield rows, rows["text"].to_pylist()


class Regression:
    """Multinomial logistic regression over sparse features."""

    def __init__(self, languages: list[str], idf: np.ndarray):
        self.languages, self.idf, self.temperature = languages, idf, 1.0
        self.weights = np.zeros((len(idf), len(languages)))

    def weigh(self, own: np.ndarray, counts: np.ndarray) -> np.ndarray:
        value = (1 + np.log(counts)) * self.idf[own]
        return value / max(np.sqrt(value @ value), 1e-12)

    def outputs(self, own: np.ndarray, value: np.ndarray) -> np.ndarray:
        return value @ self.weights[own]

    def train(self, texts: list[tuple[np.ndarray, np.ndarray, int]]) -> None:
        """Follow the regularised leader over the texts, each given as (features, values, language)."""
        z, squares = np.zeros_like(self.weights), np.zeros_like(self.weights)
        order = np.random.default_rng(7)
        for _ in range(PASSES):
            for k in order.permutation(len(texts)):
                own, value, language = texts[k]
                root = np.sqrt(squares[own])
                held = z[own]
                weights = np.where(np.abs(held) <= L1, 0.0, -(held - np.sign(held) * L1) / ((BETA + root) / ALPHA + L2))
                gradient = value[:, None] * (softmax(value @ weights) - (np.arange(len(self.languages)) == language))
                z[own] += gradient - (np.sqrt(squares[own] + gradient**2) - root) / ALPHA * weights
                squares[own] += gradient**2
        self.weights = np.where(np.abs(z) <= L1, 0.0, -(z - np.sign(z) * L1) / ((BETA + np.sqrt(squares)) / ALPHA + L2))

    def calibrate(self, texts: list[tuple[np.ndarray, np.ndarray, int]]) -> None:
        """Choose the temperature under which texts kept out of training are most likely."""
        if texts:
            raw, truth = np.array([self.outputs(own, value) for own, value, _ in texts]), [t[2] for t in texts]
            loss = lambda t: -np.log(np.maximum(softmax(raw / t)[np.arange(len(raw)), truth], 1e-12)).mean()
            self.temperature = float(min(np.geomspace(0.05, 20, 121), key=loss))

    def predict(self, text: str) -> tuple[str, float]:
        own, counts = features(text)
        chance = softmax(self.outputs(own, self.weigh(own, counts)) / self.temperature)
        return self.languages[int(chance.argmax())], float(chance.max())


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def train_languages(labelled: DataFrame) -> Regression | None:
    """Train on ``labelled`` (doc_id, text, lang); texts without letters or language are passed over.

    The regression sees at most TEXTS_PER_LANGUAGE texts of each language,
    chosen by a hash of the doc_id; document frequencies come from all texts.
    None if nothing is labelled.
    """
    labelled = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return None

    def add(table: np.ndarray, batch: pa.RecordBatch) -> None:
        for _, texts in _texts(batch):
            for text in texts:
                table[features(text)[0]] += 1
            table[-1] += len(texts)

    frequency = counted(labelled.select("text"), (1 << FEATURE_BITS) + 64, add)
    model = Regression(sorted(sizes), np.log((frequency[-1] + 1.0) / (frequency[: 1 << FEATURE_BITS] + 1.0)) + 1.0)

    def pick(batches):
        for batch in batches:
            for rows, texts in _texts(batch):
                own = [features(t) for t in texts]
                yield pa.RecordBatch.from_pydict({
                    "lang": rows["lang"], "key": rows["key"],
                    "own": pa.array([x[0].astype(np.int32) for x in own], pa.list_(pa.int32())), "counts": pa.array([x[1].astype(np.int32) for x in own], pa.list_(pa.int32())),
                })

    # Keys are spread evenly, so those below this bound hold several times the texts that are wanted, and few rows meet in one task.
    bounds = {language: min(2**63 - 1, -(2**63) + 2**64 * 4 * TEXTS_PER_LANGUAGE // size) for language, size in sizes.items()}
    bound = F.element_at(F.create_map(*[F.lit(x) for item in bounds.items() for x in item]), F.col("lang"))
    near = labelled.select("lang", F.xxhash64("doc_id").alias("key"), "text").where(F.col("key") <= bound)
    sample = near.withColumn("nth", F.row_number().over(Window.partitionBy("lang").orderBy("key"))).where(F.col("nth") <= TEXTS_PER_LANGUAGE)
    found = sample.mapInArrow(pick, "lang string, key long, own array<int>, counts array<int>").toArrow().combine_chunks().sort_by([("key", "ascending"), ("lang", "ascending")])
    # The features stay one array each; texts are views of them.
    own, counts = (found[name].combine_chunks() for name in ("own", "counts"))
    places, own, counts = own.offsets.to_numpy(), own.values.to_numpy(), counts.values.to_numpy()
    texts = [(own[a:b], model.weigh(own[a:b], counts[a:b]), model.languages.index(language)) for a, b, language in zip(places, places[1:], found["lang"].to_pylist())]
    model.train([t for k, t in enumerate(texts) if k % 5])
    model.calibrate(texts[::5])
    return model


def identify_languages(docs: DataFrame, training: str, carried: Sequence[str] = ()) -> DataFrame:
    """Predict the language of every whole text of ``docs`` (doc_id, text, lang).

    Only rows for which the SQL condition ``training`` holds are learned from;
    a prediction sees nothing but the text.  Returns doc_id, held_out, lang_pred
    and score, the calibrated probability, besides the columns ``carried``.  A null text, or one without a
    letter, is ``und`` with score 0; so is every text if nothing is labelled.
    Repeated rows each get a result.
    """
    learned = F.coalesce(F.expr(training), F.lit(False))
    model = train_languages(docs.where(learned).select("doc_id", "text", "lang"))
    docs = docs.select("doc_id", (~learned).alias("held_out"), "text", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("_letters"), *[F.col(c) for c in carried if c not in KNOWN])
    if model is None:
        return docs.select("doc_id", "held_out", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), *[c for c in carried if c not in KNOWN[:1]])
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches):
        for batch in batches:
            for rows, texts in _texts(batch):
                language, score = zip(*[sent.value.predict(t) if any_ else (UNKNOWN, 0.0) for t, any_ in zip(texts, rows["_letters"].to_pylist())])
                yield pa.RecordBatch.from_pydict({"held_out": rows["held_out"], "lang_pred": language, "score": score, **{c: rows[c] for c in kept}})

    kept = list(dict.fromkeys(["doc_id", *carried]))
    types = "".join(f", `{c}` {docs.schema[c].dataType.simpleString()}" for c in kept)
    return docs.mapInArrow(predict, f"held_out boolean, lang_pred string, score double{types}").select("doc_id", "held_out", "lang_pred", "score", *kept[1:])
