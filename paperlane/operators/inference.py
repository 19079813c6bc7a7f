"""Classification, routing advice, batch prompting and a trained type classifier.

The default classifier is deterministic: weighted cue phrases per type
counted with ``regexp_count`` (a title match weighs most), the best (score,
declaration order) wins and a document with no cue gets NULL.  Cue phrases
work on forms and miss free prose; a caller's model can be run instead
through ``batch_prompt``, which calls it once per Arrow batch.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperlane.functions import policy
from paperlane.functions.values import lookup

# Title phrase per type (matched on the first line) and body cue phrases.
TITLE_CUES = {
    "supplier_invoice": ["supplier invoice", "invoice"],
    "purchase_order": ["purchase order"],
    "warranty_claim": ["warranty claim"],
    "quality_inspection": ["quality inspection", "inspection report"],
    "safety_incident": ["safety incident", "incident report"],
    "hr_document": ["hr document", "human resources"],
    "shipping_manifest": ["shipping manifest", "manifest"],
    "marketing": ["offer", "catalogue", "newsletter", "promotion"],
    "supplier_contract": ["supplier agreement", "contract", "agreement"],
}
BODY_CUES = {
    "supplier_invoice": ["invoice number:", "bill to:", "total due:", "tax ("],
    "purchase_order": ["po number:", "need by:", "order total:", "order date:"],
    "warranty_claim": ["claim id:", "claim amount:", "warranty term:", "date of failure:", "failure date:"],
    "quality_inspection": ["report id:", "inspector:", "units inspected", "defect rate"],
    "safety_incident": ["incident id:", "osha recordable:", "incident date:"],
    "hr_document": ["ssn:", "new title:", "effective date:", "document type:"],
    "shipping_manifest": ["manifest id:", "ship date:", "cartons", "weight (lb)"],
    "marketing": ["unsubscribe", "limited time", "catalogue", "offer"],
    "supplier_contract": ["contract id:", "shall", "termination", "late delivery penalty"],
}
TITLE_WEIGHT = 10


def _count(text, phrase: str):
    return F.regexp_count(text, F.lit(re.escape(phrase)))


def cue_scores(docs: DataFrame, types: Sequence[str] | None = None, cues: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """Per document an array of (score, -priority, type) structs, one per type."""
    types = list(types or policy.DOC_TYPES)
    text = F.lower(F.coalesce(F.col("text"), F.lit("")))
    title = F.lower(F.trim(F.regexp_extract(F.coalesce(F.col("text"), F.lit("")), r"^([^\n]*)", 1)))
    structs = []
    for prio, t in enumerate(types):
        title_hit = F.lit(0)
        for p in TITLE_CUES.get(t, (cues or {}).get(t, [])):
            title_hit = F.greatest(title_hit, F.when(title.contains(p), TITLE_WEIGHT).otherwise(0))
        body = F.lit(0)
        for p in BODY_CUES.get(t, (cues or {}).get(t, [])):
            body = body + _count(text, p)
        structs.append(
            F.struct((title_hit + body).alias("score"), F.lit(-prio).alias("prio"), F.lit(t).alias("type"))
        )
    return docs.select("doc_id", F.array(*structs).alias("scores"))


def classify_documents(docs: DataFrame, labels: Sequence[str] | None = None,
                       cues: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """One label per document from the caller's list, judged by its whole text.

    Labels may be display labels or keys of the known types.  For any other
    label, ``cues`` gives the phrases (lower case) that speak for it; a label
    without any is refused.

    Returns doc_id, label (NULL when no cue matched), score and share (the
    winner's part of all cue hits, used as a confidence).
    """
    labels = list(labels or [policy.DISPLAY_LABELS[t] for t in policy.DOC_TYPES])
    to_type = {}
    for lab in labels:
        key = lab.strip().lower()
        for t in policy.DOC_TYPES:
            if key in (t, policy.DISPLAY_LABELS[t].lower()):
                to_type.setdefault(t, lab)
    own = [lab for lab in labels if lab not in to_type.values() and lab.strip().lower() not in map(str.lower, to_type.values())]
    own = [lab for lab in own if not any(lab.strip().lower() in (t, policy.DISPLAY_LABELS[t].lower()) for t in policy.DOC_TYPES)]
    if unknown := [lab for lab in own if not (cues or {}).get(lab)]:
        raise ValueError(f"no cues for the labels {unknown}")
    types = [t for t in policy.DOC_TYPES if t in to_type] + own
    to_type |= {lab: lab for lab in own}
    scored = cue_scores(docs, types, cues)
    best = F.array_max("scores")
    total = F.aggregate("scores", F.lit(0), lambda a, s: a + s["score"])
    return scored.select(
        "doc_id",
        F.when(best["score"] > 0, lookup(to_type, best["type"])).alias("label"),
        F.when(best["score"] > 0, best["type"]).alias("doc_type"),
        best["score"].alias("score"),
        F.when(total > 0, F.round(best["score"] / total, 2)).alias("share"),
    )


# Retention class per type for advisory routing records.
RETENTION = {
    "supplier_invoice": "financial-7y",
    "purchase_order": "financial-7y",
    "warranty_claim": "ops-3y",
    "quality_inspection": "ops-3y",
    "safety_incident": "hr-permanent",
    "hr_document": "hr-permanent",
    "shipping_manifest": "ops-3y",
    "marketing": "transient",
    "supplier_contract": "financial-7y",
}


def advise_routing(docs: DataFrame) -> DataFrame:
    """The advisory seven-key routing record per document, as JSON text.

    doc_type and confidence come from the cue classifier; sensitivity from
    personal data found (SSN: restricted, e-mail or phone: confidential);
    needs_extraction from the density of captioned fields; needs_qa from
    the amount of paragraph prose.
    """
    from paperlane.operators.privacy import EMAIL, PHONE, SSN

    cls = classify_documents(docs, policy.DOC_TYPES)
    text = F.coalesce(F.col("text"), F.lit(""))
    fields = F.regexp_count(text, F.lit(r"(?m)^[A-Z][A-Za-z /()]{1,40}: \S"))
    prose = F.regexp_count(text, F.lit(r"(?m)^[^\n|:]{200,}$"))
    sens = (
        F.when(F.regexp_count(text, F.lit(SSN)) > 0, "restricted")
        .when((F.regexp_count(text, F.lit(EMAIL)) + F.regexp_count(text, F.lit(PHONE))) > 0, "confidential")
        .otherwise("internal")
    )
    feats = docs.select("doc_id", fields.alias("fields"), prose.alias("prose"), sens.alias("sensitivity"))
    j = cls.join(feats, "doc_id")
    doc_type = F.coalesce(F.col("doc_type"), F.lit("unknown"))
    record = F.struct(
        doc_type.alias("doc_type"),
        F.coalesce(F.col("share"), F.lit(0.0)).cast("double").alias("confidence"),
        F.col("sensitivity").alias("sensitivity"),
        (F.col("fields") >= 3).alias("needs_extraction"),
        (F.col("prose") >= 1).alias("needs_qa"),
        F.coalesce(lookup(RETENTION, doc_type), F.lit("unclassified")).alias("retention_class"),
        F.format_string(
            "%d cue hits for %s, %d captioned fields, %d prose paragraphs",
            F.coalesce(F.col("score"), F.lit(0)), doc_type, F.col("fields"), F.col("prose"),
        ).alias("why"),
    )
    return j.select("doc_id", F.to_json(record).alias("routing"))


def batch_prompt(df: DataFrame, template: str, columns: Sequence[str],
                 model: Callable[[list[str]], list[str]], required_keys: Sequence[str] = (),
                 enums: dict[str, Sequence[str]] | None = None, key: str = "doc_id") -> DataFrame:
    """Build a prompt per row, call ``model`` once per Arrow batch, check replies.

    ``template`` is a ``format_string`` pattern over ``columns``.  ``model``
    maps a list of prompts to a list of replies (JSON text).  Adds ``prompt``,
    ``reply`` and ``error``: NULL when the reply is a JSON object holding
    every required key with allowed enum values, else the first problem.
    """
    import sys

    import pandas as pd
    from pyspark import cloudpickle

    # Ship this package's functions by value so Python workers need not have
    # it installed.
    cloudpickle.register_pickle_by_value(sys.modules["paperlane"])
    prompts = df.select(key, F.format_string(template, *[F.col(c) for c in columns]).alias("prompt"))

    def call(batches):
        for pdf in batches:
            replies = model(pdf["prompt"].fillna("").tolist())
            yield pd.DataFrame({key: pdf[key], "prompt": pdf["prompt"], "reply": replies})

    key_type = dict(df.dtypes)[key]
    out = prompts.mapInPandas(call, f"{key} {key_type}, prompt string, reply string")
    v = F.try_parse_json(F.trim(F.col("reply")))
    is_obj = F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
    err = F.when(~is_obj, F.lit("reply is not a JSON object"))
    for k in required_keys:
        err = err.when(F.variant_get(v, f"$.{k}", "variant").isNull(), F.lit(f"missing key {k}"))
    for k, allowed in (enums or {}).items():
        val = F.try_variant_get(v, f"$.{k}", "string")
        err = err.when(~val.isin(list(allowed)), F.concat(F.lit(f"bad {k}: "), val))
    return out.withColumn("error", err)


def rule_advice_model(prompts: list[str]) -> list[str]:
    """A deterministic stand-in model: five-key advice from the prompt's fields.

    Prompts carry 'status=<claim status>; amount=<amount>'.  Used when no
    hosted model is configured, and in tests.
    """
    out = []
    for p in prompts:
        m = re.search(r"status=([^;]*)", p or "")
        status = m.group(1).strip() if m else ""
        a = re.search(r"amount=([0-9]+(?:\.[0-9]+)?)", p or "")
        amount = float(a.group(1)) if a else 0.0
        if status == policy.OUTSIDE:
            urgency = "now" if amount >= 5000 else "this week"
            step = "Deny the claim and request supplier recovery"
        elif status == policy.NEEDS_REVIEW:
            urgency, step = "routine", "Complete the unreadable fields from the form"
        else:
            urgency, step = "routine", "Approve the claim"
        out.append(json.dumps({
            "diagnosis": f"claim is {status or 'unknown'}",
            "next_step": step,
            "escalate_to": "Warranty manager" if urgency == "now" else "Claims desk",
            "urgency": urgency,
            "draft_note": f"Amount {amount:.2f} USD reviewed.",
        }))
    return out


ADVICE_KEYS = ["diagnosis", "next_step", "escalate_to", "urgency", "draft_note"]
URGENCY = ["now", "this week", "routine"]


# What tells types apart, wherever it stands in a text: captions, table headers
# and headings.  Body prose is shared by all types and only adds noise.
FORM_LINES = r"(?m)^[ \t]*([^\n:|]{2,40}:|[^\n|]{2,30}\|[^\n\d]*$|[^\n.:|\d]{3,40}$)"


def form_terms(text):
    """The title's words and each caption, table header and heading of the whole text as terms."""
    t = F.lower(F.coalesce(text, F.lit("")))
    title = F.transform(F.regexp_extract_all(F.regexp_extract(t, r"^([^\n]*)", 1), F.lit(r"[\p{L}]+"), 0), lambda w: F.concat(F.lit("title "), w))
    return F.concat(title, F.array_distinct(F.regexp_extract_all(t, F.lit(FORM_LINES), 1)))


def train_type_classifier(examples: DataFrame, holdout: DataFrame, num_features: int = 1 << 18):
    """Train a multinomial naive Bayes type classifier on document text.

    ``examples`` and ``holdout`` have doc_id, text and doc_type (one of the
    nine keys).  The whole text's form terms are hashed into term frequencies and reweighted by IDF;
    training is a distributed aggregate, so it scales with the corpus.
    Returns the held-out rows with ``predicted``.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import NaiveBayes
    from pyspark.ml.feature import IDF, HashingTF

    types = policy.DOC_TYPES
    index = {t: str(i) for i, t in enumerate(types)}

    def prep(df):
        return df.select(
            "doc_id",
            form_terms(F.col("text")).alias("tokens"),
            lookup(index, F.col("doc_type")).cast("double").alias("label"),
            "doc_type",
        )

    pipe = Pipeline(stages=[
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=num_features),
        IDF(inputCol="tf", outputCol="features"),
        NaiveBayes(featuresCol="features", labelCol="label", modelType="multinomial", smoothing=0.1),
    ])
    model = pipe.fit(prep(examples))
    pred = model.transform(prep(holdout))
    names = F.array(*[F.lit(t) for t in types])
    return pred.select(
        "doc_id",
        F.element_at(names, F.col("prediction").cast("int") + 1).alias("predicted"),
        F.col("doc_type").alias("label"),
    )
