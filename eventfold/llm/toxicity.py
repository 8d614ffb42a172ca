"""Toxicity of whole texts: boosted trees over dense features, with calibrated scores.

A lexicon of abusive words and word beginnings is learned from labelled texts.
Features then say how dense its words are in a text, how close they stand to
someone being addressed, and how much of the text is shouted, punctuated or
written with characters in place of letters. Gradient-boosted trees turn them
into a raw score, and isotonic regression into a probability. Lexicon, trees
and calibration learn from different documents, so none relies on having seen
a text before.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventfold.llm.tasks import text_rows, with_text_results
from eventfold.session import scratch_path

#: Most labelled documents of each class that the model learns from.
TRAINING_DOCS = 6_000
#: Most entries of the lexicon, the least toxic texts an entry appears in, and its least log odds.
LEXICON_SIZE, LEAST_TEXTS, LEAST_ODDS = 5_000, 3, 1.5
NEAR_WORDS = 5
THRESHOLD = 0.7

#: Words that address someone, in English, German, French and Spanish.
SECOND_PERSON = frozenset(
    "you your yours yourself u ur du dich dir dein deine deinen ihr euch euer tu te toi ton ta tes vous votre vos tú ti tus usted ustedes vosotros".split()
)
#: Digits and signs often written for letters.
SUBSTITUTES = str.maketrans({"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i"})

FEATURES = 12
_TOKEN = re.compile(r"[^\W_]+(?:[@$!*0-9][^\W_]+)*")
_LETTERS = re.compile(r"[^\W\d_]+")
CACHE_ENTRIES = 300_000


def plain_form(token: str) -> str:
    """Lower case, with substituted characters as the letters they stand for."""
    return token if token.isalpha() else token.translate(SUBSTITUTES).replace("*", "")


def lexicon_forms(word: str) -> list[str]:
    """The word and its beginnings of four to six letters, which stand for its inflections."""
    return [word, *(f"{word[:n]}-" for n in (4, 5, 6) if len(word) >= n)]


class TextFeatures:
    """Dense features of texts for one lexicon."""

    def __init__(self, lexicon: dict[str, float]) -> None:
        self.lexicon = lexicon
        self.weights: dict[str, float] = {}

    def weight(self, token: str) -> float:
        found = self.weights.get(token)
        if found is None:
            if len(self.weights) > CACHE_ENTRIES:
                self.weights.clear()
            found = max(self.lexicon.get(f, 0.0) for f in lexicon_forms(plain_form(token)))
            self.weights[token] = found
        return found

    def of(self, text: str) -> list[float]:
        small = text.lower()
        tokens = _TOKEN.findall(small)
        words, chars = max(1, len(tokens)), max(1, len(text))
        known = self.weights
        hits = [i for i, t in enumerate(tokens) if (known[t] if t in known else self.weight(t))]
        weights = [self.weight(tokens[i]) for i in hits]
        near = sum(any(t in SECOND_PERSON for t in tokens[max(0, i - NEAR_WORDS) : i + NEAR_WORDS + 1]) for i in hits)
        disguised = sum(not tokens[i].isalpha() for i in hits)
        capitals = sum(w.isupper() for w in _LETTERS.findall(text) if len(w) > 2) if text != small else 0
        mixed = sum(not t.isalpha() and not t.isdigit() for t in tokens)
        return [
            1000.0 * len(hits) / words,
            1000.0 * sum(weights) / words,
            math.log1p(sum(weights)),
            max(weights, default=0.0),
            math.log1p(len({tokens[i] for i in hits})),
            1000.0 * near / words,
            math.log1p(near),
            capitals / words,
            (text.count("!") + text.count("?")) / chars,
            mixed / words,
            math.log1p(disguised),
            math.log1p(len(tokens)),
        ]


def _fold(part: int) -> Column:
    """Half of the documents for the lexicon (0), a third for the trees (1), a sixth for calibration (2)."""
    turn = F.pmod(F.xxhash64(F.lit("fold"), "doc_id"), F.lit(6))
    return {0: turn < 3, 1: (turn >= 3) & (turn < 5), 2: turn == 5}[part]


def learn_lexicon(labelled: DataFrame) -> dict[str, float]:
    """Log odds of words and word beginnings that mark toxic texts (``text``, ``toxic`` 0 or 1)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        toxic, clean = Counter(), Counter()
        for batch in batches:
            for text, label in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                words = {plain_form(t) for t in _TOKEN.findall((text or "").lower())}
                (toxic if label else clean).update({f for w in words for f in lexicon_forms(w)})
        forms = list(toxic | clean)
        columns = [pa.array(forms, pa.string()), *(pa.array([c[f] for f in forms], pa.int64()) for c in (toxic, clean))]
        yield pa.RecordBatch.from_arrays(columns, ["form", "toxic", "clean"])

    texts = labelled.groupBy().agg(F.sum("toxic").alias("t"), F.count("*").alias("n")).first()
    toxic, clean = texts["t"] or 0, texts["n"] - (texts["t"] or 0)
    odds = F.log((F.col("toxic") + 0.5) / (toxic + 1.0)) - F.log((F.col("clean") + 0.5) / (clean + 1.0))
    found = (
        labelled.select("text", "toxic")
        .mapInArrow(count, "form string, toxic long, clean long")
        .groupBy("form")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where(F.col("toxic") >= LEAST_TEXTS)
        .select("form", odds.alias("odds"), "toxic")
        .where(F.col("odds") >= LEAST_ODDS)
        .orderBy(F.desc(F.col("odds") * F.log1p("toxic")), "form")
        .limit(LEXICON_SIZE)
    )
    return {r["form"]: r["odds"] for r in found.toLocalIterator()}


class ToxicityModel:
    """A lexicon with the trees and the calibration learned on top of it."""

    def __init__(self, lexicon: dict[str, float], trees=None, calibration=None, constant: float = 0.0) -> None:
        self.lexicon, self.trees, self.calibration, self.constant = lexicon, trees, calibration, constant

    def features(self, df: DataFrame) -> DataFrame:
        shared = df.sparkSession.sparkContext.broadcast(self.lexicon)
        counters: list[TextFeatures] = []

        def compute(texts):
            if not counters:
                counters.append(TextFeatures(shared.value))
            return [[counters[0].of((t or b"").decode()) for t in texts]]

        return with_text_results(df, "dense array<double>", compute).withColumn("features", array_to_vector("dense")).drop("dense")

    def raw_scores(self, featured: DataFrame) -> DataFrame:
        return self.trees.transform(featured).withColumn("raw", vector_to_array("probability")[1])

    def score(self, df: DataFrame) -> DataFrame:
        """``df`` with ``score`` instead of its ``text``."""
        if self.trees is None:
            return df.drop("text").withColumn("score", F.lit(self.constant))
        kept = [c for c in df.columns if c != "text"]
        return self.calibration.transform(self.raw_scores(self.features(df))).select(*kept, "score")


def learn_toxicity(docs: DataFrame, labels: DataFrame, most_docs: int = TRAINING_DOCS) -> ToxicityModel:
    """Learn from about ``most_docs`` documents of each class.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``toxic`` (0 or
    1; 1 wins if a document has both). Without both classes the model is the
    constant share of toxic labels.
    """
    spark = docs.sparkSession
    known = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    sizes = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    if not (sizes.get(0) and sizes.get(1)):
        return ToxicityModel({}, constant=1.0 if sizes.get(1) else 0.0)
    share = F.when(F.col("toxic") == 1, min(1.0, most_docs / sizes[1])).otherwise(min(1.0, most_docs / sizes[0]))
    drawn = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    # The sample's ids are bounded by its size, the documents are not.
    path = scratch_path(spark, "toxicity-sample")
    text_rows(docs).join(F.broadcast(drawn), "doc_id").write.parquet(path)
    sample = spark.read.parquet(path)

    model = ToxicityModel(learn_lexicon(sample.where(_fold(0))))
    path = scratch_path(spark, "toxicity-features")
    model.features(sample.where(~_fold(0))).write.parquet(path)
    featured = spark.read.parquet(path)
    fitting, calibrating = featured.where(_fold(1)), featured.where(_fold(2))
    if min(part.select("toxic").distinct().count() for part in (fitting, calibrating)) < 2:
        fitting = calibrating = featured
    if fitting.select("toxic").distinct().count() < 2:
        return ToxicityModel({}, constant=sizes[1] / (sizes[0] + sizes[1]))
    # Classes count as in the labels, not as in the sample.
    weight = F.when(F.col("toxic") == 1, max(1.0, sizes[1] / most_docs)).otherwise(max(1.0, sizes[0] / most_docs))
    trees = GBTClassifier(labelCol="toxic", weightCol="weight", maxIter=20, maxDepth=3, stepSize=0.3, seed=1)
    model.trees = trees.fit(fitting.withColumn("weight", weight))
    calibration = IsotonicRegression(featuresCol="raw", labelCol="toxic", weightCol="weight", predictionCol="score")
    model.calibration = calibration.fit(model.raw_scores(calibrating.withColumn("weight", weight)))
    return model


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed third of the documents whose labels no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def toxicity_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` of every document row.

    Null and empty texts have no words and get the score that such texts get;
    repeated rows are scored each; other columns are ignored.
    """
    model = learn_toxicity(docs, labels.where(~held_out()))
    return model.score(text_rows(docs)).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
