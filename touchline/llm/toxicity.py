"""Toxicity as a severity grade, by cumulative-link ordinal regression.

The grades are ordered, so one weight vector serves all of them and only the
thresholds between grades differ: ``P(grade <= k) = sigmoid(threshold_k - score)``.
The score adds up the weights of a text's distinct words and word beginnings.  The
result is the expected grade.

The model is fitted on at most ``SAMPLE`` labelled documents, half of them toxic where
there are enough, chosen by a hash of the id.  All documents are scored.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.common import as_bytes, by_batch, table, written

SAMPLE = 8000
GRADES = 4
#: Features are hashed to this many slots; those in fewer labelled documents than LEAST are left out.
SLOTS, LEAST = 1 << 20, 3
#: Expected grade from which a document counts as toxic.
TOXIC_FROM = 0.5
_PLAIN = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in range(128)) + bytes(range(128, 256))


def distinct_words(text: bytes) -> set[bytes]:
    """Lower-cased words without ASCII punctuation."""
    return set(text.translate(_PLAIN).lower().split())


def word_features(word: bytes) -> tuple[int, int, int]:
    """Slots of the word and of its first four and five bytes."""
    return tuple(zlib.crc32(x) % SLOTS for x in (word + b"$", word[:4], word[:5]))


class OrdinalModel:
    """Feature weights shared by all grades, and the thresholds between them."""

    def __init__(self, weights: dict[int, float], thresholds: np.ndarray):
        self.weights, self.thresholds = weights, thresholds
        self.of_word: dict[bytes, float] = {}

    def score(self, words: Iterable[bytes]) -> float:
        known = self.of_word
        if len(known) > 500_000:
            known.clear()
        total = 0.0
        for word in words:
            value = known.get(word)
            if value is None:
                value = known[word] = sum(self.weights.get(f, 0.0) for f in word_features(word))
            total += value
        return total

    def severity(self, text: bytes) -> float:
        """The expected grade, from 0 to the highest."""
        return float((1 / (1 + np.exp(np.clip(self.thresholds - self.score(distinct_words(text)), -50, 50)))).sum())


def fit(texts: list[list[int]], grades: np.ndarray, n_grades: int = GRADES, rounds: int = 300, decay: float = 1e-3) -> OrdinalModel:
    """Fits the model to feature lists and grades by full gradient steps.

    Without rows every severity is near zero.
    """
    if not any(map(len, texts)) or not np.any(grades):
        return OrdinalModel({}, np.full(n_grades - 1, 20.0))
    rows = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    slots, columns = np.unique(np.concatenate(texts), return_inverse=True)
    pairs = np.unique(rows.astype(np.int64) * len(slots) + columns)
    in_docs = np.bincount(pairs % len(slots), minlength=len(slots))
    in_toxic = np.bincount((pairs % len(slots))[grades[pairs // len(slots)] > 0], minlength=len(slots))
    # A feature is of use if toxic and clean documents hold it at clearly different rates.
    rate = (grades > 0).mean()
    useful = (in_docs >= LEAST) & (np.abs(in_toxic - rate * in_docs) > 3 * np.sqrt(in_docs * rate * (1 - rate)) + 0.5)
    place = np.cumsum(useful) - 1
    keep = useful[columns]
    rows, columns = rows[keep], place[columns[keep]]
    weights, thresholds = np.zeros(useful.sum()), np.linspace(1.0, 3.0, n_grades - 1)
    speed_w, speed_t = np.full(len(weights), 1e-8), np.full(n_grades - 1, 1e-8)
    above = grades[:, None] > np.arange(n_grades - 1)
    for _ in range(rounds):
        score = np.bincount(rows, weights[columns], minlength=len(texts))
        # Each threshold is a question "above it?" with the same weights.
        error = above - 1 / (1 + np.exp(np.clip(thresholds - score[:, None], -50, 50)))
        grad_w = np.bincount(columns, error.sum(axis=1)[rows], minlength=len(weights)) / len(texts) - decay * weights
        grad_t = -error.mean(axis=0)
        speed_w += grad_w**2
        speed_t += grad_t**2
        weights += 0.3 * grad_w / np.sqrt(speed_w)
        thresholds = np.maximum.accumulate(thresholds + 0.3 * grad_t / np.sqrt(speed_t))
    return OrdinalModel(dict(zip(slots[useful].tolist(), weights.tolist())), thresholds)


def severity_grades(toxic: np.ndarray, texts: list[list[int]], n_grades: int = GRADES) -> np.ndarray:
    """Grades for documents that are only labelled toxic or not.

    Clean is 0.  Toxic documents are split evenly into the higher grades by how many
    features they have that clean documents lack.
    """
    clean = np.unique(np.concatenate([np.empty(0, np.int32), *[t for t, x in zip(texts, toxic) if not x]]))
    own = [t for t, x in zip(texts, toxic) if x]
    if not own:
        return np.zeros(len(texts), int)
    slots, counts = np.unique(np.concatenate([np.unique(t) for t in own]), return_counts=True)
    marks = np.setdiff1d(slots[counts >= LEAST], clean)
    hits = np.array([np.isin(np.unique(t), marks).sum() for t in own])
    edges = np.quantile(hits, np.arange(1, n_grades - 1) / (n_grades - 1))
    grades = np.zeros(len(texts), int)
    grades[np.asarray(toxic, bool)] = 1 + np.searchsorted(edges, hits, "left")
    return grades


def fitted_model(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> OrdinalModel:
    """The model for ``docs (doc_id, text)`` and ``labels (doc_id, toxic)``; null labels are left out."""
    known = labels.where("toxic is not null and doc_id is not null").select("doc_id", "toxic").dropDuplicates(["doc_id"])
    order = F.xxhash64("doc_id")
    chosen = known.where("toxic = 1").orderBy(order, "doc_id").limit(sample // 2).unionByName(
        known.where("toxic = 0").orderBy(order, "doc_id").limit(sample // 2)
    )
    pairs = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def features(batch: dict) -> dict:
        found = [sorted({f for w in distinct_words(as_bytes(t)) for f in word_features(w)}) for t in batch["text"]]
        return {"doc_id": batch["doc_id"], "toxic": batch["toxic"], "slots": found}

    schema = "doc_id long, toxic int, slots array<int>"
    narrow = pairs.select("doc_id", F.col("toxic").cast("int").alias("toxic"), "text")
    found = written(by_batch(narrow, features, schema), "toxicity-features")
    wanted = telling_slots(found)

    def telling(batch: dict) -> dict:
        slots = [x.values.to_numpy() for x in batch["slots"]]
        return batch | {"slots": [x[np.isin(x, wanted)] for x in slots]}

    rows = by_batch(found, telling, schema).toArrow().sort_by("doc_id")
    texts = [np.array(x, np.int64) for x in rows["slots"].to_pylist()]
    return fit(texts, severity_grades(rows["toxic"].to_numpy() == 1, texts))


def telling_slots(found: DataFrame) -> np.ndarray:
    """Slots whose rates in toxic and clean documents differ clearly, and those that clean documents lack.

    The others get no weight.  They are told apart in Spark, so that the driver holds at
    most ``SLOTS`` numbers and each document's telling slots.
    """
    rate = found.agg(F.avg("toxic")).first()[0] or 0.0
    n, hits = F.col("n"), F.col("hits")
    away = F.abs(hits - F.lit(rate) * n) > 3 * F.sqrt(n * F.lit(rate * (1 - rate))) + 0.5
    counted = found.select("toxic", F.explode("slots").alias("slot")).groupBy("slot").agg(F.count("*").alias("n"), F.sum("toxic").alias("hits"))
    kept = counted.where((n >= LEAST) & (away | (hits == n))).select("slot")
    return kept.toArrow()["slot"].to_numpy()


def severities(docs: DataFrame, model: OrdinalModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``severity`` of every row; null and empty texts get the grade of a text without words."""
    narrow = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    of = lambda batch: {"id": batch["id"], "severity": [model.severity(as_bytes(t)) for t in batch["text"]]}
    return by_batch(narrow, of, "id long, severity double")


def without_toxic(docs: DataFrame, labels: DataFrame, limit: float = TOXIC_FROM) -> DataFrame:
    """``docs`` without the rows whose expected grade reaches ``limit``."""
    model = fitted_model(docs, labels)

    @F.pandas_udf("double")
    def severity(texts):
        return texts.map(lambda t: model.severity((t or "").encode()))

    return docs.where(severity(F.col("text")) < limit)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's expected severity and whether it counts as toxic."""
    docs = table(spark, folder, "documents")
    graded = severities(docs, fitted_model(docs, table(spark, folder, "labels")))
    return graded.select(F.col("id").alias("doc_id"), "severity", (F.col("severity") >= TOXIC_FROM).alias("toxic"))
