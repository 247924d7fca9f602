"""Toxicity scores learned from confirmed toxic examples and unlabelled text.

Training is non-negative positive-unlabelled learning: the unlabelled texts hold
an assumed share of toxic ones, the class prior, and the risk estimator takes
that share out of their loss. Its negative part is never let below zero, which
keeps the model from explaining away the unlabelled toxic texts.

A text is described by its distinct words and word beginnings. The model is
linear and small; it is fitted with numpy on a bounded sample of texts and then
scores every whole text.

Defined cases: a NULL or empty text has no features and gets the score of the
bias alone; repeated rows are scored each; an empty table gives no rows; without
positive examples every score is 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.words import WordReader, mix64, slices

# Upper bounds of the training sample.
POSITIVE_TEXTS = 3000
UNLABELLED_TEXTS = 9000
FEATURES = 600

BEGINNINGS = (4, 5)


@dataclass
class ToxicityModel:
    """Weights of features; the score is the logistic function of their sum."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def text_features(texts: pa.Array, reader: WordReader) -> tuple[np.ndarray, np.ndarray]:
    """Feature codes of words and their beginnings, and the text of each."""
    words = reader.read(texts)
    doc = np.repeat(np.arange(len(texts)), np.diff(words.first))
    codes = [words.codes, *(reader.beginnings(words, size) for size in BEGINNINGS)]
    codes = [mix64(c + np.uint64(kind)) >> np.uint64(32) for kind, c in enumerate(codes)]
    return np.concatenate(codes).astype(np.uint32), np.tile(doc, len(codes))


def feature_sample(docs: DataFrame, limit: int) -> list[np.ndarray]:
    """The distinct features of at most ``limit`` texts of ``docs``."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = WordReader(lower=True)
        for part in (s for batch in batches for s in slices(batch)):
            codes, doc = text_features(part["text"], reader)
            both = np.unique(doc.astype(np.uint64) << np.uint64(32) | codes)
            cuts = np.searchsorted(both >> np.uint64(32), np.arange(1, part.num_rows))
            yield pa.RecordBatch.from_arrays([pa.array(
                [x.astype(np.uint32).tobytes() for x in np.split(both, cuts)], pa.binary())], ["held"])

    rows = docs.select("text").mapInArrow(describe, "held binary").limit(limit).collect()
    return [np.frombuffer(row["held"], dtype=np.uint32) for row in rows]


def non_negative_pu(positive: np.ndarray, unlabelled: np.ndarray, prior: float,
                    steps: int = 300, rate: float = 0.05, decay: float = 1e-4) -> np.ndarray:
    """Weights, the bias last, that minimise the non-negative PU risk.

    With the logistic loss, the risk is ``prior * loss(positive as toxic)`` plus
    ``loss(unlabelled as clean) - prior * loss(positive as clean)``, the latter
    at least 0. While it is below 0, steps go the way that raises it.
    """
    share = lambda x: 1 / (1 + np.exp(-np.clip(x, -30, 30)))
    soft = lambda x: np.logaddexp(0, x)
    # Many texts hold the same few features: each row once, with its share.
    (p, of_p), (u, of_u) = (np.unique(x, axis=0, return_counts=True) for x in (positive, unlabelled))
    of_p, of_u = prior * of_p / len(positive), of_u / len(unlabelled)
    p, u = p.astype(float), u.astype(float)
    weights = np.zeros(p.shape[1])
    weights[-1] = -2.0
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        sum_p, sum_u = p @ weights, u @ weights
        clean = of_u @ soft(sum_u) - of_p @ soft(sum_p)
        down = (of_u * share(sum_u)) @ u - (of_p * share(sum_p)) @ p
        up = -(of_p * share(-sum_p)) @ p
        slope = (up + down if clean >= 0 else -down) + decay * np.append(weights[:-1], 0)
        mean = 0.9 * mean + 0.1 * slope
        square = 0.999 * square + 0.001 * slope ** 2
        weights -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return weights


def train(positive: DataFrame, unlabelled: DataFrame, prior: float,
          positive_texts: int = POSITIVE_TEXTS,
          unlabelled_texts: int = UNLABELLED_TEXTS) -> ToxicityModel:
    """Fit a model to ``text`` columns; the bounds limit the texts looked at.

    Only features whose share of texts clearly differs between both samples
    enter the model.
    """
    toxic = feature_sample(positive, positive_texts)
    mixed = feature_sample(unlabelled, unlabelled_texts)
    if toxic and not mixed:
        raise ValueError("there are toxic texts, but no unlabelled ones to learn from")
    if not toxic:
        return ToxicityModel(np.zeros(0, np.uint32), np.zeros(0), -30.0)
    names, in_toxic = np.unique(np.concatenate(toxic), return_counts=True)
    others, count = np.unique(np.concatenate(mixed), return_counts=True)
    where = np.searchsorted(others, names).clip(0, max(len(others) - 1, 0))
    in_mixed = np.where(others[where] == names, count[where], 0) if len(others) else 0 * in_toxic
    p, u = in_toxic / len(toxic), in_mixed / len(mixed)
    spread = np.sqrt((p * (1 - p) + 1 / len(toxic)) / len(toxic) + (u * (1 - u) + 1 / len(mixed)) / len(mixed))
    # A feature of toxic texts only is 1 / prior times as common among them.
    strength = np.where(p > u * (0.6 + 0.4 / max(prior, 0.01)), (p - u) / spread, 0)
    best = np.argsort(-strength, kind="stable")[:FEATURES]
    picked = np.sort(names[best[strength[best] > 2.5]])

    def table(texts: list[np.ndarray]) -> np.ndarray:
        rows = np.ones((len(texts), len(picked) + 1), dtype=bool)
        for row, held in zip(rows, texts):
            at = np.searchsorted(held, picked).clip(0, max(len(held) - 1, 0))
            row[:-1] = held[at] == picked if len(held) else False
        return rows

    weights = non_negative_pu(table(toxic), table(mixed), prior)
    return ToxicityModel(picked, weights[:-1], float(weights[-1]))


def score(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """Add ``score``, from 0 to 1, to every row."""
    others = [c for c in docs.columns if c != "score"]
    packed = docs.select(F.struct(*[docs[c] for c in others]).alias("row"),
                         docs[text_col].alias("text"))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = WordReader(lower=True)
        known = np.zeros(1 << 20, dtype=bool)
        known[model.features >> 12] = True
        for part in (s for batch in batches for s in slices(batch)):
            codes, doc = text_features(part["text"], reader)
            maybe = np.flatnonzero(known[codes >> 12])
            both = np.unique(doc[maybe].astype(np.uint64) << np.uint64(32) | codes[maybe])
            codes = (both & np.uint64(0xFFFFFFFF)).astype(np.uint32)
            where = np.searchsorted(model.features, codes).clip(0, max(len(model.features) - 1, 0))
            total = np.full(part.num_rows, model.bias)
            if len(codes):
                hit = model.features[where] == codes
                np.add.at(total, (both >> np.uint64(32)).astype(np.int64)[hit], model.weights[where[hit]])
            yield pa.RecordBatch.from_arrays(
                [part["row"], pa.array(1 / (1 + np.exp(-np.clip(total, -30, 30))))], ["row", "score"])

    kind = packed.schema["row"].dataType.simpleString()
    scored = packed.mapInArrow(judge, f"row {kind}, score double")
    return scored.select(*[F.col(f"row.`{c}`").alias(c) for c in others], "score")


def learned_scores(docs: DataFrame, labels: DataFrame, learn_from: str = "true") -> DataFrame:
    """Train on ``labels`` (``doc_id, toxic``) and score all of ``docs``.

    ``learn_from`` is a condition on ``doc_id`` for rows whose labels may be used.
    The class prior is the toxic share of those labels.
    """
    usable = labels.where(learn_from).where("toxic is not null and doc_id is not null")
    prior = usable.agg(F.avg(F.col("toxic").cast("double"))).first()[0] or 0.0
    # At most POSITIVE_TEXTS ids, so they can travel to every task.
    chosen = (usable.where("toxic = 1").select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id")
              .limit(POSITIVE_TEXTS))
    positive = docs.join(F.broadcast(chosen), "doc_id", "left_semi")
    total = docs.count()
    share = min(1.0, 1.2 * UNLABELLED_TEXTS / max(total, 1))
    unlabelled = docs.where(learn_from).where(
        F.pmod(F.xxhash64("doc_id", F.lit("unlabelled")), F.lit(1 << 62)) < int(share * (1 << 62)))
    return score(docs, train(positive, unlabelled, prior))
