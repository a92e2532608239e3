"""Toxicity scores from confirmed toxic examples and unlabelled text.

A missing label does not mean a clean text, so the classifier learns from
positive and unlabelled examples.  Its risk is that of the positives plus that
of the unlabelled texts less the share the positives have in them, which the
class prior gives; the corrected part is kept from going below zero, where
flexible models overfit.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacework.llm.decontamination import normalised_words
from pacework.llm.tables import utf8, written

#: Examples of either kind to learn from at most, picked by a hash of their ids.
POSITIVES, UNLABELLED = 2_000, 6_000
STEMS = (4, 5, 6)
#: Words and stems the classifier looks at: in this share of the toxic texts at least, and more often than
#: in the others by so many standard errors; so many at most.  Rarer words only tell copies of one text apart.
COMMON, DISTINCT, VOCABULARY = 0.01, 5.0, 1_024


def word_hashes(text: bytes | None) -> np.ndarray:
    """The distinct words and word stems of a text, as sorted hashes.

    A stem is the first 4, 5 or 6 bytes; it finds insults inside compounds and
    inflected forms.
    """
    words = set(normalised_words(text))
    for size in STEMS:
        words |= {b"^" + w[:size] for w in words if len(w) > size and w[0] != 94}
    return np.sort(np.fromiter(map(xxhash.xxh3_64_intdigest, words), "u8", len(words)))


@dataclass(frozen=True)
class Classifier:
    """A logistic model over the presence of words."""

    words: np.ndarray
    weights: np.ndarray
    bias: float

    def margin(self, text: bytes | None) -> float:
        found = word_hashes(text)
        if not len(self.words) or not len(found):
            return self.bias
        at = np.minimum(np.searchsorted(self.words, found), len(self.words) - 1)
        return self.bias + float(self.weights[at[self.words[at] == found]].sum())

    def score(self, text: bytes | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.margin(text), -30, 30))))


def _vocabulary(rows: DataFrame, positives: int, unlabelled: int) -> np.ndarray:
    """Words whose frequencies in the two kinds differ most, in standard errors; at most :data:`VOCABULARY`.

    ``rows`` holds the ``kind`` of each text, 1 for positives, and its ``words``.
    """
    def count(batches):
        for batch in batches:
            kinds = np.repeat(batch.column(0).to_numpy(), [len(w) // 8 for w in batch.column(1).to_pylist()])
            words, inverse = np.unique(np.frombuffer(b"".join(batch.column(1).to_pylist()), "i8"), return_inverse=True)
            p, u = (np.bincount(inverse[kinds == kind], minlength=len(words)) for kind in (1, 0))
            yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(p), pa.array(u)], ["word", "p", "u"])

    counts = rows.mapInArrow(count, "word long, p long, u long").groupBy("word").agg(F.sum("p").alias("p"), F.sum("u").alias("u"))
    both = (F.col("p") + F.col("u") + 1) / (positives + unlabelled + 2)
    gap = (F.col("p") / positives - F.col("u") / unlabelled) / F.sqrt(both * (1 - both) * (1 / positives + 1 / unlabelled))
    best = counts.filter(F.col("p") >= COMMON * positives).withColumn("gap", gap).filter(F.col("gap") >= DISTINCT)
    return np.sort(np.array([w for w, in best.orderBy(F.desc("gap"), "word").select("word").limit(VOCABULARY).collect()], "i8").view("u8"))


def _presence(rows: DataFrame, words: np.ndarray) -> list[np.ndarray]:
    """Which of ``words`` each unlabelled and each positive text has: two tables of zeros and ones."""
    def look(batches):
        for batch in batches:
            found = [np.packbits(np.isin(words, np.frombuffer(w, "u8"), assume_unique=True)).tobytes() for w in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], ["kind", "bits"])

    lines = rows.mapInArrow(look, "kind int, bits binary").orderBy("kind", "bits").collect()  # a few bytes for each of a bounded number of texts
    return [np.array([np.unpackbits(np.frombuffer(bits, "u1"), count=len(words)) for k, bits in lines if k == kind], "f4").reshape(-1, len(words)) for kind in (0, 1)]


def learn(words: np.ndarray, p: np.ndarray, u: np.ndarray, prior: float, steps: int = 400, rate: float = 0.05, sparse: float = 1e-3) -> Classifier:
    """Minimise the non-negative positive-unlabelled risk of the sigmoid loss.

    ``p`` and ``u`` tell which ``words`` the positive and the unlabelled texts have.

    Plain full-batch steps with momentum estimates; ``sparse`` pulls weights
    that carry little to zero, so long texts do not add up noise.
    """
    weights, bias = np.zeros(len(words), "f4"), float(np.log(prior / (1 - prior)))
    mean, square = np.zeros(len(words) + 1), np.zeros(len(words) + 1)
    sigmoid = lambda x: 1 / (1 + np.exp(-np.clip(x, -30, 30)))
    for step in range(1, steps + 1):
        on_p, on_u = sigmoid(p @ weights + bias), sigmoid(u @ weights + bias)
        # The sigmoid loss is bounded, so a few sure examples can't outweigh the rest of the corrected risk.
        bend_p, bend_u = on_p * (1 - on_p) / len(p), on_u * (1 - on_u) / len(u)
        if on_u.mean() >= prior * on_p.mean():
            to_p, to_u = -2 * prior * bend_p, bend_u
        else:  # step back from the region where the corrected risk is negative
            to_p, to_u = prior * bend_p, -bend_u
        slope = np.append(to_p.astype("f4") @ p + to_u.astype("f4") @ u, to_p.sum() + to_u.sum())
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        move = rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
        weights = weights - move[:-1].astype("f4")
        weights = np.maximum(weights - rate * sparse, 0)  # a telling word never speaks for a text
        bias -= float(move[-1])
    return Classifier(words, weights.astype("f8"), bias)


def _held_out(id_col: str):
    """The fifth of all rows whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> Classifier:
    """Fit the classifier on at most :data:`POSITIVES` toxic and :data:`UNLABELLED` other texts.

    Only rows outside the held-out fifth count.  The class prior is the share
    of toxic rows among the labelled ones.  The words of the texts stay with the
    executors; the driver only gets which of the telling words each text has.

    Rows without an id are not learned from.  Rows that share one count as often
    as they occur, toxic if one of their labels is.  Without toxic or without
    other texts every score is the class prior.
    """
    known = labels.filter(~_held_out(id_col) & F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).groupBy(id_col).agg(F.max(label_col).alias("__toxic"))
    toxic, total = known.agg(F.coalesce(F.sum((F.col("__toxic") == 1).cast("long")), F.lit(0)), F.count("*")).first()
    order = (F.xxhash64(id_col), F.col(id_col))
    chosen = written(known.filter("__toxic = 1").select(id_col).orderBy(*order).limit(POSITIVES).withColumn("__kind", F.lit(1))
                     .unionAll(docs.select(id_col).filter(~_held_out(id_col) & F.col(id_col).isNotNull()).orderBy(*order).limit(UNLABELLED).withColumn("__kind", F.lit(0))))

    def features(batches):
        for batch in batches:
            rows = [word_hashes(t).tobytes() for t in utf8(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.binary())], ["kind", "words"])

    # Both kinds are bounded, so their ids may go to every executor.
    rows = written(docs.select(id_col, F.col(text_col).cast("string").alias("__text")).join(F.broadcast(chosen), id_col)
                   .select("__kind", "__text").mapInArrow(features, "kind int, words binary"))
    prior = min(0.5, max(1e-3, toxic / max(1, total)))
    sizes = {r.kind: r["count"] for r in rows.groupBy("kind").count().collect()}
    if len(sizes) < 2:
        return Classifier(np.zeros(0, "u8"), np.zeros(0), float(np.log(prior / (1 - prior))))
    words = _vocabulary(rows, sizes[1], sizes[0])
    unlabelled, positive = _presence(rows, words)
    return learn(words, positive, unlabelled, prior)


def toxicity(docs: DataFrame, model: Classifier, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every text: ``id_col, held_out, score`` (0 to 1) and ``predicted`` (score of 0.5 or more).

    Only the text decides.  Null and empty texts get the score of a text
    without known words.  Every row gets a row, repeated ones included, and an
    empty table gives an empty result.
    """
    def scan(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array([model.score(t) for t in utf8(batch.column(2))], pa.float64())],
                                             [id_col, "held_out", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(id_col, _held_out(id_col).alias("held_out"), F.col(text_col).cast("string"))
    return rows.mapInArrow(scan, f"`{id_col}` {kind}, held_out boolean, score double").withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


