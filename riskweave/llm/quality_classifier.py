"""Quality scores from a quadratic discriminant over document statistics.

Good and bad documents are each described by a normal distribution of some
transformed statistics. Their means and covariances come from sums over all
labelled documents, so nothing is sampled. The covariances are shrunk towards
the common one and towards a diagonal, and their Cholesky factors are kept
with the model: a score is the difference of two log-densities, turned into
the probability that labelled documents with such a difference are good.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.llm.texts import as_bytes, map_batches
from riskweave.session import written

UPPER, DIGITS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789"
STOPS, SYMBOLS = b".,;:!?", b"#$%&*+/<=>@[\\]^_`{|}~"
CONTINUATION = bytes(range(0x80, 0xC0))
N_STATISTICS = 12
#: Bytes that are compressed at a time to see how much of a text repeats.
WINDOW = 1 << 15
#: Differences of log-densities are counted in steps of this size, up to the limit on either side.
BIN, LIMIT = 0.25, 100.0


def statistics(text: bytes) -> list[float]:
    """Numbers of a text whose distribution is near normal: logarithms of sizes, roots of shares."""
    words, lines, size = text.split(), [line for line in text.split(b"\n") if line.strip()], len(text)
    characters = len(text.translate(None, CONTINUATION))
    share = lambda some: ((size - len(text.translate(None, some))) / (characters + 20)) ** 0.5
    packed = sum(len(zlib.compress(text[i : i + WINDOW], 1)) for i in range(0, size, WINDOW))
    return [
        np.log(len(words) + 1), np.log((characters + 5) / (len(words) + 1)), np.log((len(set(words)) + 3) / (len(words) + 3)),
        np.log((packed + 50) / (size + 50)), ((len(lines) - len(set(lines))) / (len(lines) + 3)) ** 0.5, np.log((len(lines) + 1) / (len(words) + 5)),
        (sum(map(eq, words, words[1:])) / (len(words) + 5)) ** 0.5, share(UPPER), share(DIGITS), share(STOPS), share(b"!"), share(SYMBOLS)]


@dataclass
class Density:
    """A normal distribution: mean, inverse Cholesky factor of the covariance, and log-density at the mean with the class's share."""

    mean: np.ndarray
    whiten: np.ndarray
    peak: float

    def log(self, x: np.ndarray) -> np.ndarray:
        return self.peak - 0.5 * (((x - self.mean) @ self.whiten.T) ** 2).sum(axis=1)


@dataclass
class Classifier:
    good: Density | None
    bad: Density | None
    #: Log-odds of a good text are slope * difference + level.
    slope: float = 0.0
    level: float = 0.0

    def differences(self, x: np.ndarray) -> np.ndarray:
        if self.good is None or self.bad is None:
            return np.zeros(len(x))
        return np.clip(self.good.log(x) - self.bad.log(x), -LIMIT, LIMIT)

    def scores(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.slope * self.differences(x) + self.level)))


def densities(moments: dict[int, np.ndarray], spread: float = 0.02) -> list[Density | None]:
    """Densities of class 0 and 1 from sums of the outer products of (1, statistics).

    The fewer texts a class has, the more its covariance leans on the common one.
    """
    d, found = N_STATISTICS, []
    within, total = np.zeros((d, d)), sum(m[0, 0] for m in moments.values())
    for m in moments.values():
        within += m[1:, 1:] - np.outer(m[0, 1:], m[0, 1:]) / m[0, 0]
    common = within / total + 1e-6 * np.eye(d)
    for label in (0, 1):
        m = moments.get(label)
        if m is None:
            found.append(None)
            continue
        n, mean = m[0, 0], m[0, 1:] / m[0, 0]
        own = m[1:, 1:] / n - np.outer(mean, mean)
        shrunk = (n * own + 2 * d * common) / (n + 2 * d)
        shrunk = (1 - spread) * shrunk + spread * np.diag(np.diag(common))
        factor = np.linalg.cholesky(shrunk)
        found.append(Density(mean, np.linalg.inv(factor), float(np.log(n / total) - np.log(np.diag(factor)).sum())))
    return found


def calibrate(difference: np.ndarray, good: np.ndarray, texts: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and level of the log-odds of good texts over their difference, by Newton's method.

    ``good`` and ``texts`` are the numbers of good and of all texts with each
    difference. One text of each kind is added at 0, so the odds stay finite.
    """
    x = np.stack([np.append(difference, 0.0), np.ones(len(difference) + 1)], axis=1)
    good, texts = np.append(good, 1.0), np.append(texts, 2.0)
    w = np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-x @ w))
        slope = x.T @ (good - texts * p) - 1e-3 * w
        w += np.clip(np.linalg.solve((x * (texts * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), slope), -1, 1)
    return max(float(w[0]), 0.0), float(w[1])


def learned_from(id_col: str = "doc_id") -> Column:
    """Whether a document's label may be learned from: not if crc32 of its identifier is a multiple of 5."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 != 0, F.lit(True))


def measured(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and the ``statistics`` of every whole text; a null text counts as empty."""
    def compute(batch: pa.RecordBatch) -> dict:
        return {"doc_id": batch.column(0), "statistics": pa.array([statistics(text) for text in as_bytes(batch.column(1))], pa.list_(pa.float64()))}

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return map_batches(rows, compute, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, statistics array<double>")


def matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, N_STATISTICS)


def fit(texts: DataFrame, labels: DataFrame) -> Classifier:
    """A classifier from all labelled texts that may be learned from.

    ``texts`` is as from ``measured``; ``labels`` holds doc_id and quality (of
    several labels for one document, the highest counts). Without labels of
    both kinds the score is a constant.
    """
    known = labels.filter("quality is not null and doc_id is not null").groupBy("doc_id").agg((F.max("quality") > 0).cast("int").alias("good"))
    labelled = written(texts.filter(learned_from()).join(known, "doc_id").select("good", "statistics"), "quality-classifier")

    def sums(batch: pa.RecordBatch) -> dict:
        x, good = matrix(batch.column(1)), batch.column(0).to_numpy()
        x = np.hstack([np.ones((len(x), 1)), x])
        kinds = np.unique(good)
        return {"good": pa.array(np.repeat(kinds, x.shape[1] ** 2), pa.int32()), "place": pa.array(np.tile(np.arange(x.shape[1] ** 2), len(kinds)), pa.int32()),
                "value": pa.array(np.concatenate([(x[good == k].T @ x[good == k]).ravel() for k in kinds]))}

    found = map_batches(labelled, sums, "good int, place int, value double").groupBy("good", "place").agg(F.sum("value").alias("value"))
    table = found.orderBy("good", "place").toArrow()
    kinds, values = table["good"].to_numpy(), table["value"].to_numpy()
    model = Classifier(None, None)
    if len(values):
        model.bad, model.good = densities({int(k): values[kinds == k].reshape(N_STATISTICS + 1, -1) for k in np.unique(kinds)})

    def differences(batch: pa.RecordBatch) -> dict:
        return {"good": batch.column(0), "bin": pa.array(np.rint(model.differences(matrix(batch.column(1))) / BIN).astype(np.int32))}

    counts = map_batches(labelled, differences, "good int, bin int").groupBy("bin").agg(F.sum("good").alias("good"), F.count("*").alias("texts")).orderBy("bin").toArrow()
    model.slope, model.level = calibrate(*(counts[c].to_numpy().astype(float) * unit for c, unit in (("bin", BIN), ("good", 1), ("texts", 1))))
    return model


def document_scores(docs: DataFrame, labels: DataFrame, least: float = 0.3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How likely each document is good: ``doc_id``, ``held_out`` from learning, ``score`` and ``predicted`` (1 from ``least`` on)."""
    texts = written(measured(docs, id_col, text_col), "quality-classifier")
    model = fit(texts, labels)

    def compute(batch: pa.RecordBatch) -> dict:
        return {"doc_id": batch.column(0), "score": pa.array(model.scores(matrix(batch.column(1))))}

    scored = map_batches(texts, compute, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, score double")
    return scored.select("doc_id", (~learned_from()).alias("held_out"), "score", (F.col("score") >= least).cast("int").alias("predicted"))
