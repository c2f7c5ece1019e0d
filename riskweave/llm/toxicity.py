"""Toxicity of texts: a small convolutional network, trained here with numpy.

Words are hashed, and each hash that is common enough in the labelled sample
has an embedding; all others share a zero row. Filters of several widths
slide over the embeddings, each keeps its highest value in the text, and a
logistic layer turns those into a score. So a few bad words count the same
in a short note and in a long article. For decisions, each language has the
threshold that separates its own labelled texts best.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StructType

from riskweave.llm.texts import as_bytes, map_batches

WIDTHS, FILTERS, DIMENSIONS = (1, 2, 3), 4, 8
#: First table column of each width's filters, one group of columns per place in the window.
STARTS = {w: FILTERS * sum(WIDTHS[:i]) for i, w in enumerate(WIDTHS)}
#: Labelled texts that the network is fitted on, at most, and the most words that one of them may have.
FITTED_ROWS, FITTED_WORDS = 8000, 50_000
#: Log-odds are counted in steps of this size to find thresholds.
BIN = 0.02
#: Letters, digits and all bytes beyond ASCII make up words; A-Z become lower case.
WORD_BYTES = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in bytes(range(256)).lower())


def word_hashes(text: bytes) -> np.ndarray:
    words = text.translate(WORD_BYTES).split()
    return np.fromiter(map(zlib.crc32, words), np.uint32, len(words))


@dataclass
class Network:
    known: np.ndarray  # sorted hashes; row 0 of the embeddings is for all others
    embeddings: np.ndarray
    filters: np.ndarray  # dimensions x (places in the window x filters, for each width)
    bias: np.ndarray
    output: np.ndarray
    prior: float  # log-odds without any filter's say
    thresholds: dict[str | None, float] = field(default_factory=dict)

    def ids(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.known):
            return np.zeros(len(hashes), np.int32)
        at = np.searchsorted(self.known, hashes).clip(max=len(self.known) - 1)
        return np.where(self.known[at] == hashes, at + 1, 0).astype(np.int32)

    def slide(self, ids: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, dict[int, np.ndarray]]:
        """All texts as one row of ids with zeros between them, where each starts, and each width's filter values."""
        gap = np.zeros(max(WIDTHS), np.int32)
        row = np.concatenate([part for text in ids for part in (text, gap)])
        starts = np.cumsum([0] + [len(text) + len(gap) for text in ids[:-1]])
        table = (self.embeddings @ self.filters).astype(np.float32)
        values = {}
        for w in WIDTHS:
            total = np.zeros((len(row), FILTERS), np.float32)
            for j in range(w):
                columns = slice(STARTS[w] + j * FILTERS, STARTS[w] + (j + 1) * FILTERS)
                total[: len(row) - j] += table[:, columns][row[j:]]
            values[w] = total
        return row, starts, values

    def log_odds(self, ids: list[np.ndarray]) -> np.ndarray:
        _, starts, values = self.slide(ids)
        pooled = np.concatenate([np.maximum.reduceat(values[w], starts) for w in WIDTHS], axis=1)
        return np.tanh(pooled + self.bias) @ self.output + self.prior

    def scores(self, texts: list[np.ndarray], words_at_once: int = 200_000) -> np.ndarray:
        """Scores of texts given by their word hashes, a bounded number of words at a time."""
        found, waiting, n = [np.empty(0)], [], 0
        for text in texts:
            waiting.append(self.ids(text))
            n += len(text)
            if n > words_at_once:
                found.append(self.log_odds(waiting))
                waiting, n = [], 0
        if waiting:
            found.append(self.log_odds(waiting))
        return 1 / (1 + np.exp(-np.concatenate(found).astype(np.float64).clip(-30, 30)))


def train(texts: list[np.ndarray], toxic: np.ndarray, least_texts: int = 4, epochs: int = 8, batch: int = 64,
          rate: float = 0.05, seed: int = 11) -> Network:
    """Fit the network on word hashes and labels by AdaGrad.

    The first dimension of an embedding starts at how much more often toxic
    texts have the word. With a single class, the score is one constant.
    """
    rng = np.random.default_rng(seed)
    toxic = toxic.astype(np.float64)
    prior = float(np.log((toxic.sum() + 1) / ((1 - toxic).sum() + 9)))
    distinct = [np.unique(text) for text in texts]
    known, place, count = np.unique(np.concatenate([np.empty(0, np.uint32), *distinct]), return_inverse=True, return_counts=True)
    of_text = np.repeat(toxic, [len(text) for text in distinct])
    in_toxic = np.bincount(place, of_text, minlength=len(known))
    common = count >= least_texts
    known, count, in_toxic = known[common], count[common], in_toxic[common]
    if not len(known) or not 0 < toxic.sum() < len(toxic):
        known, count, in_toxic = known[:0], count[:0], in_toxic[:0]
    lean = np.log((in_toxic + 0.5) / (toxic.sum() + 1)) - np.log((count - in_toxic + 0.5) / ((1 - toxic).sum() + 1))
    embeddings = rng.normal(0, 0.1, (len(known) + 1, DIMENSIONS))
    embeddings[1:, 0], embeddings[0] = lean / 3, 0
    filters = rng.normal(0, 0.2, (DIMENSIONS, FILTERS * sum(WIDTHS)))
    filters[0, ::2] = 0.5
    n = FILTERS * len(WIDTHS)
    net = Network(known, embeddings, filters, np.full(n, -0.5), np.full(n, 0.3), prior)
    if not len(known):
        net.output[:] = 0
        return net
    ids = [net.ids(text) for text in texts]
    weights = [net.embeddings, net.filters, net.bias, net.output]
    seen = [np.full_like(w, 1e-3) for w in weights]
    for _ in range(epochs):
        order = rng.permutation(len(ids))
        for some in np.split(order, range(batch, len(order), batch)):
            row, starts, values = net.slide([ids[i] for i in some])
            ends = np.append(starts[1:], len(row))
            best = np.concatenate([np.stack([a + values[w][a:b].argmax(axis=0) for a, b in zip(starts, ends, strict=True)]) for w in WIDTHS], axis=1)
            pooled = np.concatenate([np.take_along_axis(values[w], best[:, i * FILTERS : (i + 1) * FILTERS], axis=0) for i, w in enumerate(WIDTHS)], axis=1)
            hidden = np.tanh(pooled + net.bias)
            error = (1 / (1 + np.exp(-(hidden @ net.output + net.prior))) - toxic[some]) / len(some)
            back = error[:, None] * net.output * (1 - hidden**2)
            steps = [np.zeros_like(net.embeddings), np.zeros_like(net.filters), back.sum(axis=0), hidden.T @ error + 1e-4 * net.output]
            for i, w in enumerate(WIDTHS):
                at, push = best[:, i * FILTERS : (i + 1) * FILTERS], back[:, i * FILTERS : (i + 1) * FILTERS]
                for j in range(w):
                    columns = slice(STARTS[w] + j * FILTERS, STARTS[w] + (j + 1) * FILTERS)
                    words = row[np.minimum(at + j, len(row) - 1)]
                    steps[1][:, columns] += np.einsum("nfd,nf->df", net.embeddings[words], push)
                    np.add.at(steps[0], words, push[:, :, None] * net.filters[:, columns].T)
            steps[0][0] = 0
            for weight, step, sum_of_squares in zip(weights, steps, seen, strict=True):
                sum_of_squares += step**2
                weight -= rate * step / np.sqrt(sum_of_squares)
    return net


def best_cut(log_odds: np.ndarray, toxic: np.ndarray, texts: np.ndarray) -> float:
    """The log-odds that separate toxic texts best: the middle of all cuts whose F1 is within 1% of the highest.

    ``toxic`` and ``texts`` are the numbers of toxic and of all texts with these log-odds.
    """
    order = np.argsort(-log_odds, kind="stable")
    s, hits = log_odds[order], np.cumsum(toxic[order])
    f1 = 2 * hits / (np.cumsum(texts[order]) + toxic.sum())
    good = np.flatnonzero(f1 >= 0.99 * f1.max())
    return float((s[good[0]] + s[min(good[-1] + 1, len(s) - 1)]) / 2)


def learned_from(id_col: str = "doc_id") -> Column:
    """Whether a document's label may be learned from: not if crc32 of its identifier is a multiple of 5."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 != 0, F.lit(True))


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
        rows: int = FITTED_ROWS, words: int = FITTED_WORDS, least_toxic: int = 15) -> Network:
    """Train on at most ``rows`` labelled documents (``doc_id``, ``toxic``), chosen by hash.

    All others that may be learned from, a fifth at least, set the thresholds.
    Scores are shifted so that the common threshold is 0.5. It also holds for
    a language that is unknown or has fewer than ``least_toxic`` toxic texts
    among those. Longer texts than ``words`` are scored but not trained on.
    """
    docs = docs.select(id_col, text_col, lang_col)
    known = labels.filter("toxic is not null").groupBy(F.col("doc_id").alias(id_col)).agg(F.max("toxic").alias("toxic"))
    known = known.filter(learned_from(id_col) & F.col(id_col).isNotNull())
    sample = known.filter(F.pmod(F.xxhash64(id_col), F.lit(5)) != 4).orderBy(F.xxhash64(id_col), id_col).limit(rows)

    def hashed(batch: pa.RecordBatch) -> dict:
        texts = [word_hashes(text) for text in as_bytes(batch.column(0))]
        return {"words": pa.array([t.view(np.int32) if len(t) <= words else None for t in texts], pa.list_(pa.int32())),
                "toxic": batch.column(1), "place": batch.column(2), "id": batch.column(3)}

    chosen = docs.join(F.broadcast(sample), id_col).select(text_col, F.col("toxic").cast("int"), F.xxhash64(id_col, text_col).alias("place"), F.xxhash64(id_col).alias("id"))
    found = map_batches(chosen, hashed, "words array<int>, toxic int, place long, id long").filter("words is not null")
    # An identifier may be on any number of rows; one of them is enough.
    one = found.groupBy("id").agg(F.min(F.struct("place", "words", "toxic")).alias("one"))
    found = one.select("one.*").toArrow().sort_by("place")
    flat = found["words"].combine_chunks()
    texts = [np.asarray(t.values, np.int32).view(np.uint32) for t in flat]
    net = train(texts, found["toxic"].to_numpy() > 0)

    counts = score_counts(docs, known.join(F.broadcast(sample.select(id_col)), id_col, "left_anti"), net, id_col, text_col, lang_col)
    log_odds, toxic, n = counts["bin"].to_numpy() * BIN, counts["toxic"].to_numpy(), counts["texts"].to_numpy()
    langs = np.array(counts["lang"].to_pylist(), object)
    common = best_cut(log_odds, toxic, n) if toxic.sum() >= least_toxic else 0.0
    net.prior -= common
    net.thresholds[None] = 0.5
    for lang in {x for x in langs if x is not None}:
        own = langs == lang
        if toxic[own].sum() >= least_toxic:
            net.thresholds[lang] = float(1 / (1 + np.exp(common - best_cut(log_odds[own], toxic[own], n[own]))))
    return net


def score_counts(docs: DataFrame, known: DataFrame, net: Network, id_col: str, text_col: str, lang_col: str) -> pa.Table:
    """How many of the ``known`` documents, and how many toxic ones, each language has by log-odds (``bin``)."""

    def compute(batch: pa.RecordBatch) -> dict:
        scores = net.scores(list(_hashes(batch.column(1))))
        return {id_col: batch.column(0), "lang": batch.column(2), "bin": pa.array(np.rint(np.log(scores / (1 - scores)) / BIN).astype(np.int32))}

    # Texts stay where they are. Rows are summed up before the join, so an identifier that many share is no large group.
    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.filter(learned_from(id_col) & F.col(id_col).isNotNull()).select(id_col, text_col, F.col(lang_col).cast("string"))
    found = map_batches(texts, compute, f"{id_col} {kind}, lang string, bin int").groupBy(id_col, "lang", "bin").agg(F.count("*").alias("texts"))
    toxic = F.sum(F.when(F.col("toxic").cast("int") > 0, F.col("texts")).otherwise(0))
    return found.join(known, id_col).groupBy("lang", "bin").agg(toxic.alias("toxic"), F.sum("texts").alias("texts")).toArrow()


def score(docs: DataFrame, net: Network, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``docs`` with ``toxicity`` (0 to 1) and ``toxic`` (whether it reaches the threshold of its language).

    Columns of these names are replaced. A null text counts as empty.
    """
    docs = docs.drop("toxicity", "toxic")
    text, lang = docs.columns.index(text_col), docs.columns.index(lang_col)

    def compute(batch: pa.RecordBatch) -> dict:
        scores = net.scores(list(_hashes(batch.column(text))))
        least = np.array([net.thresholds.get(x, net.thresholds[None]) for x in batch.column(lang).to_pylist()])
        return dict(zip(batch.schema.names, batch.columns, strict=True)) | {"toxicity": pa.array(scores), "toxic": pa.array(scores >= least)}

    return map_batches(docs, compute, StructType([*docs.schema.fields]).add("toxicity", DoubleType()).add("toxic", BooleanType()))


def _hashes(column: pa.Array) -> Iterator[np.ndarray]:
    return map(word_hashes, as_bytes(column))


def document_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score of every document, and whether its label was held out from learning."""
    scored = score(docs.select("doc_id", "text", "lang"), fit(docs, labels))
    return scored.select("doc_id", (~learned_from()).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"), "toxic")
