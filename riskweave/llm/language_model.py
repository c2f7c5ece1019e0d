"""Log-probability of texts under a recurrent language model trained on the corpus.

Word counts cover all training texts. The network then learns from every
training text once, in two rounds: each task trains a copy on its own texts,
and every weight becomes the average of the copies that changed it, by their
number of words. The network grows with the vocabulary. Words without an
output of their own are scored by the class of their ending and their share
of that class, which is looked up in the counts by a join.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.llm import recurrent
from riskweave.llm.texts import ROW, as_bytes, map_batches, numbered
from riskweave.session import written

#: The end of a text as a token. No word is a space.
END = b" "
#: Words whose counts are sent to all tasks, and one more for each word that a larger network adds; the rest are joined.
COMMON_WORDS = 200_000
#: Words whose numbers the network gets together.
WORDS_AT_ONCE = 1_000_000


def learned_from(id_col: str = "doc_id") -> Column:
    """Whether a document is training text: not if crc32 of its identifier leaves 2 when divided by 7."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 7 != 2, F.lit(True))


def tokens(text: bytes) -> list[bytes]:
    return [*text.lower().split(), END]


def count_words(texts: DataFrame) -> DataFrame:
    """``word`` (binary) and its ``count`` in the only column of ``texts``, an end for each text included."""
    def count(batch: pa.RecordBatch) -> dict:
        found = Counter()
        for text in as_bytes(batch.column(0)):
            found.update(tokens(text))
        return {"word": pa.array(found.keys(), pa.binary()), "count": pa.array(found.values(), pa.int64())}

    return map_batches(texts, count, "word binary, count long", text=0).groupBy("word").agg(F.sum("count").alias("count"))


def ending_class(word: bytes) -> int:
    return zlib.crc32(word[-2:]) % recurrent.ENDING_CLASSES


class Vocabulary:
    """Counts and network numbers of words: own numbers for the most frequent, the class of their ending for the rest.

    It is made from the ``counts`` of common words, most frequent first, for a network with so many ``frequent`` words. Other words count 0.
    Words of similar frequency are numbered by the alphabet, so that those of one script or stem share most of the network's choices.
    """

    def __init__(self, counts: dict[bytes, int], frequent: int):
        self.frequent = frequent
        words = [END, *(word for word in counts if word != END)]
        for start, stop in recurrent.doublings(frequent)[1:]:
            words[start:stop] = sorted(words[start:stop])
        self.own = words[:frequent]
        self.place = {word: i for i, word in enumerate(words)}
        # The last entry, at -1, is for all words that have no place.
        self.counts = np.array([*(counts.get(word, 0) for word in words), 0], np.int64)
        self.numbers = np.array([*range(len(self.own)), *(self.frequent + ending_class(word) for word in words[self.frequent :]), 0], np.int32)

    def look_up(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The number and the count of each word."""
        place = np.fromiter(map(self.place.get, words, repeat(-1)), np.int32, len(words))
        numbers, others = self.numbers[place], np.flatnonzero(place < 0)
        numbers[others] = [self.frequent + ending_class(words[i]) for i in others.tolist()]
        return numbers, self.counts[place]


def portions(texts: Iterable[np.ndarray]) -> Iterator[list[np.ndarray]]:
    """The texts' word numbers, about ``WORDS_AT_ONCE`` at a time."""
    some, n = [], 0
    for text in texts:
        some.append(text)
        n += len(text)
        if n >= WORDS_AT_ONCE:
            yield some
            some, n = [], 0
    if some:
        yield some


def train_round(texts: DataFrame, vocabulary: Vocabulary, start: np.ndarray) -> np.ndarray:
    """The average of the copies that the tasks train from ``start``, each weight over the copies that changed it."""
    piece = 4096
    n_pieces = -(-len(start) // piece)
    # More copies than tasks can run would only be more to average.
    texts = texts.coalesce(4 * texts.sparkSession.sparkContext.defaultParallelism)

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, seen, n = recurrent.Weights(start.copy(), vocabulary.frequent), np.full(len(start), 1e-4, np.float32), 0
        for batch in batches:
            for some in portions(vocabulary.look_up(tokens(text))[0] for text in as_bytes(batch.column(0))):
                recurrent.learn(weights, seen, some)
                n += sum(map(len, some))
        if n:
            yield rows(dict(enumerate(np.split(weights.vector - start, range(piece, len(start), piece)))), n)

    def average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, n = {}, {}
        for batch in batches:
            for i, values, words in zip(*batch.columns, strict=True):
                i, moved, words = i.as_py(), values.values.to_numpy(), words.as_py()
                sums[i] = sums.get(i, 0) + moved.astype(np.float64) * words
                n[i] = n.get(i, 0) + (moved != 0) * words
        if sums:
            yield rows({i: (total / np.maximum(n[i], 1)).astype(np.float32) for i, total in sums.items()}, 0)

    def rows(parts: dict[int, np.ndarray], n: int) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(parts.keys(), pa.int32()), pa.array(list(parts.values()), pa.list_(pa.float32())), pa.array([n] * len(parts), pa.int64())],
            names=["piece", "moved", "words"])

    kind = "piece int, moved array<float>, words long"
    found = texts.mapInArrow(train, kind).repartition(min(n_pieces, 16), "piece").mapInArrow(average, kind).toArrow().sort_by("piece")
    return start + found["moved"].combine_chunks().flatten().to_numpy() if found.num_rows else start


def score_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probabilities of every whole text, one row per document.

    Columns: ``doc_id``, ``held_out``, ``n_tokens`` (words and one end),
    ``n_known`` (those that training texts have), ``train_tokens``,
    ``base_score`` (from word counts alone) and ``score`` (the network's). A
    null text is an empty one, of which only the end is scored.
    """
    docs = numbered(docs).select(ROW, F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    training = docs.filter(learned_from())
    counts = written(count_words(training.select("text")), "language-model")
    total = counts.agg(F.coalesce(F.sum("count"), F.lit(0)).alias("tokens"), F.count("*").alias("distinct")).first()
    frequent_words = recurrent.frequent_words(total.distinct)
    n_common = COMMON_WORDS + frequent_words - recurrent.FREQUENT
    common = counts.orderBy(F.col("count").desc(), "word").limit(n_common).toArrow()
    vocabulary = Vocabulary(dict(zip(common["word"].to_pylist(), common["count"].to_pylist(), strict=True)), frequent_words)
    ending = F.crc32(F.substring("word", -2, 2)) % recurrent.ENDING_CLASSES
    frequent = counts.sparkSession.createDataFrame([(bytearray(word),) for word in vocabulary.own], "word binary")
    classes = np.zeros((2, recurrent.ENDING_CLASSES))
    for r in counts.join(F.broadcast(frequent), "word", "left_anti").groupBy(ending.alias("ending")).agg(F.sum("count").alias("n"), F.count("*").alias("v")).collect():
        classes[:, r.ending] = r.n, r.v
    known = np.zeros(vocabulary.frequent + recurrent.ENDING_CLASSES)
    known[: len(vocabulary.own)] = vocabulary.counts[: len(vocabulary.own)]
    known[vocabulary.frequent :] = classes[0]

    weights = recurrent.initial(known)
    first = F.pmod(F.xxhash64(ROW), F.lit(8)) == 0
    for part in (first, ~first):
        weights = train_round(training.filter(part).select("text"), vocabulary, weights)

    of_all = np.log10(total.tokens + total.distinct + 1)
    of_class = np.log10(classes.sum(axis=0) + 1)

    def score(batch: pa.RecordBatch) -> dict:
        n, n_known, base, inside, rare, numbers = [], [], [], [], [], []
        for text in as_bytes(batch.column(2)):
            words = tokens(text)
            ids, seen = vocabulary.look_up(words)
            share, by_ending = np.log10(seen + 1), ids >= vocabulary.frequent
            numbers.append(ids)
            n.append(len(words))
            n_known.append(np.count_nonzero(seen))
            base.append(share.sum() - len(words) * of_all)
            inside.append(share[by_ending].sum() - of_class[ids[by_ending] - vocabulary.frequent].sum())
            rare.append(Counter(map(words.__getitem__, np.flatnonzero(seen == 0).tolist())))
        found = np.concatenate([recurrent.score(recurrent.Weights(weights, vocabulary.frequent), some) for some in portions(numbers)]) / np.log(10)
        rare = pa.MapArray.from_arrays(
            pa.array(np.cumsum([0, *map(len, rare)]), pa.int32()), pa.array(list(chain.from_iterable(rare)), pa.binary()),
            pa.array(list(chain.from_iterable(words.values() for words in rare)), pa.int64()))
        return {ROW: batch.column(0), "doc_id": batch.column(1), "n_tokens": pa.array(n, pa.int64()), "n_known": pa.array(n_known, pa.int64()),
                "base": pa.array(base), "found": pa.array(found + inside), "rare": rare}

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = written(map_batches(docs, score, f"{ROW} long, doc_id {kind}, n_tokens long, n_known long, base double, found double, rare map<binary,bigint>", text=2), "language-model")
    looked_up = (
        scored.select(ROW, F.explode("rare").alias("word", "times")).join(counts, "word")
        .groupBy(ROW).agg(F.sum("times").alias("more_known"), F.sum(F.col("times") * F.log10(F.col("count") + 1)).alias("more"))
    )
    more = F.coalesce("more", F.lit(0.0))
    return scored.join(looked_up, ROW, "left").select(
        "doc_id", (~learned_from("doc_id")).alias("held_out"), "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"), F.lit(total.tokens).cast("long").alias("train_tokens"),
        (F.col("base") + more).alias("base_score"), (F.col("found") + more).alias("score"))
