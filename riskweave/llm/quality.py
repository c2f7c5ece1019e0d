"""Quality rules: how far a document's make-up is from its language's.

The whole corpus gives each language a reference: how often each class of
characters and each of its most common words occurs. A document is dropped
if the Jensen-Shannon distance of either histogram from the reference is too
large. A text of unknown language is held against the language with the
nearest words. Short texts are let through, as chance alone moves theirs that far.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskweave.llm.texts import as_bytes, map_batches

SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\v\f\r"
#: Classes of bytes. Of characters beyond ASCII, the first byte counts and the others don't.
CLASSES = ("lower", "upper", "digit", "space", "symbol", "mark", "beyond")
CLASS_OF = np.zeros((256, len(CLASSES)), np.int64)
for _byte in range(256):
    _c = chr(_byte)
    _is = ("a" <= _c <= "z", "A" <= _c <= "Z", "0" <= _c <= "9", _byte in SPACES, _byte in SYMBOLS, _byte < 128, _byte >= 192)
    if any(_is):
        CLASS_OF[_byte, _is.index(True)] = 1


def distance(found: np.ndarray, reference: np.ndarray) -> float:
    """Jensen-Shannon distance (0 to 1) of two histograms; 0 if one is empty."""
    if not found.sum() or not reference.sum():
        return 0.0
    p, q = found / found.sum(), reference / reference.sum()
    m = (p + q) / 2
    part = lambda x: np.sum(x[x > 0] * np.log2(x[x > 0] / m[x > 0]))
    return float(np.sqrt(max(0.0, (part(p) + part(q)) / 2)))


def references(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", common_words: int = 100) -> dict:
    """By language (None: texts without one): counts of the character classes, of the common words, and of all others."""

    def count(batch: pa.RecordBatch) -> dict:
        words, letters = defaultdict(Counter), defaultdict(lambda: np.zeros(len(CLASSES), np.int64))
        for text, lang in zip(as_bytes(batch.column(0)), batch.column(1).to_pylist(), strict=True):
            words[lang].update(text.lower().split())
            letters[lang] += np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ CLASS_OF
        rows = [(lang, word, n) for lang, counts in words.items() for word, n in counts.items()]
        # A word never holds a space, so the names of the classes can't be words.
        rows += [(lang, f" {name}".encode(), int(n)) for lang, counts in letters.items() for name, n in zip(CLASSES, counts, strict=True)]
        lang, word, n = zip(*rows, strict=True)
        return {"lang": pa.array(lang, pa.string()), "word": pa.array(word, pa.binary()), "n": pa.array(n, pa.int64())}

    counted = map_batches(docs.select(text_col, F.col(lang_col).cast("string")), count, "lang string, word binary, n long")
    by_lang = counted.groupBy("lang", "word").agg(F.sum("n").alias("n"))
    is_class = F.substring("word", 1, 1) == F.lit(b" ")
    place = F.row_number().over(Window.partitionBy("lang", is_class).orderBy(F.col("n").desc(), "word"))
    totals = counted.filter(~is_class).groupBy("lang").agg(F.sum("n").alias("n"))
    top = by_lang.withColumn("place", place).filter(F.col("place") <= common_words).drop("place")
    found: dict = defaultdict(lambda: {"classes": dict.fromkeys(CLASSES, 0), "words": Counter(), "all": 0})
    for row in top.unionByName(totals.withColumn("word", F.lit(None).cast("binary"))).collect():
        if row.word is None:
            found[row.lang]["all"] += row.n
        elif row.word[:1] == b" ":
            found[row.lang]["classes"][row.word[1:].decode()] += row.n
        else:
            found[row.lang]["words"][bytes(row.word)] += row.n
    return {lang: {"classes": np.array(list(r["classes"].values())), "place": {w: i for i, w in enumerate(r["words"])},
                   "words": np.array([*r["words"].values(), r["all"] - sum(r["words"].values())])} for lang, r in found.items()}


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """What shares ``p`` and ``q`` of the same words add to the square of the Jensen-Shannon distance."""
    m = (p + q) / 2
    part = lambda x: x * np.log2(np.where(x > 0, x / np.where(m > 0, m, 1), 1))
    return (part(p) + part(q)) / 2


class Nearest:
    """Finds the language whose common words are nearest to a text's, by looking only at the words that they share."""

    def __init__(self, known: dict):
        self.langs = sorted(lang for lang, r in known.items() if lang is not None and r["words"].sum())
        found = defaultdict(list)
        self.others, self.common = np.zeros((2, len(self.langs)))
        for i, lang in enumerate(self.langs):
            share = known[lang]["words"] / known[lang]["words"].sum()
            self.others[i], self.common[i] = share[-1], share[:-1].sum()
            for word, place in known[lang]["place"].items():
                found[word].append((i, share[place]))
        self.shares = {word: tuple(map(np.array, zip(*rows, strict=True))) for word, rows in found.items()}

    def find(self, words: list[bytes]) -> str | None:
        """None if no language is known."""
        if not self.langs:
            return None
        shared = [(*self.shares[word], n / len(words)) for word, n in Counter(words).items() if word in self.shares]
        far, rest = self.common / 2, np.ones(len(self.langs))
        if shared:
            lang, q, p = (np.concatenate(x) for x in zip(*((i, q, np.full(len(i), p)) for i, q, p in shared), strict=True))
            far = far + np.bincount(lang, divergence(p, q) - q / 2, minlength=len(rest))
            rest -= np.bincount(lang, p, minlength=len(rest))
        return self.langs[int(np.argmin(far + divergence(np.maximum(rest, 0), self.others)))]


def repeated_words(words: list[bytes], window: int = 5) -> int:
    """Words in windows that occur twice or more in the text."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    ids = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    keys = np.zeros(n, np.uint64)
    for i in range(window):
        keys = (keys ^ ids[i : i + n]) * np.uint64(0x9E3779B97F4A7C15)
        keys ^= keys >> np.uint64(29)
    _, place, count = np.unique(keys, return_inverse=True, return_counts=True)
    at = np.flatnonzero(count[place] > 1)
    edges = np.zeros(len(words) + 1, np.int64)
    edges[at] += 1
    np.subtract.at(edges, at + window, 1)
    return int(np.count_nonzero(np.cumsum(edges[:-1])))


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", least_words: int = 60,
          most_class_distance: float = 0.25, most_word_distance: float = 0.45) -> DataFrame:
    """Counts, distances and verdict for every document.

    ``base_failed``: fewer than 10 words, or over a fifth of them in
    repeated windows. ``kept``: not failed, and, from ``least_words`` words,
    both distances within their limits. Null texts are empty and fail. Texts
    without a language are held against the nearest one, or against each other
    if no text has a language.
    """
    known = references(docs, text_col, lang_col)
    nearest = Nearest(known)

    def compute(batch: pa.RecordBatch) -> dict:
        columns = defaultdict(list)
        for text, lang in zip(as_bytes(batch.column(1)), batch.column(2).to_pylist(), strict=True):
            words, lower, letters = text.split(), text.lower().split(), np.bincount(np.frombuffer(text, np.uint8), minlength=256)
            classes = letters @ CLASS_OF
            lines = [line for line in text.split(b"\n") if line.split()]
            reference = known[nearest.find(lower) if lang is None else lang]
            place, others = reference["place"], len(reference["place"])
            common = np.bincount(np.fromiter((place.get(w, others) for w in lower), np.int64, len(words)), minlength=others + 1)
            for name, value in (
                ("n_words", len(words)), ("word_chars", int(classes.sum() - classes[CLASSES.index("space")])),
                ("n_symbols", int(letters[list(SYMBOLS)].sum())), ("n_dup_lines", len(lines) - len(set(lines))),
                ("n_repeat_words", repeated_words(words)), ("class_distance", distance(classes, reference["classes"])),
                ("word_distance", distance(common, reference["words"])),
            ):
                columns[name].append(value)
        return columns | {id_col: batch.column(0)}

    kind = docs.schema[id_col].dataType.simpleString()
    measured = map_batches(
        docs.select(id_col, text_col, F.col(lang_col).cast("string")), compute,
        f"{id_col} {kind}, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, class_distance double, word_distance double")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    alike = (F.col("class_distance") <= most_class_distance) & (F.col("word_distance") <= most_word_distance)
    return measured.withColumn("base_failed", failed).withColumn("kept", ~failed & ((F.col("n_words") < least_words) | alike))
