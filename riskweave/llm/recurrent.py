"""A gated recurrent network over words with a tree of choices as its output, in numpy.

Words are numbered ``frequent`` ones first; these have embeddings and outputs
of their own. All other words only have the class of their ending. A
prediction first chooses among classes of about the same share of the text:
the most frequent words are alone in theirs, and the size of a class doubles
whenever the rank of its words does. Yes-or-no choices then lead to one word
of the class. So the cost of a word grows with the logarithm of their number,
and a larger vocabulary gets more of them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np

ENDING_CLASSES = 32
#: Classes of words for each doubling of their rank.
CLASSES_A_DOUBLING = 4
EMBEDDED, HIDDEN = 12, 16


def doublings(frequent: int) -> list[tuple[int, int]]:
    """First and last number (exclusive) of the words whose classes have 1, 2, 4, ... words."""
    ends = [0, 2 * CLASSES_A_DOUBLING]
    while ends[-1] < frequent:
        ends.append(2 * ends[-1])
    return list(zip(ends[:-1], [*ends[1:-1], frequent], strict=True))


def frequent_words(distinct: int) -> int:
    """Words with outputs of their own for a vocabulary of ``distinct`` words, in full classes; of a million, over 64,000."""
    least = max(2116, math.ceil(64 * distinct**0.5))
    size = 1 << (least // CLASSES_A_DOUBLING).bit_length() - 1
    return -(-least // size) * size


#: Frequent words of the smallest network.
FREQUENT = frequent_words(0)


class Tree(NamedTuple):
    """Where each word stands: its class, the first word of that class, and how many choices lead to it from there."""

    classes: np.ndarray
    first: np.ndarray
    choices: np.ndarray
    turn: np.ndarray  # the word's place if words with fewer choices come first


@lru_cache(maxsize=4)
def tree(frequent: int) -> Tree:
    """The classes of all words; the last class has the endings."""
    sizes = np.concatenate([np.full((stop - start) >> k, 1 << k) for k, (start, stop) in enumerate(doublings(frequent))] + [[ENDING_CLASSES]])
    classes = np.repeat(np.arange(len(sizes)), sizes)
    choices = np.log2(sizes).astype(np.int64)[classes]
    turn = np.empty_like(choices)
    turn[np.argsort(choices, kind="stable")] = np.arange(len(choices))
    return Tree(classes, (np.cumsum(sizes) - sizes)[classes], choices, turn)


def chosen(first: np.ndarray, choices: np.ndarray, words: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray]:
    """The number of each word's choice after ``step`` others, and whether it is yes (1) or no (0)."""
    way = (words - first) >> (choices - step - 1)
    return first + ((1 << step) - 1) + (way >> 1), way & 1


def shapes(frequent: int) -> dict[str, tuple[int, ...]]:
    words, classes = frequent + ENDING_CLASSES, int(tree(frequent).classes[-1]) + 1
    return {
        "embedding": (words, EMBEDDED), "to_choice": (words, HIDDEN), "choice_bias": (words,),
        "into": (EMBEDDED, 3 * HIDDEN), "gate_bias": (3 * HIDDEN,), "again": (HIDDEN, 3 * HIDDEN), "to_class": (HIDDEN, classes), "class_bias": (classes,),
    }


def size(frequent: int) -> int:
    return sum(math.prod(shape) for shape in shapes(frequent).values())


SIZE = size(FREQUENT)
#: The number of the end of a text, which also stands before its first word.
END = 0


class Weights:
    """Named parts of one vector, so that models can be averaged and updated as a whole."""

    def __init__(self, vector: np.ndarray, frequent: int = FREQUENT):
        self.vector, self.frequent, at = vector, frequent, 0
        for name, shape in shapes(frequent).items():
            n = math.prod(shape)
            setattr(self, name, vector[at : at + n].reshape(shape))
            at += n


def initial(counts: np.ndarray, seed: int = 5) -> np.ndarray:
    """Small random weights; output biases give every word and class its share of ``counts`` (by word number)."""
    frequent = len(counts) - ENDING_CLASSES
    w = Weights(np.random.default_rng(seed).normal(0, 0.15, size(frequent)).astype(np.float32), frequent)
    smooth, places = counts + 0.5, tree(frequent)
    w.class_bias[:] = np.log(np.bincount(places.classes, smooth) / smooth.sum())
    w.choice_bias[:] = 0
    for step in range(places.choices.max()):
        words = np.flatnonzero(places.choices > step)
        choice, yes = chosen(places.first[words], places.choices[words], words, step)
        both = np.bincount(2 * choice + yes, smooth[words], 2 * len(counts)).reshape(-1, 2)
        used = both[:, 0] > 0
        w.choice_bias[used] = np.log(both[used, 1] / both[used, 0])
    w.gate_bias[:] = 0
    w.to_choice[:] *= 0.1
    return w.vector


def lanes(texts: list[np.ndarray], most: int) -> tuple[np.ndarray, np.ndarray]:
    """Whole texts laid end to end in up to ``most`` lanes of about the same length.

    Returns word numbers and text numbers, by step and lane; -1 marks what is empty.
    """
    lengths = np.array([len(text) for text in texts])
    n = int(np.clip(lengths.sum() // lengths.max(), 1, most))
    filled, at = np.zeros(n, np.int64), []
    for i in np.argsort(-lengths, kind="stable"):
        lane = int(filled.argmin())
        at.append((i, lane, filled[lane]))
        filled[lane] += lengths[i]
    words, owner = np.full((2, n, filled.max()), -1, np.int32)
    for i, lane, start in at:
        words[lane, start : start + lengths[i]] = texts[i]
        owner[lane, start : start + lengths[i]] = i
    return np.ascontiguousarray(words.T), np.ascontiguousarray(owner.T)


def descend(weights: np.ndarray, seen: np.ndarray, rows: np.ndarray, slopes: np.ndarray, rate: float) -> None:
    """An AdaGrad step of the different ``rows`` of ``weights``."""
    total = seen.take(rows, axis=0)
    total += slopes * slopes
    seen[rows] = total
    weights[rows] -= rate * slopes / np.sqrt(total)


def sums(values: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Sums of the rows of each group; ``groups`` are numbered from 0 without gaps."""
    n, width = int(groups.max()) + 1, values.shape[1]
    places = (groups * width)[:, None] + np.arange(width)
    return np.bincount(places.ravel(), values.ravel(), n * width).reshape(n, width).astype(np.float32)


def runs(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different ones of sorted ``numbers``, and for each number which of them it is."""
    new = np.empty(len(numbers), bool)
    new[:1], new[1:] = True, numbers[1:] != numbers[:-1]
    return numbers[new], np.cumsum(new) - 1


def predict(w: Weights, states: np.ndarray, words: np.ndarray, step: Weights | None = None, seen: Weights | None = None,
            rate: float = 0.0) -> tuple[np.ndarray, np.ndarray | None]:
    """Log-probability of each word after its state.

    With ``step`` and ``seen``, the choices are learned, gradients of the
    classes are added to ``step``, and that of the states is returned.
    """
    places, n = tree(w.frequent), len(words)
    order = np.argsort(places.turn.take(words))
    words, states, rows, back = words.take(order).astype(np.int64), states.take(order, axis=0), np.arange(n), None
    classes, first, choices = places.classes.take(words), places.first.take(words), places.choices.take(words)
    # States are within 1, so these stay far below what single precision holds.
    share = states @ w.to_class
    share += w.class_bias
    found = share[rows, classes]
    np.exp(share, out=share)
    total = share @ np.ones(share.shape[1], np.float32)
    found -= np.log(total)
    if step:
        share /= total[:, None]
        share[rows, classes] -= 1
        step.to_class += states.T @ share
        step.class_bias += np.ones(n, np.float32) @ share
        back = share @ w.to_class.T
    for k in range(int(choices[-1]) if n else 0):
        rest = slice(int(np.searchsorted(choices, k, side="right")), None)
        choice, yes = chosen(first[rest], choices[rest], words[rest], k)
        side, before, out = (1 - 2 * yes).astype(np.float32), states[rest], w.to_choice.take(choice, axis=0)
        odds = np.exp(((before * out) @ np.ones(HIDDEN, np.float32) + w.choice_bias.take(choice)) * side)  # of the other side
        either = odds + 1
        found[rest] -= np.log(either)
        if step:
            slope = (odds / either * side)[:, None]
            out *= slope
            back[rest] += out
            # Choices are numbered in the order of their words, and each comes at one step only.
            used, group = runs(choice)
            slope /= n
            descend(w.to_choice, seen.to_choice, used, sums(before * slope, group), rate)
            descend(w.choice_bias, seen.choice_bias, used, np.bincount(group, slope[:, 0]).astype(np.float32), rate)
    original = np.empty_like(order)
    original[order] = rows
    return found.take(original), back.take(original, axis=0) if step else None


def windows(w: Weights, words: np.ndarray, owner: np.ndarray, length: int) -> Iterator[tuple]:
    """Run over all steps, ``length`` at a time; the state goes on from window to window and starts anew with each text."""
    before = np.vstack([np.full((1, words.shape[1]), END, np.int32), words[:-1]])
    starts = np.vstack([np.ones((1, words.shape[1]), bool), owner[1:] != owner[:-1]])
    before[starts | (before < 0)] = END
    state = np.zeros((words.shape[1], HIDDEN), np.float32)
    for first in range(0, len(words), length):
        window = slice(first, min(first + length, len(words)))
        from_words = w.embedding.take(before[window].ravel(), axis=0) @ w.into
        from_words += w.gate_bias
        kept, states = [], np.empty((*before[window].shape, HIDDEN), np.float32)
        for given, start, after in zip(from_words.reshape(*before[window].shape, -1), starts[window], states, strict=True):
            if start.any():
                state = state * ~start[:, None]
            again = state @ w.again
            gates = given[:, : 2 * HIDDEN] + again[:, : 2 * HIDDEN]
            np.exp(np.negative(gates, out=gates), out=gates)
            gates += 1
            np.reciprocal(gates, out=gates)
            keep, use = gates[:, :HIDDEN], gates[:, HIDDEN:]
            new = use * again[:, 2 * HIDDEN :]
            new += given[:, 2 * HIDDEN :]
            np.tanh(new, out=new)
            kept.append((state, again, keep, use, new))
            np.subtract(state, new, out=after)
            after *= keep
            after += new
            state = after
        yield window, before[window], starts[window], kept, states


def score(w: Weights, texts: list[np.ndarray], most_lanes: int = 512, length: int = 16) -> np.ndarray:
    """Natural log-probability of every whole text."""
    words, owner = lanes(texts, most_lanes)
    total = np.zeros(len(texts))
    for window, _, _, _, states in windows(w, words, owner, length):
        there = owner[window] >= 0
        found, _ = predict(w, states[there], words[window][there])
        total += np.bincount(owner[window][there], found, minlength=len(texts))
    return total


def learn(w: Weights, seen: np.ndarray, texts: list[np.ndarray], most_lanes: int = 800, length: int = 12, rate: float = 0.15) -> None:
    """One pass over ``texts`` by AdaGrad. Changes ``w`` and ``seen``.

    Errors go back to the start of a window, states go on. Long texts are
    learned in parts, so that no lane is much longer than the others. Few
    texts get fewer lanes, so that the weights still move often.
    """
    total = sum(map(len, texts))
    most_lanes = min(most_lanes, max(8, total // (200 * length)))
    part = max(length, total // (4 * most_lanes))
    words, owner = lanes([some for text in texts for some in np.split(text, range(part, len(text), part))], most_lanes)
    step, sought = Weights(np.zeros(len(w.vector), np.float32), w.frequent), Weights(seen, w.frequent)
    # Few words occur in a window, so only their embeddings and choices are changed; these come first in the vector.
    rest = slice(w.embedding.size + w.to_choice.size + w.choice_bias.size, None)
    for window, before, starts, kept, states in windows(w, words, owner, length):
        step.vector[rest] = 0
        there = owner[window] >= 0
        n = np.count_nonzero(there)
        back = np.zeros_like(states)
        back[there] = predict(w, states[there], words[window][there], step, sought, rate)[1]
        gate_steps = np.empty((*before.shape, 3 * HIDDEN), np.float32)
        later = np.zeros_like(back[0])
        for t in range(len(before) - 1, -1, -1):
            state, again, keep, use, new = kept[t]
            later += back[t]
            to_keep = later * keep
            gate = gate_steps[t]
            to_new = np.multiply(later - to_keep, 1 - new * new, out=gate[:, 2 * HIDDEN :])
            np.multiply(to_keep * (1 - keep), state - new, out=gate[:, :HIDDEN])
            to_use = to_new * use
            np.multiply(to_use * (1 - use), again[:, 2 * HIDDEN :], out=gate[:, HIDDEN : 2 * HIDDEN])
            repeated = np.hstack([gate[:, : 2 * HIDDEN], to_use])
            step.again += state.T @ repeated
            later = repeated @ w.again.T
            later += to_keep
            if starts[t].any():
                later *= ~starts[t][:, None]
        gates, used = gate_steps.reshape(-1, 3 * HIDDEN), before.ravel()
        step.gate_bias += gates.sum(axis=0)
        step.into += w.embedding[used].T @ gates
        order = np.argsort(used)
        numbers, group = runs(used[order])
        descend(w.embedding, sought.embedding, numbers, sums((gates @ w.into.T).take(order, axis=0), group) / np.float32(max(n, 1)), rate)
        moved = step.vector[rest]
        moved /= max(n, 1)
        seen[rest] += moved**2
        w.vector[rest] -= rate * moved / np.sqrt(seen[rest])
