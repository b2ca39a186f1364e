"""A linear-chain conditional random field with two labels, in NumPy.

Label 1 marks the tokens of interest. A token's evidence is the sum of the
weights of its features (the word and its beginnings), so unseen inflections of
a known stem count too. With two labels the forward and backward passes are each
one ratio per position, computed for many sequences at a time.
"""

from __future__ import annotations

import re
from zlib import crc32

import numpy as np

WORD = re.compile(r"[^\W_]+")
FEATURE_SPACE = 1 << 18
STEMS = (4, 5, 6)
SLOTS = 2 + len(STEMS)
LARGEST_LOGIT = 30.0
# Words that must share a beginning before it counts for them all.
LEAST_FORMS = 3


def features(word: str) -> list[str]:
    """One that all words share, the word itself and its beginnings, marked as such."""
    return ["", word, *(word[:size] + "*" for size in STEMS if len(word) >= size)]


def feature_slots(word: str) -> list[int]:
    slots = [crc32(name.encode()) % FEATURE_SPACE for name in features(word)]
    return slots + [FEATURE_SPACE] * (SLOTS - len(slots))  # the last slot always weighs nothing


def passes(evidence: np.ndarray, starts: np.ndarray, sizes: np.ndarray, steps: np.ndarray):
    """Odds of label 1 at every position, from what lies up to it and from what follows.

    ``evidence`` holds the log-odds of all sequences end to end; ``steps`` are
    the log potentials of the label pairs 00, 01, 10 and 11.
    """
    odds = np.exp(np.clip(evidence, -LARGEST_LOGIT, LARGEST_LOGIT))
    p00, p01, p10, p11 = np.exp(steps)
    by_size = np.argsort(-sizes, kind="stable")
    starts, sizes = starts[by_size], sizes[by_size]
    longest = int(sizes[0]) if len(sizes) else 0
    # how many sequences still run at each step; the longest come first
    running = np.searchsorted(-sizes, -np.arange(longest), side="left")
    ahead, behind = np.empty_like(odds), np.ones_like(odds)
    ratio = None
    for step, count in enumerate(running):
        at = starts[:count] + step
        if step:
            before = ratio[:count]
            ratio = odds[at] * (p01 + before * p11) / (p00 + before * p10)
        else:
            ratio = odds[at]
        ahead[at] = ratio
    ratio = np.ones(len(sizes))
    for step in range(longest - 2, -1, -1):
        count = running[step + 1]
        at = starts[:count] + step
        after = ratio[:count] * odds[at + 1]
        ratio[:count] = (p10 + after * p11) / (p00 + after * p01)
        behind[at] = ratio[:count]
    return odds, ahead, behind


def marginals(evidence: np.ndarray, starts: np.ndarray, sizes: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """Probability of label 1 at every position; arguments as for ``passes``."""
    _, ahead, behind = passes(evidence, starts, sizes, steps)
    return ahead * behind / (1 + ahead * behind)


def _pair_counts(odds, ahead, behind, inner: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """Expected number of each label pair, 00, 01, 10 and 11."""
    p00, p01, p10, p11 = np.exp(steps)
    before, here = ahead[inner - 1], odds[inner] * behind[inner]
    # sums of one pair at a time: there may be a million positions
    share = 1 / (p00 + p01 * here + before * (p10 + p11 * here))
    return np.array([p00 * share.sum(), p01 * (here @ share), p10 * (before @ share), p11 * np.einsum("i,i,i", before, here, share)])


class Tagger:
    """Feature weights and label-pair potentials."""

    def __init__(self, weights: np.ndarray, steps: np.ndarray):
        self.weights, self.steps = weights, steps

    def evidence(self, word: str) -> float:
        return float(self.weights[feature_slots(word)].sum())


def silent_tagger() -> Tagger:
    """A tagger that finds nothing, for want of anything to learn from."""
    weights = np.zeros(FEATURE_SPACE + 1, np.float32)
    weights[feature_slots("")[0]] = -LARGEST_LOGIT
    return Tagger(weights, np.zeros(4))


def fit(vocabulary: list[str], tokens: np.ndarray, truth: np.ndarray, sizes: np.ndarray, rounds: int = 40,
        rate: float = 0.4, penalty: float = 0.02) -> Tagger:
    """Maximise the penalised conditional likelihood of the labels ``truth``.

    ``tokens`` are places in the vocabulary, sequence after sequence of the given sizes. Adaptive
    gradient steps over all sequences; the expected counts come from the forward and backward passes.
    """
    if not len(tokens):
        return silent_tagger()
    slots = np.array([feature_slots(word) for word in vocabulary], np.int32).reshape(-1, SLOTS)
    starts = np.cumsum(sizes) - sizes
    inner = np.ones(len(tokens), bool)
    inner[starts[sizes > 0]] = False  # positions that have a label before them
    inner = np.flatnonzero(inner)

    # a beginning may speak for label 1 only if several labelled words share it
    marked = np.bincount(tokens, truth, minlength=len(vocabulary)) > 0
    forms = np.bincount(slots[marked, 2:].ravel(), minlength=FEATURE_SPACE + 1)
    stems = np.zeros(FEATURE_SPACE + 1, bool)
    stems[slots[:, 2:].ravel()] = True
    silent = stems & (forms < LEAST_FORMS)

    weights, steps = np.zeros(FEATURE_SPACE + 1), np.zeros(4)
    moved, moved_steps = np.full_like(weights, 1e-6), np.full(4, 1e-6)
    seen_pairs = np.bincount((2 * truth[inner - 1] + truth[inner]).astype(np.int8), minlength=4)
    for _ in range(rounds):
        evidence = weights[slots].sum(axis=1)[tokens]
        odds, ahead, behind = passes(evidence, starts, sizes, steps)
        chance = ahead * behind / (1 + ahead * behind)
        expected = _pair_counts(odds, ahead, behind, inner, steps)
        del evidence, odds, ahead, behind
        by_word = np.bincount(tokens, truth - chance, minlength=len(vocabulary))
        slope = np.bincount(slots.ravel(), np.repeat(by_word, slots.shape[1]), minlength=FEATURE_SPACE + 1)
        slope[FEATURE_SPACE] = 0.0
        slope -= penalty * weights
        moved += slope * slope
        weights += rate * slope / np.sqrt(moved)
        weights[silent] = np.minimum(weights[silent], 0.0)
        slope = seen_pairs - expected - penalty * steps
        moved_steps += slope * slope
        steps += 0.1 * rate * slope / np.sqrt(moved_steps)
    return Tagger(weights.astype(np.float32), steps)
