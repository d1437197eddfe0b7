"""A hidden Markov model over symbol sequences: training counts and exact likelihoods, for many sequences at once.

Sequences are cut into segments that advance together, longest first, so each
step is one array operation over all segments that are still running. What lies
before and after a segment is carried over the cuts, so they change no result.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

SEGMENT = 128


@dataclass(frozen=True)
class Hmm:
    start: np.ndarray  # states
    moves: np.ndarray  # states x states
    emits: np.ndarray  # symbols x states

    @classmethod
    def guess(cls, frequencies: np.ndarray, states: int, seed: int) -> Hmm:
        """States that differ at random from the overall symbol frequencies."""
        noise = np.random.default_rng(seed).gamma(2.0, size=(len(frequencies), states))
        emits = noise * frequencies[:, None]
        return cls(np.full(states, 1 / states), (np.eye(states) + 1 / states) / 2, emits / emits.sum(axis=0))

    def learn(self, start: np.ndarray, moves: np.ndarray, emits: np.ndarray, frequencies: np.ndarray) -> Hmm:
        """The model that the expected counts of one round give; one more count is spread as overall."""
        start, moves = start + 1, moves + 1
        emits = emits + frequencies[:, None]
        return Hmm(start / start.sum(), moves / moves.sum(axis=1, keepdims=True), emits / emits.sum(axis=0))


class Segments:
    """Sequences cut into segments of at most ``SEGMENT`` symbols, longest first."""

    def __init__(self, sequences: list[np.ndarray]):
        sizes = np.array([len(s) for s in sequences], np.int64)
        parts = -(-sizes // SEGMENT)
        self.sequence = np.repeat(np.arange(len(sizes)), parts)
        number = np.arange(len(self.sequence)) - np.repeat(np.cumsum(parts) - parts, parts)
        begin = np.repeat(np.cumsum(sizes) - sizes, parts) + number * SEGMENT
        length = np.minimum(SEGMENT, np.repeat(sizes, parts) - number * SEGMENT)
        # first segments of all sequences, then second ones, and so on
        self.levels = np.split(np.argsort(number, kind="stable"), np.cumsum(np.bincount(number))[:-1])
        self.order = np.argsort(-length, kind="stable")
        self.first = (number == 0)[self.order]
        self.begin, self.length = begin[self.order], length[self.order]
        self.symbols = np.concatenate(sequences).astype(np.int64) if sequences else np.zeros(0, np.int64)
        steps = int(self.length[0]) if len(self.length) else 0
        self.running = [int(np.searchsorted(-self.length, -t, "left")) for t in range(steps)]

    def at(self, step: int) -> np.ndarray:
        return self.symbols[self.begin[: self.running[step]] + step]


def crossings(model: Hmm, cut: Segments) -> tuple[np.ndarray, np.ndarray]:
    """Per segment the probabilities of its symbols by the state before and the last state, and log10 of their scale.

    For the first segment of a sequence, all states before are the same.
    Segments are in the order of the sequences here and below.
    """
    states, n = len(model.start), len(cut.order)
    logs, done = np.zeros(n), np.zeros((n, states, states))
    step = np.where(cut.first[:, None, None], model.start, model.moves)
    for t, running in enumerate(cut.running):
        if t:
            step = (step[:running].reshape(-1, states) @ model.moves).reshape(-1, states, states)
        step = step * model.emits[cut.at(t)][:, None, :]
        size = step.sum(axis=(1, 2))
        step /= size[:, None, None]
        logs[cut.order[:running]] += np.log10(size)
        done[cut.order[:running]] = step
    return done, logs


def carried_forward(cut: Segments, done: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """State probabilities after each segment, given all symbols so far, and log10 of what scaling them took."""
    after, logs = done[:, 0].copy(), np.zeros(len(done))
    for number, at in enumerate(cut.levels):
        if number:
            after[at] = np.einsum("ni,nij->nj", after[at - 1], done[at])
        size = after[at].sum(axis=1)
        after[at] /= size[:, None]
        logs[at] = np.log10(size)
    return after, logs


def carried_back(cut: Segments, done: np.ndarray) -> np.ndarray:
    """By the last state of each segment, how likely the rest of its sequence is, up to a factor."""
    rest = np.ones(done.shape[:2])
    for at in cut.levels[:0:-1]:
        before = np.einsum("nij,nj->ni", done[at], rest[at])
        rest[at - 1] = before / before.sum(axis=1, keepdims=True)
    return rest


def expected_counts(model: Hmm, sequences: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expected starts, moves and emissions of whole sequences (one round of Baum-Welch)."""
    cut = Segments(sequences)
    states = len(model.start)
    starts, moves, emits = np.zeros(states), np.zeros((states, states)), np.zeros_like(model.emits)
    if not len(cut.order):
        return starts, moves, emits
    done, _ = crossings(model, cut)
    before = carried_forward(cut, done)[0][cut.order - 1]  # of no use for first segments
    rest = carried_back(cut, done)[cut.order]
    ahead, scale, now = [], [], None
    for t, n in enumerate(cut.running):
        into = now[:n] @ model.moves if t else np.where(cut.first[:, None], model.start, before @ model.moves)
        now = into * model.emits[cut.at(t)]
        scale.append(now.sum(axis=1, keepdims=True))
        now = now / scale[-1]
        ahead.append(now)
    back = np.ones((0, states))
    for t in range(len(cut.running) - 1, -1, -1):
        # segments that end here
        ended = slice(len(back), cut.running[t])
        last = rest[ended] / (ahead[t][ended] * rest[ended]).sum(axis=1, keepdims=True)
        back = np.concatenate([back, last])
        symbols = cut.at(t)
        share = ahead[t] * back
        for z in range(states):
            emits[:, z] += np.bincount(symbols, share[:, z], len(emits))
        into = model.emits[symbols] * back / scale[t]
        if t:
            moves += model.moves * (ahead[t - 1][: len(into)].T @ into)
            back = into @ model.moves.T
        else:
            starts += share[cut.first].sum(axis=0)
            moves += model.moves * (before[~cut.first].T @ into[~cut.first])
    return starts, moves, emits


def log10_likelihoods(model: Hmm, sequences: list[np.ndarray]) -> np.ndarray:
    """log10 P(sequence) by the scaled forward recursion; 0 for an empty sequence.

    Every segment is carried forward from each state it may begin in; the
    segments of a sequence are then joined, so its likelihood is exact.
    """
    cut = Segments(sequences)
    done, logs = crossings(model, cut)
    return np.bincount(cut.sequence, logs + carried_forward(cut, done)[1], len(sequences))
