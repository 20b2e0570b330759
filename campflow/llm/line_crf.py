"""A two-state linear-chain conditional random field over the lines of a text.

Each line is good (1) or bad (0).  A line's features describe its characters and
words, and those of the lines before and after it; the chain adds a weight for
each pair of neighbouring states.  All functions work on whole batches of texts:
``starts`` holds the row of each text's first line, so any number of lines of any
number of texts is one feature matrix.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Character classes of a line, by byte: upper case, lower case, digits, symbols,
# sentence marks, other ASCII punctuation, blanks, and bytes beyond ASCII.
_CLASSES = 8
_CLASS_OF_BYTE = np.full(256, 5, np.uint8)
_CLASS_OF_BYTE[65:91] = 0
_CLASS_OF_BYTE[97:123] = 1
_CLASS_OF_BYTE[48:58] = 2
for _mark in b"#*$%&|<>!{}=~^\\":
    _CLASS_OF_BYTE[_mark] = 3
for _mark in b".,;:?":
    _CLASS_OF_BYTE[_mark] = 4
for _mark in b" \t\n\v\f\r":
    _CLASS_OF_BYTE[_mark] = 6
_CLASS_OF_BYTE[128:] = 7


def line_features(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features, sizes in characters plus one, and ``starts`` of the lines of whole texts.

    A null text counts as empty, and an empty text has one empty line.
    """
    lines: list[str] = []
    starts = np.empty(len(texts), np.int64)
    for i, text in enumerate(texts):
        starts[i] = len(lines)
        lines.extend((text or "").split("\n"))
    data = np.frombuffer("\n".join([*lines, ""]).encode("utf-8", "replace"), np.uint8)
    codes = _CLASS_OF_BYTE[data]
    begin = np.concatenate([[0], np.flatnonzero(data == 10)[:-1] + 1]) if lines else np.empty(0, np.int64)
    counts = np.stack([np.add.reduceat(codes == c, begin, dtype=np.int64) for c in range(_CLASSES)], 1) \
        if lines else np.empty((0, _CLASSES))
    size = counts.sum(1)
    words = np.empty(len(lines))
    repeated = np.empty(len(lines))
    for i, line in enumerate(lines):
        found = line.split()
        words[i] = len(found)
        repeated[i] = len(found) - len(set(found))
    own = np.column_stack([
        counts[:, [0, 2, 3, 4, 5]] / size[:, None],
        np.minimum(counts[:, 3] / np.maximum(words, 1), 3),
        repeated / np.maximum(words, 1), repeated / np.maximum(words, 1) * np.minimum(1, words / 30),
        np.log1p(words), np.minimum((size - 1) / np.maximum(words, 1), 30) / 10, words == 0])
    first = np.zeros(len(lines), bool)
    first[starts] = True
    last = np.roll(first, -1)
    before = np.where(first[:, None], 0, np.roll(own, 1, 0))
    after = np.where(last[:, None], 0, np.roll(own, -1, 0))
    return np.column_stack([np.ones(len(lines)), own, before, after, first, last]), size.astype(float), starts


@dataclass
class LineModel:
    """Weights of the features for state 1, and of each pair of neighbouring states."""

    weights: np.ndarray
    pairs: np.ndarray
    slope: float = 1.0
    offset: float = 0.0


def _steps(starts: np.ndarray, n: int) -> list[np.ndarray]:
    """For each place in a text, the rows of all lines at that place, longest texts first."""
    lengths = np.diff(np.append(starts, n))
    order = np.argsort(-lengths, kind="stable")
    begin, lengths = starts[order], lengths[order]
    alive = np.searchsorted(-lengths, -np.arange(lengths[0] if len(lengths) else 0), side="left")
    return [begin[:k] + t for t, k in enumerate(alive)]


def marginals(model: LineModel, x: np.ndarray, starts: np.ndarray,
              steps: list[np.ndarray] | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward: each line's probability of state 1, and the expected state pairs."""
    steps = _steps(starts, len(x)) if steps is None else steps
    unary = np.zeros((len(x), 2))
    unary[:, 1] = np.clip(x @ model.weights, -50, 50)
    unary = np.exp(unary - unary.max(1, keepdims=True))
    pairs = np.exp(model.pairs)
    forward, backward = unary.copy(), np.ones_like(unary)
    if steps:
        forward[steps[0]] /= forward[steps[0]].sum(1, keepdims=True)
    for rows in steps[1:]:
        now = (forward[rows - 1] @ pairs) * unary[rows]
        forward[rows] = now / now.sum(1, keepdims=True)
    expected = np.zeros((2, 2))
    for rows in reversed(steps[1:]):
        later = unary[rows] * backward[rows]
        both = forward[rows - 1][:, :, None] * pairs * later[:, None, :]
        expected += (both / both.sum((1, 2), keepdims=True)).sum(0)
        now = later @ pairs.T
        backward[rows - 1] = now / now.sum(1, keepdims=True)
    both = forward * backward
    return both[:, 1] / both.sum(1), expected


def best_path(model: LineModel, x: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Viterbi decoding: the most probable states of each text's lines; ties go to 1."""
    steps = _steps(starts, len(x))
    score = np.zeros((len(x), 2))
    score[:, 1] = x @ model.weights
    came = np.zeros((len(x), 2), np.int8)
    for rows in steps[1:]:
        options = score[rows - 1][:, :, None] + model.pairs
        came[rows] = options[:, 1] >= options[:, 0]
        score[rows] += options.max(1)
    states = (score[:, 1] >= score[:, 0]).astype(np.int8)
    for rows in reversed(steps[1:]):
        states[rows - 1] = came[rows, states[rows]]
    return states


def text_scores(model: LineModel, x: np.ndarray, sizes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Length-weighted mean of the lines' probabilities, on the scale of the texts' labels."""
    if not len(starts):
        return np.empty(0)
    good, _ = marginals(model, x, starts)
    mean = np.add.reduceat(good * sizes, starts) / np.add.reduceat(sizes, starts)
    return 1 / (1 + np.exp(-(model.slope * _logit(mean) + model.offset)))


def _logit(p: np.ndarray) -> np.ndarray:
    p = np.clip(p, 1e-6, 1 - 1e-6)
    return np.log(p / (1 - p))


def fit(texts: list[str | None], labels: list[int], rounds: int = 150, penalty: float = 1e-3) -> LineModel:
    """Learn the chain from texts whose lines all carry their text's label.

    Conditional likelihood, each text's lines weighted alike, by Adam steps on
    standardised features; a logistic curve then maps mean line probabilities to
    text labels.  With a single label, or no text, the model gives that label
    (or one half) to everything.
    """
    width = line_features([""])[0].shape[1]
    share = (sum(labels) + 1) / (len(labels) + 2)
    if len(set(labels)) < 2:
        return LineModel(np.zeros(width), np.zeros((2, 2)), 0.0, float(_logit(np.array(share))))
    x, sizes, starts = line_features(texts)
    lengths = np.diff(np.append(starts, len(x)))
    y = np.repeat(np.asarray(labels, float), lengths)
    mean, spread = x.mean(0), x.std(0) + 1e-3
    mean[0], spread[0] = 0, 1
    z = (x - mean) / spread
    steps = _steps(starts, len(x))
    seen = np.zeros((2, 2))
    for label in (0, 1):
        seen[label, label] = (lengths[np.asarray(labels) == label] - 1).sum()
    theta = np.zeros(width + 4)
    m, v = np.zeros_like(theta), np.zeros_like(theta)
    for t in range(1, rounds + 1):
        good, expected = marginals(LineModel(theta[:width], theta[width:].reshape(2, 2)), z, starts, steps)
        slope = np.concatenate([z.T @ (y - good), (seen - expected).ravel()]) / len(x) - penalty * theta
        m, v = 0.9 * m + 0.1 * slope, 0.99 * v + 0.01 * slope ** 2
        theta += 0.1 * (m / (1 - 0.9 ** t)) / (np.sqrt(v / (1 - 0.99 ** t)) + 1e-8)
    weights = theta[:width] / spread
    weights[0] -= (theta[:width] * mean / spread).sum()
    model = LineModel(weights, theta[width:].reshape(2, 2))
    good, _ = marginals(model, x, starts)
    s = _logit(np.add.reduceat(good * sizes, starts) / np.add.reduceat(sizes, starts))
    labels = np.asarray(labels, float)
    design, curve = np.column_stack([s, np.ones_like(s)]), np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(design @ curve, -30, 30)))
        bend = design.T @ (design * (p * (1 - p))[:, None]) + 0.1 * np.eye(2)
        curve += np.clip(np.linalg.solve(bend, design.T @ (labels - p) - 0.1 * curve), -2, 2)
    model.slope, model.offset = max(float(curve[0]), 1e-3), float(curve[1])
    return model
