"""A small causal self-attention network over token ids, trained and applied with numpy alone.

A token is described by itself and the one before it.  One attention layer looks back over the window, one hidden layer
joins what it finds with the token, and the next token is predicted in two steps: its class, then the token within its
class.  Texts are cut into windows that overlap; the first tokens of a window only serve as context for the others, so
every token is predicted once.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from copy import copy

import numpy as np

WINDOW = 32
#: So many tokens at the start of a window were predicted in the window before.
OVERLAP = 4
WIDTH = 16
HIDDEN = 32
#: Windows in one training step, unless asked otherwise.
STEP = 32


def windows(texts: Sequence[np.ndarray], end: int, window: int = WINDOW, overlap: int = OVERLAP) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut texts into windows ``(n, window + 2)``, with the text of each window and which tokens it predicts.

    ``end`` follows every text and stands before it.  Column ``i + 2`` is predicted from the columns before it.
    """
    sizes = np.array([len(text) + 1 for text in texts], np.int64)
    stream = np.full(int(sizes.sum()) + 2 * len(texts) + window, end, np.int64)
    first = np.cumsum(sizes + 2) - sizes - 2
    for start, text in zip(first, texts):
        stream[start + 2 : start + 2 + len(text)] = text
    count = 1 + np.maximum(0, -(-(sizes - window) // (window - overlap)))
    owner = np.repeat(np.arange(len(texts)), count)
    turn = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    at = turn * (window - overlap)
    place = at[:, None] + np.arange(window)
    predicted = (place < sizes[owner][:, None]) & ((turn == 0)[:, None] | (np.arange(window) >= overlap))
    return stream[(first[owner] + at)[:, None] + np.arange(window + 2)], owner, predicted


def classes_of(before: np.ndarray, n: int) -> np.ndarray:
    """A class for every token, so that tokens that follow the same ones share a class and all classes are equally large.

    ``before[a, b]`` counts how often ``b`` follows ``a``.
    """
    tokens = before.shape[1]
    shares = np.sqrt((before + 1e-3) / (before + 1e-3).sum(axis=0))
    groups = [np.arange(tokens)]
    while len(groups) < n:
        halves = []
        for group in groups:
            some = shares[:, group] - shares[:, group].mean(axis=1, keepdims=True)
            axis = np.linalg.svd(some, full_matrices=False)[2][0] if len(group) > 1 else np.zeros(1)
            order = np.argsort(axis, kind="stable")
            halves += [group[order[: len(group) // 2]], group[order[len(group) // 2 :]]]
        groups = halves
    out = np.zeros(tokens, np.int64)
    for number, group in enumerate(groups):
        out[group] = number
    return out


def _exponentials(scores: np.ndarray) -> np.ndarray:
    """Write exponentials over the scores and return their sums along the last axis.

    Scores are cut at 80 instead of being moved by their highest, and added up by a product: both are much faster on
    short rows.  Dividing by the sums is left to the caller, who often has fewer numbers to divide.
    """
    if scores.max(initial=0) > 80:
        np.minimum(scores, np.float32(80), out=scores)
    np.exp(scores, out=scores)
    return np.maximum(scores @ np.ones(scores.shape[-1], scores.dtype), np.float32(1e-30))


def _sums(rows: np.ndarray, keys: np.ndarray, n: int) -> np.ndarray:
    """Sums of rows by key.  Short integers are sorted much faster."""
    keys = keys.astype(np.min_scalar_type(n))
    order = np.argsort(keys, kind="stable")
    sorted_keys = keys[order]
    starts = np.flatnonzero(np.r_[True, sorted_keys[1:] != sorted_keys[:-1]])
    out = np.zeros((n, rows.shape[1]), np.float32)
    out[sorted_keys[starts]] = np.add.reduceat(rows.take(order, axis=0), starts, axis=0)
    return out


class Network:
    """The network's weights by name, the class of every token and its place in the class.

    Scores are added to the logarithms of how often a token's class, and the token in its class, followed the last token
    in the corpus.  So an untrained network predicts by these frequencies, and training adds what the rest of the window
    tells.
    """

    def __init__(self, follows: np.ndarray, seed: int = 0, width: int = WIDTH, hidden: int = HIDDEN, window: int = WINDOW):
        """``follows[a, b]`` counts how often token ``b`` follows ``a``; the last token is the end of a text."""
        tokens = len(follows)
        n = 1 << max(0, int(np.log2(tokens)) // 2)
        self.group = classes_of(follows, n)
        size = int(np.bincount(self.group).max())
        order = np.argsort(self.group, kind="stable")
        self.place = np.zeros(tokens, np.int64)
        self.place[order] = np.arange(tokens) - np.searchsorted(self.group[order], np.arange(n))[self.group[order]]
        every = (follows.sum(axis=0) + 0.5) / (follows.sum() + 0.5 * tokens)
        kinds = (follows > 0).sum(axis=1, keepdims=True) + 1
        chance = np.zeros((tokens, n, size))
        chance[:, self.group, self.place] = (follows + kinds * every) / (follows.sum(axis=1, keepdims=True) + kinds)
        of_class = chance.sum(axis=2)
        self.class_bias = np.log(of_class).astype(np.float32)
        self.member_bias = np.log(np.maximum(chance / of_class[:, :, None], 1e-12)).astype(np.float32)
        random = np.random.default_rng(seed)
        some = lambda *shape, by: (random.standard_normal(shape) * by).astype(np.float32)
        self.weights = {
            "token": some(tokens, width, by=0.3),
            "previous": some(tokens, width, by=0.3),
            "look": some(width, 3 * width, by=width**-0.5),
            "distance": np.zeros(window, np.float32),
            "found": some(width, hidden, by=width**-0.5),
            "itself": some(width, hidden, by=width**-0.5),
            "hidden": np.zeros(hidden, np.float32),
            "classes": np.zeros((hidden, n), np.float32),
            "members": np.zeros((n, hidden, size), np.float32),
        }

    def run(self, ids: np.ndarray, predicted: np.ndarray, learn: bool = False) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """Natural log probabilities of the predicted tokens, zero elsewhere, and the gradients of their mean if asked."""
        w = self.weights
        n, length = predicted.shape
        width = w["token"].shape[1]
        now, before, target = ids[:, 1:-1], ids[:, :-2], ids[:, 2:]
        x = w["token"].take(now.reshape(-1), axis=0)
        x += w["previous"].take(before.reshape(-1), axis=0)
        scale = np.repeat(np.array([width**-0.5, 1, 1], np.float32), width)
        look = w["look"] * scale
        looked = (x @ look).reshape(n, length, 3, width)
        query, key, value = looked[:, :, 0], looked[:, :, 1], looked[:, :, 2]
        back = np.subtract.outer(np.arange(length), np.arange(length))
        seen = back >= 0
        weight = query @ key.transpose(0, 2, 1)
        weight += np.where(seen, w["distance"][np.maximum(back, 0)], np.float32(-1e9))
        # The weights stay undivided: dividing what they find is less work.
        total = _exponentials(weight)[:, :, None]
        averages = weight @ value
        averages /= total

        at = np.flatnonzero(predicted)
        wanted = target.reshape(-1)[at]
        by_class = np.argsort(self.group[wanted].astype(np.int16), kind="stable")
        at, wanted = at[by_class], wanted[by_class]
        last, group, place, row = now.reshape(-1)[at], self.group[wanted], self.place[wanted], np.arange(len(at))
        found, own = averages.reshape(-1, width).take(at, axis=0), x.take(at, axis=0)
        hidden = found @ w["found"]
        hidden += own @ w["itself"]
        hidden += w["hidden"]
        active = hidden > 0
        hidden *= active
        of_class = hidden @ w["classes"]
        of_class += self.class_bias.take(last, axis=0)
        classes, _, size = w["members"].shape
        of_member = self.member_bias.reshape(-1, size).take(last * classes + group, axis=0)
        starts = np.searchsorted(group, np.arange(classes + 1)).tolist()
        for members, a, b in zip(w["members"], starts, starts[1:]):
            of_member[a:b] += hidden[a:b] @ members
        class_sums, member_sums = _exponentials(of_class), _exponentials(of_member)
        out = np.zeros(n * length)
        out[at] = np.log(np.maximum(of_class[row, group] / class_sums, 1e-30)) + np.log(np.maximum(of_member[row, place] / member_sums, 1e-30))
        if not learn:
            return out.reshape(n, length), {}

        share = np.float32(1 / max(1, len(at)))
        of_class *= (-share / class_sums)[:, None]
        of_member *= (-share / member_sums)[:, None]
        of_class[row, group] += share
        of_member[row, place] += share
        d_hidden = of_class @ w["classes"].T
        d_members = np.zeros_like(w["members"])
        for g, (a, b) in enumerate(zip(starts, starts[1:])):
            if b > a:
                d_members[g] = hidden[a:b].T @ of_member[a:b]
                d_hidden[a:b] += of_member[a:b] @ w["members"][g].T
        d_hidden *= active
        d_found, d_x = np.zeros_like(x), np.zeros_like(x)
        d_found[at], d_x[at] = d_hidden @ w["found"].T, d_hidden @ w["itself"].T
        d_found = d_found.reshape(n, length, width)
        d_found /= total
        d_looked = np.empty_like(looked)
        d_looked[:, :, 2] = weight.transpose(0, 2, 1) @ d_found
        d_scores = d_found @ value.transpose(0, 2, 1)
        d_scores -= ((d_found * averages) @ np.ones(width, x.dtype))[:, :, None]
        d_scores *= weight
        by_distance = d_scores.sum(axis=0)
        d_looked[:, :, 0] = d_scores @ key
        d_looked[:, :, 1] = d_scores.transpose(0, 2, 1) @ query
        d_looked = d_looked.reshape(-1, 3 * width)
        d_x += d_looked @ look.T
        tokens = len(w["token"])
        return out.reshape(n, length), {
            "token": _sums(d_x, now.reshape(-1), tokens),
            "previous": _sums(d_x, before.reshape(-1), tokens),
            "look": x.T @ d_looked * scale,
            "distance": np.bincount(back[seen], by_distance[seen], len(w["distance"])).astype(np.float32),
            "found": found.T @ d_hidden,
            "itself": own.T @ d_hidden,
            "hidden": d_hidden.sum(axis=0),
            "classes": hidden.T @ of_class,
            "members": d_members,
        }

    def copy(self) -> Network:
        """A network with weights of its own."""
        out = copy(self)
        out.weights = {name: x.copy() for name, x in self.weights.items()}
        return out

    def train(self, texts: Iterator[Sequence[np.ndarray]], rate: float, step: int = STEP) -> int:
        """Take a step by Adam's rule for every ``step`` windows, until all took part; returns the number of tokens predicted."""
        end = len(self.group) - 1
        mean = {name: np.zeros_like(x) for name, x in self.weights.items()}
        square = {name: np.zeros_like(x) for name, x in self.weights.items()}
        steps = tokens = 0
        random = np.random.default_rng(0)
        for some in texts:
            ids, _, predicted = windows(some, end)
            order = random.permutation(len(ids))
            for start in range(0, len(order), step):
                chosen = order[start : start + step]
                _, gradients = self.run(ids[chosen], predicted[chosen], learn=True)
                steps, tokens = steps + 1, tokens + int(predicted[chosen].sum())
                now = rate * (1 - 0.98**steps) ** 0.5 / (1 - 0.9**steps)
                for name, gradient in gradients.items():
                    mean[name] += (gradient - mean[name]) * np.float32(0.1)
                    square[name] += (gradient * gradient - square[name]) * np.float32(0.02)
                    self.weights[name] += np.float32(now) * mean[name] / (np.sqrt(square[name]) + np.float32(1e-7))
        return tokens

    def score(self, texts: Sequence[np.ndarray], at_once: int = 256) -> np.ndarray:
        """Log10 probability of every text with its end."""
        out = np.zeros(len(texts))
        ids, owner, predicted = windows(texts, len(self.group) - 1)
        for start in range(0, len(ids), at_once):
            some = slice(start, start + at_once)
            found, _ = self.run(ids[some], predicted[some])
            np.add.at(out, owner[some], found.sum(axis=1))
        return out / np.log(10)
