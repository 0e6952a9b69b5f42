"""Partitions of space learned from a balanced cut of a neighbour graph.

A sample's vectors are linked with their nearest neighbours, the graph is cut
into parts of equal size with few links between them, and a small neural
network learns to tell in which parts a vector's neighbours lie.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def nearest_in_sample(vectors: np.ndarray, neighbours: int) -> np.ndarray:
    """Places of each vector's nearest others, at most ``neighbours`` of them."""
    squares = (vectors**2).sum(axis=1)
    count = max(min(neighbours, len(vectors) - 1), 0)
    result = np.zeros((len(vectors), count), np.int64)
    for start in range(0, len(vectors) if count else 0, 1024):
        block = slice(start, start + 1024)
        distance = squares - 2 * vectors[block] @ vectors.T
        distance[np.arange(len(distance)), np.arange(start, start + len(distance))] = np.inf
        result[block] = np.argpartition(distance, count - 1, axis=1)[:, :count]
    return result


def halve(heads: np.ndarray, tails: np.ndarray, size: int, turns: int = 60) -> np.ndarray:
    """Splits a graph of ``size`` nodes into halves (false, true) that cut few of its links.

    Repeatedly averaging a random value over each node's neighbours brings
    out the slowest changing direction of the graph, along which it is
    split at the median. Nodes are then swapped between the halves, those
    with the most links to the other side first, as long as that saves links.
    """
    degree = np.bincount(heads, minlength=size) + np.bincount(tails, minlength=size) + 1.0
    value = np.random.default_rng(size).normal(size=size)
    for _ in range(turns):
        value -= (value @ degree) / degree.sum()
        around = np.bincount(heads, value[tails], size) + np.bincount(tails, value[heads], size)
        value = (value + around) / degree
        value /= np.linalg.norm(value) or 1.0
    upper = np.zeros(size, bool)
    upper[np.argsort(value, kind="stable")[size // 2 :]] = True

    def cut() -> int:
        return int((upper[heads] != upper[tails]).sum())

    links, moved = cut(), size // 8
    while moved:
        side = np.where(upper, 1.0, -1.0)
        pull = -side * (np.bincount(heads, side[tails], size) + np.bincount(tails, side[heads], size))
        down = np.flatnonzero(upper)[np.argsort(-pull[upper], kind="stable")[:moved]]
        up = np.flatnonzero(~upper)[np.argsort(-pull[~upper], kind="stable")[:moved]]
        swapped = min(len(down), len(up))
        upper[down[:swapped]], upper[up[:swapped]] = False, True
        if cut() < links:
            links = cut()
        else:
            upper[down[:swapped]], upper[up[:swapped]] = True, False
            moved //= 2
    return upper


def balanced_parts(neighbours: np.ndarray, depth: int) -> np.ndarray:
    """One of ``2 ** depth`` parts for each node; their sizes differ by about one."""
    parts = np.zeros(len(neighbours), np.int64)
    heads = np.repeat(np.arange(len(neighbours)), neighbours.shape[1])
    tails = neighbours.ravel()
    for _ in range(depth):
        following = parts * 2
        for part in np.unique(parts):
            inside = np.flatnonzero(parts == part)
            place = np.full(len(parts), -1)
            place[inside] = np.arange(len(inside))
            both = (place[heads] >= 0) & (place[tails] >= 0)
            following[inside] += halve(place[heads[both]], place[tails[both]], len(inside))
        parts = following
    return parts


@dataclass(frozen=True)
class Router:
    """A network with one hidden layer that gives the probability of each part for a vector."""

    scale: float
    hidden: np.ndarray
    hidden_constants: np.ndarray
    outer: np.ndarray
    outer_constants: np.ndarray

    def _inner(self, vectors: np.ndarray) -> np.ndarray:
        wide = np.zeros((len(vectors), len(self.hidden)))
        width = min(wide.shape[1], vectors.shape[1])
        wide[:, :width] = np.clip(vectors[:, :width] / self.scale, -1e3, 1e3)
        return wide

    def probabilities(self, vectors: np.ndarray) -> np.ndarray:
        active = np.maximum(self._inner(vectors) @ self.hidden + self.hidden_constants, 0)
        score = active @ self.outer + self.outer_constants
        score = np.exp(score - score.max(axis=1, keepdims=True))
        return score / score.sum(axis=1, keepdims=True)


def fit_router(vectors: np.ndarray, targets: np.ndarray, units: int = 256, turns: int = 30, rate: float = 2e-3) -> Router:
    """Learns the share of each part (``targets``, summing to one) among a vector's neighbours."""
    random = np.random.default_rng(0)
    scale = float(np.sqrt((vectors**2).mean())) if vectors.size else 1.0
    width, parts = vectors.shape[1], targets.shape[1]
    weights = [
        random.normal(0, np.sqrt(2 / max(width, 1)), (width, units)), np.zeros(units),
        random.normal(0, np.sqrt(1 / units), (units, parts)), np.zeros(parts),
    ]
    means, squares, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for _ in range(turns):
        order = random.permutation(len(vectors))
        for start in range(0, len(order), 256):
            chosen = order[start : start + 256]
            router = Router(scale, *weights)
            inner = router._inner(vectors[chosen])
            active = np.maximum(inner @ weights[0] + weights[1], 0)
            error = (router.probabilities(vectors[chosen]) - targets[chosen]) / len(chosen)
            back = (error @ weights[2].T) * (active > 0)
            step += 1
            for i, slope in enumerate([inner.T @ back, back.sum(axis=0), active.T @ error, error.sum(axis=0)]):
                slope = slope + 1e-4 * weights[i]
                means[i] = 0.9 * means[i] + 0.1 * slope
                squares[i] = 0.99 * squares[i] + 0.01 * slope**2
                weights[i] = weights[i] - rate * (means[i] / (1 - 0.9**step)) / (np.sqrt(squares[i] / (1 - 0.99**step)) + 1e-8)
    return Router(scale, *weights)


def learn_parts(vectors: np.ndarray, depth: int, neighbours: int = 10) -> Router:
    """A router to ``2 ** depth`` parts, learned from sampled vectors."""
    near = nearest_in_sample(vectors, neighbours)
    parts = balanced_parts(near, depth)
    around = np.concatenate([parts[:, None], parts[near]], axis=1)
    targets = np.zeros((len(vectors), 2**depth))
    np.add.at(targets, (np.arange(len(vectors))[:, None], around), 1 / around.shape[1])
    return fit_router(vectors, targets)
