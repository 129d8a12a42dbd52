"""A hierarchical navigable small-world graph over unit vectors, for many queries at once.

Nodes are numbered so that each layer holds the first nodes of the one below it; upper layers are built
first.  All searches of a batch move in step, so every step is a few NumPy calls on whole arrays.
"""

from __future__ import annotations

import numpy as np

LINKS = 12  # links that a new node asks for; a node keeps up to twice as many
_FAN = 16  # each layer has so many times the nodes of the one above it
_STEP = 4  # nodes that a search expands at a time


def layer_sizes(n: int) -> list[int]:
    sizes = [n]
    while sizes[-1] > 2 * _FAN:
        sizes.append(-(-sizes[-1] // _FAN))
    return sizes


def _beam(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, entry: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """``nodes, similarities`` of the best ``width`` found from ``entry`` (a row of nodes per query), best first;
    -1 where fewer were found."""
    count = len(queries)
    every = np.arange(count)[:, None]
    seen = np.zeros((count, len(links) + 1), bool)
    seen[:, -1] = True  # stands for no node
    nodes = np.full((count, width), -1)
    sims = np.full((count, width), -np.inf, np.float32)
    entry = entry[:, :width]
    nodes[:, :entry.shape[1]] = entry
    sims[:, :entry.shape[1]] = np.where(entry >= 0, np.einsum("qed,qd->qe", vectors[entry], queries), -np.inf)
    seen[every, entry] = True
    open_ = nodes >= 0
    active = np.arange(count)
    while len(active):
        ahead = np.where(open_[active], sims[active], -np.inf)
        step = min(_STEP, width)
        pick = np.argpartition(-ahead, step - 1, axis=1)[:, :step] if step < width else np.tile(np.arange(width), (len(active), 1))
        valid = np.take_along_axis(ahead, pick, 1) > -np.inf
        going = valid.any(1)
        active, pick, valid = active[going], pick[going], valid[going]
        if not len(active):
            break
        rows = active[:, None]
        open_[rows, pick] &= ~valid
        near = np.where(valid[:, :, None], links[nodes[rows, pick]], -1).reshape(len(active), -1)
        near.sort(axis=1)
        near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
        near[seen[rows, near]] = -1
        seen[rows, near] = True
        close = np.einsum("qnd,qd->qn", vectors[near], queries[active])
        all_sims = np.concatenate([sims[active], np.where(near >= 0, close, -np.inf)], axis=1)
        all_nodes = np.concatenate([nodes[active], near], axis=1)
        all_open = np.concatenate([open_[active], near >= 0], axis=1)
        best = np.argpartition(-all_sims, width - 1, axis=1)[:, :width]
        sims[active] = np.take_along_axis(all_sims, best, 1)
        nodes[active] = np.take_along_axis(all_nodes, best, 1)
        open_[active] = np.take_along_axis(all_open, best, 1)
    order = np.argsort(-sims, axis=1, kind="stable")
    sims = np.take_along_axis(sims, order, 1)
    return np.where(sims > -np.inf, np.take_along_axis(nodes, order, 1), -1), sims


def _spread(vectors: np.ndarray, nodes: np.ndarray, sims: np.ndarray, keep: int) -> np.ndarray:
    """Chooses up to ``keep`` of each row's candidates (best first): those closer to the node than to any chosen
    one, so that links lead in all directions, then the closest of the others."""
    found = vectors[nodes]
    among = np.einsum("qad,qbd->qab", found, found)
    chosen = np.zeros(nodes.shape, bool)
    for k in range(nodes.shape[1]):
        nearest = np.where(chosen, among[:, k], -np.inf).max(1)
        chosen[:, k] = (nodes[:, k] >= 0) & (sims[:, k] > nearest) & (chosen.sum(1) < keep)
    order = np.argsort(np.where(nodes < 0, 2, np.where(chosen, 0, 1)), axis=1, kind="stable")[:, :keep]
    return np.take_along_axis(nodes, order, 1)


def _connect(vectors: np.ndarray, links: np.ndarray, new: np.ndarray, chosen: np.ndarray) -> None:
    """Links new nodes both ways; a node with too many links chooses again."""
    links[new, :chosen.shape[1]] = chosen
    source, target = np.repeat(new, chosen.shape[1]), chosen.ravel()
    source, target = source[target >= 0], target[target >= 0]
    sims = np.einsum("nd,nd->n", vectors[source], vectors[target])
    order = np.lexsort((-sims, target))
    source, target = source[order], target[order]
    hit, first, count = np.unique(target, return_index=True, return_counts=True)
    rank = np.arange(len(target)) - np.repeat(first, count)
    taken = rank < links.shape[1]
    added = np.full((len(hit), links.shape[1]), -1)
    added[np.repeat(np.arange(len(hit)), count)[taken], rank[taken]] = source[taken]
    both = np.concatenate([links[hit], added], axis=1)
    close = np.where(both >= 0, np.einsum("qnd,qd->qn", vectors[both], vectors[hit]), -np.inf)
    order = np.argsort(-close, axis=1, kind="stable")
    links[hit] = _spread(vectors, np.take_along_axis(both, order, 1), np.take_along_axis(close, order, 1), links.shape[1])


def build(vectors: np.ndarray, width: int = 32) -> list[np.ndarray]:
    """The link tables of all layers, top first.  ``vectors`` should be in random order."""
    layers: list[np.ndarray] = []
    for size in reversed(layer_sizes(len(vectors))):
        links = np.full((size, 2 * LINKS), -1)
        begin = 1
        while begin < size:
            new = np.arange(begin, min(size, begin + min(max(begin // 2, 1), 512)))
            start = descend(vectors, layers, vectors[new]) if layers else np.zeros((len(new), 1), int)
            start = np.where((start < begin), start, 0)
            nodes, sims = _beam(vectors, links, vectors[new], start, width)
            _connect(vectors, links, new, _spread(vectors, nodes, sims, LINKS))
            begin = int(new[-1]) + 1
        layers.append(links)
    return layers


def descend(vectors: np.ndarray, layers: list[np.ndarray], queries: np.ndarray) -> np.ndarray:
    """Good entry nodes for the layer below ``layers``."""
    entry = np.zeros((len(queries), 1), int)
    for links in layers:
        entry, _ = _beam(vectors, links, queries, entry, 4)
    return entry


def search(vectors: np.ndarray, layers: list[np.ndarray], queries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``width`` nodes most similar to each query, best first, as far as the graph leads there."""
    return _beam(vectors, layers[-1], queries, descend(vectors, layers[:-1], queries), width)
