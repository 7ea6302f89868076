"""Bulk loading and best-first search of an M-tree of integer vectors within a single task.

The tree is built on Euclidean distance (Ciaccia, Patella and Zezula, 1997), which bounds inner products because
2 q.x = |q|^2 + |x|^2 - d(q, x)^2. Bounds include a small tolerance for rounding in the distances; scores are exact.
"""

from typing import NamedTuple

import numpy as np

PAGE_ENTRIES = 128

# Sentinels for an empty result slot; they rank below any real match.
NO_SCORE = np.iinfo(np.int64).min
NO_ID = np.iinfo(np.int64).max

_DISTANCE_TOLERANCE = 1e-5


class Page(NamedTuple):
    """An M-tree node. ``refs`` holds the ids of ``vectors`` in a leaf, and child page indices in an internal node.

    Each entry stores its distance to this page's routing vector (``parent_distances``), the covering radius
    of its subtree (``radii``), and the maximum vector norm in that subtree (``longest``).
    """

    is_leaf: bool
    refs: np.ndarray
    vectors: np.ndarray
    parent_distances: np.ndarray
    radii: np.ndarray
    longest: np.ndarray


def lengths(vectors: np.ndarray) -> np.ndarray:
    """Return the Euclidean norm of each row."""
    return np.sqrt(np.vecdot(vectors, vectors, dtype=np.float64))


def pairwise_distances(rows: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Return the matrix of Euclidean distances between ``rows`` and ``others``."""
    rows = rows.astype(np.float64)
    others = others.astype(np.float64)
    squared_distances = (
        np.vecdot(rows, rows)[:, None]
        + np.vecdot(others, others)
        - 2 * (rows @ others.T)
    )
    return np.sqrt(np.maximum(squared_distances, 0))


def score_upper_bounds(
    queries: np.ndarray, distances: np.ndarray, radii: np.ndarray, longest: np.ndarray
) -> np.ndarray:
    """Return an upper bound on each query's score in each subtree, given its ``distances`` to the routing entries."""
    norms = lengths(queries)[:, None]
    min_distances = np.maximum(
        distances - radii - _DISTANCE_TOLERANCE * (norms + longest), 0
    )
    return (
        np.minimum((norms**2 + longest**2 - min_distances**2) / 2, norms * longest)
        + _DISTANCE_TOLERANCE**2 * (norms + longest) ** 2
    )


def exact_scores(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Return all pairwise inner products, clamping any that would overflow int64."""
    if lengths(queries).max() * lengths(vectors).max() < 2**52:
        return (queries.astype(np.float64) @ vectors.astype(np.float64).T).astype(
            np.int64
        )
    return (
        (queries.astype(object) @ vectors.astype(object).T)
        .clip(NO_SCORE + 1, NO_ID)
        .astype(np.int64)
    )


def _group_by_key(keys: np.ndarray, values: np.ndarray) -> zip:
    """Return a ``(key, values)`` pair for each distinct key."""
    order = np.argsort(keys, kind="stable")
    unique_keys, group_starts = np.unique(keys[order], return_index=True)
    return zip(unique_keys, np.split(values[order], group_starts[1:]))


def bulk_load(
    ids: np.ndarray,
    vectors: np.ndarray,
    router: np.ndarray,
    page_entries: int = PAGE_ENTRIES,
) -> list[Page]:
    """Build the pages of a tree under ``router``, root first, by clustering vectors around sampled routing vectors."""
    rng = np.random.default_rng(0)
    norms = lengths(vectors)
    pages = []
    queue = [(np.arange(len(ids)), pairwise_distances(vectors, router[None])[:, 0])]
    for rows, parent_distances in queue:
        if len(rows) <= page_entries:
            pages.append(
                Page(
                    True,
                    ids[rows],
                    vectors[rows],
                    parent_distances,
                    np.zeros(len(rows)),
                    norms[rows],
                )
            )
            continue
        positions = np.arange(len(rows))
        sampled = rng.choice(
            positions,
            min(page_entries, 3 * len(rows) // (2 * page_entries) + 1),
            replace=False,
        )
        distances = pairwise_distances(vectors[rows], vectors[rows[sampled]])
        assignments = distances.argmin(axis=1)
        if np.bincount(assignments).max() > 0.9 * len(rows):
            # No routing vector can separate duplicate vectors, so fall back to round-robin assignment.
            assignments = positions % len(sampled)
        cluster_ids, clusters = zip(*_group_by_key(assignments, positions))
        children = [
            (rows[members], distances[members, cluster_id])
            for cluster_id, members in zip(cluster_ids, clusters)
        ]
        radii, max_norms = np.array(
            [
                (router_distances.max(), norms[child_rows].max())
                for child_rows, router_distances in children
            ]
        ).T
        routers = sampled[list(cluster_ids)]
        refs = len(queue) + np.arange(len(children))
        pages.append(
            Page(
                False,
                refs,
                vectors[rows[routers]],
                parent_distances[routers],
                radii,
                max_norms,
            )
        )
        queue += children
    return pages


class BestFirstSearch:
    """Best-first search of one tree for a batch of queries.

    ``scores`` and ``ids`` hold each query's current top-k results, best first, and are updated in place.
    ``excluded_ids`` optionally gives one id per query to omit from its results. Each query's priority queue
    is a row of score upper bounds, one for each page it has reached.
    """

    def __init__(
        self,
        pages: list[Page],
        queries: np.ndarray,
        scores: np.ndarray,
        ids: np.ndarray,
        excluded_ids: np.ndarray | None,
    ):
        self.pages = pages
        self.queries = queries
        self.scores = scores
        self.ids = ids
        self.barred = excluded_ids
        self.lengths = lengths(queries)
        self.queues = np.full((len(queries), len(pages)), -np.inf)
        self.to_routers = np.zeros(self.queues.shape)

    def run(self, router: np.ndarray) -> None:
        """Search the tree under ``router``.

        Each query visits its highest-priority pages in batches that double in size. This visits only slightly more
        pages than popping one at a time, and lets queries that need the same page share one matrix product.
        """
        self.queues[:, 0], self.to_routers[:, :1], batch_size = (
            np.inf,
            pairwise_distances(self.queries, router[None]),
            1,
        )
        while True:
            top_pages = np.argpartition(self.queues, -batch_size, axis=1)[
                :, -batch_size:
            ]
            query_indices, slots = np.nonzero(
                np.take_along_axis(self.queues, top_pages, axis=1)
                >= self.scores[:, -1:]
            )
            if not len(query_indices):
                return
            for page_index, page_queries in _group_by_key(
                top_pages[query_indices, slots], query_indices
            ):
                self._visit(
                    page_index,
                    page_queries[
                        self.queues[page_queries, page_index]
                        >= self.scores[page_queries, -1]
                    ],
                )
                self.queues[page_queries, page_index] = -np.inf
            batch_size = min(2 * batch_size, len(self.pages))

    def _visit(self, page_index: int, query_indices: np.ndarray) -> None:
        page = self.pages[page_index]
        norms = self.lengths[query_indices]
        router_distances = self.to_routers[query_indices, page_index]
        max_norm = page.longest.max()
        search_radii = np.sqrt(
            np.maximum(norms**2 + max_norm**2 - 2.0 * self.scores[query_indices, -1], 0)
        )
        search_radii += _DISTANCE_TOLERANCE * (norms + max_norm + router_distances)
        # Prune by the triangle inequality, which needs only two stored distances and not the entry's vector.
        in_range = (
            np.abs(router_distances[:, None] - page.parent_distances) - page.radii
            <= search_radii[:, None]
        )
        query_indices = query_indices[in_range.any(axis=1)]
        entry_mask = in_range.any(axis=0)
        if not len(query_indices):
            return
        queries = self.queries[query_indices]
        vectors = page.vectors[entry_mask]
        refs = page.refs[entry_mask]
        if page.is_leaf:
            self._improve(query_indices, exact_scores(queries, vectors), refs)
        else:
            children = np.ix_(query_indices, refs)
            distances = pairwise_distances(queries, vectors)
            self.queues[children] = score_upper_bounds(
                queries, distances, page.radii[entry_mask], page.longest[entry_mask]
            )
            self.to_routers[children] = distances

    def _improve(
        self, query_indices: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> None:
        can_improve = scores.max(axis=1) >= self.scores[query_indices, -1]
        query_indices, scores = query_indices[can_improve], scores[can_improve]
        ids = np.tile(ids, (len(query_indices), 1))
        if self.barred is not None:
            is_excluded = ids == self.barred[query_indices, None]
            scores[is_excluded], ids[is_excluded] = NO_SCORE, NO_ID
        scores, ids = np.hstack([self.scores[query_indices], scores]), np.hstack(
            [self.ids[query_indices], ids]
        )
        top_k = np.lexsort((ids, ~scores))[:, : self.scores.shape[1]]
        self.scores[query_indices], self.ids[query_indices] = (
            np.take_along_axis(merged, top_k, axis=1) for merged in (scores, ids)
        )
