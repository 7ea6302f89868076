"""K-means with multiple restarts that share each pass over the data.

MLlib performs a single run, which often ends in a poor local optimum, and each separate restart would scan
the table dozens of times. Here all restarts share each scan and iterate until they converge; the run with
the lowest cost over all rows is selected. Initialization uses k-means|| (Bahmani et al., VLDB 2012), which
samples all rows in favour of those far from existing centres, so even a few distant outliers are found.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    col,
    desc,
    lit,
    log,
    rand,
    try_divide,
)

from drivelake.operators.matrices import sum_over_batches, to_matrix

SEEDING_ROUNDS = 3
CANDIDATES_PER_CLUSTER = 8
RESTARTS = 10
MAX_PASSES = 100
CONVERGENCE_THRESHOLD = 0.005
_SAME_POINT_TOLERANCE = 1e-9


def find_nearest_centres(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest centre."""
    return np.argmax(
        points @ centres.T - 0.5 * np.einsum("ij,ij->i", centres, centres), axis=1
    )


def _cluster_sums_and_sizes(
    points: np.ndarray, labels: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.bincount(labels, minlength=k)
    sums = np.zeros((k, points.shape[1]), dtype=points.dtype)
    for label, members in enumerate(
        np.split(np.argsort(labels, kind="stable"), np.cumsum(sizes)[:-1])
    ):
        sums[label] = points[members].sum(axis=0)
    return sums, sizes


def refine_centres(
    points: np.ndarray, centres: np.ndarray, max_iterations: int
) -> np.ndarray:
    """Run Lloyd's algorithm on in-memory points, dropping the centres of empty clusters."""
    previous_labels = None
    for _ in range(max_iterations):
        labels = find_nearest_centres(points, centres)
        if np.array_equal(labels, previous_labels):
            break
        sums, sizes = _cluster_sums_and_sizes(points, labels, len(centres))
        centres = (sums[sizes > 0] / sizes[sizes > 0, None]).astype(points.dtype)
        previous_labels = labels
    return centres


def _squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the squared distance from each point to its nearest centre."""
    return np.square(points - centres[find_nearest_centres(points, centres)]).sum(
        axis=1
    )


def _seed_candidates(
    rows: DataFrame, column: str, k: int, prepare: Callable, seed: int
) -> np.ndarray:
    """Sample distinct candidate centres in rounds, weighted by squared distance to the nearest earlier candidate."""
    candidates, num_rounds = np.empty((0, 0)), 0

    def compute_cost(vectors: pa.Array) -> pa.Array:
        return pa.array(_squared_distances(prepare(to_matrix(vectors)), candidates))

    while num_rounds < SEEDING_ROUNDS or len(candidates) < k:
        weight = arrow_udf(compute_cost, "DOUBLE")(column) if num_rounds else lit(1.0)
        # Taking the top rows by weight / Exp(1) gives a weighted sample without first summing the weights.
        sampling_key = try_divide(weight, -log(1 - rand(seed + num_rounds)))
        sampled = (
            rows.select(column, sampling_key.alias("speed"))
            .orderBy(desc("speed"))
            .limit(CANDIDATES_PER_CLUSTER * k)
        )
        if not len(vectors := sampled.toArrow()[0]):
            break
        points = prepare(to_matrix(vectors))
        previous_count, candidates, num_rounds = (
            len(candidates),
            candidates if num_rounds else points[:1],
            num_rounds + 1,
        )
        for point in points[:, None]:
            if _squared_distances(point, candidates)[0] > _SAME_POINT_TOLERANCE:
                candidates = np.vstack([candidates, point])
        if num_rounds > 1 and len(candidates) == previous_count:
            break
    return candidates


def _spread_seeds(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Reduce weighted candidates to ``k`` initial centres.

    Uses greedy k-means++ (Arthur and Vassilvitskii, 2007), followed by weighted Lloyd iterations.
    """
    seed_indices = []
    cost = np.full(len(points), np.inf)
    while len(seed_indices) < k:
        sampling_weights = weights * cost if seed_indices else weights
        trial_indices = rng.choice(
            len(points),
            4 if seed_indices else 1,
            p=sampling_weights / sampling_weights.sum(),
        )
        trial_costs = np.minimum(
            np.square(points[trial_indices, None] - points).sum(axis=2), cost
        )
        best_trial = (trial_costs @ weights).argmin()
        seed_indices.append(trial_indices[best_trial])
        cost = trial_costs[best_trial]
    centres = points[seed_indices]
    for _ in range(k):
        member_weights = (
            find_nearest_centres(points, centres) == np.arange(k)[:, None]
        ) * weights
        if member_weights.any(axis=1).all():
            centres = (
                member_weights @ points / member_weights.sum(axis=1, keepdims=True)
            )
    return centres


@dataclass(frozen=True)
class Clusters:
    """A k-means model: each point is assigned to its nearest centre, and ``means`` holds each cluster's mean.

    The clustering cost is the sum of the points' squared norms minus ``explained``. If ``explained`` is None, the
    model has not been evaluated on the data yet and ``means`` are only initial estimates.
    """

    column: str
    prepare: Callable[[np.ndarray], np.ndarray]
    centres: np.ndarray
    means: np.ndarray
    explained: float | None = None

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add ``cluster`` and the Euclidean ``distance`` to that cluster's mean."""

        @arrow_udf("cluster INT, distance DOUBLE")
        def predict(vectors: pa.Array) -> pa.Array:
            points = self.prepare(to_matrix(vectors))
            labels = find_nearest_centres(points, self.centres)
            distances = np.linalg.norm(points - self.means[labels], axis=1)
            return pa.StructArray.from_arrays(
                [labels.astype(np.int32), distances], ["cluster", "distance"]
            )

        return rows.withColumn("_placed", predict(self.column)).select(
            *rows.columns, "_placed.*"
        )


def _run_lloyd_iteration(rows: DataFrame, runs: Sequence[Clusters]) -> np.ndarray:
    """Assign points to each run's ``means``; return the point sum, size and reassigned count per run and cluster."""

    def compute_batch_totals(matrix: np.ndarray) -> np.ndarray:
        points, totals = runs[0].prepare(matrix), []
        for run in runs:
            labels = find_nearest_centres(points, run.means)
            k = len(run.means)
            num_reassigned = np.bincount(
                labels,
                weights=labels != find_nearest_centres(points, run.centres),
                minlength=k,
            )
            totals.append(
                np.column_stack(
                    [*_cluster_sums_and_sizes(points, labels, k), num_reassigned]
                )
            )
        return np.array(totals)

    return sum_over_batches(rows, runs[0].column, compute_batch_totals).reshape(
        len(runs), len(runs[0].means), -1
    )


def fit_clusters(
    rows: DataFrame,
    column: str,
    k: int,
    prepare: Callable[[np.ndarray], np.ndarray] = np.asarray,
    seed: int = 0,
) -> Clusters:
    """Fit ``k`` non-empty clusters, or one per distinct point if there are fewer than ``k``.

    ``prepare`` transforms a matrix of the array ``column`` into the points to cluster. A run has converged when
    the fraction of rows closer to another cluster's mean than to their own is at most ``CONVERGENCE_THRESHOLD``.
    Raises ``RuntimeError`` if any run fails to converge within ``MAX_PASSES``.
    """

    def init_run(centres: np.ndarray) -> Clusters:
        return Clusters(column, prepare, centres, centres)

    candidates = _seed_candidates(rows, column, k, prepare, seed)
    if not len(candidates):
        return init_run(candidates)
    (candidate_totals,) = _run_lloyd_iteration(rows, [init_run(candidates)])
    candidate_totals, rng = candidate_totals[
        candidate_totals[:, -2] > 0
    ], np.random.default_rng(seed)
    candidate_means, k = candidate_totals[:, :-2] / candidate_totals[:, -2:-1], min(
        k, len(candidate_totals)
    )
    runs = [
        init_run(_spread_seeds(candidate_means, candidate_totals[:, -2], k, rng))
        for _ in range(RESTARTS)
    ]

    def update_run(run: Clusters, totals: np.ndarray) -> Clusters:
        """Return the run after one more iteration, or the same object if it has converged."""
        totals = totals[totals[:, -2] > 0]
        sizes = totals[:, -2]
        num_reassigned = totals[:, -1].sum()
        means = totals[:, :-2] / totals[:, -2:-1]
        if len(means) < k:
            # Reinitialize each empty cluster with the candidate farthest from its nearest mean.
            while len(means) < k:
                means = np.vstack(
                    [
                        means,
                        candidate_means[
                            _squared_distances(candidate_means, means).argmax()
                        ],
                    ]
                )
            return init_run(means)
        if (
            run.explained is not None
            and num_reassigned <= CONVERGENCE_THRESHOLD * sizes.sum()
        ):
            return run
        return Clusters(
            column, prepare, run.means, means, sizes @ np.square(means).sum(axis=1)
        )

    converged_runs = []
    for _ in range(MAX_PASSES):
        updates = [
            (run, update_run(run, totals))
            for run, totals in zip(runs, _run_lloyd_iteration(rows, runs))
        ]
        converged_runs += [after for before, after in updates if after is before]
        runs = [after for before, after in updates if after is not before]
        if not runs:
            return max(converged_runs, key=lambda run: run.explained)
    raise RuntimeError(f"The clustering has not settled within {MAX_PASSES} passes")


def renumber_clusters(assignments: DataFrame, clusters: Sequence[Row]) -> DataFrame:
    """Renumber ``cluster`` from 0, sorted by the ``order`` field of ``clusters`` (one row per cluster)."""
    sorted_ids = [
        row.cluster
        for row in sorted(clusters, key=lambda row: (row.order, row.cluster))
    ]
    return assignments.withColumn(
        "cluster", (array_position(lit(sorted_ids), col("cluster")) - 1).cast("int")
    )
