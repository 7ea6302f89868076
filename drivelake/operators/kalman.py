"""A vectorized linear Kalman smoother for one block of a time series.

Filtering and smoothing are both prefix scans (Särkkä and García-Fernández, "Temporal Parallelization
of Bayesian Smoothers", 2021), which take a logarithmic number of NumPy calls.
"""

from collections.abc import Callable

import numpy as np

Steps = list[np.ndarray]


def _prefix_scan(combine: Callable[[Steps, Steps], Steps], steps: Steps) -> Steps:
    """Compute the inclusive prefix scan of ``steps`` under the associative operation ``combine``."""
    num_steps = len(steps[0])
    if num_steps < 2:
        return steps
    odd_prefixes = _prefix_scan(
        combine,
        combine([part[:-1:2] for part in steps], [part[1::2] for part in steps]),
    )
    even_prefixes = combine(
        [part[: (num_steps - 1) // 2] for part in odd_prefixes],
        [part[2::2] for part in steps],
    )
    prefixes = [part.copy() for part in steps]
    for prefix, odd, even in zip(prefixes, odd_prefixes, even_prefixes):
        prefix[1::2], prefix[2::2] = odd, even
    return prefixes


def _compose_filters(earlier: Steps, later: Steps) -> Steps:
    transition_a, mean_a, cov_a, info_vector_a, info_matrix_a = earlier
    transition_b, mean_b, cov_b, info_vector_b, info_matrix_b = later
    correction = np.linalg.inv(np.eye(transition_a.shape[1]) + cov_a @ info_matrix_b)
    forward = transition_b @ correction
    backward = (correction @ transition_a).mT
    return [
        forward @ transition_a,
        forward @ (mean_a + cov_a @ info_vector_b) + mean_b,
        forward @ cov_a @ transition_b.mT + cov_b,
        backward @ (info_vector_b - info_matrix_b @ mean_a) + info_vector_a,
        backward @ info_matrix_b @ transition_a + info_matrix_a,
    ]


def _compose_affine(inner: Steps, outer: Steps) -> Steps:
    return [outer[0] @ inner[0], outer[0] @ inner[1] + outer[1]]


def smooth(
    transition: np.ndarray,
    drift: np.ndarray,
    process_cov: np.ndarray,
    measurements: np.ndarray,
    measurement_var: np.ndarray,
) -> np.ndarray:
    """Return the posterior mean of the first state element at every step, given all measurements.

    The model is ``state[i] = transition[i] @ state[i - 1] + drift[i]`` plus noise with covariance
    ``process_cov[i]``. ``measurements[i]`` observes the first element with variance ``measurement_var[i]``,
    which is infinite for missing measurements. A zero transition starts an independent series with prior
    mean ``drift[i]`` and covariance ``process_cov[i]``; step 0 must be such a start. Argument shapes are
    (n, d, d), (n, d, m), (n, d, d), (n, m) and (n,) for ``m`` series that share one model.
    """
    precision = (1 / (process_cov[:, 0, 0] + measurement_var))[:, None, None]
    gain = process_cov[:, :, :1] * precision
    observed_transition = transition[:, :1, :]
    innovation = np.nan_to_num(measurements)[:, None, :] - drift[:, :1, :]
    steps = [
        transition - gain @ observed_transition,
        drift + gain @ innovation,
        process_cov - gain @ process_cov[:, :1, :],
        observed_transition.mT @ innovation * precision,
        observed_transition.mT @ observed_transition * precision,
    ]
    _, mean, cov, _, _ = _prefix_scan(_compose_filters, steps)

    next_transition = transition[1:]
    smoother_gain = np.zeros_like(cov)
    smoother_gain[:-1] = np.linalg.solve(
        next_transition @ cov[:-1] @ next_transition.mT + process_cov[1:],
        next_transition @ cov[:-1],
    ).mT
    mean[:-1] -= smoother_gain[:-1] @ (next_transition @ mean[:-1] + drift[1:])
    return _prefix_scan(_compose_affine, [smoother_gain[::-1], mean[::-1]])[1][
        ::-1, 0, :
    ]
