"""Eigenvalues and eigenvectors of a symmetric matrix kept up to date as vectors are added to it."""

from __future__ import annotations

import numpy as np

EPS = np.finfo("float64").eps
#: Most steps of the root finder: halving alone needs no more. It mostly ends after five.
STEPS = 100
#: A root is found once the function's value there is this small beside its terms. The
#: eigenvectors are orthogonal at any such root, so a little more error does no harm.
CLOSE = 1e-12


def roots(poles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Row i: the poles minus the i-th root of 1 + sum(weights / (poles - x)), for rising poles and positive weights.

    Each root lies between two poles, the last one behind the last pole. It is held as its
    distance from the nearer pole, so that small differences keep their digits.
    """
    k = len(poles)
    number = np.arange(k)
    gaps = np.append(np.diff(poles), weights.sum())
    middle = poles + gaps / 2
    right = (1 + (weights / (poles - middle[:, None])).sum(axis=1) < 0) & (number < k - 1)
    to_poles = poles - poles[number + right][:, None]
    low, high = np.where(right, -gaps / 2, 0), np.where(right, 0, gaps / 2)
    low[-1], high[-1] = 0, gaps[-1]
    at = (low + high) / 2
    below = np.tri(k)
    for _ in range(STEPS):
        apart = to_poles - at[:, None]
        inverse = 1 / apart
        squares = inverse * inverse
        value_left, value = (inverse * below) @ weights, 1 + inverse @ weights
        found = np.abs(value) <= CLOSE * (value - 2 * value_left)
        if found.all():
            break
        slope, slope_left = squares @ weights, (squares * below) @ weights
        low, high = np.where(value < 0, at, low), np.where(value < 0, high, at)
        # The next guess is the root of a function with both neighbouring poles, and this value and these slopes.
        left, next_ = apart[number, number], apart[number, np.minimum(number + 1, k - 1)]
        c = value - left * slope_left - next_ * (slope - slope_left)
        a, b = (left + next_) * value - left * next_ * slope, left * next_ * value
        root = np.sqrt(np.maximum(a * a - 4 * b * c, 0))
        with np.errstate(all="ignore"):
            step = np.where(a <= 0, (a - root) / (2 * c), 2 * b / (a + root))
            step[-1] = left[-1] * value[-1] / (value[-1] - left[-1] * slope[-1])
            new = at + step
            new = np.where((new > low) & (new < high), new, (low + high) / 2)
        at = np.where(found, at, new)
    return to_poles - at[:, None]


def add_vector(values: np.ndarray, vectors: np.ndarray, added: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rising eigenvalues and the eigenvectors (columns) of the matrix plus the outer square of ``added``.

    Directions that the vector hardly touches stay as they are, and of two with almost the
    same eigenvalue one is turned away from it; only the rest enter the secular equation.
    """
    weights = added @ vectors
    length = np.sqrt(weights @ weights)
    limit = 8 * EPS * max(values[-1], length * length)
    live = np.flatnonzero(length * np.abs(weights) > limit)
    if len(live) > 1:
        d, z = values[live], weights[live]
        if (np.diff(d) * np.abs(z[1:] * z[:-1]) <= limit * (z[1:] ** 2 + z[:-1] ** 2)).any():
            values, vectors, kept = values.copy(), vectors.copy(), []
            for i, j in zip(live, [*live[1:], None], strict=True):
                if j is not None:
                    both = np.hypot(weights[i], weights[j])
                    c, s = weights[j] / both, weights[i] / both
                    if (values[j] - values[i]) * abs(c * s) <= limit:
                        turned = vectors[:, [i, j]] @ np.array([[c, s], [-s, c]])
                        vectors[:, i], vectors[:, j] = turned.T
                        weights[i], weights[j] = 0, both
                        values[i], values[j] = values[i] * c * c + values[j] * s * s, values[i] * s * s + values[j] * c * c
                        continue
                kept.append(i)
            live = np.array(kept)
            live = live[np.argsort(values[live], kind="stable")]
    if not len(live):
        return values, vectors
    poles, z = values[live], weights[live]
    if len(live) == 1:
        new_values, turn = poles + z * z, np.ones((1, 1))
    else:
        apart = roots(poles, z * z)
        new_values = poles - np.diagonal(apart)
        # Weights for which these roots are exact: with them the new vectors are orthogonal.
        between = poles - poles[:, None]
        np.fill_diagonal(between, -1)
        exact = np.sqrt(np.abs((apart / between).prod(axis=0)))
        turn = np.copysign(exact, z) / apart
        turn /= np.sqrt((turn * turn).sum(axis=1))[:, None]
    values, vectors = values.copy(), vectors.copy()
    values[live], vectors[:, live] = new_values, vectors[:, live] @ turn.T
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]
