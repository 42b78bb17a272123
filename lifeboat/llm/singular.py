"""Singular values and right singular vectors of a square matrix, by way of its bidiagonal form.

Householder reflections turn the matrix into an upper bidiagonal one. The differential
quotient-difference algorithm with shifts (dqds) finds its singular values, the small ones as
accurately as the large ones. A twisted factorisation at each value then gives its vector
directly, from two short recurrences that meet where they fit best.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps


def bidiagonalise(a: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(diagonal, superdiagonal, v) of the bidiagonal b in ``a = u @ b @ v.T``."""
    a, size = a.astype(float), len(a)
    v = np.eye(size)

    def reflector(x: np.ndarray) -> np.ndarray:
        """Unit vector whose reflection maps ``x`` to a multiple of the first axis; zero for zero."""
        u = x.copy()
        u[0] += np.copysign(np.linalg.norm(x), x[0])
        norm = np.linalg.norm(u)
        return u / norm if norm > 0 else u

    for i in range(size):
        u = reflector(a[i:, i])
        a[i:, i:] -= 2 * np.outer(u, u @ a[i:, i:])
        if i < size - 2:
            u = reflector(a[i, i + 1:])
            a[i:, i + 1:] -= 2 * np.outer(a[i:, i + 1:] @ u, u)
            v[:, i + 1:] -= 2 * np.outer(v[:, i + 1:] @ u, u)
    return np.diag(a).copy(), np.diag(a, 1).copy(), v


def _shifted(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], float] | None:
    """One dqds transform, and the least pivot it met; None if the shift was too large."""
    new_q, new_e, d = [], [], q[0] - shift
    least = d
    for i in range(len(e)):
        if d < 0:
            return None
        new_q.append(d + e[i])
        ratio = q[i + 1] / new_q[-1] if new_q[-1] > 0 else 0.0
        new_e.append(e[i] * ratio)
        d = d * ratio - shift if new_q[-1] > 0 else q[i + 1] - shift
        least = min(least, d)
    return None if d < 0 else (new_q + [d], new_e, least)


def singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Singular values of an upper bidiagonal matrix, largest first."""
    found = []
    scale = max(np.abs(diagonal).max(initial=0), np.abs(above).max(initial=0)) or 1.0
    # Parts of the matrix that are still coupled, each with the shifts taken from it so far.
    parts = [([float(x) for x in (diagonal / scale) ** 2], [float(x) for x in (above / scale) ** 2], 0.0)]
    while parts:
        q, e, taken = parts.pop()
        shift = 0.0
        while len(q) > 1:
            cut = next((i for i in reversed(range(len(e))) if e[i] <= EPS ** 2 * (taken + min(q[i], q[i + 1]))
                        or e[i] < 1e-290), None)
            if cut is not None:
                parts.append((q[:cut + 1], e[:cut], taken))
                q, e, shift = q[cut + 1:], e[cut + 1:], 0.0
                continue
            if 1.5 * q[0] < q[-1]:  # small values leave sooner at the end
                q, e = q[::-1], e[::-1]
            while (step := _shifted(q, e, shift)) is None:
                shift = shift / 4 if shift > EPS * q[-1] else 0.0
            q, e, least = step
            taken += shift
            # The least pivot bounds the least value from above, and soon closely.
            shift = max(0.0, least * (1 - 2 * (e[-1] / (q[-1] + e[-1])) ** 0.5)) if least > 0 else 0.0
        found.append(taken + q[0])
    return scale * np.sqrt(np.sort(found)[::-1])


def _twisted(diagonal: np.ndarray, ratio: np.ndarray, value: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Factors of ``l d l' - value`` from the top and from the bottom, and how well they meet at each place."""
    size, tiny = len(diagonal), 1e-300
    down, up = np.zeros(size), np.zeros(size)
    lower, upper = np.zeros(size - 1), np.zeros(size - 1)
    down[0] = -value
    for i in range(size - 1):
        pivot = down[i] + diagonal[i] or tiny
        lower[i] = diagonal[i] * ratio[i] / pivot
        down[i + 1] = lower[i] * ratio[i] * down[i] - value
    up[-1] = diagonal[-1] - value or tiny
    for i in reversed(range(size - 1)):
        pivot = diagonal[i] * ratio[i] ** 2 + up[i + 1] or tiny
        upper[i] = ratio[i] * diagonal[i] / pivot
        up[i] = up[i + 1] * diagonal[i] / pivot - value or tiny
    return lower, upper, np.nan_to_num(np.abs(down + up + value), nan=np.inf)


def right_vectors(diagonal: np.ndarray, above: np.ndarray, values: np.ndarray) -> np.ndarray:
    """One column per singular value: unit right singular vectors of an upper bidiagonal matrix.

    Each vector is made orthogonal to those before it, which matters where values are nearly equal.
    Of the places where the factors may meet, the first is taken that still gives a singular vector then.
    """
    scale = max(np.abs(diagonal).max(initial=0), np.abs(above).max(initial=0)) or 1.0
    a, b = diagonal / scale, above / scale
    a = np.where(np.abs(a) < EPS ** 2, EPS ** 2, a)
    b = np.where(np.abs(b) < EPS, 0.0, b)

    def without_earlier(z: np.ndarray) -> tuple[np.ndarray, float]:
        """What is new in ``z``, as a unit vector, and the share that it was of ``z``."""
        kept, size = 1.0, 0.0
        while size < 0.7 and kept > EPS ** 2:
            z = z / np.linalg.norm(z)
            z = z - sum((c * (c @ z) for c in columns), np.zeros(len(a)))
            size = float(np.linalg.norm(z))
            kept *= size
        return z / (size or 1.0), kept

    def misfit(z: np.ndarray, value: float) -> float:
        y = a * z + np.append(b * z[1:], 0)
        return float(np.linalg.norm(a * y + np.append(0, b * y[:-1]) - value ** 2 * z))

    columns: list[np.ndarray] = []
    with np.errstate(all="ignore"):
        for value in values / scale:
            lower, upper, gap = _twisted(a ** 2, b / a[:-1], value ** 2)
            best, least = None, np.inf
            for place in np.argsort(gap, kind="stable"):
                z = np.zeros(len(a))
                z[place] = 1.0
                for i in reversed(range(place)):
                    z[i] = -lower[i] * z[i + 1]
                for i in range(place, len(a) - 1):
                    z[i + 1] = -upper[i] * z[i]
                z, kept = without_earlier(z)
                if (off := misfit(z, value) + EPS / max(kept, EPS ** 2)) < least:
                    best, least = z, off
                if off < 100 * EPS:
                    break
            columns.append(best)
    return np.column_stack(columns) if columns else np.zeros((len(a), 0))


def leading_directions(a: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest singular values of a square matrix, without those that are zero to rounding, and a column for each."""
    diagonal, above, v = bidiagonalise(a)
    values = singular_values(diagonal, above)
    values = values[values > values.max(initial=0) * len(a) * EPS][:count]
    return values, v @ right_vectors(diagonal, above, values)
