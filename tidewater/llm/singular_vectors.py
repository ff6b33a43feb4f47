"""Right singular vectors of a small triangular matrix, accurate relative to each singular value.

The matrix is brought to upper bidiagonal form by Householder reflections. Its squared singular values come
from the differential quotient-difference algorithm with shifts (dqds), which never subtracts numbers of
equal size; each vector comes from a twisted factorisation at its value.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

EPS = np.finfo(float).eps


def reflection(x: np.ndarray) -> np.ndarray | None:
    """The unit vector v for which x - 2 v (v x) has only a first entry; None if x has no other already."""
    if not x[1:].any():
        return None
    v = x / np.abs(x).max()
    v[0] += np.copysign(np.linalg.norm(v), v[0])
    return v / np.linalg.norm(v)


def bidiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and superdiagonal of B, and W, where matrix = U B W' for orthogonal U and W."""
    b, size = matrix.astype(float), len(matrix)
    right = np.eye(size)
    for k in range(size):
        if (v := reflection(b[k:, k].copy())) is not None:
            b[k:, k:] -= 2 * np.outer(v, v @ b[k:, k:])
        if k + 1 < size and (v := reflection(b[k, k + 1 :].copy())) is not None:
            b[k:, k + 1 :] -= 2 * np.outer(b[k:, k + 1 :] @ v, v)
            right[:, k + 1 :] -= 2 * np.outer(right[:, k + 1 :] @ v, v)
    return np.diag(b).copy(), np.diag(b, 1).copy(), right


def qd_step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], list[float]]:
    """One differential qd transform of squared bidiagonal entries; also the values d met on the way.

    Without a shift the reciprocals of d add up to those of the squared singular values.
    """
    d, out_q, out_e, met = q[0] - shift, [], [], [q[0] - shift]
    for i in range(len(e)):
        out_q.append(d + e[i])
        ratio = q[i + 1] / out_q[i] if out_q[i] else np.inf
        out_e.append(e[i] * ratio)
        d = d * ratio - shift
        met.append(d)
    return [*out_q, d], out_e, met


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """All eigenvalues of B'B, in falling order.

    The shift is Newton's step from below, which never passes the smallest value left. A zero on the
    diagonal counts as 1e-18 of the largest entry, far below what the matrix itself is exact to.
    """
    least = max(np.abs(diagonal).max(), np.abs(above).max(initial=0)) * 1e-18
    parts = [((np.maximum(np.abs(diagonal), least) ** 2).tolist(), (above**2).tolist(), 0.0)]
    found = []
    while parts:
        q, e, passed = parts.pop()
        if not e:
            found.append(passed + q[0])
            continue
        apart = [i for i in range(len(e)) if e[i] <= EPS**2 * (passed + min(q[i], q[i + 1]))]
        if apart:
            i = apart[0] + 1
            parts += [(q[:i], e[: i - 1], passed), (q[i:], e[i:], passed)]
            continue
        met = qd_step(q, e, 0.0)[2]
        shift = (1 - 8 * EPS * len(q)) / sum(1 / d for d in met) if min(met) > 0 else 0.0
        moved = qd_step(q, e, shift)
        while shift and not min(moved[2]) >= 0:  # rounding took the step too far
            shift = shift / 2 if shift > EPS * passed else 0.0
            moved = qd_step(q, e, shift)
        parts.append((moved[0], moved[1], passed + shift))
    return np.sort(found)[::-1]


def twisted_vectors(diagonal: np.ndarray, above: np.ndarray, value: float) -> Iterator[np.ndarray]:
    """Unit vectors z for which B'B z = value z holds but for one row each, the most exact one first."""
    size = len(diagonal)
    main, side = diagonal**2, diagonal[:-1] * above
    main[1:] += above**2
    tiny = EPS**2 * (main.max() or 1.0)
    down, up = main - value, main - value  # pivots of the factorisations from the top and from the end
    for i in range(1, size):
        down[i - 1] = down[i - 1] or tiny
        down[i] -= side[i - 1] ** 2 / down[i - 1]
    for i in range(size - 2, -1, -1):
        up[i + 1] = up[i + 1] or tiny
        up[i] -= side[i] ** 2 / up[i + 1]
    for twist in np.argsort(np.abs(down + up - (main - value)), kind="stable"):
        z = np.zeros(size)
        z[twist] = 1.0
        for i in range(twist - 1, -1, -1):
            z[i] = -side[i] / down[i] * z[i + 1]
        for i in range(twist + 1, size):
            z[i] = -side[i - 1] / up[i] * z[i - 1]
        yield z / np.linalg.norm(z)


def right_singular_vectors(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The `count` largest squared singular values, falling, and their right singular vectors as columns.

    Of equal values, the vectors are some orthonormal basis of what they share.
    """
    scale = np.abs(matrix).max() or 1.0
    diagonal, above, right = bidiagonalise(matrix / scale)
    values = squared_singular_values(diagonal, above)[:count]
    found = np.empty((len(matrix), 0))
    for value in values:
        best, most = None, 0.0
        for z in twisted_vectors(diagonal, above, value):
            for _ in range(2):
                z = z - found @ (found.T @ z)
            if (length := np.linalg.norm(z)) > most:
                best, most = z / length, length
            if most > 0.5:  # below that, the vector is mostly one already found for a value as large
                break
        found = np.column_stack([found, best])
    return values * scale**2, right @ found
