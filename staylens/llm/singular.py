"""Singular values and right singular vectors of a square matrix through its bidiagonal form.

Householder reflections make the matrix upper bidiagonal. The differential
quotient-difference algorithm with shifts (dqds) finds the squared singular values
to high relative accuracy, tiny ones included, because it never subtracts two
numbers of the same sign except for the shift. Twisted factorisations of the
shifted tridiagonal matrix then give the vectors.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps


def _reflector(x: np.ndarray) -> np.ndarray | None:
    """Unit vector whose reflection sends ``x`` to a multiple of its first axis."""
    size = np.linalg.norm(x)
    if not size:
        return None
    v = x / size
    v[0] += 1.0 if v[0] >= 0 else -1.0
    return v / np.linalg.norm(v)


def bidiagonalise(a: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(diagonal, superdiagonal, right)`` with ``a = left @ bidiagonal @ right.T``."""
    a, n = np.array(a, float), len(a)
    right = np.eye(n)
    for i in range(n):
        v = _reflector(a[i:, i])
        if v is not None:
            a[i:, i:] -= 2 * np.outer(v, v @ a[i:, i:])
        v = _reflector(a[i, i + 1:])
        if v is not None:
            a[i:, i + 1:] -= 2 * np.outer(a[i:, i + 1:] @ v, v)
            right[:, i + 1:] -= 2 * np.outer(right[:, i + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), right


def _safe_shift(q: list[float], e: list[float]) -> float:
    """Laguerre's lower bound of the smallest eigenvalue, from the traces of the inverse and its square."""
    n, follow = len(q), 1.0
    diagonal = [0.0] * n
    for i in range(n - 1, -1, -1):
        follow = 1.0 + (e[i] / q[i + 1] * follow if i + 1 < n else 0.0)
        diagonal[i] = follow / q[i]
    first, second, before = sum(diagonal), 0.0, 0.0
    for i in range(n):
        if i:
            before = e[i - 1] / q[i] * (before + 1.0 / q[i - 1])
        second += diagonal[i] ** 2 * (1.0 + 2.0 * q[i] * before)
    spread = max(0.0, (n - 1) * (n * second - first * first))
    return n / (first + spread ** 0.5)


def _sweep(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float]] | None:
    """One dqds transform; None if the shift was above the smallest eigenvalue."""
    new_q, new_e, d = [], [], q[0] - shift
    for i in range(len(e)):
        if d < 0:
            return None
        total = d + e[i]
        if not total:
            return None
        new_q.append(total)
        new_e.append(e[i] * (q[i + 1] / total))
        d = d * (q[i + 1] / total) - shift
    return (new_q + [d], new_e) if d >= 0 else None


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Squares of the singular values of an upper bidiagonal matrix, in no order."""
    found: list[float] = []
    q_all, e_all = diagonal ** 2, above ** 2
    largest = float(max([*q_all, *e_all, 0.0]))
    blocks = [(q_all.tolist(), e_all.tolist(), 0.0)]
    while blocks:
        q, e, moved = blocks.pop()
        while q:
            tiny = EPS * EPS * largest
            # An entry goes once it can't change a value by more than rounding does.
            cut = next((i for i in range(len(e) - 1, -1, -1) if e[i] <= tiny or e[i] <= EPS * (q[i] + moved)
                        and e[i] * q[i + 1] <= (EPS * (min(q[i], q[i + 1]) + moved)) ** 2), None)
            if cut is not None:
                blocks.append((q[:cut + 1], e[:cut], moved))
                q, e = q[cut + 1:], e[cut + 1:]
                continue
            if len(q) == 1:
                found.append(q[0] + moved)
                break
            if min(q) <= tiny:
                # A zero on the diagonal: one sweep without a shift moves it to the end, where it splits off.
                shift = 0.0
                q = [max(x, tiny) for x in q]
            else:
                shift = _safe_shift(q, e) * (1 - 8 * EPS * len(q))
            swept = _sweep(q, e, shift)
            while swept is None:
                shift = shift * 0.9 if shift > tiny else 0.0
                swept = _sweep(q, e, shift)
            (q, e), moved = swept, moved + shift
    return np.array(found)


class Twisted:
    """Factors of the tridiagonal ``L diag(q) L.T`` less ``value``; ``L`` has ``low`` below its unit diagonal.

    Elimination runs from both ends and meets at the row where the smallest
    remainder is left. That row is 1 in the vector that belongs to ``value``.
    """

    def __init__(self, q: np.ndarray, low: np.ndarray, value: float):
        n, floor = len(q), EPS * EPS * q.max()
        self.down, self.up = np.zeros(n), np.zeros(n)
        top, bottom, above, below = np.empty(n), np.empty(n), np.empty(n), np.empty(n)

        def pivot(x: float) -> float:
            return x if abs(x) > floor else floor

        above[0] = -value
        for i in range(n - 1):
            top[i] = pivot(above[i] + q[i])
            self.down[i] = q[i] * low[i] / top[i]
            above[i + 1] = self.down[i] * low[i] * above[i] - value
        below[-1] = q[-1] - value
        for i in range(n - 2, -1, -1):
            bottom[i + 1] = pivot(q[i] * low[i] ** 2 + below[i + 1])
            self.up[i] = q[i] * low[i] / bottom[i + 1]
            below[i] = below[i + 1] * q[i] / bottom[i + 1] - value
        left = above + below + value
        self.meet = k = int(np.argmin(np.abs(left)))
        self.pivots = np.r_[top[:k], pivot(left[k]), bottom[k + 1:]]

    def vector(self) -> np.ndarray:
        """The unit vector that belongs to the value."""
        only = np.zeros(len(self.pivots))
        only[self.meet] = 1.0
        return self._back(only)

    def solve(self, b: np.ndarray) -> np.ndarray:
        """Unit solution of the factorised system, which leans towards the value's vector."""
        y, k = b.copy(), self.meet
        for i in range(k):
            y[i + 1] -= self.down[i] * y[i]
        for i in range(len(y) - 2, k - 1, -1):
            y[i] -= self.up[i] * y[i + 1]
        return self._back(y / self.pivots)

    def _back(self, x: np.ndarray) -> np.ndarray:
        for i in range(self.meet - 1, -1, -1):
            x[i] -= self.down[i] * x[i + 1]
        for i in range(self.meet, len(x) - 1):
            x[i + 1] -= self.up[i] * x[i]
        return x / np.linalg.norm(x)


def right_singular_vectors(a: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """``(squares, vectors)``: all squared singular values of a square matrix, falling, and the
    right singular vectors of the first ``most`` that are not zero, as columns.

    Values that nearly coincide share a subspace in which single vectors aren't
    determined; there the vectors are made orthogonal to each other.
    """
    scale = float(np.abs(a).max()) if a.size else 0.0
    if not scale:
        return np.zeros(len(a)), np.zeros((len(a), 0))
    diagonal, above, right = bidiagonalise(a / scale)
    small = EPS * max(np.abs(diagonal).max(), np.abs(above).max(initial=0.0))
    # Where the superdiagonal is zero the matrix falls apart into blocks with their own values and vectors.
    bounds = np.r_[0, 1 + np.flatnonzero(np.abs(above) <= small), len(a)]
    parts = [(first, squared_singular_values(diagonal[first:end], above[first:end - 1]))
             for first, end in zip(bounds[:-1], bounds[1:])]
    squares = np.sort(np.concatenate([values for _, values in parts]))[::-1]
    wanted = min(most, int((squares > squares[0] * (EPS * len(a)) ** 2 * 16).sum()))
    least = squares[wanted - 1]
    columns, order = [], []
    for first, values in parts:
        values, end = np.sort(values[values >= least])[::-1], first + len(values)
        q = np.maximum(diagonal[first:end] ** 2, small ** 2)
        low = above[first:end - 1] / np.copysign(np.sqrt(q[:-1]), diagonal[first:end - 1])
        columns.append(right[:, first:end] @ _vectors(q, low, values))
        order.append(values)
    chosen = np.argsort(-np.concatenate(order), kind="stable")[:wanted]
    return squares * scale ** 2, np.hstack(columns)[:, chosen]


def _vectors(q: np.ndarray, low: np.ndarray, squares: np.ndarray) -> np.ndarray:
    found, first = np.zeros((len(q), len(squares))), 0
    for j in range(len(squares)):
        if j and squares[j - 1] - squares[j] > 1e-3 * squares[j - 1]:
            first = j
        factors = Twisted(q, low, squares[j])
        z, close = factors.vector(), found[:, first:j]
        for turn in range(4 if j > first else 0):
            z = z - close @ (close.T @ z)
            if np.linalg.norm(z) < 0.1:
                z = np.cos((turn + 1.0) * np.arange(len(q)) + j)
                z -= close @ (close.T @ z)
            z = factors.solve(z / np.linalg.norm(z))
        z = z - close @ (close.T @ z)
        z = z - close @ (close.T @ z)
        found[:, j] = z / np.linalg.norm(z)
    return found
