"""Leading eigenpairs of a symmetric matrix that is only known by its products.

Block Jacobi-Davidson: the best approximations from a growing subspace are
corrected by solving a projected equation for each, a few MINRES steps at a
time.  Pairs whose residual reaches double precision are locked.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

#: MINRES steps for a correction, and multiples of the wanted pairs that the subspace starts from and may grow to.
INNER_STEPS, START, MOST = 4, 2, 5
#: Without convergence after so many corrections the caller is told.
MOST_ROUNDS = 300

Product = Callable[[np.ndarray], np.ndarray]


def _without(columns: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """``columns`` less their parts in the span of ``basis``; the second turn removes rounding errors."""
    for _ in range(2):
        columns = columns - basis @ (basis.T @ columns)
    return columns


def _orthonormal(columns: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """What ``columns`` add to the span of ``basis``, as orthonormal columns."""
    columns = _without(columns, basis)
    columns = columns / np.maximum(np.linalg.norm(columns, axis=0), np.finfo(float).tiny)
    left, size, _ = np.linalg.svd(columns, full_matrices=False)
    new = _without(left[:, size > 1e-8], basis)
    return np.linalg.qr(new)[0]


def _corrections(product: Product, values: np.ndarray, residuals: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """MINRES on (1 - BB')(A - value)(1 - BB') t = -residual, for all columns at once."""
    right = -_without(residuals, basis)
    size = np.linalg.norm(right, axis=0)
    vector, last = right / np.maximum(size, np.finfo(float).tiny), np.zeros_like(right)
    solution, way, last_way = np.zeros_like(right), np.zeros_like(right), np.zeros_like(right)
    cosine = last_cosine = np.ones(len(size))
    sine = last_sine = np.zeros(len(size))
    left_over = size
    for _ in range(INNER_STEPS):
        image = _without(product(vector) - vector * values, basis)
        along = (vector * image).sum(axis=0)
        following = image - along * vector - size * last
        next_size = np.linalg.norm(following, axis=0)
        delta = cosine * along - last_cosine * sine * size
        length = np.maximum(np.hypot(delta, next_size), np.finfo(float).tiny)
        next_way = (vector - last_sine * size * last_way - (sine * along + last_cosine * cosine * size) * way) / length
        last_cosine, last_sine, cosine, sine = cosine, sine, delta / length, next_size / length
        solution = solution + cosine * left_over * next_way
        left_over = -sine * left_over
        last_way, way, last = way, next_way, vector
        vector, size = following / np.maximum(next_size, np.finfo(float).tiny), next_size
    return solution


def leading_eigenpairs(product: Product, size: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues, falling, and their unit eigenvectors as columns.

    ``product`` multiplies a positive semidefinite matrix of ``size`` rows by a
    block of columns.  Residuals end below ``size`` + 16 rounding errors of the
    largest eigenvalue.  The start is the same on every run.
    """
    wanted = min(wanted, size)
    locked, values = np.zeros((size, 0)), []
    basis = np.linalg.qr(np.random.default_rng(1).normal(size=(size, min(size, START * wanted))))[0]
    image = product(basis)
    for _ in range(MOST_ROUNDS):
        inner = basis.T @ image
        found, turn = np.linalg.eigh((inner + inner.T) / 2)
        found, turn = found[::-1], turn[:, ::-1]
        basis, image = basis @ turn, image @ turn
        residuals = _without(image - basis * found, locked)
        sizes = np.linalg.norm(residuals, axis=0)
        close = sizes <= (size + 16) * np.finfo(float).eps * max([*values, *found])
        # Locked in order, so that no larger eigenvalue is passed over.
        done = min(int(np.argmin(close)) if not close.all() else len(close), wanted - len(values))
        locked = np.hstack([locked, basis[:, :done]])
        values += found[:done].tolist()
        if len(values) == wanted:
            return np.array(values), locked
        basis, image, found, residuals, close = basis[:, done:], image[:, done:], found[done:], residuals[:, done:], close[done:]
        missing = wanted - len(values)
        if basis.shape[1] > (MOST - 1) * wanted:
            basis, image = basis[:, :START * wanted], image[:, :START * wanted]
        open_ = np.flatnonzero(~close[:missing])
        steps = _corrections(product, found[open_], residuals[:, open_], np.hstack([locked, basis[:, :missing]]))
        new = _orthonormal(steps, np.hstack([locked, basis]))
        basis, image = np.hstack([basis, new]), np.hstack([image, product(new)])
    raise ArithmeticError(f"only {len(values)} of {wanted} eigenpairs converged in {MOST_ROUNDS} rounds")
