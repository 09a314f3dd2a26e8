"""Leading eigenvectors of a symmetric matrix that is only known by its products.

The Jacobi-Davidson method: the best vectors of a growing subspace are improved by
corrections, each of which solves the matrix's equation on the space orthogonal to the
vectors found so far. A few steps of MINRES solve the corrections of all vectors
together, so every product serves all of them. A vector whose residual is down to
rounding is locked and takes no further part.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

Product = Callable[[np.ndarray], np.ndarray]


def _orthonormal(vectors: np.ndarray, against: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``vectors`` add to the orthonormal columns of ``against``."""
    size = np.linalg.norm(vectors, axis=0)
    vectors = vectors[:, size > 0] / size[size > 0]
    for _ in range(3):  # again, as the first pass leaves rounding behind
        vectors = vectors - against @ (against.T @ vectors)
        vectors, sizes, _ = np.linalg.svd(vectors, full_matrices=False)
        vectors = vectors[:, sizes > 1e-10]
    return vectors


def minres(product: Product, target: np.ndarray, steps: int, least: float = 1e-2) -> np.ndarray:
    """Approximate solutions of ``product(x) = target``, one for each column, after a few steps together.

    It ends before ``steps`` once every residual is below ``least`` times its start.
    """
    def divided(top, bottom):
        return np.divide(top, bottom, out=np.zeros(np.broadcast_shapes(np.shape(top), np.shape(bottom))), where=bottom != 0)

    begin = left = np.linalg.norm(target, axis=0)
    now, before = divided(target, begin), np.zeros_like(target)
    way, way_before, solution = np.zeros_like(target), np.zeros_like(target), np.zeros_like(target)
    coupling = np.zeros_like(begin)
    cos, cos_before, sin, sin_before = np.ones_like(begin), np.ones_like(begin), np.zeros_like(begin), np.zeros_like(begin)
    for _ in range(steps):
        image = product(now)
        along = (now * image).sum(axis=0)
        image = image - along * now - coupling * before
        ahead = np.linalg.norm(image, axis=0)
        corner = cos * along - cos_before * sin * coupling
        pivot = np.hypot(corner, ahead)
        turned = divided(now - sin_before * coupling * way_before - (sin * along + cos_before * cos * coupling) * way, pivot)
        way_before, way = way, turned
        cos_before, sin_before, cos, sin = cos, sin, divided(corner, pivot), divided(ahead, pivot)
        solution = solution + cos * left * way
        left = -sin * left
        before, now, coupling = now, divided(image, ahead), ahead
        if (np.abs(left) <= least * begin).all():
            break
    return solution


def leading_eigenpairs(product: Product, size: int, wanted: int, *, inner_steps: int = 2, largest_basis: int = 128,
                       precision: float = 1e-14, rounds: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues, falling, and their unit eigenvectors as columns.

    ``product`` multiplies the matrix by a block of columns. A pair is done when its
    residual is below ``precision`` times the largest eigenvalue, or near it and no longer
    shrinking because the products themselves are rounded more, or when the subspace is
    the whole space. Raises if ``rounds`` don't suffice.
    """
    wanted = min(wanted, size)
    locked, values = np.zeros((size, 0)), np.zeros(0)
    basis = _orthonormal(np.random.default_rng(0).standard_normal((size, wanted)), locked)
    images, last = product(basis), np.inf
    for _ in range(rounds):
        inner = basis.T @ images
        ritz, turn = np.linalg.eigh((inner + inner.T) / 2)
        ritz, basis, images = ritz[::-1], basis @ turn[:, ::-1], images @ turn[:, ::-1]
        open_pairs = wanted - len(values)
        residuals = images[:, :open_pairs] - basis[:, :open_pairs] * ritz[:open_pairs]
        left, aim = np.linalg.norm(residuals, axis=0), precision * max(abs(ritz[0]), *np.abs(values), 0)
        small = left <= aim
        small[0] |= left[0] <= 1000 * aim and left[0] > last / 2
        whole = basis.shape[1] + locked.shape[1] >= size
        done = open_pairs if whole or small.all() else int(small.argmin())  # in order, so none is passed over
        last = np.inf if done else left[0]
        locked, values = np.hstack([locked, basis[:, :done]]), np.append(values, ritz[:done])
        if len(values) == wanted:
            order = np.argsort(-values, kind="stable")
            return values[order], locked[:, order]
        basis, images, ritz, residuals = basis[:, done:], images[:, done:], ritz[done:], residuals[:, done:]
        open_pairs -= done
        found = np.hstack([locked, basis[:, :open_pairs]])

        def corrected(vectors: np.ndarray) -> np.ndarray:
            vectors = vectors - found @ (found.T @ vectors)
            image = product(vectors) - vectors * ritz[:open_pairs]
            return image - found @ (found.T @ image)

        fresh = minres(corrected, found @ (found.T @ residuals) - residuals, inner_steps)
        if basis.shape[1] + open_pairs > largest_basis:
            basis, images = basis[:, :largest_basis // 2], images[:, :largest_basis // 2]
        fresh = _orthonormal(fresh, np.hstack([locked, basis]))
        if not fresh.shape[1]:  # rounding hides what is left to correct; look elsewhere
            fresh = _orthonormal(np.random.default_rng(len(values)).standard_normal((size, open_pairs)),
                                 np.hstack([locked, basis]))
        basis, images = np.hstack([basis, fresh]), np.hstack([images, product(fresh)])
    raise RuntimeError("the eigenvectors didn't reach the wanted precision")
