"""Leading eigenpairs of a symmetric matrix by slicing its spectrum.

The pivots of an LDL^T factorisation of V - s*I have the signs of its
eigenvalues, so counting positive pivots tells how many eigenvalues of V lie
above s. Halving intervals by such counts isolates each eigenvalue; Rayleigh
quotient iteration then finds it within a few steps, and two more counts prove
that the pair found has the number asked for.
"""

import numpy as np

ROUNDING = np.finfo(float).eps


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The diagonal and the squared side diagonal of a tridiagonal matrix with
    the same eigenvalues, found by reflections."""
    rest, diagonal, squares = matrix.astype(float), [], []
    while len(rest) > 1:
        diagonal.append(rest[0, 0])
        mirror = rest[1:, 0].copy()
        size = np.linalg.norm(mirror)
        squares.append(size**2)
        rest = rest[1:, 1:].copy()
        if size > 0:
            mirror[0] += np.copysign(size, mirror[0])
            mirror /= np.linalg.norm(mirror)
            turned = rest @ mirror
            turned -= (mirror @ turned) * mirror
            change = np.outer(mirror, turned)
            rest -= 2 * (change + change.T)
    return np.array([*diagonal, rest[0, 0]]), np.array(squares)


class Slicer:
    """Counts eigenvalues of a symmetric matrix above any value."""

    def __init__(self, matrix: np.ndarray):
        self.diagonal, self.squares = (x.tolist() for x in tridiagonal(matrix))
        self.size = float(np.abs(matrix).sum(1).max())
        # Eigenvalues closer than this can't be told apart.
        self.blur = 4 * len(matrix) * ROUNDING * self.size

    def above(self, shift: float) -> int:
        """Positive pivots of the factorised matrix less `shift` times the identity."""
        count, taken = 0, 0.0
        for value, square in zip(self.diagonal, [*self.squares, 0.0]):
            pivot = value - shift - taken or -(ROUNDING * self.size or 1.0)
            count += pivot > 0
            taken = square / pivot
        return count


def _solved(matrix: np.ndarray, shift: float, vector: np.ndarray, nudge: float) -> np.ndarray:
    """(matrix - shift*I)^-1 vector as a unit vector. An exact eigenvalue as shift is moved a little."""
    try:
        out = np.linalg.solve(matrix - shift * np.eye(len(matrix)), vector)
    except np.linalg.LinAlgError:
        out = np.linalg.solve(matrix - (shift + nudge) * np.eye(len(matrix)), vector)
    return out / np.linalg.norm(out)


def leading_eigenpairs(matrix: np.ndarray, count: int, least: float = 0.0) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues in falling order and their unit eigenvectors as
    columns: `count` of them, or those above `least` if these are fewer.

    Equal eigenvalues get vectors at right angles to each other.
    """
    slicer = Slicer(matrix)
    values, vectors = np.empty(0), np.empty((len(matrix), 0))
    random = np.random.default_rng(0)
    for number in range(1, min(count, slicer.above(least)) + 1):
        low, high = least, slicer.size * (1 + ROUNDING) + slicer.blur
        while True:
            # Halve until only the wanted eigenvalue is left, or equal ones are.
            middle = (low + high) / 2
            if slicer.above(middle) >= number:
                low = middle
            else:
                high = middle
            alone = slicer.above(low) == number and slicer.above(high) == number - 1
            if not alone and high - low > slicer.blur:
                continue
            vector, value, settled = random.standard_normal(len(matrix)), (low + high) / 2, False
            for _ in range(12):
                vector = _solved(matrix, value, vector - vectors @ (vectors.T @ vector), slicer.blur)
                vector -= vectors @ (vectors.T @ vector)
                vector /= np.linalg.norm(vector)
                value = vector @ matrix @ vector
                if settled:
                    break
                # One step more takes the vector to the last digits as well.
                settled = np.linalg.norm(matrix @ vector - value * vector) <= slicer.blur / 4
            certain = slicer.above(value + slicer.blur) < number <= slicer.above(value - slicer.blur)
            if certain or high - low <= slicer.blur / 4:
                break
        values, vectors = np.append(values, value), np.column_stack([vectors, vector])
    return values, vectors
