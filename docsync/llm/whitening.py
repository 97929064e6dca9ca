"""Whitening of embeddings: uncorrelated components of equal spread.

The covariance is summed where the vectors lie and centred before anything is
multiplied, so a large common offset costs no digits.  Only the covariance,
whose size depends on the width of the vectors alone, reaches the driver:

1. Householder reflections bring it to tridiagonal form.
2. Sturm counts tell how many eigenvalues lie below a point; bisection by them
   closes in on the leading ones.
3. Inverse iteration finds each eigenvector; those of close eigenvalues are kept
   orthogonal to one another.

Every vector is then projected by a small matrix that all tasks hold.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docsync.session import cut_lineage

EPS = np.finfo(float).eps
# Eigenvalues this close, as a share of the largest, count as one cluster.
CLUSTER = 1e-3
# Directions with a smaller share of the spread are rounding errors.
LEAST_SHARE = 1e-12


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal, off-diagonal and the unit vectors of the reflections of a symmetric matrix."""
    a = np.array(matrix, float)
    off, mirrors = np.zeros(max(len(a) - 1, 0)), []
    for k in range(len(a) - 1):
        mirror = a[k + 1:, k].copy()
        off[k] = -np.copysign(np.linalg.norm(mirror), mirror[0])
        mirror[0] -= off[k]
        mirror /= np.linalg.norm(mirror) or 1.0
        rest = a[k + 1:, k + 1:]
        image = rest @ mirror
        image -= (mirror @ image) * mirror
        rest -= 2 * (np.outer(mirror, image) + np.outer(image, mirror))
        mirrors.append(mirror)
    return np.diag(a).copy(), off, mirrors


def count_below(diagonal: np.ndarray, off: np.ndarray, points: np.ndarray) -> np.ndarray:
    """How many eigenvalues are less than each point."""
    tiny = EPS * EPS * max(1.0, float(np.abs(off).max(initial=0)))
    below, pivot = np.zeros(len(points), int), np.ones(len(points))
    for d, e in zip(diagonal, [0.0, *off]):
        pivot = d - points - e * e / pivot
        pivot[pivot == 0] = tiny
        below += pivot < 0
    return below


def leading_eigenvalues(diagonal: np.ndarray, off: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` largest eigenvalues, falling."""
    reach = np.abs([0.0, *off]) + np.abs([*off, 0.0])
    low, high = np.full(k, (diagonal - reach).min()), np.full(k, (diagonal + reach).max())
    # The j-th largest has n - 1 - j eigenvalues below it.
    rank = len(diagonal) - 1 - np.arange(k)
    while True:
        middle = (low + high) / 2
        if not ((low < middle) & (middle < high)).any():
            return middle
        under = count_below(diagonal, off, middle) <= rank
        low, high = np.where(under, middle, low), np.where(under, high, middle)


def _solve(diagonal: np.ndarray, off: np.ndarray, shift: float, right: np.ndarray, tiny: float) -> np.ndarray:
    """x with (T - shift) x = right, by elimination with row exchanges; zero pivots become ``tiny``."""
    x, n = right.copy(), len(diagonal)
    upper = np.zeros((n, 3))
    pivot, beside = diagonal[0] - shift, off[0] if n > 1 else 0.0
    for i in range(n - 1):
        below = off[i], diagonal[i + 1] - shift, off[i + 1] if i + 2 < n else 0.0
        if abs(below[0]) > abs(pivot):
            upper[i], share = below, pivot / below[0]
            x[i], x[i + 1] = x[i + 1], x[i] - share * x[i + 1]
            pivot, beside = beside - share * below[1], -share * below[2]
        else:
            pivot = pivot or tiny
            upper[i], share = (pivot, beside, 0.0), below[0] / pivot
            x[i + 1] -= share * x[i]
            pivot, beside = below[1] - share * beside, below[2]
    upper[n - 1, 0] = pivot or tiny
    for i in range(n - 1, -1, -1):
        ahead = x[i + 1:i + 3]
        x[i] = (x[i] - upper[i, 1:1 + len(ahead)] @ ahead) / upper[i, 0]
    return x


def eigenvectors(diagonal: np.ndarray, off: np.ndarray, values: np.ndarray) -> np.ndarray:
    """A unit column for each of the falling ``values`` of the tridiagonal matrix."""
    scale = max(float(np.abs(values).max(initial=0)), np.finfo(float).tiny / EPS)
    found, start, random = np.zeros((len(diagonal), len(values))), 0, np.random.default_rng(0)
    shift = np.inf
    for j, value in enumerate(values):
        if j and values[j - 1] - value > CLUSTER * scale:
            start = j
        shift = min(value, shift - 4 * EPS * scale)  # equal values would give equal vectors
        x = random.standard_normal(len(diagonal))
        for _ in range(5):
            x = _solve(diagonal, off, shift, x / np.linalg.norm(x), EPS * scale)
            x /= np.abs(x).max()
            for _ in range(2):
                x -= found[:, start:j] @ (found[:, start:j].T @ x)
        found[:, j] = x / np.linalg.norm(x)
    return found


def leading_components(covariance: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(eigenvalues, unit eigenvectors as columns), falling, of at most ``k`` real directions."""
    if not len(covariance):
        return np.zeros(0), np.zeros((0, 0))
    diagonal, off, mirrors = tridiagonal(covariance)
    values = leading_eigenvalues(diagonal, off, min(k, len(diagonal)))
    values = values[values > LEAST_SHARE * np.trace(covariance)]
    vectors = eigenvectors(diagonal, off, values)
    for at in range(len(mirrors) - 1, -1, -1):
        part = vectors[at + 1:]
        part -= 2 * np.outer(mirrors[at], mirrors[at] @ part)
    return values, vectors


@dataclass(frozen=True)
class Whitening:
    """What ``fit`` learnt: count and exact sums of the vectors, eigenvalues and components."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    components: np.ndarray
    explained: np.ndarray
    identity_error: float

    def deviations(self, vectors: np.ndarray) -> np.ndarray:
        """``n`` times the difference to the mean, in whole numbers."""
        return self.n * vectors - self.sums

    def project(self, vectors: np.ndarray) -> np.ndarray:
        return self.deviations(vectors) / self.n @ self.components / np.sqrt(self.values)


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """One row per vector, cut or filled up with zeros to ``width``."""
    matrix = np.zeros((len(vectors), width), np.int64)
    for row, vector in zip(matrix, vectors):
        row[:len(vector)] = vector[:width]
    return matrix


def _mean_products(vectors: DataFrame, n: int, width: int, change: Callable[[np.ndarray], np.ndarray],
                   size: int) -> np.ndarray:
    """The mean over all vectors of the products of each pair of changed entries."""

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size, size))
        for batch in batches:
            changed = change(_matrix(batch["vector"], width))
            total += changed.T @ changed
        yield pd.DataFrame({"line": range(size), "products": list(total)})

    # One sum of size * size numbers leaves each core, however many files there are.
    cores = max(1, vectors.sparkSession.sparkContext.defaultParallelism)
    cells = (vectors.coalesce(cores).mapInPandas(products, "line int, products array<double>")
             .select("line", F.posexplode("products")).groupBy("line", "pos").agg(F.sum("col")))
    found = np.zeros((size, size))
    for line, pos, total in cells.collect():
        found[line, pos] = total / n
    return found


def fit(vectors: DataFrame, components: int) -> Whitening:
    """Learn up to ``components`` directions from a column ``vector`` of array<long>.

    Shorter vectors are filled up with zeros.  Directions in which the vectors
    do not differ cannot be whitened and are left out, so equal vectors or an
    empty table give no component at all.
    """
    vectors = cut_lineage(vectors.select("vector").where("vector IS NOT NULL"))
    n = vectors.count()
    entries = vectors.select(F.posexplode("vector")).groupBy("pos").agg(F.sum("col")).collect()
    sums = np.zeros(len(entries), np.int64)
    for pos, total in entries:
        sums[pos] = total
    width = len(sums)
    covariance = _mean_products(vectors, n, width, lambda m: (n * m - sums) / n, width) if width else np.zeros((0, 0))
    values, found = leading_components(covariance, components)
    model = Whitening(n, sums, values, found, values / (np.trace(covariance) or 1.0), 0.0)
    if not len(values):
        return model
    spread = _mean_products(vectors, n, width, model.project, len(values))
    error = float(np.abs(spread - np.eye(len(values))).max())
    return Whitening(n, sums, values, found, model.explained, error)


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """(id, component, deviation, whitened, explained) for every (id, vector array<long>) and component.

    ``deviation`` is the exact squared distance to the mean, times n squared;
    it is null where a long cannot hold it.  Rows without a vector are dropped,
    entries beyond the width of the fitted vectors ignored.
    """
    width = len(model.sums)

    @F.pandas_udf("deviation long, whitened array<double>")
    def projected(part: pd.Series) -> pd.DataFrame:
        matrix = _matrix(part, width)
        far = model.deviations(matrix)
        deviation = pd.Series((far * far).sum(axis=1), dtype="Int64")
        deviation[(far.astype(float) ** 2).sum(axis=1) >= 2.0 ** 63] = pd.NA
        return pd.DataFrame({"deviation": deviation, "whitened": list(model.project(matrix))})

    explained = F.array(*map(F.lit, model.explained.tolist())).cast("array<double>")
    return (vectors.where("vector IS NOT NULL").select("id", projected("vector").alias("p"))
            .select("id", "p.deviation", F.posexplode("p.whitened").alias("at", "whitened"))
            .select("id", (F.col("at") + 1).alias("component"), "deviation", "whitened",
                    F.get(explained, F.col("at")).alias("explained")))
