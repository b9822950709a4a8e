"""Embedding whitening: leading principal components, each scaled to unit variance.

The covariance of a table of vectors is summed up by Spark, in parts that don't depend on how
many rows there are.  Its leading eigenvalues are then found by slicing its spectrum: the
signs of the pivots in an LDL' factorization of ``V - s * I`` tell how many eigenvalues
lie above ``s``.  Such counts isolate one eigenvalue after another, Rayleigh quotient
iteration sharpens it in a few steps, and a count on either side confirms its number.

Vectors are put on a grid of whole numbers first, so that sums over any number of rows are
exact and equal vectors stay equal.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relaykit.llm.tables import corpus, stored

GRID = 64  # steps for each unit of an entry
SHIFT = 1_000_000  # added to each step's number
LARGEST = 2.0**50  # entries beyond it have no exact place on the grid
BUNCH_PARLETT = (1 + 17**0.5) / 8  # least ratio to the largest entry at which a diagonal entry is a stable pivot
ROWS = 1 << 14  # vectors multiplied at once


def positive_eigenvalues(matrix: np.ndarray) -> int:
    """How many eigenvalues of a symmetric matrix are positive, by the pivots of LDL'."""
    a, count = matrix.copy(), 0
    while len(a):
        diagonal = np.abs(np.diag(a))
        p = int(diagonal.argmax())
        off = np.abs(a - np.diag(np.diag(a)))
        q, r = divmod(int(off.argmax()), len(a))
        if diagonal[p] == 0 and off[q, r] == 0:
            return count
        if diagonal[p] >= BUNCH_PARLETT * off[q, r]:
            pivot = [p]
            count += int(a[p, p] > 0)
        else:  # two rows at once: one eigenvalue of such a block is positive, one is negative
            pivot = [q, r]
            count += 1
        rest = np.delete(np.arange(len(a)), pivot)
        side = a[np.ix_(pivot, rest)]
        a = a[np.ix_(rest, rest)] - side.T @ np.linalg.solve(a[np.ix_(pivot, pivot)], side)
    return count


def leading_eigenpairs(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``most`` eigenvalues, falling, with unit eigenvectors as rows.

    Eigenvalues that rounding can't tell from zero are left out.  Equal eigenvalues get
    orthogonal vectors of the space that they share.
    """
    size = len(matrix)
    bound = float(np.abs(matrix).sum(axis=1).max(initial=0))  # no eigenvalue lies beyond it
    unit, close = np.eye(size), bound * size * 4 * np.finfo(float).eps

    def above(shift: float) -> int:
        return positive_eigenvalues(matrix - shift * unit)

    values, vectors = np.zeros(0), np.zeros((0, size))
    rng = np.random.default_rng(0)
    for k in range(min(most, above(close))):
        low, high, above_low, above_high = close, bound + close, size, 0  # the eigenvalue lies between low and high
        while True:
            narrow = high - low <= close
            if narrow or above_low - above_high == 1:
                value, vector = _sharpened(matrix, (low + high) / 2, vectors, rng)
                if above(value + close) <= k < above(value - close):
                    break
                if narrow:
                    raise ArithmeticError(f"eigenvalue {k + 1} was not confirmed")
            middle = (low + high) / 2
            if (n := above(middle)) > k:
                low, above_low = middle, n
            else:
                high, above_high = middle, n
        values, vectors = np.append(values, value), np.vstack((vectors, vector))
    return values, vectors


def _sharpened(matrix: np.ndarray, shift: float, known: np.ndarray, rng: np.random.Generator) -> tuple[float, np.ndarray]:
    """The eigenpair next to ``shift``: inverse iteration first, then with the Rayleigh quotient as the shift.
    Vectors in ``known`` are kept out."""
    unit, nudge = np.eye(len(matrix)), 8 * np.finfo(float).eps * np.linalg.norm(matrix)

    def without_known(x: np.ndarray) -> np.ndarray:
        for _ in range(2):
            x = x - known.T @ (known @ x)
        return x / np.linalg.norm(x)

    x = without_known(rng.normal(size=len(matrix)))
    value, best = shift, np.inf
    for step in range(40):
        try:
            y = np.linalg.solve(matrix - value * unit, x)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
            y = np.linalg.solve(matrix - (value + nudge) * unit, x)
        x = without_known(y)
        quotient = float(x @ matrix @ x)
        error = float(np.linalg.norm(matrix @ x - quotient * x))
        if step >= 4:
            if error >= best / 2:
                break
            best = error
            value = quotient
    return quotient, x


@dataclass
class Whitening:
    """``rows`` distinct vectors with per-dimension ``sums``; ``values`` and ``vectors`` are the leading
    eigenvalues and eigenvectors of their covariance, whose trace is ``total``."""

    rows: int
    sums: list[int]
    values: np.ndarray
    vectors: np.ndarray
    total: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        """``x - sums / rows``.  Whole numbers are subtracted first, which loses no digits."""
        whole = np.array([s // self.rows for s in self.sums], np.int64)
        rest = np.array([s % self.rows / self.rows for s in self.sums])
        return (x - whole) - rest

    def project(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ (self.vectors / np.sqrt(self.values)[:, None]).T

    def deviation(self, x: Column) -> Column:
        """Exact sum over dimensions of ``(rows * x - sums) ** 2``; null beyond 38 digits."""
        whole = F.array(*[F.lit(s // self.rows) for s in self.sums])
        rest = F.array(*[F.lit(s % self.rows) for s in self.sums])
        steps = F.arrays_zip(x.alias("x"), whole.alias("whole"), rest.alias("rest"))

        def off(step: Column) -> Column:
            far = (step["x"] - step["whole"]).cast("decimal(19,0)") * F.lit(self.rows).cast("decimal(18,0)")
            return (far - step["rest"]).cast("decimal(38,0)")

        squares = F.transform(steps, lambda s: F.try_multiply(off(s), off(s)).cast("decimal(38,0)"))
        return F.aggregate(squares, F.lit(0).cast("decimal(38,0)"), lambda total, s: F.try_add(total, s).cast("decimal(38,0)"))


def on_grid(vectors: DataFrame, vector_col: str = "embedding") -> DataFrame:
    """``vectors`` with ``x``, the whole-number form of each vector.

    Rows are dropped whose vector is null or empty or has a null, non-finite or hugely large
    entry, and so are vectors of another length than most have (the longest of equally
    frequent lengths counts).
    """
    usable = F.forall(vector_col, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) <= LARGEST))
    x = F.transform(vector_col, lambda c: F.floor(c.cast("double") * GRID) + SHIFT)
    kept = vectors.where(F.col(vector_col).isNotNull() & (F.size(vector_col) > 0)).where(F.coalesce(usable, F.lit(False))).withColumn("x", x)
    lengths = kept.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return kept.where(F.size("x") == (lengths["length"] if lengths else 0))


def _summed(part, width: int):
    """Column sums and products of all rows of a task, as one row a dimension."""

    def rows(batches):
        sums, products = np.zeros(width), np.zeros((width, width))
        for batch in batches:
            for i in range(0, batch.num_rows, ROWS):
                some = batch.slice(i, ROWS)["x"]
                y = part(some.flatten().to_numpy(zero_copy_only=False).reshape(len(some), -1))
                sums += y.sum(axis=0)
                products += y.T @ y
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(width), pa.int32()), pa.array(sums), pa.array(list(products), pa.list_(pa.float64()))], ["i", "s", "row"])

    return rows


def covariance(vectors: DataFrame, part, width: int, n: int) -> np.ndarray:
    """Covariance of ``part(x)`` over the rows of ``vectors``; ``part`` centres them, but for rounding."""
    found = vectors.select("x").mapInArrow(_summed(part, width), "i int, s double, row array<double>")
    cells = found.select("i", "s", F.posexplode("row").alias("j", "p")).groupBy("i", "j").agg(F.sum("s").alias("s"), F.sum("p").alias("p")).collect()
    out, means = np.zeros((width, width)), np.zeros(width)
    for c in cells:
        out[c["i"], c["j"]], means[c["i"]] = c["p"] / n, c["s"] / n
    return out - np.outer(means, means)


def fitted(distinct: DataFrame, components: int = 16) -> Whitening | None:
    """The whitening of a table of distinct vectors ``x``; none for an empty table."""
    first = distinct.first()
    if first is None:
        return None
    width = len(first["x"])
    sums = distinct.select(F.posexplode("x").alias("i", "x")).groupBy("i").agg(F.sum(F.col("x").cast("decimal(38,0)")).alias("s"), F.count("*").alias("n")).collect()
    n = sums[0]["n"]
    model = Whitening(n, [int(r["s"]) for r in sorted(sums, key=lambda r: r["i"])], np.zeros(0), np.zeros((0, width)), 0.0)
    spread = covariance(distinct, model.centred, width, n)
    spread = (spread + spread.T) / 2
    model.values, model.vectors = leading_eigenpairs(spread, components)
    model.total = float(np.trace(spread))
    return model


def _projected(model: Whitening, columns: list[str]):
    def rows(batches):
        for batch in batches:
            for i in range(0, batch.num_rows, ROWS):
                some = batch.slice(i, ROWS)
                x = some["x"].flatten().to_numpy(zero_copy_only=False).reshape(some.num_rows, -1)
                yield pa.RecordBatch.from_arrays(
                    [*(some[c] for c in columns), pa.array(list(model.project(x)), pa.list_(pa.float64()))], [*columns, "whitened"])

    return rows


def whitened_vectors(vectors: DataFrame, components: int = 16, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Each usable vector (see :func:`on_grid`) by its leading components of unit variance.

    Every distinct vector counts once in the fit, so copies don't pull the components towards
    them; repeated rows all get their result.  Columns: the id, ``n`` (distinct vectors),
    ``deviation`` (exact squared distance from the mean, times ``n`` squared), ``whitened`` and ``explained``
    (arrays with an entry for each component: its value for the vector and its share of the
    variance) and ``identity_error`` (how far the covariance of the distinct whitened vectors is from the identity).
    Components without any variance are left out, so a table with few distinct vectors has fewer.  Other
    columns are ignored, and an empty table gives no rows.
    """
    spark = vectors.sparkSession
    rows = stored(on_grid(vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")), "vector").select("id", "x"), "grid-vectors")
    schema = f"{rows.schema['id'].dataType.simpleString()}"
    distinct = stored(rows.select("x").distinct(), "distinct-vectors")
    model = fitted(distinct, components)
    if model is None:
        return spark.createDataFrame([], f"{id_col} {schema}, n long, deviation decimal(38,0), whitened array<double>, explained array<double>, identity_error double")
    width = len(model.values)
    error = float(np.abs(covariance(distinct, model.project, width, model.rows) - np.eye(width)).max()) if width else 0.0
    measured = rows.select("id", "x", model.deviation(F.col("x")).alias("deviation"))
    return measured.mapInArrow(
        _projected(model, ["id", "deviation"]), f"id {schema}, deviation decimal(38,0), whitened array<double>").select(
        F.col("id").alias(id_col), F.lit(model.rows).cast("long").alias("n"), "deviation", "whitened",
        F.array(*[F.lit(float(v / model.total)) for v in model.values]).cast("array<double>").alias("explained"), F.lit(error).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """``embeddings`` by their 16 leading components, one row for each vector and component."""
    found = whitened_vectors(corpus(spark, root, "embeddings"))
    return found.select("vec_id", "n", F.expr("try_cast(deviation as long)").alias("deviation"), "identity_error",
                        F.posexplode(F.arrays_zip("whitened", "explained")).alias("i", "c")).select(
        "vec_id", (F.col("i") + 1).alias("component"), "n", "deviation", F.col("c.whitened").alias("whitened"),
        F.col("c.explained").alias("explained"), "identity_error")
