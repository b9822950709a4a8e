"""Near-duplicate embeddings by an inverted multi-index.

The first and the second half of the vectors have a codebook each, and their product is
a grid with a cell for every pair of codes.  Each vector lies in one cell and looks for
neighbours in the cells nearest to it, which a traversal of the two sorted code lists yields in
order.  How many cells it visits follows from a target recall: probes right at the
similarity limit are placed around sampled vectors, and all but a thousandth of them must
lie in the cells visited.  Cosines are then computed in double precision.

Equal vectors are compared once and counted with their number.  Crowded cells are cut into
blocks, and a block reports link counts and a spanning forest rather than its pairs.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relaykit.llm.components import components
from relaykit.llm.tables import corpus, stored

SAMPLE = 10_000  # vectors that the codebooks are trained on, at most
PER_CELL, MOST_CODES = 50, 512
TARGET_RECALL = 0.999
BLOCK = 2_000  # vectors of a cell that are compared at once
SEED = 5


def unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled**2).sum(axis=1, keepdims=True))


def distances(points: np.ndarray, codes: np.ndarray) -> np.ndarray:
    return (points**2).sum(1)[:, None] - 2 * points @ codes.T + (codes**2).sum(1)


def codebook(points: np.ndarray, size: int, rng: np.random.Generator) -> np.ndarray:
    """Centres of ``size`` clusters, by k-means."""
    codes = points[rng.choice(len(points), min(size, len(points)), replace=False)].copy()
    for _ in range(12):
        nearest = distances(points, codes).argmin(1)
        sums = np.zeros_like(codes)
        np.add.at(sums, nearest, points)
        sizes = np.bincount(nearest, minlength=len(codes))
        codes[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return codes


def traversal(first: np.ndarray, second: np.ndarray):
    """Cells (code, code) by rising sum of their two distances: the multi-sequence algorithm."""
    a, b = first.argsort(kind="stable").tolist(), second.argsort(kind="stable").tolist()
    ahead, seen = [(first[a[0]] + second[b[0]], 0, 0)], {(0, 0)}
    while ahead:
        _, i, j = heapq.heappop(ahead)
        yield a[i], b[j]
        for x, y in ((i + 1, j), (i, j + 1)):
            if x < len(a) and y < len(b) and (x, y) not in seen:
                seen.add((x, y))
                heapq.heappush(ahead, (first[a[x]] + second[b[y]], x, y))


class Grid:
    def __init__(self, sample: np.ndarray, n_vectors: int, limit: float):
        rng = np.random.default_rng(SEED)
        size = min(MOST_CODES, max(1, round(math.sqrt(n_vectors / PER_CELL))))
        self.half = sample.shape[1] // 2
        self.codes = [codebook(part, size, rng) for part in (sample[:, : self.half], sample[:, self.half :])]
        self.visits = self._visits(sample[:1000], limit, rng)

    def distances(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return distances(vectors[:, : self.half], self.codes[0]), distances(vectors[:, self.half :], self.codes[1])

    def _visits(self, sample: np.ndarray, limit: float, rng: np.random.Generator) -> int:
        """How many cells to visit, from probes at the similarity limit in random directions."""
        aside = rng.normal(size=sample.shape)
        aside -= (aside * sample).sum(1, keepdims=True) * sample
        norms = np.sqrt((aside**2).sum(1, keepdims=True))
        probes = limit * sample + math.sqrt(1 - limit**2) * aside / np.where(norms > 0, norms, 1)
        (a, b), (x, y) = self.distances(sample), self.distances(probes)
        cell = x.argmin(1), y.argmin(1)
        rows = np.arange(len(sample))
        reach = a[rows, cell[0]] + b[rows, cell[1]]
        ranks = [(a[i][:, None] + b[i][None] <= reach[i] + 1e-12).sum() for i in rows]
        return int(np.quantile(ranks, TARGET_RECALL, method="higher"))

    def cells(self, vectors: np.ndarray) -> list[list[int]]:
        """The cells that each vector visits, its own first."""
        width, out = len(self.codes[1]), []
        for first, second in zip(*self.distances(vectors)):
            steps = traversal(first, second)
            out.append([i * width + j for (i, j), _ in zip(steps, range(self.visits))])
        return out


def _packed(width: int):
    """Vectors as doubles of equal length; those that can't have a direction are left out."""

    def rows(batches):
        for batch in batches:
            ids, vectors = [], []
            for key, vector in zip(batch["id"].to_pylist(), batch["vector"].to_pylist()):
                if key is None or not vector or None in vector:
                    continue
                full = np.zeros(width)
                full[: len(vector)] = vector
                if np.isfinite(full).all() and full.any():
                    ids.append(key), vectors.append((full + 0.0).tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(vectors, pa.binary())], ["id", "vector"])

    return rows


def _unpacked(column: pa.Array) -> np.ndarray:
    rows = column.to_pylist()
    return np.frombuffer(b"".join(rows), np.float64).reshape(len(rows), -1)


def _visited(grid: Grid):
    def rows(batches):
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(grid.cells(unit(_unpacked(batch["vector"]))), pa.list_(pa.int64()))], [*batch.schema.names, "cells"])

    return rows


def _linked(limit: float):
    """One block: how many vectors each one links with, and the smallest id each node reaches.

    A link counts for the seeker that finds it, and for the member too unless that one visits the
    seeker's own cell and so finds it itself.
    """

    def rows(part: pa.Table) -> pa.Table:
        seeks = part["seeks"].to_numpy()
        ids, copies, vectors = part["id"].to_numpy(), part["copies"].to_numpy(), unit(_unpacked(part["vector"]))
        seekers, members = np.flatnonzero(seeks), np.flatnonzero(~seeks)
        near = (vectors[seekers] @ vectors[members].T >= limit) & (ids[seekers][:, None] != ids[members][None])
        homes, home = np.unique(part["home"].to_numpy()[seekers], return_inverse=True)
        cells = part["visits"].combine_chunks()
        visits = np.zeros((len(ids), len(homes)), bool)
        owner, cell = np.repeat(np.arange(len(ids)), cells.value_lengths().to_numpy()), cells.flatten().to_numpy()
        at = np.minimum(np.searchsorted(homes, cell), len(homes) - 1)
        visits[owner[homes[at] == cell], at[homes[at] == cell]] = True
        found, sought = near @ copies[members], copies[seekers] @ (near & ~visits[members][:, home].T)
        a, b = near.any(1), near.any(0)
        seekers, members, near, found, sought = seekers[a], members[b], near[a][:, b], found[a], sought[b]
        a, b, top = ids[seekers], ids[members], np.iinfo(np.int64).max
        while len(a):
            low_a = np.minimum(a, np.where(near, b[None], top).min(1))
            low_b = np.minimum(b, np.where(near, low_a[:, None], top).min(0))
            if (low_a == a).all() and (low_b == b).all():
                break
            a, b = low_a, low_b
        return pa.table({"id": np.concatenate((ids[seekers], ids[members])), "n": np.concatenate((found, sought)), "least": np.concatenate((a, b))})

    return rows


def linked_vectors(vectors: DataFrame, limit: float = 0.95, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per row of ``vectors``: its id, ``n_links`` (other vectors with a cosine of ``limit`` or
    more), ``component_id`` (smallest id reachable by links) and ``kept`` (it is that one).

    Vectors that are null, empty or zero, or hold null or non-finite numbers, link with nothing.
    Shorter ones count as filled up with zeros.  Rows that repeat an id count as copies of each
    other.  Other columns are ignored.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    packed = stored(rows.mapInArrow(_packed(max(2, width)), "id long, vector binary"), "vectors")
    classes = stored(packed.groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "distinct-vectors")
    sample = classes.orderBy(F.xxhash64("id")).limit(SAMPLE).select("vector").toArrow()
    if not sample.num_rows:
        return rows.select(F.col("id").alias(id_col), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    grid = Grid(unit(_unpacked(sample["vector"])), classes.count(), limit)

    seeking = stored(classes.mapInArrow(_visited(grid), "vector binary, id long, copies long, cells array<long>"), "visited-cells")
    home = F.col("cells")[0]
    seekers = seeking.select("id", "copies", "vector", F.explode("cells").alias("cell"), F.lit(True).alias("seeks"), home.alias("home"), F.array().cast("array<long>").alias("visits"))
    members = seeking.select("id", "copies", "vector", home.alias("cell"), F.lit(False).alias("seeks"), home.alias("home"), F.col("cells").alias("visits"))
    blocks = [x.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias(n)) for x, n in ((seekers.select("cell"), "s"), (members.select("cell"), "m"))]
    blocks = blocks[0].join(blocks[1], "cell")

    def spread(side: DataFrame, own: str, other: str) -> DataFrame:
        """Each row in its own block, once for every block of the other side."""
        return side.join(blocks, "cell").withColumn(own, F.pmod(F.xxhash64("id"), F.col(own))).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.col(other) - 1))).select("cell", F.col("s").cast("long"), F.col("m").cast("long"), "id", "copies", "vector", "seeks", "home", "visits")

    found = stored(spread(seekers, "s", "m").union(spread(members, "m", "s")).groupBy("cell", "s", "m").applyInArrow(
        _linked(limit), "id long, n long, least long"), "vector-links")
    linked = found.groupBy("id").agg(F.sum("n").alias("n"))
    groups = components(found.select(F.col("id").alias("a"), F.col("least").alias("b")))
    known = classes.join(linked, "id", "left").join(groups, F.col("id") == F.col("node"), "left").select(
        "vector", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    known = packed.join(known, "vector").groupBy("id").agg(F.max("n_links").alias("n_links"), F.min("component_id").alias("component_id"))
    return rows.select("id").join(known, "id", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"), F.coalesce(F.col("component_id") == F.col("id"), F.lit(True)).alias("kept"))


def vector_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all ``embeddings``."""
    return linked_vectors(corpus(spark, root, "embeddings"))
