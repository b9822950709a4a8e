"""Near-duplicate documents by circulant MinHash, banding and exact verification.

Two permutations make a whole signature: the first scrambles the shingles of a text,
the second ranks them, and each further coordinate is the second one shifted by one
more place around its circle.  Texts that agree on a whole band of coordinates become
candidates, and a link counts only after the two full shingle sets were compared.

Texts with equal shingle sets form one class, and only classes are compared, so
thousands of copies cost as much as one.  Within a bucket, every class meets two
representatives first.  Where that leaves a bucket in several components, its texts are
compared block by block, so no link between components is missed and no group is ever
gathered in one task.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relaykit.llm.components import components, reached
from relaykit.llm.tables import corpus, stored
from relaykit.llm.words import mixed, slices, windows, words_of

BAND_ROWS = 4
MISSED = 1e-6  # chance that a pair right at the threshold shares no band
BLOCK, BLOCK_SHINGLES = 1_000, 1 << 20  # texts, and their shingles, in one block of the complete comparison
SHINGLE_CHUNK = 1 << 14  # shingles ranked at once


def band_count(threshold: float) -> int:
    return math.ceil(math.log(MISSED) / math.log(1 - threshold**BAND_ROWS))


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Each text's distinct shingles as sorted 64-bit hashes.  A text of fewer than
    ``size`` words has its whole word sequence as one shingle, or none without words."""
    words = words_of(texts)
    hashes = words.hashes(fold_case=True)
    grams = windows(hashes, size)
    out = []
    for low, high in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if high - low >= size:
            own = np.sort(grams[low : high - size + 1])
            out.append(own[np.concatenate(([True], own[1:] != own[:-1]))])
        else:
            out.append(windows(hashes[low:high], high - low) if high > low else hashes[:0])
    return out


def signature(shingles: np.ndarray, length: int) -> np.ndarray:
    """``length`` coordinates: the least rank of any shingle under each shift."""
    places = (mixed(shingles) >> np.uint64(32)).astype(np.uint32)
    shifts = np.arange(length, dtype=np.uint32)[:, None]
    least = np.full(length, 0xFFFFFFFF, np.uint32)
    for i in range(0, len(places), SHINGLE_CHUNK):
        x = places[None, i : i + SHINGLE_CHUNK] + shifts
        for right, factor in ((16, 0x7FEB352D), (15, 0x846CA68B)):
            x ^= x >> np.uint32(right)
            x *= np.uint32(factor)
        x ^= x >> np.uint32(16)
        np.minimum(least, x.min(axis=1), out=least)
    return least


def _signed(size: int, bands: int):
    def rows(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                sets = shingle_sets(part["text"], size)
                prints, keys = [], []
                for own in sets:
                    if not len(own):
                        prints.append(None), keys.append(None)
                        continue
                    ranks = signature(own, bands * BAND_ROWS)
                    prints.append(hashlib.blake2b(own.tobytes(), digest_size=16).digest())
                    keys.append(band_keys(ranks, bands))
                yield pa.RecordBatch.from_arrays(
                    [part["id"], pa.array([len(x) for x in sets], pa.int64()), pa.array(prints, pa.binary()),
                     pa.array(keys, pa.list_(pa.int64()))],
                    ["id", "n_shingles", "print", "bands"])

    return rows


def band_keys(ranks: np.ndarray, bands: int) -> np.ndarray:
    """One key for each band; the band's number is part of it."""
    rows = ranks.reshape(bands, BAND_ROWS).astype(np.uint64)
    key = np.arange(1, bands + 1, dtype=np.uint64)
    for k in range(BAND_ROWS):
        key = mixed(key * np.uint64(31) + rows[:, k])
    return key.view(np.int64)


def _verified(size: int, percent: int):
    def rows(batches):
        for batch in batches:
            for part in slices(batch, "text_a"):
                held = []
                for x, y in zip(shingle_sets(part["text_a"], size), shingle_sets(part["text_b"], size)):
                    shared = len(np.intersect1d(x, y, assume_unique=True))
                    held.append(shared > 0 and 100 * shared >= percent * (len(x) + len(y) - shared))
                yield pa.RecordBatch.from_arrays([part["a"], part["b"]], ["a", "b"]).filter(pa.array(held, pa.bool_()))

    return rows


def _links(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Those pairs (a, b) whose full shingle sets are similar enough."""
    a = texts.select(F.col("id").alias("a"), F.col("text").alias("text_a"))
    b = texts.select(F.col("id").alias("b"), F.col("text").alias("text_b"))
    both = pairs.join(a, "a").join(b, "b").select("a", "b", "text_a", "text_b")
    return both.mapInArrow(_verified(size, percent), "a long, b long")


def _block_links(size: int, percent: int):
    """Links of one block of a bucket between texts of different components, as the smallest
    id that each linked text reaches."""

    def rows(part: pa.Table) -> pa.Table:
        part = part.combine_chunks()
        ids, groups, sides = (part[c].to_numpy() for c in ("id", "component", "side"))
        sets = [own for piece in part.to_batches() for some in slices(piece, "text") for own in shingle_sets(some["text"], size)]
        sizes = np.array([len(own) for own in sets])
        # An index from each shingle to the texts that have it.
        _, number = np.unique(np.concatenate(sets), return_inverse=True)
        holders = np.repeat(np.arange(len(sets)), sizes)[np.argsort(number, kind="stable")]
        starts = np.concatenate(([0], np.cumsum(np.bincount(number))))
        numbers = np.split(number, np.cumsum(sizes)[:-1])
        names, members = np.unique(groups, return_counts=True)
        largest = names[members.argmax()]  # every link has an end outside of it
        a, b = [], []
        for i in np.flatnonzero(groups != largest):
            low, n = starts[numbers[i]], starts[numbers[i] + 1] - starts[numbers[i]]
            held = holders[np.arange(n.sum()) + np.repeat(low - (np.cumsum(n) - n), n)]
            shared = np.bincount(held, minlength=len(sets))
            near = (100 * shared >= percent * (sizes + sizes[i] - shared)) & (groups != groups[i]) & ((sides == 0) | (sides != sides[i]))
            b.append(np.flatnonzero(near)), a.append(np.full(len(b[-1]), i))
        a, b = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (a, b))
        least = reached(ids, a, b)
        linked = np.unique(np.concatenate((a, b)))
        return pa.table({"a": ids[linked], "b": least[linked]})

    return rows


def _across_components(buckets: DataFrame, found: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Links between components that share a bucket.

    A bucket is cut into blocks of bounded size, and each pair of blocks is compared in a group
    of its own, which reports a row per linked text at most.
    """
    labelled = buckets.join(found, buckets["id"] == found["node"], "left").select(
        "key", "id", "n_shingles", F.coalesce("component", "id").alias("component"))
    several = labelled.groupBy("key").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("n"), F.sum("n_shingles").alias("all")
    ).where("low <> high").select("key", F.ceil(F.greatest(F.col("n") / BLOCK, F.col("all") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    members = labelled.join(several, "key").withColumn("own", F.pmod(F.xxhash64("id", "key"), F.col("blocks")).cast("int"))
    # Side 0 meets itself, and side 1 meets side 2.
    spread = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "key", "id", "component", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
        F.when(F.col("own") == F.col("other"), 0).when(F.col("own") < F.col("other"), 1).otherwise(2).alias("side"))
    return spread.join(texts, "id").groupBy("key", "i", "j").applyInArrow(_block_links(size, percent), "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``n_shingles`` (size of its shingle set),
    ``component_id`` (smallest id that it reaches through links) and ``kept`` (it is that one).

    Texts are linked when ``100 * intersection >= percent * union`` of their shingle sets.
    A null, empty or blank text has no shingles and links with nothing.  Rows that repeat an
    id count as one document that has each of the texts.  A row without an id is
    kept and has no component.  Other columns are ignored.
    """
    bands = band_count(percent / 100)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = stored(texts.mapInArrow(
        _signed(shingle_words, bands),
        "id long, n_shingles long, print binary, bands array<long>"), "signatures")
    classes = stored(signed.where("id is not null and print is not null").groupBy("print").agg(
        F.min("id").alias("id"), F.min_by("bands", "id").alias("bands"), F.first("n_shingles").alias("n_shingles")), "classes")

    buckets = classes.select("id", "n_shingles", F.explode("bands").alias("key"))
    shared = buckets.groupBy("key").agg(
        F.min("id").alias("low"), F.max("id").alias("high"), F.min_by("id", F.xxhash64("id")).alias("middle")).where("low <> high")
    buckets = stored(buckets.join(shared, "key"), "buckets")
    wanted = buckets.select("id").distinct()
    candidates = stored(texts.join(wanted, "id", "left_semi"), "candidates")

    met = buckets.select(F.col("id").alias("a"), F.explode(F.array("low", "middle")).alias("b")).where("a <> b")
    met = met.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    found = components(_links(met, candidates, shingle_words, percent))
    more = stored(_across_components(buckets.select("key", "id", "n_shingles"), found, candidates, shingle_words, percent), "more-links")
    # Links between components join their smallest members.
    label = found.withColumnsRenamed({"node": "x", "component": "to"})
    ends = more.join(label, more["a"] == label["x"], "left").select(F.coalesce("to", "a").alias("a"), "b")
    ends = ends.join(label, ends["b"] == label["x"], "left").select("a", F.coalesce("to", "b").alias("b"))
    joined = components(ends).withColumnsRenamed({"node": "x", "component": "to"})
    merged = found.join(joined, found["component"] == joined["x"], "left").select("node", F.coalesce("to", "component").alias("component"))
    merged = merged.union(joined.join(found, joined["x"] == found["node"], "left_anti").select("x", "to"))

    groups = classes.select("print", "id").join(merged, F.col("id") == F.col("node"), "left").select(
        "print", F.coalesce("component", "id").alias("component"))
    return signed.select("id", "n_shingles", "print").join(groups, "print", "left").select(
        F.col("id").alias(id_col), "n_shingles",
        F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id"),
        F.coalesce(F.col("component") == F.col("id"), F.lit(True)).alias("kept"))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of ``documents``: 3-word shingles, similarity of 0.85 or more."""
    return near_duplicates(corpus(spark, root, "documents"), shingle_words=3, percent=85)
