"""Collocations: phrases of a few words that stand together more often than their parts suggest.

All phrases are counted through suffix trees that never hold the whole corpus.  Each place in
a text has a suffix, of which only the first few words matter.  These cut suffixes are put into
groups by their first words, so that a group fits in memory: a prefix too frequent for
one group is continued over several.  Each group builds its own tree and reads from the number
of leaves below a node how often the node's phrase occurs.

A phrase is never more frequent than its parts.  So a suffix ends where its next two words don't occur
together often enough, which leaves most of a text out.  What is known about frequent words and
pairs reaches the tasks as a bitmap of fixed size.  It can let a rare pair through, which the counts then
show, but it never hides a frequent one.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from relaykit.llm.tables import corpus, stored
from relaykit.llm.words import LOWER, SPACES, mixed, slices, span_hashes, words_of

MAX_WORDS, MIN_COUNT, TOP = 5, 100, 2000
GROUP_ROWS = 1 << 20  # distinct suffixes in one tree, about 200 MB
SIEVE_BITS = 1 << 26
ENDS = np.zeros(256, bool)  # bytes that end a phrase
ENDS[[*b".,;:!?", *range(10, 14)]] = True
BREAKS = SPACES | ENDS


@dataclass
class Tokens:
    """Words of some texts of one language.  ``words``: the distinct ones, with ``keys``; ``ids``: which of
    them stands where; ``follows``: whether the next word belongs to the same phrase."""

    words: pa.Array
    keys: np.ndarray
    ids: np.ndarray
    follows: np.ndarray


def tokens(lang: str, texts: pa.Array) -> Tokens:
    found = words_of(texts, BREAKS)
    letters, ends = LOWER[found.data[~BREAKS[found.data]]], np.concatenate(([0], np.cumsum(found.ends - found.starts)))
    words = pa.LargeStringArray.from_buffers(len(ends) - 1, pa.py_buffer(ends), pa.py_buffer(letters)).dictionary_encode()
    distinct = words.dictionary
    ends = np.frombuffer(distinct.buffers()[1], np.int64, len(distinct) + 1, distinct.offset * 8)
    letters = np.frombuffer(distinct.buffers()[2] or b"", np.uint8)
    seed = np.frombuffer(lang.encode(), np.uint8)
    keys = mixed(span_hashes(letters, ends[:-1], ends[1:]) + span_hashes(seed, np.array([0]), np.array([len(seed)])))
    piece = np.concatenate(([0], np.cumsum(ENDS[found.data], dtype=np.int32)))[found.starts]
    text = np.repeat(np.arange(len(found.first) - 1), np.diff(found.first))
    follows = np.zeros(len(piece), bool)
    follows[:-1] = (piece[1:] == piece[:-1]) & (text[1:] == text[:-1])
    return Tokens(distinct, keys, words.indices.to_numpy().astype(np.int64), follows)


def per_language(batches):
    """Tokens of a few megabytes of texts at a time."""
    for batch in batches:
        for part in slices(batch, "text"):
            for lang in pc.unique(part["lang"]).to_pylist():
                own = tokens(lang, part.filter(pc.equal(part["lang"], lang))["text"])
                if len(own.ids):
                    yield lang, own


def _words(batches):
    """How often each word occurs; the row without a phrase counts all words."""
    for lang, t in per_language(batches):
        counts = np.append(np.bincount(t.ids, minlength=len(t.words)), len(t.ids))
        yield pa.RecordBatch.from_arrays(
            [pa.repeat(lang, len(counts)), pa.concat_arrays([t.words.cast(pa.string()), pa.nulls(1, pa.string())]),
             pa.array(np.append(t.keys, np.uint64(0)).view(np.int64)), pa.array(counts)], ["lang", "phrase", "key", "n"])


class Sieve:
    """A bitmap in which every key of a table is set."""

    def __init__(self, keys: DataFrame, bits: int = SIEVE_BITS):
        place = F.pmod("key", F.lit(bits)) + 1
        parts = keys.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
        self.bits, self.map = bits, np.zeros(bits // 8, np.uint8)
        for r in parts.collect():
            own = np.frombuffer(r["bits"], np.uint8)
            start = (r["part"] - 1) * len(own)
            self.map[start : start + len(own)] = own[: len(self.map) - start]

    def holds(self, keys: np.ndarray) -> np.ndarray:
        place = keys.view(np.int64) % self.bits
        return (self.map[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)


def pair_keys(t: Tokens, ids: np.ndarray, after: np.ndarray) -> np.ndarray:
    return mixed(t.keys[ids] * np.uint64(31) + t.keys[after])


def joined(offsets: np.ndarray, words: pa.Array) -> pa.Array:
    """Phrases of neighbouring ``words``, with single spaces between them."""
    lists = pa.ListArray.from_arrays(offsets.astype(np.int32), words.cast(pa.large_string()))
    return pc.binary_join(lists, pa.scalar(" ", pa.large_string()))


def _pairs(frequent):
    """How often pairs of frequent words occur."""

    def rows(batches):
        for _, t in per_language(batches):
            known = frequent.value.holds(t.keys)[t.ids]
            at = np.flatnonzero(t.follows[:-1] & known[:-1] & known[1:])
            pairs, counts = np.unique(t.ids[at] * len(t.words) + t.ids[at + 1], return_counts=True)
            keys = pair_keys(t, *np.divmod(pairs, len(t.words)))
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], ["key", "n"])

    return rows


def merged(batches, most: int = GROUP_ROWS):
    """Counts of equal phrases added up over about ``most`` rows at a time."""
    held = []

    def added():
        table = pa.Table.from_batches(held).group_by(["lang", "phrase"]).aggregate([("n", "sum")])
        held.clear()
        return table.select(["lang", "phrase", "n_sum"]).rename_columns(["lang", "phrase", "n"]).to_batches()

    for batch in batches:
        held.append(batch)
        if sum(len(b) for b in held) >= most:
            yield from added()
    if held:
        yield from added()


def _suffixes(frequent, pairs, most: int):
    """Distinct suffixes of two words or more, up to where a pair isn't frequent."""

    def rows(batches):
        for lang, t in per_language(batches):
            known = frequent.value.holds(t.keys)[t.ids]
            at = np.flatnonzero(t.follows[:-1] & known[:-1] & known[1:])
            goes = np.zeros(len(t.ids) + most, bool)
            goes[at] = pairs.value.holds(pair_keys(t, t.ids[at], t.ids[at + 1]))
            at = np.flatnonzero(goes)
            if not len(at):
                continue
            # A suffix's number tells its words: each step numbers what was seen so far with one word more.
            ids = np.append(t.ids, np.zeros(most, np.int64))
            lengths, number, on = np.ones(len(at), np.int64), t.ids[at], np.ones(len(at), bool)
            for k in range(1, most):
                on &= goes[at + k - 1]
                lengths += on
                _, number = np.unique(number * (len(t.words) + 1) + np.where(on, ids[at + k] + 1, 0), return_inverse=True)
            _, first, counts = np.unique(number, return_index=True, return_counts=True)
            lengths = lengths[first]
            ends = np.cumsum(lengths)
            places = np.arange(ends[-1]) + np.repeat(at[first] - (ends - lengths), lengths)
            phrases = joined(np.append(0, ends), t.words.take(pa.array(t.ids[places])))
            yield pa.RecordBatch.from_arrays([pa.repeat(lang, len(counts)), phrases.cast(pa.string()), pa.array(counts)], ["lang", "phrase", "n"])

    return lambda batches: merged(rows(batches))


def _tree(most: int, least: int):
    """The nodes of one group's tree: phrases of two words or more with the number of leaves below."""

    def rows(batches):
        batches = list(batches)
        leaves = pa.Table.from_batches(batches).combine_chunks() if batches else None
        if not leaves:
            return
        langs, phrases, n = (leaves[c].combine_chunks() for c in ("lang", "phrase", "n"))
        words = pc.split_pattern(phrases, " ")
        lengths = words.value_lengths().to_numpy()
        flat = words.flatten().dictionary_encode()
        # A row for each leaf: its language, then its words, then -1.
        path = np.full((len(lengths), most + 1), -1, np.int64)
        path[:, 0] = langs.dictionary_encode().indices.to_numpy()
        ends = np.cumsum(lengths)
        path[np.repeat(np.arange(len(lengths)), lengths), np.arange(ends[-1]) - np.repeat(ends - lengths, lengths) + 1] = flat.indices.to_numpy()
        order = np.lexsort(path.T[::-1])
        path, n = path[order], n.to_numpy()[order]
        new = np.concatenate((np.ones((1, most + 1), bool), np.logical_or.accumulate(path[1:] != path[:-1], axis=1)))
        # Groups are ranges of phrases, so only what the first or last phrase begins with can go on in another group.
        edges = []
        for end in (min, max):
            lang = end(pc.unique(langs).to_pylist(), key=str.encode)
            edges.append((lang, pc.min_max(phrases.filter(pc.equal(langs, lang)))[end.__name__].as_py()))
        for depth in range(2, most + 1):
            start = np.flatnonzero(new[:, depth])
            below = np.add.reduceat(n, start)
            node = path[start, depth] >= 0
            start, below = start[node], below[node]
            named = joined(np.arange(len(start) + 1) * depth, flat.dictionary.take(pa.array(path[start, 1 : depth + 1].ravel())))
            where = langs.take(pa.array(order[start]))
            lengths, shared = pc.unique(pc.utf8_length(named)).to_pylist(), np.zeros(len(start), bool)
            for lang, edge in edges:
                begins = pa.array([edge[:k] for k in lengths], pa.large_string())
                shared |= pc.and_(pc.equal(where, lang), pc.is_in(named, value_set=begins)).to_numpy(zero_copy_only=False)
            kept = pa.array((below >= least) | shared)
            yield pa.RecordBatch.from_arrays([where, named.cast(pa.string()), pa.array(below)], ["lang", "phrase", "n"]).filter(kept)

    return rows


def phrase_counts(texts: DataFrame, max_words: int = MAX_WORDS, min_count: int = MIN_COUNT, group_rows: int = GROUP_ROWS) -> DataFrame:
    """``lang``, ``phrase`` and ``n``: all words and phrases of ``texts`` (lang, text) that occur
    ``min_count`` times or more, and for each language a row without a phrase that counts all its words."""
    context = texts.sparkSession.sparkContext
    often = F.col("n") >= min_count
    words = stored(texts.mapInArrow(_words, "lang string, phrase string, key long, n long").groupBy("lang", "phrase").agg(
        F.sum("n").alias("n"), F.first("key").alias("key")).where(often | F.col("phrase").isNull()), "frequent-words")
    frequent = context.broadcast(Sieve(words.where("phrase is not null")))
    pairs = texts.mapInArrow(_pairs(frequent), "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).where(often)
    known_pairs = context.broadcast(Sieve(pairs))
    suffixes = stored(texts.mapInArrow(_suffixes(frequent, known_pairs, max_words), "lang string, phrase string, n long"), "suffixes")
    groups = max(1, -(-suffixes.count() // group_rows))
    nodes = suffixes.repartitionByRange(groups, "lang", "phrase").mapInArrow(_tree(max_words, min_count), "lang string, phrase string, n long")
    phrases = nodes.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where(often)
    return stored(words.select("lang", "phrase", "n").union(phrases), "phrase-counts")


def exact(count: Column) -> Column:
    return count.cast("decimal(38,0)")


def collocations(docs: DataFrame, max_words: int = MAX_WORDS, min_count: int = MIN_COUNT, top: int | None = TOP,
                 text_col: str = "text", lang_col: str = "lang", group_rows: int = GROUP_ROWS) -> DataFrame:
    """The best phrases of each language: ``lang``, ``rank``, ``phrase``, ``a`` (its occurrences), ``l`` and ``r`` (those of
    its parts), ``n`` (all words of the language) and ``score``.

    A phrase has two to ``max_words`` words between marks ``.,;:!?`` and line ends, in lower case, and occurs
    ``min_count`` times or more.  Its score is ``floor(1000 * a * n / (l * r))`` at the cut into two parts where
    that is lowest, at the first of these if several are.  A phrase goes if a longer one contains it and occurs as often.
    The rest is ranked by score, then occurrences, then name; ``top`` limits the list, unless it is None.

    Null texts are empty, and texts without a language count under ``und``.  Repeated rows count each
    time.  Other columns are ignored.  A table without frequent phrases gives no rows.
    """
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    counts = phrase_counts(texts, max_words, min_count, group_rows)
    totals = stored(counts.where("phrase is null").select("lang", F.col("n").alias("all")), "language-words")
    counts = counts.where("phrase is not null")
    words = F.split("phrase", " ")
    size = F.size("words")
    candidates = counts.withColumn("words", words).where(size > 1)

    # Every part of two words or more, by its first word and length.
    parts = F.expr("flatten(transform(sequence(1, size(words) - 1), i -> transform(sequence(2, size(words) - i + 1), k -> struct(i, k))))")
    inner = candidates.where(size > 2).select("lang", "n", "words", F.explode(parts).alias("at")).where("at.k < size(words)").select(
        "lang", F.array_join(F.slice("words", F.col("at.i"), F.col("at.k")), " ").alias("phrase"), "n")
    longer = inner.groupBy("lang", "phrase").agg(F.max("n").alias("longest"))
    left = candidates.join(longer, ["lang", "phrase"], "left").where("longest is null or longest < n")

    cuts = left.select("lang", "phrase", F.col("n").alias("a"), "words", F.explode(F.sequence(F.lit(1), size - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", F.array_join(F.slice("words", F.lit(1), F.col("k")), " ").alias("head"),
        F.array_join(F.slice("words", F.col("k") + 1, size), " ").alias("tail"))
    heads = counts.select("lang", F.col("phrase").alias("head"), F.col("n").alias("l"))
    tails = counts.select("lang", F.col("phrase").alias("tail"), F.col("n").alias("r"))
    joined = cuts.join(heads, ["lang", "head"]).join(tails, ["lang", "tail"]).join(totals, "lang")
    score = F.call_function("div", exact(exact(F.col("a") * 1000) * exact(F.col("all"))), exact(exact(F.col("l")) * exact(F.col("r"))))
    scored = joined.groupBy("lang", "phrase").agg(
        F.max("a").alias("a"), F.max("all").alias("n"), F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order))
    if top is not None:
        ranked = ranked.where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 best phrases of each language in ``documents``."""
    return collocations(corpus(spark, root, "documents"))
