"""Benchmark passages in training texts, found through an FM-index of each shard of texts.

A benchmark item is cut into windows of consecutive words.  Each task takes a few megabytes of
texts at a time as a shard, sorts the shard's suffixes, and looks all windows up in the
result, last word first: the Burrows-Wheeler transform in a wavelet tree tells at each
word which range of suffixes begins with the part of the window read so far.  The places of what
is left come from sampled suffix positions, and overlapping places make one span.

Only runs of words that the benchmark has as well can hold a window, so the index leaves
out all others; that is what makes it small.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relaykit.llm.tables import corpus, stored
from relaykit.llm.words import Words, slices, span_hashes, words_of, LOWER

WINDOW = 10  # words
BLOCK_WINDOWS = 1 << 20  # windows that one pass looks up: about 100 MB in each task
SAMPLED = 16  # every so many positions of a shard are kept in its index
#: Letters, digits and everything beyond ASCII make words.
BREAKS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def word_hashes(words: Words) -> np.ndarray:
    return span_hashes(LOWER[words.data], words.starts, words.ends)


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Starts of the sorted suffixes of ``symbols``, by doubling the length that is in order."""
    _, rank = np.unique(symbols, return_inverse=True)
    n, reach = len(rank), 1
    while True:
        after = np.zeros(n, np.int64)
        after[:-reach] = rank[reach:] + 1
        key = rank * np.int64(n + 1) + after
        order = np.argsort(key)
        new = np.concatenate(([0], np.cumsum(key[order][1:] != key[order][:-1])))
        rank[order] = new
        reach *= 2
        if new[-1] == n - 1 or reach >= n:
            return order


class WaveletTree:
    """Counts of each symbol before any place of a sequence.

    Bit by bit from the highest, symbols with a 0 are moved before those with a 1, in order.
    """

    def __init__(self, symbols: np.ndarray, highest: int):
        self.levels = []  # for each bit its value and the number of zeros before each place
        for bit in reversed(range(max(1, highest.bit_length()))):
            ones = (symbols >> bit & 1).astype(bool)
            self.levels.append((bit, np.concatenate(([0], np.cumsum(~ones, dtype=np.int32)))))
            symbols = np.concatenate((symbols[~ones], symbols[ones]))

    def count(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        """How often ``symbol`` stands before ``place``."""
        start = np.zeros_like(place)
        for bit, zeros in self.levels:
            one = (symbol >> bit & 1).astype(bool)
            start = np.where(one, zeros[-1] + start - zeros[start], zeros[start])
            place = np.where(one, zeros[-1] + place - zeros[place], zeros[place])
        return place - start


class ShardIndex:
    """FM-index of word runs.  ``symbols``: words numbered from 1, with a 0 before each run."""

    def __init__(self, symbols: np.ndarray, highest: int):
        # Each 0 counts as smaller than all words and unlike any other 0, so no suffix is compared beyond its run.
        breaks = np.cumsum(symbols == 0)
        order = suffix_order(np.where(symbols == 0, breaks, symbols + breaks[-1]))
        self.before = symbols[order - 1]
        self.tree = WaveletTree(self.before, highest)
        self.firsts = np.concatenate(([0], np.cumsum(np.bincount(symbols, minlength=highest + 1))))
        # Runs begin after a 0; walks to the left end there at the latest.
        self.sampled = (order % SAMPLED == 0) | (self.before == 0)
        self.positions = np.where(self.sampled, order, 0)

    def find(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every occurrence of each window, as the window's number and a place in ``symbols``.
        ``windows`` has a window in each row, with zeros before those that are shorter."""
        number = np.arange(len(windows))
        low, high = np.zeros(len(windows), np.int64), np.full(len(windows), len(self.before))
        for column in range(windows.shape[1] - 1, -1, -1):
            word = windows[number, column]
            going = np.flatnonzero(word)
            w = word[going]
            low[going] = self.firsts[w] + self.tree.count(w, low[going])
            high[going] = self.firsts[w] + self.tree.count(w, high[going])
            alive = low < high
            number, low, high = number[alive], low[alive], high[alive]
        times = high - low
        row = np.arange(times.sum()) + np.repeat(low - (np.cumsum(times) - times), times)
        return np.repeat(number, times), self.located(row)

    def located(self, row: np.ndarray) -> np.ndarray:
        """Places of the suffixes in these rows: steps to the left until a sampled one."""
        place, steps = np.zeros(len(row), np.int64), 0
        open_rows = np.arange(len(row))
        while len(open_rows):
            done = self.sampled[row]
            place[open_rows[done]] = self.positions[row[done]] + steps
            open_rows, row = open_rows[~done], row[~done]
            word = self.before[row]
            row = self.firsts[word] + self.tree.count(word, row)
            steps += 1
        return place


def _windows(size: int):
    def rows(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                words = words_of(part["text"], BREAKS)
                hashes = word_hashes(words).view(np.int64)
                items, found = [], []
                for item, low, high in zip(part["item"].to_pylist(), words.first[:-1].tolist(), words.first[1:].tolist()):
                    for i in range(low, max(high - size, low) + 1 if high > low else low):
                        items.append(item), found.append(hashes[i : min(i + size, high)])
                yield pa.RecordBatch.from_arrays([pa.array(items, pa.string()), pa.array(found, pa.list_(pa.int64()))], ["item", "words"])

    return rows


class Lookup:
    """Distinct windows and who has them.  ``vocabulary``: sorted hashes of their words."""

    def __init__(self, rows: pa.Table, size: int):
        lengths = rows["words"].combine_chunks().value_lengths().to_numpy()
        hashes = rows["words"].combine_chunks().flatten().to_numpy().view(np.uint64)
        self.vocabulary, number = np.unique(hashes, return_inverse=True)
        table = np.zeros((len(lengths), size), np.int64)
        ends = np.cumsum(lengths)
        column = size - np.repeat(ends, lengths) + np.arange(len(hashes))
        table[np.repeat(np.arange(len(lengths)), lengths), column] = number + 1
        self.windows, window = np.unique(table, axis=0, return_inverse=True)
        self.lengths = (self.windows > 0).sum(axis=1)
        names = rows["item"].combine_chunks().dictionary_encode()
        self.names = names.dictionary.to_pylist()
        item = names.indices.fill_null(-1).to_numpy()
        order = np.argsort(window.ravel(), kind="stable")
        self.items = item[order]
        self.first = np.concatenate(([0], np.cumsum(np.bincount(window.ravel(), minlength=len(self.windows)))))

    def found_in(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Marks of all words that lie in a window, and pairs of a text and an item's number."""
        hit, none = np.zeros(len(words.starts), bool), np.zeros(0, np.int64)
        if not len(self.windows) or not len(hit):
            return hit, none, none
        hashes = word_hashes(words)
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        known = self.vocabulary[at] == hashes
        text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
        # Runs of known words in one text, where they are long enough for a window.
        begins = known & np.concatenate(([True], ~known[:-1] | (text[1:] != text[:-1])))
        run = np.cumsum(begins) * known
        long = np.bincount(run) >= self.lengths.min()
        long[0] = False
        kept = np.flatnonzero(long[run])
        if not len(kept):
            return hit, none, none
        starts = np.flatnonzero(np.concatenate(([True], run[kept][1:] != run[kept][:-1])))
        symbols, word = np.insert(at[kept] + 1, starts, 0), np.insert(kept, starts, -1)
        number, place = ShardIndex(symbols, len(self.vocabulary)).find(self.windows)
        first = word[place]
        edges = np.bincount(first, minlength=len(hit) + 1) - np.bincount(first + self.lengths[number], minlength=len(hit) + 1)
        pairs = np.unique(np.stack((text[first], number)), axis=1)
        times = self.first[pairs[1] + 1] - self.first[pairs[1]]
        owner = self.items[np.arange(times.sum()) + np.repeat(self.first[pairs[1]] - (np.cumsum(times) - times), times)]
        owned = np.unique(np.stack((np.repeat(pairs[0], times), owner)), axis=1)
        return np.cumsum(edges)[:-1] > 0, *owned[:, owned[1] >= 0]


def _searched(lookup, columns: list[str]):
    """Adds the places and items of one block of windows to what is known of each text."""

    def rows(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                words = words_of(part["text"], BREAKS)
                hit, texts, items = lookup.value.found_in(words)
                names = [set(x or ()) for x in part["items"].to_pylist()]
                for t, i in zip(texts.tolist(), items.tolist()):
                    names[t].add(lookup.value.names[i])
                spans = [x or [] for x in part["spans"].to_pylist()]
                for t in np.unique(np.searchsorted(words.first, np.flatnonzero(hit), "right") - 1).tolist():
                    spans[t] = _joined(words, hit, t, spans[t])
                yield pa.RecordBatch.from_arrays(
                    [*(part[c] for c in columns), pa.array(np.diff(words.first)), pa.array(spans, SPANS),
                     pa.array([sorted(x) for x in names], pa.list_(pa.string()))],
                    [*columns, "n_words", "spans", "items"])

    return rows


SPANS = pa.list_(pa.struct([("first_word", pa.int64()), ("last_word", pa.int64()), ("start", pa.int64()), ("end", pa.int64())]))


def _joined(words: Words, hit: np.ndarray, text: int, known: list[dict]) -> list[dict]:
    """Spans of marked words of one text, together with those known before.  ``start`` and ``end`` are
    in characters; spans with no word between them are one."""
    low, high = words.first[text], words.first[text + 1]
    own = hit[low:high].copy()
    for span in known:
        own[span["first_word"] : span["last_word"] + 1] = True
    edge = np.flatnonzero(np.diff(np.concatenate(([0], own, [0]))))
    begin = words.offsets[text]
    characters = np.concatenate(([0], np.cumsum((words.data[begin : words.offsets[text + 1]] & 0xC0) != 0x80)))
    return [{"first_word": a, "last_word": b, "start": int(characters[words.starts[low + a] - begin]), "end": int(characters[words.ends[low + b] - begin])}
            for a, b in zip(edge[::2].tolist(), (edge[1::2] - 1).tolist())]


def benchmark_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW, block_windows: int = BLOCK_WINDOWS,
                       text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_words``, ``spans`` (passages that a benchmark item has too) and ``items`` (whose they are).

    Words are compared in lower case, whatever stands between them.  An item with fewer
    than ``window`` words is one window.  Null texts have no words.  Items that repeat a text
    are all named, repeated ids once; an item without an id marks its passages but isn't named.  Rows of ``docs``
    are judged one by one, so repeated ones get equal results.  Other columns pass through, except
    that ``n_words``, ``spans`` and ``items`` are replaced.  Without items nothing is found.

    Each pass holds ``block_windows`` windows at most; larger benchmarks take several passes.
    """
    spark = docs.sparkSession
    named = items.select(F.col(item_id_col).cast("string").alias("item"), F.col(item_text_col).alias("text"))
    windows = stored(named.mapInArrow(_windows(window), "item string, words array<long>").distinct(), "benchmark-windows")
    blocks = max(1, -(-windows.count() // block_windows))
    columns = [c for c in docs.columns if c.lower() not in ("n_words", "spans", "items", text_col.lower())]
    spans = "array<struct<first_word: long, last_word: long, start: long, end: long>>"
    # Names inside don't clash with columns of the input.
    out = docs.select(*[F.col(c).alias(f"c{i}") for i, c in enumerate(columns)], F.col(text_col).alias("text"),
                      F.lit(None).cast(spans).alias("spans"), F.lit(None).cast("array<string>").alias("items"))
    kept = [c for c in out.columns if c not in ("spans", "items")]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in out.schema.fields if f.name in kept)
    for block in range(blocks):
        own = windows.where(F.pmod(F.xxhash64("words"), F.lit(blocks)) == block).toArrow()
        lookup = spark.sparkContext.broadcast(Lookup(own, window))
        if block:
            out = stored(out, "searched-texts")
        out = out.drop("n_words").mapInArrow(_searched(lookup, kept), f"{schema}, n_words long, spans {spans}, items array<string>")
    return out.select(*[F.col(f"c{i}").alias(c) for i, c in enumerate(columns)], F.col("text").alias(text_col),
                      "n_words", "spans", "items")


def without_spans(text: Column, spans: Column) -> Column:
    """``text`` without the characters in ``spans``."""
    begins = F.concat(F.array(F.lit(0).cast("long")), F.transform(spans, lambda s: s["end"]))
    ends = F.concat(F.transform(spans, lambda s: s["start"]), F.array(F.length(text).cast("long")))
    left = F.array_join(F.zip_with(begins, ends, lambda a, b: F.substring(text, (a + 1).cast("int"), (b - a).cast("int"))), "")
    return F.when(text.isNotNull(), left)


def benchmark_hits(spark: SparkSession, root: str) -> DataFrame:
    """How much of each of ``documents`` stands in ``benchmark`` items, and in which."""
    found = benchmark_passages(corpus(spark, root, "documents").select("doc_id", "text"), corpus(spark, root, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["last_word"] - s["first_word"] + 1)
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))
