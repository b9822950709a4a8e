"""Quality rules: plain limits, and how far a text departs from its language.

A text's histogram of character classes and its histogram of common words are
compared with those of its language by Jensen-Shannon distance (0: the same, 1: nothing in
common).  The references are sums over all texts that pass the plain limits.  Short texts
scatter widely, so they are compared from a minimum length on only.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relaykit.llm.languages import own_languages
from relaykit.llm.tables import corpus, stored
from relaykit.llm.words import SPACES, Words, mixed, slices, span_hashes, windows, words_of

COMMON = 1 / 500  # share of a language's words from which on a word is common: 500 words at most
NOTICED = COMMON / 10  # share of a slice's words from which on a word is reported
LEAST_WORDS, LEAST_COMPARED = 50, 100
MOST_REPEATED = 50  # percent of words in repeated windows
MOST_CLASS_DISTANCE, MOST_WORD_DISTANCE = 0.25, 0.36

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True
# Lower case, upper case, digits, punctuation of sentences, other ASCII, first bytes of other characters.
CLASSES = np.full(256, 4, np.uint8)
CLASSES[97:123], CLASSES[65:91], CLASSES[48:58], CLASSES[192:] = 0, 1, 2, 5
CLASSES[list(b".,;:!?'\"()-")] = 3
N_CLASSES = 6


def per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many of the flagged places lie in each text."""
    return np.diff(np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))[offsets])


def within_texts(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Hashes that are equal only for equal things of the same text."""
    return mixed(hashes ^ mixed(text.astype(np.uint64) + np.uint64(1)))


def counted(words: Words, hashes: np.ndarray) -> dict[str, np.ndarray]:
    """The plain counts of each text."""
    n_texts = len(words.offsets) - 1
    text_of_word = np.repeat(np.arange(n_texts), np.diff(words.first))
    chars = ~SPACES[words.data] & ((words.data & 0xC0) != 0x80)

    # Lines with a word, by their bytes.
    breaks = np.flatnonzero(words.data == 10)
    bounds = np.unique(np.concatenate((words.offsets, breaks, breaks + 1)))
    starts, ends = bounds[:-1], bounds[1:]
    full = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends = starts[full], ends[full]
    text_of_line = np.searchsorted(words.offsets, starts, "right") - 1
    lines = within_texts(span_hashes(words.data, starts, ends), text_of_line)
    _, first = np.unique(lines, return_index=True)
    lines_with_word = np.bincount(text_of_line, minlength=n_texts)

    grams = windows(hashes, 3)
    inside = np.flatnonzero(text_of_word[: len(grams)] == text_of_word[2:]) if len(grams) else np.zeros(0, np.int64)
    _, which, times = np.unique(within_texts(grams[inside], text_of_word[inside]), return_inverse=True, return_counts=True)
    again = inside[times[which] > 1]
    repeated = np.zeros(len(hashes), bool)
    for k in range(3):
        repeated[again + k] = True
    return {
        "n_words": np.diff(words.first), "word_chars": per_text(chars, words.offsets),
        "n_symbols": per_text(SYMBOLS[words.data], words.offsets),
        "n_dup_lines": lines_with_word - np.bincount(text_of_line[first], minlength=n_texts),
        "n_repeat_words": np.bincount(text_of_word[repeated], minlength=n_texts),
    }


def _frequent(batches):
    """Rows (lang, word, n, seen) of words that are frequent in their slice, which has ``seen`` words; word null: all words."""
    for batch in batches:
        for part in slices(batch, "text"):
            words = words_of(part["text"])
            hashes, lengths = words.hashes(fold_case=True), np.diff(words.first)
            langs = np.array(part["lang"].to_pylist(), object)
            out = []
            for lang in set(langs.tolist()):
                own = hashes[np.repeat(langs == lang, lengths)]
                found, times = np.unique(own, return_counts=True)
                often = times >= NOTICED * len(own)
                out += [(lang, None, len(own), len(own)), *((lang, w, n, len(own)) for w, n in zip(found[often].view(np.int64).tolist(), times[often].tolist()))]
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*out), (pa.string(), pa.int64(), pa.int64(), pa.int64()))], ["lang", "word", "n", "seen"])


def candidate_words(texts: DataFrame) -> dict[str, np.ndarray]:
    """Hashes of all words that can be common in each language with statistics of its own, and in
    the rest under the empty string.

    Where a slice doesn't report a word, the word has less than ``NOTICED`` of it.  So its count has an upper
    bound, which few words that aren't common reach: there are 556 candidates at most.
    """
    found = stored(texts.mapInArrow(_frequent, "lang string, word long, n long, seen long").groupBy("lang", "word").agg(
        F.sum("n").alias("n"), F.sum("seen").alias("seen")), "frequent-words")
    own = own_languages({r["lang"]: r["n"] for r in found.where("word is null").collect()})
    group = F.when(F.col("lang").isin(*own), F.col("lang")).otherwise("") if own else F.lit("")
    found = found.groupBy(group.alias("lang"), "word").agg(F.sum("n").alias("n"), F.sum("seen").alias("seen"))
    total = found.where("word is null").select("lang", F.col("n").alias("all"))
    most = F.col("n") + NOTICED * (F.col("all") - F.col("seen"))
    rows = found.where("word is not null").join(total, "lang").where(most >= COMMON * F.col("all") * (1 - 1e-9)).select("lang", "word").collect()
    out: dict[str, list[int]] = {lang: [] for lang in [*own, ""]}
    for r in rows:
        out[r["lang"]].append(r["word"])
    return {lang: np.sort(np.array(x, np.int64).view(np.uint64)) for lang, x in out.items()}


def folded_bins(counts: np.ndarray, common: np.ndarray) -> np.ndarray:
    """A histogram of candidates with those that aren't common moved to the last bin, of all other words."""
    return np.append(counts[:-1][common], counts[-1] + counts[:-1][~common].sum())


def _measured(candidates: dict[str, np.ndarray]):
    """Plain counts and both histograms of each text; the last word bin takes all other words."""

    def rows(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                words = words_of(part["text"])
                hashes = words.hashes()
                counts = counted(words, hashes)
                folded = words.hashes(fold_case=True)
                classes = np.stack([per_text((CLASSES[words.data] == k) & ~SPACES[words.data] & ((words.data & 0xC0) != 0x80), words.offsets)
                                    for k in range(N_CLASSES)], 1)
                langs = [lang if lang in candidates else "" for lang in part["lang"].to_pylist()]
                bins = []
                for lang, low, high in zip(langs, words.first[:-1], words.first[1:]):
                    known, own = candidates[lang], folded[low:high]
                    at = np.minimum(np.searchsorted(known, own), max(0, len(known) - 1))
                    hit = known[at] == own if len(known) else np.zeros(len(own), bool)
                    bins.append(np.bincount(np.where(hit, at, len(known)), minlength=len(known) + 1))
                yield pa.RecordBatch.from_arrays(
                    [part["id"], pa.array(langs, pa.string()), *(pa.array(x, pa.int64()) for x in counts.values()),
                     pa.array(list(classes), pa.list_(pa.int64())), pa.array(bins, pa.list_(pa.int64()))],
                    ["id", "lang", *counts, "classes", "words"])

    return rows


def _summed(batches):
    """Partial sums of histograms, a row for each language of a task and verdict of the plain limits."""
    sums: dict[tuple[str, bool], list[np.ndarray]] = {}
    for batch in batches:
        for lang, failed, *both in zip(*(batch[c].to_pylist() for c in ("lang", "base_failed", "classes", "words"))):
            both, key = [np.array(x) for x in both], (lang, failed)
            sums[key] = [a + b for a, b in zip(sums[key], both)] if key in sums else both
    if sums:
        yield pa.RecordBatch.from_arrays(
            [*(pa.array(x) for x in zip(*sums)), *(pa.array([x[k] for x in sums.values()], pa.list_(pa.int64())) for k in (0, 1))],
            ["lang", "base_failed", "classes", "words"])


def divergence(counts: np.ndarray, reference: np.ndarray) -> float:
    """Jensen-Shannon distance of two histograms, from 0 to 1; 0 if one of them is empty."""
    if not counts.sum() or not reference.sum():
        return 0.0
    p, q = counts / counts.sum(), reference / reference.sum()
    m = (p + q) / 2
    parts = [(x[x > 0] * np.log2(x[x > 0] / m[x > 0])).sum() for x in (p, q)]
    return float(np.sqrt(max(0.0, sum(parts) / 2)))


def _compared(references: dict[str, tuple[np.ndarray, np.ndarray]], common: dict[str, np.ndarray]):
    def rows(batches):
        for batch in batches:
            langs = batch["lang"].to_pylist()
            both = [[divergence(np.array(own), references[lang][0]) if lang in references else 0.0 for lang, own in zip(langs, batch["classes"].to_pylist())],
                    [divergence(folded_bins(np.array(own), common[lang]), references[lang][1]) if lang in references else 0.0
                     for lang, own in zip(langs, batch["words"].to_pylist())]]
            yield pa.RecordBatch.from_arrays(
                [batch[c] for c in KEPT_COLUMNS] + [pa.array(x, pa.float64()) for x in both], [*KEPT_COLUMNS, "class_distance", "word_distance"])

    return rows


COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
KEPT_COLUMNS = ("id", "lang", *COUNTS)


def judged(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """One row per row of ``docs``: its id, the plain counts, ``base_failed`` (too few words or too
    many in repeated windows), both distances and ``kept``.

    Null texts count as empty, and so fail.  Texts without a language, or in a rare one, are
    compared with the pooled rest.  Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    candidates = candidate_words(texts)
    schema = "id long, lang string, " + ", ".join(f"{c} long" for c in COUNTS)
    measured = stored(texts.mapInArrow(_measured(candidates), f"{schema}, classes array<long>, words array<long>"), "text-histograms").withColumn(
        "base_failed", (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words")))
    sums: dict[tuple[str, bool], tuple[list[int], list[int]]] = {}
    bins = stored(measured.select("lang", "base_failed", "classes", "words").mapInArrow(
        _summed, "lang string, base_failed boolean, classes array<long>, words array<long>"), "histogram-sums")
    for kind in ("classes", "words"):
        per_bin = bins.select("lang", "base_failed", F.posexplode(kind).alias("bin", "n")).groupBy("lang", "base_failed", "bin").agg(F.sum("n").alias("n"))
        for r in per_bin.orderBy("bin").collect():
            sums.setdefault((r["lang"], r["base_failed"]), ([], []))[kind == "words"].append(r["n"])
    # The histograms count every candidate in every text, so which ones are common is exact.
    common, references = {}, {}
    for lang in {lang for lang, _ in sums}:
        every = sum(np.array(sums[lang, failed][1]) for failed in (False, True) if (lang, failed) in sums)
        common[lang] = every[:-1] >= COMMON * every.sum()
        if (lang, False) in sums:
            classes, words = sums[lang, False]
            references[lang] = (np.array(classes), folded_bins(np.array(words), common[lang]))
    compared = measured.mapInArrow(_compared(references, common), f"{schema}, class_distance double, word_distance double")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    departs = (F.col("n_words") >= LEAST_COMPARED) & (
        (F.col("class_distance") > MOST_CLASS_DISTANCE) | (F.col("word_distance") > MOST_WORD_DISTANCE))
    return compared.select(F.col("id").alias(id_col), *COUNTS, failed.alias("base_failed"), "class_distance", "word_distance",
                           (~failed & ~departs).alias("kept"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality verdicts on every text of ``documents``."""
    return judged(corpus(spark, root, "documents"))
