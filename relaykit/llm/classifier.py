"""Quality classifier: perplexity under an interpolated modified Kneser-Ney model of words.

The model is trained on trusted texts.  A word is likely if it follows many different words, and
likelier after a word that it has followed before.  Spark counts the pairs of neighbouring words and
joins the counts with those of their words, shard by shard; both tables grow with the texts.

The logarithm of a text's probability is a sum over its words and pairs, each with a fixed value.  So
the texts are joined with the values and summed up.  Pairs are counted, and texts judged, in ``PARTS`` parts
one after another, so that less is on disk at once.  Words and pairs that make up at least one in ``NEAR`` travel to the texts instead.
There are few of these however long the texts, and the rest is about the same share of every corpus.  A
bitmap of fixed size drops most of those that the model doesn't know and that add nothing.

Words and pairs seen only once tell how likely new ones are.  They have no values of their own, or
a trusted text would be judged by what only itself has.

A text is rejected when its perplexity is beyond what nearly all trusted texts of its language reach
that the model wasn't trained on.
"""

from __future__ import annotations

from functools import reduce
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relaykit.llm.collocations import Sieve
from relaykit.llm.tables import Scratch, corpus, stored
from relaykit.llm.words import slices, words_of

LEAST_SYMBOLS = 100  # shorter texts pass
HELD_OUT = 5  # one in so many trusted texts isn't trained on, but shows what is usual
LEAST_TEXTS = 5  # languages with fewer of these pass
QUANTILE, SLACK = 0.998, 0.05  # their log-perplexity, and what may come on top
NEAR, FAR_BITS = 1_000_000, 1 << 27
PARTS = 4
START, END = 1, 2  # stand before and after each text
PIECE = 1 << 20  # bytes of text at a time
GATHERED = 1 << 19  # pairs counted at once


def grams_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """32-bit keys of all texts' words with ``START`` and ``END`` around each text, the pairs that they
    form with the next word (0 at an end), and where each text begins."""
    words = words_of(texts)
    first = words.first + 2 * np.arange(len(words.first))
    keys = np.empty(first[-1], np.uint64)
    inside = np.ones(len(keys), bool)
    inside[first[:-1]] = inside[first[1:] - 1] = False
    keys[first[:-1]], keys[first[1:] - 1] = START, END
    keys[inside] = np.maximum(words.hashes() >> np.uint64(32), np.uint64(END + 1))
    pairs = np.zeros(len(keys), np.uint64)
    pairs[:-1] = keys[:-1] << np.uint64(32) | keys[1:]
    pairs[first[1:] - 1] = 0
    return keys, pairs, first


def _counted(part: int):
    """Rows (pair, n) of one of ``PARTS`` parts of all pairs, summed over ``GATHERED`` pairs or more."""

    def rows(batches):
        held = []

        def summed():
            pairs, counts = np.unique(np.concatenate(held), return_counts=True)
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(pairs.view(np.int64)), pa.array(counts)], ["pair", "n"])

        for batch in batches:
            for piece in slices(batch, "text", PIECE):
                pairs = grams_of(piece["text"])[1]
                held.append(pairs[(pairs > 0) & ((pairs ^ pairs >> np.uint64(32)) % np.uint64(PARTS) == part)])
                if sum(map(len, held)) >= GATHERED:
                    yield summed()
        if held:
            yield summed()

    return rows


def _pairs(texts: DataFrame) -> DataFrame:
    """``pair`` and ``n``, how often it occurs in ``texts`` (text)."""
    copied = Scratch()
    with copied.open():
        texts = stored(texts, "trusted-texts")
    parts = [stored(texts.mapInArrow(_counted(part), "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")), "word-pairs") for part in range(PARTS)]
    copied.clear(texts.sparkSession)
    return reduce(DataFrame.union, parts)


def _discounts(counts: DataFrame, n: str) -> list[float]:
    """The three modified discounts, from how many rows have a count of one to four."""
    times = counts.agg(*(F.count(F.when(F.col(n) == k, 1)) for k in (1, 2, 3, 4))).first()
    y = times[0] / max(1, times[0] + 2 * times[1])
    values = [k - (k + 1) * y * times[k] / max(1, times[k - 1]) for k in (1, 2, 3)]
    return [value if 0 < value < k else k / 2 for k, value in enumerate(values, 1)]


def _less(n: str, discounts: list[float]) -> Column:
    one, two, more = map(F.lit, discounts)
    return F.when(F.col(n) == 1, one).when(F.col(n) == 2, two).otherwise(more)


def trained(texts: DataFrame) -> tuple[DataFrame, float]:
    """``texts`` (text) -> the model: rows (gram, n, value) and the log-probability of an unknown word.

    A gram is a word or pair that occurs ``n`` times, twice at least.  A text's log-probability is that of as many
    unknown words, plus the values of all its grams.
    """
    counted = Scratch()
    with counted.open():
        pairs = _pairs(texts)
    saved = F.when(F.col("n") == 1, 1.0).otherwise(_less("n", _discounts(pairs, "n")))
    before, after = F.shiftrightunsigned("pair", 32), F.col("pair").bitwiseAND(0xFFFFFFFF)
    sides = pairs.select(F.explode(F.array(
        F.struct(before.alias("word"), F.col("n"), saved.alias("saved"), F.lit(0).cast("long").alias("follows")),
        F.struct(after.alias("word"), F.lit(0).cast("long").alias("n"), F.lit(0.0).alias("saved"), F.lit(1).cast("long").alias("follows")))).alias("side")).select("side.*")
    words = stored(sides.groupBy("word").agg(*(F.sum(c).alias(c) for c in ("n", "saved", "follows"))), "words")

    known = (F.col("n") > 1) | (F.col("word") <= END)
    less = F.when(known, F.least(_less("follows", _discounts(words, "follows")), "follows")).otherwise(F.col("follows"))
    total, left, kinds = words.agg(F.sum("follows"), F.sum(less), F.count("*")).first()
    if not total:
        return pairs.select(F.col("pair").alias("gram"), "n", F.lit(0.0).alias("value")), 0.0
    new = left / total / (kinds + 1)
    chance = (F.col("follows") - less) / total + new
    rest = F.when(F.col("n") > 0, F.col("saved") / F.col("n")).otherwise(1.0)
    words = words.where(known).select("word", "n", chance.alias("chance"), rest.alias("rest"))
    again = pairs.where("n > 1").select("pair", "n", (F.col("n") - saved).alias("own"), before.alias("before"), after.alias("after"))
    joined = again.join(words.select(F.col("word").alias("before"), F.col("n").alias("all"), "rest"), "before").join(
        words.select(F.col("word").alias("after"), "chance"), "after")
    value = F.log1p(F.col("own") / F.col("all") / (F.col("rest") * F.col("chance")))
    # Nothing predicts a start, and nothing follows an end.
    alone = F.when(F.col("word") == START, F.log("rest")).otherwise(F.log("chance") - log(new) + F.log("rest"))
    model = stored(joined.select(F.col("pair").alias("gram"), "n", value.alias("value")).union(words.select("word", "n", alone)), "model")
    counted.clear(texts.sparkSession)
    return model, log(new)


def _nearest(model: DataFrame) -> tuple[Column, np.ndarray, np.ndarray]:
    """Which grams make up one in ``NEAR`` words or more, and these with their values."""
    words = model.where(F.col("gram").between(0, 0xFFFFFFFF)).agg(F.sum("n")).first()[0] or 0
    often = (F.col("n") > words // NEAR) | (F.col("gram") == END)  # all texts have an end, though nothing follows it
    table = model.where(often).select("gram", "value").toArrow()
    grams = np.append(table["gram"].to_numpy().view(np.uint64), np.uint64(0))  # no pair, no value
    order = np.argsort(grams)
    return often, grams[order], np.append(table["value"].to_numpy(), 0)[order].astype(np.float32)


def _summed(near):
    """For each text a row with its length and the sum of the values known here, and a row for each gram whose value isn't."""

    def rows(batches):
        grams, values, others = near.value
        for batch in batches:
            for part in slices(batch, "text", PIECE):
                keys, pairs, first = grams_of(part["text"])
                texts = part["key"].to_numpy()
                sums, far, owners = np.zeros(len(texts)), [], []
                text = np.repeat(np.arange(len(texts)), np.diff(first))
                for own in (keys, pairs):
                    found, back = np.unique(own, return_inverse=True)
                    place = np.minimum(np.searchsorted(grams, found), len(grams) - 1)
                    here = grams[place] == found
                    sums += np.bincount(text, np.where(here, values[place], 0)[back], len(texts))
                    asked = (~here & others.holds(found ^ found >> np.uint64(32)))[back]  # both words of a pair tell its bit
                    far.append(own[asked]), owners.append(text[asked])
                far, owners = np.concatenate(far), np.concatenate(owners)
                none = END << 32 | texts & 0xFFFFFFFF  # nothing follows an end, so these match no gram and spread evenly
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.append(none, far.view(np.int64))), pa.array(np.append(texts, texts[owners])),
                     pa.array(np.append(np.diff(first) - 1, np.zeros(len(far), np.int64))), pa.array(np.append(sums, np.zeros(len(far))))],
                    ["gram", "key", "n_words", "sum"])

    return rows


def scored(docs: DataFrame, model: DataFrame, new: float) -> DataFrame:
    """``docs`` (key, text) -> ``key`` and ``surprise``, the logarithm of the text's perplexity under a
    model from :func:`trained`.  A key stands for one text; those of under ``LEAST_SYMBOLS`` characters have no row."""
    often, grams, values = _nearest(model)
    far = model.where(~often).select("gram", "value")
    near = docs.sparkSession.sparkContext.broadcast((grams, values, Sieve(far.select(F.col("gram").bitwiseXOR(F.shiftrightunsigned("gram", 32)).alias("key")), FAR_BITS)))
    texts = docs.where(F.length("text") >= LEAST_SYMBOLS).select("key", "text")

    def part(i: int) -> DataFrame:
        rows = texts.where(F.pmod("key", F.lit(PARTS)) == i).mapInArrow(_summed(near), "gram long, key long, n_words long, sum double")
        sums = rows.join(far.hint("merge"), "gram", "left").groupBy("key").agg(
            F.sum("n_words").alias("n_words"), F.sum(F.col("sum") + F.coalesce("value", F.lit(0.0))).alias("sum"))
        return stored(sums.select("key", (-F.col("sum") / F.col("n_words") - new).alias("surprise")), "scored")

    return reduce(DataFrame.union, map(part, range(PARTS)))


def _labelled(ids):
    """Rows whose id may be among ``ids``."""

    def rows(batches):
        for batch in batches:
            yield batch.filter(pa.array(ids.value.holds(batch["id_key"].to_numpy())))

    return rows


def classified(docs: DataFrame, labels: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """``docs`` (doc_id, text, lang and more) with ``__surprise``, ``__limit`` and ``__kept``.

    ``columns`` of ``docs``, ``doc_id`` among them, are passed through; all of them if it isn't given.

    ``labels`` (doc_id, quality, toxic): texts of quality 1 that aren't toxic are trusted; null labels
    count as not trusted.  Short and null texts are kept, and so are those of languages with
    few trusted texts.  Repeated rows are judged alike.
    """
    trusted = stored(labels.where("quality = 1 and toxic = 0 and doc_id is not null").select(F.col("doc_id").alias("__id")).distinct(), "trusted")
    held_out = F.pmod(F.xxhash64("__id"), F.lit(HELD_OUT)) == 0
    studied = trusted.where(~held_out)
    ids = docs.sparkSession.sparkContext.broadcast(Sieve(studied.select(F.xxhash64("__id").alias("key"))))
    # Most texts that aren't trusted go before the join, which then has less to shuffle.
    likely = docs.select("doc_id", "text", F.xxhash64("doc_id").alias("id_key"))
    likely = likely.mapInArrow(_labelled(ids), likely.schema)
    key = F.xxhash64("doc_id", "text").alias("__key")
    model, new = trained(likely.join(studied.hint("merge"), F.col("doc_id") == F.col("__id"), "left_semi").select("text"))
    scores = scored(docs.select(key.alias("key"), "text"), model, new).select(F.col("key").alias("__key"), F.col("surprise").alias("__surprise"))

    usual = docs.select("doc_id", "lang", key).join(trusted.where(held_out), F.col("doc_id") == F.col("__id"), "left_semi").join(scores, "__key").groupBy("lang").agg(
        F.percentile_approx("__surprise", QUANTILE, 10_000).alias("usual"), F.stddev("__surprise").alias("spread"), F.count("__surprise").alias("texts"))
    slack = SLACK + 3 * F.col("spread") / F.sqrt("texts")  # few texts don't show the extremes
    limits = stored(usual.where(F.col("texts") >= LEAST_TEXTS).select(F.col("lang").alias("__lang"), (F.col("usual") + slack).alias("__limit")), "limits")
    passed = columns or docs.columns
    rows = docs.select(*passed, F.col("lang").alias("__of"), key).join(scores.hint("merge"), "__key", "left")
    rows = rows.join(F.broadcast(limits), F.col("__of").eqNullSafe(F.col("__lang")), "left")
    return rows.select(*passed, "__surprise", "__limit", F.coalesce(F.col("__surprise") <= F.col("__limit"), F.lit(True)).alias("__kept"))


def classified_documents(spark: SparkSession, root: str) -> DataFrame:
    """The classifier's verdict on every text of ``documents``."""
    docs = corpus(spark, root, "documents").select("doc_id", "text", "lang")
    return classified(docs, corpus(spark, root, "labels"), ["doc_id"]).select(
        "doc_id", F.exp("__surprise").alias("perplexity"), F.exp("__limit").alias("limit"), F.col("__kept").alias("kept"))
