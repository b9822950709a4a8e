"""Benchmark passages against a plain search, and the index against string search."""

import random
import re

import numpy as np

from relaykit.llm.decontamination import ShardIndex, benchmark_passages, without_spans

WORD = "[^\x00-\x2f\x3a-\x60\x7b-\x7f]+"


def words_in(text):
    return [(m[0], m.start(), m.end()) for m in re.finditer(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))]


def expected(text, items, size):
    own = words_in(text)
    plain, hit, named = [w for w, _, _ in own], set(), set()
    for item, item_text in items:
        words = [w for w, _, _ in words_in(item_text)]
        for i in range(max(len(words) - size, 0) + 1 if words else 0):
            window = words[i : i + size]
            for at in range(len(plain) - len(window) + 1):
                if plain[at : at + len(window)] == window:
                    hit |= set(range(at, at + len(window)))
                    named |= {item} if item is not None else set()
    spans, at = [], 0
    while at < len(own):
        end = at
        while end in hit:
            end += 1
        if end > at:
            spans.append((at, end - 1, own[at][1], own[end - 1][2]))
        at = end + 1
    return len(own), spans, sorted(map(str, named))


def made_up_corpus():
    """Invented texts of few words, so that windows also occur by chance, with copies of item parts."""
    rng = random.Random(5)
    vocabulary = ["a", "B", "c3", "é", "Ñu", "dd", "e"]
    said = lambda n: "".join(rng.choice(vocabulary) + rng.choice([" ", "\n", ", ", "-"]) for _ in range(n))
    items = [(i, said(rng.randrange(12))) for i in range(20)] + [(3, said(8)), (None, said(9)), (50, None), (51, ""), (52, "zz yy")]
    items += [(60, items[5][1])]
    texts = [None, "", " .", "a", "zz", "zz yy", "ZZ,yy zz yy"] + [said(rng.randrange(60)) for _ in range(60)]
    texts += [f"{said(3)}{rng.choice(items[:20])[1]} other {rng.choice(items[:20])[1]}" for _ in range(40)]
    return items, texts + texts[-3:]


def test_passages_match_a_plain_search(spark):
    items, texts = made_up_corpus()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string").repartition(3)
    wanted = {i: expected(t, items, 4) for i, t in enumerate(texts)}
    table = spark.createDataFrame(items, "item_id long, text string")
    for block in (1 << 20, 25):
        got = benchmark_passages(docs, table, window=4, block_windows=block).collect()
        assert {r["doc_id"]: (r["n_words"], [tuple(s) for s in r["spans"]], r["items"]) for r in got} == wanted
        assert {r["doc_id"]: r["text"] for r in got} == dict(enumerate(texts))
    assert sum(bool(spans) for _, spans, _ in wanted.values()) > 30


def test_spans_are_cut_out(spark):
    docs = spark.createDataFrame([("Ü one, TWO three end", "a"), ("none of it", "b"), ("one two three", "c"), (None, "d")], "text string, id string")
    items = spark.createDataFrame([(1, "one two three")], "item_id int, text string")
    found = benchmark_passages(docs, items)
    got = {r["id"]: r["cut"] for r in found.select("id", without_spans(found["text"], found["spans"]).alias("cut")).collect()}
    assert got == {"a": "Ü  end", "b": "none of it", "c": "", "d": None}


def test_empty_tables(spark):
    docs, items = (spark.createDataFrame([], f"{name} long, text string") for name in ("doc_id", "item_id"))
    some = spark.createDataFrame([(1, "one two")], "doc_id long, text string")
    assert benchmark_passages(docs, spark.createDataFrame([(1, "one")], "item_id long, text string")).count() == 0
    assert benchmark_passages(some, items).first()["items"] == []


def test_index_finds_every_place():
    rng = np.random.default_rng(0)
    runs = [rng.integers(1, 4, rng.integers(1, 90)) for _ in range(30)] + [np.ones(70, int)] * 2
    symbols = np.concatenate([x for run in runs for x in ([0], run)])
    windows = np.array([[0, 1, 2, 3], [1, 1, 1, 1], [0, 0, 0, 2], [3, 3, 2, 1], [0, 0, 9, 1]])
    number, place = ShardIndex(symbols, 9).find(windows)
    for i, window in enumerate(windows):
        word = window[window > 0]
        wanted = [p for p in range(len(symbols) - len(word) + 1) if (symbols[p : p + len(word)] == word).all()]
        assert sorted(place[number == i]) == wanted
