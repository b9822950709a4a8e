"""Collocations against a plain count of all phrases."""

import random
import re
from collections import Counter

from relaykit.llm.collocations import collocations


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def expected(rows, most, least, top):
    n, f = Counter(), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", lowered(text or "")):
            words = re.findall("[^ \t]+", piece)
            n[lang] += len(words)
            f.update((lang, *words[i : i + k]) for k in range(1, most + 1) for i in range(len(words) - k + 1))
    often = {p: a for p, a in f.items() if len(p) > 2 and a >= least}
    inside = Counter()
    for (lang, *words), a in often.items():
        for k in range(2, len(words)):
            for i in range(len(words) - k + 1):
                part = (lang, *words[i : i + k])
                inside[part] = max(inside[part], a)
    found = {}
    for (lang, *words), a in often.items():
        if inside[(lang, *words)] >= a:
            continue
        cuts = [(1000 * a * n[lang] // (f[(lang, *words[:k])] * f[(lang, *words[k:])]), k) for k in range(1, len(words))]
        score, k = min(cuts)
        found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), f[(lang, *words[:k])], f[(lang, *words[k:])]))
    return {(lang, i + 1, p.decode(), -a, left, right, n[lang], -score)
            for lang, all_ in found.items() for i, (score, a, p, left, right) in enumerate(sorted(all_)[:top])}


def made_up_texts():
    """Invented words, a few of them in fixed phrases, with odd characters and separators."""
    rng = random.Random(4)
    words = ["the", "of", "a", "Ab", "aB", "é", "x\x01", "x", "x\x01y", "ñandú", "w1", "w2", "'s", "\x00"]
    fixed = ["new york city", "New  York", "as well as the", "x x x x x x x"]
    rows = [(None, "en"), ("", "en"), (" \n.", None), ("one", None)]
    for i in range(300):
        parts = [rng.choice(words if rng.random() < 0.8 else fixed) + rng.choice([" ", " ", "  ", "\t", ". ", "\n", ", "]) for _ in range(rng.randrange(40))]
        rows.append(("".join(parts), rng.choice(["en", "en", "en", "de", None])))
    return rows + rows[:50]


def test_phrases_match_a_plain_count(spark):
    rows = made_up_texts()
    docs = spark.createDataFrame([(t, g, 1) for t, g in rows], "text string, lang string, phrase int").repartition(5)
    for group_rows, top in ((1 << 20, 2000), (40, 30)):
        got = {tuple(r) for r in collocations(docs, 5, 8, top, group_rows=group_rows).collect()}
        assert got == expected(rows, 5, 8, top)
    assert len(got) > 60


def test_scores_beyond_64_bits_stay_exact(spark):
    from pyspark.sql import functions as F

    from relaykit.llm.collocations import exact

    a, n, left, right = 3 * 10**12 + 1, 7 * 10**15 + 3, 5 * 10**12 + 7, 4 * 10**12 + 9
    row = spark.createDataFrame([(a, n, left, right)], "a long, n long, l long, r long")
    score = F.call_function("div", exact(exact(F.col("a") * 1000) * exact(F.col("n"))), exact(exact(F.col("l")) * exact(F.col("r"))))
    assert row.select(score).first()[0] == 1000 * a * n // (left * right)


def test_no_frequent_phrases(spark):
    assert collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
    assert collocations(spark.createDataFrame([("a b a b", "en")], "text string, lang string")).count() == 0
