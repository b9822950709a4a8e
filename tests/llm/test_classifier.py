"""The word model against a plain implementation."""

import random
from collections import Counter, defaultdict
from math import log

import pytest

from relaykit.llm import classifier


def discounts(counts):
    times = Counter(counts)
    y = times[1] / max(1, times[1] + 2 * times[2])
    values = [k - (k + 1) * y * times[k + 1] / max(1, times[k]) for k in (1, 2, 3)]
    return [v if 0 < v < k else k / 2 for k, v in enumerate(values, 1)]


def plain_model(texts):
    """The probability of a word after another one."""
    pairs = Counter(p for t in texts for w in [["<", *t.split(), ">"]] for p in zip(w, w[1:]))
    off, all_, saved, follows = discounts(pairs.values()), Counter(), Counter(), defaultdict(int)
    for (u, v), n in pairs.items():
        all_[u] += n
        saved[u] += 1 if n == 1 else off[min(n, 3) - 1]
        follows[v] += 1
    known, less = {w for w, n in all_.items() if n > 1} | {"<", ">"}, discounts(follows.values())
    less = {w: min(n, less[min(n, 3) - 1]) if w in known else n for w, n in follows.items()}
    new = sum(less.values()) / len(pairs) / (len({*all_, *follows}) + 1)

    def chance(u, v):
        alone = (follows[v] - less[v]) / len(pairs) + new if v in known else new
        rest = saved[u] / all_[u] if u in known and u != ">" else 1
        n = pairs[u, v]
        return rest * alone + ((n - off[min(n, 3) - 1]) / all_[u] if n > 1 else 0)

    return chance


@pytest.mark.parametrize("near", [classifier.NEAR, 20])
def test_perplexity_matches_a_plain_model(spark, monkeypatch, near):
    monkeypatch.setattr(classifier, "NEAR", near)
    rng = random.Random(5)
    words = [f"wörd{i}" for i in range(300)]
    made = [" ".join(rng.choices(words, [1 / (i + 1) for i in range(300)], k=rng.randrange(20, 90))) for _ in range(80)]
    studied, texts = made[:40], [*made, "x" * 200, "wörd0 " * 40]
    model, new = classifier.trained(spark.createDataFrame([(t,) for t in studied], "text string").repartition(3))
    docs = spark.createDataFrame(list(enumerate(texts)), "key long, text string")
    got = {r["key"]: r["surprise"] for r in classifier.scored(docs, model, new).collect()}
    chance = plain_model(studied)
    for i, text in enumerate(texts):
        w = ["<", *text.split(), ">"]
        if len(text) >= classifier.LEAST_SYMBOLS:
            assert got[i] == pytest.approx(-sum(log(chance(u, v)) for u, v in zip(w, w[1:])) / (len(w) - 1), rel=1e-5)
    assert model.where("gram < 0 or gram >= 4294967296").count() > 50  # pairs


def test_rare_words_are_joined_however_small_the_corpus(spark, monkeypatch):
    monkeypatch.setattr(classifier, "NEAR", 1000)
    rng = random.Random(6)
    texts = [" ".join(rng.choices([f"w{i}" for i in range(100)], [1 / (i + 1) for i in range(100)], k=100)) for _ in range(50)]
    model, _ = classifier.trained(spark.createDataFrame([(t,) for t in texts], "text string"))
    counts = Counter(p for t in texts for w in [["<", *t.split(), ">"]] for p in [*w, *zip(w, w[1:])])
    words = sum(n for p, n in counts.items() if n > 1 and isinstance(p, str))
    often, grams, _ = classifier._nearest(model)
    assert len(grams) - 1 == sum(n * 1000 > words for n in counts.values() if n > 1) < model.count()
    assert model.where(~often).count() == model.count() - len(grams) + 1
