"""Near-duplicate texts and vectors against brute force, and repeated passages."""

import math
import random
import re

import numpy as np
import pyarrow as pa

from relaykit.llm.embedding_links import linked_vectors, traversal
from relaykit.llm.line_chunks import without_repeated_chunks
from relaykit.llm.near_duplicates import near_duplicates


def smallest_reached(ids, linked):
    found = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(found[a], found[b])
            changed |= found[a] != low or found[b] != low
            found[a] = found[b] = low
    return found


def shingles(text, size):
    words = re.findall("[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} or ({tuple(words)} if words else set())


def test_text_groups_match_brute_force(spark):
    rng = random.Random(1)
    vocabulary = [f"w{i}" for i in range(300)]
    texts = [None, "", " \n", "one", "ONE", "two words"]
    for _ in range(12):
        base = rng.choices(vocabulary, k=rng.choice([40, 120]))
        for edits in (0, 0, 1, 2, 4, 6, 9):
            copy = base[:]
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(" ".join(copy))
    rows = list(enumerate(texts))
    rng.shuffle(rows)
    sets = {i: shingles(t, 3) for i, t in rows}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] & sets[b]
             and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    expected = smallest_reached(sets, links)
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, component_id string")
    got = near_duplicates(docs, shingle_words=3, percent=85).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == expected
    assert all(r["n_shingles"] == len(sets[r["doc_id"]]) and r["kept"] == (r["doc_id"] == r["component_id"]) for r in got)


def test_no_texts(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_vector_links_match_brute_force(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(60, 16))
    near = base[:30] + rng.normal(size=(30, 16)) * 0.2
    rows = [v.tolist() for v in np.concatenate((base, near, base[:5], base[:5] * 3))]
    cosines = (u := np.array(rows) / np.linalg.norm(rows, axis=1, keepdims=True)) @ u.T
    links = [(a, b) for a in range(len(rows)) for b in range(a) if cosines[a, b] >= 0.95]
    expected = smallest_reached(range(len(rows)), links)
    odd = [None, [], [0.0] * 16, [math.nan] * 16, [math.inf] + [1.0] * 15, [None] * 16]
    table = spark.createDataFrame(list(enumerate(rows + odd)), "vec_id long, embedding array<double>")
    got = {r["vec_id"]: r for r in linked_vectors(table).collect()}
    assert {i: got[i]["component_id"] for i in expected} == expected
    assert all(got[i]["n_links"] == sum(i in pair for pair in links) for i in expected)
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i in range(len(rows), len(rows) + len(odd)))


def test_links_count_at_both_ends(spark):
    """A made-up grid with few visits, where many links are found from one end only."""
    from relaykit.llm import embedding_links as E

    rng = np.random.default_rng(5)
    vectors = E.unit(np.repeat(rng.normal(size=(40, 8)), 8, 0) + rng.normal(size=(320, 8)) * 0.15)
    grid = E.Grid(vectors, len(vectors) * 50, 0.95)
    grid.visits = 3
    cells, near = grid.cells(vectors), vectors @ vectors.T >= 0.95
    found = {(a, b) for a in range(320) for b in range(320) if a != b and near[a, b] and cells[b][0] in cells[a]}
    assert any((b, a) not in found for a, b in found)
    counts = np.zeros(320, int)
    for cell in {c[0] for c in cells}:
        rows = [(i, cells[i][0], True, []) for i in range(320) if cell in cells[i]] + [(i, cell, False, cells[i]) for i in range(320) if cells[i][0] == cell]
        part = pa.table({"id": [r[0] for r in rows], "copies": [1] * len(rows), "vector": [vectors[r[0]].tobytes() for r in rows], "seeks": [r[2] for r in rows],
                         "home": [r[1] for r in rows], "visits": pa.array([r[3] for r in rows], pa.list_(pa.int64()))})
        out = E._linked(0.95)(part)
        np.add.at(counts, out["id"].to_numpy(), out["n"].to_numpy())
    assert counts.tolist() == [len({b for a, b in found if a == i} | {a for a, b in found if b == i}) for i in range(320)]


def test_cells_come_nearest_first():
    first, second = np.array([3.0, 1.0, 2.0]), np.array([5.0, 0.0])
    sums = [first[i] + second[j] for i, j in traversal(first, second)]
    assert sums == sorted(sums) and len(sums) == 6


def test_repeated_passages_stay_once(spark):
    passage = " ".join(f"p{i}" for i in range(60))
    block = "\n".join(f"line {i} of a block" for i in range(12))
    rows = [(1, f"first\n{passage}\nend"), (2, f"other\n{passage}\nlast"), (3, f"x\n{block}"), (4, f"y\nz\n{block}"), (5, None), (6, "first"), (7, "")]
    got = {r["doc_id"]: r for r in without_repeated_chunks(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    texts = dict(rows)
    assert all(got[i]["text"] == texts[i] and got[i]["removed_chunks"] == 0 for i in (1, 3, 5, 6, 7))
    assert got[2]["text"] == "other\nlast"
    assert got[4]["text"].startswith("y\nz") and len(got[4]["text"]) < len(texts[4]) / 2


def test_short_passages_go_whatever_stands_around_them(spark):
    rng = random.Random(3)
    rows, left = [], {}
    for n_lines in (2, 3, 4, 5, 6):
        for sizes in ([60 // n_lines + 1] * n_lines, [45] + [8] * (n_lines - 1), [8] * (n_lines - 1) + [45]):
            passage = "\n".join(" ".join(f"p{rng.random()}" for _ in range(size)) for size in sizes)
            for copy in range(3):
                above, below = (f"{side} {rng.random()}" for side in ("above", "below"))
                left[len(rows)] = f"{above}\n{passage}\n{below}" if copy == 0 else f"{above}\n{below}"
                rows.append((len(rows), f"{above}\n{passage}\n{below}"))
    got = {r["doc_id"]: r for r in without_repeated_chunks(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    wrong = [i for i in left if got[i]["text"] != left[i]]
    assert not wrong and all(got[i]["removed_chunks"] == (i % 3 > 0) for i in left)


def test_a_text_that_repeats_a_line_keeps_one_passage_of_it(spark):
    line = "ten words that this text says again and again here"
    docs = spark.createDataFrame([(1, "\n".join([line] * 20 + ["", "end"]))], "doc_id long, text string")
    assert without_repeated_chunks(docs).first()["text"].count(line) == 5


def test_short_lines_stay_however_often_they_repeat(spark):
    rng = random.Random(6)
    said = lambda: " ".join(f"w{rng.random()}" for _ in range(9))
    headings = ["Introduction", "Further reading", "How to take part"]
    texts = [f"{said()}\n\n{rng.choice(headings)}\n\n{said()}\n  }}\n}}\n\n{said()}" for _ in range(60)]
    got = without_repeated_chunks(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["text"] for r in got} == dict(enumerate(texts))


def passages_removed(texts, words):
    """Texts without any line of a passage of ``words`` words, as few lines as make it full, that came before."""
    lines = [[line.rstrip() for line in re.split(r"\n(?=\s*\S)", t)] for t in texts]
    places = {}
    for d, own in enumerate(lines):
        for i in range(len(own)):
            for j in range(i + 1, len(own) + 1):
                part = own[i:j]
                sizes = [len(line.split()) for line in part]
                if sum(sizes) >= words and (sum(sizes[:-1]) < words or sum(sizes[1:]) < words):
                    places.setdefault(tuple(part), []).append((d, i))
    gone = {(d, i + k) for part, at in places.items() for d, i in at for k in range(len(part)) if d != at[0][0] or i >= at[0][1] + len(part)}
    return [[line for i, line in enumerate(own) if (d, i) not in gone] for d, own in enumerate(lines)]


def test_passages_match_a_plain_search(spark):
    rng = random.Random(12)
    common = [" ".join(f"c{i}-{k}" for k in range(rng.choice([3, 9, 20, 55]))) for i in range(8)]
    texts = []
    for i in range(60):
        own = [f"own {rng.random()}" if rng.random() < 0.3 else rng.choice(common) for _ in range(rng.randrange(1, 12))]
        texts.append("\n".join(line + rng.choice(["", "", "\n", " "]) for line in own))
    wanted = passages_removed(texts, 50)
    got = {r["doc_id"]: r["text"] for r in without_repeated_chunks(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    left = lambda text: [line.strip() for line in text.split("\n") if line.strip()]
    for i, lines in enumerate(wanted):  # chunks of fewer words may go as well
        assert not set(left(got[i])) - set(lines)
        assert all(len(line.split()) < 50 or line in left(got[i]) for line in lines)
    everywhere = {line for text in texts for line in left(text)}
    assert everywhere == {line for text in got.values() for line in left(text)}


def test_long_texts_of_single_words_are_quick(spark):
    text = "\n".join(f"w{i}" for i in range(30_000))
    got = without_repeated_chunks(spark.createDataFrame([(1, text), (2, text + "\nend")], "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["text"] for r in got} == {1: text, 2: "end"}


def test_no_texts_to_cut(spark):
    assert without_repeated_chunks(spark.createDataFrame([], "doc_id long, text string")).count() == 0
