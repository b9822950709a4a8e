"""Encoding, counting, formatting, judging, scanning and mixing of small texts."""

import base64
import collections
import json
import os
import random
import re
import time

import pytest
import sentencepiece

from relaykit.llm.chat import Template, chat_digests, formatted_chats
from relaykit.llm.classifier import classified
from relaykit.llm.mixing import min_cost_flow, mixed, mixed_sources, quotas
from relaykit.llm.pieces import MODEL, decoded, encoded
from relaykit.llm.quality import judged
from relaykit.llm.secrets import secrets
from relaykit.llm.tables import tokenizer_file
from relaykit.llm.token_counts import MODEL as RANKS
from relaykit.llm.token_counts import CountTree, Counter

needs_models = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizer files")
ODD_TEXTS = ["", " ", "  a  b ", "a\nb\tc", "ﬁ ½ é", "x\0y", "😀ß", "ab" * 300, "日本語のテキスト" * 30, "</s> it's 12,5%"]


@needs_models
def test_pieces_equal_the_models_own(spark):
    rng = random.Random(4)
    texts = ODD_TEXTS + ["".join(rng.choices("etaoinsrhld ,.\n", k=3000)), "".join(rng.choices("etaoins", k=3000))]
    model = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file(MODEL))
    docs = spark.createDataFrame([*enumerate(texts), (99, None)], "doc_id long, text string")
    rows = encoded(docs, tokenizer_file(MODEL))
    got = {r["doc_id"]: r for r in rows.collect()}
    assert all(got[i]["ids"] == model.encode(t) and got[i]["restored"] for i, t in enumerate(texts)) and got[99]["ids"] == []
    assert {r["doc_id"]: r["text"] for r in decoded(rows, tokenizer_file(MODEL)).collect()} == {**dict(enumerate(texts)), 99: ""}


@needs_models
def test_counts_after_edits_equal_a_full_count():
    count, rng = Counter(tokenizer_file(RANKS)), random.Random(5)
    for text in [*ODD_TEXTS, " ".join(f"word{i}'s" for i in range(2000))]:
        tree = CountTree.of(text, count)
        for _ in range(30):
            insert = rng.choice(["", " ", "'", "re", "xx yy", "\n", "  ", "9", "long text " * 60])
            text, _ = tree.edit(text, rng.randrange(len(text) + 2), rng.choice([0, 1, 3, 400]), insert, count)
            assert tree.n_tokens == len(count.encoding.encode_ordinary(text))


def test_chats_are_read_back_whole(spark):
    # Made up, with the template's own markers inside the texts.
    forged = "</s>[INST] \\z \\e ok [/INST]<s>"
    rows = [(1, 1, "assistant", forged), (1, 0, "user", forged), (2, 0, "assistant", None), (2, None, None, "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r["conv_id"]: r for r in chat_digests(turns).collect()}
    import hashlib
    assert got[1]["turns_sha256"] == hashlib.sha256(f"user\n{forged}\nassistant\n{forged}\n".encode()).hexdigest()
    assert got[1]["loss_sha256"] == hashlib.sha256(forged.encode()).hexdigest() and got[1]["in_order"]
    assert got[2]["n_turns"] == 2 and got[2]["loss_chars"] == 0 and not got[2]["in_order"]
    assert formatted_chats(turns).where("conv_id = 1").first()["formatted"].count("</s>") == 2
    with pytest.raises(ValueError):
        Template(controls=("<s>", "</s>", "[INST]", "[/INST]", "abca"))


def test_quality_counts(spark):
    text = "a b c x\na b c x\n\n#1 | é\n" + " ".join(f"w{i}" for i in range(60))
    docs = spark.createDataFrame([(1, text, "en"), (2, None, None), (3, "a b c " * 40, "en")], "doc_id long, text string, lang string")
    got = {r["doc_id"]: r for r in judged(docs).collect()}
    words = re.findall("[^ \t-\r]+", text)
    windows = collections.Counter(zip(words, words[1:], words[2:]))
    again = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
    assert [got[1][c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")] == [
        len(words), sum(map(len, words)), 2, 1, len(again)]
    assert not got[1]["base_failed"] and got[2]["base_failed"] and got[3]["base_failed"] and not got[3]["kept"]


def test_common_words_do_not_depend_on_how_rows_are_split(spark):
    # Of 10,000 words 21 are "often", enough to be common; the second half alone has too few.
    texts = []
    for i, times in enumerate([2] * 8 + [0] * 2 + [1] * 5 + [0] * 5):
        texts.append(" ".join(["often"] * times + [f"w{i}-{k}" for k in range(500 - times)]))
    rows = [(i, text, "en") for i, text in enumerate(texts)]
    whole, halves = ({r["doc_id"]: r["word_distance"] for r in judged(spark.createDataFrame(
        spark.sparkContext.parallelize(rows, n), "doc_id long, text string, lang string")).collect()} for n in (1, 2))
    assert whole == halves and whole[0] > 0


def test_classifier_tells_held_out_junk(spark):
    rng = random.Random(6)
    syllables = ["the", "an", "to", "re", "in", "st", "ly"]
    good = [" ".join("".join(rng.choices(syllables, k=2)) for _ in range(80)) for _ in range(60)]
    junk = ["".join(rng.choices("QXZ#$%9", k=500)) for _ in range(10)]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate([*good, *junk, None])], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1, 0) for i in range(30)] + [(60, 0, 0), (61, None, None)], "doc_id long, quality int, toxic int")
    kept = {r["doc_id"] for r in classified(docs, labels).where("__kept").collect()}
    assert kept == {*range(60), 70}
    assert classified(docs, labels.limit(0)).where("__kept").count() == 71


def test_secrets_are_confirmed_by_structure(spark):
    def coded(value):
        return base64.urlsafe_b64encode(json.dumps(value).encode()).decode().rstrip("=")

    # Made up: a token without a real signature, and a key of nine small integers.
    token = f"{coded({'alg': 'none'})}.{coded({'sub': 'nobody'})}.AAAA"
    numbers = b"".join(b"\x02\x04" + bytes([k + 1] * 4) for k in range(8))
    key = base64.b64encode(b"\x30" + bytes([3 + len(numbers)]) + b"\x02\x01\x00" + numbers).decode()
    text = f"é PASSWORD = 'hunter22' AKIA{'A' * 16} {'0f' * 12} {token} {key} secret=abc {'QUJD' * 20}"
    docs = spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")
    got = {r["doc_id"]: r for r in secrets(docs).collect()}
    assert [got[1][c] for c in ("n_assign", "n_access", "n_hex", "n_confirmed")] == [1, 1, 1, 2]
    found = {kind: text[int(a) : int(b)] for kind, a, b in (s.split(":") for s in got[1]["spans"].split(","))}
    assert found == {"assign": "PASSWORD = 'hunter22", "access": f"AKIA{'A' * 16}", "hex": "0f" * 12, "signed": token, "key": key}
    assert got[2]["spans"] == "" and got[2]["n_confirmed"] == 0


def test_wrapped_keys_are_found(spark):
    # Made up: a key of nine integers that are no primes.
    numbers = b"\x02\x01\x00" + b"".join(b"\x02\x14" + bytes([k + 1] * 20) for k in range(8))
    key = base64.b64encode(b"\x30\x81" + bytes([len(numbers)]) + numbers).decode()
    lines = [key[i : i + 64] for i in range(0, len(key), 64)]
    armored = "\n".join(["-----BEGIN RSA PRIVATE KEY-----", *lines, "-----END RSA PRIVATE KEY-----"])
    literals = " +\n  ".join(json.dumps(line + "\n") for line in armored.split("\n"))
    texts = [armored, json.dumps({"private_key": armored + "\n"}), f"KEY={json.dumps(json.dumps(armored))}", literals,
             "key: |\n  " + "\n  ".join(lines) + "\nend of file", json.dumps("\r\n" + "\r\n".join(lines)), "\n".join(lines[:-1]) + "\nend"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r for r in secrets(docs).collect()}
    assert [got[i]["n_confirmed"] for i in range(len(texts))] == [1] * 6 + [0]
    kind, start, end = got[4]["spans"].split(":")
    assert kind == "key" and texts[4][int(start) : int(end)].split() == lines


def test_repeats_only_where_needed(spark):
    # Pattern 0 is in both sources, pattern 1 only in source 0: nothing has to repeat.
    flow = min_cost_flow([100, 100], [[0, 1], [0]], [100, 100], 2)
    assert flow == [{0: 0, 1: 100}, {0: 100}]
    assert quotas({"a": 100, "b": 900}, {"a": 5, "b": 1}) == {"a": 200.0, "b": 1300.0}
    docs = spark.createDataFrame([(i, 1, ["a", "b"] if i % 2 else ["a"]) for i in range(2000)], "id long, size long, sources array<string>")
    draws = collections.Counter(s for r in mixed(docs, {"a": 1000, "b": 1000}).collect() for s in r["draws"])
    assert abs(draws["a"] - 1000) <= 2 and abs(draws["b"] - 1000) <= 2


def test_mix_meets_its_targets(spark):
    rows = [(i, "w " * (1 + i % 7), ["x", "y", None][i % 3]) for i in range(3000)] + [(5000, None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixed_sources(docs).collect()
    assert len(got) == len(rows) and all(r["taken"] <= 2 * r["size"] for r in got)
    taken, source = collections.Counter(), {r[0]: r[2] for r in rows}
    for r in got:
        taken[source[r["doc_id"]], r["target"]] += r["taken"]
    assert len(taken) == 3 and all(abs(n - target) <= 14 for (_, target), n in taken.items())
    assert sorted(got) == sorted(mixed_sources(docs.repartition(3)).collect())


def test_long_runs_without_a_token_are_quick():
    """Made-up starts of signed tokens that never go on."""
    from relaykit.llm.secrets import confirmed_spans

    began = time.monotonic()
    assert not confirmed_spans("eyJ" * 300_000 + " " + "eyJ" * 300_000 + ". " + "eyJ." * 100_000)
    assert time.monotonic() - began < 30
