"""The corpus pipeline's stages, one after another, on made-up documents."""

import random

import corpus_pipeline


def test_stages_keep_columns_and_drop_what_they_should(spark, tmp_path):
    rng = random.Random(4)
    vocabulary = [f"word{i}" for i in range(400)]
    said = lambda n: " ".join(rng.choices(vocabulary, k=n))
    passage = said(60)
    texts = [said(150) for _ in range(40)]
    texts += [texts[0], texts[1] + " end", f"{said(120)}\n{passage}\n{said(90)}", f"{said(120)}\n{passage}\n{said(90)}"]
    rows = [(i, t, "en", f"s{i % 2}", len(t)) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(40)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    columns, kept = docs.columns, []
    for i, (name, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{i}")
        docs = spark.read.parquet(f"{tmp_path}/{i}")
        assert docs.columns == columns, name
        kept.append({r["doc_id"]: r["text"] for r in docs.collect()})
    good, cut, single, mixed = kept
    assert set(good) >= set(range(40))
    assert set(cut) <= set(good) and sum(passage in t for t in cut.values()) <= 1
    assert 40 not in single and 41 not in single and set(range(40)) <= set(single)
    assert set(mixed) <= set(single) and all(mixed[i] == single[i] for i in mixed)


def test_texts_of_unknown_words_go(spark, tmp_path):
    """Made-up words that differ from the trusted ones only in their digits."""
    rng = random.Random(8)
    known, unknown = [f"word{i}" for i in range(100, 400)], [f"word{i}" for i in range(500, 900)]
    texts = [" ".join(rng.choices(known, k=150)) for _ in range(60)] + [" ".join(rng.choices(unknown, k=150)) for _ in range(5)]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    spark.createDataFrame([(i, 1, 0) for i in range(50)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    kept = {r["doc_id"] for r in corpus_pipeline.keep_good_texts(spark, docs, str(tmp_path)).collect()}
    assert kept == set(range(60))
