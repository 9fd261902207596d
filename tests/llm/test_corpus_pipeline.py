"""The corpus pipeline on small documents made up for the test."""

import random

import corpus_pipeline


def prose(rng, n=60):
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(3, 7))) for _ in range(n))


def test_stages_keep_clean_documents(spark, work_dir):
    rng = random.Random(4)
    clean = [prose(rng) for _ in range(12)]
    leak = prose(rng) + " token = 0123456789abcdef0123456789abcdef"
    texts = [*clean, clean[0], clean[1] + " more", None, "", "too short", "same words again and again " * 30, leak]
    columns = "doc_id long, text string, lang string, source string, n_chars long"
    docs = spark.createDataFrame([(k, t, "en", f"s{k % 2}", len(t or "")) for k, t in enumerate(texts)], columns)
    seen = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, work_dir)
        assert docs.schema == spark.createDataFrame([], columns).schema
        docs.write.parquet(f"{work_dir}/{len(seen)}")
        docs = spark.read.parquet(f"{work_dir}/{len(seen)}")
        seen[name] = docs.collect()
    assert {r.doc_id for r in seen["quality rules"]} == {*range(14), 18}
    assert {r.doc_id for r in seen["near duplicates"]} == {*range(12), 18}
    assert next(r.text for r in seen["secrets"] if r.doc_id == 18).endswith(" [SECRET]")
    assert all(r.text == clean[r.doc_id] for r in seen["secrets"] if r.doc_id < 12)
    assert seen["source mix"]


def test_run_returns_every_piece(spark, work_dir):
    rng = random.Random(6)
    rows = [(k, prose(rng), "en", "s", 0) for k in range(30)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{work_dir}/documents.parquet")
    pieces = corpus_pipeline.run(spark, work_dir)
    assert {r.doc_id for r in pieces.collect()} == set(range(30))
