"""The whole pipeline on a small corpus with planted copies, a benchmark item and junk, all made up."""

import os
import random

import corpus_pipeline


def test_pipeline_keeps_clean_documents_only(spark, scratch_dir):
    rng = random.Random(3)
    names = {"en": "the of and with house river light".split(), "fr": "le des avec maison rivière lumière et".split()}
    draw = lambda lang, n: " ".join(rng.choice(names[lang]) + rng.choice(["", "s", "er", f"{rng.randrange(99)}"]) for _ in range(n))
    docs = [(i, draw(lang, 120), lang if i % 4 else None, "site", 0) for i, lang in enumerate(["en", "fr"] * 20)]
    item = draw("en", 30)
    near = docs[0][1].split()
    near[50] = "changed"
    docs += [(100, docs[0][1], "en", "site", 0), (101, " ".join(near), "en", "site", 0), (102, "12345 67", None, "site", 0), (103, None, None, None, None),
             (104, f"{draw('en', 40)}\n{item}\n{draw('en', 40)}", "en", "site", 0), (105, f"{docs[1][1]}\n{draw('fr', 60)}", "fr", "site", 0)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(docs, schema).write.parquet(os.path.join(scratch_dir, "documents.parquet"))
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(os.path.join(scratch_dir, "benchmark.parquet"))
    rows = corpus_pipeline.run(spark, scratch_dir).collect()
    assert sorted(r.doc_id for r in rows) == [*range(40), 105]
    assert all(r.round_trip and r.lang in names and r.n_tokens == len(r.ids) for r in rows)


def test_texts_that_share_an_id_are_documents_of_their_own(spark, scratch_dir):
    text = lambda k: " ".join(f"w{k}x{i}" for i in range(30))
    docs = [(7, text(k)) for k in range(20)] + [(3, text(0)), (7, text(1)), (None, text(2)), (None, text(30)), (9, text(4) + " more")]
    kept = corpus_pipeline.one_of_each(spark, spark.createDataFrame(docs, "doc_id long, text string"), scratch_dir).collect()
    want = {(7, text(k)) for k in range(1, 20)} | {(3, text(0)), (None, text(30))}
    assert len(kept) == len(want) and {tuple(r) for r in kept} == want


def test_columns_of_any_name_pass_through(spark, scratch_dir):
    text = lambda k: " ".join(f"w{k}x{i}" for i in range(30))
    docs = spark.createDataFrame([(k, text(k), f"r{k}", k, "x") for k in range(4)], "doc_id long, text string, row string, _row int, leaked string")
    docs.limit(0).select(docs.doc_id.alias("item_id"), "text").write.parquet(os.path.join(scratch_dir, "benchmark.parquet"))
    for _, stage in corpus_pipeline.STAGES[1:4]:
        if stage is not corpus_pipeline.new_lines:
            assert sorted(stage(spark, docs, scratch_dir).collect()) == sorted(docs.collect())


def test_a_task_encodes_or_decodes(spark, scratch_dir):
    docs = spark.createDataFrame([(1, "some words", "en", "site")], "doc_id long, text string, lang string, source string")
    tokens = corpus_pipeline.token_ids(spark, docs, scratch_dir)
    assert tokens._jdf.queryExecution().executedPlan().toString().count("MapInArrow") == 1
    assert tokens.first().round_trip
