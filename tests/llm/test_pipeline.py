import os

import corpus_pipeline
from parkflow.llm.queries import read


def test_stages_run_in_order_and_keep_columns(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = first = read(spark, folder, "documents")
    for name, stage in corpus_pipeline.STAGES:
        before = {r.doc_id for r in docs.select("doc_id").collect()}
        docs = stage(spark, docs, folder).checkpoint()
        after = [r.doc_id for r in docs.select("doc_id").collect()]
        assert len(after) == len(set(after)) and set(after) <= before, name
        assert docs.columns[:5] == first.columns or name == corpus_pipeline.STAGES[-1][0]
    assert docs.where("copies < 1 or copies > 3 or text = ''").isEmpty()


def test_copies_and_benchmark_passages_go_and_clean_texts_stay(spark, tmp_path):
    words = [f"wort{i}" for i in range(900)]
    clean = {i: " ".join(words[90 * i:90 * i + 90]) for i in range(8)}
    # Made-up texts: plain ones, an exact copy, a passage of the benchmark, and one without letters.
    texts = clean | {20: clean[3], 21: " ".join(words[800:830]), 22: "12 34"}
    spark.createDataFrame([(1, " ".join(words[805:825]))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([(i, t, "de", "s", len(t)) for i, t in texts.items()],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).checkpoint()
    assert {r.doc_id: r.text for r in docs.collect()} == clean


def test_null_and_repeated_ids_lose_and_add_no_rows(spark):
    texts = [" ".join(f"word{i}" for i in range(90 * k, 90 * k + 90)) for k in range(5)]
    frame = lambda rows: spark.createDataFrame([(i, t, "de", "s", len(t)) for i, t in rows],
                                               "doc_id long, text string, lang string, source string, n_chars long")
    found = lambda docs: sorted(((r.doc_id, r.text) for r in docs.collect()), key=repr)
    clean = [(None, texts[0]), (None, texts[1]), (5, texts[2]), (5, texts[3]), (7, texts[4])]
    copies = [(None, texts[0]), (5, texts[3]), (5, texts[3]), (9, texts[3]), (None, texts[4])]
    assert found(corpus_pipeline.one_per_group(spark, frame(clean + copies), "")) == sorted(clean, key=repr)
    # With one source, the mix takes every row once.
    mixed = corpus_pipeline.mixed_sources(spark, frame(clean + copies), "")
    assert found(mixed) == sorted(clean + copies, key=repr)
    assert {r.copies for r in mixed.collect()} == {1}


def test_unlabelled_documents_stay(spark):
    docs = spark.createDataFrame([(1, "some words", None, "s", 10), (2, "12 34", None, None, 5), (3, None, None, "s", None)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    assert corpus_pipeline.known_language(spark, docs, "").collect() == docs.collect()


def test_columns_named_like_working_columns_come_through(spark, tmp_path):
    names = ["doc", "row", "_row", "hash", "copies", "place", "found", "score", "n_lines", "n_dropped", "_found", "_cleaned"]
    texts = [" ".join(f"word{i}" for i in range(90 * k, 90 * k + 90)) for k in range(4)]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t), *[f"{n}{i}" for n in names]) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{n} string" for n in names))
    spark.createDataFrame([(1, "no such words here")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, str(tmp_path))
        assert sorted(out.select(docs.columns).collect()) == sorted(docs.collect()), name
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0
    assert {r.copies_taken for r in out.collect()} == {1}
