import random

from parkflow.llm.word_runs import collapse, collapse_runs, find_runs, search_texts


def plain_runs(words, min_words, min_copies):
    """All runs, by comparing the text with itself at every distance."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = None
        for i in range(len(words) - period + 1):
            if i + period < len(words) and words[i] == words[i + period]:
                start = i if start is None else start
            elif start is not None:
                if i - start >= period:
                    found.setdefault((start, i + period - start), period)
                start = None
    return sorted((s, p, n) for (s, n), p in found.items() if n >= max(min_words, min_copies * p))


def random_words(rng):
    words = [b"abc"[i:i + 1] for i in (rng.randrange(rng.choice([1, 2, 3])) for _ in range(rng.randrange(50)))]
    if len(words) > 5 and rng.random() < 0.6:
        start, period = rng.randrange(len(words)), rng.randint(1, 6)
        words[start:] = [words[start + (i - start) % period] if i - start >= period else words[i] for i in range(start, len(words))]
    return words


def test_runs_equal_a_search_at_every_distance():
    rng = random.Random(12)
    for _ in range(500):
        texts = [random_words(rng) for _ in range(rng.randint(1, 5))]
        copies = rng.choice([2, 4])
        for words, runs in zip(texts, find_runs(texts, 6, copies)):
            assert [(s, p, n) for s, n, p in runs.tolist()] == plain_runs(words, 6, copies)


def test_a_run_is_kept_once():
    words = b"so a b a b a b a b a end".split()
    [runs] = find_runs([words], 6, 4)
    assert runs.tolist() == [[1, 9, 2]]
    assert collapse(words, runs) == b"so a b end"


def test_odd_rows(spark, odd_docs):
    docs = odd_docs.withColumnRenamed("lang", "runs").withColumnRenamed("source", "_found")
    found = collapse_runs(docs.drop("_found")).collect()
    assert len(found) == odd_docs.count()
    by_text = {r["text"]: r for r in found}
    assert by_text[None]["collapsed"] == by_text[""]["collapsed"] == by_text["\n\n\n"]["collapsed"] == ""
    assert [tuple(r) for r in by_text["same words here " * 400]["runs"]] == [(0, 1200, 3)]
    assert by_text["same words here " * 400]["collapsed"] == "same words here"
    assert collapse_runs(docs.limit(0).drop("_found")).count() == 0


def test_long_texts(spark):
    docs = spark.createDataFrame([("w " * 300_000,), (" ".join(map(str, range(250_000))),)], "text string")
    assert [[tuple(x) for x in r["runs"]] for r in collapse_runs(docs).collect()] == [[(0, 300_000, 1)], []]


def test_results_leave_before_all_texts_are_read():
    read = []
    texts = (read.append(i) or b"w " * 150_000 for i in range(5))
    parts = search_texts(texts, 6, 4)
    assert next(parts).to_pylist() == [{"runs": [{"start": 0, "length": 150_000, "period": 1}], "collapsed": b"w"}]
    assert len(read) == 2
    assert sum(map(len, parts)) == 4


def test_rows_keep_their_results_across_groups(spark):
    docs = spark.range(0, 60, 1, 2).selectExpr("id", "repeat(concat('w', id, ' '), 20000) text")
    got = {r["id"]: (r["collapsed"], [tuple(x) for x in r["runs"]]) for r in collapse_runs(docs).collect()}
    assert got == {i: (f"w{i}", [(0, 20_000, 1)]) for i in range(60)}
