import random
from collections import defaultdict

import pytest

from parkflow.llm.source_mix import mix_sources, share_targets


def test_targets_share_the_total():
    got = share_targets({"a": 100, "b": 10, "c": 100}, {"a": 1, "b": 2, "c": 3}, 3)
    assert got == pytest.approx({"a": 45, "b": 30, "c": 135})
    assert share_targets({"a": 5}, {"a": 0}, 3) == {"a": 0}


def test_sources_reach_their_targets(spark):
    rng = random.Random(8)
    docs = [(i, "w " * rng.randint(1, 60), rng.choice(["a", "a", "a", "b", "c", None])) for i in range(12_000)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, source string")
    got = mix_sources(frame).collect()
    assert sorted(r.doc_id for r in got) == list(range(len(docs)))
    taken, target = defaultdict(int), {}
    for r in got:
        taken[r.source] += r.copies * r.size
        target[r.source] = r.target
        assert 0 <= r.copies <= 3 and r.copies in (int(r.target / r.source_size), int(r.target / r.source_size) + 1)
    for source in target:
        assert abs(taken[source] - target[source]) <= 60
    again = mix_sources(frame.repartition(13, "text")).collect()
    assert sorted(map(str, again)) == sorted(map(str, got))


def test_copies_match_their_chance_on_average(spark):
    docs = spark.createDataFrame([(i, "w " * (1 + i % 7), "ab"[i % 2]) for i in range(400)], "doc_id long, text string, source string")
    mean = defaultdict(float)
    for seed in range(12):
        for r in mix_sources(docs, {"a": 1, "b": 3}, seed=seed).collect():
            mean[r.source, r.size] += r.copies * r.source_size / r.target / 12 / 28.6
    assert all(0.8 < v < 1.2 for v in mean.values())


def test_odd_rows(spark, odd_docs):
    got = mix_sources(odd_docs).collect()
    assert len(got) == odd_docs.count()
    assert all(r.copies == 0 for r in got if r.size == 0)
    assert mix_sources(odd_docs.limit(0)).count() == 0
