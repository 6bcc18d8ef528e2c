import random
from collections import Counter

import pytest

from parkflow.llm import repeated_text
from parkflow.llm.repeated_text import cut_pieces, drop_repeats
from parkflow.llm.run_index import RunIndex


def plain(texts, length):
    """Remaining bytes and number of removed runs, from a table of every string and its starts."""
    starts = {}
    for i, text in enumerate(texts):
        for p in range(len(text) - length + 1):
            starts.setdefault(text[p:p + length], []).append((i, p))
    gone = [[False] * len(t) for t in texts]
    for places in starts.values():
        for i, p in places if len(places) > 1 else ():
            gone[i][p:p + length] = [True] * length
    return [(bytes(b for b, g in zip(t, own) if not g), sum(g and (not k or not own[k - 1]) for k, g in enumerate(own)))
            for t, own in zip(texts, gone)]


@pytest.mark.parametrize("most", [1000, 2])
def test_equals_comparing_all_strings(spark, monkeypatch, most):
    monkeypatch.setattr(repeated_text, "MOST_PIECES", most)
    rng = random.Random(13)
    text = lambda n: "".join(rng.choice("abcdé \n") for _ in range(n))
    common, passages = text(45), [text(rng.randint(30, 300)) for _ in range(8)]
    docs = [None, "", text(39), "a" * 300, "ab" * 90, "ab" * 90, common, common]
    for _ in range(150):
        parts = [rng.choice([common, rng.choice(passages), rng.choice(passages)[10:90], text(rng.randint(0, 80))])
                 for _ in range(rng.randint(1, 5))]
        docs.append("".join(parts))
    frame = spark.createDataFrame([(i, t, "x") for i, t in enumerate(docs)], "doc_id long, text string, kept string")
    want = plain([(t or "").encode() for t in docs], 40)
    got = {r.doc_id: r for r in drop_repeats(frame.repartition(6), length=40).collect()}
    assert len(got) == len(docs)
    for i, (kept, runs) in enumerate(want):
        r = got[i]
        assert (bytes(r.kept), r.n_spans) == (kept, runs), docs[i]
        assert r.n_bytes == len((docs[i] or "").encode()) == r.n_removed + len(kept)


def test_odd_rows(spark, odd_docs):
    got = drop_repeats(odd_docs).collect()
    assert len(got) == odd_docs.count()
    assert {r.doc_id for r in got if r.n_removed} == {6, 7, 8}
    assert drop_repeats(odd_docs.limit(0)).count() == 0


def test_match_lengths_equal_plain_comparison():
    rng = random.Random(14)
    for _ in range(60):
        strings = [bytes(rng.choice(b"ab\x00") for _ in range(rng.randint(0, 12))) for _ in range(rng.randint(1, 5))]
        suffixes = [(i, s[p:]) for i, s in enumerate(strings) for p in range(len(s) + 1)]
        shared = lambda a, b: next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
        want = [max([0, *(shared(a, b) for j, (_, b) in enumerate(suffixes) if i != j)]) for i, (_, a) in enumerate(suffixes)]
        assert RunIndex(strings).matches().tolist() == want


def test_pieces_hold_every_string_once():
    text = random.Random(15).randbytes(5000)
    places = [piece[2:4] for piece in cut_pieces(text, 400)]
    assert sorted(p for a, b in places for p in range(a, b - 399)) == list(range(len(text) - 399))


def test_passages_in_many_surroundings_are_compared_in_small_groups(spark, monkeypatch):
    rng = random.Random(16)
    text = lambda n: "".join(rng.choice("abcdefgh \n") for _ in range(n))
    short, long = text(95), text(130)
    docs = [text(rng.randint(70, 90)) + rng.choice([short, long, "-" * 120]) + text(80) for _ in range(4000)]
    compare = repeated_text.repeats_in

    def compare_few(batches, length):
        batches = list(batches)
        assert max(Counter(p for b in batches for p in b.column(0).to_pylist()).values(), default=0) <= 1000
        yield from compare(iter(batches), length)

    monkeypatch.setattr(repeated_text, "repeats_in", compare_few)
    frame = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")
    got = {r.doc_id: (bytes(r.kept), r.n_spans) for r in drop_repeats(frame.repartition(6), length=100).collect()}
    assert [got[i] for i in range(len(docs))] == plain([t.encode() for t in docs], 100)
