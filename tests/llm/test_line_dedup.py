import random
from collections import Counter, defaultdict

import numpy as np

from parkflow.llm.line_dedup import drop_shared_lines
from parkflow.llm.perfect_hash import PerfectHash

BLANK = " \t\n\r\x0b\f"


def line_key(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(BLANK))


def plain(docs, min_chars, min_docs):
    holders = defaultdict(set)
    for doc, text in docs:
        for line in (text or "").split("\n"):
            holders[line_key(line)].add(doc)
    out = {}
    for doc, text in docs:
        lines = (text or "").split("\n")
        keep = [x for x in lines if not (len(k := line_key(x)) >= min_chars and len(holders[k]) >= min_docs
                                         and doc != max(holders[k]))]
        out[doc] = ("\n".join(keep), len(lines), len(lines) - len(keep))
    return out


def test_equals_counting_all_lines(spark):
    rng = random.Random(3)
    pool = ["Short", "a line of text", "A LINE of text ", "é" * 9, "é" * 10, "\tother line here\r", "", "xxxxxxxxxx"]
    docs = [(i, "\n".join(rng.choice(pool) + (str(rng.randint(0, 40)) if rng.random() < 0.5 else "")
                          for _ in range(rng.randint(0, 9)))) for i in range(80)] + [(99, None)]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    for shard_keys, block in ((1_000_000, 256_000_000), (5, 1)):
        got = drop_shared_lines(frame, min_chars=10, shard_keys=shard_keys, block_bytes=block).collect()
        assert {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in got} == plain(docs, 10, 3)


def test_odd_rows(spark, odd_docs):
    out = drop_shared_lines(odd_docs, min_chars=1, dropped="score")
    assert out.columns == [*odd_docs.columns, "n_lines"]
    assert out.count() == odd_docs.count()
    assert drop_shared_lines(odd_docs.limit(0)).count() == 0


def test_perfect_hash_numbers_every_key_once():
    keys = np.unique(np.random.default_rng(0).integers(0, 2**63, 50_000).astype(np.uint64))
    index = PerfectHash.build(keys)
    assert sorted(index.find(keys).tolist()) == list(range(len(keys)))
    assert 64 * len(index.words) < 5 * len(keys)
    assert Counter(PerfectHash.build(keys[:0]).find(keys[:3]).tolist()) == {-1: 3}
