import random

import numpy as np
import xxhash
from parkflow.llm.components import connect
from parkflow.llm.simhash import near_duplicates, near_links, simhash


def plain_simhash(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(nodes, near):
    group = {n: n for n in nodes}
    for _ in nodes:
        for a in nodes:
            for b in nodes:
                if near(a, b):
                    group[a] = group[b] = min(group[a], group[b])
    return group


def test_fingerprint():
    rng = random.Random(4)
    for n in (0, 1, 2, 3, 4, 50, 300):
        text = " ".join(rng.choice(["Éa", "b", "CC", "dd\n"]) for _ in range(n))
        assert simhash(text.encode(), 3) == plain_simhash(text)


def test_links_connect_exactly_the_near_fingerprints(spark):
    rng = random.Random(6)
    prints = {0}
    for _ in range(40):
        centre = rng.getrandbits(64)
        for _ in range(rng.randint(1, 4)):
            prints.add(centre)
            for _ in range(rng.randint(1, 5)):
                centre ^= 1 << rng.randrange(64)
    signed = np.array(sorted(prints), np.uint64).view(np.int64).tolist()
    links = near_links(spark.createDataFrame([(p,) for p in signed], "print long"), 3)
    got = {r.node: r.root for r in connect(links).collect()}
    want = plain_groups(signed, lambda a, b: ((a ^ b) & (2**64 - 1)).bit_count() <= 3)
    assert {n: got.get(n, n) for n in signed} == want


def test_components_of_a_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, 100 + i) for i in range(1, 50)] + [(7, 7)]
    got = {r.node: r.root for r in connect(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(31), 0), **dict.fromkeys(range(100, 150), 100)}


def test_odd_rows(spark, odd_docs):
    got = near_duplicates(odd_docs).collect()
    assert len(got) == odd_docs.count()
    assert {r.component_id for r in got if r.fingerprint == "0" * 16} == {0}
    assert len({r.component_id for r in got if r.doc_id in (7, 8)}) == 1
    assert near_duplicates(odd_docs.limit(0)).count() == 0
