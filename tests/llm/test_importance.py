import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

from parkflow.llm.importance import find_features, resample


def plain_features(text, longest, buckets):
    words = re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())
    return [crc32(b" ".join(words[i:i + n])) % buckets for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def plain_scores(docs, target, longest, buckets, seed):
    features = {i: plain_features(t, longest, buckets) for i, t in docs}
    own = Counter(b for found in features.values() for b in found)
    wanted = Counter(b for t in target for b in plain_features(t, longest, buckets))
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * (own.total() + buckets) / ((own[b] + 1) * (wanted.total() + buckets))))
            for b in range(buckets)]
    out = {}
    for i, found in features.items():
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        share = (int(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        out[i] = len(found), weight, weight + math.floor(-1000 * math.log(-math.log(share)))
    return out


def test_features_do_not_cross_texts():
    texts = [b"One two", b"", b"-", b"three", b"four FIVE six."]
    words, owner, bucket = find_features(texts, 3, 1000)
    assert words.tolist() == [2, 0, 0, 1, 3]
    for i, text in enumerate(texts):
        assert sorted(bucket[owner == i]) == sorted(plain_features(text.decode(), 3, 1000))


def test_draw_equals_a_plain_count(spark):
    rng = random.Random(13)
    docs = [(i, None if i == 7 else " ".join(rng.choice(["Ride", "queue,", "été", "food-stall", "x9"]) for _ in range(rng.randrange(60)))) for i in range(200)]
    target = ["ride queue ride", "été", None]
    drawn = resample(spark.createDataFrame(docs, "doc_id long, text string").repartition(5), spark.createDataFrame([(t,) for t in target], "text string"),
                     longest=2, buckets=50, percent=25, seed=5).collect()
    expected = plain_scores(docs, target, 2, 50, 5)
    assert {r["doc_id"]: (r["n_features"], r["weight"], r["score"]) for r in drawn} == expected
    enough = sorted((r for r in drawn if r["n_words"] >= 20), key=lambda r: (-r["score"], r["doc_id"]))
    assert [r["rank"] for r in enough[:len(enough) // 4]] == [*range(1, len(enough) // 4 + 1)]
    assert sum(r["rank"] is not None for r in drawn) == len(enough) // 4


def test_documents_like_the_target_are_preferred(spark):
    docs = spark.createDataFrame([(i, ("sun sea sand " if i % 4 else "proof of a lemma ") * 10) for i in range(400)], "doc_id long, text string")
    drawn = resample(docs, spark.createDataFrame([("a proof of the lemma",)] * 100, "text string")).where("rank is not null").collect()
    assert len(drawn) == 40 and sum(r["doc_id"] % 4 == 0 for r in drawn) > 30


def test_odd_rows(spark, odd_docs):
    target = odd_docs.select("text")
    drawn = resample(odd_docs, target, percent=100).collect()
    assert len(drawn) == odd_docs.count()
    assert sorted(r["rank"] for r in drawn if r["rank"]) == [*range(1, sum(r["n_words"] >= 20 for r in drawn) + 1)]
    assert resample(odd_docs.limit(0), target).count() == 0
    assert resample(odd_docs, target.limit(0)).count() == len(drawn)
