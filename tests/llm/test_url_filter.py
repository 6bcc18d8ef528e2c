import random
import re

import numpy as np
from pyspark.sql import functions as F

from parkflow.llm.url_filter import Cascade, Rule, filter_urls

RULES = [Rule("allow", "org", "/"), Rule("block", "a.org", "/x/"), Rule("block", "com", "/d"), Rule("allow", "b.com", "/d")]


def plain(url, listed):
    found = re.match(r"(?s)^.*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda m: m[0].lower(), found[1]), found[2]) if found else ("", "")
    fits = [r for r in RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fits, key=lambda r: len(r.host + r.path), default=None)
    return host, path, best and best.host + best.path, best.verdict if best else "block" if host + path in listed else "allow"


def test_equals_plain_rules_and_set_membership(spark):
    rng = random.Random(9)
    hosts = ["a.org", "www.A.org", "xa.org", "b.com", "c.com", "d.net", "É.net", ""]
    urls = [f"http://{rng.choice(hosts)}{rng.choice(['', '/', '/x/', '/d/', '/é'])}{rng.randint(0, 400)}{rng.choice(['', '?q=://', '#a/b'])}"
            for _ in range(3000)] + [None, "", "no scheme", "x://", "a\n://b.com/d", "http://a.org://z/"]
    keys = sorted({plain(u, ())[0] + plain(u, ())[1] for u in urls})
    listed = {k for k in keys if rng.random() < 0.2} | {"not/in/corpus"}
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id long, url string, verdict string")
    table = spark.createDataFrame([(k,) for k in listed] + [(None,)], "key string")
    for block in (256_000_000, 1):
        got = filter_urls(pages, table, RULES, block_bytes=block).collect()
        assert all((r.host, r.path, r.rule, r.verdict) == plain(r.url, listed) for r in got)
        assert len(got) == len(urls)
    assert filter_urls(pages, table.limit(0), []).where("verdict <> 'allow'").isEmpty()
    assert filter_urls(pages.limit(0), table, RULES).count() == 0


def test_cascade_is_exact_and_small():
    keys = np.random.default_rng(1).integers(0, 2**64, (60_000, 2), np.uint64)
    for share in (0, 600, 30_000, 60_000):
        cascade = Cascade.build(keys[:share], keys[share:])
        assert (cascade.contains(keys) == (np.arange(len(keys)) < share)).all()
        assert 64 * len(cascade.words) < 16 * share + 4096


def test_lookups_need_no_join(spark):
    pages = spark.createDataFrame([(1, "http://a.org/")], "page_id long, url string")
    plan = filter_urls(pages, pages.select(F.col("url").alias("key")), RULES)._jdf.queryExecution().toString()
    assert "Join" not in plan
