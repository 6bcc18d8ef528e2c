import random
import re

from parkflow.llm import decontamination as dec


def words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def plain(text, items, window):
    """Hit words and items by comparing every stretch of the text with every window."""
    doc, hit, names = words(text), set(), set()
    for name, item in items:
        item = words(item)
        size = min(window, len(item))
        for i in range(len(item) - size + 1 if size else 0):
            for j in range(len(doc) - size + 1):
                if doc[j:j + size] == item[i:i + size]:
                    hit |= set(range(j, j + size))
                    names.add(name)
    return len(doc), len(hit), sorted(names)


def test_equals_comparing_all_windows(spark):
    rng = random.Random(5)
    text = lambda n, letters="abc": " ".join(rng.choice(letters) for _ in range(n))
    items = [(f"{i}", text(rng.randint(0, 12))) for i in range(12)] + [("x", None), ("y", "!!"), ("0", text(9)), ("É", "É b, C")]
    docs = [(i, text(rng.randint(0, 60), "abcd")) for i in range(120)] + [(900, None), (901, "É B c é b c"), (902, "A-b.C a b")]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id string, text string")
    for limit in (4_000_000, 40):
        got = dec.find_contamination(frame, bench, window=5, block_bytes=limit).collect()
        for r in got:
            assert (r.found.words, r.found.hits, r.found["items"]) == plain(r.text, [x for x in items if x[1]], 5), r.text


def test_drops_covered_texts_and_cuts_long_spans(spark):
    item = " ".join(f"w{i}" for i in range(20))
    filler = " ".join(f"f{i}" for i in range(600))
    docs = spark.createDataFrame([(1, item + " x"), (2, f"Start: {filler}, {item}! End."), (3, filler)], "doc_id long, text string")
    bench = spark.createDataFrame([("a", item)], "item_id string, text string")
    assert {r.doc_id for r in dec.decontaminate(docs, bench).collect()} == {2, 3}
    cut = {r.doc_id: r.text for r in dec.decontaminate(docs, bench, longest=13).collect()}
    assert cut == {2: f"Start: {filler}, ! End.", 3: filler}


def test_odd_rows(spark, odd_docs):
    bench = spark.createDataFrame([(None, "same words here"), ("b", None)], "item_id string, text string")
    out = dec.find_contamination(odd_docs, bench)
    assert out.count() == odd_docs.count()
    assert sum(r.found.hits > 0 for r in out.collect()) == 2
    assert dec.decontaminate(odd_docs, bench).columns == odd_docs.columns
    assert dec.decontaminate(odd_docs, bench.limit(0)).count() == odd_docs.count()
    assert dec.decontaminate(odd_docs.limit(0), bench).count() == 0
