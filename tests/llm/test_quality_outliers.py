import random
import re
from collections import Counter

from parkflow.llm.quality_outliers import judge_quality, text_counts


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    inside = {i + k for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for k in range(5)}
    lines = text.split("\n")
    repeated = sum(bool(re.search(r"[^\x20\x09-\x0D]", x)) and x in lines[:i] for i, x in enumerate(lines))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(inside)


def test_counts_equal_plain_python():
    rng = random.Random(11)
    for n in [0, 3, 5, 6, 40, 400, 9000]:
        for letters in ("ab", ["é", "b|", "\n", "x\u00a0y", "\n\n#"], [str(i) for i in range(7000)]):
            text = " ".join(rng.choice(letters) for _ in range(n))
            assert text_counts(text.encode(), 5) == plain_counts(text)


def test_rejects_outliers_and_keeps_ordinary_texts(spark):
    rng = random.Random(12)
    word = lambda size: "".join(rng.choice("abcdefghij") for _ in range(max(1, round(size))))
    text = lambda n, size, end="": " ".join(word(rng.gauss(size, 1)) + end for _ in range(n))
    rows = [(i, text(rng.randint(10, 500), 5), "en", "a") for i in range(400)]
    rows += [(1000 + i, text(200, 5, "%%"), "en", "a") for i in range(60)]
    rows += [(2000 + i, text(200, 12), "en", None) for i in range(80)] + [(3000, text(200, 5), "en", None)]
    got = {r.doc_id: r for r in judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert all(got[i].kept == (i < 1000 or 2000 <= i < 3000) for i in got)
    assert all(not r.base_failed for r in got.values())


def made_up_texts(seed):
    """A function that makes texts of n random words of about one length, with an ending after each word."""
    rng = random.Random(seed)
    word = lambda size: "".join(rng.choice("abcdefghij") for _ in range(max(1, round(rng.gauss(size, 1)))))
    return lambda n, size=5, end="": " ".join(word(size) + end for _ in range(n))


def judged(spark, rows):
    return {r.doc_id: r for r in judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}


def test_small_groups_are_measured_by_their_language_or_all_documents(spark):
    text = made_up_texts(16)
    rows = [(i, text(50 + i), "en", "a") for i in range(200)]
    # A rare source, and a rare language, of five texts each.  The last text of each is odd.
    for first, lang, source in ((1000, "en", "rare"), (2000, "xx", None)):
        rows += [(first + i, text(150 + i), lang, source) for i in range(4)] + [(first + 4, text(200, 5, "%%"), lang, source)]
    got = judged(spark, rows)
    assert {i for i, r in got.items() if not r.kept} == {1004, 2004}
    assert all(r.distance is not None for r in got.values())


def test_few_ordinary_texts_are_kept(spark):
    text = made_up_texts(17)
    for n in (3, 12):
        assert all(r.kept for r in judged(spark, [(i, text(100 + 40 * i), "en", "a") for i in range(n)]).values())


def test_odd_rows(spark, odd_docs):
    got = judge_quality(odd_docs).collect()
    assert len(got) == odd_docs.count()
    assert all((r.distance is None) == r.base_failed and r.kept == (not r.base_failed) for r in got)
    assert judge_quality(odd_docs.limit(0)).count() == 0


def test_a_third_of_like_odd_texts_is_rejected(spark):
    text = made_up_texts(18)
    groups = {"copies": [text(200, 5, "%%")] * 100, "symbols": [text(200, 5, "%%") for _ in range(100)], "long words": [text(200, 9) for _ in range(100)]}
    rows = []
    for source, junk in groups.items():
        rows += [(len(rows) + i, text(50 + i), "en", source) for i in range(200)]
        rows += [(-len(rows) - i, t, "en", source) for i, t in enumerate(junk)]
    assert all(r.kept == (i >= 0) for i, r in judged(spark, rows).items())
