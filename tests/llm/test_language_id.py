import random

from parkflow.llm import language_id

WORDS = {"en": "the and of to in that was with from his they are this have not".split(),
         "de": "der die und nicht das ist mit für auf eine über schön wäre auch".split(),
         "es": "el que los para una por más también niño señor está como pero sus".split()}


def made_up(lang, rng, n):
    return " ".join(rng.choice(WORDS[lang]) for _ in range(n))


def test_held_out_accuracy(spark):
    rng = random.Random(1)
    rows = [(made_up(k, rng, rng.randint(5, 400)), k) for k in WORDS for _ in range(60)]
    model = language_id.train(spark.createDataFrame(rows, "text string, lang string"))
    fresh = [(made_up(k, rng, rng.choice([8, 50, 2000])), k) for k in WORDS for _ in range(30)]
    got = language_id.identify_languages(spark.createDataFrame(fresh, "text string, lang string"), model).collect()
    assert sum(r.lang == r.lang_pred for r in got) >= 0.95 * len(got)
    assert all(0 <= r.score <= 1 for r in got)


def test_late_windows_count(spark):
    rng = random.Random(2)
    rows = [(made_up(k, rng, 100), k) for k in WORDS for _ in range(60)]
    model = language_id.train(spark.createDataFrame(rows, "text string, lang string"))
    mixed = made_up("en", rng, 60) + " " + made_up("de", rng, 3000)
    got = language_id.identify_languages(spark.createDataFrame([(mixed,)], "text string"), model).first()
    assert got.lang_pred == "de"


def test_odd_rows(spark, odd_docs):
    model = language_id.train(odd_docs)
    assert model.languages == ["en"]
    out = language_id.identify_languages(odd_docs, model)
    assert out.columns == [*[c for c in odd_docs.columns if c != "score"][:5], "score", "lang_pred"]
    got = out.collect()
    assert len(got) == odd_docs.count()
    for r in got:
        letters = any(map(str.isalpha, r.text or ""))
        assert r.lang_pred == ("en" if letters else "und") and (letters or r.score == 0)
    empty = odd_docs.limit(0)
    assert language_id.identify_languages(empty, language_id.train(empty)).count() == 0
    assert {r.lang_pred for r in language_id.identify_languages(odd_docs, language_id.train(empty)).collect()} == {"und"}
