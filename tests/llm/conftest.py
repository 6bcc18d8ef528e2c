import pytest

#: Made-up rows with the oddities every operator must take: nulls, empty and long texts, repeated rows.
ODD_TEXTS = [None, "", " \n\t ", "!!! 12 ###", "the cat", "The Cat\nsat on the mat, and then it slept.\n", "é" * 3000,
             "same words here " * 400, "same words here " * 400, "\n\n\n", "a\x00b", "emoji \U0001f600 text"]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Odd documents with nulls in every column, repeated ids, and columns named like the operators' results."""
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 2}" if i % 5 else None, "x", 0.5) for i, t in enumerate(ODD_TEXTS)]
    rows += [rows[4], (None, "null id", None, None, None, None), (4, "another text with a known id", "en", "s1", "x", 1.0)]
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, fingerprint string, score double")
