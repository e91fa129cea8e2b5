import pytest

#: Made up for the tests: nulls, empty texts, ties, one very long word, copies and near copies.
WORDS = "the quick brown fox jumps over a lazy dog while seven small birds sing in tall trees near the old mill".split()


def made_up_texts() -> list[tuple[int, str | None]]:
    base = " ".join(WORDS * 6)
    texts = [None, "", " \t\n", "one", "one two", "Ünïcode — ß 字字字 \U0001f600 end", "x" * 200_000, base, base, base + " extra", base.upper()]
    texts += [" ".join(WORDS[i % 20] for i in range(k, 90 + k)) for k in range(5)]
    return list(enumerate(texts, start=10))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents with an extra column whose name clashes with results."""
    rows = [(i, t, "en", "src", i) for i, t in made_up_texts()]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, id long")
