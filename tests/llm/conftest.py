"""Small documents with the cases that every text operator has to survive."""

import pytest

WORDS = "the quick brown fox jumps over a lazy dog while seven grey owls watch from old trees near town".split()


def prose(seed: int, n: int) -> str:
    """Words in an order that hardly repeats, made up for the tests."""
    out, x = [], seed * 7919 + 1
    for _ in range(n):
        x = (x * 1103515245 + 12345) % 2**31
        out.append(WORDS[(x >> 8) % len(WORDS)] + str((x >> 16) % 50))
    return " ".join(out)


ODD = [None, "", " \n\t ", "a", "Äé ñ 日本", "7 8 9", "x" * 70_000, "one two three\n\none two three"]


@pytest.fixture(scope="session")
def docs(spark):
    """Odd texts, copies, a near copy, a repeated row, a NULL doc_id, and a column that clashes with results."""
    long = prose(1, 400)
    near = long.replace(long.split()[200], "changed", 1)
    texts = [*ODD, long, long, near, prose(2, 300), "intro\n" + prose(3, 90) + "\nend", "other\n" + prose(3, 90)]
    rows = [(i, t, "en", "s", 0) for i, t in enumerate(texts)] + [(8, long, "en", "s", 0), (None, prose(4, 60), None, None, 0)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, node int").repartition(3)


@pytest.fixture(scope="session")
def rows(docs):
    return [(r.doc_id, r.text or "") for r in docs.collect()]
