import random

import pytest

SCHEMA = "doc_id long, text string, source string, content long, id string"


@pytest.fixture(scope="session")
def texts():
    """Made-up texts: random words, copies, near copies, shared passages, and odd cases."""
    rng = random.Random(7)
    words = ["".join(rng.choices("abcdefgéß", k=rng.randint(2, 7))) for _ in range(400)]
    prose = [" ".join(rng.choices(words, k=rng.randint(30, 300))) for _ in range(12)]
    shared = " ".join(rng.choices(words, k=90))
    edited = prose[0].split(" ")
    edited[20] = "changed"
    odd = [None, "", " \n\t", "one", "two words", "A\x00B \x0b c", "same " * 300, "x" * 900, "Σ’s ÉTÉ İ K"]
    private = "Mail a.b@c.example.com, call +49 (30) 123-4567 or 10.0.0.255 4111 1111 1111 1111 not 1.2.3.999 +1 23"
    lines = "\n".join([prose[1][:80], "menu", prose[2][:90], "menu", "# $ %"])
    return [*prose, prose[0], prose[0], " ".join(edited), f"{prose[3]} {shared} end", f"{shared} {prose[4]}", *odd, private, lines, prose[5] * 40]


@pytest.fixture(scope="session")
def docs(spark, texts):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, None if i % 5 == 0 else "s", 1, "x") for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def repeated_rows(spark, texts):
    """The same row twice, two texts under one id, and a row without an id."""
    return spark.createDataFrame([(1, texts[0], "s", 1, "x")] * 2 + [(2, texts[1], "s", 1, "x"), (2, None, None, 1, "x"), (None, texts[2], "s", 1, "x")], SCHEMA)
