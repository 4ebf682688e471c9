"""Documents made up for the tests: copies, edits, repeats, and odd texts."""

import random

import pytest

SCHEMA = "doc_id long, text string, source string, id string, n_lines int, statistics string"


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    draw = random.Random(4)
    syllables = "an ber cu del é for gi ha in jo ka lu".split()
    word = lambda: "".join(draw.choice(syllables) for _ in range(draw.randint(2, 5)))
    prose = lambda n: " ".join(word() + draw.choice(["", "", "", ",", ".", ".\n"]) for _ in range(n))
    out: dict[int, str | None] = {1: None, 2: "", 3: " \n\t ", 4: "Two words", 5: "two  WORDS", 6: "it " * 300, 7: "日本語 é x　 \r\n" * 9}
    shared = prose(60)
    for i in range(10, 70):
        n = draw.choice([3, 7, 12, 30, 45, 80, 200])
        words = prose(n).split(" ")
        out[i] = " ".join(words)
        if i % 3 == 0:  # a near copy with a few words changed
            for k in draw.sample(range(len(words)), len(words) // 25):
                words[k] = word()
            out[i + 100] = " ".join(words)
        if i % 5 == 0:
            out[i + 200] = f"{prose(40)}\n{shared}\n{prose(30)}"
        if i % 7 == 0:
            out[i + 300] = out[i]
    out[400] = prose(30_000)
    return out


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts with other columns, whose names the operators use themselves."""
    rows = [(i, t, None if i % 11 == 0 else f"s{i % 3}", "x", 5, "y") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
