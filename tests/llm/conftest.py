import os
import random

import pytest

WORDS = [a + b + c for a in ("ka", "lo", "mi", "té") for b in ("", "ren", "sol", "da") for c in ("", "n", "t", "x,")]
SCHEMA = "doc_id long, text string, lang string, score string, key long, slice string, rank string"


def invented(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) for _ in range(words))


@pytest.fixture(scope="session")
def documents(spark):
    """Invented texts: copies, near copies, shared passages, nulls, repeated ids and rows, and columns with clashing names."""
    passage = invented(1000, 40)
    texts = [(i, invented(i, 30 + i)) for i in range(20)]
    texts += [(20, invented(3, 33).replace(" ", "\n ")), (21, invented(5, 35) + " more"), (22, "new " + invented(5, 35))]
    texts += [(23, invented(50, 20) + " " + passage + " " + invented(51, 10)), (24, passage + " tail"), (25, invented(52, 9) + " " + passage)]
    texts += [(30, None), (31, ""), (32, " \t\n"), (33, "one"), (34, "one"), (35, "  ß <|endoftext|> İ 𝛼3.5 don't"), (36, "word " * 9000), (37, "x" * 70_000)]
    texts += [(40, invented(60, 50)), (40, invented(61, 50)), (41, invented(62, 50)), (41, invented(62, 50)), (None, invented(63, 60)), (None, invented(2, 32)), (None, None)]
    return spark.createDataFrame([(i, t, "aa", "x", 7, "y", None) for i, t in texts], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]
