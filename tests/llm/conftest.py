import os

import pytest

#: Texts made up for the tests: empty, blank, repeated, long, and with characters that cut or join in odd ways.
PASSAGE = " ".join(f"shared{i}" for i in range(60))
TEXTS = [
    None, "", "   \n\t ", "one", "A b c d", PASSAGE, PASSAGE, f"before {PASSAGE} after", "same " * 300,
    "İstanbul ΣΑΣ ﬁne 'sand can't <|endoftext|> a.b,c d\x1ce\x85f  \t g\r\n\nh", "é" * 5000, "Line one is long enough to be counted here.\nnext",
    *(f"line one is long enough to be counted here.  \nonly {i} here" for i in range(6)), "x " * 20000 + "end",
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Rows with null and repeated ids, and columns named like those that operators add."""
    rows = [(i if i != 4 else None, t, "en" if i % 3 else None, "r", 1, 2) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[5]], "doc_id long, text string, lang string, row string, key int, shard int").cache()


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]
