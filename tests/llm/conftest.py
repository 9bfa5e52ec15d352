import os
import tempfile

import pytest

from kestrel.session import build_session


@pytest.fixture(scope="session")
def spark():
    s = build_session(
        "local[4]",
        "kestrel-corpus-tests",
        spark__sql__shuffle__partitions="4",
        spark__checkpoint__dir=tempfile.mkdtemp(prefix="kestrel-corpus-ckpt-"),
        spark__driver__memory="4g",
    )
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def texts():
    """Made-up texts: plain, copied, nearly copied, tiny, empty, null and very long ones."""
    plain = [" ".join(f"w{(i * 37 + j * j) % 9973}" for j in range(60)) for i in range(12)]
    changed = plain[0].replace("w1 ", "other ", 1)
    long = " ".join(f"v{j * j % 5003}" for j in range(30_000))
    return [*plain, plain[1], changed, plain[2] + "\n" + plain[3], "", None, " \t\n", "one", "a b", long]


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts with ids from 0 on, and columns whose names the operators use inside."""
    rows = [(i, t, "en" if i % 2 else None, i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, n_words long")
