import pytest

# Invented texts: copies, near copies, shared passages, nulls, odd white space, special characters.
WORDS = [f"w{i}é" if i % 7 == 0 else f"word{i}" for i in range(400)]
SHARED = " ".join(WORDS[100:160])
TEXTS = [
    None, "", " \t\n", "one", "one ", "O ne", "one two", "  two  words\n\n", "two words",
    " ".join(WORDS[:60]), "\n".join(WORDS[:60]), " ".join(WORDS[:59]) + " other",
    SHARED, f"before {SHARED} after it", f"{SHARED} {SHARED}", " ".join(WORDS[110:150]),
    "ab " * 40, "ab " * 30, "x" * 3000, " ".join(WORDS * 60), " ".join(WORDS * 60) + ".",
    "<|endoftext|> tail", "emoji \U0001f600 \U0001f600", "a\x1cb a\x85b", "don't  stop\r\n\r\nnow",
]


@pytest.fixture(scope="session")
def texts():
    """(doc_id, text) in an order unlike that of the ids."""
    return [((i * 7) % 25 + 1, t) for i, t in enumerate(TEXTS)]


@pytest.fixture(scope="session")
def odd_docs(spark, texts):
    """The invented texts beside columns whose names the jobs use themselves."""
    rows = [(i, t, None if i % 5 == 0 else f"s{i % 3}", "mine", i, None) for i, t in texts]
    return spark.createDataFrame(
        rows, "doc_id long, text string, source string, kept string, size long, label string").repartition(5)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("doc_id < 0")
