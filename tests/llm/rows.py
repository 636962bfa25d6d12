"""Small made-up tables with the odd cases that every corpus operator has to take."""

import random

WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau".split()
SCHEMA = "doc_id long, text string, source string, lang string, n_chars long, score string, size string, bin int"


def sentence(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice(WORDS) + str(rng.randrange(30)) for _ in range(words))


def odd_documents(spark, seed: int = 1):
    """NULLs, empty and white-space texts, a long text and one long word, copies, near copies, repeated rows, no
    source, and extra columns that are named like results or helper columns."""
    rng = random.Random(seed)
    base = sentence(rng, 60)
    texts = [None, "", " \t\n", "one", "x" * 50_000, sentence(rng, 20_000), base, base, base.upper() + " End", base + " tail",
             "Zoë 日本語 😀 naïve x", *(sentence(rng, rng.randrange(1, 80)) for _ in range(40))]
    rows = [(i, t, f"s{i % 3}" if i % 7 else None, "en", 5, "extra", "extra", 1) for i, t in enumerate(texts)]
    rows.append(rows[20])
    rows.append((None, "a row without an id", "s1", None, None, None, None, None))
    return spark.createDataFrame(rows, SCHEMA)


def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
