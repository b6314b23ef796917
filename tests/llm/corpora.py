"""Small documents for the corpus tests, made up here, with odd rows among them."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long, label string"


def prose(seed: int, count: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("aeioubcdlmnrst") for _ in range(draw.randint(2, 9))) for _ in range(count))


def documents(spark, texts, ids=None):
    """A documents table that also has columns whose names the operators use themselves."""
    rows = [(k if ids is None else ids[k], t, "en", None if k % 5 == 4 else f"s{k % 3}", -1, -1, "x") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


ODD = [None, "", " \n\t", "one", "One", "one two three", prose(1, 40), prose(1, 40), prose(2, 30_000), "ÄÖ ß\u00a0x  漢字 it's"]
