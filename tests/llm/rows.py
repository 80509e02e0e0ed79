"""Small tables made up for the tests."""

import random

ODD_TEXTS = [None, "", " ", "\n\n", "a", "Ünïcödé ß 漢字 🙂", "it's  \t two\r\nlines ", "x" * 3000, " " * 200 + "end",
             "aaaa " * 400, "<|endoftext|> 12345", "é ́a", "١٢٣ don't!!!"]


def prose(seed: int, words: int, vocabulary: int = 3000) -> str:
    """Text of invented words, some of them frequent."""
    draw = random.Random(seed)
    return " ".join(f"w{int(vocabulary * draw.random() ** 2)}" for _ in range(words))


def documents(spark, texts, **extra):
    """``doc_id, text`` and columns whose names operators use themselves."""
    rows = [(i, text, "x", i, i) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, id string, doc long, size long")
