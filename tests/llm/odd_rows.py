"""Made-up documents with the odd cases that every text operation must take."""

SCHEMA = "doc_id long, text string, lang string, source string, fingerprint string, score double"
WORDS = "the river runs past old stone houses while seven quiet children count passing boats and wave".split()


def sentence(start: int, count: int = 40) -> str:
    return " ".join(WORDS[(start * 7 + i * i + i) % len(WORDS)] + ("" if i % 9 else f"{start}") for i in range(count))


def rows() -> list[tuple]:
    """Null, empty and blank texts, repeated rows, a very long text, letters beyond ASCII, null columns; ``fingerprint`` and ``score`` are clashing names."""
    texts = [None, "", " \n\t ", "a", sentence(1), sentence(1), sentence(2) + "\n" + sentence(1), "Füße über Straßen 雪が降る 🎈 " * 30,
             " ".join(sentence(i) for i in range(400)), "x" * 3000, "it's 'quoted'  text\r\n with spaces 　 12,5% <|endoftext|>"]
    out = [(i, text, None if i % 3 else "en", None if i % 2 else f"s{i}", None, None) for i, text in enumerate(texts)]
    return [*out, out[4], out[1]]


def frame(spark, data=None):
    return spark.createDataFrame(rows() if data is None else data, SCHEMA).repartition(3)
