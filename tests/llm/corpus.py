"""Small corpora made up for the tests, and their odd rows."""

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark: SparkSession, texts: dict[int | None, str | None] | list[tuple[int | None, str | None]]) -> DataFrame:
    rows = texts.items() if isinstance(texts, dict) else texts
    return spark.createDataFrame(
        [(i, t, None, "made-up", None if t is None else len(t)) for i, t in rows], SCHEMA)


def prose(seed: int, n_words: int, line: int = 12) -> str:
    """Words without meaning, drawn by a seed, some words to a line."""
    import random

    r = random.Random(seed)
    words = ["".join(r.choice(["ba", "ko", "ri", "mu", "te", "sol", "an", "ver"]) for _ in range(r.randint(1, 4)))
             for _ in range(n_words)]
    return "\n".join(" ".join(words[i:i + line]) for i in range(0, n_words, line))


def odd_documents(spark: SparkSession) -> DataFrame:
    """Null and repeated ids, null, empty and blank texts, whole rows repeated, one very long text,
    and columns whose names operators might use themselves."""
    from pyspark.sql import functions as F

    rows = [(1, None), (2, ""), (3, " \n\t "), (4, prose(4, 60)), (4, prose(4, 60)), (5, prose(4, 60)),
            (None, prose(6, 50)), (None, None), (7, "x" * 5000), (8, prose(8, 30_000)), (9, "word"),
            (10, "\n\n\n"), (11, "é ü 漢字   \x00 end")]
    clashing = {c: F.lit("clash") for c in ("key", "row", "text_sha256", "kept", "n_words", "sequence_id", "shard",
                                            "class_id", "piece", "size", "m", "score", "id", "rate", "position")}
    return documents(spark, rows).withColumns(clashing)
