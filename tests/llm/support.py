"""Synthetic texts and small DataFrames for the corpus tests."""

import random

from pyspark.sql import DataFrame, SparkSession

from adfunnel.session import create_small_df

# Synthetic edge cases that tend to break text splitting, encoding or offsets.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n ",
    "a",
    "!!! ??? ...",
    "It's  they'll\r\n\r\n 12345   spaces   ",
    "naïve cafe\u0301 ΟΔΟΣ İstanbul ß \ufeff\u00a0\u2003\x1c\x85 end",
    "😀😀 👩\u200d👩\u200d👧 日本語のテキスト \x00 null byte",
    "<|endoftext|> and <|startoftext|>glued",
]


def generate_text(seed: int, n_words: int) -> str:
    """Generate sentences of random pseudo-words, ``n_words`` words in total."""
    rng = random.Random(seed)
    syllables = "ka lo mi ren sut ba vel o tri na pe dor".split()
    words = []
    while len(words) < n_words:
        sentence = [
            "".join(rng.choices(syllables, k=rng.randint(1, 4)))
            for _ in range(rng.randint(5, 14))
        ]
        words += (" ".join(sentence).capitalize() + ".").split()
    return " ".join(words[:n_words])


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its ``doc_id``."""
    return create_small_df(
        spark, enumerate(texts), "doc_id long, text string"
    ).coalesce(3)


def make_labeled_examples(
    spark: SparkSession, positive: list[str], negative: list[str]
) -> DataFrame:
    rows = [(text, 1) for text in positive] + [(text, 0) for text in negative]
    return create_small_df(spark, rows, "text string, label int").coalesce(3)


def collect_column(df: DataFrame, column_name: str) -> list:
    """Collect a column's values, ordered by ``doc_id``."""
    return df.toArrow().sort_by("doc_id")[column_name].to_pylist()
