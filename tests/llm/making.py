"""Builders for small test corpora. All text is synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = ("ka", "lo", "mi", "ré", "su", "tan", "vor", "ñe", "bi", "ust", "da", "pel")
# Column names that collide with those the operators use internally.
CLASHING_COLUMNS = (
    "words",
    "count",
    "key",
    "start",
    "score",
    "kept",
    "node",
    "length",
    "row",
    "document",
    "n_words",
    "a.b",
)


def make_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def replace_random_words(text: str, seed: int, n_replacements: int) -> str:
    """Return the text with ``n_replacements`` randomly chosen words replaced."""
    words = text.split()
    for position in random.Random(seed).sample(range(len(words)), n_replacements):
        words[position] = f"x{seed}y{position}"
    return " ".join(words)


def table(spark: SparkSession, rows: list[tuple], **column_types: str) -> DataFrame:
    columns = {
        name: pa.array([row[i] for row in rows], dtype)
        for i, (name, dtype) in enumerate(column_types.items())
    }
    return spark.createDataFrame(pa.table(columns)).coalesce(2)


def make_documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text)`` rows, adding a partly null ``lang`` and columns with colliding names."""
    docs = table(spark, rows, doc_id="int64", text="string").withColumn(
        "lang", F.when(F.col("doc_id") % 2 == 0, "en")
    )
    return docs.withColumns({name: F.lit("extra") for name in CLASHING_COLUMNS})


def make_edge_case_rows(first_id: int = 10_000) -> list[tuple]:
    """Return rows with nulls, empty and very long texts, a duplicate row, and an ID with conflicting texts."""
    texts = [
        None,
        None,
        "",
        " \t\n",
        "one",
        "one",
        "a\u00a0b\u2028c \x00 😀\x0bÉ",
        make_text(first_id, 60_000),
    ]
    duplicate_row = (first_id - 1, make_text(first_id - 1, 120))
    conflicting_rows = [(-5, "b " + make_text(-5, 30)), (-5, "a"), (-5, None)]
    return [
        *enumerate(texts, first_id),
        duplicate_row,
        duplicate_row,
        *conflicting_rows,
        (None, duplicate_row[1]),
        (None, None),
    ]


def as_corpus(rows: list[tuple]) -> dict[int, str]:
    """Map each non-null document ID to its text, in ID order. The text that sorts last is kept for duplicate IDs."""
    return dict(
        sorted((doc_id, text or "") for doc_id, text in rows if doc_id is not None)
    )


def collect_by_id(df: DataFrame) -> dict:
    rows = df.collect()
    assert len(rows) == len({row.doc_id for row in rows})
    return {row.doc_id: row for row in rows}


def make_repetitive_rows() -> list[tuple]:
    """Return rows with exact duplicates, near-duplicates, a passage shared by many documents, and periodic texts."""
    base_text = make_text(1, 300)
    passage = make_text(2, 90)
    texts = (
        [base_text] * 6
        + [replace_random_words(base_text, seed, 3) for seed in range(8)]
        + [base_text.replace(" ", "\n ")]
    )
    texts += [
        f"{make_text(100 + i, i % 40)} {passage} {make_text(900 + i, i % 23)}"
        for i in range(60)
    ]
    texts += [" ".join(passage.split()[i : i + 18 + i]) for i in range(5)]
    texts += [
        "la " * 9000,
        "a" * 9000,
        "tic tac toe " * 70 + "end",
        (make_text(3, 25) + " ") * 5,
        "ab" * 200,
        "ab" * 201,
    ]
    text_to_split = make_text(4, 100)
    texts += [
        text_to_split[:350],
        text_to_split[350:],
        text_to_split,
        *(make_text(50 + i, 80) for i in range(5)),
    ]
    ids = random.Random(0).sample(range(1, 5000), len(texts))
    return list(zip(ids, texts))
