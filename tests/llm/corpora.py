"""Small synthetic corpora for tests."""

import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Names the jobs use for intermediate or output columns.
CONFLICTING_COLUMN_NAMES = """
    row doc key digest words score kept n_words statistics count shard address size slot ids found
    starts ends wanted label labels votes matches block chunk draw signature seniority
""".split()


def generate_words(seed: int, length: int) -> list[str]:
    """Generate random words. Different seeds share no long word sequences."""
    rng = random.Random(seed)
    syllables = ["ka", "lo", "mi", "né", "ru", "sa", "tö", "vi", "an", "el", "or", "us"]
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4)))
        + rng.choice([""] * 8 + [",", "."])
        for _ in range(length)
    ]


def text_of(*parts: list[str]) -> str:
    return " ".join(word for part in parts for word in part)


def edge_case_documents() -> list[tuple]:
    """Return (doc_id, text) rows with nulls, blanks, duplicate texts/rows/IDs and long texts."""
    duplicate_text = text_of(generate_words(1, 80))
    passage = generate_words(2, 40)
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c "),
        (4, "one"),
        (5, duplicate_text),
        (5, duplicate_text),
        (6, duplicate_text.replace(" ", "\n  ")),
        (7, text_of(generate_words(3, 70), passage)),
        (7, text_of(passage, generate_words(4, 75))),
        (None, text_of(generate_words(5, 60))),
        (None, None),
        (-8, "ha " * 60),
        (9, "A\xa0B C \x00 \x1c\x85 İK 貝🐚 é #*$%&|<>\n\nsame\nsame\n same\n \n \n"),
        (10, text_of(generate_words(6, 60_000)) + "\nReleased under the MIT License."),
        (2**62, "x" * 100_000),
    ]


def make_documents_df(spark, rows: list[tuple], num_partitions: int = 2):
    """Build a documents DataFrame from (doc_id, text) rows, plus columns with conflicting names."""
    df = spark.createDataFrame(make_documents_table(rows)).repartition(num_partitions)
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def make_documents_table(rows: list[tuple]) -> pa.Table:
    records = [
        {
            "doc_id": doc_id,
            "text": text,
            "source": "test",
            "n_chars": text and len(text) or None,
        }
        for doc_id, text in rows
    ]
    return pa.Table.from_pylist(records, DOCUMENT_SCHEMA)


def write_corpus(data_dir, documents: list[tuple], labels=(), benchmark=()) -> str:
    """Write the corpus tables as Parquet and return the directory path.

    Label rows are (doc_id, quality, toxic) and benchmark rows are (item_id, text).
    """
    pq.write_table(make_documents_table(documents), f"{data_dir}/documents.parquet")
    for name, rows, columns in [
        (
            "labels",
            labels,
            {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()},
        ),
        ("benchmark", benchmark, {"item_id": pa.int64(), "text": pa.string()}),
    ]:
        table = pa.Table.from_pylist(
            [dict(zip(columns, row)) for row in rows], pa.schema(columns)
        )
        pq.write_table(table, f"{data_dir}/{name}.parquet")
    return str(data_dir)


def ascii_words(text: str | None) -> list[str]:
    return [word.decode() for word in (text or "").encode().split()]


def to_multiset(rows) -> Counter:
    """Return rows as a multiset for order-independent comparison, even if they contain nulls."""
    return Counter(tuple(row) for row in rows)
