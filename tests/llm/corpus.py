"""Small test corpora. All text is synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "row",
    "key",
    "found",
    "removed",
    "score",
    "fingerprint",
    "size",
    "words",
    "line",
    "host",
    "a.b",
)


def create_df(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    ).coalesce(3)


def with_clashing_columns(docs_df: DataFrame) -> DataFrame:
    return docs_df.select("*", *(lit(name).alias(name) for name in CLASHING_COLUMNS))


def generate_text(rng: random.Random, num_words: int, vocab_size: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def apply_random_edits(
    rng: random.Random, text: str, num_edits: int, vocab_size: int = 5000
) -> str:
    """Apply up to `num_edits` random word substitutions, deletions or insertions to `text`."""
    words = text.split(" ")
    for _ in range(num_edits):
        start = rng.randrange(len(words) + 1)
        words[start : start + rng.randrange(2)] = generate_text(
            rng, rng.randrange(2), vocab_size
        ).split()
    return " ".join(words)


def make_edge_case_documents() -> list[tuple]:
    """Build documents with null, blank and very long text, duplicate rows, an ID with two texts, and null IDs."""
    return [
        (-1, None),
        (-2, ""),
        (-3, " \t\r\n\n"),
        (-4, generate_text(random.Random(4), 60_000, 1_000_000)),
        (-5, "Twice the very same row"),
        (-5, "Twice the very same row"),
        (-6, "one id ÄÖÜ 😀 中文"),
        (-6, "but another text"),
        (None, "no id at all"),
        (None, None),
    ]


def sort_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
