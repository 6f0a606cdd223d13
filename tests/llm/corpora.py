"""Small synthetic corpora for tests."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENTS = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)

# Column names that the operators use internally.
COLLIDING_COLUMNS = (
    "key keeper size count score predicted ids n_tokens fingerprint shard spans terms length copies node content "
    "payload original span carry stays before label quality filter_bits"
).split()

_SYLLABLES = "an ber ción de é en er ing ka lo mi ñ ou que re sch st th ti ung".split()


def generate_text(seed: int, word_count: int) -> str:
    """Generate synthetic sentences with a highly skewed word frequency distribution."""
    rng = random.Random(seed)

    def generate_word() -> str:
        letters = "".join(rng.choices(_SYLLABLES, k=rng.choice([1, 1, 2, 2, 3, 4])))
        return letters + rng.choices(["", ",", ".", ".\n"], [30, 2, 2, 1])[0]

    return (
        " ".join(generate_word() for _ in range(word_count))
        .replace("\n ", "\n")
        .capitalize()
    )


def make_edge_case_documents() -> list[tuple]:
    """Return typical rows plus nulls in every column, empty and very long texts, ties, and duplicate rows and ids."""
    rows = [(10 * i, generate_text(i, 5 + 7 * i), "abc"[i % 3]) for i in range(30)]
    duplicate_text = generate_text(100, 80)
    return rows + [
        (
            -(2**63),
            "İstanbul ẞ ΣΑΣ 😀 ﬁ é ́x 漢字 a b\x1cc\x00d <|endoftext|> <s> it's ▁",
            "é",
        ),
        (2**63 - 1, duplicate_text, "a"),
        (1, None, "a"),
        (2, "", None),
        (3, " \t\n\x0b\x0c\r", None),
        (4, " ", ""),
        (5, duplicate_text, "b"),
        (5, duplicate_text, "b"),
        (6, duplicate_text.replace(" ", " \n\t"), "B"),
        (7, duplicate_text.upper(), "c"),
        (8, "one id", "c"),
        (8, "with two texts", "c"),
        (9, generate_text(101, 30_000), "a"),
        (11, generate_text(101, 30_000)[:-1] + "!", "a"),
        (12, "a" * 20_000, "b"),
        (None, duplicate_text, "a"),
        (None, "without an id", None),
        (None, "without an id", None),
        (None, None, None),
    ]


def make_dataframe(
    spark: SparkSession, rows: list[tuple], schema: pa.Schema = DOCUMENTS
) -> DataFrame:
    """Create a three-partition DataFrame with extra columns that collide with the operators' internal column names."""
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return (
        spark.createDataFrame(table)
        .repartition(3)
        .select("*", *(lit(name).alias(name) for name in COLLIDING_COLUMNS))
    )


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, optionally selecting a subset of columns."""
    return sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def sort_rows(rows) -> list:
    return sorted(rows, key=repr)


def by_id(row: tuple) -> tuple:
    """Return a sort key that orders rows by their first column, nulls last."""
    return row[0] is None, row[0] or 0
