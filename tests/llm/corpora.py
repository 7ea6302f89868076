"""Small test corpora. All texts, URLs, licence files and chat turns outside ``license_files`` are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id BIGINT, text STRING"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "doc",
    "key",
    "row",
    "rank",
    "node",
    "group",
    "words",
    "digest",
    "count",
    "file",
    "_salt",
    "___",
    "a.b",
)


def table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    ).coalesce(2)


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.withColumns(
        dict.fromkeys((*CONFLICTING_COLUMNS, *extra_columns), lit("mine"))
    )


def collect_and_check_passthrough(df: DataFrame) -> list:
    """Collect the rows, asserting that column names are unique and ``CONFLICTING_COLUMNS`` passed through unchanged."""
    assert len(set(df.columns)) == len(df.columns)
    rows = df.collect()
    assert all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS)
    return rows


def words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghilmnoprstuéñ", k=rng.randint(2, 8)))
        for _ in range(count)
    ]


def make_text(seed: int, num_words: int) -> str:
    return " ".join(words(seed, num_words))


def levenshtein(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        diagonal, row[0] = row[0], i
        for j, char_b in enumerate(b, 1):
            diagonal, row[j] = row[j], min(
                row[j] + 1, row[j - 1] + 1, diagonal + (char_a != char_b)
            )
    return row[-1]


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
