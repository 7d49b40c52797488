"""Builders for small test corpora. All words and texts are synthetic."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.builders import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that the operators use for temporary columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    *"row key result guess found lines kept count lane range rank share block tie copy".split(),
    *"group label seed position cell shard has_letter repeated".split(),
    "a.b c",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "?!",
    "\x00",
    "x",
    "Ünïcödé 漢字 🙂",
    "long words " * 60_000,
]


def table(spark: SparkSession, ddl: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame with at most three partitions. Missing trailing values become null."""
    schema = StructType.fromDDL(ddl)
    return make_df(
        spark, (dict(zip(schema.names, row)) for row in rows), schema
    ).coalesce(3)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of documents with the given texts and ids starting at 0."""
    return table(spark, DOCUMENT_SCHEMA, enumerate(texts))


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Create documents with edge-case texts, duplicate rows and ids, null ids and conflicting columns."""
    rows = [(n, text, "aa", "s") for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(50, "twice over", None, None)] * 2 + [
        (50, "same id"),
        (None, "no id"),
        (None, None),
    ]
    return with_conflicting_columns(table(spark, DOCUMENT_SCHEMA, rows))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a column for each conflicting name, with that name as its literal value."""
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES})


def generate_random_text(
    seed: object, num_words: int, alphabet: str = "abcdefghijklmnop"
) -> str:
    """Generate seeded random words from the given alphabet."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )


def read_input_rows(data_dir: str, name: str) -> list[dict]:
    """Read an input table as dicts without using Spark."""
    return pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
