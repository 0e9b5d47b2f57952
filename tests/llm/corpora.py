"""Helpers for building small test corpora. All texts are synthetic."""

import os
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = {
    "en": ["th", "he", "ing", "er", "an", "wh", "sh", "ly", "ou", "ed"],
    "de": ["sch", "ung", "ei", "ü", "keit", "ver", "ß", "ach", "pf", "zu"],
    "es": ["ción", "ñ", "os", "que", "ll", "ado", "rr", "ja", "í", "mi"],
    "ru": ["ст", "ов", "ни", "ра", "ко", "ый", "же", "ть", "по", "ло"],
}
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "doc digest doc_key node key keys rank value position spans rule code".split()
)


def words(rng: random.Random, count: int, lang: str = "en") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(count)
    ]


def generate_text(rng: random.Random, num_words: int, lang: str = "en") -> str:
    return " ".join(words(rng, num_words, lang))


def make_df(spark: SparkSession, rows, **column_types: pa.DataType) -> DataFrame:
    """Create a DataFrame with three partitions from `rows`."""
    table = pa.Table.from_pylist(
        [dict(zip(column_types, row)) for row in rows], pa.schema(column_types)
    )
    return spark.createDataFrame(table).repartition(3)


def make_documents_df(spark: SparkSession, rows) -> DataFrame:
    """Create a DataFrame from (doc_id, text[, lang]) rows, with extra columns to test for name collisions."""
    return with_conflicting_columns(
        make_df(spark, rows, doc_id=pa.int64(), text=pa.string(), lang=pa.string())
    )


def with_conflicting_columns(rows: DataFrame) -> DataFrame:
    return rows.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def tables(scale: str = "sf0.01") -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


def read_input_rows(name: str, scale: str = "sf0.01") -> list[dict]:
    return pq.read_table(f"{tables(scale)}/{name}.parquet").to_pylist()


def get_executed_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()
