"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.session import apply_conf_defaults
from hazecast.workspace import new_scratch_path

TABLE_SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "benchmark": "item_id BIGINT, text STRING",
    "conversations": "conv_id BIGINT, turn BIGINT, role STRING, text STRING",
    "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>",
    "pages": "page_id BIGINT, url STRING, html STRING",
}
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_ARROW_BATCH_SIZE_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"}
# Rows can be several megabytes, so the writer must check its buffer size early to keep row groups small.
WRITER_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
    # Parquet has its own checksums. On a mounted filesystem, Hadoop's would cost an extra file and process per task.
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def read_table(spark: SparkSession, base_path: str, name: str) -> DataFrame:
    """Read `<base_path>/<name>.parquet` using its schema from `TABLE_SCHEMAS`."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{base_path}/{name}.parquet")


def sanitize_text(df: DataFrame) -> Column:
    """Return the `text` column with nulls as empty strings and invalid UTF-8 as replacement characters.

    Also sets a small Arrow batch size limit to bound worker memory, unless the session already configures one.
    """
    apply_conf_defaults(df.sparkSession, _ARROW_BATCH_SIZE_CONF)
    return F.make_valid_utf8(F.coalesce("text", F.lit("")))


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to Parquet in shared scratch storage, which truncates its lineage and survives executor loss.

    The shuffle files are not needed after the write, so Spark is told to clean them up immediately. Materializing an
    aggregate before joining it back also lets Spark split skewed join keys, which it cannot do within a single stage.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark)
    applied_keys = apply_conf_defaults(spark, _SHUFFLE_CLEANUP_CONF)
    try:
        df.write.options(**WRITER_OPTIONS).parquet(path)
    finally:
        for key in applied_keys:
            spark.conf.unset(key)
    return spark.read.schema(df.schema).parquet(path)


def hint_shuffle_hash(df: DataFrame) -> DataFrame:
    """Mark the narrow side of a join as the build side of a shuffle hash join, which avoids sorting the other side.

    Without the hint, Spark may broadcast a materialized table based on its file size, which can be far smaller than
    its in-memory size.
    """
    return df.hint("shuffle_hash")


def unnest_doc_with_column(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Flatten the `doc` struct into columns and set column `name` to `value`, replacing it in place or appending it."""
    columns = {
        field.lower(): F.col("doc")[field].alias(field)
        for field in df.schema["doc"].dataType.names
    }
    return df.select(*(columns | {name: value.alias(name)}).values())


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once per row even if `body` uses it for each element of an array."""
    return F.transform(F.array(value), body)[0]
