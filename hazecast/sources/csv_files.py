"""CSV input and output for external consumers, with a header row, nulls as empty fields and UTC timestamps."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hazecast.sources.folders import WriteFolders

_CSV_OPTIONS = {
    "header": True,
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
}


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read CSV files, failing fast if a header or field does not match the schema."""
    return (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS, enforceSchema=False, mode="FAILFAST")
        .csv(path)
    )


@dataclass(frozen=True)
class CsvExport:
    """Versioned exports of a dataset. Each uses a new folder, so a failed export cannot corrupt the previous one."""

    spark: SparkSession
    path: str
    schema: str

    def write(self, df: DataFrame) -> str:
        """Export the schema's columns from `df` in schema order and return the output folder."""
        folders = WriteFolders(self.spark, self.path)
        columns = StructType.fromDDL(self.schema).names
        with folders.begin("export") as commit:
            df.select(*columns).write.options(**_CSV_OPTIONS).csv(
                folders.folder(commit)
            )
        return folders.folder(commit)

    def read(self) -> DataFrame:
        """Read the latest committed export."""
        folders = WriteFolders(self.spark, self.path)
        latest_commit = next(folders.newest_first(), None)
        if latest_commit is None:
            raise FileNotFoundError(f"Nothing has been exported to {self.path}")
        return read_csv(self.spark, folders.folder(latest_commit), self.schema)
