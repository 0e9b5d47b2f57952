"""Corpus preparation: language filtering, deduplication, decontamination, secret redaction and tokenization.

Each stage takes the Spark session, the previous stage's output and the input table directory. All but the last return
their input columns. Every stage accepts texts of any length, null ids and arbitrary extra columns, and returns no rows
for empty input. Only the first stage reads `lang`, and none reads `source` or `n_chars`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.llm import bpe
from hazecast.llm.decontamination import drop_contaminated
from hazecast.llm.frames import read_table, materialize
from hazecast.llm.language_id import fit_language_model, filter_identified_docs
from hazecast.llm.near_duplicates import drop_near_duplicates
from hazecast.llm.queries import default_vocabulary
from hazecast.llm.secret_scan import redact_secrets


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or is mostly outside the labelled languages.

    Unlabelled rows are classified like any other, and duplicate rows get the same result.
    """
    return filter_identified_docs(docs, fit_language_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per group. Null text counts as empty."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text contains a passage from the benchmark table. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute `n_chars`. No rows are dropped, and null text stays null."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's `doc_id`, token `ids`, `n_tokens` and `decoded_sha256`, the hash of the decoded text.

    The hash is used to verify that encoding is lossless. Null or empty text has no tokens and decodes as empty.
    """
    encoded = bpe.encode(docs, default_vocabulary(), with_decoded=True)
    return encoded.selectExpr(
        "doc_id",
        "ids",
        "BIGINT(size(ids)) AS n_tokens",
        "sha2(decoded, 256) AS decoded_sha256",
    )


STAGES = [
    ("language_id", identify_languages),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", redact),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
