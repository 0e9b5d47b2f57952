"""Predefined corpus queries. Each takes a session and a table directory, and applies one operator to all rows.

When an operator's output is as large as the corpus, the query reports sizes and digests instead.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.llm import bpe, chat_template
from hazecast.llm.bpe_vocabulary import Vocabulary
from hazecast.llm.decontamination import find_leaks
from hazecast.llm.frames import read_table
from hazecast.llm.katz import fit_katz
from hazecast.llm.katz_scoring import score_texts
from hazecast.llm.language_id import fit_language_model, predict_language
from hazecast.llm.near_duplicates import cluster_near_duplicates
from hazecast.llm.nearest_neighbours import build_vector_index, nearest_neighbours
from hazecast.llm.repeated_spans import remove_repeated_spans
from hazecast.llm.reply_trees import format_reply_trees, threads_as_trees
from hazecast.llm.secret_scan import GENERIC_RULES, find_secrets
from hazecast.llm.url_filter import apply_url_rules

URL_RULES = """
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'), ('example.com', '/de/', 'block'),
        ('org', '/fr/', 'allow') AS rules(host, path, verdict)
"""


def default_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Return the 50,257-token byte-level vocabulary from `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    return Vocabulary(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    encoded = bpe.encode(
        read_table(spark, sf_dir, "documents"), default_vocabulary(), with_decoded=True
    )
    return encoded.select(
        "doc_id",
        _array_size("ids").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("ARRAY<STRING>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Format each conversation, parse its turns and loss-span text back out, and report their sizes and digests."""
    formatted = format_reply_trees(threads_as_trees(conversations), unique_ids=True)
    parsed = formatted.select(
        F.col("tree_id").alias("conv_id"),
        chat_template.parse_turns(F.col("text")).alias("turns"),
        F.array_join(
            chat_template.extract_span_texts(F.col("text"), F.col("loss_spans")), ""
        ).alias("loss"),
        F.length("text").cast("long").alias("formatted_chars"),
    )
    lines = F.transform(
        "turns", lambda turn: F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n"))
    )
    return parsed.select(
        "conv_id",
        _array_size("turns").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained on six sevenths of the corpus."""
    docs = read_table(spark, sf_dir, "documents")
    is_held_out = _fold_id(7) == 2
    model = fit_katz(docs.where(~is_held_out))
    train_tokens = F.lit(model.train_tokens).cast("long").alias("train_tokens")
    return score_texts(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List each document's secrets as `kind:start:end`, with counts and a digest of the generic rules' matches."""

    def filter_secrets(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    generic_kinds = [rule.kind for rule in GENERIC_RULES]
    return find_secrets(
        read_table(spark, sf_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        *(
            _array_size(filter_secrets(kind)).alias(f"n_{kind}")
            for kind in generic_kinds
        ),
        F.sha2(format_spans(filter_secrets(*generic_kinds)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag contaminated documents, count the matching benchmark items and list them as `item_id:edits`."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    items = F.transform(
        "leaks", lambda leak: F.concat_ws(":", leak.item_id, leak.edits)
    )
    return find_leaks(docs, read_table(spark, sf_dir, "benchmark")).select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        _array_size("leaks").alias("n_items"),
        F.array_join(items, ",").alias("items"),
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove all occurrences of repeated substrings of at least 400 bytes, and report sizes and digests."""
    return remove_repeated_spans(
        read_table(spark, sf_dir, "documents"), min_bytes=400, keep_first=False
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        _array_size("spans").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block each page according to `URL_RULES`. Pages that match no rule are allowed."""
    return apply_url_rules(read_table(spark, sf_dir, "pages"), spark.sql(URL_RULES))


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Search all vectors for the ten nearest neighbours of each vector whose id is divisible by 100."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return nearest_neighbours(
        build_vector_index(vectors), vectors.where("vec_id % 100 = 0"), k=10
    )


def duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return cluster_near_duplicates(read_table(spark, sf_dir, "documents"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's languages with a model trained on two thirds of the corpus."""
    docs = read_table(spark, sf_dir, "documents")
    is_held_out = _fold_id(3) == 1
    prediction = predict_language(docs, fit_language_model(docs.where(~is_held_out)))
    return docs.select("doc_id", prediction.alias("verdict")).select(
        "doc_id", is_held_out.alias("held_out"), "verdict.*"
    )


def _fold_id(num_folds: int) -> Column:
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % num_folds


def _array_size(values: Column | str) -> Column:
    return F.size(values).cast("long")
