"""Test that each pipeline stage affects only its target rows. The texts and the credential are synthetic."""

import hashlib
import random

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from hazecast.llm import bpe
from hazecast.llm.frames import materialize
from hazecast.llm.queries import default_vocabulary
from tests.llm.corpora import make_df, generate_text, with_conflicting_columns

COLUMNS = {
    "doc_id": pa.int64(),
    "text": pa.string(),
    "lang": pa.string(),
    "source": pa.string(),
    "n_chars": pa.int64(),
}
BENCHMARK_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})


def test_each_stage_handles_target_rows_and_preserves_clean_documents(spark, tmp_path):
    rng = random.Random(1)
    benchmark_text = generate_text(rng, 30)
    original_text = generate_text(rng, 300, "de")
    long_text = generate_text(rng, 60_000)
    pq.write_table(
        pa.table([[1], [benchmark_text]], schema=BENCHMARK_SCHEMA),
        tmp_path / "benchmark.parquet",
    )
    clean_rows = [
        (1, original_text, "de"),
        (2, long_text, "en"),
        (3, generate_text(rng, 40), None),
        (None, generate_text(rng, 40), "en"),
    ]
    text_before_secret = generate_text(rng, 30)
    dropped_by_stage = {
        "language_id": [(10, None, "en"), (11, "", None), (12, "404 :-(", "en")],
        "near_dedup": [
            clean_rows[0],
            (20, original_text, "de"),
            (21, original_text + " und so", "de"),
        ],
        "decontamination": [
            (30, f"{generate_text(rng, 90)}\n{benchmark_text.upper()}", "en")
        ],
        "secret_scan": [],
    }
    rows = [*clean_rows, (40, text_before_secret + " password = made.up.value", "en")]
    rows += [row for stage_rows in dropped_by_stage.values() for row in stage_rows]
    docs = with_conflicting_columns(make_df(spark, rows, **COLUMNS))

    *filter_stages, (_, encode) = corpus_pipeline.STAGES
    expected_dtypes = docs.dtypes
    remaining_ids = [doc_id for doc_id, *_ in rows]
    for name, stage in filter_stages:
        docs = materialize(stage(spark, docs, str(tmp_path)))
        for doc_id, *_ in dropped_by_stage[name]:
            remaining_ids.remove(doc_id)
        assert docs.dtypes == expected_dtypes
        assert sorted((row.doc_id for row in docs.collect()), key=str) == sorted(
            remaining_ids, key=str
        )

    assert docs.where("n_chars IS DISTINCT FROM length(text)").isEmpty()
    expected_texts = {doc_id: text for doc_id, text, _ in clean_rows} | {
        40: text_before_secret + " [REDACTED]"
    }
    encoded = materialize(encode(spark, docs, str(tmp_path)))
    assert dict(bpe.decode(encoded, default_vocabulary()).collect()) == expected_texts
    expected_digests = {
        doc_id: hashlib.sha256(text.encode()).hexdigest()
        for doc_id, text in expected_texts.items()
    }
    assert (
        dict(encoded.select("doc_id", "decoded_sha256").collect()) == expected_digests
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    pq.write_table(pa.schema(COLUMNS).empty_table(), tmp_path / "documents.parquet")
    pq.write_table(BENCHMARK_SCHEMA.empty_table(), tmp_path / "benchmark.parquet")
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert (result.columns, result.collect()) == (
        ["doc_id", "ids", "n_tokens", "decoded_sha256"],
        [],
    )
