"""Deduplicates long substrings across a corpus using longest-previous-factor (LPF) arrays.

Only full-window matches matter, and identical windows have identical anchors. The corpus's suffix array can therefore
be partitioned by anchor into buckets that are sorted independently, and most suffixes need no sorting at all:

1. Split each text into segments: runs of windows that share an anchor. Only the anchor hashes are shuffled, about four
   per window length. A segment whose anchor occurs only once cannot match.
2. Fetch the bytes of the other segments. Deduplicate identical segments, however many there are, keeping the earliest.
3. Sort the suffixes of the remaining segments within each bucket. The previous and next smaller positions in that
   order give each suffix its LPF, and an LPF that covers a full window marks a later duplicate.
4. A skewed anchor can have too many suffixes for one bucket, e.g. at the edge of a passage shared by a third of all
   texts. Split its segments with longer anchors and repeat from step 2. Eventually the anchor is the whole window, and
   its segments deduplicate to one.

Short hashes are only used to rule out matches. Every match is verified against the bytes or their SHA-256.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazecast.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    list_parent_indices,
    ranges,
    run_offsets,
)
from hazecast.llm.frames import hint_shuffle_hash, let, materialize, sanitize_text
from hazecast.llm.suffix_arrays import (
    segment_by_anchor,
    longest_previous_factors,
    sort_suffixes,
)
from hazecast.llm.text_arrays import text_slices, to_utf8_buffers

# Defines the corpus order and distinguishes texts that share an id.
_TEXT_KEY_COLUMNS = ["doc_key", "text_key"]
_SEGMENT_COLUMNS = ["start", "windows", "anchor", "places"]
_SEGMENT_SCHEMA = ", ".join(f"{name} BIGINT" for name in _SEGMENT_COLUMNS)
_SLICE_BYTES = 1 << 20
_PIECES_PER_SPLIT = 8


def remove_repeated_spans(
    docs: DataFrame,
    min_bytes: int = 400,
    keep_first: bool = True,
    suffixes_per_bucket: int = 1 << 15,
) -> DataFrame:
    """Remove repeated substrings, returning each row's `doc_id`, UTF-8 `n_bytes`, removed `spans` and `kept` bytes.

    A byte is removed if it lies in a substring of `min_bytes` that also starts earlier, either in the same text
    (overlaps included) or in one with a smaller id. If `keep_first` is false, the first occurrence is removed too.
    Matches are computed on the input and never cross texts. Spans are maximal, use zero-based byte offsets with an
    exclusive `end`, and may split a multi-byte character.

    Null text is treated as empty, and null ids sort last. Rows with the same id and text get the same result: they are
    duplicates of each other, but none counts as earlier. Texts are never truncated, other columns are ignored, and an
    empty input returns no rows.
    """
    texts = docs.select("doc_id", sanitize_text(docs).cast("binary").alias("text"))
    doc_key = F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1))
    texts = texts.withColumns({"doc_key": doc_key, "text_key": F.hash("text")})

    # Slack is the window length minus the anchor length. Each pass divides it, which also shortens the segments.
    slack, removal_dfs = min_bytes // 2, []
    segments = _segments_with_shared_anchors(texts, min_bytes, min_bytes - slack)
    while True:
        distinct_segments = _merged(segments)
        anchors = distinct_segments.groupBy("anchor").agg(
            F.sum("places").alias("places"), F.sum("windows").alias("suffixes")
        )
        anchors = materialize(anchors.where("places > 1").drop("places"))
        fits_bucket = F.col("suffixes") <= suffixes_per_bucket if slack else F.lit(True)
        bucketed, skewed = (
            distinct_segments.join(hint_shuffle_hash(anchor_subset), "anchor").select(
                "*", "earliest.*"
            )
            for anchor_subset in (
                _with_buckets(anchors.where(fits_bucket), suffixes_per_bucket),
                anchors.where(~fits_bucket),
            )
        )
        removal_dfs += [
            _duplicate_segment_windows(segments, distinct_segments, keep_first),
            _matched_windows(bucketed, min_bytes, keep_first),
        ]
        if anchors.where(~fits_bucket).isEmpty():
            break
        slack //= _PIECES_PER_SPLIT
        segments = _resegment(skewed, min_bytes, min_bytes - slack)
    end = F.col("start") + F.col("windows") + (min_bytes - 1)
    spans = materialize(
        _merge_spans(reduce(DataFrame.union, removal_dfs).withColumn("end", end))
    )

    annotated = texts.join(
        hint_shuffle_hash(spans), _TEXT_KEY_COLUMNS, "left"
    ).withColumn("spans", F.coalesce("spans", F.array()))
    return annotated.select(
        "doc_id",
        F.length("text").cast("long").alias("n_bytes"),
        "spans",
        _retained_bytes().alias("kept"),
    )


def _segments_with_shared_anchors(
    texts: DataFrame, window_bytes: int, anchor_bytes: int
) -> DataFrame:
    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in text_slices(batch["text"], _SLICE_BYTES):
                for text_indices, *columns in segment_by_anchor(
                    *to_utf8_buffers(batch["text"][row_slice]),
                    window_bytes,
                    anchor_bytes,
                ):
                    keys = batch.select(_TEXT_KEY_COLUMNS).take(
                        text_indices + row_slice.start
                    )
                    yield pa.record_batch(
                        [*keys.columns, *columns],
                        [*_TEXT_KEY_COLUMNS, *_SEGMENT_COLUMNS],
                    )

    segments = texts.select(*_TEXT_KEY_COLUMNS, "text").mapInArrow(
        segment_batches, f"doc_key BIGINT, text_key INT, {_SEGMENT_SCHEMA}"
    )
    segments = materialize(segments)
    shared_anchors = materialize(
        segments.groupBy("anchor")
        .agg(F.sum("places").alias("places"))
        .where("places > 1")
    )
    candidates = segments.join(shared_anchors, "anchor", "left_semi").groupBy(
        _TEXT_KEY_COLUMNS
    )
    candidates = materialize(
        candidates.agg(
            F.sort_array(F.collect_set(F.struct(*_SEGMENT_COLUMNS))).alias("segments")
        )
    )
    return _materialize_segments(
        texts.join(hint_shuffle_hash(candidates), _TEXT_KEY_COLUMNS),
        F.col("text"),
        F.lit(0),
        window_bytes,
    )


def _resegment(segments: DataFrame, window_bytes: int, anchor_bytes: int) -> DataFrame:
    """Split segments using longer anchors. Repartition first, because they may all share a single anchor."""

    @F.arrow_udf(f"ARRAY<STRUCT<{_SEGMENT_SCHEMA}>>")
    def split_segments(contents: pa.Array) -> pa.Array:
        parent_indices, *columns = np.hstack(
            [*segment_by_anchor(*to_utf8_buffers(contents), window_bytes, anchor_bytes)]
        )
        offsets = np.searchsorted(parent_indices, np.arange(len(contents) + 1))
        return to_list_array(
            pa.StructArray.from_arrays(columns, _SEGMENT_COLUMNS), offsets
        )

    resegmented = segments.repartition("digest").withColumn(
        "segments", split_segments("bytes")
    )
    return _materialize_segments(
        resegmented, F.col("bytes"), F.col("start"), window_bytes
    )


def _materialize_segments(
    df: DataFrame, content: Column, offset: Column, window_bytes: int
) -> DataFrame:
    """Explode and materialize `segments`, adding each segment's `bytes` from `content` and their `digest`."""

    def attach_bytes(source: Column, segment: Column) -> Column:
        start = segment.start
        end = segment.start + segment.windows + (window_bytes - 1)
        other_fields = (segment[name].alias(name) for name in _SEGMENT_COLUMNS[1:])
        return F.struct(
            (offset + start).alias("start"),
            *other_fields,
            _slice_bytes(source, start, end).alias("bytes"),
        )

    segment_structs = let(
        content,
        lambda source: F.transform(
            "segments", lambda segment: attach_bytes(source, segment)
        ),
    )
    return materialize(
        df.select(*_TEXT_KEY_COLUMNS, F.inline_outer(segment_structs)).withColumn(
            "digest", F.unhex(F.sha2("bytes", 256))
        )
    )


def _merged(segments: DataFrame) -> DataFrame:
    """Deduplicate segments by digest, recording the `earliest` occurrence and the number of `copies`."""
    earliest = F.min(F.struct(*_TEXT_KEY_COLUMNS, "start")).alias("earliest")
    copies = F.count("*").alias("copies")
    content_aggs = (
        F.first(name).alias(name) for name in ("bytes", *_SEGMENT_COLUMNS[1:])
    )
    return materialize(segments.groupBy("digest").agg(earliest, copies, *content_aggs))


def _duplicate_segment_windows(
    segments: DataFrame, distinct_segments: DataFrame, keep_first: bool
) -> DataFrame:
    """Return the runs of windows to remove because their entire segment is duplicated."""
    duplicates = segments.join(
        distinct_segments.where("copies > 1").select("digest", "earliest"), "digest"
    )
    is_later = F.struct(*_TEXT_KEY_COLUMNS, "start") != F.col("earliest")
    return (duplicates.where(is_later) if keep_first else duplicates).select(
        *_TEXT_KEY_COLUMNS, "start", "windows"
    )


def _with_buckets(anchors: DataFrame, suffixes_per_bucket: int) -> DataFrame:
    """Assign each anchor a `bucket`. Anchors with few suffixes share one; larger ones get their own to avoid skew."""
    num_shared_buckets = (
        anchors.agg(F.sum("suffixes")).first()[0] or 0
    ) // suffixes_per_bucket + 1
    is_small = F.col("suffixes") < suffixes_per_bucket / 8
    shared_bucket = F.pmod(F.xxhash64("anchor"), F.lit(num_shared_buckets))
    return anchors.withColumn(
        "bucket", F.when(is_small, shared_bucket).otherwise(F.col("anchor"))
    )


def _matched_windows(
    segments: DataFrame, window_bytes: int, keep_first: bool
) -> DataFrame:
    """Return the runs of windows to remove from the earliest occurrence of each distinct segment."""

    def find_matches(bucket: pa.Table) -> pa.Table:
        bucket = (
            bucket.sort_by(
                [(name, "ascending") for name in (*_TEXT_KEY_COLUMNS, "start")]
            )
            .combine_chunks()
            .to_batches()[0]
        )
        (data, offsets), window_counts = (
            to_utf8_buffers(bucket["bytes"]),
            bucket["windows"].to_numpy(),
        )
        row_indices = list_parent_indices(lengths_to_offsets(window_counts))
        window_offsets = ranges(0, window_counts)
        text_indices = list_parent_indices(
            run_offsets(*(bucket[name].to_numpy() for name in _TEXT_KEY_COLUMNS))
        )[row_indices]
        starts = bucket["start"].to_numpy()[row_indices] + window_offsets
        positions = text_indices << 32 | starts

        order, lcp = sort_suffixes(
            data, offsets[row_indices] + window_offsets, window_bytes
        )
        lpf, sources = longest_previous_factors(positions[order], lcp)
        to_remove = np.zeros(len(order), bool)
        to_remove[order[lpf == window_bytes]] = True
        if not keep_first:
            # This covers a window's first occurrence, which is the only earlier match of its second.
            to_remove[order[sources[lpf == window_bytes]]] = True

        to_remove = np.flatnonzero(to_remove)
        run_bounds = run_offsets(positions[to_remove] - np.arange(len(to_remove)))
        run_starts = to_remove[run_bounds[:-1]]
        keys = bucket.select(_TEXT_KEY_COLUMNS).take(row_indices[run_starts])
        return pa.table(
            [*keys.columns, starts[run_starts], np.diff(run_bounds)],
            [*_TEXT_KEY_COLUMNS, "start", "windows"],
        )

    buckets = segments.select(
        "bucket", *_TEXT_KEY_COLUMNS, "start", "windows", "bytes"
    ).groupBy("bucket")
    return buckets.applyInArrow(
        find_matches, "doc_key BIGINT, text_key INT, start BIGINT, windows BIGINT"
    )


def _merge_spans(intervals: DataFrame) -> DataFrame:
    """Merge each text's adjacent or overlapping intervals into a sorted `spans` array."""
    by_start = Window.partitionBy(_TEXT_KEY_COLUMNS).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        by_start.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = intervals.withColumn(
        "opens", F.coalesce(F.col("start") > prev_max_end, F.lit(True)).cast("int")
    )
    spans = flagged.withColumn("span", F.sum("opens").over(by_start)).groupBy(
        *_TEXT_KEY_COLUMNS, "span"
    )
    spans = spans.agg(F.min("start").alias("start"), F.max("end").alias("end"))
    return spans.groupBy(_TEXT_KEY_COLUMNS).agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")
    )


def _slice_bytes(text: Column, start: Column, end: Column) -> Column:
    return F.substring(text, (start + 1).cast("int"), (end - start).cast("int"))


def _retained_bytes() -> Column:
    def remove_spans(text: Column) -> Column:
        starts = F.concat(F.array(F.lit(0)), F.col("spans.end"))
        ends = F.concat(F.col("spans.start"), F.array(F.length(text)))
        return F.array_join(
            F.zip_with(
                starts,
                ends,
                lambda start, end: _slice_bytes(text, start, end).cast("string"),
            ),
            "",
        )

    return F.when(F.size("spans") == 0, F.col("text")).otherwise(
        let(F.col("text"), remove_spans).cast("binary")
    )
