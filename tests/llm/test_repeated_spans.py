"""Tests that bucketed suffix arrays remove the same bytes as a brute-force sliding-window comparison."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest

from hazecast.llm import queries
from hazecast.llm.repeated_spans import remove_repeated_spans
from hazecast.llm.suffix_arrays import longest_previous_factors, sort_suffixes
from tests.llm.corpora import make_documents_df, read_input_rows, generate_text, tables


def deduplicate_spans_brute_force(rows, window_size, keep_first):
    """Remove repeated spans by comparing all byte windows. Rows must be sorted by document ID."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    windows = [
        (text[offset : offset + window_size], doc_id, offset)
        for doc_id, text in texts
        for offset in range(len(text) - window_size + 1)
    ]
    counts = Counter(window for window, _, _ in windows)
    first_seen = {
        window: (doc_id, offset) for window, doc_id, offset in reversed(windows)
    }
    for doc_id, text in texts:
        removed = np.zeros(len(text), bool)
        for offset in range(len(text) - window_size + 1):
            if (
                first_seen[text[offset : offset + window_size]] != (doc_id, offset)
                if keep_first
                else counts[text[offset : offset + window_size]] > 1
            ):
                removed[offset : offset + window_size] = True
        spans = np.flatnonzero(np.diff(removed, prepend=False, append=False)).reshape(
            -1, 2
        )
        yield doc_id, len(text), tuple(map(tuple, spans.tolist())), np.frombuffer(
            text, np.uint8
        )[~removed].tobytes()


@pytest.mark.parametrize(
    ("size", "keep_first", "bucket_suffixes"),
    [(40, True, 400), (50, False, 30), (9, True, 10**6), (33, False, 10**6)],
)
def test_span_removal_matches_brute_force(spark, size, keep_first, bucket_suffixes):
    rng = random.Random(size)
    source = generate_text(rng, 400, "de")
    texts = [
        None,
        "",
        "short",
        "short",
        "a" * size,
        "b" * (size + 1),
        "xyz" * 200,
        "\0" * 90,
        generate_text(rng, 14_000, "es"),
    ]
    for _ in range(150):
        starts = (rng.randrange(len(source)) for _ in range(3))
        texts.append(
            "".join(
                source[offset : offset + rng.randint(size - 6, 3 * size)]
                + generate_text(rng, 5)
                for offset in starts
            )
        )
    texts += [
        generate_text(rng, 8) + source[:55] + generate_text(rng, 8) for _ in range(150)
    ] + [texts[20]] * 30
    texts += [texts[8][60_000:70_000], "".join(rng.choices("ab", [9, 1], k=3000))]
    duplicate_row = (len(texts), generate_text(rng, 40, "ru"))
    rows = [*enumerate(texts), duplicate_row, duplicate_row, (None, source[:300])]

    actual = remove_repeated_spans(
        make_documents_df(spark, rows), size, keep_first, bucket_suffixes
    ).collect()
    assert Counter(
        (row.doc_id, row.n_bytes, tuple(row.spans), bytes(row.kept)) for row in actual
    ) == Counter(deduplicate_spans_brute_force(rows, size, keep_first))


def test_longest_previous_factors_match_brute_force():
    text = bytes(random.Random(1).choices(b"ab", k=400))
    depth = 12
    starts = np.arange(len(text) - depth + 1)
    suffix_array, lcp = sort_suffixes(np.frombuffer(text, np.uint8), starts, depth)
    factors, sources = longest_previous_factors(suffix_array, lcp)

    def common_prefix_length(left, right):
        return len(
            os.path.commonprefix(
                [text[left : left + depth], text[right : right + depth]]
            )
        )

    assert factors.tolist() == [
        max(
            (common_prefix_length(offset, earlier) for earlier in range(offset)),
            default=0,
        )
        for offset in suffix_array
    ]
    for offset, factor, source in zip(
        suffix_array[factors > 0], factors[factors > 0], sources[factors > 0]
    ):
        assert (
            suffix_array[source] < offset
            and common_prefix_length(offset, suffix_array[source]) == factor
        )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_spans(make_documents_df(spark, [])).collect() == []


def test_repeated_passages_query_removes_every_occurrence(spark):
    rows = sorted(
        (doc["doc_id"], doc["text"]) for doc in read_input_rows("documents", "sf0.001")
    )
    assert sorted(
        map(tuple, queries.repeated_passages(spark, tables("sf0.001")).collect())
    ) == [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in deduplicate_spans_brute_force(
            rows, 400, keep_first=False
        )
    ]
