"""Finds and redacts credentials using a trigram index.

The index is partitioned by document, as in a search engine: each row holds a segment of documents and the posting
lists of their trigrams. Spark evaluates each rule's Boolean trigram query as intersections and unions of posting lists,
and the rule's regex runs only on the resulting candidates. A rule with no required trigrams runs on every text. Posting
lists are co-located with their texts, so nothing is shuffled and no list grows with the corpus.
"""

import re
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, MapType, StructType

from hazecast.llm.arrays import to_list_array, run_offsets
from hazecast.llm.frames import unnest_doc_with_column, sanitize_text
from hazecast.llm.text_arrays import text_slices, to_utf8_buffers
from hazecast.llm.trigram_queries import MATCH_ALL, TrigramQuery, trigram_query

SEGMENT_BYTES = 1 << 19
_SPANS_SCHEMA = "ARRAY<STRUCT<kind STRING, start INT, end INT>>"
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)


@dataclass(frozen=True)
class Rule:
    """Detects one kind of secret as leftmost, non-overlapping matches with at least `min_chars` characters in `group`.

    Character classes and case folding are ASCII-only.
    """

    kind: str
    pattern: str
    min_chars: int = 1
    group: int = 0

    def compiled(self) -> re.Pattern:
        """Compile the pattern in ASCII mode."""
        return re.compile(self.pattern, re.ASCII)


# Secrets identified by their context or character set.
GENERIC_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
        2,
    ),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
)
# The published formats of widely used credentials.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:[\w\s+/=:,-]{0,16384}?-----END [A-Z ]*KEY-----)?",
    ),
    Rule("github_token", r"\b(?:gh[opsru]_[A-Za-z0-9]{36,}|github_pat_\w{22,})"),
    Rule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("stripe_key", r"\b[rs]k_(?:live|test)_[A-Za-z0-9]{16,}"),
    Rule("google_key", r"\bAIza[\w-]{35}"),
    Rule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    Rule("bearer_token", r"(?i)\bauthorization: *bearer +[\w.~+/-]{16,}=*"),
    Rule("url_password", r"://[^\s/:@]+:[^\s/:@]+@"),
)
RULES = GENERIC_RULES + FORMAT_RULES


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add a `secrets` column to `docs`, replacing any existing column of that name. See `search_index`."""
    return search_index(build_index(docs, _collect_rule_trigrams(rules)), rules)


def redact_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, mask: str = "[REDACTED]"
) -> DataFrame:
    """Replace each run of adjacent or overlapping secrets in the `text` column with `mask`.

    Null texts, texts without secrets and all other columns are left unchanged.
    """

    @F.arrow_udf("STRING")
    def redact_texts(texts: pa.Array, candidate_flags: pa.Array) -> pa.Array:
        verified = _verify_candidates(texts, candidate_flags, rules)
        return pa.array(
            [
                _mask_spans(text, spans, mask) if spans else None
                for text, spans in verified
            ],
            pa.string(),
        )

    candidates = find_candidates(
        build_index(docs, _collect_rule_trigrams(rules)), rules
    )
    return unnest_doc_with_column(
        candidates,
        "text",
        F.coalesce(redact_texts(sanitize_text(candidates), "suspected"), "text"),
    )


def build_index(docs: DataFrame, trigrams: Collection[int] | None = None) -> DataFrame:
    """Build an index with one row per segment: `docs` as structs, and `postings` mapping trigrams to indices in `docs`.

    A full index can be written to a table and reused with any rules. An index restricted to `trigrams` is much cheaper,
    but only supports rules that use no other trigrams.
    """
    selected_trigrams = (
        None if trigrams is None else np.array(sorted(trigrams), np.int64)
    )

    def index_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        is_indexed = np.zeros(1 << 24, bool)
        is_indexed[slice(None) if selected_trigrams is None else selected_trigrams] = (
            True
        )
        for batch in batches:
            texts = pc.ascii_lower(batch["doc"].field("text").fill_null(""))
            for row_slice in text_slices(texts, SEGMENT_BYTES):
                segment = to_list_array(
                    batch["doc"][row_slice],
                    np.array([0, row_slice.stop - row_slice.start]),
                )
                yield pa.record_batch(
                    {
                        "docs": segment,
                        "postings": _postings(texts[row_slice], is_indexed),
                    }
                )

    sanitized = docs.withColumn(
        "text", F.when(F.col("text").isNotNull(), sanitize_text(docs))
    )
    doc_structs = sanitized.select(F.struct("*").alias("doc"))
    postings_type = MapType(IntegerType(), ArrayType(IntegerType()))
    schema = (
        StructType()
        .add("docs", ArrayType(doc_structs.schema["doc"].dataType))
        .add("postings", postings_type)
    )
    return doc_structs.mapInArrow(index_batches, schema)


def find_candidates(index: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return each indexed `doc` with its `text` and a `suspected` array holding one candidate flag per rule."""

    def evaluate_term(term: int | TrigramQuery) -> Column:
        if isinstance(term, TrigramQuery):
            return reduce(
                F.array_intersect if term.needs_all else F.array_union,
                map(evaluate_term, term.terms),
            )
        return F.expr(f"coalesce(postings[{term}], array())")

    queries = (trigram_query(rule.compiled()) for rule in rules)
    positions_by_rule = F.array(
        *(
            F.lit(None) if query == MATCH_ALL else evaluate_term(query)
            for query in queries
        )
    )
    segments = index.select(
        "docs", positions_by_rule.cast("ARRAY<ARRAY<INT>>").alias("by_rule")
    )
    exploded = segments.select("by_rule", F.posexplode("docs").alias("position", "doc"))
    candidate_flags = F.transform(
        "by_rule",
        lambda positions: positions.isNull()
        | F.array_contains(positions, F.col("position")),
    )
    return exploded.select("doc", "doc.text", candidate_flags.alias("suspected"))


def search_index(index: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return every indexed row with its `secrets`: the `kind`, `start` and exclusive `end` of each full match.

    Offsets are in characters. Matches are sorted by start, then by rule order, and those of different rules may
    overlap. Null and empty texts have no matches, and long texts are scanned in full. Duplicate rows are preserved, an
    empty input returns no rows, and only the `text` column is scanned.
    """

    @F.arrow_udf(_SPANS_SCHEMA)
    def find_secret_spans(texts: pa.Array, candidate_flags: pa.Array) -> pa.Array:
        return pa.array(
            [spans for _, spans in _verify_candidates(texts, candidate_flags, rules)],
            _SPANS_ARROW_TYPE,
        )

    candidates = find_candidates(index, rules)
    return unnest_doc_with_column(
        candidates, "secrets", find_secret_spans(sanitize_text(candidates), "suspected")
    )


def _collect_rule_trigrams(rules: Sequence[Rule]) -> set[int]:
    return set().union(*(trigram_query(rule.compiled()).trigrams() for rule in rules))


def _postings(texts: pa.Array, is_indexed: np.ndarray) -> pa.MapArray:
    data, offsets = to_utf8_buffers(texts)
    data_int32 = data.astype(np.int32)
    trigrams = data_int32[:-2] << 16 | data_int32[1:-1] << 8 | data_int32[2:]
    starts = np.flatnonzero(is_indexed.take(trigrams))
    text_indices = np.searchsorted(offsets, starts, "right") - 1
    pairs = np.unique(
        (trigrams[starts].astype(np.int64) << 32 | text_indices)[
            starts + 3 <= offsets[text_indices + 1]
        ]
    )
    posting_offsets = run_offsets(pairs >> 32)
    keys = pa.array(pairs[posting_offsets[:-1]] >> 32, pa.int32())
    return pa.MapArray.from_arrays(
        [0, len(keys)], keys, to_list_array(pairs.astype(np.int32), posting_offsets)
    )


def _verify_candidates(
    texts: pa.Array, candidate_flags: pa.Array, rules: Sequence[Rule]
) -> Iterator[tuple[str, list[tuple]]]:
    """Yield each text with its regex matches, running only the rules for which it is a candidate."""
    patterns = [rule.compiled() for rule in rules]
    for text, flags in zip(texts.to_pylist(), candidate_flags.to_pylist()):
        spans = [
            (rule.kind, *match.span())
            for rule, pattern, is_candidate in zip(rules, patterns, flags)
            if is_candidate
            for match in pattern.finditer(text)
            if len(match[rule.group] or "") >= rule.min_chars
        ]
        yield text, sorted(spans, key=lambda span: span[1])


def _mask_spans(text: str, spans: list[tuple], mask: str) -> str:
    unmasked_parts, masked_end = [], 0
    for _, start, end in spans:
        if start > masked_end or not unmasked_parts:
            unmasked_parts.append(text[masked_end:start])
        masked_end = max(masked_end, end)
    return mask.join([*unmasked_parts, text[masked_end:]])
