"""Detect benchmark contamination in documents, including reformatted or lightly edited passages.

Both sides are normalised to lowercase letters and digits separated by single spaces. Passages are sliding windows
starting at every character of a benchmark item, and adjacent passages are indexed together as one chunk.
By the q-gram lemma, a passage of m characters that matches with at most k edits shares at least m + 1 - q(k + 1)
q-grams with the text, all on k + 1 adjacent diagonals. Each chunk's shared q-grams are counted in diagonal bands that
overlap by k (Rasmussen, Stoye and Myers, 2006), and its passages are aligned only in bands that reach this threshold.
The filter has no false negatives.

The chunks are sent to every task, so the corpus is not shuffled unless the benchmark needs multiple passes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazecast.llm.arrays import (
    bounded_slices,
    to_list_array,
    lengths_to_offsets,
    ranges,
    run_offsets,
)
from hazecast.llm.frames import let, materialize, unnest_doc_with_column, sanitize_text
from hazecast.llm.text_arrays import (
    to_code_points,
    normalise_chars,
    folding_table,
    text_slices,
)

LEAKS_SCHEMA = "ARRAY<STRUCT<item_id BIGINT, edits INT>>"
_BAND_STEP = 32
# Affects only speed: longer chunks shrink the index, but their passages overlap less, which makes pruning weaker.
_PASSAGES_PER_CHUNK = 16
_CHUNK_BITS = 24
_HITS_PER_STEP = 1 << 20
_ALIGNMENTS_PER_BATCH = 1 << 13
_HASH_FACTOR = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class MatchTolerance:
    """Fuzzy match thresholds. A leak is a benchmark passage that matches with at most `edit_rate` edits per character.

    A passage is any window of `passage_chars` characters in an item. A shorter item counts as a single passage. Items
    shorter than `min_chars` are ignored because they would match by chance.
    """

    passage_chars: int = 64
    min_chars: int = 32
    edit_rate: float = 0.08

    def budgets(self, lengths: np.ndarray) -> np.ndarray:
        """Return the maximum edit distance allowed for each passage length."""
        return (lengths * self.edit_rate).astype(np.int64)

    @property
    def gram_chars(self) -> int:
        """The largest q that guarantees every match shares at least one q-gram, for any passage length."""
        lengths = np.arange(self.min_chars, self.passage_chars + 1)
        return int((lengths // (self.budgets(lengths) + 1)).min())


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    passages_per_pass: int = 1 << 16,
) -> DataFrame:
    """Add a `leaks` column to `docs`, replacing any existing column of that name.

    The column lists the benchmark items found in `text`, sorted by `item_id`, each with the minimum `edits` over its
    passages. Null and empty texts never match on either side, duplicate items are listed once, and a null `item_id` is
    treated like any other ID. Texts are searched in full regardless of length. Duplicate rows and all other columns
    are preserved, and an empty benchmark flags no rows.

    A benchmark larger than `passages_per_pass` is searched in multiple passes to bound memory use per process. All
    passages in a chunk count as one towards this limit.
    """
    return unnest_doc_with_column(
        _with_leaks(docs, benchmark, tolerance, passages_per_pass),
        "leaks",
        F.col("leaks"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    passages_per_pass: int = 1 << 16,
) -> DataFrame:
    """Drop the rows that `find_leaks` would flag and return the rest unchanged."""
    return (
        _with_leaks(docs, benchmark, tolerance, passages_per_pass)
        .where(F.size("leaks") == 0)
        .select("doc.*")
    )


def chunk_benchmark(benchmark: DataFrame, tolerance: MatchTolerance) -> DataFrame:
    """Split benchmark items into normalised chunks, returned as distinct (`item_id`, `stretch`) rows.

    Chunks overlap so that every passage is fully contained in one of them.
    """
    char_table = folding_table(str.isalnum)
    chunk_chars = tolerance.passage_chars + _PASSAGES_PER_CHUNK - 1

    @F.arrow_udf("ARRAY<STRING>")
    def split_into_chunks(texts: pa.Array) -> pa.Array:
        code_points, offsets = normalise_chars(texts, char_table)
        chunks = []
        for item in np.split(code_points, offsets[1:-1]):
            item = item.tobytes().decode("utf-32-le").rstrip()
            last_start = max(len(item) - tolerance.passage_chars, 0)
            starts = (
                range(0, last_start + 1, _PASSAGES_PER_CHUNK)
                if len(item) >= tolerance.min_chars
                else []
            )
            chunks.append([item[start : start + chunk_chars] for start in starts])
        return pa.array(chunks, pa.list_(pa.string()))

    chunk_col = F.explode(split_into_chunks(sanitize_text(benchmark))).alias("stretch")
    return benchmark.select(F.col("item_id").cast("long"), chunk_col).distinct()


def _with_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance,
    passages_per_pass: int,
) -> DataFrame:
    """Return each input row as a `doc` struct alongside its `leaks`."""
    chunks = materialize(chunk_benchmark(benchmark, tolerance))
    num_passes = max(1, -(-chunks.count() // passages_per_pass))
    df = docs.select(F.struct("*").alias("doc"), "text")

    def search_pass(pass_idx: int) -> Column:
        pass_chunks = chunks.where(
            F.pmod(F.xxhash64("item_id", "stretch"), F.lit(num_passes)) == pass_idx
        )
        return _match_chunks(sanitize_text(df), pass_chunks.toArrow(), tolerance)

    if num_passes == 1:
        return df.select("doc", _min_edits_per_item(search_pass(0)).alias("leaks"))

    # Salt the join key to avoid skew from duplicate texts.
    df = df.withColumns({"digest": F.sha2("text", 256), "salt": F.hash("doc.doc_id")})
    pass_results = (
        materialize(
            df.select("digest", "salt", F.explode(search_pass(i)).alias("leak"))
        )
        for i in range(num_passes)
    )
    leaks = (
        reduce(DataFrame.union, pass_results)
        .groupBy("digest", "salt")
        .agg(F.collect_set("leak").alias("leaks"))
    )
    joined = df.drop("text").join(leaks, ["digest", "salt"], "left")
    return joined.select(
        "doc", _min_edits_per_item(F.coalesce("leaks", F.array())).alias("leaks")
    )


def _min_edits_per_item(leaks: Column) -> Column:
    def keep_first_per_item(sorted_leaks: Column) -> Column:
        return F.filter(
            sorted_leaks,
            lambda leak, i: (i == 0)
            | ~leak.item_id.eqNullSafe(F.get(sorted_leaks, i - 1).item_id),
        )

    return let(F.sort_array(leaks), keep_first_per_item)


def _match_chunks(text: Column, chunks: pa.Table, tolerance: MatchTolerance) -> Column:
    """Return the distinct (`item_id`, `edits`) pairs for chunks with a passage that matches the text."""
    char_table = folding_table(str.isalnum)

    @F.arrow_udf(LEAKS_SCHEMA)
    def search_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = PassageIndex(chunks["stretch"].combine_chunks(), tolerance)
        item_ids = (
            chunks["item_id"].combine_chunks().dictionary_encode(null_encoding="encode")
        )

        def match_texts(texts: pa.Array) -> pa.Array:
            matches = index.matches(*normalise_chars(texts, char_table))
            matches[1] = item_ids.indices.to_numpy()[matches[1]]
            doc_idx, item_idx, edits = np.unique(matches, axis=1)
            fields = [item_ids.dictionary.take(item_idx), edits.astype(np.int32)]
            leaks = pa.StructArray.from_arrays(fields, ["item_id", "edits"])
            return to_list_array(
                leaks, np.searchsorted(doc_idx, np.arange(len(texts) + 1))
            )

        for texts in batches:
            yield pa.concat_arrays(
                [match_texts(texts[text_slice]) for text_slice in text_slices(texts)]
            )

    return search_batches(text)


class PassageIndex:
    """Inverted index of chunk q-grams, keyed by hash. A hash collision can only cause an unnecessary alignment."""

    def __init__(self, chunks: pa.Array, tolerance: MatchTolerance):
        code_points, offsets = to_code_points(chunks)
        sizes = np.diff(offsets)
        max_size = int(sizes.max(initial=0))
        self._gram_chars = tolerance.gram_chars
        self._lengths = np.minimum(sizes, tolerance.passage_chars)
        self._last_starts = sizes - self._lengths
        self._budgets = tolerance.budgets(self._lengths)
        self._needed = self._lengths + 1 - self._gram_chars * (self._budgets + 1)
        self._overlap = int(self._budgets.max(initial=0))
        self._band_bits = max(_BAND_STEP - 1, self._overlap).bit_length()
        # Maximum number of text characters spanned by one chunk's hits within a single band.
        self._reach = max_size + (1 << self._band_bits) + self._overlap
        self._characters = np.zeros((len(chunks), max_size), np.uint32)
        self._characters[np.arange(max_size) < sizes[:, None]] = code_points

        counts = sizes - self._gram_chars + 1
        hashes = self._gram_hashes(code_points)[ranges(offsets[:-1], counts)]
        order = np.argsort(hashes)
        self._postings = run_offsets(hashes[order])
        self._grams = pd.Index(hashes[order[self._postings[:-1]]])
        self._stretch = np.repeat(np.arange(len(chunks), dtype=np.int32), counts)[order]
        self._place = ranges(0, counts).astype(np.int32)[order]
        self._filter_shift = max(32 - (32 * len(self._grams) + 1).bit_length(), 6)
        self._may_occur = np.zeros(1 << (32 - self._filter_shift), bool)
        self._may_occur[hashes >> self._filter_shift] = True

    def matches(self, code_points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Find the bands in which a passage matches within its edit budget.

        Returns an array with three rows: text index, chunk index and minimum edit distance.
        """
        results = [np.empty((3, 0), np.int64)]
        for candidates in self.dense_bands(code_points, offsets):
            for start in range(0, candidates.shape[1], _ALIGNMENTS_PER_BATCH):
                bands = candidates[:, start : start + _ALIGNMENTS_PER_BATCH]
                (text_idx, chunk_idx, _), edits = bands, self._fewest_edits(
                    code_points, offsets, bands
                )
                results.append(
                    np.unique(
                        np.stack([text_idx, chunk_idx, edits])[
                            :, edits <= self._budgets[chunk_idx]
                        ],
                        axis=1,
                    )
                )
        return np.concatenate(results, axis=1)

    def dense_bands(
        self, code_points: np.ndarray, offsets: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield the text index, chunk index and lowest diagonal of bands that meet the q-gram lemma's hit threshold."""
        hashes = self._gram_hashes(code_points)
        positions = np.flatnonzero(self._may_occur.take(hashes >> self._filter_shift))
        gram_ids = self._grams.get_indexer(hashes[positions])
        positions = positions[gram_ids >= 0]
        gram_ids = gram_ids[gram_ids >= 0]
        hit_counts = self._postings[gram_ids + 1] - self._postings[gram_ids]
        # Add a gap between texts so that no band counts hits from more than one text.
        shifts = np.arange(1, len(offsets)) * 2 * self._reach
        positions += np.repeat(shifts, np.diff(np.searchsorted(positions, offsets)))

        for batch in bounded_slices(lengths_to_offsets(hit_counts), _HITS_PER_STEP):
            batch = slice(
                batch.start,
                np.searchsorted(positions, positions[batch.stop - 1] + self._reach),
            )
            posting_idx = ranges(self._postings[gram_ids[batch]], hit_counts[batch])
            diagonals = (
                np.repeat(positions[batch], hit_counts[batch])
                - self._place[posting_idx]
            )
            keys = (
                diagonals >> self._band_bits << _CHUNK_BITS | self._stretch[posting_idx]
            )
            in_overlap = diagonals & ((1 << self._band_bits) - 1) < self._overlap
            keys = np.sort(
                np.concatenate([keys, keys[in_overlap] - (1 << _CHUNK_BITS)])
            )
            runs = run_offsets(keys)
            band_idx = keys[runs[:-1]] >> _CHUNK_BITS
            chunk_idx = keys[runs[:-1]] & ((1 << _CHUNK_BITS) - 1)
            is_dense = np.diff(runs) >= self._needed[chunk_idx]
            min_diagonal = band_idx[is_dense] << self._band_bits
            text_idx = (
                np.searchsorted(
                    offsets[:-1] + shifts, min_diagonal + self._reach, "right"
                )
                - 1
            )
            yield np.stack(
                [text_idx, chunk_idx[is_dense], min_diagonal - shifts[text_idx]]
            )

    def _fewest_edits(
        self, code_points: np.ndarray, offsets: np.ndarray, bands: np.ndarray
    ) -> np.ndarray:
        """Return each band's minimum edit distance over the passages in its chunk, capped at the budget plus one.

        The edit distance of the substring shared by all passages is a lower bound, so a band stops once it reaches it.
        """
        lengths = self._lengths[bands[1]]
        last_starts = self._last_starts[bands[1]]
        lower_bound = self._align(
            code_points,
            offsets,
            bands,
            last_starts,
            np.maximum(lengths - last_starts, 0),
        )
        min_edits = self._budgets[bands[1]] + 1
        for start in range(last_starts.max() + 1):
            active = np.flatnonzero((lower_bound < min_edits) & (start <= last_starts))
            if not len(active):
                break
            edits = self._align(
                code_points, offsets, bands[:, active], start, lengths[active]
            )
            min_edits[active] = np.minimum(min_edits[active], edits)
        return min_edits

    def _align(
        self,
        code_points: np.ndarray,
        offsets: np.ndarray,
        bands: np.ndarray,
        chunk_offset: np.ndarray | int,
        lengths: np.ndarray,
    ) -> np.ndarray:
        """Compute the banded edit distance from a substring of each chunk to its best match in the band's text."""
        start = offsets[bands[0]]
        end = offsets[bands[0] + 1]
        chunk_idx = bands[1]
        diagonal = bands[2]
        width = (1 << self._band_bits) + self._overlap
        columns = np.minimum(
            chunk_offset + np.arange(lengths.max())[:, None],
            self._characters.shape[1] - 1,
        )
        positions = diagonal + chunk_offset + np.arange(lengths.max() + width)[:, None]
        text = np.where(
            (start <= positions) & (positions < end),
            code_points.take(positions, mode="clip"),
            0,
        )
        gap_costs = np.arange(width, dtype=np.int32)[:, None]
        costs = np.zeros((width, len(chunk_idx)), np.int32)
        edits = np.zeros(len(chunk_idx), np.int64)
        for row, characters in enumerate(self._characters[chunk_idx, columns]):
            deletion_costs = costs[1:] + 1
            costs += text[row : row + width] != characters
            np.minimum(costs[:-1], deletion_costs, out=costs[:-1])
            costs = np.minimum.accumulate(costs - gap_costs) + gap_costs
            edits[lengths == row + 1] = costs[:, lengths == row + 1].min(axis=0)
        return edits

    def _gram_hashes(self, code_points: np.ndarray) -> np.ndarray:
        hashes = np.zeros(max(len(code_points) - self._gram_chars + 1, 0), np.uint32)
        for i in range(self._gram_chars):
            hashes += code_points[i : i + len(hashes)]
            hashes *= _HASH_FACTOR
        return hashes
