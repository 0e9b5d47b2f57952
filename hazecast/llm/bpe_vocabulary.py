"""An array-backed byte-level BPE vocabulary with vectorized encoding in three steps: propose, verify and merge.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is the encoding of that pair's
bytes (Berglund and van der Merwe, 2023). A cheap proposal can thus be verified locally, and few words need merging.

The steps share one layout: an array with one slot per input byte, with each token id stored at its start offset.
"""

import heapq
import json
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from hazecast.llm.arrays import (
    list_sums,
    lengths_to_offsets,
    list_parent_indices,
    ranges,
)
from hazecast.llm.text_arrays import to_utf8_buffers

NO_TOKEN = -1
_NO_MERGE = 2**31 - 1
# Each vectorized pass handles one byte or merge per word. This bounds the number of passes regardless of word length.
_SHORT_WORD_THRESHOLD = 128
# Bytes that map to their own code point in a tokenizer file. The rest map to code points starting at U+0100.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


class Vocabulary:
    """Tokens and merge rules loaded from a tokenizer.json file. Memory usage depends only on that file."""

    def __init__(self, path: str):
        tokenizer = json.loads(Path(path).read_text(encoding="utf-8"))
        _require_plain_byte_level_bpe(tokenizer)
        vocab = tokenizer["model"]["vocab"]
        self.added = {
            token["content"]: token["id"] for token in tokenizer["added_tokens"]
        }

        unprintable = (byte for byte in range(256) if byte not in _PRINTABLE_BYTES)
        byte_decoder = {0x100 + i: byte for i, byte in enumerate(unprintable)}
        bytes_by_id = {
            token_id: token.translate(byte_decoder).encode("latin-1")
            for token, token_id in vocab.items()
        }
        bytes_by_id |= {
            token_id: token.encode() for token, token_id in self.added.items()
        }
        tokens = [
            bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 1)
        ]
        self.token_bytes, self.token_offsets = to_utf8_buffers(
            pa.array(tokens, pa.binary())
        )
        self._byte_tokens = np.array(
            [tokens.index(bytes([byte])) for byte in range(256)], np.int32
        )

        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in tokenizer["model"]["merges"]
        ]
        merges = np.array(
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs],
            np.int32,
        )
        self._left, self._right, self._merged = merges.T.copy()
        self._pairs = pd.Index(self._left.astype(np.int64) << 32 | self._right)
        ranks = np.arange(len(merges))
        self._made_at = np.full(len(tokens), -1)
        self._made_at[self._merged] = ranks
        if (self._made_at[self._merged] != ranks).any() or (
            self._made_at[merges[:, :2].T] >= ranks
        ).any():
            raise ValueError(
                "Every token must come from one merge, which ranks after the merges of its parts."
            )

        # A token is unreachable if merging its own bytes does not produce it. Such tokens must never be proposed.
        starts = self.token_offsets[self._merged]
        lengths = np.diff(self.token_offsets)[self._merged]
        token_slots = np.full(len(self.token_bytes), NO_TOKEN, np.int32)
        self.merge(self.token_bytes, starts, lengths, token_slots)
        reachable = (
            *self._byte_tokens,
            *self._merged[token_slots[starts] == self._merged],
        )
        self._edges, self._node_tokens = _build_trie(
            {token_id: tokens[token_id] for token_id in reachable}
        )

    def encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode words, returning a flat array of token ids and per-word offsets."""
        data, offsets = to_utf8_buffers(words)
        token_slots = self.propose(data, offsets)
        starts = np.flatnonzero(token_slots != NO_TOKEN)
        tokens = token_slots[starts]
        word_idx = list_parent_indices(np.searchsorted(starts, offsets))
        pair_idx = np.flatnonzero(word_idx[1:] == word_idx[:-1])
        needs_merge = np.zeros(len(words), bool)
        needs_merge[
            word_idx[pair_idx[~self.compatible(tokens[pair_idx], tokens[pair_idx + 1])]]
        ] = True
        self.merge(
            data, offsets[:-1][needs_merge], np.diff(offsets)[needs_merge], token_slots
        )

        for content, token_id in self.added.items():
            for i in np.flatnonzero(
                pc.equal(words, pa.scalar(content.encode(), words.type))
            ):
                token_slots[offsets[i] : offsets[i + 1]] = NO_TOKEN
                token_slots[offsets[i]] = token_id
        return token_slots[token_slots != NO_TOKEN], lengths_to_offsets(
            list_sums(token_slots != NO_TOKEN, offsets)
        )

    def propose(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Propose tokens by greedy left-to-right longest matching. Long words are split into chunks."""
        chunk_counts = -(-np.diff(offsets) // _SHORT_WORD_THRESHOLD)
        start = (
            np.repeat(offsets[:-1], chunk_counts)
            + ranges(0, chunk_counts) * _SHORT_WORD_THRESHOLD
        )
        end = np.minimum(
            start + _SHORT_WORD_THRESHOLD, np.repeat(offsets[1:], chunk_counts)
        )
        token_slots = np.full(len(data), NO_TOKEN, np.int32)
        token_lengths = np.diff(self.token_offsets)
        while len(start):
            node = data[start].astype(np.int64)
            active, depth = np.flatnonzero(start + 1 < end), 1
            while len(active):
                edge_idx = self._edges.get_indexer(
                    node[active] << 8 | data[start[active] + depth]
                )
                active, depth = active[edge_idx >= 0], depth + 1
                node[active] = edge_idx[edge_idx >= 0] + 256
                active = active[start[active] + depth < end[active]]
            token_slots[start] = longest_match = self._node_tokens[node]
            start += token_lengths[longest_match]
            start, end = start[start < end], end[start < end]
        return token_slots

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check whether BPE-encoding the bytes of each token pair reproduces that pair.

        The merges that produced the two tokens are undone in reverse order. The pair is incompatible if, at any step,
        a merge across the token boundary takes priority over the one just undone. Ties go to the leftmost merge.
        """
        is_compatible = np.ones(len(left), bool)
        pending = np.arange(len(left))
        rank_limit = _NO_MERGE
        while len(pending):
            crosses_boundary = self._ranks(left, right) < rank_limit
            is_compatible[pending[crosses_boundary]] = False
            left_rank = self._made_at[left]
            right_rank = self._made_at[right]
            undo_left = left_rank > right_rank
            active = np.flatnonzero(~crosses_boundary & (undo_left | (right_rank >= 0)))
            left = np.where(undo_left, self._right[left_rank], left)[active]
            right = np.where(undo_left, right, self._left[right_rank])[active]
            pending = pending[active]
            rank_limit = np.maximum(left_rank, right_rank + 1)[active]
        return is_compatible

    def merge(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        token_slots: np.ndarray,
    ) -> None:
        """Run exact BPE on the words, updating `token_slots` in place. The leftmost lowest-rank pair merges first."""
        token_slots[ranges(starts, lengths)] = NO_TOKEN
        is_short = lengths <= _SHORT_WORD_THRESHOLD
        self._merge_short_words(data, starts[is_short], lengths[is_short], token_slots)
        for start, end in zip(starts[~is_short], (starts + lengths)[~is_short]):
            token_slots[start:end] = self._merge_long_word(data[start:end])

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pairs.get_indexer(left.astype(np.int64) << 32 | right) & _NO_MERGE

    def _merge_short_words(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        token_slots: np.ndarray,
    ) -> None:
        """Merge words in matrices grouped by token count. Each merge moves a word to the next narrower matrix."""
        max_width = lengths.max(initial=0)
        tokens, ranks, word_starts = (
            np.empty((0, max_width), np.int32),
            np.empty((0, max_width), np.int32),
            starts[:0],
        )
        token_lengths = np.diff(self.token_offsets)
        for width in range(max_width, 0, -1):
            new_starts = starts[lengths == width]
            new_tokens = self._byte_tokens[data[new_starts[:, None] + np.arange(width)]]
            new_ranks = (
                self._ranks(new_tokens.ravel(), np.roll(new_tokens, -1).ravel())
                .astype(np.int32)
                .reshape(-1, width)
            )
            tokens, ranks = np.concatenate([tokens, new_tokens]), np.concatenate(
                [ranks, new_ranks]
            )
            word_starts = np.concatenate([word_starts, new_starts])
            ranks[:, -1] = _NO_MERGE

            merge_idx = ranks.argmin(axis=1) + np.arange(len(ranks)) * width
            done = ranks.take(merge_idx) == _NO_MERGE
            sizes = token_lengths[tokens[done]]
            token_slots[word_starts[done, None] + sizes.cumsum(axis=1) - sizes] = (
                tokens[done]
            )

            merge_idx, word_starts, keep_mask = (
                merge_idx[~done],
                word_starts[~done],
                np.repeat(~done, width),
            )
            merged = self._merged[ranks.take(merge_idx)]
            tokens.put(merge_idx, merged)
            # At word boundaries these index into another row, but only affect last-column ranks, which are reset.
            ranks.put(merge_idx - 1, self._ranks(tokens.take(merge_idx - 1), merged))
            ranks.put(
                merge_idx, self._ranks(merged, tokens.take(merge_idx + 2, mode="wrap"))
            )
            keep_mask[merge_idx + 1] = False
            tokens, ranks = (
                matrix.ravel()[keep_mask].reshape(len(word_starts), width - 1)
                for matrix in (tokens, ranks)
            )

    def _merge_long_word(self, word: np.ndarray) -> list[int]:
        """Merge an n-byte word in O(n log n) time, using a min-heap of pairs and a linked list of tokens."""
        byte_tokens = self._byte_tokens[word]
        ranks = [*self._ranks(byte_tokens[:-1], byte_tokens[1:]).tolist(), _NO_MERGE]
        tokens = byte_tokens.tolist()
        prev_pos = list(range(-1, len(word)))
        next_pos = list(range(1, len(word) + 1))
        heap = sorted(
            (rank, pos) for pos, rank in enumerate(ranks) if rank != _NO_MERGE
        )
        while heap:
            rank, pos = heapq.heappop(heap)
            if ranks[pos] != rank:
                continue
            removed_pos = next_pos[pos]
            tokens[pos], tokens[removed_pos], ranks[removed_pos] = (
                int(self._merged[rank]),
                NO_TOKEN,
                _NO_MERGE,
            )
            next_pos[pos], prev_pos[next_pos[removed_pos]] = next_pos[removed_pos], pos
            for left in (pos, prev_pos[pos]) if pos else (pos,):
                ranks[left] = _NO_MERGE
                if (
                    next_pos[left] < len(word)
                    and (pair := tokens[left] << 32 | tokens[next_pos[left]])
                    in self._pairs
                ):
                    ranks[left] = self._pairs.get_loc(pair)
                    heapq.heappush(heap, (ranks[left], left))
        return tokens


def _build_trie(tokens: dict[int, bytes]) -> tuple[pd.Index, np.ndarray]:
    """Build a byte trie, returning its edges and the longest matching token at each node.

    Nodes 0 to 255 represent single bytes, and edge `node << 8 | byte` leads to node 256 plus the edge's index.
    """
    edges: dict[int, int] = {}
    longest_match = [NO_TOKEN] * 256
    for token_id, token in sorted(tokens.items(), key=lambda entry: len(entry[1])):
        node = token[0]
        for byte in token[1:]:
            if (edge := node << 8 | byte) not in edges:
                edges[edge] = len(longest_match)
                longest_match.append(longest_match[node])
            node = edges[edge]
        longest_match[node] = token_id
    return pd.Index(list(edges), dtype=np.int64), np.array(longest_match, np.int32)


def _require_plain_byte_level_bpe(tokenizer: dict) -> None:
    model = tokenizer["model"]
    pretokenizer = tokenizer.get("pre_tokenizer") or {}
    unsupported_options = [
        tokenizer.get("normalizer"),
        pretokenizer.get("add_prefix_space"),
        not pretokenizer.get("use_regex", True),
        *(
            model.get(name)
            for name in (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        ),
        *(
            token.get(name)
            for token in tokenizer["added_tokens"]
            for name in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (model.get("type"), pretokenizer.get("type")) != ("BPE", "ByteLevel") or any(
        unsupported_options
    ):
        raise ValueError(
            "Only byte-level BPE without a normalizer, affixes or dropout is supported."
        )
