"""Test BPE encoding and decoding against the `tokenizers` library."""

import hashlib
import os
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from hazecast.llm import bpe, queries
from hazecast.llm.bpe_vocabulary import NO_TOKEN, Vocabulary
from hazecast.llm.text_arrays import to_utf8_buffers
from tests.llm.corpora import (
    make_documents_df,
    make_df,
    read_input_rows,
    get_executed_plan,
    generate_text,
    tables,
)

# Fragments that exercise edge cases in the pre-tokenization rules.
FRAGMENTS = [
    *"'stmdaZ7!. \n\t\r\x00\x1c\x85\xa0\u2003\u3000\u0301é²Ⅷ語😀\U00010d50\U000323b0\ufeff",
    *(
        "re",
        "ve",
        "ll",
        "  ",
        "aaa",
        "000",
        "====",
        "<|endoftext|>",
        "<|endof",
        "text|>",
    ),
]


@pytest.fixture(scope="module")
def vocabulary():
    return queries.default_vocabulary()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    )


def encode_with_reference(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_edge_case_and_random_texts_match_reference_and_round_trip(
    spark, vocabulary, library
):
    rng = random.Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(1, 14))) for _ in range(6000)]
    texts += [
        None,
        "",
        " " * 999,
        "a" * 20_001,
        generate_text(rng, 5000).replace(" ", ""),
        generate_text(rng, 350_000, "de"),
    ]
    rows = [*enumerate(texts), (None, "no id"), (7, "twice"), (7, "twice")]
    encoded = (
        bpe.encode(make_documents_df(spark, rows), vocabulary, with_decoded=True)
        .toArrow()
        .to_pylist()
    )
    assert Counter(
        (row["doc_id"], tuple(row["ids"]), row["decoded"]) for row in encoded
    ) == Counter(
        (doc_id, tuple(encode_with_reference(library, text)), text or "")
        for doc_id, text in rows
    )


def test_token_pair_is_compatible_iff_it_encodes_to_itself(vocabulary, library):
    rng = np.random.default_rng(2)
    repetitive_ids = [
        token_id
        for token, token_id in library.get_vocab().items()
        if set(token) in ({"a"}, {"0"}, {"-"})
    ]
    random_pairs = [
        rng.integers(0, upper_bound, (2, 9000)) for upper_bound in (900, 50_256)
    ]
    left, right = np.hstack([*random_pairs, rng.choice(repetitive_ids, (2, 4000))])
    pair_texts = [
        library.id_to_token(left_id) + library.id_to_token(right_id)
        for left_id, right_id in zip(left, right)
    ]
    encoded = (
        [token.id for token in library.model.tokenize(text)] for text in pair_texts
    )
    expected = [ids == pair for ids, *pair in zip(encoded, left, right)]
    assert vocabulary.compatible(left, right).tolist() == expected


def test_merges_only_words_with_incorrect_proposals(vocabulary, library, monkeypatch):
    words = sorted(
        {" " + word for word in generate_text(random.Random(3), 400).split()}
        | {" hello", " tokenization"}
    )
    data, offsets = to_utf8_buffers(pa.array(words))
    proposals = [
        part[part != NO_TOKEN].tolist()
        for part in np.split(vocabulary.propose(data, offsets), offsets[1:-1])
    ]
    incorrect_offsets = [
        start
        for word, start, proposal in zip(words, offsets, proposals)
        if proposal != encode_with_reference(library, word)
    ]
    merged_offsets = []
    monkeypatch.setattr(
        vocabulary, "merge", lambda _, starts, *args: merged_offsets.extend(starts)
    )
    vocabulary.encode_words(pa.array(words, pa.binary()))
    assert merged_offsets == incorrect_offsets
    assert 0 < len(incorrect_offsets) < len(words)


def test_decoding_arbitrary_ids_matches_reference(spark, vocabulary, library):
    rng = random.Random(4)
    id_lists = [
        rng.choices([*range(90, 256), 50_256, 60_000, 31_373], k=rng.randint(0, 9))
        for _ in range(2000)
    ]
    edge_cases = [(-1, None), (-2, [None, -5, 64])]
    df = make_df(
        spark,
        [*enumerate(id_lists), *edge_cases],
        doc_id=pa.int64(),
        ids=pa.list_(pa.int32()),
    )
    expected = {
        doc_id: library.decode(ids, skip_special_tokens=False)
        for doc_id, ids in enumerate(id_lists)
    }
    assert dict(bpe.decode(df, vocabulary).collect()) == {**expected, -1: "", -2: "a"}


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert (
        bpe.decode(
            bpe.encode(make_documents_df(spark, []), vocabulary), vocabulary
        ).collect()
        == []
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary(str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))


def test_query_returns_digests_without_shuffle(spark, library):
    def build_expected_row(doc):
        ids = encode_with_reference(library, doc["text"])
        digests = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), doc["text"] or "")
        )
        return doc["doc_id"], len(ids), *digests

    result = queries.token_round_trip(spark, tables())
    assert sorted(map(tuple, result.collect())) == sorted(
        map(build_expected_row, read_input_rows("documents"))
    )
    assert "Exchange" not in get_executed_plan(result)
