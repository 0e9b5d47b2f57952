"""Test that candidate filtering and banded alignment find exactly the same matches as a full alignment."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from hazecast.llm import decontamination, queries
from hazecast.llm.decontamination import (
    PassageIndex,
    MatchTolerance,
    drop_contaminated,
    find_leaks,
)
from hazecast.llm.text_arrays import to_code_points
from tests.llm.corpora import (
    make_documents_df,
    make_df,
    read_input_rows,
    get_executed_plan,
    generate_text,
    tables,
)


def make_benchmark_df(spark, rows):
    return make_df(spark, rows, item_id=pa.int64(), text=pa.string())


def normalise_text(text):
    return re.sub(r"[\W_]+", " ", (text or "").lower()).lstrip()


def min_edit_distance(passage, text):
    code_points = np.array([*map(ord, text)])
    positions = np.arange(len(text) + 1)
    costs = np.zeros(len(text) + 1, int)
    for char in passage:
        costs = np.minimum(
            costs + 1, np.append(costs[0] + 1, costs[:-1] + (code_points != ord(char)))
        )
        costs = np.minimum.accumulate(costs - positions) + positions
    return int(costs.min())


def find_leaks_brute_force(text, items):
    for item_id, item in items:
        item = normalise_text(item).rstrip()
        last_start = max(len(item) - 64, 0)
        edits = min(
            min_edit_distance(item[start : start + 64], normalise_text(text))
            for start in range(last_start + 1)
        )
        if len(item) >= 32 and edits <= int(0.08 * min(len(item), 64)):
            yield item_id, edits


def add_typos(rng, text, num_edits):
    """Return `text` with synthetic typos: random deletions, substitutions and insertions."""
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "x", text[pos] + "q"]) + text[pos + 1 :]
    return text


@pytest.mark.parametrize("passages_per_pass", [1000, 9])
def test_fuzzy_matches_agree_with_full_alignment(spark, passages_per_pass):
    rng = random.Random(1)
    items = [
        (item_id, generate_text(rng, 40, "es")[:length])
        for item_id, length in enumerate([20, 33, 39, 50, 64, 90, 200])
    ]
    texts = [None, "", "x"]
    for _ in range(150):
        item = rng.choice(items)[1]
        leak = add_typos(
            rng,
            rng.choice([item, item[30:130] or item]),
            rng.randint(0, len(item) // 7),
        )
        leak = rng.choice([leak, leak.upper(), leak.replace(" ", " ,\n")])
        texts.append(
            generate_text(rng, rng.choice([0, 15]), "es")
            + leak
            + generate_text(rng, rng.choice([0, 15]), "es")
        )
    result = find_leaks(
        make_documents_df(spark, enumerate(texts)),
        make_benchmark_df(spark, items),
        MatchTolerance(),
        passages_per_pass,
    )
    expected = {
        doc_id: list(find_leaks_brute_force(text, items))
        for doc_id, text in enumerate(texts)
    }
    assert {row.doc_id: row.leaks for row in result.collect()} == expected
    assert 40 < sum(map(bool, expected.values())) < 130


def test_finds_excerpts_at_any_item_offset(spark):
    # The benchmark item and the typos in its excerpts are synthetic.
    item = "".join(random.Random(4).choices("abcdefghijklmnop", k=100))
    texts, expected = [], []
    for start in range(len(item) - 63):
        for edits in (0, 3, 5, 6):
            excerpt = list(item[start : start + 64])
            excerpt[8 : 8 + 9 * edits : 9] = "x" * edits
            texts.append("z" * start + "".join(excerpt) + "z" * edits)
            expected.append([(1, edits)] if edits <= 5 else [])
    result = find_leaks(
        make_documents_df(spark, enumerate(texts)),
        make_benchmark_df(spark, [(1, item)]),
    )
    assert {row.doc_id: row.leaks for row in result.collect()} == dict(
        enumerate(expected)
    )


def test_batched_search_handles_repetitive_texts_and_respects_text_boundaries(
    monkeypatch,
):
    monkeypatch.setattr(decontamination, "_HITS_PER_STEP", 300)
    rng = random.Random(2)
    passages = ["ab" * 32, "a" * 40, generate_text(rng, 30)[:64]]
    texts = [
        add_typos(rng, "ab" * 200, 50),
        "a" * 36,
        "a" * 37,
        passages[2][:32],
        passages[2][32:],
        passages[2][4:],
    ]
    min_edits = {}
    for text_idx, passage_idx, edits in (
        PassageIndex(pa.array(passages), MatchTolerance())
        .matches(*to_code_points(pa.array(texts)))
        .T
    ):
        min_edits[text_idx, passage_idx] = min(
            edits, min_edits.get((text_idx, passage_idx), 99)
        )
    distances = {
        (t, p): min_edit_distance(passages[p], texts[t])
        for t in range(len(texts))
        for p in range(3)
    }
    assert min_edits == {
        pair: edits
        for pair, edits in distances.items()
        if edits <= 0.08 * len(passages[pair[1]])
    }


def test_handles_null_duplicate_long_and_empty_inputs(spark):
    rng = random.Random(3)
    item = generate_text(rng, 30)
    clean_text = generate_text(rng, 100)
    rows = [
        (1, item),
        (1, item),
        (None, item),
        (2, generate_text(rng, 90_000) + item),
        (3, clean_text),
        (3, clean_text),
        (None, None),
    ]
    docs = make_documents_df(spark, rows)
    items = make_benchmark_df(
        spark, [(7, item), (7, item), (None, item), (8, None), (9, "")]
    )
    result = find_leaks(docs.withColumnRenamed("rule", "leaks"), items).collect()
    assert Counter(tuple(row.leaks) for row in result) == {
        ((None, 0), (7, 0)): 4,
        (): 3,
    }
    clean_docs = drop_contaminated(docs, items)
    assert clean_docs.columns == docs.columns
    assert Counter((row.doc_id, row.text) for row in clean_docs.collect()) == Counter(
        rows[4:]
    )
    assert drop_contaminated(docs, make_benchmark_df(spark, [])).count() == len(rows)
    assert find_leaks(make_documents_df(spark, []), items).collect() == []


def test_query_flags_verbatim_items_in_single_pass_without_shuffle(spark):
    items = [item["text"] for item in read_input_rows("benchmark")]
    verbatim_ids = {
        doc["doc_id"]
        for doc in read_input_rows("documents")
        if any(item in doc["text"] for item in items)
    }
    result = queries.benchmark_leaks(spark, tables())
    assert (
        "Exchange" not in get_executed_plan(result)
        and get_executed_plan(result).count("ArrowEvalPython") == 1
    )
    flagged_ids = {row.doc_id for row in result.collect() if row.contaminated}
    assert verbatim_ids and verbatim_ids <= flagged_ids
    assert len(flagged_ids) <= 1.25 * len(verbatim_ids)
