"""Test the sharded Katz backoff model against a dictionary-based reference, across shard layouts."""

import math
import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest

from hazecast.llm import queries
from hazecast.llm.katz import KatzModel, fit_katz, good_turing_discounts
from hazecast.llm.katz_scoring import score_texts
from hazecast.llm.parcels import pack, unpack
from tests.llm.corpora import make_documents_df, read_input_rows, tables

END_TOKEN = None


def tokenize(text):
    return [*(text or "").encode().lower().split(), END_TOKEN]


class ReferenceKatzModel:
    def __init__(self, texts, order):
        self.order = order
        self.after = defaultdict(Counter)
        for context, word in (ngram for text in texts for ngram in self.grams(text)):
            for start in range(order):
                self.after[context[start:]][word] += 1
        self.times = Counter(
            (len(context), count)
            for context, word_counts in self.after.items()
            for count in word_counts.values()
        )
        self.weights = cache(self.weights)

    def grams(self, text):
        tokens = [END_TOKEN] * (self.order - 1) + tokenize(text)
        return [
            (tuple(tokens[i - self.order + 1 : i]), tokens[i])
            for i in range(self.order - 1, len(tokens))
        ]

    def discounted(self, context, count):
        count_of_counts = [
            self.times[len(context), r] for r in (1, 6, count, count + 1)
        ]
        if count > 5 or count_of_counts[0] in (0, 6 * count_of_counts[1]):
            return count
        cutoff_correction = 6 * count_of_counts[1] / count_of_counts[0]
        discount = (
            (count + 1) * count_of_counts[3] / (count * count_of_counts[2])
            - cutoff_correction
        ) / (1 - cutoff_correction)
        return count * discount if 0 < discount < 1 else count

    def weights(self, context):
        word_counts = self.after[context]
        total = word_counts.total() + all(
            self.discounted(context, count) == count for count in word_counts.values()
        )
        leftover_mass = (
            1
            - math.fsum(
                self.discounted(context, count) for count in word_counts.values()
            )
            / total
        )
        return total, leftover_mass / (
            1
            - math.fsum(
                self.probability(context[1:], word) for word in word_counts if context
            )
        )

    def probability(self, context, word):
        total, backoff = self.weights(context)
        if count := self.after[context][word]:
            return self.discounted(context, count) / total
        return backoff * self.probability(context[1:], word) if context else backoff

    def report(self, text):
        unigrams = self.after[()]
        counts = [unigrams[token] for token in tokenize(text)]
        smoothed_total = unigrams.total() + len(unigrams)
        base_score = sum(
            math.log10((count + 1) / (smoothed_total + 1)) for count in counts
        )
        score = sum(math.log10(self.probability(*ngram)) for ngram in self.grams(text))
        return np.array([len(counts), sum(map(bool, counts)), base_score, score])


def generate_skewed_text(rng, num_words):
    return " ".join(
        rng.choice("wW") + str(int(rng.paretovariate(0.45))) for _ in range(num_words)
    )


@pytest.mark.parametrize(
    ("order", "layout"),
    [
        (1, {}),
        (3, {"shard_tokens": 600, "lexicon_words": 50, "fan_out": 8}),
        (4, {"shard_tokens": 3000}),
    ],
)
def test_scores_match_reference_model(spark, order, layout):
    rng = random.Random(1)
    train_texts = [
        generate_skewed_text(rng, rng.randint(0, 120)) for _ in range(200)
    ] + [None, "", "É é\xa0x\x0b\x1cy"]
    train_texts += ["hot pair " + generate_skewed_text(rng, 1) for _ in range(1500)]
    eval_rows = [
        *enumerate(train_texts),
        *((-i, generate_skewed_text(rng, 60) + " unheard") for i in range(1, 60)),
    ]
    eval_rows += [
        (None, "no id"),
        (None, None),
        (5, train_texts[5]),
        (2**62, generate_skewed_text(rng, 30_000)),
    ]
    eval_rows += [(10_000 + i, "hot but never seen " * 100) for i in range(50)]

    model = fit_katz(make_documents_df(spark, enumerate(train_texts)), order, **layout)
    reference = ReferenceKatzModel(train_texts, order)
    expected = defaultdict(int)
    for doc_id, text in eval_rows:
        expected[doc_id] += reference.report(text)
    rows = score_texts(
        make_documents_df(spark, eval_rows), model, waves=2, task_tokens=3000
    ).collect()
    assert len(rows) == len(expected)
    np.testing.assert_allclose(
        [row[1:] for row in rows], [expected[row.doc_id] for row in rows], rtol=1e-9
    )
    assert model.tables[-1].sharding.route.shards > 3 or not layout


def test_reloaded_model_conditional_probabilities_sum_to_one(spark, tmp_path):
    rng = random.Random(2)
    train_texts = [generate_skewed_text(rng, 30) for _ in range(40)]
    next_words = sorted(
        {word for text in train_texts for word in text.lower().split()} | {"unknown"}
    )
    contexts = ["w1", "w2", next_words[-1], "unknown"]
    texts = [
        "",
        *next_words,
        *(f"{context} {word}" for context in contexts for word in next_words),
    ]
    fit_katz(
        make_documents_df(spark, enumerate(train_texts)), order=2, shard_tokens=100
    ).save(str(tmp_path))
    model = KatzModel.load(spark, str(tmp_path))
    scored_rows = score_texts(
        make_documents_df(spark, enumerate(texts)), model, waves=1
    ).collect()
    text_probs = {texts[row.doc_id]: 10**row.score for row in scored_rows}

    reference = ReferenceKatzModel(train_texts, 2)
    prefix_probs = {
        text: prob / reference.probability(*reference.grams(text)[-1])
        for text, prob in text_probs.items()
    }
    assert text_probs[""] + sum(
        prefix_probs[word] for word in next_words
    ) == pytest.approx(1, abs=1e-12)
    for context in contexts:
        continuation_mass = text_probs[context] + sum(
            prefix_probs[f"{context} {word}"] for word in next_words
        )
        assert continuation_mass / prefix_probs[context] == pytest.approx(1, abs=1e-12)


def test_discounted_mass_equals_singleton_count():
    count_of_counts = np.array([0, 1000, 300, 140, 80, 50, 35])
    assert (
        (1 - good_turing_discounts(count_of_counts)) * count_of_counts * np.arange(7)
    ).sum() == pytest.approx(1000)
    assert good_turing_discounts(np.zeros(7, int)).tolist() == [1] * 7


def test_empty_tables(spark):
    model = fit_katz(make_documents_df(spark, []), order=2)
    assert score_texts(make_documents_df(spark, [(1, "a b")]), model).collect() == [
        (1, 3, 0, 0, 0)
    ]
    assert score_texts(make_documents_df(spark, []), model).collect() == []


def test_pack_unpack_round_trips_full_int64_range():
    for tuples in (
        np.array([[0, 2**24 - 2, 2**24 - 1], [-1, -(2**63), 2**63 - 1]]),
        np.empty((3, 0), np.int64),
    ):
        np.testing.assert_array_equal(unpack(pack(tuples)), tuples)


def test_query_scores_all_documents_with_model_fit_on_training_split(spark):
    texts = {
        doc["doc_id"]: doc["text"] for doc in read_input_rows("documents", "sf0.001")
    }
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    reference = ReferenceKatzModel(
        [text for doc_id, text in texts.items() if doc_id not in held_out_ids], 3
    )
    rows = queries.language_model_scores(spark, tables("sf0.001")).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        assert (row.held_out, row.train_tokens) == (
            row.doc_id in held_out_ids,
            reference.after[()].total(),
        )
        assert [row.n_tokens, row.n_known, row.base_score, row.score] == pytest.approx(
            reference.report(texts[row.doc_id])
        )
