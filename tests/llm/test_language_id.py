"""Test language identification and mixture proportions on unseen texts."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from hazecast.llm import queries
from hazecast.llm.language_id import (
    choose_mixtures,
    fit_language_model,
    filter_identified_docs,
    predict_language,
)
from tests.llm.corpora import (
    SYLLABLES,
    make_documents_df,
    read_input_rows,
    generate_text,
    tables,
)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (doc_id, generate_text(rng, 400, lang), lang)
        for doc_id, lang in enumerate([*SYLLABLES] * 8)
    ]
    return fit_language_model(
        make_documents_df(
            spark,
            [*rows, (None, None, "en"), (1, "123", "xx"), (2, "unlabelled", None)],
        )
    )


def predict_languages(spark, model, texts):
    docs = make_documents_df(
        spark, [(doc_id, text, "wrong") for doc_id, text in enumerate(texts)]
    )
    return [
        prediction
        for _, prediction in sorted(
            docs.select("doc_id", predict_language(docs, model)).collect()
        )
    ]


def test_identifies_short_and_long_monolingual_texts(spark, model):
    rng = random.Random(2)
    cases = [(lang, num_words) for lang in SYLLABLES for num_words in (3, 300)] + [
        ("es", 150_000)
    ]
    predictions = predict_languages(
        spark,
        model,
        [generate_text(rng, num_words, lang).title() for lang, num_words in cases],
    )
    assert [(row.lang_pred, row.score, len(row.mixture)) for row in predictions] == [
        (lang, 1, 1) for lang, _ in cases
    ]


def test_identifies_languages_and_proportions_in_multilingual_texts(spark, model):
    rng = random.Random(3)
    cases = [
        {"en": 700, "de": 250},
        {"ru": 900, "es": 500, "en": 200},
        {"de": 2000, "es": 60},
    ]
    doc_segments = [
        {
            lang: generate_text(rng, num_words, lang)
            for lang, num_words in word_counts.items()
        }
        for word_counts in cases
    ]
    for segments, prediction in zip(
        doc_segments,
        predict_languages(
            spark, model, [" ".join(segments.values()) for segments in doc_segments]
        ),
    ):
        total_chars = sum(map(len, segments.values()))
        assert [component.lang for component in prediction.mixture] == list(segments)
        expected_proportions = {
            lang: len(text) / total_chars for lang, text in segments.items()
        }
        assert dict(prediction.mixture) == pytest.approx(expected_proportions, abs=0.01)
        assert (prediction.lang_pred, prediction.score) == prediction.mixture[0]


def test_proportions_maximise_likelihood_and_penalty_controls_language_selection():
    log_probs = np.random.default_rng(4).normal(0, 2, (2, 200)) + [[0.8], [0]]
    grid = np.linspace(0, 1, 2001)
    log_likelihoods = np.log(
        np.outer(grid, np.exp(log_probs[0])) + np.outer(1 - grid, np.exp(log_probs[1]))
    ).sum(axis=1)
    gain = log_likelihoods.max() - log_likelihoods[-1] - np.log(200) / 2
    assert choose_mixtures(log_probs, np.array([0, 200]), gain - 0.1)[
        0, 0
    ] == pytest.approx(grid[log_likelihoods.argmax()], abs=2e-3)
    assert choose_mixtures(log_probs, np.array([0, 200]), gain + 0.1)[
        :, 0
    ].tolist() == [1, 0]


def test_non_alphabetic_texts_are_undetermined_and_unseen_scripts_score_zero(
    spark, model
):
    *non_alphabetic, unseen_script = predict_languages(
        spark, model, [None, "", " \n", "12 + 7 = 19 😀", "漢字仮名交じり文" * 20]
    )
    assert [tuple(row) for row in non_alphabetic] == [("und", 0, [])] * 4
    assert model.languages == ("de", "en", "es", "ru")
    assert unseen_script.lang_pred in model.languages and unseen_script.score == 0


def test_filter_keeps_full_rows_in_known_languages(spark, model):
    rng = random.Random(5)
    duplicate_text = generate_text(rng, 50)
    mixed_text = " ".join(generate_text(rng, 80, lang) for lang in SYLLABLES)
    docs = make_documents_df(
        spark,
        [
            (1, duplicate_text),
            (1, duplicate_text),
            (None, mixed_text),
            (3, None),
            (4, "404"),
            (5, "漢字仮名" * 30),
        ],
    )
    identified_docs = filter_identified_docs(docs, model)
    assert sorted(identified_docs.collect(), key=str) == sorted(
        docs.where(F.col("text").isin(duplicate_text, mixed_text)).collect(), key=str
    )


def test_empty_model_predicts_undetermined_and_keeps_alphabetic_texts(spark):
    empty_model = fit_language_model(make_documents_df(spark, []))
    assert [
        tuple(row) for row in predict_languages(spark, empty_model, ["some text"])
    ] == [("und", 0, [])]
    assert [
        row.doc_id
        for row in filter_identified_docs(
            make_documents_df(spark, [(1, "text"), (2, "7")]), empty_model
        ).collect()
    ] == [1]


def test_query_is_accurate_on_held_out_documents(spark):
    labels = {doc["doc_id"]: doc["lang"] for doc in read_input_rows("documents")}
    rows = queries.document_languages(spark, tables()).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        i: zlib.crc32(str(i).encode()) % 3 == 1 for i in labels
    }
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        >= 0.98
    )
    assert all(0 <= row.score <= 1 for row in rows)
