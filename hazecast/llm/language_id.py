"""Language identification with support for multilingual documents.

Each language is modelled as a distribution over character n-grams. A text is split into short chunks, each assumed to
be monolingual. Expectation-maximisation (EM) estimates each language's share, and a language is added to a document's
mixture only if it improves the likelihood by more than a penalty (after Lui, Lau and Baldwin, 2014). A uniform
background distribution models unknown languages, so an unseen script gets a low score instead of a confident guess.

Training shuffles a fixed-size set of counts per task. Prediction requires no shuffle.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazecast.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    list_parent_indices,
    ranges,
)
from hazecast.llm.frames import materialize, sanitize_text
from hazecast.llm.text_arrays import SPACE, normalise_chars, folding_table, text_slices

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
BUCKET_BITS = 17
# Caps the model size at 128 MB, since it is shipped to every task.
MAX_LANGUAGES = 255
CHUNK_CHARS = 32
# Weight of the uniform distribution in each language, so that unseen n-grams have non-zero probability.
SMOOTHING = 0.05
MAX_EM_STEPS, EM_TOLERANCE = 100, 1e-4
PREDICTION_SCHEMA = (
    "lang_pred STRING, score DOUBLE, mixture ARRAY<STRUCT<lang STRING, share DOUBLE>>"
)
_HASH_FACTOR = np.uint32(0x9E3779B1)
_CELLS_PER_BATCH = 1 << 19


@dataclass(frozen=True)
class LanguageModel:
    """Hashed character n-gram model for language identification.

    `log_odds[bucket, language]` is the log ratio of an n-gram's probability to the uniform probability. The last column
    is the uniform background distribution.
    """

    languages: tuple[str, ...]
    log_odds: np.ndarray


def fit_language_model(docs: DataFrame) -> LanguageModel:
    """Fit a model on the full `text` of every row with a non-null `lang`. Rows are not deduplicated.

    Languages whose texts contain no letters are omitted, and empty input produces a model with no languages.
    """
    letter_table = folding_table(str.isalpha)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = defaultdict(lambda: np.zeros(1 << BUCKET_BITS, np.int64))
        for batch in batches:
            for language in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                for text_slice in text_slices(texts):
                    buckets = ngram_buckets(
                        *normalise_chars(texts[text_slice], letter_table)
                    )
                    counts[language.as_py()] += np.bincount(
                        buckets.ravel(), minlength=1 << BUCKET_BITS
                    )
        for language, histogram in counts.items():
            seen = np.flatnonzero(histogram)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(seen)),
                    "bucket": seen,
                    "grams": histogram[seen],
                }
            )

    labelled = docs.where("lang IS NOT NULL").select(
        "lang", sanitize_text(docs).alias("text")
    )
    counts = labelled.mapInArrow(
        count_ngrams, "lang STRING, bucket BIGINT, grams BIGINT"
    )
    counts = materialize(
        counts.groupBy("lang", "bucket").agg(F.sum("grams").alias("grams"))
    )
    languages = sorted(
        row.lang for row in counts.select("lang").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"The column lang holds more than {MAX_LANGUAGES} languages.")

    counts = counts.toArrow()
    ngram_counts = np.zeros((1 << BUCKET_BITS, len(languages) + 1))
    language_indices = pc.index_in(counts["lang"], pa.array(languages, pa.string()))
    ngram_counts[counts["bucket"].to_numpy(), language_indices.to_numpy()] = counts[
        "grams"
    ].to_numpy()
    ngram_counts[:, -1] = 1
    odds = (1 - SMOOTHING) * ngram_counts / ngram_counts.mean(axis=0) + SMOOTHING
    return LanguageModel(tuple(languages), np.log(odds).astype(np.float32))


def predict_language(
    docs: DataFrame, model: LanguageModel, penalty: float = 8.0
) -> Column:
    """Return a struct column with each row's language prediction, based only on that row's full, untruncated `text`.

    `mixture` lists the selected languages and their shares of the text, sorted by descending share and then by name.
    `lang_pred` is the top language and `score` its share. If no trained language is selected, they fall back to the
    most likely language and 0. Null texts and texts without letters get `und` with score 0, as do all texts if the
    model has no languages.
    Each additional language must improve the log-likelihood by `penalty` plus half the log of the chunk count (BIC).
    """
    letter_table = folding_table(str.isalpha)

    @F.arrow_udf(PREDICTION_SCHEMA)
    def identify(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _predict_batch(
                    *normalise_chars(texts[text_slice], letter_table), model, penalty
                )
                for text_slice in text_slices(texts)
            ]
        )

    return identify(sanitize_text(docs))


def filter_identified_docs(
    docs: DataFrame, model: LanguageModel, min_share: float = 0.5
) -> DataFrame:
    """Return the rows, unchanged, in which trained languages together make up at least `min_share` of the text.

    A model with no languages cannot classify, so it filters out only the texts without letters.
    """
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    known_share = F.aggregate(
        predict_language(docs, model)["mixture"],
        F.lit(0.0),
        lambda acc, x: acc + x["share"],
    )
    return docs.where(known_share >= min_share)


def ngram_buckets(code_points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hash character n-grams into buckets.

    Row n - 1 holds the bucket of the n-gram ending at each character. Each text is left-padded with spaces.
    """
    buckets = np.empty((MAX_NGRAM_LENGTH, len(code_points)), np.intp)
    starts = offsets[offsets < len(code_points)]
    prefix_hashes = np.zeros(len(code_points), np.uint32)
    padding_hash = np.zeros(1, np.uint32)
    for row in buckets:
        hashes = (prefix_hashes + code_points) * _HASH_FACTOR
        padding_hash = (padding_hash + SPACE) * _HASH_FACTOR
        row[:] = hashes >> (32 - BUCKET_BITS)
        prefix_hashes[1:] = hashes[:-1]
        prefix_hashes[starts] = padding_hash
    return buckets


def choose_mixtures(
    log_likelihoods: np.ndarray, offsets: np.ndarray, penalty: float
) -> np.ndarray:
    """Estimate [language, document] shares from [language, chunk] log-likelihoods. Documents must be non-empty.

    Uses greedy forward selection, starting from the best single language. The others are tried in descending order of
    their share in the full mixture, until one fails to improve the log-likelihood by more than its penalty.
    """
    relative_ll = (log_likelihoods - log_likelihoods.max(axis=0)).astype(np.float64)
    likelihoods = np.exp(np.maximum(relative_ll, -600))
    sizes = np.diff(offsets)
    doc_indices = np.arange(len(offsets) - 1)
    single_ll = np.add.reduceat(relative_ll, offsets[:-1], axis=1)
    selected = np.zeros(single_ll.shape, bool)
    selected[single_ll.argmax(axis=0), doc_indices] = True
    shares = selected.astype(np.float64)
    best_ll = single_ll.max(axis=0)
    min_gain = penalty + np.log(sizes) / 2

    # A mixture's relative log-likelihood is at most 0, the result of assigning each chunk its best language.
    active = doc_indices[best_ll + min_gain < 0]
    full_shares = np.zeros(single_ll.shape)
    full_shares[:, active], _ = _fit_mixture_em(
        likelihoods, offsets, active, np.ones((len(single_ll), len(active)), bool)
    )
    for _ in range(len(single_ll) - 1):
        if not len(active):
            break
        selected[
            np.where(selected, -1, full_shares)[:, active].argmax(axis=0), active
        ] = True
        trial_shares, trial_ll = _fit_mixture_em(
            likelihoods, offsets, active, selected[:, active]
        )
        accepted = trial_ll > best_ll[active] + min_gain[active]
        active = active[accepted]
        shares[:, active], best_ll[active] = (
            trial_shares[:, accepted],
            trial_ll[accepted],
        )
    return shares


def _fit_mixture_em(
    likelihoods: np.ndarray,
    offsets: np.ndarray,
    doc_indices: np.ndarray,
    allowed: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit each document's mixture of allowed languages with EM, and return the shares and log-likelihoods."""
    shares = allowed / allowed.sum(axis=0)
    log_likelihoods = np.zeros(len(doc_indices))
    active = np.arange(len(doc_indices))
    for _ in range(MAX_EM_STEPS):
        if not len(active):
            break
        sizes = np.diff(offsets)[doc_indices[active]]
        joint = likelihoods[:, ranges(offsets[doc_indices[active]], sizes)] * np.repeat(
            shares[:, active], sizes, axis=1
        )
        evidence = joint.sum(axis=0)
        starts = lengths_to_offsets(sizes)[:-1]
        new_shares = np.add.reduceat(joint / evidence, starts, axis=1) / sizes
        delta = np.abs(new_shares - shares[:, active]).max(axis=0)
        shares[:, active], log_likelihoods[active] = new_shares, np.add.reduceat(
            np.log(evidence), starts
        )
        active = active[delta > EM_TOLERANCE]
    return shares, log_likelihoods


def _chunk_log_likelihoods(
    code_points: np.ndarray, offsets: np.ndarray, log_odds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Split each text evenly into chunks, and return [language, chunk] log-likelihoods and per-text chunk offsets."""
    lengths = np.diff(offsets)
    n_chunks = -(-lengths // CHUNK_CHARS)
    text_idx = list_parent_indices(lengths_to_offsets(n_chunks))
    bounds = np.append(
        offsets[text_idx]
        + ranges(0, n_chunks) * lengths[text_idx] // n_chunks[text_idx],
        len(code_points),
    )
    buckets = ngram_buckets(code_points, offsets)
    chunk_scores = []
    batch_size = _CELLS_PER_BATCH // (CHUNK_CHARS * log_odds.shape[1])
    for start in range(0, len(text_idx), batch_size):
        batch_bounds = bounds[start : start + batch_size + 1]
        char_scores = sum(
            log_odds.take(row[batch_bounds[0] : batch_bounds[-1]], axis=0)
            for row in buckets
        )
        chunk_scores.append(
            np.add.reduceat(char_scores, batch_bounds[:-1] - batch_bounds[0])
        )
    # Average over n-gram lengths, since they all cover the same characters.
    return np.ascontiguousarray(
        np.concatenate(chunk_scores).T
    ) / MAX_NGRAM_LENGTH, lengths_to_offsets(n_chunks)


def _predict_batch(
    code_points: np.ndarray, offsets: np.ndarray, model: LanguageModel, penalty: float
) -> pa.StructArray:
    labels = pa.array([*model.languages, UNDETERMINED])
    n_languages = len(model.languages)
    shares = np.zeros((len(offsets) - 1, n_languages))
    predicted = np.full(len(offsets) - 1, n_languages)
    if n_languages and len(code_points):
        has_letters = np.diff(offsets) > 0
        log_likelihoods, chunk_offsets = _chunk_log_likelihoods(
            code_points, np.unique(offsets), model.log_odds
        )
        shares[has_letters] = fitted_shares = choose_mixtures(
            log_likelihoods, chunk_offsets, penalty
        )[:n_languages].T
        most_likely = np.add.reduceat(
            log_likelihoods[:n_languages], chunk_offsets[:-1], axis=1
        ).argmax(axis=0)
        predicted[has_letters] = np.where(
            fitted_shares.any(axis=1), fitted_shares.argmax(axis=1), most_likely
        )

    order = np.argsort(-shares, axis=1, kind="stable")
    ranked = np.take_along_axis(shares, order, axis=1)
    components = pa.StructArray.from_arrays(
        [labels.take(order[ranked > 0]), ranked[ranked > 0]], ["lang", "share"]
    )
    mixture = to_list_array(components, lengths_to_offsets((ranked > 0).sum(axis=1)))
    fields = [
        labels.take(predicted),
        shares.max(axis=1, initial=0).clip(max=1),
        mixture,
    ]
    return pa.StructArray.from_arrays(fields, ["lang_pred", "score", "mixture"])
