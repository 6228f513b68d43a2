"""Language identification that models each document as a mixture of languages.

Each word is drawn from one language, with a likelihood derived from its byte n-grams. Expectation-
maximisation (EM) estimates each document's language shares. Languages are then selected greedily in
descending order of share while each improves the log-likelihood by more than a penalty, following Lui,
Lau and Baldwin, "Automatic Detection and Language Identification of Multilingual Documents" (2014).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from chartwork.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    parent_indices,
    pair_counts,
    flatten_with_offsets,
    run_offsets,
    expand_ranges,
)
from chartwork.llm.frames import pack_row, unpack_row
from chartwork.llm.tasks import CHUNK_BYTES, map_texts, make_text_udf
from chartwork.llm.words import Words
from chartwork.operators.groups import drop_null_rows

UNDETERMINED = "und"
# A model takes 256 KB per language regardless of corpus size, so this bounds what is sent to executors.
MAX_LANGUAGES = 512

_MAX_NGRAM_LENGTH = 4
_BUCKET_BITS = 16
_BUCKETS = 1 << _BUCKET_BITS
_UNSEEN_MASS = 0.01
# Likelihood floor that limits how much a single word, such as a name, can penalize a language.
_MIN_LIKELIHOOD = 1e-4
_EM_STEPS = 12

_SHARES_TYPE = "array<struct<lang: string, share: double>>"
_PREDICTION_TYPE = (
    f"struct<lang_pred: string, score: double, languages: {_SHARES_TYPE}>"
)


@dataclass(frozen=True)
class LanguageModel:
    """The log-probability of each n-gram bucket (rows) in each of the ``languages`` (columns)."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray


def train(documents: DataFrame) -> LanguageModel:
    """Train an n-gram model on the rows with non-null ``text`` and ``lang``. No other column is read.

    Languages whose texts contain no letters are omitted. Raises ``ValueError`` if there are more than
    :data:`MAX_LANGUAGES` distinct languages.
    """
    labelled = drop_null_rows(documents, "text", "lang").select("text", "lang")
    if documents.agg(count_distinct("lang")).first()[0] > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    partial_counts = map_texts(
        labelled, _count_ngrams, "lang string, bucket bigint, n bigint"
    )
    totals = (
        partial_counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    )

    languages = totals["lang"].unique().sort()
    counts = np.zeros((_BUCKETS, len(languages)))
    lang_indices = pc.index_in(totals["lang"], languages).to_numpy()
    counts[totals["bucket"].to_numpy(), lang_indices] = totals["n"].to_numpy()
    # Use the same smoothing floor for all languages so unseen words don't favour low-resource ones.
    smoothed = (1 - _UNSEEN_MASS) * counts / counts.sum(
        axis=0
    ) + _UNSEEN_MASS / _BUCKETS
    return LanguageModel(
        tuple(languages.to_pylist()), np.log(smoothed).astype(np.float32)
    )


def identify(
    documents: DataFrame, model: LanguageModel, penalty: float = 2.0
) -> DataFrame:
    """Add language prediction columns, computed from each row's full ``text`` only.

    - ``lang_pred``: the primary language, with ties broken by name.
    - ``score``: its share of the words in the mixture over all languages. A text that fits every
      language equally scores 1 / number of languages.
    - ``languages``: the selected languages and their shares, primary language first. Each additional
      language improved the log-likelihood of N words by more than ``penalty`` * log(1 + N).

    Existing columns with these names are overwritten. A text that is null or has no letters gets ``und``
    with score 0 and no languages, as does every text if the model is empty. Duplicate rows are preserved.
    """
    chunk_bytes = CHUNK_BYTES // max(1, len(model.languages) // 4)
    predict_udf = make_text_udf(
        partial(_predict, model=model, penalty=penalty), _PREDICTION_TYPE, chunk_bytes
    )
    return unpack_row(pack_row(documents), predict_udf("row.text"))


@dataclass(frozen=True)
class _WordLikelihoods:
    """``likelihoods`` (one row per language) and ``counts`` for the distinct words of each non-empty text."""

    likelihoods: np.ndarray
    counts: np.ndarray
    offsets: np.ndarray

    def of_texts(self, texts: np.ndarray) -> _WordLikelihoods:
        sizes = np.diff(self.offsets)[texts]
        indices = expand_ranges(self.offsets[texts], sizes)
        return _WordLikelihoods(
            self.likelihoods.take(indices, axis=1),
            self.counts[indices],
            sizes_to_offsets(sizes),
        )

    def per_text(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self.offsets[:-1], axis=-1)

    def weighted(self, shares: np.ndarray) -> np.ndarray:
        return np.repeat(shares, np.diff(self.offsets), axis=1) * self.likelihoods

    def log_likelihood(self, shares: np.ndarray) -> np.ndarray:
        return self.per_text(self.counts * np.log(self.weighted(shares).sum(axis=0)))

    def fitted(self, shares: np.ndarray) -> np.ndarray:
        """Fit the language shares (one column per text) with EM. Zero shares remain zero."""
        for _ in range(_EM_STEPS):
            responsibilities = self.weighted(shares)
            responsibilities *= self.counts / responsibilities.sum(axis=0)
            shares = self.per_text(responsibilities)
            shares /= shares.sum(axis=0)
            shares[shares < 1e-20] = 0
        return shares


def _predict(texts: pa.Array, model: LanguageModel, penalty: float) -> pa.StructArray:
    labels = pa.array([*model.languages, UNDETERMINED])
    primary_lang = np.full(len(texts), len(model.languages))
    score = np.zeros(len(texts))
    shares = np.zeros((len(texts), len(model.languages)))
    words = _normalize_words(texts)
    if model.languages and len(words.codes):
        non_empty = np.flatnonzero(np.diff(words.offsets))
        likelihoods = _compute_likelihoods(words, model)
        unconstrained_shares = likelihoods.fitted(
            np.ones((len(model.languages), len(non_empty)), np.float32)
        )
        shares[non_empty] = _select_languages(
            likelihoods, unconstrained_shares, penalty
        ).T
        primary_lang[non_empty] = shares[non_empty].argmax(axis=1)
        score[non_empty] = unconstrained_shares[
            primary_lang[non_empty], np.arange(len(non_empty))
        ]

    row_idx, lang_idx = np.nonzero(shares)
    lang_idx = lang_idx[np.lexsort([-shares[row_idx, lang_idx], row_idx])]
    selected = pa.StructArray.from_arrays(
        [labels.take(lang_idx), shares[row_idx, lang_idx]], ["lang", "share"]
    )
    languages = to_list_array(
        selected, sizes_to_offsets(np.count_nonzero(shares, axis=1))
    )
    fields = {
        "lang_pred": labels.take(primary_lang),
        "score": score,
        "languages": languages,
    }
    return pa.record_batch(fields).to_struct_array()


def _select_languages(
    likelihoods: _WordLikelihoods, unconstrained_shares: np.ndarray, penalty: float
) -> np.ndarray:
    """Choose each text's languages by greedy forward selection and return their refitted shares."""
    ranks = np.argsort(np.argsort(-unconstrained_shares, axis=0, kind="stable"), axis=0)
    min_gain = penalty * np.log1p(likelihoods.per_text(likelihoods.counts))
    shares = (ranks == 0).astype(np.float32)
    loglik = likelihoods.log_likelihood(shares)
    max_loglik = likelihoods.log_likelihood(unconstrained_shares)
    active = np.arange(len(min_gain))
    for n_languages in range(2, len(ranks) + 1):
        active = active[(max_loglik - loglik > min_gain)[active]]
        if not len(active):
            break
        subset = likelihoods.of_texts(active)
        candidate_shares = subset.fitted(
            (unconstrained_shares * (ranks < n_languages))[:, active]
        )
        candidate_loglik = subset.log_likelihood(candidate_shares)
        accepted = candidate_loglik - loglik[active] > min_gain[active]
        active = active[accepted]
        shares[:, active], loglik[active] = (
            candidate_shares[:, accepted],
            candidate_loglik[accepted],
        )
    return shares


def _compute_likelihoods(words: Words, model: LanguageModel) -> _WordLikelihoods:
    word_bytes, offsets = _pad_words(words.vocabulary)
    byte_log_probs = np.zeros((len(word_bytes), len(model.languages)), np.float32)
    for buckets, is_valid in _hash_ngrams(word_bytes, offsets):
        byte_log_probs += (
            model.log_probabilities.take(buckets, axis=0) * is_valid[:, None]
        )
    # Average over the n-gram lengths so that each byte isn't counted once per length.
    word_log_probs = (
        np.ascontiguousarray(np.add.reduceat(byte_log_probs, offsets[:-1]).T)
        / _MAX_NGRAM_LENGTH
    )
    likelihoods = np.exp(word_log_probs - word_log_probs.max(axis=0)) + _MIN_LIKELIHOOD
    text_idx, word_idx, counts = pair_counts(parent_indices(words.offsets), words.codes)
    return _WordLikelihoods(
        likelihoods.take(word_idx, axis=1),
        counts.astype(np.float32),
        run_offsets(text_idx),
    )


def _count_ngrams(chunk: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for language in chunk["lang"].unique():
        words = _normalize_words(
            chunk["text"].filter(pc.equal(chunk["lang"], language))
        )
        word_bytes, offsets = _pad_words(words.vocabulary)
        frequencies = np.repeat(
            np.bincount(words.codes, minlength=len(words.vocabulary)), np.diff(offsets)
        )
        counts = np.zeros(_BUCKETS, np.int64)
        for buckets, is_valid in _hash_ngrams(word_bytes, offsets):
            np.add.at(counts, buckets, frequencies * is_valid)
        seen = np.flatnonzero(counts)
        yield pa.record_batch(
            {"lang": pa.repeat(language, len(seen)), "bucket": seen, "n": counts[seen]}
        )


def _normalize_words(texts: pa.Array) -> Words:
    """Tokenize the texts, strip non-letters and lowercase. Words with no letters are dropped."""
    words = Words.of(texts)
    return words.respelled(
        pc.utf8_lower(pc.replace_substring_regex(words.vocabulary, r"\PL+", ""))
    )


def _pad_words(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Pad each word with a space on both sides so n-grams capture word boundaries. Return bytes and offsets."""
    return flatten_with_offsets(
        pc.binary_join_element_wise("", vocabulary.cast(pa.string()), "", " ")
    )


def _hash_ngrams(
    word_bytes: np.ndarray, offsets: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length, yield the hash bucket of the n-gram ending at each byte and a validity mask.

    An n-gram is valid if it lies within one padded word and isn't all spaces.
    """
    position = np.arange(len(word_bytes)) - np.repeat(offsets[:-1], np.diff(offsets))
    ngram = np.zeros(len(word_bytes), np.uint32)
    for length in range(1, _MAX_NGRAM_LENGTH + 1):
        ngram = np.roll(ngram, 1) << 8 | word_bytes
        is_valid = (position >= length - 1) & (
            ngram != int.from_bytes(b" " * length, "big")
        )
        yield (ngram * np.uint32(0x9E3779B1)) >> (32 - _BUCKET_BITS), is_valid
