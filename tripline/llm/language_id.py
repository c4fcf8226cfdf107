"""Language identification using multinomial naive Bayes over hashed character n-grams.

Features are the 1- to 4-character n-grams of each lower-cased, space-padded word. Training counts
them per task and aggregates the partial counts with a shuffle. Scoring multiplies the sparse counts
of a batch of texts by the broadcast log-probability matrix. Both process the full text in chunks of
bounded size, treating chunk boundaries as word boundaries.
"""

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripline.llm.corpus import text_or_empty
from tripline.llm.tasks import (
    apply_arrow_udf,
    limit_arrow_batch_size,
    broadcast_model,
    code_points,
    groups,
    batch_texts,
)

UNDETERMINED = "und"
MAX_ORDER = 4
# Upper bound on the matrix size. With very many languages, the bucket count is reduced to fit.
MAX_MATRIX_ENTRIES = 2**24

_BATCH_CHARACTERS = 2**16
# A batch has at most 2**10 chunks, so a chunk index and a bucket fit into one 32-bit key.
_MAX_HASH_BITS = 22
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_COUNTS_SCHEMA = "lang string, bucket int, occurrences long"
_PREDICTION_SCHEMA = "language string, score double"
_LANGUAGES_PER_TASK = 16


@dataclass(frozen=True)
class LanguageModel:
    """Sorted language labels, their log priors, and their log probabilities per hash bucket."""

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's most likely language and its posterior probability."""
        hash_bits = self.log_probabilities.shape[1].bit_length() - 1
        log_likelihoods = np.zeros((len(self.languages), len(texts)))
        has_letter = np.zeros(len(texts), bool)
        for rows, offsets, buckets, counts in sparse_ngram_counts(texts, hash_bits):
            has_letter[rows] = True
            for sums, weights in zip(log_likelihoods, self.log_probabilities):
                np.add.at(
                    sums, rows, np.add.reduceat(weights[buckets] * counts, offsets)
                )
        if not self.languages:
            return np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
        log_joint = log_likelihoods + self.log_priors[:, None]
        posterior = 1 / np.exp(log_joint - log_joint.max(axis=0)).sum(axis=0)
        labels = np.array(self.languages, object)[log_joint.argmax(axis=0)]
        return np.where(has_letter, labels, UNDETERMINED), posterior * has_letter


def train_language_model(
    labelled_df: DataFrame, hash_bits: int = 18, smoothing: float = 0.1
) -> LanguageModel:
    """Train a model on the ``text`` and ``lang`` columns, without deduplicating rows.

    Rows with a null language or no letters in their text are ignored. If no rows remain, the model
    has no languages. Unseen n-grams do not contribute to any language's score.
    """
    df = labelled_df.select(
        F.col("lang").cast("string"), text_or_empty("text").alias("text")
    )
    df = df.filter("lang IS NOT NULL")
    max_buckets = MAX_MATRIX_ENTRIES // max(df.select("lang").distinct().count(), 1)
    hash_bits = min(hash_bits, _MAX_HASH_BITS, max_buckets.bit_length() - 1)
    if hash_bits < 1:
        raise ValueError(
            "There are too many languages, or too few buckets, to tell them apart"
        )
    limit_arrow_batch_size(df.sparkSession)
    totals = (
        df.mapInArrow(
            lambda batches: _count_by_language(batches, hash_bits), _COUNTS_SCHEMA
        )
        .groupBy("lang", "bucket")
        .agg(F.sum("occurrences").alias("occurrences"))
        .toArrow()
    )
    languages = pc.unique(totals["lang"]).sort()
    count_matrix = np.zeros((len(languages), 2**hash_bits + 1))
    language_indices = pc.index_in(totals["lang"], languages).to_numpy()
    count_matrix[language_indices, totals["bucket"].to_numpy()] = totals[
        "occurrences"
    ].to_numpy()
    ngram_counts = count_matrix[:, :-1]
    doc_counts = count_matrix[:, -1]

    seen = ngram_counts.any(axis=0)
    smoothed = ngram_counts[:, seen] + smoothing
    log_probabilities = np.zeros(ngram_counts.shape, np.float32)
    log_probabilities[:, seen] = np.log(smoothed / smoothed.sum(axis=1, keepdims=True))
    log_priors = np.log(doc_counts / doc_counts.sum())
    return LanguageModel(languages.to_pylist(), log_priors, log_probabilities)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the most likely language of ``text``, and its probability ``score``.

    Only the text column is used. Ties go to the language that sorts first. The result is ``und``
    with score 0 if the text is null or has no letters, or if the model has no languages. Each input
    row produces one output row, and existing columns with the output names are overwritten.
    """
    prediction = F.col("lang_pred")
    return docs.withColumn("lang_pred", _predict_language(docs, model)).withColumns(
        {"lang_pred": prediction.language, "score": prediction.score}
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_score: float = 0.65,
) -> DataFrame:
    """Keep rows predicted to be in one of ``languages`` with a score of at least ``min_score``.

    ``languages`` defaults to all of the model's languages. ``lang`` is overwritten with the
    predicted language, and all other columns are unchanged.
    """
    prediction = F.col("lang")
    allowed = set(model.languages if languages is None else languages) - {UNDETERMINED}
    return (
        docs.withColumn("lang", _predict_language(docs, model))
        .filter(
            prediction.language.isin(sorted(allowed)) & (prediction.score >= min_score)
        )
        .withColumn("lang", prediction.language)
    )


def sparse_ngram_counts(
    texts: pa.Array, hash_bits: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the n-gram counts of the texts in batches, in compressed sparse row (CSR) format.

    Each row is a text chunk with at least one letter. Each batch is a tuple of the rows' indices
    into ``texts``, the rows' start offsets, the entries' buckets and the entries' counts.
    """

    def chunk_text(text: str) -> Iterator[str]:
        return (
            text[i : i + _BATCH_CHARACTERS]
            for i in range(0, len(text), _BATCH_CHARACTERS)
        )

    for rows, chunks in batch_texts(
        (chunk_text(text.as_py()) for text in texts), _BATCH_CHARACTERS
    ):
        sizes = [len(chunk) + 1 for chunk in chunks]
        codes, is_letter = _word_characters(
            " " + " ".join(chunks) + " " * (MAX_ORDER - 1)
        )
        has_letter = np.logical_or.reduceat(is_letter, np.cumsum(sizes) - sizes)
        chunk_prefixes = np.repeat(
            np.arange(len(chunks), dtype=np.uint32) << hash_bits, sizes
        )
        codes[: len(chunk_prefixes)] *= np.repeat(has_letter, sizes)
        keys = [
            np.compress(is_valid, chunk_prefixes | hashes >> (32 - hash_bits))
            for hashes, is_valid in _hash_ngrams(codes, len(chunk_prefixes))
        ]
        entries, counts = np.unique(np.concatenate(keys), return_counts=True)
        nonempty = np.flatnonzero(has_letter)
        offsets = np.searchsorted(entries, (nonempty << hash_bits).astype(np.uint32))
        yield np.array(rows)[nonempty], offsets, (entries % 2**hash_bits).astype(
            np.intp
        ), counts


def _predict_language(docs: DataFrame, model: LanguageModel) -> Column:
    get_model = broadcast_model(docs.sparkSession, model)

    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        classifier = get_model()
        for texts in batches:
            labels, scores = classifier.predict(texts)
            columns = [pa.array(labels, pa.string()), pa.array(scores)]
            yield pa.StructArray.from_arrays(columns, ["language", "score"])

    return apply_arrow_udf(
        docs.sparkSession, predict, _PREDICTION_SCHEMA, text_or_empty("text")
    )


def _word_characters(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return lower-cased code points (0 for anything but letters and marks) and a letter mask."""
    codes = code_points(text).astype(np.intp)
    code_counts = np.bincount(codes)
    lowercase = np.zeros(len(code_counts), np.uint32)
    is_letter = np.zeros(len(code_counts), bool)
    for code in np.flatnonzero(code_counts).tolist():
        category = unicodedata.category(chr(code))[0]
        if category in "LM":
            lowercase[code], is_letter[code] = (
                ord(chr(code).lower()[0]),
                category == "L",
            )
    return lowercase[codes], is_letter[codes]


def _hash_ngrams(
    codes: np.ndarray, size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each order, yield the n-gram hash at every position and a mask of single-word n-grams."""
    in_word = codes != 0
    hashes = np.ones(size, np.uint32)
    for offset in range(MAX_ORDER):
        hashes = (
            (hashes ^ hashes >> 15) + codes[offset : offset + size]
        ) * _HASH_MULTIPLIER
        if offset < 2:
            yield hashes, in_word[:size] | in_word[offset : offset + size]
        else:
            yield hashes, np.all(
                [in_word[i : i + size] for i in range(1, offset)], axis=0
            )


def _count_by_language(
    batches: Iterator[pa.RecordBatch], hash_bits: int
) -> Iterator[pa.RecordBatch]:
    """Yield a task's partial counts by language and bucket. An extra bucket counts documents."""
    buffers: dict[str, np.ndarray] = {}

    def flush(language: str) -> pa.RecordBatch:
        totals = buffers.pop(language)
        buckets = np.flatnonzero(totals).astype(np.int32)
        columns = [pa.repeat(language, len(buckets)), buckets, totals[buckets]]
        return pa.record_batch(columns, names=["lang", "bucket", "occurrences"])

    for batch in batches:
        labels = batch["lang"].dictionary_encode()
        for label, indices in groups(labels.indices.to_numpy()):
            language = labels.dictionary[label].as_py()
            if language not in buffers:
                if len(buffers) == _LANGUAGES_PER_TASK:
                    yield flush(min(buffers, key=lambda lang: buffers[lang][-1]))
                buffers[language] = np.zeros(2**hash_bits + 1, np.int64)
            rows_with_letters = set()
            for rows, _, buckets, counts in sparse_ngram_counts(
                batch["text"].take(indices), hash_bits
            ):
                np.add.at(buffers[language], buckets, counts)
                rows_with_letters.update(rows.tolist())
            buffers[language][-1] += len(rows_with_letters)
    yield from map(flush, list(buffers))
