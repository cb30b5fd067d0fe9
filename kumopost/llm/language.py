"""Language identification with a string kernel and kernel ridge regression.

The kernel counts the distinct character n-grams, up to a maximum length, that two texts share. It is normalized
so that self-similarity is 1. The Nystrom method approximates the full kernel matrix from a small set of landmark
texts, and a one-vs-rest ridge regression is fitted for each language.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kumopost.llm.arrays import (
    GOLDEN_GAMMA,
    flatten_bytes,
    lengths_to_offsets,
    offsets_to_row_ids,
    run_start_mask,
    sorted_distinct,
)
from kumopost.llm.batches import iter_text_slices, utf8, with_computed_columns
from kumopost.shipping import register_modules_by_value
from kumopost.sources.workspace import scratch_tables

register_modules_by_value(__name__)

UNDETERMINED = "und"
MAX_LANGUAGES = 1000

# The model is serialized with every task, so cap the total number of landmark n-grams and weights.
MAX_LANDMARK_NGRAMS = 1 << 21
MAX_WEIGHTS = 1 << 26

# The upper 52 bits of a hash identify the n-gram. During sorting, the lower 12 bits hold the text index.
_TEXT_INDEX_MASK = np.uint64((1 << 12) - 1)
_BATCH_BYTES = 1 << 17
_NGRAMS_PER_PRODUCT = 1 << 13
_FITTING_TASKS = 12


@dataclass(frozen=True)
class NgramSets:
    """Sparse n-gram presence matrix in COO format, sorted by column. Rows are texts, and columns index `hashes`."""

    rows: np.ndarray
    columns: np.ndarray
    hashes: np.ndarray

    def scaled_product(
        self,
        vocabulary: np.ndarray,
        get_matrix_rows: Callable[[np.ndarray], np.ndarray],
    ) -> np.ndarray:
        """Multiply the L2-normalized presence rows by a matrix whose rows are fetched by index in a sorted vocabulary.

        Out-of-vocabulary n-grams add nothing to the product, but still count towards the text's norm.
        """
        ngram_counts = np.bincount(self.rows)
        vocab_indices = np.searchsorted(vocabulary, self.hashes)
        in_vocab = vocabulary.take(vocab_indices, mode="clip") == self.hashes
        entry_mask = in_vocab[self.columns]
        vocab_indices = vocab_indices[in_vocab]
        rows = self.rows[entry_mask]
        columns = (in_vocab.cumsum() - 1)[self.columns[entry_mask]]
        product = np.zeros(
            (len(ngram_counts), get_matrix_rows(vocab_indices[:0]).shape[1])
        )
        for start in range(0, len(vocab_indices), _NGRAMS_PER_PRODUCT):
            chunk = vocab_indices[start : start + _NGRAMS_PER_PRODUCT]
            entry_slice = slice(*np.searchsorted(columns, [start, start + len(chunk)]))
            presence = np.zeros((len(ngram_counts), len(chunk)), np.float32)
            presence[rows[entry_slice], columns[entry_slice] - start] = 1
            product += presence @ get_matrix_rows(chunk)
        return product / np.sqrt(ngram_counts)[:, None]


def ngram_sets(texts: pa.Array, longest_ngram: int) -> NgramSets:
    """Extract the distinct n-grams from a batch of valid UTF-8 texts, after lowercasing and padding with spaces."""
    padding = " " * longest_ngram
    padded = [f" {text.decode().lower()}{padding}" for text in texts.to_pylist()]
    code_points = np.frombuffer(("".join(padded) + padding).encode("utf-32-le"), "<u4")
    offsets = lengths_to_offsets([len(text) for text in padded])
    row_ids = offsets_to_row_ids(offsets).view(np.uint64)
    hashes = np.full(offsets[-1], GOLDEN_GAMMA)
    entries_by_length = []
    for step in range(longest_ngram):
        hashes ^= hashes >> 32
        hashes += code_points[step : step + len(hashes)]
        hashes *= GOLDEN_GAMMA
        entries = hashes & ~_TEXT_INDEX_MASK | row_ids
        # Replace n-grams that would cross into the next text with duplicates of the last one that doesn't.
        entries[offsets[1:, None] - np.arange(1, longest_ngram)] = entries[
            offsets[1:, None] - longest_ngram
        ]
        entries_by_length.append(sorted_distinct(entries))
    entries = np.concatenate(entries_by_length)
    is_first = run_start_mask(entries & ~_TEXT_INDEX_MASK)
    return NgramSets(
        (entries & _TEXT_INDEX_MASK).view(np.int64),
        is_first.cumsum() - 1,
        entries[is_first] & ~_TEXT_INDEX_MASK,
    )


def _confidence(responses: np.ndarray) -> np.ndarray:
    """Project each row of responses onto the probability simplex and return its highest probability."""
    descending = -np.sort(-responses, axis=1)
    thresholds = (descending.cumsum(axis=1) - 1) / np.arange(1, responses.shape[1] + 1)
    return np.clip(descending[:, 0] - thresholds.max(axis=1), 0, 1)


@dataclass(frozen=True)
class LanguageModel:
    """Linear language classifier over character n-grams.

    `weights` is the landmark matrix times the dual coefficients, with shape (len(vocabulary), len(languages)).
    """

    languages: tuple[str, ...]
    vocabulary: np.ndarray
    weights: np.ndarray
    longest_ngram: int

    def responses(self, texts: pa.Array) -> np.ndarray:
        """Return the raw regression output for each text and language."""
        return ngram_sets(texts, self.longest_ngram).scaled_product(
            self.vocabulary, self.weights.__getitem__
        )

    def predict(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the predicted language and confidence score of each text. Empty texts are `UNDETERMINED`."""
        label_indices = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        nonempty_rows = np.flatnonzero(np.diff(flatten_bytes(texts)[1]))
        if self.languages and len(nonempty_rows):
            responses = self.responses(texts.take(nonempty_rows))
            label_indices[nonempty_rows], scores[nonempty_rows] = responses.argmax(
                axis=1
            ), _confidence(responses)
        return pa.array([*self.languages, UNDETERMINED]).take(label_indices), scores


def identify_languages(
    documents: DataFrame, model: LanguageModel, *, text_col: str = "text"
) -> DataFrame:
    """Add the predicted language `lang_pred` and a confidence `score` from 0 to 1, using only the text column.

    Null texts and texts without letters get `und` with score 0, as do all texts if the model has no languages.
    A text that resembles no known language scores about 1 / n_languages. Ties are broken by language name.
    Each row is scored independently on its full text. No rows are dropped, even with duplicate or null texts or
    ids, and empty input gives empty output. Existing columns with the output names are overwritten.
    """
    return with_computed_columns(
        documents,
        _text_if_has_letter(text_col),
        model.predict,
        "lang_pred string, score double",
        _BATCH_BYTES,
    )


def fit_language_model(
    labelled_df: DataFrame,
    *,
    text_col: str = "text",
    label_col: str = "lang",
    examples_per_language: int = 1000,
    n_landmarks: int = 256,
    longest_ngram: int = 4,
    ridge: float = 1e-3,
) -> LanguageModel:
    """Fit a model on up to `examples_per_language` distinct, untruncated texts per language, sampled by hash.

    Rows with a null label or no letters are ignored, and duplicates count once. Empty input gives a model with no
    languages. Landmarks are split evenly across languages, at least one each, and only their n-grams are collected
    to the driver. A landmark that exceeds its share of `MAX_LANDMARK_NGRAMS` has its n-grams uniformly sampled.
    This only limits the model size: training examples always use all their n-grams.

    `ridge` is the L2 penalty per example. Raises `ValueError` if there are more than `MAX_LANGUAGES` labels.
    """
    texts_df = labelled_df.select(
        F.col(label_col).cast("string").alias("label"),
        _text_if_has_letter(text_col).alias("text"),
    )
    texts_df = texts_df.filter("label IS NOT NULL AND length(text) > 0").withColumn(
        "lot", F.xxhash64("text")
    )
    with scratch_tables(labelled_df.sparkSession) as materialize:
        hashes_df = materialize(texts_df.select("label", "lot").distinct())
        label_counts = sorted(
            hashes_df.groupBy("label").count().limit(MAX_LANGUAGES + 1).collect()
        )
        if len(label_counts) > MAX_LANGUAGES:
            raise ValueError(f"{label_col} has more than {MAX_LANGUAGES} values")
        languages = tuple(label for label, _ in label_counts)
        if not languages:
            return LanguageModel(
                (), np.zeros(0, np.uint64), np.zeros((0, 0), np.float32), longest_ngram
            )
        ranked_df = materialize(
            _sample_per_label(hashes_df, label_counts, examples_per_language)
        )
        landmarks_per_language = -(-n_landmarks // len(languages))
        top_ranked_df = ranked_df.filter(F.col("rank") <= landmarks_per_language)
        is_example, is_landmark = (
            _within_label_thresholds(df.groupBy("label").max("lot").collect())
            for df in (ranked_df, top_ranked_df)
        )
        examples_df = materialize(
            texts_df.filter(is_example).distinct().repartition(_FITTING_TASKS)
        )
        ngrams_per_landmark = MAX_LANDMARK_NGRAMS // sum(
            min(count, landmarks_per_language) for _, count in label_counts
        )
        landmarks = _Landmarks(
            _collect_ngrams(
                examples_df.filter(is_landmark), longest_ngram, ngrams_per_landmark
            ),
            len(languages),
        )
        moments = _compute_moments(examples_df, landmarks, languages, longest_ngram)
        n_examples = examples_df.count()
    return LanguageModel(
        languages,
        landmarks.vocabulary,
        _solve_ridge(landmarks, moments, ridge * n_examples),
        longest_ngram,
    )


def _text_if_has_letter(text_col: str) -> Column:
    """Return the text as valid UTF-8, treating text without letters as missing."""
    text = F.col(text_col).cast("string")
    return utf8(F.when(text.rlike(r"\p{L}"), text), repaired=True)


def _sample_per_label(
    hashes_df: DataFrame, label_counts: list[tuple[str, int]], n: int
) -> DataFrame:
    """Return the `n` lowest text hashes (the `lot` column) for each label, with their `rank`.

    Hashes are uniform, so each label's count gives a cutoff that keeps about `2 * n` rows. Only those are sorted.
    """
    cutoffs = [
        (label, min(2**64 * (2 * n + 64) // count, 2**64 - 1) - 2**63)
        for label, count in label_counts
    ]
    rank = F.row_number().over(Window.partitionBy("label").orderBy("lot"))
    return (
        hashes_df.filter(_within_label_thresholds(cutoffs))
        .withColumn("rank", rank)
        .filter(F.col("rank") <= n)
    )


def _within_label_thresholds(thresholds: list[tuple[str, int]]) -> Column:
    return (
        F.col("lot")
        <= F.create_map(*(F.lit(value) for pair in thresholds for value in pair))[
            F.col("label")
        ]
    )


def _collect_ngrams(
    examples_df: DataFrame, longest_ngram: int, limit: int
) -> list[np.ndarray]:
    """Collect each example's n-gram hashes to the driver, keeping at most the lowest `limit` per example."""

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for text in (
            batch["text"][row : row + 1]
            for batch in batches
            for row in range(len(batch))
        ):
            yield pa.record_batch(
                {
                    "hashes": [
                        np.sort(ngram_sets(text, longest_ngram).hashes)[
                            :limit
                        ].tobytes()
                    ]
                }
            )

    rows = (
        examples_df.select("text").mapInArrow(hash_partition, "hashes binary").collect()
    )
    return [
        np.frombuffer(hashes, np.uint64)
        for hashes in sorted(bytes(row.hashes) for row in rows)
    ]


class _Landmarks:
    """Bit-packed matrix recording which landmarks contain each n-gram of a sorted `vocabulary`.

    The rarest n-grams are dropped if the model would exceed `MAX_WEIGHTS`.
    """

    def __init__(self, landmark_hashes: list[np.ndarray], n_languages: int) -> None:
        ngrams, counts = np.unique(np.concatenate(landmark_hashes), return_counts=True)
        self.vocabulary = np.sort(
            ngrams[np.argsort(-counts, kind="stable")[: MAX_WEIGHTS // n_languages]]
        )
        self._bits = np.zeros(
            (len(self.vocabulary), -(-len(landmark_hashes) // 8)), np.uint8
        )
        self.lengths = np.ones(len(landmark_hashes))
        for landmark_id, hashes in enumerate(landmark_hashes):
            vocab_indices = np.searchsorted(self.vocabulary, hashes)
            vocab_indices = vocab_indices[
                self.vocabulary.take(vocab_indices, mode="clip") == hashes
            ]
            self._bits[vocab_indices, landmark_id // 8] |= 128 >> landmark_id % 8
            self.lengths[landmark_id] = np.sqrt(max(1, len(vocab_indices)))

    def presence(self, vocab_indices: np.ndarray | slice) -> np.ndarray:
        """Unpack the selected n-grams into a presence matrix of shape (n_ngrams, n_landmarks)."""
        return np.unpackbits(
            self._bits[vocab_indices], axis=1, count=len(self.lengths)
        ).astype(np.float32)

    def parts(self) -> Iterator[np.ndarray]:
        """Iterate over the full `presence` matrix in chunks of bounded size."""
        starts = range(0, len(self.vocabulary), _NGRAMS_PER_PRODUCT)
        return (
            self.presence(slice(start, start + _NGRAMS_PER_PRODUCT)) for start in starts
        )

    def kernel(self, ngrams: NgramSets) -> np.ndarray:
        """Compute the kernel matrix of shape (n_texts, n_landmarks)."""
        return ngrams.scaled_product(self.vocabulary, self.presence) / self.lengths


def _compute_moments(
    examples_df: DataFrame,
    landmarks: _Landmarks,
    languages: tuple[str, ...],
    longest_ngram: int,
) -> np.ndarray:
    """Compute [K'K | K'Y], where K is the example-landmark kernel matrix and Y holds the one-vs-rest targets."""
    shape = (len(landmarks.lengths), len(landmarks.lengths) + len(languages))

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"], _BATCH_BYTES):
                kernel = landmarks.kernel(
                    ngram_sets(batch["text"][row_slice], longest_ngram)
                )
                targets = batch["label"][row_slice].to_numpy(zero_copy_only=False)[
                    :, None
                ] == np.array(languages, object)
                total += kernel.T @ np.hstack((kernel, targets))
        yield pa.record_batch({"total": [total.tobytes()]})

    partial_sums = (
        examples_df.select("label", "text")
        .coalesce(_FITTING_TASKS)
        .mapInArrow(aggregate_partition, "total binary")
        .collect()
    )
    return sum(np.frombuffer(row.total).reshape(shape) for row in partial_sums)


def _solve_ridge(
    landmarks: _Landmarks, moments: np.ndarray, penalty: float
) -> np.ndarray:
    """Solve ridge regression in the Nystrom feature space and return a weight per n-gram and language."""
    norms = landmarks.lengths
    eigenvalues, eigenvectors = np.linalg.eigh(
        sum(chunk.T @ chunk for chunk in landmarks.parts()) / np.outer(norms, norms)
    )
    is_significant = eigenvalues > 1e-8 * eigenvalues[-1]
    projection = eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
    gram, target_moments = np.hsplit(moments, [len(norms)])
    normal_matrix = projection.T @ gram @ projection + penalty * np.eye(
        projection.shape[1]
    )
    coefficients = (
        projection
        @ np.linalg.solve(normal_matrix, projection.T @ target_moments)
        / norms[:, None]
    )
    return np.concatenate(
        [(chunk @ coefficients).astype(np.float32) for chunk in landmarks.parts()]
    )
