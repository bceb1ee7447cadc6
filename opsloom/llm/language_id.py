"""Language identification by kernel ridge regression on a string kernel (after Ionescu, Popescu and Cahill 2014).

The kernel counts the character n-grams, of all lengths up to ``MAX_NGRAM_LENGTH``, that are present in both texts, and
is normalised so that self-similarity is 1. A one-vs-rest regression is fitted for each language using Nystroem
landmarks. N-grams are hashed into ``NUM_FEATURES`` buckets, which bounds the size of a landmark and of the model.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, broadcast, col, struct, xxhash64

from opsloom.functions.draws import KeyedRandom
from opsloom.operators.joins import lookup_join
from opsloom.operators.sizing import repartition_for_parallelism
from opsloom.sources.scratch import materialize
from opsloom.sources.warehouse import VersionedOutput

UNDETERMINED = "und"
MIN_SCORE = 0.2

MAX_NGRAM_LENGTH = 4
FEATURE_BITS = 18
NUM_FEATURES = 2**FEATURE_BITS
HASH_MULTIPLIER = np.uint32(0x9E3779B1)

LETTER_PATTERN = regex.compile(r"\p{L}")
IGNORED_CHARACTERS_PATTERN = regex.compile(r"[^\p{L} \p{M}]+")
CHARACTERS_PER_CHUNK = 2**18
TEXT_BATCH_SIZE = 32
TRAINING_TASKS = 8
WEIGHTS_SCHEMA = "cell bigint, language bigint, weight double"


def hash_ngrams(text: str | None) -> np.ndarray:
    """Return n-gram feature indices for the lower-cased text, with non-letters as spaces; empty if it has no letter."""
    if not text or not LETTER_PATTERN.search(text):
        return np.empty(0, np.int64)
    normalised = f" {IGNORED_CHARACTERS_PATTERN.sub(' ', text.lower())} "
    present = np.zeros(NUM_FEATURES, bool)
    for start in range(0, len(normalised), CHARACTERS_PER_CHUNK):
        chunk = normalised[start : start + CHARACTERS_PER_CHUNK + MAX_NGRAM_LENGTH - 1]
        code_points = np.frombuffer(chunk.encode("utf-32-le"), "<u4")
        hashes = np.zeros(len(code_points), np.uint32)
        for offset in range(min(MAX_NGRAM_LENGTH, len(code_points))):
            hashes = (
                hashes[: len(code_points) - offset] + code_points[offset:]
            ) * HASH_MULTIPLIER
            present[(hashes >> (32 - FEATURE_BITS)).astype(np.intp)] = True
    return np.flatnonzero(present)


def _multiply_presence_vectors(
    feature_batch: Sequence[np.ndarray], get_rows: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Multiply L2-normalised binary feature vectors by a matrix, reading only the rows of active features."""
    is_active = np.zeros(NUM_FEATURES, bool)
    for features in feature_batch:
        is_active[features] = True
    active_features = np.flatnonzero(is_active)
    feature_to_column = np.empty(NUM_FEATURES, np.intp)
    feature_to_column[active_features] = np.arange(len(active_features))
    presence = np.zeros((len(feature_batch), len(active_features)))
    for row, features in zip(presence, feature_batch):
        row[feature_to_column[features]] = 1
    return (
        presence
        @ get_rows(active_features)
        / np.sqrt([[max(len(features), 1)] for features in feature_batch])
    )


def _iter_feature_batches(texts: pa.Array) -> Iterator[list[np.ndarray]]:
    for start in range(0, len(texts), TEXT_BATCH_SIZE):
        yield [
            hash_ngrams(text)
            for text in texts.slice(start, TEXT_BATCH_SIZE).to_pylist()
        ]


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted language classifier.

    The regression's outputs are ``(texts @ landmarks.T) @ coefficients``. ``weights`` is the product of the last two,
    with a row per feature and a column per language, so scoring a batch of texts takes one matrix multiplication.
    """

    languages: Sequence[str]
    weights: np.ndarray

    def prediction(self, spark: SparkSession, text: Column) -> Column:
        """Return a struct of ``lang_pred`` and ``score``, the highest regression output clipped to [0, 1].

        Ties go to the language that sorts first. The result is ``und`` with score 0 for a text that is null or has
        no letters, and for every text if the model had no valid training examples.
        """
        labels = pa.array([*self.languages, UNDETERMINED])
        weights = spark.sparkContext.broadcast(self.weights)

        @arrow_udf("lang_pred string, score double")
        def predict_language(texts: pa.Array) -> pa.Array:
            label_indices, scores = [], []
            for batch in _iter_feature_batches(texts):
                outputs = _multiply_presence_vectors(
                    batch, lambda features: weights.value.take(features, axis=0)
                )
                outputs[[not len(features) for features in batch]] = -np.inf
                outputs = np.column_stack(
                    [outputs, np.full(len(batch), np.finfo(float).min)]
                )
                label_indices.extend(outputs.argmax(axis=1))
                scores.extend(outputs.max(axis=1).clip(0, 1).round(6))
            columns = [
                labels.take(pa.array(label_indices, pa.int64())),
                pa.array(scores, pa.float64()),
            ]
            return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])

        return predict_language(text)

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add or replace the ``lang_pred`` and ``score`` columns, using only each row's full text."""
        prediction = self.prediction(docs.sparkSession, col("text")).alias("found")
        rows = repartition_for_parallelism(docs.drop("lang_pred", "score")).select(
            struct("*").alias("row"), prediction
        )
        return rows.select("row.*", "found.*")

    def keep_identified(
        self, docs: DataFrame, min_score: float = MIN_SCORE
    ) -> DataFrame:
        """Filter to rows classified as a known language with a score of at least ``min_score``.

        If the model had no valid training examples, only texts without letters are dropped.
        """
        if not self.languages:
            return docs.filter(col("text").rlike(LETTER_PATTERN.pattern))
        prediction = self.prediction(docs.sparkSession, col("text"))
        return repartition_for_parallelism(docs).filter(
            (prediction.lang_pred != UNDETERMINED) & (prediction.score >= min_score)
        )

    def save(self, output: VersionedOutput) -> None:
        """Save the classifier for use on unlabelled corpora, replacing any previous version."""
        feature_indices, language_indices = np.nonzero(self.weights)
        weights = pa.table(
            {
                "cell": feature_indices,
                "language": language_indices,
                "weight": self.weights[feature_indices, language_indices],
            }
        )
        weights_df = output.spark.createDataFrame(weights, WEIGHTS_SCHEMA)
        output.publish(weights_df.write.parquet, {"languages": list(self.languages)})

    @classmethod
    def load(cls, output: VersionedOutput) -> "LanguageIdentifier":
        folder = output.current()
        languages = output.details(folder)["languages"]
        table = output.spark.read.schema(WEIGHTS_SCHEMA).parquet(folder).toArrow()
        weights = np.zeros((NUM_FEATURES, len(languages)))
        weights[table["cell"].to_numpy(), table["language"].to_numpy()] = table[
            "weight"
        ].to_numpy()
        return cls(languages, weights)


def fit_language_identifier(
    labelled: DataFrame,
    max_examples: int = 8_000,
    landmarks: int = 256,
    ridge: float = 0.01,
) -> LanguageIdentifier:
    """Fit a classifier on the ``text`` and ``lang`` of at most ``max_examples`` rows, sampled evenly across languages.

    Rows with a null in either column or no letters are skipped, and duplicates count once. Other columns, row order
    and partitioning do not affect the result. Allow a few dozen ``landmarks`` per language.
    """
    examples = _sample_balanced_examples(labelled, max_examples)
    languages = sorted(row.lang for row in examples.select("lang").distinct().collect())
    if not languages:
        return LanguageIdentifier([], np.zeros((NUM_FEATURES, 0)))

    @arrow_udf("array<int>")
    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.array(
            [hash_ngrams(text).astype(np.int32) for text in texts.to_pylist()],
            pa.list_(pa.int32()),
        )

    landmark_keys = broadcast(examples.select("turn").orderBy("turn").limit(landmarks))
    landmark_rows = examples.join(landmark_keys, "turn", "left_semi").select(
        "turn", extract_features("text").alias("cells")
    )
    landmark_features = [
        features.values.to_numpy()
        for features in landmark_rows.toArrow().sort_by("turn")["cells"]
    ]
    kernel = _LandmarkKernel(landmark_features)
    gram, moments = np.hsplit(
        _compute_normal_equations(examples, kernel, languages), [len(landmark_features)]
    )

    # In the Nystroem feature space, given by the landmark kernel's eigenvectors, this is ordinary ridge regression.
    eigenvalues, eigenvectors = np.linalg.eigh(
        np.vstack(
            [
                kernel(landmark_features[start:][:TEXT_BATCH_SIZE])
                for start in _batch_offsets(landmark_features)
            ]
        )
    )
    above_cutoff = eigenvalues > 1e-8 * eigenvalues.max()
    basis = eigenvectors[:, above_cutoff] / np.sqrt(eigenvalues[above_cutoff])
    coefficients = basis @ np.linalg.solve(
        basis.T @ gram @ basis + ridge * np.eye(above_cutoff.sum()), basis.T @ moments
    )
    weights = np.zeros((NUM_FEATURES, len(languages)))
    for features, row in zip(landmark_features, coefficients / kernel.norms[:, None]):
        weights[features] += row
    return LanguageIdentifier(languages, weights)


def _batch_offsets(texts: Sequence) -> range:
    return range(0, len(texts), TEXT_BATCH_SIZE)


class _LandmarkKernel:
    """Compute the kernel between a batch of texts and all landmarks, which are stored as one bit per feature."""

    def __init__(self, landmarks: Sequence[np.ndarray]):
        self.norms = np.sqrt([max(len(features), 1) for features in landmarks])
        self._bits = np.zeros((NUM_FEATURES, (len(landmarks) + 7) // 8), np.uint8)
        for index, features in enumerate(landmarks):
            self._bits[features, index // 8] |= 128 >> index % 8

    def __call__(self, feature_batch: Sequence[np.ndarray]) -> np.ndarray:
        dot_products = _multiply_presence_vectors(
            feature_batch,
            lambda features: np.unpackbits(
                self._bits[features], axis=1, count=len(self.norms)
            ),
        )
        return dot_products / self.norms


def _sample_balanced_examples(labelled: DataFrame, limit: int) -> DataFrame:
    """Sample up to ``limit`` distinct labelled texts. Sorting by ``turn`` interleaves the languages at equal rates."""
    valid_rows = labelled.filter(
        col("lang").isNotNull() & col("text").rlike(LETTER_PATTERN.pattern)
    )
    valid_rows = valid_rows.select("lang", xxhash64("text").alias("content"), "text")
    distinct_keys = materialize(
        valid_rows.select("lang", "content").distinct(), "labels"
    )
    language_counts = materialize(distinct_keys.groupBy("lang").count(), "languages")
    sort_key = KeyedRandom("lang", "content").uniform("example") * col("count")
    candidates = lookup_join(distinct_keys, language_counts, ["lang"], "inner").select(
        "lang", "content", sort_key.alias("turn")
    )
    examples = valid_rows.join(
        broadcast(candidates.orderBy("turn").limit(limit)), ["lang", "content"]
    )
    return materialize(
        examples.dropDuplicates(["lang", "content"]).drop("content"), "examples"
    )


def _compute_normal_equations(
    examples: DataFrame, kernel: _LandmarkKernel, languages: Sequence[str]
) -> np.ndarray:
    """Compute ``K.T @ [K, Y]`` for the examples' kernel rows ``K`` and one-hot labels ``Y``, summed over partitions."""

    def accumulate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            kernel_rows = np.vstack(
                [
                    kernel(feature_batch)
                    for feature_batch in _iter_feature_batches(batch["text"])
                ]
            )
            one_hot = np.array(batch["lang"].to_pylist(), object)[:, None] == np.array(
                languages, object
            )
            total = kernel_rows.T @ np.hstack([kernel_rows, one_hot]) + (
                0 if total is None else total
            )
        if total is not None:
            yield pa.record_batch({"sums": [total.ravel()]})

    partial_sums = (
        examples.repartition(TRAINING_TASKS)
        .mapInArrow(accumulate, "sums array<double>")
        .toArrow()["sums"]
    )
    return sum(partial_sum.values.to_numpy() for partial_sum in partial_sums).reshape(
        len(kernel.norms), -1
    )
