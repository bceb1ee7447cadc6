"""Text embeddings. An embedder is any function that maps a text column to a column of float arrays.

It must return null for text with no words. A vector store and its queries must use the same embedder.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, transform, when, xxhash64

from opsloom.functions.text import has_words, words
from opsloom.operators.vector_formats import to_lists, restore_nulls

DIMENSIONS = 768

# Each 64-bit word hash is split into four 16-bit integers, each encoding a position and a sign.
POSITIONS_PER_WORD = 4

Embedder = Callable[[Column], Column]


def hashed_words(text: Column) -> Column:
    """Embed text offline as an L2-normalized sparse random projection of its word counts.

    Each word adds 1 or -1 at one position in each quarter of the vector (Kane and Nelson, 2014). This
    approximately preserves distances between word-count vectors and requires no vocabulary.
    """

    @arrow_udf("array<float>")
    def project(hashes: pa.Array) -> pa.Array:
        word_counts = hashes.value_lengths().fill_null(0).to_numpy()
        valid_mask = word_counts > 0
        hash_chunks = (
            hashes.flatten()
            .to_numpy()
            .astype("<i8")
            .view("<u2")
            .reshape(-1, POSITIONS_PER_WORD)
        )
        block_size = DIMENSIONS // POSITIONS_PER_WORD
        positions = (hash_chunks >> 1) % block_size + np.arange(
            0, DIMENSIONS, block_size
        )
        row_offsets = np.repeat(
            np.arange(valid_mask.sum()) * DIMENSIONS, word_counts[valid_mask]
        )
        vectors = np.zeros((valid_mask.sum(), DIMENSIONS), np.float32)
        signs = (hash_chunks & 1).astype(np.float32) * 2 - 1
        np.add.at(
            vectors.reshape(-1),
            (row_offsets[:, None] + positions).ravel(),
            signs.ravel(),
        )
        # In rare cases the words cancel out to a zero vector, which cannot be normalized.
        vectors[~vectors.any(axis=1), 0] = 1
        vectors /= np.sqrt(np.einsum("ij,ij->i", vectors, vectors, dtype=np.float64))[
            :, None
        ]
        return restore_nulls(to_lists(vectors), valid_mask)

    return project(transform(words(text), lambda word: xxhash64(word)))


def make_client_embedder(
    connect: Callable[[], Callable[[Sequence[str]], np.ndarray]],
    dimensions: int = DIMENSIONS,
    texts_per_request: int = 256,
) -> Embedder:
    """Create an embedder backed by a Python model client. Texts with no words are not sent to the model.

    ``connect`` runs once per task and returns a function that maps texts to a matrix with one row per text.
    """

    @arrow_udf("array<float>")
    def embed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        client = connect()
        for batch in batches:
            encoded = batch.drop_null().dictionary_encode()
            unique_texts = encoded.dictionary.to_pylist()
            vectors = np.empty((len(unique_texts), dimensions), np.float32)
            for start in range(0, len(unique_texts), texts_per_request):
                request = unique_texts[start : start + texts_per_request]
                response = np.asarray(client(request), np.float32)
                if (
                    response.shape != (len(request), dimensions)
                    or not np.isfinite(response).all()
                ):
                    raise ValueError(
                        f"Expected {len(request)} finite vectors of {dimensions} values"
                    )
                vectors[start : start + len(request)] = response
            yield restore_nulls(
                to_lists(vectors[encoded.indices.to_numpy()]), batch.is_valid()
            )

    return lambda text: embed(when(has_words(text), text))
