"""Text encoders and the Arrow UDF that runs them in Spark tasks."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Encodes texts as a matrix with one row per text.
EncodeFn = Callable[[list[str]], np.ndarray]


def letter_counter() -> EncodeFn:
    """Return a placeholder for a trained model that counts occurrences of each letter a to z, ignoring case."""

    def encode(texts: list[str]) -> np.ndarray:
        text_bytes = [text.encode().lower() for text in texts]
        letter_indices = np.frombuffer(b"".join(text_bytes), dtype=np.uint8) - np.uint8(
            ord("a")
        )
        text_indices = np.repeat(
            np.arange(len(texts)), [len(text) for text in text_bytes]
        )
        return np.bincount(
            (text_indices * 26 + letter_indices)[letter_indices < 26],
            minlength=26 * len(texts),
        ).reshape(len(texts), 26)

    return encode


@dataclass(frozen=True)
class Encoder:
    """A named model with the instruction prefixes it was trained with. ``load`` is called once per task."""

    name: str
    load: Callable[[], EncodeFn] = letter_counter
    query_prefix: str = ""
    passage_prefix: str = ""
    texts_per_call: int = 1024

    def vectors(self, query: Column, passages: Column) -> Column:
        """Return an array of the ``query`` vector followed by one vector per passage. Null texts get null vectors."""
        load_model = self.load
        batch_size = self.texts_per_call

        @F.arrow_udf("array<array<float>>")
        def encode_lists(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encode = load_model()
            for text_lists in batches:
                vectors = _encode_texts(encode, text_lists.flatten(), batch_size)
                yield pa.ListArray.from_arrays(
                    np.r_[0, np.cumsum(text_lists.value_lengths())], vectors
                )

        prefixed_passages = F.transform(
            F.coalesce(passages, F.array()),
            lambda text: F.concat(F.lit(self.passage_prefix), text),
        )
        return encode_lists(
            F.concat(
                F.array(F.concat(F.lit(self.query_prefix), query)), prefixed_passages
            )
        )


def _encode_texts(encode: EncodeFn, texts: pa.Array, batch_size: int) -> pa.Array:
    """Return one vector per text, encoding duplicates within ``texts`` only once."""
    dict_array = texts.dictionary_encode()
    batch_starts = range(0, len(dict_array.dictionary), batch_size)
    if not batch_starts:
        return pa.nulls(len(texts), pa.list_(pa.float32()))
    embeddings = np.concatenate(
        [
            encode(dict_array.dictionary.slice(start, batch_size).to_pylist())
            for start in batch_starts
        ]
    )
    offsets = np.arange(len(embeddings) + 1) * embeddings.shape[1]
    return pa.ListArray.from_arrays(
        offsets, embeddings.astype(np.float32).ravel()
    ).take(dict_array.indices)
