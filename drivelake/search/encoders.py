"""Encoders that convert a text column to a vector column.

:class:`SentenceModelEncoder` and :class:`OnnxModelEncoder` support semantic search and need a pretrained model.
The two hashing encoders (Weinberger et al., "Feature Hashing for Large Scale Multitask Learning", 2009)
need no model, but only support lexical matching. An index stores its encoder's name, and vectors from
different encoders are never mixed.
"""

import hashlib
import importlib.util
from abc import ABC, abstractmethod
from collections.abc import Callable
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    expr,
    lit,
    regexp_count,
    when,
)
from pyspark.sql.types import ArrayType, FloatType

from drivelake.operators.matrices import to_lists, unit_rows
from drivelake.schemas import VECTOR_SIZE
from drivelake.search.models import OnnxModel, TransformerModel

DEFAULT_SENTENCE_MODEL = "all-MiniLM-L6-v2"

_TOKEN_PATTERN = "[A-Za-z0-9]+"


class Encoder(ABC):
    """A named text encoder with ``VECTOR_SIZE`` dimensions. Set ``is_slow`` if each text takes milliseconds."""

    name: str
    is_slow = False

    @abstractmethod
    def encode(self, text: Column) -> Column:
        """Return an ``array<float>`` that depends only on the text, or null for null input."""

    def can_encode(self, text: Column) -> Column:
        """Return true if the text encodes to a vector that is valid for similarity search."""
        return text.isNotNull()


def embed(
    df: DataFrame, encoder: Encoder, text_col: str = "text_repr", vector: str = "vector"
) -> DataFrame:
    """Encode ``text_col`` into the ``vector`` column. A vector with the wrong dimension fails the job."""
    if encoder.is_slow:
        # Descriptions are tiny, so a partition that looks small to Spark can take hours of inference.
        df = df.hint("rebalance")
    size_check = f"""IF({vector} IS NULL OR size({vector}) = {VECTOR_SIZE}, {vector},
                     raise_error(concat('A vector needs {VECTOR_SIZE} numbers, not ', size({vector}))))"""
    return df.withColumn(vector, encoder.encode(col(text_col))).withColumn(
        vector, expr(size_check)
    )


def token_count(text: Column) -> Column:
    """Count tokens as the hashing encoders define them: runs of ASCII letters and digits."""
    return regexp_count(text, lit(_TOKEN_PATTERN))


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's row index and the first 32 bits of its MD5. Each distinct token is hashed once."""
    splits = pc.split_pattern_regex(pc.ascii_lower(texts), "[^a-z0-9]+")
    is_token = pc.not_equal(splits.flatten(), "")
    tokens = splits.flatten().filter(is_token).dictionary_encode()
    digests = b"".join(
        hashlib.md5(token.encode()).digest()[:4]
        for token in tokens.dictionary.to_pylist()
    )
    hashes = np.frombuffer(digests, ">u4").astype(np.int64)[tokens.indices.to_numpy()]
    return splits.value_parent_indices().filter(is_token).to_numpy(), hashes


def _accumulate_buckets(
    num_rows: int,
    row_ids: np.ndarray,
    hashes: np.ndarray,
    weights: np.ndarray | None = None,
) -> np.ndarray:
    flat_indices = row_ids * VECTOR_SIZE + hashes % VECTOR_SIZE
    return np.bincount(flat_indices, weights, num_rows * VECTOR_SIZE).reshape(
        num_rows, VECTOR_SIZE
    )


def _count_tokens(texts: pa.Array) -> pa.Array:
    return to_lists(
        _accumulate_buckets(len(texts), *_hash_tokens(texts)).astype(np.float32),
        texts.is_null(),
    )


def _hash_phrases(texts: pa.Array) -> pa.Array:
    row_ids, hashes = _hash_tokens(texts)
    same_row = row_ids[:-1] == row_ids[1:]
    packed_pairs = hashes[:-1].astype(np.uint64) << 32 | hashes[1:].astype(np.uint64)
    bigrams = (packed_pairs * np.uint64(0x9E3779B97F4A7C15) >> 32).astype(np.int64)
    row_ids = np.concatenate([row_ids, row_ids[1:][same_row]])
    hashes = np.concatenate([hashes, bigrams[same_row]])
    signed_counts = _accumulate_buckets(
        len(texts), row_ids, hashes, 1 - 2 * (hashes >> 31)
    )
    return to_lists(unit_rows(signed_counts).astype(np.float32), texts.is_null())


class TokenCountEncoder(Encoder):
    """Bag-of-words encoder that counts lowercased tokens per hash bucket, ignoring word order."""

    name = "token-count"

    def encode(self, text: Column) -> Column:
        return arrow_udf(_count_tokens, ArrayType(FloatType()))(text)

    def can_encode(self, text: Column) -> Column:
        return text.rlike(_TOKEN_PATTERN)


class PhraseEncoder(TokenCountEncoder):
    """Signed feature hashing of unigrams and bigrams, L2-normalised.

    Bigrams link a number to its label, so "max=80, min=20" and "max=20, min=80" get different vectors.
    """

    name = "phrase-hash"

    def encode(self, text: Column) -> Column:
        return arrow_udf(_hash_phrases, ArrayType(FloatType()))(text)


class SentenceModelEncoder(Encoder):
    """A pretrained sentence-transformers model, loaded once per Python worker.

    If the library is missing, this fails rather than fall back to hashing. For a model of another kind,
    pass ``load``: ``load(model)`` returns an object with ``encode(texts, batch_size=...)``.
    """

    is_slow = True
    kind = "sentence-model"
    runtime: type[TransformerModel | OnnxModel] = TransformerModel

    def __init__(
        self,
        model: str = DEFAULT_SENTENCE_MODEL,
        load: Callable[[str], Any] | None = None,
        batch_size: int = 32,
    ):
        for package in () if load else self.runtime.PACKAGES:
            if importlib.util.find_spec(package) is None:
                raise ImportError(
                    f"The sentence model {model} needs the package {package.replace('_', '-')}"
                )
        self.name = f"{self.kind}:{model}"
        self._model, self._load, self._batch_size = (
            model,
            load or self.runtime,
            batch_size,
        )

    def encode(self, text: Column) -> Column:
        def make_predict_fn() -> Callable[[np.ndarray], np.ndarray]:
            model = self._load(self._model)
            return lambda texts: np.asarray(
                model.encode(texts.tolist(), batch_size=self._batch_size), np.float32
            )

        predict = predict_batch_udf(
            make_predict_fn,
            return_type=ArrayType(FloatType()),
            batch_size=32 * self._batch_size,
        )
        return when(text.isNotNull(), predict(coalesce(text, lit(""))))


class OnnxModelEncoder(SentenceModelEncoder):
    """Encodes text with an ONNX sentence model, without PyTorch. ``model`` is a folder all executors can read."""

    kind = "onnx-model"
    runtime = OnnxModel


def get_encoder(name: str) -> Encoder:
    """The encoder ``token-count``, ``phrase-hash``, ``sentence-model[:<name or path>]`` or ``onnx-model:<folder>``."""
    kind, _, model = name.partition(":")
    if kind == SentenceModelEncoder.kind:
        return SentenceModelEncoder(model or DEFAULT_SENTENCE_MODEL)
    if kind == OnnxModelEncoder.kind and model:
        return OnnxModelEncoder(model)
    for encoder in (TokenCountEncoder(), PhraseEncoder()):
        if encoder.name == name:
            return encoder
    raise ValueError(f"Unknown encoder {name!r}")
