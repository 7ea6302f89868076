"""Running a pretrained sentence model inside a task, through sentence-transformers or ONNX Runtime.

A model reads a limited number of tokens, and both libraries would silently cut a text there. The
description of a vehicle with many signals is longer than that. So a long text is encoded in pieces, and
its vector is their mean, weighted by length. A text that fits gets the model's usual vector.
"""

import importlib
from collections.abc import Sequence
from itertools import batched

import numpy as np

from drivelake.operators.matrices import unit_rows

ONNX_MAX_TOKENS = 256


def _pool_segments(vectors: np.ndarray, segment_counts: Sequence[int]) -> np.ndarray:
    """Sum the consecutive segment vectors of each text and L2-normalise the result."""
    return unit_rows(np.add.reduceat(vectors, np.cumsum([0, *segment_counts[:-1]])))


class TransformerModel:
    """A sentence-transformers model, given by its name or its folder."""

    PACKAGES = ("sentence_transformers",)

    def __init__(self, name: str):
        self._model = importlib.import_module(
            "sentence_transformers"
        ).SentenceTransformer(name)

    def _pieces(self, text: str) -> list[tuple[str, int]]:
        """Split the text at token boundaries into segments that fit the model, each with its pooling weight."""
        tokenizer = self._model.tokenizer
        tokens = tokenizer(
            text, add_special_tokens=False, return_offsets_mapping=True, verbose=False
        )
        max_segment_tokens = (
            self._model.max_seq_length - tokenizer.num_special_tokens_to_add()
        )
        segment_offsets = list(batched(tokens["offset_mapping"], max_segment_tokens))
        if len(segment_offsets) <= 1:
            return [(text, 1)]
        return [
            (text[offsets[0][0] : offsets[-1][1]], len(offsets))
            for offsets in segment_offsets
        ]

    def encode(self, texts: Sequence[str], batch_size: int) -> np.ndarray:
        """Return one L2-normalised embedding per text."""
        segments_by_text = [self._pieces(text) for text in texts]
        all_segments, weights = zip(
            *(segment for segments in segments_by_text for segment in segments)
        )
        vectors = np.asarray(
            self._model.encode(list(all_segments), batch_size=batch_size)
        )
        return _pool_segments(
            vectors * np.array(weights)[:, None],
            [len(segments) for segments in segments_by_text],
        )


class OnnxModel:
    """A model loaded from a folder with ``model.onnx`` and ``tokenizer.json``.

    The model's first output must be the token embeddings.
    """

    PACKAGES = ("onnxruntime", "tokenizers")

    def __init__(self, folder: str, max_tokens: int = ONNX_MAX_TOKENS):
        onnxruntime, tokenizers = map(importlib.import_module, self.PACKAGES)
        self._tokenizer = tokenizers.Tokenizer.from_file(f"{folder}/tokenizer.json")
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._room = max_tokens - self._tokenizer.num_special_tokens_to_add(False)
        options = onnxruntime.SessionOptions()
        # Spark already runs one task per core.
        options.intra_op_num_threads = 1
        self._session = onnxruntime.InferenceSession(f"{folder}/model.onnx", options)

    def _pieces(self, text: str) -> list[list[int]]:
        """Split the text's token ids into segments that fit the model, each wrapped in special tokens."""
        tokens = self._tokenizer.encode(text, add_special_tokens=False)
        tokens.truncate(self._room)
        encoding = self._tokenizer.post_process(tokens)
        return [segment.ids for segment in (encoding, *encoding.overflowing)]

    def _token_sums(self, segments: Sequence[list[int]]) -> np.ndarray:
        """Sum each segment's token embeddings. Padding is masked, so batching does not affect the result."""
        lengths = np.array([len(segment) for segment in segments])
        mask = np.arange(max(lengths.max(), 1)) < lengths[:, None]
        ids = np.zeros(mask.shape, np.int64)
        ids[mask] = [token for segment in segments for token in segment]
        inputs = {
            "input_ids": ids,
            "attention_mask": mask.astype(np.int64),
            "token_type_ids": np.zeros_like(ids),
        }
        outputs = self._session.run(
            None, {node.name: inputs[node.name] for node in self._session.get_inputs()}
        )
        return (outputs[0] * mask[:, :, None]).sum(axis=1, dtype=np.float64)

    def encode(self, texts: Sequence[str], batch_size: int) -> np.ndarray:
        """Return one L2-normalised embedding per text, mean-pooled over all its tokens."""
        segments_by_text = [self._pieces(text) for text in texts]
        all_segments = (
            segment for segments in segments_by_text for segment in segments
        )
        sums = np.concatenate(
            [self._token_sums(batch) for batch in batched(all_segments, batch_size)]
        )
        return _pool_segments(sums, [len(segments) for segments in segments_by_text])
