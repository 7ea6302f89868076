"""Tests for the ONNX and sentence-transformers embedding backends, using stub models."""

import re
import sys
from types import SimpleNamespace

import numpy as np
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers, processors

from drivelake.plans import indexing, serving
from drivelake.search.encoders import embed, get_encoder
from drivelake.search.models import OnnxModel, TransformerModel
from tests.support import fix, make_df, collect_tuples

WORDS = ["[UNK]", "[CLS]", "[SEP]", "slow", "fast", "5", "120"]
WORD_VECTORS = np.eye(len(WORDS), 384, dtype=np.float32) * np.float32(
    [[0], [0.5], [0.5], [1], [1], [1], [1]]
)


def encode_protobuf(*fields: tuple[int, int | str | bytes]) -> bytes:
    """Serialize (field number, value) pairs as a protobuf message."""

    def encode_varint(number: int) -> bytes:
        return (
            bytes([number])
            if number < 128
            else bytes([number & 127 | 128]) + encode_varint(number >> 7)
        )

    def encode_field(field_number: int, value: int | str | bytes) -> bytes:
        if isinstance(value, int):
            return encode_varint(field_number << 3) + encode_varint(value)
        data = value.encode() if isinstance(value, str) else value
        return encode_varint(field_number << 3 | 2) + encode_varint(len(data)) + data

    return b"".join(encode_field(*field) for field in fields)


@pytest.fixture(scope="module")
def model_folder(tmp_path_factory) -> str:
    """Write an ONNX model that looks up tokens in ``WORD_VECTORS``, and a tokenizer with truncation enabled."""
    folder = tmp_path_factory.mktemp("model")
    tokenizer = Tokenizer(
        models.WordLevel(
            {word: token_id for token_id, word in enumerate(WORDS)}, "[UNK]"
        )
    )
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    tokenizer.post_processor = processors.BertProcessing(("[SEP]", 2), ("[CLS]", 1))
    tokenizer.enable_truncation(4)
    tokenizer.save(f"{folder}/tokenizer.json")

    def encode_value_info(name: str, element_type: int) -> bytes:
        return encode_protobuf(
            (1, name), (2, encode_protobuf((1, encode_protobuf((1, element_type)))))
        )

    float32, int64 = 1, 7
    embedding_table = encode_protobuf(
        (1, len(WORDS)),
        (1, 384),
        (2, float32),
        (8, "table"),
        (9, WORD_VECTORS.tobytes()),
    )
    gather_node = encode_protobuf(
        (1, "table"), (1, "input_ids"), (2, "tokens"), (4, "Gather")
    )
    io_fields = (11, encode_value_info("input_ids", int64)), (
        12,
        encode_value_info("tokens", float32),
    )
    graph = encode_protobuf(
        (1, gather_node), (2, "lookup"), (5, embedding_table), *io_fields
    )
    (folder / "model.onnx").write_bytes(
        encode_protobuf((1, 8), (7, graph), (8, encode_protobuf((2, 13))))
    )
    return str(folder)


def mean_direction(**token_counts: int) -> np.ndarray:
    total = sum(
        WORD_VECTORS[WORDS.index(word if word.islower() else f"[{word}]")] * n
        for word, n in token_counts.items()
    )
    return total / np.linalg.norm(total)


@pytest.mark.parametrize("batch_size", [1, 32])
def test_onnx_model_encodes_all_tokens_at_any_batch_size(model_folder, batch_size):
    vectors = OnnxModel(model_folder, max_tokens=6).encode(
        ["slow", "", "slow " * 9 + "fast"], batch_size
    )
    expected = [
        mean_direction(CLS=1, SEP=1, slow=1),
        mean_direction(CLS=1, SEP=1),
        mean_direction(CLS=3, SEP=3, slow=9, fast=1),
    ]
    assert vectors == pytest.approx(np.array(expected))


def test_onnx_model_runs_in_spark_tasks(spark, model_folder):
    texts_df = make_df(
        spark,
        "id INT, text_repr STRING",
        enumerate(["fast", None, "slow " * 600 + "fast"]),
    )
    vectors = [
        row[1]
        for row in collect_tuples(
            embed(texts_df, get_encoder(f"onnx-model:{model_folder}")), "id", "vector"
        )
    ]
    assert (
        vectors[0] == pytest.approx(mean_direction(CLS=1, SEP=1, fast=1))
        and vectors[1] is None
    )
    assert vectors[2] == pytest.approx(mean_direction(CLS=3, SEP=3, slow=600, fast=1))


def test_search_uses_same_model_as_index(spark, store, model_folder):
    gps_df = make_df(
        spark, "gps_log", [fix(0, speed=5.0), fix(60, speed=120.0), fix(120)]
    )
    indexing.build_chunks(store, gps_df, make_df(spark, "can_log", []))
    indexing.embed_chunks(store, get_encoder(f"onnx-model:{model_folder}"))
    assert collect_tuples(
        serving.search_text(store, "about 120", top_k=1), "speed_mean"
    ) == [(120.0,)]


def test_transformer_model_splits_long_texts(monkeypatch):
    class WordTokenizer:
        def __call__(self, text, **options):
            return {
                "offset_mapping": [match.span() for match in re.finditer(r"\S+", text)]
            }

        def num_special_tokens_to_add(self):
            return 2

    def encode(texts, batch_size):
        encoded_texts.extend(texts)
        return [
            WORD_VECTORS[WORDS.index(text.split()[0] if text else "[CLS]")]
            for text in texts
        ]

    encoded_texts = []
    model = SimpleNamespace(tokenizer=WordTokenizer(), max_seq_length=5, encode=encode)
    monkeypatch.setitem(
        sys.modules,
        "sentence_transformers",
        SimpleNamespace(SentenceTransformer=lambda name: model),
    )
    vectors = TransformerModel("any").encode([" fast ", "slow slow slow fast", ""], 8)
    assert encoded_texts == [" fast ", "slow slow slow", "fast", ""]
    expected = [
        mean_direction(fast=1),
        mean_direction(slow=3, fast=1),
        mean_direction(CLS=1),
    ]
    assert vectors == pytest.approx(np.array(expected))
