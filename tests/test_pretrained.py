"""Tests for the pretrained model stages, using a stub ONNX model backed by a lookup table."""

import json

import numpy as np
import pytest
from pyspark.errors import PySparkException

from talkgauge.models import pretrained
from talkgauge.models.annotators import load_or_build_annotator
from talkgauge.operators import enrichment
from tests.support import assert_same_rows, table

pytest.importorskip("onnxruntime")
tokenizers = pytest.importorskip("tokenizers")

WORDPIECE_VOCABULARY = ["[UNK]", "good", "bad", "ada", "love", "##lace", "rome"]


def field(field_number: int, value: int | str | bytes) -> bytes:
    """Encode a single protobuf field."""

    def encode_varint(n: int) -> bytes:
        return (
            bytes([n]) if n < 128 else bytes([n % 128 + 128]) + encode_varint(n // 128)
        )

    if isinstance(value, int):
        return encode_varint(8 * field_number) + encode_varint(value)
    payload = value.encode() if isinstance(value, str) else value
    return encode_varint(8 * field_number + 2) + encode_varint(len(payload)) + payload


def export(
    model_dir, labels: list[str], outputs: dict[str, list[float]], pooled: bool
) -> str:
    """Write a stub ONNX model with its config and tokenizer, and return the directory path.

    The model emits ``outputs[subword]`` for each subword. If ``pooled``, the logits are summed
    over the sequence.
    """

    def encode_node(op_type: str, inputs: list[str], output: str) -> bytes:
        return field(
            1,
            b"".join(field(1, name) for name in inputs)
            + field(2, output)
            + field(4, op_type),
        )

    def encode_initializer(name: str, values: np.ndarray, data_type: int) -> bytes:
        shape = b"".join(field(1, size) for size in values.shape)
        return field(
            5, shape + field(2, data_type) + field(8, name) + field(9, values.tobytes())
        )

    def encode_value_info(field_number: int, name: str, data_type: int) -> bytes:
        return field(
            field_number, field(1, name) + field(2, field(1, field(1, data_type)))
        )

    lookup_table = np.array(
        [outputs.get(subword, [0] * len(labels)) for subword in WORDPIECE_VOCABULARY],
        np.float32,
    )
    graph = encode_node(
        "Gather", ["rows", "input_ids"], "last_hidden_state"
    ) + encode_initializer("rows", lookup_table, 1)
    if pooled:
        graph += encode_node("ReduceSum", ["last_hidden_state", "axis"], "sums")
        graph += encode_node(
            "Squeeze", ["sums", "axis"], "logits"
        ) + encode_initializer("axis", np.array([1]), 7)
    else:
        graph += encode_node("Identity", ["last_hidden_state"], "logits")
    graph += (
        encode_value_info(11, "input_ids", 7)
        + encode_value_info(12, "logits", 1)
        + encode_value_info(12, "last_hidden_state", 1)
    )
    (model_dir / "model.onnx").write_bytes(
        field(1, 8) + field(7, graph) + field(8, field(2, 13))
    )
    (model_dir / "config.json").write_text(
        json.dumps({"id2label": dict(enumerate(labels))})
    )
    vocabulary = {
        subword: token_id for token_id, subword in enumerate(WORDPIECE_VOCABULARY)
    }
    tokenizer = tokenizers.Tokenizer(
        tokenizers.models.WordPiece(vocabulary, unk_token="[UNK]")
    )
    tokenizer.normalizer = tokenizers.normalizers.BertNormalizer()
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.BertPreTokenizer()
    tokenizer.save(str(model_dir / "tokenizer.json"))
    return str(model_dir)


def test_sequence_classifier_handles_text_longer_than_max_sequence_length(
    spark, tmp_path
):
    outputs = {"good": [0, 0, 1], "bad": [0, 1, 0]}
    model_dir = export(
        tmp_path, ["Neutral", "Negative", "Positive"], outputs, pooled=True
    )
    annotator = load_or_build_annotator(
        spark,
        f"{tmp_path}/saved",
        lambda: pretrained.pretrained_sentiment_annotator(model_dir),
    )
    texts = ["GOOD!", "good " + "so " * 400 + "bad " * 50, "so so", " ", None]
    sentiment_df = enrichment.sentiment_rows(
        table(spark, "id INT, text STRING", enumerate(texts)), annotator
    )
    assert_same_rows(
        sentiment_df.drop("text"),
        enumerate([["positive"], ["negative"], ["neutral"], [], []]),
    )


def test_token_classifier_tags_each_token_by_its_first_subword(spark, tmp_path):
    outputs = {
        "ada": [0, 1, 0, 0],
        "love": [0, 0, 1, 0],
        "##lace": [0, 0, 0, 1],
        "rome": [0, 0, 0, 1],
    }
    model_dir = export(
        tmp_path, ["O", "B-PERSON", "I-PERSON", "B-GPE"], outputs, pooled=False
    )
    texts = ["\u200b Ada Lovelace: Rome Rome", "so " * 400 + "Rome", "", None]
    texts_df = table(spark, "id INT, text STRING", enumerate(texts))
    mentions_df = enrichment.extract_typed_mentions(
        texts_df, pretrained.pretrained_entity_annotator(model_dir)
    )
    expected = [
        (0, 2, "Ada Lovelace"),
        (0, 16, "Rome"),
        (0, 21, "Rome"),
        (1, 1200, "Rome"),
    ]
    assert_same_rows(mentions_df.select("id", "begin_at", "tag"), expected)


def test_embedder_returns_one_embedding_per_token(spark, tmp_path):
    model_dir = export(
        tmp_path, ["a", "b"], {"good": [1, 2], "love": [3, 4]}, pooled=False
    )
    tokens_df = table(spark, "tokens ARRAY<STRING>", [(["Lovelace", "good"],)])
    embedded_df = pretrained.NetworkEmbedder(modelFolder=model_dir).transform(tokens_df)
    assert embedded_df.first().embeddings == [[3, 4], [1, 2]]


@pytest.mark.parametrize(
    ("annotator", "rows"),
    [
        (pretrained.pretrained_sentiment_annotator, enrichment.sentiment_rows),
        (pretrained.pretrained_entity_annotator, enrichment.entity_rows),
    ],
)
def test_inference_error_fails_job_instead_of_returning_empty_results(
    spark, tmp_path, annotator, rows
):
    model_dir = export(
        tmp_path, ["O", "B-ORG"], {}, pooled=rows is enrichment.sentiment_rows
    )
    # Deliberately corrupt the vocabulary so that one token ID is out of range for the model's lookup table.
    tokenizer_path = tmp_path / "tokenizer.json"
    tokenizer_path.write_text(
        tokenizer_path.read_text().replace('"rome": 6', '"rome": 99')
    )
    rows(table(spark, "text STRING", [("good",)]), annotator(model_dir)).collect()
    with pytest.raises(PySparkException, match="The model failed on a row"):
        rows(
            table(spark, "text STRING", [("good",), ("Rome",)]), annotator(model_dir)
        ).collect()
