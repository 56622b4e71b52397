import numpy as np
import pytest

from tests.samples.builders import at
from tests.support import collect_sorted_tuples
from tractwise.models.pretrained import OnnxEmbedder
from tractwise.plans.report_search import report_semantic_search

pytest.importorskip("onnxruntime")
tokenizers = pytest.importorskip("tokenizers")

VECTORS = {
    "[UNK]": (0, 0, 0.01),
    "creek": (1, 0, 0),
    "stream": (1, 0, 0),
    "radium": (0, 1, 0),
}


def encode_protobuf_field(field_number, *parts):
    """Encode a protobuf field as a single-byte varint or a length-delimited payload of under 128 bytes."""
    if isinstance(parts[0], int):
        return bytes([field_number << 3, parts[0]])
    return bytes([field_number << 3 | 2, sum(map(len, parts))]) + b"".join(parts)


@pytest.fixture
def embedder(warehouse):
    """Build a minimal ONNX embedder that looks up each token in ``VECTORS``."""
    weights = encode_protobuf_field(
        5,
        encode_protobuf_field(1, 4),
        encode_protobuf_field(1, 3),
        encode_protobuf_field(2, 1),
        encode_protobuf_field(8, b"w"),
        encode_protobuf_field(9, np.float32([*VECTORS.values()]).tobytes()),
    )
    gather_node = encode_protobuf_field(
        1,
        encode_protobuf_field(1, b"w"),
        encode_protobuf_field(1, b"input_ids"),
        encode_protobuf_field(2, b"out"),
        encode_protobuf_field(4, b"Gather"),
    )
    graph_io = [
        encode_protobuf_field(
            field_number,
            encode_protobuf_field(1, name),
            encode_protobuf_field(
                2, encode_protobuf_field(1, encode_protobuf_field(1, elem_type))
            ),
        )
        for field_number, name, elem_type in ((11, b"input_ids", 7), (12, b"out", 1))
    ]
    tokenizer = tokenizers.Tokenizer(
        tokenizers.models.WordLevel(
            {word: token_id for token_id, word in enumerate(VECTORS)}, "[UNK]"
        )
    )
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.Whitespace()
    model_store = warehouse.files("model")
    model_store.write(
        "model.onnx",
        encode_protobuf_field(1, 8)
        + encode_protobuf_field(8, encode_protobuf_field(2, 13))
        + encode_protobuf_field(7, weights)
        + encode_protobuf_field(7, gather_node, *graph_io),
    )
    model_store.write("tokenizer.json", tokenizer.to_str().encode())
    return OnnxEmbedder(model_store, window=3, windows_per_call=2)


def test_long_text_is_embedded_without_truncation(embedder):
    assert embedder(["creek " * 9 + "radium", "", "stream"]).tolist() == [
        [9, 1, 0],
        [0, 0, 0],
        [1, 0, 0],
    ]


def test_semantic_search_matches_synonym_with_pretrained_model(
    spark, make_data, embedder
):
    reports = [
        (1, "reports/water", at(), "along the stream"),
        (2, "reports/ore", at(), "radium"),
    ]
    input_dir = make_data(
        report_texts=reports,
        search_requests=[(1, "creek", None, 5), (2, None, None, 5)],
    )
    embedder(["loads the model here first"])
    hits_df = report_semantic_search(spark, input_dir, embedder=embedder)
    assert collect_sorted_tuples(hits_df.select("request_id", "file_name")) == [
        (1, "reports/water")
    ]
