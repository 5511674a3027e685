"""Build a synthetic single-layer network for tests, serialized as an ONNX model."""

import numpy as np

FLOAT, INT64 = 1, 7


def embedding_sum_network(embedding: np.ndarray) -> bytes:
    """Return a serialized ONNX model that sums the embeddings of the unmasked tokens."""

    def make_node(
        op_type: str, inputs: list[str], output: str, *attributes: bytes
    ) -> bytes:
        return _encode_message({1: inputs, 2: [output], 4: [op_type], 5: attributes})

    def make_value_info(name: str, elem_type: int, column_dim: str) -> bytes:
        shape = _encode_message(
            {1: [_encode_message({2: [dim]}) for dim in ("batch", column_dim)]}
        )
        return _encode_message(
            {
                1: [name],
                2: [
                    _encode_message(
                        {1: [_encode_message({1: [elem_type], 2: [shape]})]}
                    )
                ],
            }
        )

    nodes = [
        make_node("Gather", ["embedding", "input_ids"], "vectors"),
        make_node(
            "Cast",
            ["attention_mask"],
            "mask",
            _encode_message({1: ["to"], 3: [FLOAT], 20: [2]}),
        ),
        make_node(
            "Einsum",
            ["vectors", "mask"],
            "logits",
            _encode_message({1: ["equation"], 4: ["btc,bt->bc"], 20: [3]}),
        ),
    ]
    weights = _encode_message(
        {1: embedding.shape, 2: [FLOAT], 8: ["embedding"], 9: [embedding.tobytes()]}
    )
    inputs = [
        make_value_info(name, INT64, "tokens")
        for name in ("input_ids", "attention_mask")
    ]
    outputs = [make_value_info("logits", FLOAT, "classes")]
    graph = _encode_message(
        {1: nodes, 2: ["tiny"], 5: [weights], 11: inputs, 12: outputs}
    )
    return _encode_message({1: [8], 7: [graph], 8: [_encode_message({2: [17]})]})


def _encode_message(fields: dict) -> bytes:
    """Encode a mapping of field numbers to value lists as a protobuf message."""
    encoded = b""
    for field_number, values in fields.items():
        for value in values:
            if isinstance(value, int):
                encoded += _encode_varint(field_number << 3) + _encode_varint(value)
            else:
                data = value.encode() if isinstance(value, str) else value
                encoded += (
                    _encode_varint(field_number << 3 | 2)
                    + _encode_varint(len(data))
                    + data
                )
    return encoded


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )
