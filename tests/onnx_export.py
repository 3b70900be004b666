"""Export small models as the ONNX and tokenizer files used to serve a transformer.

This gives the tests real ONNX models with known outputs. To avoid depending on the ``onnx`` package,
the few required Protocol Buffers messages are encoded here using the field numbers from ``onnx.proto``.
"""

import numpy as np
from tokenizers import Regex, Tokenizer, models, pre_tokenizers, processors

from postsift.models.base_model import END, LAYER_FILE, START, UNKNOWN
from postsift.models.transformer import MODEL_FILE, TOKENIZER_FILE
from postsift.sources.storage import open_folder

INT32, INT64, DOUBLE = 6, 7, 11
WORD_PIECES = ["[UNK]", "[PAD]", "[CLS]", "[SEP]", "flood", "##ing", "##s", "the"]


def export_network(inputs, output_dir, with_head=True):
    """Export the network in the input tables as a classifier, or only its encoder and base layer."""
    base_model, adapter = inputs.base_and_adapter()
    layer = base_model.load().layer
    vocabulary = inputs.table("model_vocab").toArrow()
    initializers = {
        "embeddings": np.array(vocabulary["embedding"].to_pylist()),
        "merged": adapter.merged_with(layer).T,
        "head": adapter.head.T,
    }
    head_nodes = [
        _encode_node("MatMul", "mean merged", "hidden"),
        _encode_node("Relu", "hidden", "active"),
        _encode_node("MatMul", "active head", "out"),
    ]
    nodes = [
        _encode_node("Gather", "embeddings input_ids", "embedded"),
        *_masked_sum("total"),
        _encode_node("ReduceSum", "mask axis", "length"),
        _encode_node("Div", "total length", "mean"),
        *(head_nodes if with_head else [_encode_node("Unsqueeze", "mean axis", "out")]),
    ]
    tokenizer = _build_tokenizer(
        models.WordLevel,
        vocabulary["token"].to_pylist(),
        pre_tokenizers.Split(Regex("[^a-z]+"), "removed"),
    )
    with open_folder(str(output_dir)).open_output_stream(LAYER_FILE) as file:
        np.save(file, layer)
    return _write(
        output_dir,
        tokenizer,
        nodes,
        initializers,
        {"input_ids": INT64, "attention_mask": INT64},
    )


def export_piece_counter(output_dir, input_type=INT64, **extra_inputs):
    """Export a WordPiece model that counts each ``WORD_PIECES`` token in a text when all token type IDs are 0."""
    vocab_size = len(WORD_PIECES)
    initializers = {
        "pieces": np.eye(vocab_size),
        "types": np.array([np.zeros(vocab_size), np.ones(vocab_size)]),
    }
    nodes = [
        _encode_node("Gather", "pieces input_ids", "by_piece"),
        _encode_node("Gather", "types token_type_ids", "by_type"),
        _encode_node("Add", "by_piece by_type", "embedded"),
        *_masked_sum("out"),
    ]
    graph_inputs = (
        dict.fromkeys(["input_ids", "attention_mask", "token_type_ids"], input_type)
        | extra_inputs
    )
    tokenizer = _build_tokenizer(
        models.WordPiece, WORD_PIECES, pre_tokenizers.BertPreTokenizer()
    )
    return _write(output_dir, tokenizer, nodes, initializers, graph_inputs)


def _masked_sum(output):
    return [
        _encode_node("Cast", "attention_mask", "mask", to=DOUBLE),
        _encode_node("Unsqueeze", "mask axis", "mask_row"),
        _encode_node("MatMul", "mask_row embedded", "total_row"),
        _encode_node("Squeeze", "total_row axis", output),
    ]


def _build_tokenizer(model_class, tokens, pre_tokenizer):
    token_ids = {token: token_id for token_id, token in enumerate(tokens)}
    tokenizer = Tokenizer(model_class(token_ids, unk_token=UNKNOWN))
    tokenizer.pre_tokenizer = pre_tokenizer
    tokenizer.post_processor = processors.BertProcessing(
        (END, token_ids[END]), (START, token_ids[START])
    )
    return tokenizer


def _write(output_dir, tokenizer, nodes, initializers, graph_inputs):
    tensors = [
        _encode_tensor(name, array)
        for name, array in {**initializers, "axis": np.array([1])}.items()
    ]
    value_infos = [
        _value(name, element_type) for name, element_type in graph_inputs.items()
    ]
    graph = _encode_message(
        {1: nodes, 2: "model", 5: tensors, 11: value_infos, 12: _value("out", DOUBLE)}
    )
    model = _encode_message({1: 8, 7: graph, 8: _encode_message({2: 14})})
    for name, content in (
        (TOKENIZER_FILE, tokenizer.to_str().encode()),
        (MODEL_FILE, model),
    ):
        with open_folder(str(output_dir)).open_output_stream(name) as file:
            file.write(content)
    return str(output_dir)


def _encode_node(op_type, inputs, output, **int_attributes):
    attributes = [
        _encode_message({1: name, 3: value, 20: 2})
        for name, value in int_attributes.items()
    ]
    return _encode_message({1: inputs.split(), 2: output, 4: op_type, 5: attributes})


def _encode_tensor(name, array):
    element_type = INT64 if array.dtype.kind == "i" else DOUBLE
    return _encode_message(
        {1: list(array.shape), 2: element_type, 8: name, 9: array.tobytes()}
    )


def _value(name, element_type):
    return _encode_message(
        {1: name, 2: _encode_message({1: _encode_message({1: element_type})})}
    )


def _encode_message(fields):
    encoded = b""
    for field_number, values in fields.items():
        for value in values if isinstance(values, list) else [values]:
            if isinstance(value, int):
                encoded += _encode_varint(field_number << 3) + _encode_varint(value)
            else:
                payload = value.encode() if isinstance(value, str) else value
                encoded += (
                    _encode_varint(field_number << 3 | 2)
                    + _encode_varint(len(payload))
                    + payload
                )
    return encoded


def _encode_varint(value):
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )
