"""A fine-tuned transformer classifier, served by ONNX Runtime inside the tasks."""

from __future__ import annotations

import numpy as np
from pyspark import TaskContext

from postsift.models.batched import BatchModel, Predict
from postsift.models.vocabulary import MODEL_TOKENS
from postsift.sources.storage import open_folder

MODEL_FILE = "model.onnx"
TOKENIZER_FILE = "tokenizer.json"
SMOKE_TEST_TEXTS = ["The river has flooded the old town.", "Good morning."]
_INPUT_NAMES = ("input_ids", "attention_mask", "token_type_ids")
_INPUT_TYPES = {"tensor(int64)": np.int64, "tensor(int32)": np.int32}
_PAD_TOKEN = "[PAD]"
_PREFERRED_PROVIDERS = ("CUDAExecutionProvider", "CPUExecutionProvider")


def build_transformer_model(
    folder: str, batch_size: int = 32, max_tokens: int = MODEL_TOKENS
) -> BatchModel:
    """The classifier whose ``model.onnx`` and ``tokenizer.json`` lie in ``folder``.

    The folder is a URI or an absolute path that every executor can open; tasks read the model from
    there themselves. To serve a transformer with a separate adapter, see ``adapted_model``.
    """
    return BatchModel(lambda: load_transformer(folder, max_tokens), batch_size)


def load_transformer(folder: str, max_tokens: int = MODEL_TOKENS) -> Predict:
    """Open the model on a GPU if there is one, and otherwise on the cores that the task was given.

    It is tried on two sentences right away, so that a model which can score nothing fails here.
    """
    import onnxruntime
    from tokenizers import Tokenizer

    def read(name: str) -> bytes:
        with open_folder(folder).open_input_file(name) as file:
            return file.read()

    tokenizer = Tokenizer.from_buffer(read(TOKENIZER_FILE))
    tokenizer.enable_truncation(max_tokens)
    tokenizer.no_padding()
    pad_id = tokenizer.token_to_id(_PAD_TOKEN) or 0

    options = onnxruntime.SessionOptions()
    task = TaskContext.get()
    options.intra_op_num_threads = task.cpus() if task else 1
    providers = [
        name
        for name in _PREFERRED_PROVIDERS
        if name in onnxruntime.get_available_providers()
    ]
    session = onnxruntime.InferenceSession(
        read(MODEL_FILE), options, providers=providers
    )
    wanted = {
        model_input.name: model_input.type for model_input in session.get_inputs()
    }
    if not (
        set(wanted) <= set(_INPUT_NAMES) and set(wanted.values()) <= set(_INPUT_TYPES)
    ):
        raise ValueError(
            f"The model in {folder} takes {wanted}, but only integer {_INPUT_NAMES} can be supplied."
        )

    def predict(texts: list[str]) -> np.ndarray:
        encoded = [tokenizer.encode(text.lower()).ids for text in texts]
        lengths = np.array([len(ids) for ids in encoded])
        attended = np.arange(lengths.max()) < lengths[:, None]
        input_ids = np.full(attended.shape, pad_id, dtype=np.int64)
        input_ids[attended] = np.concatenate(encoded)
        inputs = dict(
            zip(_INPUT_NAMES, (input_ids, attended, np.zeros_like(input_ids)))
        )
        return session.run(
            None,
            {
                name: inputs[name].astype(_INPUT_TYPES[kind])
                for name, kind in wanted.items()
            },
        )[0]

    predict(SMOKE_TEST_TEXTS)
    return predict
