"""Executor-side inference for transformer models exported to ONNX.

A model folder uses the standard export layout: ``model.onnx``, ``tokenizer.json`` and a ``config.json``
with ``id2label``. Executors require the ``onnxruntime`` and ``tokenizers`` packages. Text longer
than the model's context window is split into multiple windows rather than truncated.
"""

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem


class Network:
    """An ONNX model with its tokenizer and label mapping."""

    def __init__(self, folder: str, window: int):
        import onnxruntime
        import tokenizers

        file_system, root = FileSystem.from_uri(folder)

        def read_file(name: str) -> bytes:
            with file_system.open_input_file(f"{root}/{name}") as stream:
                return stream.read()

        options = onnxruntime.SessionOptions()
        # Use a single thread, since Spark already runs one task per core.
        options.intra_op_num_threads = 1
        self.session = onnxruntime.InferenceSession(read_file("model.onnx"), options)
        self.tokenizer = tokenizers.Tokenizer.from_buffer(read_file("tokenizer.json"))
        self.tokenizer.no_padding()
        self.tokenizer.enable_truncation(window)
        config = json.loads(read_file("config.json"))
        self.labels = {
            int(label_id): label for label_id, label in config["id2label"].items()
        }
        self.pad_id = config.get("pad_token_id", 0)

    def classify(self, texts: pa.Array) -> dict:
        """Return each text's lowercase ``label`` and ``confidence`` from its windows' length-weighted mean logits."""
        logits = np.zeros((len(texts), len(self.labels)))
        lengths = np.zeros((len(texts), 1))
        encodings = self.tokenizer.encode_batch(texts.fill_null("").to_pylist())
        for row_idx, window, output in self._run(encodings, "logits"):
            logits[row_idx] += output * max(len(window), 1)
            lengths[row_idx] += max(len(window), 1)
        logits /= lengths
        return {
            "label": [
                self.labels[label_id].lower() for label_id in logits.argmax(axis=1)
            ],
            "confidence": 1
            / np.exp(logits - logits.max(axis=1, keepdims=True)).sum(axis=1),
        }

    def tag(self, token_lists: pa.Array) -> dict:
        """Return the BIO ``tags`` for each token list."""
        logits = self._per_token(token_lists, "logits")
        return {
            "tags": [
                ["O" if x is None else self.labels[x.argmax()] for x in row]
                for row in logits
            ]
        }

    def embed(self, token_lists: pa.Array) -> dict:
        """Return the contextual embeddings for each token list as ``vectors``."""
        return {"vectors": self._per_token(token_lists, "last_hidden_state")}

    def _per_token(self, token_lists: pa.Array, output_name: str) -> list[list]:
        """Return the model output at each token's first subword, or None if it has no subwords."""
        sequences = [tokens or [] for tokens in token_lists.to_pylist()]
        token_outputs = [[None] * len(tokens) for tokens in sequences]
        encodings = self.tokenizer.encode_batch(sequences, is_pretokenized=True)
        for row_idx, window, output in self._run(encodings, output_name):
            for subword_idx, token_idx in enumerate(window.word_ids):
                if token_idx is not None and token_outputs[row_idx][token_idx] is None:
                    token_outputs[row_idx][token_idx] = output[subword_idx]
        return token_outputs

    def _run(self, encodings: list, output_name: str) -> Iterator[tuple]:
        """Run inference and return ``(row index, window, output)`` for each window of each text."""
        row_indices, windows = zip(
            *(
                (i, window)
                for i, encoding in enumerate(encodings)
                for window in (encoding, *encoding.overflowing)
            ),
            strict=True,
        )
        input_ids = np.full(
            (len(windows), max(1, *map(len, windows))), self.pad_id, np.int64
        )
        mask = np.zeros_like(input_ids)
        for i, window in enumerate(windows):
            input_ids[i, : len(window)] = window.ids
            mask[i, : len(window)] = 1
        tensors = {
            "input_ids": input_ids,
            "attention_mask": mask,
            "token_type_ids": np.zeros_like(input_ids),
        }
        inputs = {
            input_spec.name: tensors[input_spec.name]
            for input_spec in self.session.get_inputs()
        }
        (outputs,) = self.session.run([output_name], inputs)
        return zip(row_indices, windows, outputs, strict=True)
