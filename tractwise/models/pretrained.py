"""A pretrained sentence embedding model in ONNX format. Requires the ``onnx`` extra on the executors."""

from itertools import batched

import numpy as np

from tractwise.storage.files import FileStore


class OnnxEmbedder:
    """Embed text by summing a transformer's token embeddings, which equals mean pooling after normalization.

    ``folder`` must contain ``model.onnx`` and ``tokenizer.json``, which are loaded once per task. Texts longer than
    ``window`` tokens are split into multiple windows rather than truncated.
    """

    def __init__(
        self, folder: FileStore, window: int = 256, windows_per_call: int = 32
    ):
        self._folder = folder
        self._window = window
        self._windows_per_call = windows_per_call
        self._session = self._tokenizer = None

    def __getstate__(self) -> dict:
        """Exclude the loaded session and tokenizer when pickling the embedder for executors."""
        return self.__dict__ | {"_session": None, "_tokenizer": None}

    def __call__(self, texts: list[str]) -> np.ndarray:
        if self._session is None:
            self._load()
        encodings = enumerate(self._tokenizer.encode_batch(texts))
        windows = [
            (row, part.ids)
            for row, encoding in encodings
            for part in (encoding, *encoding.overflowing)
        ]
        sums = np.concatenate(
            [
                self._token_sums([ids for _, ids in batch])
                for batch in batched(windows, self._windows_per_call)
            ]
        )
        vectors = np.zeros((len(texts), sums.shape[1]))
        np.add.at(vectors, [row for row, _ in windows], sums)
        return vectors * np.array([[bool(text.strip())] for text in texts])

    def _load(self) -> None:
        import onnxruntime
        from tokenizers import Tokenizer

        options = onnxruntime.SessionOptions()
        # Spark already runs one task per core.
        options.intra_op_num_threads = 1
        self._session = onnxruntime.InferenceSession(
            self._folder.read("model.onnx"), options
        )
        self._tokenizer = Tokenizer.from_buffer(self._folder.read("tokenizer.json"))
        self._tokenizer.no_padding()
        self._tokenizer.enable_truncation(self._window)

    def _token_sums(self, windows: list[list[int]]) -> np.ndarray:
        ids = np.zeros((len(windows), max(1, *map(len, windows))), np.int64)
        mask = np.zeros_like(ids)
        for row, window in enumerate(windows):
            ids[row, : len(window)], mask[row, : len(window)] = window, 1
        available_inputs = {
            "input_ids": ids,
            "attention_mask": mask,
            "token_type_ids": np.zeros_like(ids),
        }
        inputs = {
            spec.name: available_inputs[spec.name]
            for spec in self._session.get_inputs()
        }
        token_embeddings, *_ = self._session.run(None, inputs)
        return (token_embeddings * mask[:, :, None]).sum(axis=1)
