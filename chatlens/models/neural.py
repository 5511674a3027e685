"""Neural topic models that use a subword tokenizer, such as exported transformers.

Requires the optional packages tokenizers and, for ONNX models, onnxruntime on the executors.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, when
from tokenizers import Encoding, Tokenizer

from chatlens.models.scorers import sanitize_texts
from chatlens.models.topic_models import MODEL_INPUT_TOKENS

# Maps a matrix of token ids and its attention mask to one row of logits per sequence.
Network = Callable[[np.ndarray, np.ndarray], np.ndarray]

MAX_MODEL_BYTES = 2**30
_TEXTS_PER_BATCH = 256


@dataclass(frozen=True)
class NeuralClassifier:
    """Implements both HeadModel and PromptModel. `load` is called once per task.

    Texts longer than the network's input length are split into consecutive windows rather than
    truncated. The prompt suffix is appended to each window, and the result is the length-weighted
    average of their logits.
    """

    load: Callable[[], tuple[Tokenizer, Network]]
    max_tokens: int = MODEL_INPUT_TOKENS
    batch_size: int = 32

    def add_logits(
        self, df: DataFrame, text: Column, num_logits: int, output_col: str
    ) -> DataFrame:
        return self.add_prompt_logits(df, text, [""], output_col).withColumn(
            output_col, col(output_col)[0]
        )

    def add_prompt_logits(
        self, df: DataFrame, text: Column, suffixes: Sequence[str], output_col: str
    ) -> DataFrame:
        @arrow_udf("array<array<double>>")
        def network_logits(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            tokenizer, network = self.load()
            tokenizer.no_truncation()
            tokenizer.no_padding()
            for batch in batches:
                for start in range(0, len(batch), _TEXTS_PER_BATCH):
                    texts = sanitize_texts(
                        batch.slice(start, _TEXTS_PER_BATCH)
                    ).to_pylist()
                    logits = self._classify(tokenizer, network, texts, list(suffixes))
                    yield pa.array(logits.tolist(), pa.list_(pa.list_(pa.float64())))

        return df.withColumn(output_col, when(text.isNotNull(), network_logits(text)))

    def _classify(
        self,
        tokenizer: Tokenizer,
        network: Network,
        texts: list[str],
        suffixes: list[str],
    ) -> np.ndarray:
        """Return logits of shape (texts, suffixes, classes), tokenizing each text only once."""
        encoded_suffixes = tokenizer.encode_batch(suffixes, add_special_tokens=False)
        encoded_texts = [
            tokenizer.encode(text, add_special_tokens=False) for text in texts
        ]
        max_text_tokens = (
            self.max_tokens
            - tokenizer.num_special_tokens_to_add(False)
            - max(map(len, encoded_suffixes))
        )
        for encoding in encoded_texts:
            encoding.truncate(max_text_tokens)

        prompts = [
            tokenizer.post_process(Encoding.merge([t, s]))
            for t in encoded_texts
            for s in encoded_suffixes
        ]
        windows_by_prompt = [[prompt, *prompt.overflowing] for prompt in prompts]
        windows = [
            window.ids
            for prompt_windows in windows_by_prompt
            for window in prompt_windows
        ]
        offsets = np.cumsum([0, *map(len, windows_by_prompt[:-1])])
        lengths = np.array([[max(len(ids), 1)] for ids in windows])
        totals = np.add.reduceat(self._run(network, windows) * lengths, offsets)
        return (totals / np.add.reduceat(lengths, offsets)).reshape(
            len(texts), len(suffixes), -1
        )

    def _run(self, network: Network, windows: list[list[int]]) -> np.ndarray:
        """Run inference on batches of similar-length windows to minimize padding."""
        sort_order = np.argsort([len(ids) for ids in windows], kind="stable")
        results = []
        for start in range(0, len(windows), self.batch_size):
            batch = [
                windows[index] for index in sort_order[start : start + self.batch_size]
            ]
            mask = np.arange(max(len(batch[-1]), 1)) < np.array(
                [[len(ids)] for ids in batch]
            )
            padded = np.zeros(mask.shape, np.int64)
            padded[mask] = np.concatenate(batch)
            results.append(network(padded, mask.astype(np.int64)))
        return np.concatenate(results)[np.argsort(sort_order)]


def onnx_classifier(
    spark: SparkSession, model_dir: str, max_tokens: int = MODEL_INPUT_TOKENS
) -> NeuralClassifier:
    """Load a sequence classifier from a directory containing model.onnx and tokenizer.json.

    The network's inputs must be a subset of input_ids, attention_mask and token_type_ids, and its
    first output must be the logits. The files are broadcast, up to MAX_MODEL_BYTES each. Install
    larger models on the executors and pass NeuralClassifier a function that loads them locally.
    """
    names = ("model.onnx", "tokenizer.json")
    files = spark.sparkContext.broadcast(
        [_read_file_bytes(spark, f"{model_dir}/{n}") for n in names]
    )

    def load() -> tuple[Tokenizer, Network]:
        import onnxruntime

        model_bytes, tokenizer_bytes = files.value
        # Use a single thread, since Spark already runs a task on every core.
        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        session = onnxruntime.InferenceSession(model_bytes, options)

        def run_inference(ids: np.ndarray, mask: np.ndarray) -> np.ndarray:
            inputs = {
                "input_ids": ids,
                "attention_mask": mask,
                "token_type_ids": ids * 0,
            }
            return session.run(
                None, {i.name: inputs[i.name] for i in session.get_inputs()}
            )[0]

        return Tokenizer.from_buffer(tokenizer_bytes), run_inference

    return NeuralClassifier(load, max_tokens)


def _read_file_bytes(spark: SparkSession, path: str) -> bytes:
    file_df = spark.read.format("binaryFile").load(path)
    row = file_df.filter(col("length") <= MAX_MODEL_BYTES).first()
    if row is None:
        raise ValueError(f"{path} is empty, or too large to broadcast")
    return bytes(row.content)
