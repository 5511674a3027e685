"""A naive Bayes model over byte trigrams that scores a text's likelihood under each language."""

from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lower, trim

from chatlens.llm.arrays import flatten_bytes, list_sums, split_batches

UNKNOWN = "und"
MAX_LANGUAGES = 200

# Bytes map to 64 classes: class 0 for ASCII non-letters, 26 for letters, and 37 for all other bytes.
_NUM_BYTE_CLASSES = 64
_NUM_TRIGRAMS = _NUM_BYTE_CLASSES**3
_BYTE_TO_CLASS = np.array(
    [27 + b % 37 if b > 127 else b % 32 if chr(b).isalpha() else 0 for b in range(256)],
    np.int32,
)

# Assumed fraction of a real text that consists of names, code or foreign words.
_NOISE = 0.05


@dataclass(frozen=True)
class TrigramModel:
    """Log-likelihood ratios per language and trigram, relative to a unigram background model.

    The background model represents UNKNOWN: text in an unsupported language, or in no language.
    """

    languages: list[str]
    log_ratios: np.ndarray

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return a score matrix with one row per text, and columns for UNKNOWN and then each language.

        Null texts and texts without letters score -inf for every known language.
        """
        trigrams, offsets = _extract_trigrams(texts)
        scores = np.zeros((len(texts), 1 + len(self.languages)))
        for column, log_ratios in enumerate(self.log_ratios, start=1):
            # Overlapping trigrams count every byte three times.
            scores[:, column] = list_sums(log_ratios.take(trigrams), offsets) / 3
        scores[list_sums(trigrams, offsets) == 0, 1:] = -np.inf
        return scores


def train_language_model(
    docs_df: DataFrame, text_column: str = "text", language_column: str = "lang"
) -> TrigramModel:
    """Train a model from the trigram counts of all texts that have a language label.

    If no text is labelled, the model has no languages. It uses 1 MiB per language, and more than
    MAX_LANGUAGES distinct labels raise a ValueError.
    """
    language = lower(trim(col(language_column))).alias("language")
    labelled_df = docs_df.select(language, col(text_column).alias("text"))
    labelled_df = labelled_df.filter(~col("language").isin("", UNKNOWN))
    language_rows = (
        labelled_df.select("language").distinct().limit(MAX_LANGUAGES + 1).collect()
    )
    languages = sorted(row.language for row in language_rows)
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"{language_column} has more than {MAX_LANGUAGES} values")

    def count_trigrams(batches):
        totals = defaultdict(int)
        for batch in split_batches(batches, "text", 2**21):
            for label in batch["language"].unique():
                texts = batch["text"].filter(pc.equal(batch["language"], label))
                totals[label.as_py()] += np.bincount(
                    _extract_trigrams(texts)[0], minlength=_NUM_TRIGRAMS
                )
        for label, trigram_counts in totals.items():
            flat_idx = languages.index(label) * _NUM_TRIGRAMS + np.flatnonzero(
                trigram_counts
            )
            yield pa.record_batch(
                {"cell": flat_idx, "uses": trigram_counts[trigram_counts > 0]}
            )

    partial_counts_df = labelled_df.mapInArrow(count_trigrams, "cell long, uses long")
    sparse_counts = (
        partial_counts_df.groupBy("cell").agg(F.sum("uses").alias("uses")).toArrow()
    )
    counts = np.zeros((len(languages), _NUM_TRIGRAMS), np.float32)
    counts.ravel()[sparse_counts["cell"].to_numpy()] = sparse_counts["uses"].to_numpy()
    return TrigramModel(languages, _log_ratios(counts))


def _log_ratios(counts: np.ndarray) -> np.ndarray:
    counts[:, 0] = 0
    trigram_probs = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    unigram_probs = trigram_probs.sum(axis=0).reshape(_NUM_BYTE_CLASSES, -1).sum(
        axis=1
    ) + np.float32(1e-4)
    unigram_probs /= unigram_probs.sum()
    background_probs = np.einsum(
        "i,j,k->ijk", unigram_probs, unigram_probs, unigram_probs
    ).ravel()
    log_ratios = np.log((1 - _NOISE) * trigram_probs / background_probs + _NOISE)
    log_ratios[:, 0] = 0
    return log_ratios


def _extract_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return (trigram ids, offsets), padding each text so that no trigram mixes letters of two texts."""
    data, offsets = flatten_bytes(texts, before=b"  ")
    classes = np.append(_BYTE_TO_CLASS.take(data), np.zeros(2, np.int32))
    return (
        classes[:-2] * _NUM_BYTE_CLASSES + classes[1:-1]
    ) * _NUM_BYTE_CLASSES + classes[2:], offsets
