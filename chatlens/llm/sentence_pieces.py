"""Sampling and decoding of distinct random SentencePiece segmentations.

Training on varied segmentations improves model robustness (Kudo, "Subword Regularization", 2018).
Sampling without replacement avoids duplicates, and weighting each sample by its probability divided
by its inclusion probability gives unbiased estimates of any expectation over all segmentations.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, make_valid_utf8, xxhash64
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor

from chatlens.llm.arrays import (
    ID_TYPE,
    to_binary_array,
    flatten_bytes,
    splitmix64,
    lengths_to_offsets,
    run_starts,
    split_batches,
)
from chatlens.llm.lattice import Lattice, PieceTrie, best_perturbed_paths
from chatlens.llm.rows import unwrap_rows, wrap_rows
from chatlens.llm.tokenization import broadcast_tokenizer

SAMPLES = 3
SMOOTHING = 0.5

_SPACE_MARK = "▁"
_OUTPUT_FIELDS = "sample int, ids binary, log_probability double, log_inclusion double"


def sample_segmentations(
    docs: DataFrame,
    model_path: str,
    num_samples: int = SAMPLES,
    smoothing: float = SMOOTHING,
    seed: int = 0,
    key_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Expand each row into up to `num_samples` rows with distinct `ids`, dropping the text column.

    `sample` is the zero-based sample index, log_probability is the segmentation's log probability,
    and log_inclusion is its log inclusion probability. Piece probabilities are raised to the power
    `smoothing`, so 0 samples uniformly. Sampling depends only on the seed, key and text, so task
    retries and duplicate rows give identical results. Null keys are treated like any other key.
    A text with fewer segmentations returns all of them, each with inclusion probability 1; a null
    or empty text has a single empty segmentation. Texts are never truncated, and empty input
    returns no rows. Gumbel noise breaks ties between equally likely segmentations.
    Out-of-vocabulary characters use byte fallback if the model supports it; otherwise each run of
    them becomes one unknown id. Added columns replace input columns of the same name.
    """
    if num_samples < 1:
        raise ValueError("ask for at least one sample")
    load_sampler = broadcast_tokenizer(
        docs.sparkSession, model_path, lambda file: SegmentationSampler(file, smoothing)
    )

    def sample_batches(batches):
        for batch in split_batches(batches, "text"):
            seeds = splitmix64(batch["seed"].to_numpy().view(np.uint64))
            for text_indices, columns in load_sampler().sample(
                batch["text"], seeds, num_samples
            ):
                yield pa.record_batch(
                    {"row": batch["row"].take(text_indices), **columns}
                )

    wrapped_df = wrap_rows(docs, text_column, seed=xxhash64(lit(seed), col(key_column)))
    added_fields = StructType.fromDDL(_OUTPUT_FIELDS)
    sanitized_df = wrapped_df.withColumn("text", make_valid_utf8("text"))
    sampled_df = sanitized_df.mapInArrow(
        sample_batches, StructType([wrapped_df.schema["row"], *added_fields])
    )
    return unwrap_rows(sampled_df, text_column, added_fields.names)


def decode_pieces(
    encoded_df: DataFrame, model_path: str, ids_column: str = "ids"
) -> DataFrame:
    """Decode each row's token ids into a `decoded` text column, which is null for null ids.

    Control pieces decode to empty strings and invalid UTF-8 bytes to replacement characters.
    An out-of-vocabulary id raises an error.
    """
    load_model = broadcast_tokenizer(encoded_df.sparkSession, model_path, PieceModel)

    def decode_batches(batches):
        for batch in split_batches(batches, "text"):
            yield batch.append_column("decoded", load_model().decode(batch["text"]))

    wrapped_df = wrap_rows(encoded_df, ids_column)
    decoded_df = wrapped_df.mapInArrow(
        decode_batches, StructType([*wrapped_df.schema]).add("decoded", "binary")
    )
    decoded_text = make_valid_utf8(col("decoded").cast("string"))
    return unwrap_rows(
        decoded_df.withColumn("decoded", decoded_text), ids_column, ["decoded"]
    )


class PieceModel:
    """A SentencePiece vocabulary and normalizer, with whitespace markers replaced by spaces."""

    def __init__(self, file: bytes):
        model = self.processor = SentencePieceProcessor(model_proto=file)
        ids = range(model.vocab_size())
        special_token_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        self.ordinary = [
            i for i in ids if not any(check(i) for check in special_token_checks)
        ]
        self.bytes = {
            int(model.id_to_piece(i)[1:-1], 16): i for i in ids if model.is_byte(i)
        }
        surfaces = {
            i: model.id_to_piece(i).replace(_SPACE_MARK, " ") for i in self.ordinary
        }
        surfaces |= {i: bytes([byte]) for byte, i in self.bytes.items()} | {
            model.unk_id(): " ⁇ "
        }
        self.surfaces = pa.array([surfaces.get(i, b"") for i in ids], pa.binary())

        self.prefix = " " if model.normalize("a").startswith(_SPACE_MARK) else ""
        probe = " Ａa  ﬁ\t\n"
        self._verbatim = self._normalized(probe) == self.prefix + probe

    def normalize(self, texts: pa.Array) -> pa.Array:
        """Normalize texts for segmentation. Most models prepend a space as a dummy prefix.

        If the model makes no other changes, literal whitespace markers are kept and round-trip.
        """
        texts = texts.cast(pa.string()).fill_null("")
        if not self._verbatim:
            return pa.array(
                [self._normalized(text) for text in texts.to_pylist()], pa.string()
            )
        prefixed = pc.binary_join_element_wise(self.prefix, texts, "")
        return pc.if_else(pc.equal(texts, ""), "", prefixed)

    def decode(self, ids: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(ids)
        piece_ids = data.view(ID_TYPE)
        text_bytes, piece_offsets = flatten_bytes(self.surfaces.take(piece_ids))
        text_offsets = piece_offsets[offsets // ID_TYPE.itemsize]
        texts = to_binary_array(text_bytes, text_offsets)
        if self.prefix and len(piece_ids):
            # Keep the leading space of the unknown-token placeholder; it is not the dummy prefix.
            first_piece_ids = piece_ids.take(
                np.searchsorted(piece_offsets, text_offsets[:-1], "right") - 1,
                mode="clip",
            )
            is_known = pa.array(first_piece_ids != self.processor.unk_id())
            unprefixed = pc.binary_replace_slice(texts, 0, 1, "")
            texts = pc.if_else(
                pc.and_(is_known, pc.starts_with(texts, self.prefix)), unprefixed, texts
            )
        return pc.if_else(ids.is_valid(), texts, None)

    def id_lists(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Pack each path's ids into one binary value, collapsing consecutive unknown ids."""
        if not self.bytes:
            keep_mask = run_starts(ids) | (ids != self.processor.unk_id())
            keep_mask[offsets[offsets < len(ids)]] = True
            ids = ids[keep_mask]
            offsets = lengths_to_offsets(keep_mask)[offsets]
        return to_binary_array(ids.astype(ID_TYPE), offsets)

    def log_probabilities(self) -> np.ndarray:
        """Return unigram log probabilities by id. Special and byte-fallback ids get the minimum.

        BPE scores are integers that only encode the merge order, most frequent first, so their
        ranks are converted to probabilities using Zipf's law.
        """
        scores = np.array([self.processor.get_score(i) for i in self.ordinary])
        if np.all(scores == np.round(scores)):
            frequencies = 1 / (np.argsort(np.argsort(-scores, kind="stable")) + 10)
            scores = np.log(frequencies / frequencies.sum())
        scores_by_id = np.full(len(self.surfaces), scores.min())
        scores_by_id[self.ordinary] = scores
        return scores_by_id

    def _normalized(self, text: str) -> str:
        return self.processor.normalize(text).replace(_SPACE_MARK, " ")


class SegmentationSampler:
    """Samples segmentations for batches of texts."""

    def __init__(self, file: bytes, smoothing: float):
        self.model = PieceModel(file)
        self._trie = _build_trie(self.model, smoothing)

    def sample(
        self, texts: pa.Array, seeds: np.ndarray, k: int
    ) -> list[tuple[np.ndarray, dict]]:
        """Return (text indices, output columns) per sample index, for texts with that sample."""
        lattice = Lattice(self._trie, *flatten_bytes(self.model.normalize(texts)))
        samples, thresholds = best_perturbed_paths(lattice, seeds, k)
        results = []
        for sample_index, paths in enumerate(samples):
            columns = {
                "sample": np.full(len(paths.texts), sample_index, np.int32),
                "ids": self.model.id_lists(paths.ids, paths.offsets),
                "log_probability": paths.log_probabilities,
                "log_inclusion": _log_survival(
                    paths.log_probabilities - thresholds[paths.texts]
                ),
            }
            results.append((paths.texts, columns))
        return results


def _build_trie(model: PieceModel, smoothing: float) -> PieceTrie:
    surfaces = dict(
        zip(model.ordinary, model.surfaces.take(model.ordinary).to_pylist())
    )
    if any(b" " in surface.lstrip(b" ") for surface in surfaces.values()):
        raise ValueError("the model has pieces that reach across words")
    prefixes = {
        surface[:end]
        for surface in surfaces.values()
        for end in range(len(surface) + 1)
    }
    states = {prefix: state for state, prefix in enumerate(sorted(prefixes))}
    transitions = np.zeros((len(states), 256), np.min_scalar_type(len(states)))
    for prefix in prefixes - {b""}:
        transitions[states[prefix[:-1]], prefix[-1]] = states[prefix]
    piece_ids = np.full(len(states), -1, np.int32)
    lengths = np.ones(len(model.surfaces), np.int16)
    for piece_id, surface in surfaces.items():
        piece_ids[states[surface]], lengths[piece_id] = piece_id, len(surface)
    fallback_ids = np.array(
        [model.bytes.get(byte, model.processor.unk_id()) for byte in range(256)]
    )
    return PieceTrie(
        transitions,
        piece_ids,
        lengths,
        smoothing * model.log_probabilities(),
        fallback_ids,
    )


def _log_survival(margins: np.ndarray) -> np.ndarray:
    """Compute log(1 - exp(-exp(margin))), the log probability that Gumbel noise exceeds -margin."""
    return np.where(
        margins < -30, margins, np.log(-np.expm1(-np.exp(np.clip(margins, -30, 30))))
    )
