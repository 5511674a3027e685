"""Tokenize full documents using a Hugging Face `tokenizers` file."""

import json
import os
import re
from collections.abc import Callable
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8
from tokenizers import Tokenizer

from chatlens.llm.arrays import ID_TYPE, to_binary_array, flatten_bytes, split_batches
from chatlens.llm.words import Words
from chatlens.sources.filesystem import Location
from chatlens.sources.small import MAX_BROADCAST_BYTES

T = TypeVar("T")

_MAX_CACHED_WORDS = 1_500_000
_BYTES_PER_WORD = 64
_TEXTS_PER_CALL = 500
_WORDS_PER_LINE = 100

# Pre-tokenizer that splits into contractions, letter runs, single digits and runs of other symbols.
_LETTER_SPLITTER = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}

# Latin-1 letters followed only by punctuation. _LETTER_SPLITTER always splits between the two.
_STEM_AND_PUNCTUATION_PATTERN = "^(?P<stem>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<marks>[[:punct:]]*)$"

# Tokenizer pipeline steps for which tokens never span or depend on whitespace: normalizers that
# operate within words, and initial pre-tokenizers that drop whitespace.
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
_WORDWISE_SPLITTERS = [
    {"type": "Whitespace"},
    {"type": "WhitespaceSplit"},
    {"type": "BertPreTokenizer"},
    _LETTER_SPLITTER,
]


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in `folder`, which defaults to the local TOKENIZER_DIR."""
    return f"{folder or 'file:' + os.path.abspath(os.environ['TOKENIZER_DIR'])}/{name}"


def broadcast_tokenizer(
    spark: SparkSession, path: str, factory: Callable[[bytes], T]
) -> Callable[[], T]:
    """Broadcast a tokenizer file and return a loader that tasks call to get factory(content)."""
    file = Location(spark, path)
    if file.size() > MAX_BROADCAST_BYTES:
        raise ValueError(f"{path} is too large for a tokenizer")
    broadcast = spark.sparkContext.broadcast({"content": file.read_bytes()})

    def load() -> T:
        # Workers reuse broadcast values across tasks, so cache the built tokenizer there.
        if "built" not in broadcast.value:
            broadcast.value["built"] = factory(broadcast.value["content"])
        return broadcast.value["built"]

    return load


def tokenize(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return doc_id and token `ids` for each row, adding no special tokens except optional `eos_id`.

    Null text is treated as empty, invalid UTF-8 becomes replacement characters, and nothing is
    truncated. Null ids and duplicate rows are preserved. Empty input returns no rows.
    """
    load_encoder = broadcast_tokenizer(
        docs.sparkSession, tokenizer_path, CachingEncoder
    )
    eos_bytes = np.array([] if eos_id is None else [eos_id], ID_TYPE).tobytes()

    def encode_batches(batches):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        for batch in split_batches(batches, "text", 8 * 2**20):
            ids = pc.binary_join_element_wise(
                load_encoder().encode(batch["text"]), eos_bytes, b""
            )
            # Arrow would otherwise retain the memory of old copies of the word cache as it grows.
            pa.default_memory_pool().release_unused()
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids})

    text = make_valid_utf8(coalesce(col(text_column), lit("")))
    texts = docs.select(col(id_column).cast("long").alias("doc_id"), text.alias("text"))
    return texts.mapInArrow(encode_batches, "doc_id long, ids binary")


class CachingEncoder:
    """A tokenizer that caches token ids per word when its configuration allows it."""

    def __init__(
        self, tokenizer_json: bytes, remembered_words: int = _MAX_CACHED_WORDS
    ):
        config = json.loads(tokenizer_json)
        self.wordwise = _is_wordwise(config)
        self._shares_stems = _shares_stems(config)
        self._memory = _WordCache(remembered_words)
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

        suffix = config["model"].get("end_of_word_suffix")
        vocab = self._tokenizer.get_vocab().items() if suffix else []
        self._closing_ids = np.array(
            [i for token, i in vocab if token.endswith(suffix)], ID_TYPE
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        if not self.wordwise:
            return self._encode_each(texts)
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        ids = self._recall(
            word_lists.values, self._by_stem if self._shares_stems else self._in_lines
        )
        data, offsets = flatten_bytes(ids)
        return to_binary_array(data, offsets[word_lists.offsets.to_numpy()])

    def _recall(
        self, words: pa.Array, encode_fn: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return the token ids of each word, calling `encode_fn` on cache misses."""
        distinct = words.dictionary_encode()
        return self._memory.complete(distinct.dictionary, encode_fn).take(
            distinct.indices
        )

    def _by_stem(self, words: pa.Array) -> pa.Array:
        """Encode a word like "Hello," as "hello" plus "," to improve the cache hit rate."""
        parts = pc.extract_regex(words, _STEM_AND_PUNCTUATION_PATTERN)
        matched, unmatched = (
            np.flatnonzero(mask) for mask in (parts.is_valid(), parts.is_null())
        )
        stems, punctuation = parts.drop_null().flatten()
        part_ids = [
            self._recall(part, self._in_lines)
            for part in (pc.ascii_lower(stems), punctuation)
        ]
        ids = [
            pc.binary_join_element_wise(*part_ids, b""),
            self._in_lines(words.take(unmatched)),
        ]
        return _restore_order(ids, [matched, unmatched])

    def _in_lines(self, words: pa.Array) -> pa.Array:
        """Encode alphabetic words joined into lines, which is twice as fast as one at a time.

        This requires a model with an end-of-word suffix. Falls back to encoding each word
        separately if the number of end-of-word tokens does not match the number of words.
        """
        is_alpha = np.asarray(pc.utf8_is_alpha(words), bool) & (
            len(self._closing_ids) > 0
        )
        alpha_idx = np.flatnonzero(is_alpha)
        other_idx = np.flatnonzero(~is_alpha)
        line_offsets = np.append(
            np.arange(0, len(alpha_idx), _WORDS_PER_LINE), len(alpha_idx)
        )
        lines = pc.binary_join(
            pa.ListArray.from_arrays(line_offsets, words.take(alpha_idx)), " "
        )
        ids = flatten_bytes(self._encode_each(lines))[0].view(ID_TYPE)
        ends = np.flatnonzero(np.isin(ids, self._closing_ids)) + 1
        if len(ends) != len(alpha_idx):
            return self._encode_each(words)
        parts = [
            to_binary_array(ids, np.append(0, ends)),
            self._encode_each(words.take(other_idx)),
        ]
        return _restore_order(parts, [alpha_idx, other_idx])

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        encoded = []
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            batch = texts.slice(start, _TEXTS_PER_CALL).to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            encoded += [encoding.ids for encoding in encodings]
        id_lists = pa.array(encoded, pa.list_(pa.uint32()))
        return to_binary_array(
            id_lists.values.to_numpy().astype(ID_TYPE), id_lists.offsets.to_numpy()
        )


class _WordCache:
    """A bounded cache of token ids per word. Hash lookups are verified by string comparison."""

    def __init__(self, max_words: int):
        self._limit = max_words
        self._words = pa.array([""])
        self._ids = pa.array([b""])
        # Hashes in ascending order, and the row index of the word for each hash.
        self._hashes = _hash_words(self._words)
        self._rows = np.zeros(1, np.int64)

    def complete(
        self, words: pa.Array, encode_fn: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return the token ids of distinct words, encoding and caching any misses."""
        hashes = _hash_words(words)
        order = np.argsort(hashes)
        rows = self._rows.take(
            np.searchsorted(self._hashes, hashes[order]), mode="clip"
        )
        is_hit = np.asarray(pc.equal(self._words.take(rows), words.take(order)), bool)
        cached_ids = self._ids.take(rows[is_hit])
        miss_idx = order[~is_hit]
        new_ids = encode_fn(words.take(miss_idx))
        self._add(words.take(miss_idx), hashes[miss_idx], new_ids)
        return _restore_order([cached_ids, new_ids], [order[is_hit], miss_idx])

    def _add(self, words: pa.Array, hashes: np.ndarray, ids: pa.Array) -> None:
        # Frequent words tend to appear early, so evict the newer half when the cache is full.
        size_bytes = self._words.nbytes + self._ids.nbytes
        if len(self._words) > self._limit or size_bytes > _BYTES_PER_WORD * self._limit:
            half = len(self._words) // 2 + 1
            self._words, self._ids = self._words[:half], self._ids[:half]
            is_retained = self._rows < half
            self._hashes, self._rows = (
                self._hashes[is_retained],
                self._rows[is_retained],
            )
        positions = np.searchsorted(self._hashes, hashes)
        new_idx = np.flatnonzero(self._hashes.take(positions, mode="clip") != hashes)
        if len(new_idx):
            self._hashes = np.insert(self._hashes, positions[new_idx], hashes[new_idx])
            rows = len(self._words) + np.arange(len(new_idx))
            self._rows = np.insert(self._rows, positions[new_idx], rows)
            self._words = pa.concat_arrays([self._words, words.take(new_idx)])
            self._ids = pa.concat_arrays([self._ids, ids.take(new_idx)])


def _hash_words(words: pa.Array) -> np.ndarray:
    # Add a prefix so that the empty string also counts as a word and gets a hash.
    return Words(pc.binary_join_element_wise("_", words, "")).hashes


def _restore_order(parts: list[pa.Array], positions: list[np.ndarray]) -> pa.Array:
    order = np.empty(sum(map(len, positions)), np.int64)
    order[np.concatenate(positions)] = np.arange(len(order))
    return pa.concat_arrays(parts).take(order)


def _is_wordwise(config: dict) -> bool:
    """Return whether each word is tokenized independently of its context."""
    normalizers = _get_pipeline_steps(config.get("normalizer"), "normalizers")
    first, *rest = _get_pipeline_steps(
        config.get("pre_tokenizer"), "pretokenizers"
    ) or [None]
    return (
        all(step in _WORDWISE_NORMALIZERS for step in normalizers)
        and first in _WORDWISE_SPLITTERS
        and all(step["type"] == "ByteLevel" for step in rest)
        and not any(
            re.search(r"\s", token["content"]) for token in config["added_tokens"]
        )
        and not config["model"].get("dropout")
    )


def _shares_stems(config: dict) -> bool:
    """Return whether a stem's ids ignore case and trailing punctuation, even with added tokens."""
    return (
        {"type": "Lowercase"}
        in _get_pipeline_steps(config.get("normalizer"), "normalizers")
        and _LETTER_SPLITTER
        in _get_pipeline_steps(config.get("pre_tokenizer"), "pretokenizers")
        and all(
            re.search(r"\W[A-Za-z]", token["content"])
            for token in config["added_tokens"]
        )
    )


def _get_pipeline_steps(step: dict | None, sequence_key: str) -> list[dict]:
    return step.get(sequence_key, [step]) if step else []
