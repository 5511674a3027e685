"""A compact binary file format for tokenized corpora.

Each token id is replaced by its frequency rank in the corpus, so the 256 most frequent tokens take
one byte, and the ranks are encoded with Stream VByte. A directory contains `part-NNNNNN.tokens`
files in ascending doc_id order and a Parquet `manifest`, written last, that lists them. All
integers are little-endian, and each file is self-contained:

    file     = "CLTOKEN1", u32 vocabulary size, a u32 id for each rank, blocks
    block    = u64 documents, u64 data bytes, one entry per document, control bytes, data bytes
    entry    = i64 doc_id, u8 1 if the id is null, u32 tokens

Every document starts at a new control byte.
"""

import itertools
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, xxhash64, zeroifnull

from chatlens.llm import stream_vbyte
from chatlens.llm.arrays import (
    ID_TYPE,
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    split_batches,
)
from chatlens.llm.task_files import create_file, open_file, require_empty_folder
from chatlens.session import estimate_num_partitions
from chatlens.sources.filesystem import Location
from chatlens.sources.scratch import working_tables

TOKENS_PER_FILE = 2**26
MAX_VOCABULARY = 2**22

_MAGIC = b"CLTOKEN1"
_FILE_HEADER_FORMAT = "<8sI"
_BLOCK_HEADER_FORMAT = "<QQ"
_ENTRY_DTYPE = np.dtype([("doc_id", "<i8"), ("is_null", "?"), ("n_tokens", "<u4")])
# Document sort key. The checksum breaks ties between rows with the same id.
_SORT_KEY_DTYPE = np.dtype([("is_null", "?"), ("doc_id", "<i8"), ("checksum", "<i8")])
_MANIFEST_SCHEMA = "file string, n_documents long, n_tokens long, n_bytes long"


def write_token_files(
    encoded_df: DataFrame, output_dir: str, tokens_per_file: int = TOKENS_PER_FILE
) -> DataFrame:
    """Write (doc_id, ids) rows to a new or empty directory and return the manifest.

    The manifest has file, n_documents, n_tokens, n_bytes and start (the global token offset).
    Every row is written. Rows with the same doc_id are ordered by content hash, null doc_ids sort
    last, and null `ids` are treated as empty. Empty input produces an empty manifest. Token ids
    must be below MAX_VOCABULARY, which bounds the size of each task's rank lookup table.
    """
    spark = encoded_df.sparkSession
    output_dir = require_empty_folder(spark, output_dir)
    with working_tables(spark, "tokens") as materialize:
        staged_df = materialize(_with_sort_keys(encoded_df))
        vocabulary, total_tokens = _ids_by_frequency(staged_df)
        upper_bounds = _compute_file_boundaries(
            staged_df, estimate_num_partitions(spark, total_tokens, tokens_per_file)
        )
        sorted_df = (
            _encode_documents(staged_df, vocabulary, upper_bounds)
            .repartitionById(max(len(upper_bounds), 1), "file")
            .sortWithinPartitions(*_SORT_KEY_DTYPE.names)
        )
        manifest_df = sorted_df.mapInArrow(
            lambda batches: _write_file(batches, output_dir, vocabulary),
            _MANIFEST_SCHEMA,
        )
        # An unpartitioned window is fine here because there is only one row per file.
        end_offset = F.sum("n_tokens").over(Window.orderBy(F.length("file"), "file"))
        manifest_df.withColumn("start", end_offset - col("n_tokens")).write.parquet(
            f"{output_dir}/manifest"
        )
    return spark.read.parquet(f"{output_dir}/manifest")


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read each stored document's doc_id, start (global token offset), n_tokens and ids.

    A file that is missing, truncated or in another format raises an error.
    """
    input_dir = Location(spark, input_dir).qualified()
    manifest_df = spark.read.parquet(f"{input_dir}/manifest")

    def read_files(batches):
        for manifest_entry in itertools.chain.from_iterable(
            batch.to_pylist() for batch in batches
        ):
            yield from _read_file(
                f"{input_dir}/{manifest_entry['file']}", manifest_entry
            )

    files_df = manifest_df.repartition(max(manifest_df.count(), 1))
    return files_df.mapInArrow(
        read_files, "doc_id long, start long, n_tokens long, ids binary"
    )


def _with_sort_keys(encoded_df: DataFrame) -> DataFrame:
    doc_id = col("doc_id").cast("long")
    sort_keys = [doc_id.isNull(), zeroifnull(doc_id), xxhash64("ids")]
    return encoded_df.select(*sort_keys, "ids").toDF(*_SORT_KEY_DTYPE.names, "ids")


def _compute_file_boundaries(staged_df: DataFrame, num_files: int) -> np.ndarray:
    """Return the maximum sort key of each file.

    Range-partitioning only the keys avoids a sampling pass over all the token data.
    """
    partitioned_keys_df = staged_df.select(*_SORT_KEY_DTYPE.names).repartitionByRange(
        num_files, *_SORT_KEY_DTYPE.names
    )
    upper_bounds_df = partitioned_keys_df.groupBy(spark_partition_id()).agg(
        F.max(F.struct(*_SORT_KEY_DTYPE.names))
    )
    return np.array(
        sorted(tuple(max_key) for _, max_key in upper_bounds_df.collect()),
        _SORT_KEY_DTYPE,
    )


def _ids_by_frequency(encoded_df: DataFrame) -> tuple[np.ndarray, int]:
    """Return the distinct ids (by descending frequency, then ascending id) and the token count."""

    def count_tokens(batches):
        counts = np.zeros(0, np.int64)
        for batch in split_batches(batches, "ids"):
            ids = flatten_bytes(batch["ids"])[0].view(ID_TYPE)
            if ids.max(initial=0) >= MAX_VOCABULARY:
                raise ValueError(
                    f"the token id {ids.max()} is not below {MAX_VOCABULARY}"
                )
            updated_counts = np.bincount(ids, minlength=len(counts))
            updated_counts[: len(counts)] += counts
            counts = updated_counts
        yield pa.record_batch(
            {"id": np.flatnonzero(counts), "uses": counts[counts > 0]}
        )

    partial_counts_df = encoded_df.select("ids").mapInArrow(
        count_tokens, "id long, uses long"
    )
    totals = partial_counts_df.groupBy("id").agg(F.sum("uses").alias("uses")).toArrow()
    ids = totals["id"].to_numpy()
    frequencies = totals["uses"].to_numpy()
    return ids[np.lexsort([ids, -frequencies])].astype(ID_TYPE), int(frequencies.sum())


def _encode_documents(
    staged_df: DataFrame, vocabulary: np.ndarray, upper_bounds: np.ndarray
) -> DataFrame:
    """Assign each document to a file and encode it before the sort to minimize shuffle size."""

    def encode_batches(batches):
        rank_by_id = np.zeros(vocabulary.max(initial=0) + 1, ID_TYPE)
        rank_by_id[vocabulary] = np.arange(len(vocabulary))
        for batch in split_batches(batches, "ids"):
            id_bytes, offsets = flatten_bytes(batch["ids"])
            lengths = np.diff(offsets) // ID_TYPE.itemsize
            padding_indices = np.repeat(np.cumsum(lengths), -lengths % 4)
            ranks = np.insert(
                rank_by_id.take(id_bytes.view(ID_TYPE)), padding_indices, 0
            )
            control, data = stream_vbyte.encode(ranks)
            control_offsets = lengths_to_offsets(
                stream_vbyte.count_control_bytes(lengths)
            )
            sort_keys = {
                name: np.asarray(batch[name]) for name in _SORT_KEY_DTYPE.names
            }
            file_indices = np.searchsorted(
                upper_bounds,
                np.rec.fromarrays(list(sort_keys.values()), _SORT_KEY_DTYPE),
            )
            encoded_columns = {
                "file": file_indices.astype(np.int32),
                "n_tokens": lengths,
                "control": to_binary_array(control, control_offsets),
                "data": to_binary_array(
                    data,
                    lengths_to_offsets(stream_vbyte.count_data_bytes(control))[
                        control_offsets
                    ],
                ),
            }
            yield pa.record_batch(sort_keys | encoded_columns)

    added_fields = "file int, n_tokens long, control binary, data binary"
    return staged_df.mapInArrow(
        encode_batches, f"{staged_df.drop('ids').schema.toDDL()}, {added_fields}"
    )


def _write_file(
    batches: Iterator[pa.RecordBatch], output_dir: str, vocabulary: np.ndarray
) -> Iterator[pa.RecordBatch]:
    blocks = split_batches(batches, "data", 2**18)
    first_block = next(blocks, None)
    if first_block is None:
        return
    filename = f"part-{TaskContext.get().partitionId():06d}.tokens"
    num_documents = 0
    num_tokens = 0
    with create_file(f"{output_dir}/{filename}") as stream:
        stream.write(
            struct.pack(_FILE_HEADER_FORMAT, _MAGIC, len(vocabulary))
            + vocabulary.tobytes()
        )
        for block in itertools.chain([first_block], blocks):
            entries = np.empty(len(block), _ENTRY_DTYPE)
            for field in _ENTRY_DTYPE.names:
                entries[field] = np.asarray(block[field])
            control, data = (
                flatten_bytes(block["control"])[0],
                flatten_bytes(block["data"])[0],
            )
            header = struct.pack(_BLOCK_HEADER_FORMAT, len(block), len(data))
            for section in (header, entries.tobytes(), control, data):
                stream.write(section)
            num_documents += len(block)
            num_tokens += int(entries["n_tokens"].sum())
        num_bytes = stream.tell()
    manifest_entry = {
        "file": filename,
        "n_documents": num_documents,
        "n_tokens": num_tokens,
        "n_bytes": num_bytes,
    }
    yield pa.RecordBatch.from_pylist([manifest_entry])


def _read_file(uri: str, manifest_entry: dict) -> Iterator[pa.RecordBatch]:
    with open_file(uri) as stream:

        def read_array(count: int, dtype: np.dtype = np.dtype(np.uint8)) -> np.ndarray:
            data = stream.read(count * dtype.itemsize)
            if len(data) < count * dtype.itemsize:
                raise ValueError(f"{uri} is cut short")
            return np.frombuffer(data, dtype)

        magic, vocabulary_size = struct.unpack(
            _FILE_HEADER_FORMAT, read_array(struct.calcsize(_FILE_HEADER_FORMAT))
        )
        if magic != _MAGIC:
            raise ValueError(f"{uri} is not a token file")
        vocabulary = read_array(vocabulary_size, ID_TYPE)
        token_offset, remaining_documents = (
            manifest_entry["start"],
            manifest_entry["n_documents"],
        )
        while remaining_documents:
            num_documents, num_data_bytes = struct.unpack(
                _BLOCK_HEADER_FORMAT, read_array(struct.calcsize(_BLOCK_HEADER_FORMAT))
            )
            entries = read_array(num_documents, _ENTRY_DTYPE)
            lengths = entries["n_tokens"].astype(np.int64)
            control_offsets = lengths_to_offsets(
                stream_vbyte.count_control_bytes(lengths)
            )
            ids = vocabulary.take(
                stream_vbyte.decode(
                    read_array(int(control_offsets[-1])), read_array(num_data_bytes)
                )
            )
            columns = {
                "doc_id": pa.array(
                    entries["doc_id"].copy(), mask=entries["is_null"].copy()
                ),
                "start": token_offset + lengths_to_offsets(lengths)[:-1],
                "n_tokens": lengths,
                "ids": [
                    ids[offset : offset + length].tobytes()
                    for offset, length in zip(4 * control_offsets, lengths)
                ],
            }
            yield pa.record_batch(columns)
            token_offset, remaining_documents = (
                token_offset + lengths.sum(),
                remaining_documents - num_documents,
            )
