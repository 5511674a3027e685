"""A merge-on-read table that appends each batch's changes and compacts them as they accumulate."""

import json
import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from chatlens.sources.batches import batch_folder_name
from chatlens.sources.filesystem import Location, OwnedFolder
from chatlens.sources.small import create_small_df

# Minimum number of similarly sized segments needed to trigger compaction.
_FAN_IN = 8


class ChangeTable:
    """A single-writer table of Parquet segments tracked by a small manifest.

    `merge` reduces any set of changes to the resulting rows, preserving the schema. Reads apply it
    to all segments, and compaction applies it to the most recent ones. A segment is only compacted
    with newer segments whose combined size is at least its own, so small batches never rewrite a
    long history and the segment count stays roughly logarithmic in the row count.

    A batch is committed exactly once, when the manifest is written. Streaming writers use
    increasing integer batch ids, and other writers use names. Superseded segments written by this
    instance are deleted one batch later. `superseded` lists those left by other runs.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        merge: Callable[[DataFrame], DataFrame] = lambda df: df,
        partition_by: str | None = None,
    ):
        self._spark = spark
        self._folder = Location(spark, path)
        self._schema = schema
        self._merge = merge
        self._partition_by = partition_by
        self._made: dict[str, OwnedFolder] = {}

    def has(self, batch_id: str | int) -> bool:
        last_batch_id = self._manifest()["batch"]
        if isinstance(batch_id, int):
            return last_batch_id is not None and batch_id <= last_batch_id
        return batch_id == last_batch_id or self._marker(batch_id).exists()

    def append(self, batch_id: str | int, changes: DataFrame) -> None:
        """Append a batch's changes, unless the batch is already committed."""
        if self.has(batch_id):
            return
        segments = self._manifest()["segments"] + self._write(changes)
        if start := _find_compaction_start([segment["rows"] for segment in segments]):
            segments[start:] = self._write(self._scan(segments[start:]))
        self._commit(batch_id, segments)

    def replace(self, batch_id: str | int, df: DataFrame) -> None:
        """Overwrite the table with a batch's rows, unless the batch is already committed."""
        if not self.has(batch_id):
            self._commit(batch_id, self._write(df))

    def read(self) -> DataFrame:
        segments = self._manifest()["segments"]
        return (
            self._merge(self._scan(segments))
            if len(segments) > 1
            else self._scan(segments)
        )

    def superseded(self) -> list[str]:
        """List unreferenced segment directories, which are safe to delete while no writer runs."""
        live = {segment["name"] for segment in self._manifest()["segments"]}
        return [
            path
            for path in self._folder.glob("segment-*")
            if path.split("/")[-1] not in live
        ]

    def _write(self, changes: DataFrame) -> list[dict]:
        """Write changes as a new segment and return its manifest entry, unless it is empty."""
        name = f"segment-{uuid.uuid4().hex}"
        metrics = Observation()
        self._made[name] = OwnedFolder(self._folder, name)
        merged = self._merge(changes)
        if self._partition_by:
            merged = merged.hint("rebalance", self._partition_by)
        observed = merged.observe(metrics, count("*").alias("rows"))
        observed.write.parquet(str(self._made[name]), "append", self._partition_by)
        return (
            [{"name": name, "rows": metrics.get["rows"]}] if metrics.get["rows"] else []
        )

    def _scan(self, segments: list[dict]) -> DataFrame:
        reader = self._spark.read.schema(self._schema)
        segment_dfs = [
            reader.parquet(str(self._folder / segment["name"])) for segment in segments
        ]
        empty_df = create_small_df(self._spark, [], self._schema)
        return reduce(lambda acc, df: acc.unionByName(df), segment_dfs, empty_df)

    def _commit(self, batch_id: str | int, segments: list[dict]) -> None:
        previous = self._manifest()
        if isinstance(previous["batch"], str):
            self._marker(previous["batch"]).write_text("")
        manifest = {
            "version": previous["version"] + 1,
            "batch": batch_id,
            "segments": segments,
        }
        self._manifest_file(manifest["version"]).write_text(json.dumps(manifest) + "\n")
        for name in set(self._made) - {
            entry["name"] for entry in segments + previous["segments"]
        }:
            self._made.pop(name).remove()

    def _manifest(self) -> dict:
        # Commits alternate between two files, so a partial write only corrupts the newer one.
        contents = [
            self._manifest_file(version).read_text() or "" for version in (0, 1)
        ]
        valid_manifests = [json.loads(text) for text in contents if text.endswith("\n")]
        empty_manifest = {"version": 0, "batch": None, "segments": []}
        return max(
            valid_manifests,
            key=lambda manifest: manifest["version"],
            default=empty_manifest,
        )

    def _manifest_file(self, version: int) -> Location:
        return self._folder / f"_manifest-{version % 2}.json"

    def _marker(self, batch_id: str) -> Location:
        return self._folder / f"_batches/{batch_folder_name(batch_id)}"


def _find_compaction_start(sizes: list[int]) -> int | None:
    """Return the negative index of the first segment to compact, or None if none qualifies."""
    for start in range(-len(sizes), 1 - _FAN_IN):
        if sizes[start] <= sum(sizes[start + 1 :]):
            return start
    return None
