"""Stateless streaming jobs that append each row to a Parquet table exactly once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from chatlens.models.scorers import Scorer
from chatlens.operators.selection import filter_language
from chatlens.operators.sentiment import scored_messages, with_message_scores
from chatlens.schema import CORPUS_SCHEMA, ENGLISH, ENTRIES, MESSAGES, SCORE
from chatlens.sources.changes import ChangeTable
from chatlens.streaming.jobs import StreamJob

_MESSAGE_SCORES_SCHEMA = f"""
    conversation_id string, message_index int, role string, {SCORE} float, flagged boolean
"""


class CorpusMerge(StreamJob):
    """Appends conformed conversations, usually the union of several source directories."""

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        conformed_df = stream.select(CORPUS_SCHEMA.names)
        return {
            "combined": parquet_append_writer(conformed_df, f"{self.folder}/combined")
        }

    def read(self) -> DataFrame:
        return self.spark.read.schema(CORPUS_SCHEMA).parquet(f"{self.folder}/combined")


class MessageScoring(StreamJob):
    """Appends the sentiment score and moderation flag of each message in the given language.

    Small batches are compacted, so reads scan few directories however long the stream has run.
    """

    def __init__(
        self, spark: SparkSession, folder: str, scorer: Scorer, language: str = ENGLISH
    ):
        super().__init__(spark, folder)
        self._scorer = scorer
        self._language = language
        self._messages = ChangeTable(
            spark, f"{folder}/messages", _MESSAGE_SCORES_SCHEMA
        )

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        required_columns = ["conversation_id", "language", MESSAGES, ENTRIES]
        filtered_df = filter_language(stream, self._language).select(required_columns)
        return {"messages": filtered_df.writeStream.foreachBatch(self._absorb)}

    def read(self) -> DataFrame:
        return self._messages.read()

    def _absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        # Score per micro-batch so scorers can join and materialize tables, which a stream cannot.
        if not self._messages.has(batch_id):
            scored_df = with_message_scores(batch_df, self._scorer, self._language)
            self._messages.append(
                batch_id, scored_messages(scored_df, ["conversation_id"])
            )


def parquet_append_writer(stream: DataFrame, path: str) -> DataStreamWriter:
    return (
        stream.writeStream.format("parquet").outputMode("append").option("path", path)
    )
