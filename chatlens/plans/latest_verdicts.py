"""Upserts of each conversation's latest verdicts from duplicate or re-moderated deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_contains, col, isnull
from pyspark.sql.types import StructType

from chatlens.functions.lists import count_true
from chatlens.functions.moderation import entry_count, entry_flags
from chatlens.operators.skew import top_per_group
from chatlens.schema import CONVERSATION_IDENTITY, DELIVERY_SCHEMA, ENTRIES
from chatlens.sources.changes import ChangeTable

_VERDICTS_SCHEMA = StructType(
    [DELIVERY_SCHEMA[name] for name in (*CONVERSATION_IDENTITY, "received_at", ENTRIES)]
)


def latest_verdicts(deliveries: DataFrame) -> DataFrame:
    """Deduplicate to the latest delivery per conversation.

    Ties are broken by the most flagged entries, then the most entries.
    """
    sort_keys = [
        col("received_at"),
        count_true(entry_flags()),
        entry_count(),
        col(ENTRIES),
    ]
    latest_first = [key.desc() for key in sort_keys]
    return top_per_group(deliveries, 1, CONVERSATION_IDENTITY, latest_first).drop(
        "place"
    )


class LatestVerdicts:
    """A merge-on-read table with one row per conversation. Batches may arrive in any order.

    An upsert writes only its own rows, which supersede stale rows at read time and replace them
    permanently on compaction. Readers see the previous snapshot until the upsert completes.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._verdicts = ChangeTable(
            spark, f"{folder}/verdicts", _VERDICTS_SCHEMA, latest_verdicts
        )
        self._rejected = ChangeTable(spark, f"{folder}/rejected", DELIVERY_SCHEMA)

    def upsert(self, batch_id: str, deliveries: DataFrame) -> None:
        """Upsert a batch idempotently. Rows with a null key column go to the rejected table."""
        has_key = ~array_contains(array(*map(isnull, CONVERSATION_IDENTITY)), True)
        self._rejected.append(batch_id, deliveries.filter(~has_key))
        self._verdicts.append(
            batch_id, deliveries.filter(has_key).select(_VERDICTS_SCHEMA.names)
        )

    def read(self) -> DataFrame:
        """Return the current rows with entry_count and flagged_entries added."""
        counts = {
            "entry_count": entry_count(),
            "flagged_entries": count_true(entry_flags()),
        }
        return self._verdicts.read().withColumns(counts)

    def rejected(self) -> DataFrame:
        return self._rejected.read()
