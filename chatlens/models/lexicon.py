"""Lexicon-based sentiment scoring. Small lexicons are broadcast and large ones are joined.

The scoring rules are described in chatlens.functions.polarity. A lexicon table has the columns
token (lowercase, unique), kind ('valence', 'booster', 'dampener' or 'negator') and valence.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    col,
    max_by,
    monotonically_increasing_id,
    split,
    when,
)

from chatlens.models.broadcast_lexicon import BroadcastLexicon
from chatlens.models.joined_lexicon import JoinedLexicon
from chatlens.models.vader import BOOSTERS, DAMPENERS, NEGATIONS
from chatlens.sources.small import MAX_BROADCAST_ROWS, collect_if_small, create_small_df

Lexicon = BroadcastLexicon | JoinedLexicon


def read_lexicon_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a lexicon table from Parquet, or from a .txt file in VADER's format.

    The text format is tab-separated, with the token and its valence as the first two fields. For
    duplicate tokens, the last line is used. The format has no modifiers, so VADER's are added.
    """
    if not path.endswith(".txt"):
        return spark.read.parquet(path)
    fields = split("value", "\t")
    valences = (
        spark.read.text(path)
        .withColumn("line", monotonically_increasing_id())
        .filter(array_size(fields) > 1)
        .groupBy(fields[0].alias("token"))
        .agg(max_by(fields[1].cast("double"), "line").alias("valence"))
    )
    tokens_by_kind = {"booster": BOOSTERS, "dampener": DAMPENERS, "negator": NEGATIONS}
    rows = [
        (token, kind) for kind, tokens in tokens_by_kind.items() for token in tokens
    ]
    modifiers = create_small_df(spark, rows, "token string, kind string")
    kind = when(col("valence").isNotNull(), "valence").otherwise(col("kind"))
    return modifiers.join(valences, "token", "full").withColumn("kind", kind)


def load_lexicon(
    table: DataFrame, max_broadcast_rows: int = MAX_BROADCAST_ROWS
) -> Lexicon:
    """Return a broadcast or join-based scorer, depending on table size. Their scores are equal."""
    table = table.select("token", "kind", "valence")
    entries = collect_if_small(table, max_broadcast_rows)
    return JoinedLexicon(table) if entries is None else BroadcastLexicon(entries)
