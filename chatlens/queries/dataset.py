"""The layout of a data folder: one Parquet file or folder per table, named <table>.parquet."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from chatlens.models.lexicon import Lexicon, load_lexicon
from chatlens.models.scorers import Scorer
from chatlens.operators import sentiment
from chatlens.operators.conform import union_labelled
from chatlens.operators.selection import filter_language
from chatlens.plans.study import Study
from chatlens.schema import DELIVERY_SCHEMA, ENGLISH, HATE
from chatlens.session import set_default_checkpoint_dir
from chatlens.sources.corpora import CorpusSource
from chatlens.sources.scratch import create_scratch_folder

# Column renames for the two chat corpora, chats_a and chats_b.
SOURCE_RENAMES = {"a": {"conversation_hash": "conversation_id"}, "b": {}}
SOURCES = tuple(SOURCE_RENAMES)


@dataclass(frozen=True)
class InputSelection:
    """A data folder with optional overrides of the default job settings.

    `shards` maps table names to file paths for tables stored elsewhere. If `study` is set, jobs
    read scores from that study's folder, first materialising any that are missing or stale.
    """

    folder: str
    shards: Mapping[str, Sequence[str]] = field(default_factory=dict)
    language: str = ENGLISH
    category: str = HATE
    study: str | None = None


Inputs = str | InputSelection


class Dataset:
    """A job's input tables and the derived views shared by most jobs."""

    def __init__(self, spark: SparkSession, inputs: Inputs):
        set_default_checkpoint_dir(spark)
        self._spark = spark
        self._chosen = (
            inputs if isinstance(inputs, InputSelection) else InputSelection(inputs)
        )
        self.language, self.category = self._chosen.language, self._chosen.category
        self.sources = {
            name: CorpusSource(self._paths(f"chats_{name}"), renames)
            for name, renames in SOURCE_RENAMES.items()
        }

    def table(self, name: str) -> DataFrame:
        return self._spark.read.parquet(*self._paths(name))

    def lexicon(self) -> Lexicon:
        return load_lexicon(self.table("lexicon"))

    def corpus(self) -> DataFrame:
        """Union both corpora in the canonical schema, with a leading source column."""
        return union_labelled(
            {name: s.read(self._spark) for name, s in self.sources.items()}
        )

    def raw(self, source: str) -> DataFrame:
        """Read one raw corpus after validating that each file has the canonical fields."""
        self.sources[source].validate(self._spark)
        return self.sources[source].read_raw(self._spark)

    def in_language(self) -> DataFrame:
        return filter_language(self.corpus(), self.language)

    def deliveries(self) -> DataFrame:
        """Read corpus a, the only source with senders and timestamps, in the delivery schema."""
        return self.sources["a"].read(self._spark, DELIVERY_SCHEMA)

    def scored(self) -> DataFrame:
        """Return conversations in the selected language with their sentiment_score."""
        if self._chosen.study:
            return self.stored_stage("conversation_sentiment", None)
        return self.scored_by_source()

    def scored_by_source(self) -> DataFrame:
        """Like `scored`, but including the source column."""
        return self._scores("by_source", sentiment.conversation_sentiment, self.corpus)

    def scored_deliveries(self) -> DataFrame:
        """Return deliveries in the selected language with their sentiment_score."""
        return self._scores(
            "deliveries", sentiment.conversation_sentiment, self.deliveries
        )

    def message_scored(self) -> DataFrame:
        """Return conversations in the selected language with their message_scores."""
        return self._scores("message_lists", sentiment.with_message_scores, self.corpus)

    def whole_and_message_scores(self) -> DataFrame:
        """Return only the conversation-level and message-level scores for the selected language."""
        return self._scores(
            "both_grains", sentiment.whole_and_message_scores, self.corpus
        )

    def output(self, output_dir: str | None, subfolder: str) -> str:
        """Return a path that a job may overwrite, under `output_dir` or else in scratch space."""
        return (
            f"{output_dir or create_scratch_folder(self._spark, 'output')}/{subfolder}"
        )

    def study(self, output_dir: str | None, scorer: Scorer | None) -> Study:
        """Return a Study of both corpora in the configured study folder, or the output folder."""
        folder = self._chosen.study or self.output(output_dir, "study")
        sources = list(self.sources.values())
        return Study(self._spark, sources, folder, scorer, self.language, self.category)

    def stored_stage(
        self, stage: str, output_dir: str | None, scoring: bool = True
    ) -> DataFrame:
        """Run a stage and its dependencies if missing or stale, and return the stage's output."""
        study = self.study(output_dir, self.lexicon() if scoring else None)
        study.run([stage], resume=True)
        return study.read(stage)

    def _scores(
        self, name: str, score_fn: Callable, read_fn: Callable[[], DataFrame]
    ) -> DataFrame:
        lexicon = self.lexicon()

        def compute() -> DataFrame:
            return score_fn(read_fn(), lexicon, self.language)

        return (
            self.study(None, lexicon).scores(name, compute)
            if self._chosen.study
            else compute()
        )

    def _paths(self, table: str) -> Sequence[str]:
        return self._chosen.shards.get(
            table, [f"{self._chosen.folder}/{table}.parquet"]
        )
