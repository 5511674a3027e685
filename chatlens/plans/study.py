"""The end-to-end study pipeline, from raw corpora to tables and reports, in resumable stages.

merge_corpora -+- conversation_sentiment -+- category_report (CSV)
               +- message_sentiment       +- toxicity_comparison
               +- token_estimate          +- hate_comparison
"""

import json
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from chatlens.models.scorers import Scorer
from chatlens.operators.comparisons import toxicity_comparison
from chatlens.operators.conform import union_labelled
from chatlens.operators.reports import TOXIC_LABEL, category_report
from chatlens.operators.selection import filter_category
from chatlens.operators.sentiment import conversation_sentiment, message_sentiment
from chatlens.operators.volume import token_estimate
from chatlens.plans.merging import MergeCounts, merge_and_reconcile_counts
from chatlens.schema import CATEGORIES, ENGLISH, HATE, SCORE
from chatlens.sources.corpora import CorpusSource
from chatlens.sources.filesystem import Location
from chatlens.sources.tables import scan_csv, scan_stage, write_csv, write_parquet

MERGE_STAGE = "merge_corpora"

_SCORING_SETTINGS = ("scorer", "language")


@dataclass(frozen=True)
class Stage:
    """A stage definition: its upstream stage, transformation and headline metric expression.

    `compute` receives the upstream DataFrame, followed by the study's values for `settings`.
    """

    reads: str | None
    compute: Callable[..., DataFrame] | None
    headline: str
    settings: tuple[str, ...] = ()
    csv_schema: str | None = None


STAGES = {
    MERGE_STAGE: Stage(None, None, "sum(turn)", ("sources",)),
    "conversation_sentiment": Stage(
        MERGE_STAGE, conversation_sentiment, f"avg({SCORE})", _SCORING_SETTINGS
    ),
    "message_sentiment": Stage(
        MERGE_STAGE, message_sentiment, f"avg({SCORE})", _SCORING_SETTINGS
    ),
    "category_report": Stage(
        "conversation_sentiment",
        category_report,
        f"max(avg_sentiment) FILTER (WHERE category = '{TOXIC_LABEL}')",
        csv_schema="avg_sentiment double, category string",
    ),
    "toxicity_comparison": Stage(
        "conversation_sentiment", toxicity_comparison, "max(cohen_d)"
    ),
    "hate_comparison": Stage(
        "conversation_sentiment",
        lambda scored, category: toxicity_comparison(filter_category(scored, category)),
        "max(cohen_d)",
        ("category",),
    ),
    "token_estimate": Stage(MERGE_STAGE, token_estimate, "max(estimated_tokens)"),
}


class UnfinishedStageError(RuntimeError):
    """Raised when a stage's output is missing, partially written or stale."""


class Study:
    """Runs stages, writing each to its own subfolder and recording its lineage in _progress.

    A stage's progress record is cleared before its output is modified and rewritten afterwards.
    It holds the upstream stage's version and the settings used: a fingerprint of the source files'
    names, sizes and timestamps, a fingerprint of the lexicon and rules, the language, or the
    hate_comparison category. Changing any of these invalidates the stage and all downstream stages.
    A setting of None matches any recorded value.
    """

    def __init__(
        self,
        spark: SparkSession,
        sources: Sequence[CorpusSource],
        folder: str,
        scorer: Scorer | None = None,
        language: str | None = ENGLISH,
        category: str | None = HATE,
    ):
        if category not in (*CATEGORIES, None):
            raise ValueError(
                f"unknown category {category!r}; choose from {', '.join(CATEGORIES)}"
            )
        self.folder = folder
        self._spark = spark
        self._sources = sources
        self._folder = Location(spark, folder)
        self._settings = {"scorer": scorer, "language": language, "category": category}
        self._written: dict[str, DataFrame] = {}

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "Study":
        """Open an existing study for reading only."""
        return cls(spark, [], folder, language=None, category=None)

    def run(
        self, stages: Sequence[str] = tuple(STAGES), resume: bool = False
    ) -> dict[str, str]:
        """Run the stages and their upstream dependencies. Returns 'ran' or 'skipped' for each.

        With `resume`, stages that are complete and up to date are skipped. All source files are
        validated before anything is written.
        """
        required = _with_prerequisites(stages)
        conformed = [source.read(self._spark) for source in self._sources]
        self._refuse_to_overwrite_sources(required)
        config = self._marks()
        pending = [
            name for name in required if not (resume and self._current(name, config))
        ]
        if MERGE_STAGE in pending:
            self._merge(conformed, config)
        for dep in dict.fromkeys(
            STAGES[name].reads for name in pending if name != MERGE_STAGE
        ):
            self._run_side_by_side(
                [name for name in pending if STAGES[name].reads == dep], config
            )
        return {name: "ran" if name in pending else "skipped" for name in required}

    def path(self, stage: str) -> str:
        return str(self._folder / stage)

    def is_finished(self, stage: str) -> bool:
        return self._current(stage, self._marks()) is not None

    def read(self, stage: str) -> DataFrame:
        """Read the output of a completed stage."""
        return self._read(stage, self._marks())

    def merge_counts(self) -> MergeCounts:
        """Return the row counts recorded by the merge stage."""
        return MergeCounts(*self._finished(MERGE_STAGE, self._marks())["counts"])

    def scores(self, name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Return an additional score table, materialising it only if it is missing or stale."""
        config = self._marks()
        path = f"{self._folder}/scores/{name}"
        lineage = {
            setting: config[setting] for setting in ("sources", *_SCORING_SETTINGS)
        }
        if self._record(f"scores/{name}").get("made_from") == lineage:
            return scan_stage(self._spark, path)
        df = compute()
        self._refuse_to_overwrite_sources(["scores"])
        self._begin(f"scores/{name}")
        return self._finish(f"scores/{name}", write_parquet(df, path), lineage)

    def summary(self, stages: Sequence[str] = tuple(STAGES)) -> DataFrame:
        """Return each stage's row_count and headline metric, computed from its stored output."""
        config = self._marks()
        metrics = {
            name: self._read(name, config).agg(
                count("*").alias("row_count"),
                expr(STAGES[name].headline).cast("double").alias("headline"),
            )
            for name in stages
        }
        return union_labelled(metrics, "stage")

    def _refuse_to_overwrite_sources(self, stages: Sequence[str]) -> None:
        inputs = [
            Location(self._spark, path)
            for source in self._sources
            for path in source.paths
        ]
        for path in filter(self._folder.contains, inputs):
            if any((self._folder / stage).contains(path) for stage in stages):
                raise ValueError(
                    f"the source {path} lies where a stage would be written"
                )

    def _merge(self, conformed: Sequence[DataFrame], config: dict) -> None:
        self._begin(MERGE_STAGE)
        stored, counts = merge_and_reconcile_counts(
            self._sources, conformed, self.path(MERGE_STAGE)
        )
        self._finish(
            MERGE_STAGE, stored, self._made_from(MERGE_STAGE, config), counts=counts
        )

    def _run_side_by_side(self, names: Sequence[str], config: dict) -> None:
        """Run stages that share an input concurrently, so straggler tasks don't idle cores."""
        with ThreadPoolExecutor() as pool:
            futures = [
                pool.submit(
                    inheritable_thread_target(self._spark)(self._run_stage),
                    name,
                    config,
                )
                for name in names
            ]
        for future in futures:
            future.result()

    def _run_stage(self, name: str, config: dict) -> None:
        stage = STAGES[name]
        args = [self._settings[setting] for setting in stage.settings]
        df = stage.compute(self._read(stage.reads, config), *args)
        write = write_csv if stage.csv_schema else write_parquet
        self._begin(name)
        self._finish(name, write(df, self.path(name)), self._made_from(name, config))

    def _read(self, stage: str, config: dict) -> DataFrame:
        version = self._finished(stage, config)["version"]
        if version in self._written:
            return self._written[version]
        if STAGES[stage].csv_schema:
            return scan_csv(self._spark, self.path(stage), STAGES[stage].csv_schema)
        return scan_stage(self._spark, self.path(stage))

    def _marks(self) -> dict:
        """Return the config with sources and scorer as fingerprints; unset values are None."""
        scorer = self._settings["scorer"]
        sources = [source.fingerprint(self._spark) for source in self._sources] or None
        return self._settings | {
            "sources": sources,
            "scorer": scorer and scorer.fingerprint,
        }

    def _made_from(self, stage: str, config: dict) -> dict:
        """Return the lineage that the stage's progress record must match to be up to date."""
        dep = STAGES[stage].reads
        lineage = {
            key: config[key]
            for key in STAGES[stage].settings
            if config[key] is not None
        }
        if dep:
            lineage[dep] = (self._current(dep, config) or {}).get("version")
        return lineage

    def _current(self, stage: str, config: dict) -> dict | None:
        record = self._record(stage)
        expected = self._made_from(stage, config)
        is_fresh = record and all(
            record["made_from"].get(key) == expected[key] for key in expected
        )
        return record if is_fresh else None

    def _finished(self, stage: str, config: dict) -> dict:
        record = self._current(stage, config)
        if record is None:
            raise UnfinishedStageError(
                f"{stage} is unfinished or outdated in {self._folder}"
            )
        return record

    def _record(self, table: str) -> dict:
        text = (self._folder / f"_progress/{table}").read_text() or ""
        return (
            json.loads(text)
            if text.endswith("\n") and (self._folder / table).exists()
            else {}
        )

    def _begin(self, table: str) -> None:
        (self._folder / f"_progress/{table}").write_text("")

    def _finish(
        self, table: str, stored: DataFrame, lineage: dict, **extra: object
    ) -> DataFrame:
        record = {"version": uuid.uuid4().hex, "made_from": lineage, **extra}
        (self._folder / f"_progress/{table}").write_text(json.dumps(record) + "\n")
        self._written[record["version"]] = stored
        return stored


def run_study(
    spark: SparkSession,
    sources: Sequence[CorpusSource],
    folder: str,
    scorer: Scorer,
    resume: bool = False,
    language: str = ENGLISH,
    category: str = HATE,
) -> DataFrame:
    """Run all seven stages, writing their output under `folder`, and return the summary."""
    study = Study(spark, sources, folder, scorer, language, category)
    study.run(resume=resume)
    return study.summary()


def _with_prerequisites(stages: Sequence[str]) -> list[str]:
    required = set()
    for name in stages:
        while name is not None:
            required.add(name)
            name = STAGES[name].reads
    return [name for name in STAGES if name in required]
