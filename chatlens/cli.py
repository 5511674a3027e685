"""Run the study, update its tables, or run a predefined job on a data directory."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from chatlens.functions.lists import lookup
from chatlens.models.lexicon import load_lexicon, read_lexicon_table
from chatlens.models.scorers import Scorer
from chatlens.models.vader import load_vader
from chatlens.operators.conform import union_corpora
from chatlens.plans.analyses import ANALYSES, analyse_stored_scores
from chatlens.plans.incremental_scores import IncrementalScores
from chatlens.plans.language_store import LanguageStore
from chatlens.plans.latest_verdicts import LatestVerdicts
from chatlens.plans.study import STAGES, Study, UnfinishedStageError
from chatlens.queries.catalog import all_jobs
from chatlens.queries.dataset import InputSelection
from chatlens.schema import (
    CATEGORIES,
    CORPUS_SCHEMA,
    DELIVERY_SCHEMA,
    ENGLISH,
    HATE,
    SchemaError,
)
from chatlens.session import set_default_checkpoint_dir
from chatlens.sources.corpora import CorpusSource
from chatlens.sources.tables import scan_stage
from chatlens.streaming.alerts import RepeatFlagAlerts
from chatlens.streaming.appends import CorpusMerge, MessageScoring
from chatlens.streaming.jobs import read_corpus_stream
from chatlens.streaming.reports import DailyFlags, LiveCategoryReport
from chatlens.streaming.sessions import UserSessions

_LEXICON_LOADERS = {"standard": load_lexicon, "vader": load_vader}
_SCORING_OPTIONS = ["--lexicon", "--rules", "--language"]

# Maps each streaming command to its job class, input schema and extra CLI options.
_STREAMING_JOBS = {
    "stream_merge_corpora": (CorpusMerge, CORPUS_SCHEMA, []),
    "stream_message_sentiment": (MessageScoring, CORPUS_SCHEMA, _SCORING_OPTIONS),
    "stream_category_report": (LiveCategoryReport, CORPUS_SCHEMA, _SCORING_OPTIONS),
    "stream_daily_flags": (DailyFlags, DELIVERY_SCHEMA, []),
    "stream_user_sessions": (UserSessions, DELIVERY_SCHEMA, []),
    "stream_repeat_flag_alerts": (RepeatFlagAlerts, DELIVERY_SCHEMA, []),
}

_REPEATABLE = {"nargs": "+", "action": "append", "required": True}
_OPTIONS = {
    "data_dir": {"help": "the folder of input tables"},
    "--source": {
        **_REPEATABLE,
        "help": "the Parquet shards of one corpus; repeat for each",
    },
    "--inbox": {
        **_REPEATABLE,
        "help": "a folder to watch and its OLD=NEW renames; repeatable",
    },
    "--rename": {
        "nargs": "+",
        "default": [],
        "help": "OLD=NEW, in every source that has OLD",
    },
    "--lexicon": {
        "required": True,
        "help": "a Parquet lexicon table, or a .txt word list",
    },
    "--rules": {
        "choices": _LEXICON_LOADERS,
        "default": "standard",
        "help": "the sentiment rules",
    },
    "--language": {
        "default": ENGLISH,
        "help": "the language to score, as the corpora spell it",
    },
    "--category": {
        "choices": CATEGORIES,
        "default": HATE,
        "help": "the category to single out",
    },
    "--shards": {
        **_REPEATABLE,
        "required": False,
        "help": "a table's name, then its files",
    },
    "--study": {
        "help": "a study's folder, in which scores are stored once and then reused"
    },
    "study_dir": {"help": "the folder of a finished study"},
    "--analyses": {"choices": ANALYSES, "nargs": "+", "default": list(ANALYSES)},
    "--stages": {"choices": STAGES, "nargs": "+", "default": list(STAGES)},
    "--resume": {"action": "store_true", "help": "skip the stages that are up to date"},
    "--batch": {
        "required": True,
        "help": "this delivery's name; later ones must sort later",
    },
    "--every": {
        "help": "keep running at an interval such as '5 minutes', instead of just once"
    },
    "--output": {"required": True, "help": "the folder for the job's tables"},
    "--save": {"help": "store the result in this new Parquet folder"},
    "--show": {"type": int, "default": 20, "help": "how many rows to print"},
    "--spark-ui": {"action": "store_true", "help": "serve Spark's web page"},
}


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    builder = SparkSession.builder.appName(f"chatlens {options.command}")
    spark = builder.config("spark.ui.enabled", options.spark_ui).getOrCreate()
    set_default_checkpoint_dir(spark)
    try:
        result_df = options.run(spark, options)
    except (SchemaError, UnfinishedStageError) as error:
        raise SystemExit(f"chatlens: {error}") from error
    if options.save:
        result_df.write.parquet(options.save)
        result_df = scan_stage(spark, options.save)
    result_df.show(options.show, truncate=80)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="chatlens", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)

    def add_command(
        name: str, handler: Callable, job: Callable, *options: str
    ) -> argparse.ArgumentParser:
        summary = job.__doc__.splitlines()[0]
        command = subparsers.add_parser(name, help=summary, description=summary)
        for option in (*options, "--save", "--show", "--spark-ui"):
            command.add_argument(option, **_OPTIONS[option])
        command.set_defaults(run=handler, job=job)
        return command

    for name, handler, options in [
        (
            "study",
            _run_study,
            [*_SCORING_OPTIONS, "--category", "--stages", "--resume"],
        ),
        ("score_new_deliveries", _score_new_batch, ["--batch", *_SCORING_OPTIONS]),
        ("upsert_latest_verdicts", _upsert_latest_verdicts, ["--batch"]),
        ("write_corpus_by_language", _write_corpus_by_language, []),
    ]:
        add_command(
            name, handler, handler, "--source", "--rename", "--output", *options
        )
    add_command(
        "analyse", _run_analyses, _run_analyses, "study_dir", "--analyses", "--output"
    )
    for name, (job, schema, options) in _STREAMING_JOBS.items():
        command = add_command(
            name, _run_streaming_job, job, "--inbox", "--output", "--every", *options
        )
        command.set_defaults(schema=schema)
    for name, job in all_jobs().items():
        input_options = ["--shards", "--language", "--category", "--study"]
        command = add_command(
            name, _run_predefined_job, job, "data_dir", *input_options
        )
        if "output_dir" in inspect.signature(job).parameters:
            command.add_argument(
                "--output", **_OPTIONS["--output"] | {"required": False}
            )
    return parser


def _run_study(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run or resume the study on the given corpora."""
    settings = [*_load_scorer_and_language(spark, options), options.category]
    study = Study(spark, _sources(options), options.output, *settings)
    actions = study.run(options.stages, options.resume)
    return study.summary(list(actions)).withColumn(
        "action", lookup(actions, col("stage"))
    )


def _run_analyses(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run follow-up analyses on a study's stored scores, without its corpora or lexicon."""
    return analyse_stored_scores(
        spark, options.study_dir, options.output, options.analyses
    )


def _score_new_batch(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Score a new batch, add it to the incremental table and return the running moments."""
    scores = IncrementalScores(
        spark, options.output, *_load_scorer_and_language(spark, options)
    )
    scores.add_load(options.batch, _read_corpus(spark, options, CORPUS_SCHEMA))
    return scores.running_moments()


def _upsert_latest_verdicts(
    spark: SparkSession, options: argparse.Namespace
) -> DataFrame:
    """Upsert a batch into the table of latest verdicts per conversation."""
    table = LatestVerdicts(spark, options.output)
    table.upsert(options.batch, _read_corpus(spark, options, DELIVERY_SCHEMA))
    return table.read()


def _write_corpus_by_language(
    spark: SparkSession, options: argparse.Namespace
) -> DataFrame:
    """Write a corpus partitioned by language, overwriting only the partitions in the input."""
    store = LanguageStore(spark, options.output)
    store.replace_languages(_read_corpus(spark, options, CORPUS_SCHEMA))
    return store.summary()


def _run_streaming_job(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    scoring_args = (
        _load_scorer_and_language(spark, options) if "lexicon" in options else ()
    )
    job = options.job(spark, options.output, *scoring_args)
    streams = [
        read_corpus_stream(
            spark, input_dir, options.schema, _parse_renames(rename_pairs)
        )
        for input_dir, *rename_pairs in options.inbox
    ]
    if options.every:
        job.start(union_corpora(*streams), processingTime=options.every)
        spark.streams.awaitAnyTermination()
    else:
        job.catch_up(union_corpora(*streams))
    return job.read()


def _run_predefined_job(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    output_kwargs = {"output_dir": options.output} if "output" in options else {}
    shards = {table: files for table, *files in options.shards or []}
    inputs = InputSelection(
        options.data_dir, shards, options.language, options.category, options.study
    )
    return options.job(spark, inputs, **output_kwargs)


def _load_scorer_and_language(
    spark: SparkSession, options: argparse.Namespace
) -> tuple[Scorer, str]:
    return (
        _LEXICON_LOADERS[options.rules](read_lexicon_table(spark, options.lexicon)),
        options.language,
    )


def _read_corpus(
    spark: SparkSession, options: argparse.Namespace, schema: StructType
) -> DataFrame:
    return union_corpora(*[source.read(spark, schema) for source in _sources(options)])


def _sources(options: argparse.Namespace) -> list[CorpusSource]:
    return [
        CorpusSource(paths, _parse_renames(options.rename)) for paths in options.source
    ]


def _parse_renames(pairs: Sequence[str]) -> dict[str, str]:
    if not all("=" in pair for pair in pairs):
        raise SystemExit(f"chatlens: write renames as OLD=NEW, not {' '.join(pairs)}")
    return dict(pair.split("=", 1) for pair in pairs)
