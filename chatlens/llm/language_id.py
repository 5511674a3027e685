"""Language identification that combines text content with source metadata.

    posterior ~ P(text | language) P(declaration | language) P(suffix | language) P(language | host)

The first three factors give each row a distribution over languages, its `vote`. The host prior sums
the other rows' votes on that host and is smoothed towards the domain prior, which is smoothed
towards the global prior. Long texts are therefore classified mainly by their content, while short
texts depend more on their markup and on other rows from the same source.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    col,
    count,
    element_at,
    greatest,
    lit,
    lower,
    nullif,
    trim,
    xxhash64,
    zeroifnull,
    zip_with,
)
from pyspark.sql.types import ArrayType, DoubleType, StructType

from chatlens.functions.lists import lookup
from chatlens.llm.arrays import split_batches
from chatlens.llm.language_model import UNKNOWN, TrigramModel
from chatlens.llm.markup import extract_domain, extract_host, extract_tld
from chatlens.llm.rows import unwrap_rows, wrap_rows
from chatlens.operators.skew import join_skewed
from chatlens.sources.scratch import checkpointed, materialize

# Country-code TLDs with one clearly dominant language.
_SUFFIXES = {
    "de": "at de",
    "en": "au ie nz uk us",
    "es": "ar cl es mx pe",
    "fr": "fr",
    "it": "it",
    "ja": "jp",
    "ko": "kr",
    "nl": "nl",
    "pl": "pl",
    "pt": "br pt",
    "ru": "ru",
    "sv": "se",
    "tr": "tr",
    "zh": "cn tw",
}
SUFFIX_LANGUAGES = {
    tld: language for language, tlds in _SUFFIXES.items() for tld in tlds.split()
}

_MAX_HOT_HOSTS = 10_000
_OUTPUT_COLUMNS = ["language", "confidence", "accepted"]


@dataclass(frozen=True)
class FusionConfig:
    """Settings for weighting each language signal.

    A hint is assumed to give the true language with probability equal to its trust, and a random
    language otherwise. `smoothing` is the weight of each level's parent prior, in rows.
    """

    declared_trust: float = 0.9
    suffix_trust: float = 0.7
    smoothing: float = 10.0
    least_confidence: float = 0.5
    suffix_languages: Mapping[str, str] = field(default_factory=SUFFIX_LANGUAGES.copy)

    def __post_init__(self):
        if not (
            0 <= self.declared_trust < 1
            and 0 <= self.suffix_trust < 1
            and self.smoothing > 0
        ):
            raise ValueError(
                "a trust must be from 0 to under 1, and the smoothing above 0"
            )


def identify_languages(
    docs_df: DataFrame,
    model: TrigramModel,
    text_column: str = "text",
    address_column: str | None = None,
    declared_column: str | None = None,
    config: FusionConfig = FusionConfig(),
    keep_text: bool = True,
) -> DataFrame:
    """Add the most likely `language`, its `confidence` and an `accepted` flag to every row.

    `address_column` holds a URL or source name, and `declared_column` a language code such as `fr`.
    Either may be null or omitted, and rows without an address are grouped as one host. A hint for a
    language the model lacks counts towards "und". Texts without letters (including null and empty
    ones) and texts that match no known language also get "und". Ties resolve to "und" first, then
    alphabetically. A row is accepted if its language is known and meets the confidence threshold.

    Texts are not truncated, duplicate rows each contribute to the priors, and empty input returns no
    rows. Columns that share a name with an added column are overwritten. If `keep_text` is false,
    the text is dropped and never materialized.
    """
    null_string = lit(None).cast("string")
    host = extract_host(col(address_column) if address_column else null_string)
    declared = lower(trim(col(declared_column))) if declared_column else null_string
    wrapped_df = wrap_rows(
        docs_df, text_column, host=host, declared=nullif(declared, lit(""))
    )
    hints = {
        "host": xxhash64("host"),
        "domain": xxhash64(extract_domain(col("host"))),
        "local": lookup(config.suffix_languages, extract_tld(col("host"))),
    }
    votes_df = checkpointed(
        _with_votes(wrapped_df.withColumns(hints), model, config, keep_text)
    )

    labels = [UNKNOWN, *model.languages]
    scored_df = _with_priors(votes_df, len(labels), config.smoothing).withColumn(
        "odds", zip_with("vote", "prior", lambda vote, prior: vote * prior)
    )
    best_position = array_position("odds", array_max("odds")).cast("int")
    predictions_df = scored_df.withColumns(
        {
            "language": element_at(lit(labels), best_position),
            "confidence": array_max("odds")
            / aggregate("odds", lit(0.0), lambda acc, x: acc + x),
        }
    )
    is_accepted = (col("language") != UNKNOWN) & (
        col("confidence") >= config.least_confidence
    )
    return unwrap_rows(
        predictions_df.withColumn("accepted", is_accepted), text_column, _OUTPUT_COLUMNS
    )


def _with_votes(
    df: DataFrame, model: TrigramModel, config: FusionConfig, keep_text: bool
) -> DataFrame:
    """Add `vote`: the probability of "und" and each language, given only the row's text and hints."""
    broadcast_params = df.sparkSession.sparkContext.broadcast(vars(model))
    passthrough_columns = ["row", "host", "domain", *["text"] * keep_text]
    trust_by_hint = {"declared": config.declared_trust, "local": config.suffix_trust}

    def score_partition(batches):
        trigram_model = TrigramModel(**broadcast_params.value)
        labels = pa.array([UNKNOWN, *trigram_model.languages])
        for batch in split_batches(batches, "text"):
            scores = trigram_model.log_likelihoods(batch["text"])
            for hint, trust in trust_by_hint.items():
                row_idx = np.flatnonzero(batch[hint].is_valid())
                label_idx = (
                    pc.index_in(batch[hint].drop_null(), labels).fill_null(0).to_numpy()
                )
                scores[row_idx, label_idx] += np.log1p(
                    len(labels) * trust / (1 - trust)
                )
            probabilities = np.exp(
                scores - np.logaddexp.reduce(scores, axis=1, keepdims=True)
            )
            votes = pa.ListArray.from_arrays(
                np.arange(len(batch) + 1) * len(labels), probabilities.ravel()
            )
            yield batch.select(passthrough_columns).append_column("vote", votes)

    schema = StructType([df.schema[name] for name in passthrough_columns])
    return df.mapInArrow(score_partition, schema.add("vote", ArrayType(DoubleType())))


def _with_priors(votes_df: DataFrame, num_labels: int, smoothing: float) -> DataFrame:
    """Add `prior`: leave-one-out host and domain votes, smoothed towards the global distribution."""

    def sum_votes(column: str) -> Column:
        return array(*[zeroifnull(F.sum(col(column)[i])) for i in range(num_labels)])

    hosts_df = votes_df.groupBy("host").agg(
        F.min("domain").alias("domain"),
        count("*").alias("host_rows"),
        sum_votes("vote").alias("host_votes"),
    )
    hosts_df = materialize(hosts_df, "hosts")
    domains_df = hosts_df.groupBy("domain").agg(
        F.sum("host_rows").alias("domain_rows"),
        sum_votes("host_votes").alias("domain_votes"),
    )
    global_votes = np.array(hosts_df.agg(sum_votes("host_votes")).first()[0]) + 1
    stats_df = join_skewed(
        hosts_df, domains_df, "domain", "domain_rows", _MAX_HOT_HOSTS
    ).drop("domain")
    joined_df = join_skewed(
        votes_df, materialize(stats_df, "priors"), "host", "host_rows", _MAX_HOT_HOSTS
    )

    def compute_prior(label_idx: int) -> Column:
        prior = lit(global_votes[label_idx] / global_votes.sum())
        for level in ("domain", "host"):
            other_votes = greatest(
                col(f"{level}_votes")[label_idx] - col("vote")[label_idx], lit(0)
            )
            prior = (other_votes + smoothing * prior) / (
                col(f"{level}_rows") - 1 + smoothing
            )
        return prior

    return joined_df.withColumn("prior", array(*map(compute_prior, range(num_labels))))
