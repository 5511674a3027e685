import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import get, lit, transform

from chatlens.operators import conform
from chatlens.operators.audits import field_inventory
from chatlens.queries.dataset import Dataset
from chatlens.schema import CORPUS_SCHEMA, ENTRIES, MESSAGES, SchemaError
from chatlens.sources.corpora import CorpusSource, scan_shards
from tests.comparing import assert_rows
from tests.samples import make_chat, deliveries


def test_conform_matches_conformed_scan_and_is_idempotent(spark, odd_data_dir):
    source = Dataset(spark, odd_data_dir).sources["a"]
    scanned_df = source.read(spark)
    assert scanned_df.schema == CORPUS_SCHEMA
    assert_rows(
        conform.conform(source.read_raw(spark), source.renames), scanned_df.collect()
    )
    assert_rows(conform.conform(scanned_df, source.renames), scanned_df.collect())


def without_a_category(corpus):
    entries = transform(
        ENTRIES, lambda entry: entry.dropFields("categories.`self-harm/intent`")
    )
    return corpus.withColumn(ENTRIES, entries)


@pytest.mark.parametrize(
    ("damage", "complaint"),
    [
        (
            without_a_category,
            "openai_moderation.categories.self-harm/intent is missing",
        ),
        (lambda corpus: corpus.drop("model"), "model is missing"),
        (
            lambda corpus: corpus.withColumn("turn", lit("1")),
            "turn is string, not long",
        ),
        (
            lambda corpus: corpus.withColumn(MESSAGES, get(MESSAGES, 0)),
            "is struct, not array",
        ),
    ],
)
def test_schema_error_names_missing_or_mistyped_field(
    spark, tmp_path, damage, complaint
):
    invalid_df = damage(deliveries(spark, [make_chat()]))
    invalid_df.write.parquet(f"{tmp_path}/source")
    for operation in (
        lambda: conform.conform(invalid_df),
        lambda: field_inventory(invalid_df, {}),
        lambda: CorpusSource([f"{tmp_path}/source"]).read(spark),
    ):
        with pytest.raises(SchemaError, match=complaint):
            operation()


def test_union_rejects_missing_column(spark):
    corpus = deliveries(spark, [make_chat()])
    with pytest.raises(AnalysisException):
        conform.union_corpora(corpus, corpus.drop("model"))


def test_scan_reads_only_listed_shards_and_reports_missing_shard(spark, tmp_path):
    spark.range(0, 3, 1, 3).write.parquet(f"{tmp_path}/shards")
    files = sorted(map(str, tmp_path.glob("shards/*.parquet")))
    assert_rows(scan_shards(spark, files[:2]), [(0,), (1,)])
    with pytest.raises(AnalysisException, match="lost-shard.parquet"):
        scan_shards(spark, [files[0], f"{tmp_path}/shards/lost-shard.parquet"])
    with pytest.raises(ValueError):
        scan_shards(spark, [])
