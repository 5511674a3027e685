"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages
but the last preserve their input columns, including extra columns of any name. No stage truncates
long input texts, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from chatlens.llm.exact_duplicates import drop_exact_duplicates
from chatlens.llm.language_id import identify_languages
from chatlens.llm.language_model import train_language_model
from chatlens.llm.near_duplicates import drop_near_duplicates
from chatlens.llm.packing import pack
from chatlens.llm.queries import training_pieces
from chatlens.llm.repeated_passages import remove_repeated_passages
from chatlens.llm.rows import unwrap_rows, wrap_rows
from chatlens.queries.dataset import Dataset
from chatlens.session import set_default_checkpoint_dir
from chatlens.sources.tables import scan_stage


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that are not identified as one of the corpus's languages.

    The model is trained on the `lang` labels, and `source` is treated as the host; both are
    nullable. Texts that are null, empty or contain no letters are dropped. Duplicate rows are
    either all kept or all dropped.
    """
    set_default_checkpoint_dir(spark)
    wrapped_df = wrap_rows(docs, "text", source=col("source"))
    identified_df = identify_languages(
        wrapped_df, train_language_model(docs), address_column="source"
    )
    return unwrap_rows(identified_df.filter("accepted"), "text")


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by whitespace-normalized text, keeping the smallest id.

    Null and empty texts are treated as equal, null ids sort last, and duplicate rows collapse to one.
    """
    set_default_checkpoint_dir(spark)
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster.

    Texts without words form one cluster, null ids sort last, and duplicate rows collapse to one.
    """
    set_default_checkpoint_dir(spark)
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that occur in an earlier document, and drop documents that lose every word.

    `n_chars` is recomputed for modified texts. Null and empty texts are unchanged, rows with the
    same id are not deduplicated against each other, and null ids sort last.
    """
    deduped_df = remove_repeated_passages(wrap_rows(docs, "text", doc_id=col("doc_id")))
    is_modified = col("n_removed") > 0
    n_chars = when(is_modified, length("text")).otherwise(col("row.n_chars"))
    retained_df = deduped_df.filter(~is_modified | (col("n_removed") < col("n_words")))
    return unwrap_rows(
        retained_df.withColumn("row", col("row").withField("n_chars", n_chars)), "text"
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a packed sequence.

    A null or empty text yields only the EOS token. Duplicate rows and null ids are packed normally.
    """
    set_default_checkpoint_dir(spark)
    return pack(training_pieces(docs))


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing each output to a new Parquet directory."""
    dataset = Dataset(spark, sf_dir)
    docs = dataset.table("documents")
    output_root = dataset.output(output_dir, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_root}/{name}")
        docs = scan_stage(spark, f"{output_root}/{name}")
    return docs
