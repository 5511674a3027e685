"""Predefined jobs that run each operator with its default settings on a full dataset table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    get,
    lit,
    octet_length,
    sha2,
    trim,
    when,
    xxhash64,
)

from chatlens.llm.arrays import ID_TYPE
from chatlens.llm.exact_duplicates import exact_duplicates
from chatlens.llm.language_id import identify_languages
from chatlens.llm.language_model import train_language_model
from chatlens.llm.markup import declared_language, visible_text
from chatlens.llm.near_duplicates import near_duplicates
from chatlens.llm.neighbours import build_index, nearest_neighbours
from chatlens.llm.packing import split_into_pieces, pack
from chatlens.llm.repeated_passages import remove_repeated_passages
from chatlens.llm.sentence_pieces import decode_pieces, sample_segmentations
from chatlens.llm.token_files import read_token_files, write_token_files
from chatlens.llm.tokenization import tokenize, resolve_tokenizer_path
from chatlens.llm.toxicity import score_toxicity, train_toxicity_model
from chatlens.llm.warc_reader import assemble_captures, read_archives, with_originals
from chatlens.llm.warc_writer import write_archives
from chatlens.llm.words import collapse_whitespace
from chatlens.queries.dataset import Dataset

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
PACKING_END_ID = 0
STORAGE_END_ID = 1


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out a third of the labels from training."""
    dataset = Dataset(spark, data_dir)
    docs = dataset.table("documents").select("doc_id", "text")
    is_held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    model = train_toxicity_model(docs, dataset.table("labels").filter(~is_held_out))
    scored_df = score_toxicity(docs, model)
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document to a near-duplicate cluster and flag the one to keep per cluster."""
    return near_duplicates(Dataset(spark, data_dir).table("documents"))


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words repeated from earlier documents and hash the remaining text."""
    docs = Dataset(spark, data_dir).table("documents").select("doc_id", "text")
    digest = sha2(trim(collapse_whitespace("text")), 256).alias("kept_sha256")
    return remove_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", digest
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the retained document and the size of each document's exact-duplicate group."""
    digest = sha2(collapse_whitespace("text"), 256).alias("text_sha256")
    docs = Dataset(spark, data_dir).table("documents").select("doc_id", "text", digest)
    return exact_duplicates(docs).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def corpus_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of every document and web page. Each row has a doc_id or a page_id.

    The documents' `lang` column is the training label, so it is not used as a declared language.
    """
    dataset = Dataset(spark, data_dir)
    docs = dataset.table("documents")
    page_texts_df = dataset.table("pages").select(
        "page_id",
        visible_text("html").alias("text"),
        col("url").alias("address"),
        declared_language("html").alias("declared"),
    )
    doc_texts_df = docs.select("doc_id", "text", col("source").alias("address"))
    predictions_df = identify_languages(
        doc_texts_df.unionByName(page_texts_df, allowMissingColumns=True),
        train_language_model(docs),
        address_column="address",
        declared_column="declared",
        keep_text=False,
    )
    return predictions_df.select(
        "doc_id", "page_id", "language", "confidence", "accepted"
    )


def archive_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC archives, read them back and report each page's capture."""
    dataset = Dataset(spark, data_dir)
    archive_dir = dataset.output(output_dir, "archives")
    write_archives(dataset.table("pages"), archive_dir)
    captures_df = assemble_captures(
        read_archives(spark, archive_dir, payloads=False)
    ).select(
        "capture_id",
        "original_id",
        get("metadata", 0)["fields"]["page-id"].cast("long").alias("page_id"),
        "response.record_type",
        "response.payload_bytes",
        "response.payload_sha256",
    )
    return with_originals(
        captures_df, "page_id", "payload_bytes", "payload_sha256"
    ).select(
        "page_id",
        "original.payload_bytes",
        col("original.payload_sha256").alias("payload_digest"),
        "record_type",
        when(col("record_type") == "revisit", col("original.page_id")).alias(
            "refers_to"
        ),
    )


def sampled_segmentations(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Sample up to three distinct segmentations per document and check that each round-trips."""
    model_path = resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir)
    checksum = xxhash64(coalesce("text", lit(""))).alias("checksum")
    docs = (
        Dataset(spark, data_dir).table("documents").select("doc_id", "text", checksum)
    )
    return decode_pieces(sample_segmentations(docs, model_path), model_path).select(
        "doc_id",
        "sample",
        (octet_length("ids") / ID_TYPE.itemsize).cast("long").alias("n_tokens"),
        "log_probability",
        "log_inclusion",
        (xxhash64("decoded") == col("checksum")).alias("round_trip"),
        "ids",
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours in the full table for each vec_id divisible by 50."""
    embeddings_df = Dataset(spark, data_dir).table("embeddings")
    return nearest_neighbours(
        build_index(embeddings_df), embeddings_df.filter(col("vec_id") % 50 == 0), k=5
    )


def packing_layout(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences and return the position of each chunk."""
    docs = Dataset(spark, data_dir).table("documents")
    return pack(training_pieces(docs, tokenizer_dir).drop("ids"))


def token_file_round_trip(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to token files, read them back and report each stored document."""
    dataset = Dataset(spark, data_dir)
    corpus_dir = dataset.output(output_dir, "tokens")
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    write_token_files(
        tokenize(dataset.table("documents"), tokenizer_path, STORAGE_END_ID), corpus_dir
    )
    stored_df = read_token_files(spark, corpus_dir)
    return stored_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def training_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents into chunks that fit a sequence, with a checksum of each chunk's ids."""
    encoded_df = tokenize(
        docs, resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir), PACKING_END_ID
    )
    return split_into_pieces(encoded_df).withColumn("ids_crc32", crc32("ids"))


JOBS = (
    toxicity_scores,
    near_duplicate_classes,
    repeated_passage_report,
    exact_duplicate_groups,
    corpus_languages,
    archive_round_trip,
    sampled_segmentations,
    embedding_neighbours,
    packing_layout,
    token_file_round_trip,
)
