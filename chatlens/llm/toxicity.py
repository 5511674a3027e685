"""Toxicity scoring with a factorization machine over hashed terms.

A linear model cannot distinguish an insult aimed at a group from the same two words used
separately. Latent factors capture that interaction, and generalize to term pairs unseen in training.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    make_valid_utf8,
    octet_length,
    xxhash64,
)
from pyspark.sql.types import StructType

from chatlens.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    splitmix64,
    run_starts,
    split_batches,
)
from chatlens.llm.factorization import (
    FactorizationMachine,
    TrainingConfig,
    fit,
    terms_to_rows,
    build_row_lookup,
)
from chatlens.llm.rows import unwrap_rows, wrap_rows
from chatlens.llm.words import Words
from chatlens.sources.scratch import working_tables

# Caps the number of rows in a model, and therefore the broadcast size.
NUM_HASH_BUCKETS = 2**22
SAMPLE_ROWS = 30_000
SAMPLE_TERMS = 16_000_000
THRESHOLD = 0.7

_STEM_BYTES = (4, 6)
_TERM_TYPE = np.dtype("<i4")
_WORD_BYTES = np.array(
    [b if b > 127 or chr(b).isalnum() else 0x20 for b in range(256)], np.uint8
)


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    sample_rows: int = SAMPLE_ROWS,
    sample_terms: int = SAMPLE_TERMS,
    config: TrainingConfig = TrainingConfig(),
) -> FactorizationMachine:
    """Train a model on the driver using a deterministic random sample of the labelled documents.

    The sample is capped at `sample_rows` untruncated texts and `sample_terms` terms in total.
    Null ids and labels other than 0 or 1 are ignored, and an id with both labels counts as toxic.
    Duplicate rows count as one example, and other columns are ignored. With no training examples,
    the model scores every text 0.5.
    """
    label = col(label_column).cast("int")
    sampled_labels = (
        labels.filter(label.isin(0, 1))
        .groupBy(col(id_column).alias("id"))
        .agg(F.max(label).alias("label"))
        .join(docs.select(col(id_column).alias("id")), "id", "left_semi")
        .orderBy(xxhash64("id"))
        .limit(sample_rows)
    )
    texts = docs.select(
        col(id_column).alias("id"), make_valid_utf8(text_column).alias("text")
    )
    examples = texts.join(broadcast(sampled_labels), "id").withColumn(
        "lot", xxhash64("id", "text")
    )

    def extract_terms(batches):
        for batch in split_batches(batches, "text"):
            terms = to_binary_array(*hash_terms(batch["text"]))
            yield batch.select(["lot", "label"]).append_column("terms", terms)

    with working_tables(docs.sparkSession, "examples") as store:
        features = examples.mapInArrow(
            extract_terms, "lot long, label int, terms binary"
        )
        features = store(features.dropDuplicates(["lot"]))
        sizes = (
            features.select("lot", octet_length("terms"))
            .orderBy("lot")
            .limit(sample_rows)
        )
        sample_keys, lengths = (column.to_numpy() for column in sizes.toArrow().columns)
        sample_keys = sample_keys[
            np.cumsum(lengths) <= sample_terms * _TERM_TYPE.itemsize
        ]
        in_sample = (
            col("lot") <= int(sample_keys[-1]) if len(sample_keys) else lit(False)
        )
        sample = features.filter(in_sample).orderBy("lot").toArrow().combine_chunks()
    data, offsets = flatten_bytes(sample["terms"])
    offsets //= _TERM_TYPE.itemsize
    return fit(data.view(_TERM_TYPE), offsets, sample["label"].to_numpy(), config)


def score_toxicity(
    docs: DataFrame,
    model: FactorizationMachine,
    text_column: str = "text",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Add `score` (0 to 1) and `predicted` (0 or 1) to each row, and drop the text column.

    The score depends only on the full text. Null and empty texts score the same as a text with no
    known terms. Duplicate rows are each scored, and empty input returns no rows. A score equal to
    the threshold predicts 1. Existing `score` and `predicted` columns are overwritten.
    """
    broadcast_params = docs.sparkSession.sparkContext.broadcast(vars(model))

    def score_batches(batches):
        local_model = FactorizationMachine(**broadcast_params.value)
        row_lookup = build_row_lookup(local_model.terms, NUM_HASH_BUCKETS)
        for batch in split_batches(batches, "text"):
            scores = local_model.probabilities(
                *terms_to_rows(row_lookup, *hash_terms(batch["text"]))
            )
            yield pa.record_batch({"row": batch["row"], "score": scores})

    rows = wrap_rows(docs, text_column).withColumn("text", make_valid_utf8("text"))
    scored = rows.mapInArrow(
        score_batches, StructType([rows.schema["row"]]).add("score", "double")
    )
    predicted = (col("score") >= threshold).cast("int")
    return unwrap_rows(
        scored.withColumn("predicted", predicted), text_column, ["score", "predicted"]
    )


def hash_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct hashed terms of each text as (terms, offsets).

    Terms are lowercased words, split on whitespace and ASCII punctuation, plus prefixes of longer
    words so that inflected forms share features.
    """
    data, offsets = flatten_bytes(pc.utf8_lower(texts))
    words = Words(to_binary_array(_WORD_BYTES.take(data), offsets))
    hashes, text_idx = [words.hashes], [words.texts]
    for prefix_length in _STEM_BYTES:
        long_idx = np.flatnonzero(words.ends - words.starts > prefix_length)
        hashes.append(splitmix64(words.packed(words.starts[long_idx], prefix_length)))
        text_idx.append(words.texts[long_idx])
    terms = np.concatenate(hashes).view(np.int64) & (NUM_HASH_BUCKETS - 1)
    keys = np.sort(np.concatenate(text_idx) * NUM_HASH_BUCKETS + terms)
    keys = keys[run_starts(keys)]
    offsets = np.searchsorted(keys, np.arange(len(texts) + 1) * NUM_HASH_BUCKETS)
    return (keys & (NUM_HASH_BUCKETS - 1)).astype(_TERM_TYPE), offsets
