import string
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from chatlens.llm.queries import WORD_TOKENIZER
from chatlens.llm.tokenization import CachingEncoder, tokenize
from chatlens.sources.small import create_small_df
from tests.comparing import assert_rows
from tests.llm import corpus

EDGE_CASE_CHARS = [
    " ",
    "\n",
    "\v",
    "\x1c",
    "\x85",
    "\N{NO-BREAK SPACE}",
    "\N{COMBINING ACUTE ACCENT}",
]
EDGE_CASE_CHARS += [
    "e",
    "ΟΔΟΣ",
    "İ",
    "'s",
    "it",
    "42",
    "...",
    ",",
    "<|endoftext|>",
    "😀",
    "\0",
]
EDGE_CASE_CHARS += ["It", "É", "'", "!?", "<|ENDOFTEXT|>"]
TEXTS = st.lists(
    st.text() | st.lists(st.sampled_from(EDGE_CASE_CHARS)).map("".join), max_size=8
)


@pytest.fixture(scope="module", params=[WORD_TOKENIZER, "byte_bpe_50k.json"])
def encoders(request, tokenizer_dir):
    """Return an encoder with a tiny cache to force evictions, and the reference tokenizer."""
    tokenizer_json = Path(tokenizer_dir, request.param).read_bytes()
    encoder = CachingEncoder(tokenizer_json, remembered_words=20)
    assert encoder.wordwise == (request.param == WORD_TOKENIZER)
    return encoder, Tokenizer.from_buffer(tokenizer_json)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(TEXTS)
def test_caching_encoder_matches_reference_tokenizer(encoders, texts):
    encoder, reference = encoders
    encoded = encoder.encode(pa.array(["skipped", *texts], pa.string())[1:]).to_pylist()
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert list(map(corpus.ids_of, encoded)) == expected


def test_character_punctuation_pairs_match_reference_tokenizer(encoders):
    encoder, reference = encoders
    texts = [
        f"A{chr(codepoint)}{punct}"
        for codepoint in range(0x250)
        for punct in string.punctuation
    ]
    expected = [
        encoding.ids
        for encoding in reference.encode_batch(texts, add_special_tokens=False)
    ]
    assert (
        list(map(corpus.ids_of, encoder.encode(pa.array(texts)).to_pylist()))
        == expected
    )


def test_invalid_utf8_is_replaced(spark, tokenizer_dir, encode):
    # Synthetic input that is deliberately invalid UTF-8.
    raw_df = create_small_df(spark, [(1, b"good \xff")], "doc_id int, text binary")
    docs_df = corpus.with_conflicting_columns(
        raw_df.withColumn("text", raw_df.text.cast("string"))
    )
    encoded_df = tokenize(docs_df, f"{tokenizer_dir}/{WORD_TOKENIZER}")
    assert_rows(
        encoded_df, [(1, corpus.as_binary(encode("good \N{REPLACEMENT CHARACTER}")))]
    )
