"""Compare unigram model sampling with SentencePiece, using synthetic pieces and scores."""

import math
import struct

import pyarrow as pa
import pytest

from chatlens.llm.sentence_pieces import SegmentationSampler
from tests.llm import corpus
from tests.llm.test_sentence_pieces import draw_samples

SMOOTHING = 0.4
SCORES = {
    "▁": -2.5,
    "a": -2.0,
    "b": -2.25,
    "▁a": -1.5,
    "ab": -3.0,
    "ba": -3.5,
    "▁ab": -2.75,
}

# Piece type enum values from the SentencePiece model protobuf.
NORMAL, UNKNOWN = 1, 2


@pytest.fixture(scope="module")
def sampler():
    """Build a sampler from a model that only lists pieces and so has no byte fallback."""

    def encode_first_field(payload):
        return bytes([0x0A, len(payload)]) + payload

    def encode_entry(piece, score, piece_type):
        score_and_type = struct.pack("<BfBB", 0x15, score, 0x18, piece_type)
        return encode_first_field(encode_first_field(piece.encode()) + score_and_type)

    entries = [encode_entry(piece, score, NORMAL) for piece, score in SCORES.items()]
    return SegmentationSampler(
        b"".join([encode_entry("<unk>", 0, UNKNOWN), *entries]), SMOOTHING
    )


@pytest.mark.parametrize("text", ["abab ba", "  ab   a ", "abé中ba", "é aba éé"])
def test_segmentations_and_probabilities_match_sentencepiece(sampler, text):
    processor = sampler.model.processor
    paths = [tuple(path) for path in processor.nbest_encode_as_ids(text, 100)]
    weights = [
        math.exp(SMOOTHING * sum(map(processor.get_score, path))) for path in paths
    ]
    (samples,) = draw_samples(sampler, [text], 100)
    assert len(samples) == len(paths) > 1
    assert {ids: math.exp(log_p) for ids, log_p, _ in samples} == pytest.approx(
        {path: weight / sum(weights) for path, weight in zip(paths, weights)}
    )


def test_unknown_characters_are_not_merged_across_texts(sampler):
    texts = ["é", "", None, "中中", "é"]
    actual = [
        [list(ids) for ids, _, _ in samples]
        for samples in draw_samples(sampler, texts, 3)
    ]
    assert actual == [[sampler.model.processor.encode(text or "")] for text in texts]


def test_decoding_matches_sentencepiece(sampler):
    processor = sampler.model.processor
    id_lists = [*processor.encode(["abab ba", "é aba éé", ""]), [processor.unk_id(), 2]]
    decoded = sampler.model.decode(
        pa.array(map(corpus.as_binary, id_lists), pa.binary())
    )
    assert decoded.to_pylist() == [
        (processor.decode(ids) or "").encode() for ids in id_lists
    ]
