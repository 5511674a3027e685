import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from chatlens.llm.arrays import split_batches
from chatlens.llm.words import Words
from tests.llm import corpus

TEXTS = st.lists(
    st.none() | st.text("ab\0é \n\v\N{NO-BREAK SPACE}", max_size=60), max_size=6
)


@settings(deadline=None, database=None, derandomize=True)
@given(TEXTS)
def test_window_hashes_match_iff_words_match(texts):
    words = Words(pa.array(["skipped", *texts], pa.string())[1:])
    expected_words = [word for text in texts for word in corpus.words(text)]
    assert words.counts.tolist() == [len(corpus.words(text)) for text in texts]
    for size in (1, 3):
        starts = np.flatnonzero(words.remaining >= size)
        windows = [tuple(expected_words[start : start + size]) for start in starts]
        hashes = words.window_hashes(starts, size).tolist()
        assert len(set(windows)) == len(set(hashes)) == len(set(zip(windows, hashes)))


def test_long_word_hash_depends_on_every_byte():
    variants = ["a" * position + "b" + "a" * (39 - position) for position in range(40)]
    assert len(set(Words(pa.array(variants)).hashes)) == 40


def test_split_batches_limits_batch_size_and_preserves_rows():
    texts = ["x" * 3000, None, "", "y" * 50_000, "z"] * 5
    batches = list(split_batches([pa.record_batch({"text": texts})], "text", 4000))
    assert [text for batch in batches for text in batch["text"].to_pylist()] == texts
    assert max(map(len, batches)) <= 5
