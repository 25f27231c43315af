import os

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from brookmill.llm import words
from brookmill.llm.tokenization import TextEncoder
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    generate_text,
    encode_text,
    load_tokenizer,
)


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder.word_bpe(end_id=7)


def encode_texts(encoder: TextEncoder, texts: list) -> list[list[int]]:
    batch = pa.record_batch(
        {"doc_id": range(len(texts)), "text": pa.array(texts, pa.string())}
    )
    return [token_ids.tolist() for _, token_ids in encoder.encode_documents([batch])]


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text(
            st.sampled_from(" \n\t\u00a0\u2003~'.sS\u0301Σ1")
            | st.characters(codec="utf-8")
        )
    )
)
def test_word_by_word_encoding_matches_full_text_encoding(encoder, texts):
    assert encode_texts(encoder, texts) == [encode_text(text, 7) for text in texts]


def test_small_blocks_and_cache_eviction_preserve_token_ids(encoder, monkeypatch):
    monkeypatch.setattr(words, "BLOCK_BYTES", 500)
    monkeypatch.setattr(words, "_MEMO_BYTES", 2_000)
    texts = [text for _, text in EDGE_CASE_DOCUMENTS] + [
        generate_text(50, seed) for seed in range(40)
    ]
    assert encode_texts(encoder, texts) == [encode_text(text, 7) for text in texts]


def test_whitespace_preserving_tokenizer_requires_full_text_encoding():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    expected = load_tokenizer("byte_bpe_50k.json").encode("a  b\n c").ids
    assert encode_texts(TextEncoder(path, end_id=0), ["a  b\n c", None]) == [
        [*expected, 0],
        [0],
    ]
    with pytest.raises(ValueError, match="white space"):
        TextEncoder(path, end_id=0, word_by_word=True)


def test_each_distinct_word_is_analysed_once():
    analysed_words = []

    def compute_lengths(uncached_words):
        analysed_words.extend(uncached_words.to_pylist())
        return words.pack_record_groups(
            np.array([len(word) for word in uncached_words.to_pylist()]),
            np.ones(len(uncached_words)),
        )

    cache = words.WordCache(np.int64)
    cache.expand(pa.array(["a bb a"]), compute_lengths)
    records, offsets = cache.expand(
        pa.array(["skipped", " bb  ccc ", "", "a"])[1:], compute_lengths
    )
    assert (records.tolist(), offsets.tolist(), analysed_words) == (
        [2, 3, 1],
        [0, 2, 2, 3],
        ["a", "bb", "ccc"],
    )
