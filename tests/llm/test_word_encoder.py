"""Token ids put together from those of distinct words."""

import os
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from fareline.llm.token_store import WordEncoder


@pytest.fixture(scope="module")
def words():
    return WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_ids_equal_those_of_whole_texts(words):
    # Strings made up for the test, with rare white space, marks and an end mark.
    parts = [" ", " ", "  ", "\n", "\t", "\r\n", "\xa0", " ", "\x1c", "\x85", "a", "The", "don't", "\xe9t\xe9", "\xb5x",
             "9.5", ",", "...", "'s", "<|endoftext|>", "日本", "\U0001f600", "\x00", "ab,", "\v", "\xd7"]
    pick = random.Random(3)
    texts = ["", " ", *("".join(pick.choices(parts, k=pick.randrange(14))) for _ in range(3000))]
    whole = words.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    assert words.encode(pa.array(texts)) == [np.array(e.ids, "<u2").tobytes() for e in whole]


def test_no_words_stay_in_memory(words):
    words.encode(pa.array(["a first text"]))
    text = pa.array([" ".join(f"word{i}" for i in range(50_000))])
    tracemalloc.start()
    try:
        words.encode(text)
        assert tracemalloc.get_traced_memory()[0] < 500_000
    finally:
        tracemalloc.stop()
