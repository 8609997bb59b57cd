"""Memory that the n-grams of a chunk of texts take while they are sorted."""

import tracemalloc

import numpy as np
import pytest

from estatespark.llm.language_model import Chunk, log_probabilities, packed, unpacked


def test_a_chunk_takes_few_bytes_a_token():
    texts = [b" ".join(b"w%d" % (i * j % 997) for j in range(200)) for i in range(1, 1001)]
    tracemalloc.start()
    try:
        chunk = Chunk(texts)
        assert tracemalloc.get_traced_memory()[1] < 150 * chunk.places.shape[1]
    finally:
        tracemalloc.stop()


def test_n_grams_of_one_length_are_held_at_a_time():
    texts = [b" ".join(b"w%d" % (i * j % 997) for j in range(200)) for i in range(1, 1001)]
    tracemalloc.start()
    try:
        chunk = Chunk(texts)
        tokens = chunk.places.shape[1]
        assert tracemalloc.get_traced_memory()[1] < 110 * tokens
        counts = np.arange(len(chunk.keys))
        tracemalloc.reset_peak()
        held = tracemalloc.get_traced_memory()[0]
        log_probabilities(chunk, counts, 10, 10)
        assert tracemalloc.get_traced_memory()[1] - held < 48 * tokens
    finally:
        tracemalloc.stop()


def test_n_grams_are_sorted_and_counted_in_little_space():
    texts = [b" ".join(b"w%d" % (i * j % 997) for j in range(200)) for i in range(1, 1001)]
    tracemalloc.start()
    try:
        chunk = Chunk(texts)
        tokens = chunk.places.shape[1]
        assert tracemalloc.get_traced_memory()[1] < 80 * tokens
        tracemalloc.reset_peak()
        held = tracemalloc.get_traced_memory()[0]
        counts = chunk.counts(np.arange(1000) % 2 == 0)
        assert tracemalloc.get_traced_memory()[1] - held < 32 * tokens
    finally:
        tracemalloc.stop()
    assert (np.diff(chunk.keys.astype(np.int64)) > 0).all()
    assert counts.sum() == 500 * (3 * 201 - 1)  # the first token of a text has no triple


@pytest.mark.parametrize("numbers", [[], [0], [0, 255], [3, 256, 0], [1 << 55, 1]])
def test_small_numbers_take_few_bytes(numbers):
    data = packed(np.array(numbers, np.int64))
    assert unpacked(data).tolist() == numbers
    assert len(data) == 1 + len(numbers) * max(1, -(-max(numbers, default=0).bit_length() // 8))
