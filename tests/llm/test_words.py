"""Tests for word tokenization, hashing and array exchange between tasks."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from fillbook.llm.exchange import assign_buckets, pack_by_bucket, unpack
from fillbook.llm.words import Words, mix64, sequence_hashes, split_batches_by_bytes
from tests.llm.texts import split_words

TEXTS = st.lists(st.none() | st.text("ab é\x00\t\n\xa0😀", max_size=40), max_size=8)


@given(TEXTS, st.integers(0, 3))
@settings(deadline=None)
def test_tokenization_matches_regex_and_hashes_are_consistent(texts, offset):
    words = Words(pa.array(texts, pa.string())[offset:])
    expected = [split_words(text) for text in texts[offset:]]
    flat_words = [word.encode() for text in expected for word in text]
    assert words.counts.tolist() == list(map(len, expected))
    assert words.strings().to_pylist() == flat_words
    assert (
        len(set(flat_words))
        == len(set(words.hashes()))
        == len(set(zip(flat_words, words.hashes())))
    )


def test_sequence_hashes_depend_on_order_but_not_position():
    hashes = Words(pa.array(["a b c b a b c"])).hashes()
    first_hash, reversed_hash, _, _, repeated_hash = sequence_hashes(
        hashes, np.array([0, 2, 1, 3, 4]), 3
    )
    assert first_hash == repeated_hash != reversed_hash


def test_splitting_batches_by_bytes_preserves_rows():
    texts = ["a" * 10, None, "b" * 500, "", "c" * 60, "d" * 60]
    batches = list(
        split_batches_by_bytes([pa.record_batch({"text": texts})], max_bytes=100)
    )
    assert (
        len(batches) > 1
        and [text for batch in batches for text in batch["text"].to_pylist()] == texts
    )


def test_packs_entries_into_assigned_buckets():
    hashes = mix64(np.arange(1000))
    packed = pack_by_bucket(assign_buckets(hashes, 300), hashes=hashes)
    assert sorted(unpack(packed["hashes"], np.uint64)) == sorted(hashes)
    for i, bucket in enumerate(packed["bucket"].to_pylist()):
        assert set(
            assign_buckets(unpack(packed["hashes"][i : i + 1], np.uint64), 300)
        ) == {bucket}
    assert len(pack_by_bucket(assign_buckets(hashes[:0], 3), hashes=hashes[:0])) == 0
