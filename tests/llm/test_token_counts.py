"""Tests comparing token counts with the Hugging Face ``tokenizers`` library."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fillbook.llm.corpus_queries import token_counts
from fillbook.llm.token_counts import MergeTable, TokenCounter, count_tokens
from tests.comparison import assert_same_rows
from tests.llm.texts import documents, make_edge_case_rows, with_conflicting_columns

EDGE_CASE_FRAGMENTS = [
    "'s",
    "'LL",
    " ",
    "  ",
    "\n",
    "\r\n",
    "\xa0",
    "\x1f",
    "<|endoftext|>",
    "<|endoftext",
    "123",
    "the",
    "՘",
    "…",
]


@pytest.fixture(scope="module")
def tokenizer_file(tokenizer_folder) -> str:
    return f"{tokenizer_folder}/byte_bpe_50k.json"


@pytest.fixture(scope="module")
def counter(tokenizer_file) -> TokenCounter:
    return TokenCounter(tokenizer_file)


@pytest.fixture(scope="module")
def library_count(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


def test_bpe_merges_lowest_rank_first_and_leftmost_on_ties():
    assert MergeTable([(b"b", b"c"), (b"a", b"b"), (b"c", b"d")]).count(b"abcd") == 3
    assert MergeTable([(b"a", b"b"), (b"b", b"c"), (b"c", b"d")]).count(b"abcd") == 2
    assert MergeTable([(b"a", b"a"), (b"aa", b"a")]).count(b"aaa") == 1
    assert MergeTable([(b"a", b"a"), (b"a", b"aa")]).count(b"aaa") == 2


@given(
    st.lists(
        st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=6), max_size=12
    ).map("".join)
)
@settings(deadline=None, max_examples=500)
def test_token_count_matches_reference_tokenizer(counter, library_count, text):
    assert list(counter.count_each([[text]])) == [[library_count(text)]]


def test_counts_tokens_in_edge_case_rows_without_truncation(
    spark, tokenizer_file, library_count
):
    counts_df = count_tokens(
        with_conflicting_columns(documents(spark, make_edge_case_rows())),
        tokenizer_file,
    )
    expected = [
        (doc_id, len((text or "").encode()), library_count(text))
        for doc_id, text, _ in make_edge_case_rows()
    ]
    assert_same_rows(counts_df.collect(), expected)


def test_flags_only_documents_over_512_tokens(spark, tmp_path):
    documents(spark, [(512, " a" * 512), (513, " a" * 513)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_same_rows(
        token_counts(spark, str(tmp_path)).collect(),
        [(512, 1024, 512, False), (513, 1026, 513, True)],
    )


def test_rejects_non_byte_level_tokenizer(tokenizer_folder):
    with pytest.raises(ValueError, match="byte-level"):
        TokenCounter(f"{tokenizer_folder}/word_bpe_49k.json")
