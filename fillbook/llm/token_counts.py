"""Count byte-pair encoding (BPE) tokens without materializing them.

Text is pre-tokenized into the same pieces as the tokenizer would produce. Within each piece, the lowest-ranked adjacent
pair is merged repeatedly, using a heap to find the pair and a linked list to track adjacent symbols. The token count is
the number of bytes minus the number of merges.
"""

import json
import sys
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from pathlib import Path

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, lit, octet_length
from tokenizers.pre_tokenizers import ByteLevel

from fillbook.llm.corpus import select_doc_columns

# Byte-level pre-tokenization regex, with placeholders for the letter and digit classes.
_PRETOKENIZER_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?{letter}+| ?{digit}+| ?[^\s{letter}{digit}]+|\s+(?!\S)|\s+"
_PIECE_CACHE_SIZE = 1 << 19


class MergeTable:
    """Ranked BPE merges. Symbol ids are assigned to single bytes first, then to each merge result."""

    def __init__(self, merges: Iterable[tuple[bytes, bytes]]):
        symbol_ids = {bytes([byte]): byte for byte in range(256)}
        self._ranks: dict[tuple[int, int], int] = {}
        self._merges: list[tuple[int, ...]] = []
        for rank, (left, right) in enumerate(merges):
            self._merges.append(
                tuple(
                    symbol_ids.setdefault(part, len(symbol_ids))
                    for part in (left, right, left + right)
                )
            )
            self._ranks[self._merges[-1][:2]] = rank

    def count(self, piece: bytes) -> int:
        """Count the tokens in ``piece`` after all merges, in O(n log n). Ties merge the leftmost pair first."""
        get_rank = self._ranks.get
        merges = self._merges
        n_tokens = len(piece)
        heap = [
            (rank, pos)
            for pos, rank in enumerate(map(get_rank, zip(piece, piece[1:])))
            if rank is not None
        ]
        heapify(heap)
        # The trailing None is a sentinel for both ends of the list and never merges.
        symbols = [*piece, None]
        prev_links = list(range(-1, n_tokens))
        next_links = list(range(1, n_tokens + 1))
        while heap:
            rank, pos = heappop(heap)
            left, right, merged = merges[rank]
            right_pos = next_links[pos]
            if symbols[pos] != left or symbols[right_pos] != right:
                continue
            symbols[pos], symbols[right_pos] = merged, None
            prev_pos = prev_links[pos]
            next_pos = next_links[right_pos]
            next_links[pos], prev_links[next_pos] = next_pos, pos
            n_tokens -= 1
            if (rank := get_rank((symbols[prev_pos], merged))) is not None:
                heappush(heap, (rank, prev_pos))
            if (rank := get_rank((merged, symbols[next_pos]))) is not None:
                heappush(heap, (rank, pos))
        return n_tokens


class TokenCounter:
    """Token counter for a byte-level BPE tokenizer defined in a ``tokenizers`` JSON file."""

    def __init__(self, tokenizer_file: str):
        config = json.loads(Path(tokenizer_file).read_text(encoding="utf-8"))
        _validate_byte_level_bpe(config)
        byte_decoder = _build_byte_unicode_map()
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in config["model"]["merges"]
        )
        self._table = MergeTable(
            [part.translate(byte_decoder).encode("latin-1") for part in pair]
            for pair in pairs
        )
        added_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._added = regex.compile("|".join(map(regex.escape, added_tokens)) or "(?!)")
        self._pieces = regex.compile(
            _PRETOKENIZER_PATTERN.format(letter=r"\p{L}", digit=r"\p{N}")
        )
        unknown_chars = _letters_unknown_to_tokenizers()
        letter, digit = (
            rf"[\p{{{category}}}--[!{unknown_chars}]]" for category in "LN"
        )
        self._too_new = frozenset(unknown_chars)
        self._pieces_without_new = regex.compile(
            _PRETOKENIZER_PATTERN.format(letter=letter, digit=digit), regex.V1
        )

    def count_each(
        self, batches: Iterable[Iterable[str | None]]
    ) -> Iterator[list[int]]:
        """Yield the token counts for each batch of texts, sharing an LRU cache of piece counts across batches."""
        count_piece = lru_cache(_PIECE_CACHE_SIZE)(
            lambda piece: self._table.count(piece.encode())
        )

        def count_text(text: str) -> int:
            all_chars_known = text.isascii() or self._too_new.isdisjoint(text)
            pattern = self._pieces if all_chars_known else self._pieces_without_new
            parts = self._added.split(text)
            return (
                len(parts)
                - 1
                + sum(sum(map(count_piece, pattern.findall(part))) for part in parts)
            )

        for batch in batches:
            yield [count_text(text or "") for text in batch]


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for every row, without a shuffle.

    Null or empty text has zero bytes and tokens. Long texts are not truncated. A special token in the text counts as
    one token, and no special tokens are added. Null ids and duplicate rows pass through, other columns are ignored,
    and empty input produces an empty result.
    """
    counter = TokenCounter(tokenizer_file)

    @arrow_udf("long")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for counts in counter.count_each(
            (text.as_py() for text in batch) for batch in batches
        ):
            yield pa.array(counts, pa.int64())

    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    return select_doc_columns(docs).select(
        "doc_id", n_bytes.alias("n_bytes"), count_tokens_udf("text").alias("n_tokens")
    )


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[flag]
            for token in config["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model.get("type", "BPE") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError("only plain byte-level BPE tokenizers can be counted")


def _build_byte_unicode_map() -> dict[int, int]:
    """Map code points from 256 upwards to the unprintable bytes they represent in vocabulary files."""
    unprintable = (
        byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
    )
    return dict(enumerate(unprintable, 256))


def _letters_unknown_to_tokenizers() -> str:
    """Return newer Unicode characters that ``regex`` treats as letters or digits but ``tokenizers`` as symbols."""
    alphanumerics = regex.findall(
        r"[\p{L}\p{N}]", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    return "".join(
        char
        for char in alphanumerics
        if unicodedata.category(char) == "Cn" and len(pre_tokenize(f"!{char}")) == 1
    )
