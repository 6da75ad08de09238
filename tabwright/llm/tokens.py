"""Tokenize documents and split them into pieces that fit in a training sequence."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import partial
from itertools import chain
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from tabwright.llm.blocks import (
    to_binary_array,
    sizes_to_offsets,
    map_partition_blocks,
    texts_to_buffer,
)
from tabwright.llm.relations import select_texts_with_unique_ids
from tabwright.runtime import spread

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
TOKEN_ID_DTYPE = np.dtype("<u4")
MAX_CACHED_WORDS = 1_000_000
_WORDS_PER_CALL = 48


def _build_safe_split_table() -> np.ndarray:
    """Build a lookup table of the byte pairs that a byte-level pre-tokenizer always splits.

    It always splits between a visible ASCII character and whitespace, and between a letter and
    punctuation. The two sides of such a split are tokenized independently.
    """
    table = np.zeros((256, 256), bool)
    table[ord("!") : ord("~") + 1, list(b" \t\n\r")] = True
    table[np.ix_(list(ascii_letters.encode()), list(b".,;:!?#$%&*"))] = True
    return table


_SAFE_SPLIT_TABLE = _build_safe_split_table()


def _safe_split_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the offsets in UTF-8 ``data`` whose sides can be tokenized separately."""
    mask = np.zeros(len(data) + 1, bool)
    mask[1:-1] = _SAFE_SPLIT_TABLE.ravel()[data[:-1].astype(np.uint16) << 8 | data[1:]]
    # A space attaches to the next word. Leading bytes outside these ranges may start whitespace.
    is_visible = (
        ((data > 0x20) & (data < 0x7F))
        | ((data > 0xC2) & (data < 0xE1))
        | (data > 0xE3)
    )
    mask[:-2] |= (data[:-1] == 0x20) & is_visible[1:]
    return mask


def _supports_wordwise_encoding(tokenizer: Tokenizer) -> bool:
    """Check that the tokenizer is byte-level, lossless, and respects ``_safe_split_mask``."""
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and None not in map(tokenizer.token_to_id, pre_tokenizer.alphabet())
        and not any(
            token.lstrip
            or token.rstrip
            or token.single_word
            or " " in token.content
            or _safe_split_mask(np.frombuffer(token.content.encode(), np.uint8)).any()
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


class WordwiseEncoder:
    """Produces the same ids as ``tokenizer``, but encodes each distinct word once and caches it.

    This is several times faster. Falls back to encoding whole texts if the tokenizer's ids may
    depend on adjacent words.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.tokenizer = tokenizer
        self.wordwise = _supports_wordwise_encoding(tokenizer)
        self.words = self.ids = pa.array([], pa.binary())
        self.added = {
            i: token.content
            for i, token in tokenizer.get_added_tokens_decoder().items()
        }
        token_sizes = {i: len(token) for token, i in tokenizer.get_vocab().items()}
        token_sizes |= {i: len(content.encode()) for i, content in self.added.items()}
        self.token_bytes = np.bincount(
            list(token_sizes), list(token_sizes.values())
        ).astype(int)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and the bounds of each text in them."""
        if not self.wordwise:
            return self._encode_whole(texts)
        data, bounds = texts_to_buffer(texts)
        split_mask = self._cuts(texts)
        split_mask[bounds] = True
        split_offsets = np.flatnonzero(split_mask)
        words = to_binary_array(data, split_offsets).dictionary_encode()
        ids, word_bounds = texts_to_buffer(
            self._look_up(words.dictionary).take(words.indices)
        )
        return (
            ids.view(TOKEN_ID_DTYPE),
            word_bounds[np.searchsorted(split_offsets, bounds)]
            // TOKEN_ID_DTYPE.itemsize,
        )

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encode = partial(self.tokenizer.encode_batch_fast, add_special_tokens=False)
        id_lists = [
            encode([text])[0].ids for text in texts.cast(pa.large_string()).to_pylist()
        ]
        return np.fromiter(
            chain.from_iterable(id_lists), TOKEN_ID_DTYPE
        ), sizes_to_offsets([*map(len, id_lists)])

    def _cuts(self, texts: pa.Array) -> np.ndarray:
        """Return ``_safe_split_mask`` of the concatenated texts.

        The mask is cleared inside and at both ends of any text that contains an added token.
        """
        data, bounds = texts_to_buffer(texts)
        split_mask = _safe_split_mask(data)
        for content in self.added.values():
            for row in pc.indices_nonzero(
                pc.match_substring(texts, content)
            ).to_pylist():
                split_mask[bounds[row] : bounds[row + 1] + 1] = False
        return split_mask

    def _look_up(self, words: pa.Array) -> pa.Array:
        # Build the hash table on the block's words, since there are fewer of them than cached ones.
        word_idx = pc.index_in(self.words, words).fill_null(-1).to_numpy()
        cache_idx = np.full(len(words), -1)
        cache_idx[word_idx[word_idx >= 0]] = np.flatnonzero(word_idx >= 0)
        misses = np.flatnonzero(cache_idx < 0)
        cache_idx[misses] = len(self.words) + np.arange(len(misses))
        uncached_words = words.take(misses)
        ids = pa.concat_arrays([self.ids, self._encode_words(uncached_words)])
        if len(ids) <= MAX_CACHED_WORDS and ids.nbytes <= 64 * MAX_CACHED_WORDS:
            self.words, self.ids = pa.concat_arrays([self.words, uncached_words]), ids
        return ids.take(cache_idx)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words in concatenated batches where safe, then split the ids by byte offset."""
        data, bounds = texts_to_buffer(words)
        is_batch_boundary = ~self._cuts(words)[bounds]
        is_batch_boundary[::_WORDS_PER_CALL] = is_batch_boundary[-1] = True
        ids, _ = self._encode_whole(to_binary_array(data, bounds[is_batch_boundary]))
        starts = np.searchsorted(sizes_to_offsets(self.token_bytes[ids]), bounds)
        return to_binary_array(ids, starts * TOKEN_ID_DTYPE.itemsize)


def _split_into_pieces(
    doc_ids: np.ndarray, ids: np.ndarray, bounds: np.ndarray, max_tokens: int
) -> pa.RecordBatch:
    piece_counts = -(-np.diff(bounds) // max_tokens)
    doc_idx = np.repeat(np.arange(len(piece_counts)), piece_counts)
    piece_idx = np.arange(len(doc_idx)) - sizes_to_offsets(piece_counts)[doc_idx]
    piece_bounds = np.append(
        0, bounds[doc_idx + 1] - (piece_counts[doc_idx] - 1 - piece_idx) * max_tokens
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids[doc_idx],
            "piece": piece_idx.astype(np.int32),
            "start": piece_bounds[:-1] - bounds[doc_idx],
            "length": np.diff(piece_bounds),
            "ids": to_binary_array(ids, piece_bounds * TOKEN_ID_DTYPE.itemsize),
        }
    )


def tokenize_into_pieces(
    docs: DataFrame,
    *,
    max_tokens: int,
    end_id: int,
    tokenizer_path: str | None = None,
    parse_special_tokens: bool = True,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it if it exceeds ``max_tokens``.

    Returns one row per piece with ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``
    (little-endian unsigned 32-bit). Only a document's first piece can be shorter than
    ``max_tokens``. The tokenizer file, by default ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``, is
    read on the driver and broadcast to the executors.

    A literal special token in a text, such as ``<|endoftext|>``, is encoded as that token's id. If
    ``end_id`` is a special token, disable ``parse_special_tokens`` so that a text cannot inject an
    end-of-document marker.

    A null or empty text produces the single token ``end_id``, and no text is truncated. Rows with a
    null id are dropped, and the rest are deduplicated by id (see ``deduplicate_by_id``). Other
    columns are ignored, and empty input produces an empty result.
    """
    if max_tokens < 1:
        raise ValueError(f"a piece holds at least one token, not {max_tokens}")
    path = Path(tokenizer_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        path.read_text(encoding="utf-8")
    )

    def create_encoder() -> WordwiseEncoder:
        tokenizer = Tokenizer.from_str(tokenizer_json.value)
        tokenizer.encode_special_tokens = not parse_special_tokens
        return WordwiseEncoder(tokenizer)

    def tokenize_partition(
        blocks: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for block in blocks:
            encoder = encoder or create_encoder()
            ids, bounds = encoder.encode(block["text"])
            with_end_tokens = np.insert(ids, bounds[1:], end_id), bounds + np.arange(
                len(bounds)
            )
            yield _split_into_pieces(
                block["doc_id"].to_numpy(), *with_end_tokens, max_tokens
            )

    corpus = select_texts_with_unique_ids(docs, id_col, text_col).withColumn(
        "text", F.make_valid_utf8("text")
    )
    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_partition_blocks(spread(corpus, "doc_id"), tokenize_partition, schema)
