"""Encode texts with two subword tokenizers and map their token IDs to bytes.

Tokenizer A is a byte-level BPE from the `tokenizers` library, and B is a SentencePiece model. B prepends a space to
each text, so A's input gets the same prefix. No special tokens are added, and special token strings in the input are
treated as plain text.

If neither tokenizer merges across a space that follows a visible character, texts are split into words at those
spaces and each word's tokens are cached per process. Otherwise, texts are encoded whole.
"""

import json
import os
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tillbook.llm.arrays import to_list_array, lengths_to_offsets, sum_runs
from tillbook.llm.packed import count_packed_records, pack, unpack
from tillbook.llm.tokens import decode_texts, utf8_bytes

# Sentinel in `TokenizerPair.identity` for a token that is missing from B's vocabulary.
NO_TOKEN = -1

# Byte-level BPE maps these bytes to the same code points, and the rest to consecutive code points from U+0100.
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# SentencePiece's whitespace marker.
_SPACE_MARK = "▁"
_WORDS_PER_CALL = 32
_MAX_CACHE_BYTES = 2**26


@dataclass(frozen=True)
class TokenizerFiles:
    """Contents of both tokenizer files, serialized with the job so executors do not need access to the paths."""

    byte_bpe: bytes
    pieces: bytes

    @classmethod
    def read(cls, byte_bpe_path: str | Path, sentencepiece_path: str | Path) -> Self:
        return cls(
            Path(byte_bpe_path).read_bytes(), Path(sentencepiece_path).read_bytes()
        )


@dataclass(frozen=True)
class EncodedTexts:
    """A dictionary-encoded batch of texts: `words` indexes the distinct words, and `lengths` counts words per text.

    `word_bytes` holds the byte lengths of the distinct words. `a_ids` and `b_ids` hold their concatenated token IDs.
    """

    lengths: np.ndarray
    words: np.ndarray
    word_bytes: np.ndarray
    a_ids: np.ndarray
    b_ids: np.ndarray


class TokenizerPair:
    """A loaded byte-level BPE tokenizer (A) and SentencePiece tokenizer (B).

    Attributes:
        a_bytes: The bytes of each token in A, indexed by ID.
        b_bytes: The bytes of each token in B, indexed by ID.
        identity: Maps each ID in A to the ID in B with the same bytes, preferring a regular piece to a byte fallback.
        dtype: An integer type wide enough for every token ID.
    """

    def __init__(self, files: TokenizerFiles) -> None:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._a = Tokenizer.from_buffer(files.byte_bpe)
        self._b = SentencePieceProcessor(model_proto=files.pieces)
        self._a.encode_special_tokens = True
        self._a.no_truncation()
        self._a.no_padding()
        a_bytes = _decode_byte_level_vocab(self._a)
        b_bytes = _decode_sentencepiece_vocab(self._b)
        self.a_bytes = pa.array(a_bytes, pa.binary())
        self.b_bytes = pa.array(b_bytes, pa.binary())
        fallbacks_first = sorted(range(len(b_bytes)), key=self._b.is_byte, reverse=True)
        bytes_to_b_id = {b_bytes[token_id]: token_id for token_id in fallbacks_first}
        self.identity = np.array(
            [bytes_to_b_id.get(token, NO_TOKEN) for token in a_bytes]
        )
        self.dtype = np.min_scalar_type(max(len(a_bytes), len(b_bytes)))
        b_merges_words = any(b" " in token.lstrip(b" ") for token in b_bytes)
        self._cuts_words = _splits_at_spaces(files.byte_bpe) and not b_merges_words
        self._remembered = pa.table(
            dict.fromkeys(["word", "a_ids", "b_ids"], pa.array([], pa.binary()))
        )

    @staticmethod
    @lru_cache(maxsize=2)
    def of(files: TokenizerFiles) -> "TokenizerPair":
        """Return the tokenizer pair for `files`, cached per process."""
        return TokenizerPair(files)

    def encode(self, texts: pa.Array) -> EncodedTexts:
        """Encode texts. A text yields no words if it is null, empty or fails to round-trip through either tokenizer."""
        texts = texts.cast(pa.string())
        data, offsets = utf8_bytes(
            pc.binary_join_element_wise(
                pc.if_else(pc.equal(texts, ""), "", " "), texts, ""
            )
        )
        starts = self._word_starts(data, offsets)
        words = pack(data, np.diff(starts, append=len(data))).dictionary_encode()
        encoded = self._look_up(words.dictionary)
        word_bytes = count_packed_records(encoded["word"], np.uint8) * (
            count_packed_records(encoded["a_ids"], self.dtype) > 0
        )
        word_ids = words.indices.to_numpy()
        lengths = np.diff(np.searchsorted(starts, offsets))
        is_lossless = sum_runs(word_bytes[word_ids] == 0, lengths) == 0
        token_ids = (
            unpack(encoded[column], self.dtype) for column in ("a_ids", "b_ids")
        )
        return EncodedTexts(
            lengths * is_lossless,
            word_ids[np.repeat(is_lossless, lengths)],
            word_bytes,
            *token_ids
        )

    def _word_starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        is_start = np.zeros(len(data) + 1, bool)
        if self._cuts_words:
            spaces = np.flatnonzero(data == ord(" "))
            is_start[spaces[_follows_visible(data, spaces)]] = True
            # Do not split off a trailing space: B would get empty input and emit no token for it.
            is_start[offsets[1:] - 1] = False
        is_start[offsets] = True
        return np.flatnonzero(is_start[:-1])

    def _look_up(self, words: pa.Array) -> pa.Table:
        """Return packed `a_ids` and `b_ids` for distinct words. If the cache is full, evict all other words."""
        cached = self._remembered
        result = cached.filter(pc.is_in(cached["word"], words))
        misses = words.filter(
            pc.invert(pc.is_in(words, result["word"].combine_chunks()))
        )
        if len(misses):
            encoded = self._encode_words(
                misses, _WORDS_PER_CALL if self._cuts_words else 1
            )
            result, cached = (
                pa.concat_tables([table, encoded]) for table in (result, cached)
            )
        self._remembered = cached if cached.nbytes < _MAX_CACHE_BYTES else result
        return result.take(pc.index_in(words, result["word"].combine_chunks()))

    def _encode_words(self, words: pa.Array, chunk_size: int) -> pa.Table:
        """Encode words in chunks, without preserving order. Words that do not round-trip exactly get no IDs."""
        data = unpack(words, np.uint8)
        word_bytes = count_packed_records(words, np.uint8)
        continues = _follows_visible(data, lengths_to_offsets(word_bytes)[:-1]) & (
            np.arange(len(words)) % chunk_size > 0
        )
        words_per_chunk = np.diff(np.flatnonzero(~continues), append=len(words))
        chunks = pack(data, sum_runs(word_bytes, words_per_chunk))
        texts = decode_texts(chunks)
        list_type = pa.list_(pa.from_numpy_dtype(self.dtype))
        a_ids = [
            self._a.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts
        ]
        b_ids = self._b.encode([text[1:] for text in texts], num_threads=1)
        encodings = [
            (pa.array(a_ids, list_type), self.a_bytes),
            (pa.array(b_ids, list_type), self.b_bytes),
        ]
        decoded = (
            to_list_array(vocab.take(ids.values), ids.value_lengths().to_numpy())
            for ids, vocab in encodings
        )
        is_lossless = pc.and_(
            *(
                pc.equal(pc.binary_join(token_bytes, b""), chunks)
                for token_bytes in decoded
            )
        )

        is_encoded = np.repeat(
            is_lossless.to_numpy(zero_copy_only=False), words_per_chunk
        )
        columns = [words]
        offsets = lengths_to_offsets(word_bytes * is_encoded)
        for ids, vocab in encodings:
            ids = ids.filter(is_lossless).flatten().to_numpy()
            ends = np.cumsum(count_packed_records(vocab, np.uint8)[ids])
            columns.append(
                pack(ids, np.diff(np.searchsorted(ends, offsets, side="right")))
            )
        encoded = pa.table(columns, self._remembered.column_names)
        if chunk_size == 1 or is_encoded.all():
            return encoded
        return pa.concat_tables(
            [
                encoded.filter(is_encoded),
                self._encode_words(words.filter(~is_encoded), 1),
            ]
        )


def _follows_visible(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Check conservatively that the character before each position is neither whitespace nor `_SPACE_MARK`.

    In UTF-8, the marker and all non-ASCII whitespace have a leading byte of C2, E1, E2 or E3.
    """
    last, second_last, third_last = (
        data[np.maximum(positions - offset, 0)] for offset in (1, 2, 3)
    )
    return (
        (last > ord(" "))
        & (second_last != 0xC2)
        & ((third_last < 0xE1) | (third_last > 0xE3))
    )


def _splits_at_spaces(tokenizer_json: bytes) -> bool:
    config = json.loads(tokenizer_json)
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_plain = config["normalizer"] is None and all(
        token["special"] for token in config["added_tokens"]
    )
    return (
        is_plain
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
    )


def _decode_byte_level_vocab(tokenizer: Tokenizer) -> list[bytes]:
    remapped_bytes = sorted(set(range(256)).difference(_VISIBLE_BYTES))
    code_point_to_byte = {0x100 + i: byte for i, byte in enumerate(remapped_bytes)}
    tokens = (
        tokenizer.id_to_token(token_id) or ""
        for token_id in range(tokenizer.get_vocab_size())
    )
    return [
        token.translate(code_point_to_byte).encode("latin-1", errors="replace")
        for token in tokens
    ]


def _decode_sentencepiece_vocab(model: SentencePieceProcessor) -> list[bytes]:
    def decode_piece(token_id: int) -> bytes:
        piece = model.id_to_piece(token_id)
        return (
            bytes.fromhex(piece[3:-1])
            if model.is_byte(token_id)
            else piece.replace(_SPACE_MARK, " ").encode()
        )

    return list(map(decode_piece, range(model.get_piece_size())))
