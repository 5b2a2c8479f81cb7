"""Tokenize batches of texts without allocating a Python object per token."""

import unicodedata
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillbook.llm.arrays import (
    lengths_to_offsets,
    hash_spans,
    hash_windows,
    places,
    sum_runs,
)
from tillbook.llm.packed import pack

SEPARATOR, LETTER, DIGIT, SYMBOL = range(4)

# Kana and CJK unified ideographs, which are written without spaces.
_UNSPACED_SCRIPTS = range(0x3040, 0xA000)


@dataclass(frozen=True)
class Tokens:
    """Tokens for a batch of texts. Each token is `data[start:end]`, and `counts` holds the token count per text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray

    @cached_property
    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)


@dataclass(frozen=True)
class Terms(Tokens):
    """Case-folded tokens, with the original casing preserved in `written`."""

    written: np.ndarray

    @property
    def is_number(self) -> np.ndarray:
        return _character_class_table()[self.data[self.starts]] == DIGIT

    @property
    def is_capitalised(self) -> np.ndarray:
        """Whether each term starts with an uppercase letter and does not end with one."""
        last = self.ends - 1
        return (self.written[self.starts] != self.data[self.starts]) & (
            self.written[last] == self.data[last]
        )


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the offsets that delimit each text."""
    binary = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets_buffer, data = binary.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def decode_texts(texts: pa.Array) -> list[str]:
    """Decode texts, converting nulls to empty strings and invalid UTF-8 to the replacement character."""
    return [
        (text or b"").decode(errors="replace")
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]


def split_words(texts: pa.Array) -> Tokens:
    """Lowercase ASCII letters and split texts on ASCII whitespace."""
    data, offsets = _lowercase_bytes(texts)
    is_space = (data == ord(" ")) | (data - ord("\t") <= ord("\r") - ord("\t"))
    boundaries = np.flatnonzero(np.diff(is_space, prepend=True))
    starts, ends = boundaries[0::2], boundaries[1::2]
    return Tokens(data, starts, ends, np.diff(np.searchsorted(starts, offsets)))


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in one flat array, along with the count per text."""
    words = split_words(texts)
    window_hashes = hash_windows(words.hashes, width)
    offsets = lengths_to_offsets(words.counts)
    short_texts = np.flatnonzero((words.counts > 0) & (words.counts < width))
    sets = [
        window_hashes[start : max(start, end - width + 1)]
        for start, end in zip(offsets, offsets[1:])
    ]
    for i, text_hash in zip(
        short_texts,
        hash_spans(words.hashes, offsets[short_texts], offsets[short_texts + 1]),
    ):
        sets[i] = np.array([text_hash])
    sizes = np.array([len(shingles) for shingles in sets])
    hashes = np.concatenate([np.sort(shingles) for shingles in sets])
    is_first_occurrence = (places(sizes) == 0) | (hashes != np.roll(hashes, 1))
    return hashes[is_first_occurrence], sum_runs(is_first_occurrence, sizes)


def split_letters(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return runs of lowercased ASCII letters and non-ASCII characters as bytes, along with the count per text."""
    data, offsets = _lowercase_bytes(texts)
    is_letter = (data >= 0x80) | (data - ord("a") <= ord("z") - ord("a"))
    boundaries = np.flatnonzero(np.diff(is_letter, prepend=False))
    starts, ends = boundaries[0::2], boundaries[1::2]
    return pack(data[is_letter], ends - starts), np.diff(
        np.searchsorted(starts, offsets)
    )


def split_terms(texts: Iterable[str]) -> Terms:
    """Split texts into words, numbers and single symbols, normalizing case and Unicode form and dropping punctuation.

    Numbers may contain periods and commas between digits. Symbols are currency signs, `%` and ideographs.
    """
    # Replace sharp s with "ss" so that it matches its uppercase form, SS.
    encoded = [
        f"{unicodedata.normalize('NFKC', text)} ".replace("ß", "ss").encode("utf-16-le")
        for text in texts
    ]
    code_units = np.frombuffer(b"".join(encoded), "<u2")
    classes = _character_class_table().take(code_units)
    between_digits = (
        np.flatnonzero((classes[:-2] == DIGIT) & (classes[2:] == DIGIT)) + 1
    )
    classes[
        between_digits[np.isin(code_units[between_digits], [ord("."), ord(",")])]
    ] = DIGIT
    boundaries = np.flatnonzero(
        (np.diff(classes, prepend=np.uint8(SEPARATOR)) != 0) | (classes == SYMBOL)
    )
    start_indices = np.flatnonzero(classes[boundaries] != SEPARATOR)
    starts = boundaries[start_indices]
    ends = boundaries[start_indices + 1]
    offsets = lengths_to_offsets(
        np.array([len(text) // 2 for text in encoded], np.int64)
    )
    return Terms(
        _casefold_table().take(code_units),
        starts,
        ends,
        np.diff(np.searchsorted(starts, offsets)),
        code_units,
    )


def _lowercase_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return `utf8_bytes` after lowercasing ASCII letters and appending a space to each text."""
    return utf8_bytes(
        pc.binary_join_element_wise(pc.ascii_lower(texts.cast(pa.string())), "", " ")
    )


@cache
def _character_class_table() -> np.ndarray:
    def classify(code_unit: int) -> int:
        category = unicodedata.category(chr(code_unit))
        if category == "Nd":
            return DIGIT
        if (
            category == "Sc"
            or chr(code_unit) == "%"
            or (category == "Lo" and code_unit in _UNSPACED_SCRIPTS)
        ):
            return SYMBOL
        return LETTER if category[0] in "LM" or category == "Cs" else SEPARATOR

    return np.array([classify(code_unit) for code_unit in range(2**16)], np.uint8)


@cache
def _casefold_table() -> np.ndarray:
    return np.array(
        [ord(chr(code_unit).casefold()[0]) for code_unit in range(2**16)], np.uint16
    )
