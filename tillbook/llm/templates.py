"""Convert texts to templates with typed slots for numbers, units and names, and hash their sliding windows."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from typing import Self

import numpy as np

from tillbook.llm.arrays import (
    HashIndex,
    lengths_to_offsets,
    random_constants,
    hash_spans,
    hash_windows,
)
from tillbook.llm.tokens import Terms, split_terms
from tillbook.llm.wordlists import NUMBER_WORDS, STOP_WORDS, UNITS

WORD, FUNCTION_WORD, NUMBER, UNIT, NAME = range(5)

# Shorter windows do not use slots, because their templates would match almost any text.
MIN_TEMPLATE_TERMS = 4

_PLACEHOLDERS = random_constants(5, seed=3)
# Separators allowed within a multi-term name or number, and the words after which "and" can continue a number.
_JOINERS = np.array(list(map(ord, " -‐'’/")))
_SCALE_WORDS = ("hundred", "thousand", "million", "billion")


@dataclass(frozen=True)
class Templates:
    """A batch of texts as a flat sequence of elements, each a word or a slot.

    Attributes:
        values: The content hash of each element.
        kinds: The kind of each element.
        counts: The number of elements in each text.
        first_terms: The index of each element's first term, followed by the total term count.
    """

    values: np.ndarray
    kinds: np.ndarray
    counts: np.ndarray
    first_terms: np.ndarray

    @classmethod
    def readings(cls, texts: Sequence[str]) -> tuple[Self, Self]:
        """Build two template variants: one with an element per term, and one with multi-term names and numbers merged.

        The first is robust to punctuation changes, and the second lets "John Smith" fill the same slot as "Tom". Names
        are capitalised words other than function words, so a term's kind does not depend on its position in a sentence.
        """
        terms = split_terms(texts)
        kinds = np.where(
            terms.is_number, NUMBER, np.where(terms.is_capitalised, NAME, WORD)
        )
        index, wordlist_kinds = _listed_words()
        matches = index.find(terms.hashes)
        kinds = np.where(matches >= 0, wordlist_kinds[matches], kinds).astype(np.uint8)

        offsets = np.flatnonzero(np.append(~_continues_slot(terms, kinds), True))
        values = terms.hashes[offsets[:-1]]
        multi_term = np.flatnonzero(np.diff(offsets) > 1)
        values[multi_term] = hash_spans(
            terms.hashes, offsets[multi_term], offsets[multi_term + 1]
        )
        merged = cls(
            values,
            kinds[offsets[:-1]],
            np.diff(np.searchsorted(offsets, lengths_to_offsets(terms.counts))),
            offsets,
        )
        return cls(terms.hashes, kinds, terms.counts, np.arange(len(kinds) + 1)), merged

    @property
    def is_slot(self) -> np.ndarray:
        return self.kinds >= NUMBER

    def window_keys(self, width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield window start indices and hashes, first with numbers and units masked, then with names masked too.

        The first form is robust to case changes, which break name detection. A window that is mostly slots would match
        unrelated text, so it keeps its literal values. Windows may cross text boundaries: see `locate`.
        """
        if width < MIN_TEMPLATE_TERMS:
            yield self._narrow_keys(width)
            return
        masked_values = np.where(self.is_slot, _PLACEHOLDERS[self.kinds], self.values)
        is_name = self.kinds == NAME
        n_slots, n_names = (
            _window_sums(mask, width) for mask in (self.is_slot, is_name)
        )
        keys = hash_windows(np.where(is_name, self.values, masked_values), width)
        yield np.arange(len(keys)), np.where(
            2 * (n_slots - n_names) <= width, keys, hash_windows(self.values, width)
        )
        starts = np.flatnonzero((n_names > 0) & (2 * n_slots <= width))
        yield starts, hash_windows(masked_values, width)[starts]

    def locate(self, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and the position within that text for each element index in `starts`."""
        offsets = lengths_to_offsets(self.counts)
        text_indices = np.searchsorted(offsets, starts, side="right") - 1
        return text_indices, starts - offsets[text_indices]

    def _narrow_keys(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return starts and hashes of short windows that have at least two non-function words or span a whole text."""
        is_distinctive = _window_sums(self.kinds != FUNCTION_WORD, width) >= 2
        is_distinctive[lengths_to_offsets(self.counts)[:-1][self.counts == width]] = (
            True
        )
        starts = np.flatnonzero(is_distinctive)
        return starts, hash_windows(self.values, width)[starts]


def _continues_slot(terms: Terms, kinds: np.ndarray) -> np.ndarray:
    """Return whether each term belongs to the same name or number as the previous term."""
    and_hash, *scale_hashes = split_terms(["and", *_SCALE_WORDS]).hashes
    kinds = kinds.copy()
    and_indices = np.flatnonzero(terms.hashes[1:-1] == and_hash) + 1
    kinds[
        and_indices[
            np.isin(terms.hashes[and_indices - 1], scale_hashes)
            & (kinds[and_indices + 1] == NUMBER)
        ]
    ] = NUMBER
    candidates = (
        np.flatnonzero(
            (kinds[1:] == kinds[:-1]) & ((kinds[1:] == NUMBER) | (kinds[1:] == NAME))
        )
        + 1
    )
    prev_ends = terms.ends[candidates - 1]
    continues = np.zeros(len(kinds) + 1, bool)
    continues[
        candidates[
            (terms.starts[candidates] == prev_ends + 1)
            & np.isin(terms.written[prev_ends], _JOINERS)
        ]
    ] = True
    continues[lengths_to_offsets(terms.counts)] = False
    return continues[:-1]


def _window_sums(mask: np.ndarray, width: int) -> np.ndarray:
    prefix_sums = lengths_to_offsets(mask)
    return prefix_sums[width:] - prefix_sums[:-width]


@cache
def _listed_words() -> tuple[HashIndex, np.ndarray]:
    wordlists = {FUNCTION_WORD: STOP_WORDS, NUMBER: NUMBER_WORDS, UNIT: UNITS}
    kind_by_word = {word: kind for kind, words in wordlists.items() for word in words}
    return HashIndex(split_terms(kind_by_word).hashes), np.array(
        list(kind_by_word.values())
    )
