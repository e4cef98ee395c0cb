"""A double-array trie of phrases, built and walked with numpy.

A slot is a state.  The next state from ``s`` by code ``c`` is ``base[s] + c``, and it exists if ``check`` of that
slot is ``s``.  The first word of a phrase leads from the root by its own number; further words are spelled in
digits of four bits, so no state has more than sixteen next states and slots pack well.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

DIGIT_BITS = 4
#: States with more next states than this get slots of their own; gaps that fit so many are rare in a half-full table.
NARROW = 4
_FREE, _FIRST_WORD = -1, -2


@dataclass
class PhraseTrie:
    """``words`` holds the word symbols in ascending order; ``phrase`` is the phrase that ends at a slot, or -1."""

    words: np.ndarray
    digits: int
    base: np.ndarray
    check: np.ndarray
    phrase: np.ndarray

    def numbers(self, symbols: np.ndarray) -> np.ndarray:
        """The number of each word, -1 for words that no phrase holds."""
        if not len(self.words):
            return np.full(len(symbols), -1, np.int32)
        at = np.minimum(np.searchsorted(self.words, symbols), len(self.words) - 1).astype(np.int32)
        return np.where(self.words[at] == symbols, at, np.int32(-1))

    def matches(self, symbols: np.ndarray, pieces: np.ndarray, longest: int) -> list[np.ndarray]:
        """The phrases met at all places of the texts, for each length from 2 words to ``longest``.

        Every place starts a walk; all walks go on by one word at a time, within the piece they began in.
        """
        number = self.numbers(symbols)
        places = np.flatnonzero(number >= 0)
        states = number[places]
        found = []
        for length in range(2, longest + 1):
            inside = places + length - 1 < len(symbols)
            places, states = places[inside], states[inside]
            following = places + length - 1
            goes_on = (pieces[following] == pieces[places]) & (number[following] >= 0)
            places, states, word = places[goes_on], states[goes_on], number[following[goes_on]]
            for digit in range(self.digits):
                following = self.base[states] + ((word >> (DIGIT_BITS * digit)) & ((1 << DIGIT_BITS) - 1))
                exists = self.check[following] == states
                places, states, word = places[exists], following[exists], word[exists]
            ends = self.phrase[states]
            found.append(ends[ends >= 0])
        return found


def build(symbols: np.ndarray, bounds: np.ndarray) -> PhraseTrie:
    """The trie of distinct phrases; phrase ``p`` has the word symbols ``symbols[bounds[p]:bounds[p + 1]]``, two at least."""
    words, number = np.unique(symbols, return_inverse=True)
    digits = max(1, -(-int(len(words) - 1).bit_length() // DIGIT_BITS)) if len(words) else 1
    trie = PhraseTrie(words, digits, *(np.full(len(words) + (1 << DIGIT_BITS), _FREE, np.int32) for _ in range(3)))
    trie.check[: len(words)] = _FIRST_WORD
    lengths = np.diff(bounds)
    phrases = np.arange(len(lengths))
    states = number[bounds[:-1]].astype(np.int32)
    rng = np.random.default_rng(1)
    for length in range(2, int(lengths.max(initial=0)) + 1):
        longer = lengths[phrases] >= length
        phrases, states = phrases[longer], states[longer]
        word = number[bounds[phrases] + length - 1]
        for digit in range(digits):
            codes = (word >> (DIGIT_BITS * digit)) & ((1 << DIGIT_BITS) - 1)
            edges, edge_of = np.unique((states.astype(np.int64) << DIGIT_BITS) | codes, return_inverse=True)
            states = _place(trie, edges >> DIGIT_BITS, edges & ((1 << DIGIT_BITS) - 1), rng)[edge_of]
        ended = lengths[phrases] == length
        trie.phrase[states[ended]] = phrases[ended]
    trie.base[trie.base == _FREE] = 0
    return trie


def _place(trie: PhraseTrie, parents: np.ndarray, codes: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Find a base for each parent (ascending, one row per next state) and return the slots of the next states.

    Parents with many next states get new slots at the end of the table.  All others that still lack a base try a
    random one at once.  A base is taken if its slots are free and no other parent tried them too.  The table grows
    as long as it is over half full.
    """
    firsts = np.flatnonzero(np.diff(parents, prepend=-1))
    sizes = np.diff(np.append(firsts, len(parents)))
    owner = np.repeat(np.arange(len(firsts)), sizes)
    need = 2 * (np.count_nonzero(trie.check != _FREE) + len(parents)) + (1 << DIGIT_BITS)
    begin = need + need // 2 if need > len(trie.check) else len(trie.check)
    wide = sizes > NARROW
    more = np.full(begin + (np.count_nonzero(wide) << DIGIT_BITS) - len(trie.check), _FREE, np.int32)
    trie.base, trie.check, trie.phrase = (np.concatenate((a, more)) for a in (trie.base, trie.check, trie.phrase))
    placed = np.full(len(firsts), -1)
    placed[wide] = begin + (np.arange(np.count_nonzero(wide)) << DIGIT_BITS)
    own = wide[owner]
    trie.check[(placed[owner] + codes)[own]] = parents[own]
    tried = np.full(len(trie.check), -1)
    edges = np.flatnonzero(~own)
    while len(edges):
        group = np.cumsum(np.diff(owner[edges], prepend=-1) > 0) - 1
        guess = rng.integers(0, len(trie.check) - (1 << DIGIT_BITS), group[-1] + 1)[group]
        slots = guess + codes[edges]
        tried[slots] = group
        clash = (trie.check[slots] != _FREE) | (tried[slots] != group)
        done = np.bincount(group, clash)[group] == 0
        trie.check[slots[done]] = parents[edges[done]]
        placed[owner[edges[done]]] = guess[done]
        edges = edges[~done]
    trie.base[parents[firsts]] = placed
    return (placed[owner] + codes).astype(np.int32)
