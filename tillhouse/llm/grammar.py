"""Re-Pair compression of one shard of token ids (Larsson and Moffat), with random access."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tillhouse.llm.arrays import mix64, factorize, lengths_to_offsets

# A rule is stored as three integers, so it only saves space if used at least four times.
MIN_USES = 4
# Stop after the first pass that shrinks the sequence by no more than this fraction.
MIN_GAIN = 0.005


class Grammar(NamedTuple):
    """A compressed ``sequence`` of symbols and the rules that expand it to token ids.

    Symbols below ``first_rule`` are terminals (token ids). The symbol ``first_rule + r`` expands to
    ``left[r]`` followed by ``right[r]``, for a total of ``lengths[r]`` token ids.
    """

    first_rule: int
    left: np.ndarray
    right: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    def expand(self, start: int, end: int) -> np.ndarray:
        """Decode the token ids in ``[start, end)``, expanding only symbols that overlap it."""
        sizes = np.concatenate([np.ones(self.first_rule, np.int32), self.lengths])
        offsets = lengths_to_offsets(sizes[self.sequence])
        is_full_range = start == 0 and end == offsets[-1]
        symbols = self.sequence
        positions = offsets[:-1] - start
        ids = np.empty(end - start, np.int32)
        while len(symbols):
            if not is_full_range:
                overlaps = (positions < len(ids)) & (positions + sizes[symbols] > 0)
                symbols = symbols[overlaps]
                positions = positions[overlaps]
            is_rule = symbols >= self.first_rule
            terminal_idx = np.flatnonzero(~is_rule)
            nonterminal_idx = np.flatnonzero(is_rule)
            ids[positions[terminal_idx]] = symbols[terminal_idx]
            rules = symbols[nonterminal_idx] - self.first_rule
            positions = positions[nonterminal_idx]
            left = self.left[rules]
            symbols = np.concatenate([left, self.right[rules]])
            positions = np.concatenate([positions, positions + sizes[left]])
        return ids


def compress(ids: np.ndarray) -> Grammar:
    """Replace frequent adjacent pairs with new symbols until a pass saves at most ``MIN_GAIN``.

    Classic Re-Pair creates one rule at a time. Here each pass creates many: an occurrence is
    selected if its pair is more frequent than both overlapping pairs, and replaced if that pair is
    selected at least ``MIN_USES`` times.
    """
    sequence = ids.astype(np.int32)
    first_rule = int(sequence.max(initial=0)) + 1
    sizes, rules = np.ones(first_rule, np.int32), []
    while True:
        starts, rule_ids, pairs = _choose_pairs(sequence)
        sequence[starts] = len(sizes) + rule_ids
        rules.append(pairs)
        sizes = np.concatenate([sizes, sizes[pairs].sum(axis=0, dtype=np.int32)])
        keep_mask = np.ones(len(sequence), bool)
        keep_mask[starts + 1] = False
        sequence = sequence.take(np.flatnonzero(keep_mask))
        if len(starts) <= MIN_GAIN * len(sequence):
            left, right = np.concatenate(rules, axis=1)
            return Grammar(first_rule, left, right, sizes[first_rule:], sequence)


def _choose_pairs(sequence: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the positions to replace, their rule ids, and each rule's left and right symbols.

    Pair counts are exact. Ties are broken by a hash of the pair.
    """
    pairs, codes = factorize(sequence[:-1].astype(np.int64) << 32 | sequence[1:])
    codes = codes.astype(np.intp)
    priorities = (np.bincount(codes) << 32 | (mix64(pairs) >> 32).view(np.int64)).take(
        codes
    )
    starts = np.flatnonzero(
        _select_non_overlapping(priorities) & (priorities >= MIN_USES << 32)
    )
    selected_codes = codes.take(starts)
    is_new_rule = np.bincount(selected_codes, minlength=len(pairs)) >= MIN_USES
    replace_idx = np.flatnonzero(is_new_rule.take(selected_codes))
    rule_ids = (np.cumsum(is_new_rule) - 1).take(selected_codes.take(replace_idx))
    return (
        starts.take(replace_idx),
        rule_ids,
        np.stack(np.divmod(pairs[is_new_rule], 2**32)).astype(np.int32),
    )


def _select_non_overlapping(priorities: np.ndarray) -> np.ndarray:
    """Return a mask of local priority maxima, taking every other pair in a run of one symbol."""
    is_selected = np.ones(len(priorities), bool)
    is_selected[1:] = priorities[1:] >= priorities[:-1]
    is_selected[:-1] &= priorities[:-1] >= priorities[1:]
    repeat_idx = np.flatnonzero(priorities[1:] == priorities[:-1]) + 1
    first_repeat_idx = np.maximum.accumulate(
        np.where(np.diff(repeat_idx, prepend=-1) > 1, repeat_idx, 0)
    )
    is_selected[repeat_idx[(repeat_idx - first_repeat_idx) % 2 == 0]] = False
    return is_selected
