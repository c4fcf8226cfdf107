"""Segments batches of words into pieces with a vectorized Viterbi search in numpy.

A unigram model selects the path with the highest total score. A BPE model's scores only rank its
merges, and it selects the unique path in which no two adjacent pieces would have been merged
(Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). The same search finds that path
once all other transitions are masked out.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from math import inf

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tripline.llm.tasks import (
    HASH_MULTIPLIER,
    SortedKeys,
    code_points,
    groups,
    hash_slots,
    tile_slices,
)

NO_PIECE = -1

_PAIR_SLOTS = 2**20
_WORD_BATCH_SIZE = 4096
# Long words are searched in sliding windows. The minimum word length, window stride and window
# overlap are given in multiples of the longest piece length.
_LONG_WORD, _STRIDE, _LOOKAHEAD = 64, 16, 4


class MergeOrder:
    """Determines which pairs of pieces can be adjacent in a BPE tokenization.

    As a piece is merged from its characters, the symbol at each end grows in phases. For each phase
    the tables store that symbol, and the highest rank merged inside the piece up to the end of the
    phase. The two symbols at a piece boundary are merged if their merge precedes both such ranks.
    """

    def __init__(self, ids: Mapping[str, int], scores: np.ndarray):
        ranks = {piece: -float(scores[piece_id]) for piece, piece_id in ids.items()}
        shape = (2, len(scores), max(map(len, ids), default=1))
        self._symbols = np.full(shape, np.arange(len(scores))[:, None], np.int32)
        self._deadlines = np.full(shape, inf, np.float32)
        self.reachable = {}
        for piece, piece_id in ids.items():
            if (ends := _trace_merge_phases(piece, ranks)) and all(
                character in ids for character in piece
            ):
                self.reachable[piece] = piece_id
                for side, phases in enumerate(ends):
                    for phase, (symbol, max_rank) in enumerate(phases):
                        self._symbols[side, piece_id, phase] = ids[symbol]
                        self._deadlines[side, piece_id, phase] = max_rank
        merges = sorted(
            (ids[piece[:split]] << 31 | ids[piece[split:]], rank)
            for piece, rank in ranks.items()
            for split in range(1, len(piece))
            if piece[:split] in ids and piece[split:] in ids
        )
        self._merges = SortedKeys.of(np.array([pair for pair, _ in merges], np.uint64))
        self._ranks = np.array([rank for _, rank in merges])
        self._answers = None

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check whether each left piece can directly precede its right one. Results are cached."""
        if self._answers is None:
            self._answers = np.full(_PAIR_SLOTS, -1, np.int64)
        pairs = left.astype(np.int64) << 31 | right
        slots = hash_slots(pairs.view(np.uint64), _PAIR_SLOTS)
        entries = self._answers[slots]
        if len(misses := np.flatnonzero(entries >> 1 != pairs)):
            entries[misses] = pairs[misses] << 1 | self._replay(
                left[misses], right[misses]
            )
            self._answers[slots[misses]] = entries[misses]
        return (entries & 1).astype(bool)

    def _replay(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        is_compatible = np.ones(len(left), bool)
        pending = np.arange(len(left))
        tail = np.ravel_multi_index((1, left, 0), self._symbols.shape)
        head = np.ravel_multi_index((0, right, 0), self._symbols.shape)
        while len(pending):
            pairs = self._symbols.take(tail).astype(
                np.int64
            ) << 31 | self._symbols.take(head)
            matched, merges = self._merges.find(pairs.view(np.uint64))
            rank = np.full(len(pending), inf)
            rank[matched] = self._ranks[merges]
            left_rank = self._deadlines.take(tail)
            right_rank = self._deadlines.take(head)
            # Rank ties go to the leftmost merge.
            merged = (rank < left_rank) & (rank <= right_rank)
            is_compatible[pending[merged]] = False
            active = np.flatnonzero(~merged & (np.minimum(left_rank, right_rank) < inf))
            pending = pending[active]
            advance_left = (left_rank <= right_rank)[active]
            tail = tail[active] + advance_left
            head = head[active] + ~advance_left
        return is_compatible


def _trace_merge_phases(
    piece: str, ranks: Mapping[str, float]
) -> tuple[list, list] | None:
    """Return the merge phases of a piece's first and last symbol, or None if it is unreachable."""
    symbols = list(piece)
    phases = ([], [])
    max_ranks = [-inf, -inf]
    while len(symbols) > 1:
        rank, i = min(
            (ranks.get(a + b, inf), i) for i, (a, b) in enumerate(pairwise(symbols))
        )
        if rank == inf:
            return None
        for side, edge in enumerate((0, len(symbols) - 2)):
            max_ranks[side] = max(max_ranks[side], rank)
            if i == edge:
                phases[side].append((symbols[i + side], max_ranks[side]))
                max_ranks[side] = -inf
        symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
    return phases


@dataclass(frozen=True)
class Lattice:
    """A vocabulary indexed for Viterbi search. Pieces are keyed by 64-bit hashes of their text."""

    keys: SortedKeys
    key_ids: np.ndarray
    scores: np.ndarray
    longest: int
    unknown_id: int
    joinable: np.ndarray
    merge_order: MergeOrder | None

    @classmethod
    def of(
        cls, ids: Mapping[str, int], scores: np.ndarray, unknown_id: int, is_bpe: bool
    ) -> "Lattice":
        """Build a lattice from the pieces in ``ids``. ``scores`` covers every id in the model."""
        merge_order = MergeOrder(ids, scores) if is_bpe else None
        pieces = list(merge_order.reachable if merge_order else ids)
        hashes = np.zeros(len(pieces), np.uint64)
        joinable = np.zeros(_PAIR_SLOTS, bool)
        for length, indices in groups(np.array([len(piece) for piece in pieces])):
            codes = code_points("".join(pieces[i] for i in indices)).reshape(-1, length)
            hashes[indices] = _hash_rows(codes)
            joinable[_pair_slots(codes[:, :-1], codes[:, 1:])] = True
        order = np.argsort(hashes)
        key_ids = np.array([ids[piece] for piece in pieces], np.int32)[order]
        longest = max(map(len, pieces), default=1)
        keys = SortedKeys.of(hashes[order])
        return cls(keys, key_ids, scores, longest, unknown_id, joinable, merge_order)

    def word_breaks(self, codes: np.ndarray) -> np.ndarray:
        """Return a mask over adjacent character pairs, true only if no piece contains the pair."""
        return ~self.joinable[_pair_slots(codes[:-1], codes[1:])]

    def segment(self, codes: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
        """Return the id of the piece that ends at each character of the texts, or ``NO_PIECE``.

        Texts are split into words at boundaries that no piece can span. Words are deduplicated and
        searched in batches of equal length.
        """
        is_start = np.append(True, self.word_breaks(codes))
        is_start[text_starts] = True
        starts = np.flatnonzero(is_start)
        piece_ids = np.empty(len(codes), np.int32)
        lengths = np.diff(starts, append=len(codes))
        # Downcast because narrow integer types are radix-sorted in linear time.
        for length, indices in groups(
            lengths.astype(np.min_scalar_type(lengths.max()))
        ):
            words = sliding_window_view(codes, length)[starts[indices]]
            use_windows = len(words) <= min(
                length // self.longest // _LONG_WORD, self.longest
            )
            if self.merge_order and use_windows:
                paths = [self._chained_path(word) for word in words]
            else:
                paths = self._distinct_paths(words)
            sliding_window_view(piece_ids, length, writeable=True)[starts[indices]] = (
                paths
            )
        return piece_ids

    def _distinct_paths(self, words: np.ndarray) -> np.ndarray:
        """Return paths for any number of equal-length words, searching each distinct word once."""
        words, inverse = _deduplicate_rows(words)
        paths = [
            self._best_paths(words[tile])
            for tile in tile_slices(len(words), _WORD_BATCH_SIZE)
        ]
        return np.concatenate(paths)[inverse]

    def _chained_path(self, word: np.ndarray) -> np.ndarray:
        """Find the BPE path of one long word by batching its windows like equal-length words.

        Each window is searched from every possible piece start offset, and its path is picked up
        where the previous one ended. BPE has exactly one path with no mergeable pair, which is used
        to validate the result. If validation fails, fall back to searching the whole word.
        """
        stride = _STRIDE * self.longest
        windows = sliding_window_view(word, stride + _LOOKAHEAD * self.longest)
        anchors = np.arange(0, len(windows) - self.longest, stride)
        path, pos = np.empty(len(word), np.int32), 0
        for tile in tile_slices(len(anchors), _WORD_BATCH_SIZE // self.longest):
            starts = anchors[tile, None] + np.arange(self.longest)
            window_paths = self._distinct_paths(windows[starts.ravel()]).reshape(
                *starts.shape, -1
            )
            for anchor, paths_by_offset in zip(anchors[tile], window_paths):
                subpath = paths_by_offset[pos - anchor]
                length = anchor + stride - pos
                length += (subpath[length - 1 :] != NO_PIECE).argmax()
                path[pos : pos + length] = subpath[:length]
                pos += length
        path[pos:] = self._best_paths(word[None, pos:])[0]
        ids = path[path != NO_PIECE]
        is_valid = self.merge_order.stay_apart(ids[:-1], ids[1:]).all()
        return path if is_valid else self._best_paths(word[None])[0]

    def _best_paths(self, words: np.ndarray) -> np.ndarray:
        """Run the Viterbi algorithm on a batch of equal-length words, one character at a time."""
        n_words, length = words.shape
        columns = np.arange(n_words)
        best = np.zeros((length + 1, n_words))
        last_piece = np.full((length + 1, n_words), self.unknown_id, np.int32)
        backpointers = np.zeros((length + 1, n_words), np.int32)
        hashes = np.zeros((length, n_words), np.uint64)
        for end, characters in enumerate(words.T, 1):
            # One row per possible start position of a piece that ends here.
            starts = slice(max(end - self.longest, 0), end)
            hashes[starts] = _extend_hashes(hashes[starts], characters)
            matched, key_indices = self.keys.find(hashes[starts].ravel())
            pieces = np.full((end - starts.start, n_words), NO_PIECE, np.int32)
            pieces[-1] = self.unknown_id
            pieces.ravel()[matched] = self.key_ids[key_indices]
            edges = np.flatnonzero(pieces != NO_PIECE)
            if self.merge_order:
                prev_pieces = last_piece[starts].ravel()[edges]
                edges = edges[
                    self.merge_order.stay_apart(prev_pieces, pieces.ravel()[edges])
                ]
            totals = np.full(pieces.shape, -inf)
            totals.ravel()[edges] = (
                best[starts].ravel()[edges] + self.scores[pieces.ravel()[edges]]
            )
            best_row = totals.argmax(axis=0)
            best[end], last_piece[end] = (
                totals[best_row, columns],
                pieces[best_row, columns],
            )
            backpointers[end] = starts.start + best_row

        paths = np.full(words.shape, NO_PIECE, np.int32)
        ends = np.full(n_words, length)
        while len(columns):
            paths[columns, ends - 1] = last_piece[ends, columns]
            ends = backpointers[ends, columns]
            columns, ends = columns[ends > 0], ends[ends > 0]
        return paths


def _extend_hashes(hashes: np.ndarray, characters: np.ndarray) -> np.ndarray:
    """Extend each rolling hash by one character."""
    return (hashes + (characters + np.uint64(1))) * HASH_MULTIPLIER


def _hash_rows(words: np.ndarray) -> np.ndarray:
    return reduce(_extend_hashes, words.T, np.zeros(len(words), np.uint64))


def _pair_slots(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return (first * np.uint32(1031) + second) % np.uint32(_PAIR_SLOTS)


def _deduplicate_rows(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct words and inverse indices. On a hash collision, keep all words."""
    unique_hashes, inverse = np.unique(_hash_rows(words), return_inverse=True)
    representatives = np.empty(len(unique_hashes), np.intp)
    representatives[inverse] = np.arange(len(words))
    if np.array_equal(words[representatives[inverse]], words):
        return words[representatives], inverse
    return words, np.arange(len(words))
