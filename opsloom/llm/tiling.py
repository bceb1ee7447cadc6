"""Greedy string tiling with running Karp-Rabin matching (Wise 1993), for one pair of word sequences."""

import heapq
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import groupby

import numpy as np
from xxhash import xxh3_64_intdigest

WORD = re.compile(r"[^\W_]+")
BASE = 0x9E3779B97F4A7C15
INVERSE_BASE = pow(BASE, -1, 2**64)

Tile = tuple[int, int, int]


def words_of(text: str | None) -> list[str]:
    """Split text into case-folded alphanumeric words, so matching ignores case, punctuation and whitespace."""
    return WORD.findall(text.casefold()) if text else []


class RunningHash:
    """Karp-Rabin rolling hashes over a word sequence, for any window length."""

    def __init__(self, words: Sequence[str]):
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, map(str.encode, words)), np.uint64, len(words)
        )
        self._sums = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(
            word_hashes * np.full(len(words), BASE, np.uint64).cumprod(),
            out=self._sums[1:],
        )
        self._scales = np.full(len(words), INVERSE_BASE, np.uint64).cumprod()

    def windows(self, length: int) -> np.ndarray:
        sums = self._sums[length:] - self._sums[:-length]
        return (sums * self._scales[: len(sums)]).view(np.int64)


class _MarkedSequence:
    """A word sequence that marks the words already covered by tiles."""

    def __init__(self, words: Sequence[str]):
        self.words = words
        self.marked = np.zeros(len(words), bool)
        self._hashes = RunningHash(words)

    def free_windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions and hashes of the windows with no marked words."""
        marked_counts = np.concatenate([[0], np.cumsum(self.marked)])
        starts = np.flatnonzero(marked_counts[length:] == marked_counts[:-length])
        return starts, self._hashes.windows(length)[starts]

    def free_word(self, index: int) -> str | None:
        return (
            self.words[index]
            if 0 <= index < len(self.words) and not self.marked[index]
            else None
        )


def greedy_tiles(
    pattern: Sequence[str], text: Sequence[str], min_match: int
) -> list[Tile]:
    """Return non-overlapping tiles as ``(start in pattern, start in text, length)``, longest first.

    Ties are broken by earliest position in the pattern, then in the text. The search length is halved down to
    ``min_match``, so long matches are marked before the many short matches inside them are considered.
    """
    left = _MarkedSequence(pattern)
    right = _MarkedSequence(text)
    tiles = []
    search_length = len(pattern)
    while len(pattern) - left.marked.sum() >= min_match:
        search_length = max(search_length // 2, min_match)
        heap = [
            (-length, left_pos, right_pos)
            for left_pos, right_pos, length in _find_maximal_matches(
                left, right, search_length
            )
        ]
        heapq.heapify(heap)
        while heap and not left.marked.all():
            neg_length, left_pos, right_pos = heapq.heappop(heap)
            marks = (
                left.marked[left_pos : left_pos - neg_length],
                right.marked[right_pos : right_pos - neg_length],
            )
            overlap_mask = marks[0] | marks[1]
            if not overlap_mask.any():
                marks[0][:] = marks[1][:] = True
                tiles.append((left_pos, right_pos, -neg_length))
                continue
            for is_marked, offsets in groupby(
                range(len(overlap_mask)), overlap_mask.__getitem__
            ):
                run = list(offsets)
                if not is_marked and len(run) >= search_length:
                    heapq.heappush(
                        heap, (-len(run), left_pos + run[0], right_pos + run[0])
                    )
        if search_length == min_match:
            break
    return tiles


def _find_maximal_matches(
    left: _MarkedSequence, right: _MarkedSequence, search_length: int
) -> Iterator[Tile]:
    """Yield maximal unmarked matches of at least ``search_length`` words. Hash matches are verified word by word."""

    def words_match(left_pos: int, right_pos: int) -> bool:
        word = left.free_word(left_pos)
        return word is not None and word == right.free_word(right_pos)

    left_starts, left_hashes = left.free_windows(search_length)
    starts_by_hash = defaultdict(list)
    for start, window_hash in zip(left_starts.tolist(), left_hashes.tolist()):
        starts_by_hash[window_hash].append(start)
    right_starts, right_hashes = right.free_windows(search_length)
    hits = np.isin(right_hashes, left_hashes)
    for right_pos, window_hash in zip(
        right_starts[hits].tolist(), right_hashes[hits].tolist()
    ):
        for left_pos in starts_by_hash[window_hash]:
            if not words_match(left_pos - 1, right_pos - 1):
                length = 0
                while words_match(left_pos + length, right_pos + length):
                    length += 1
                if length >= search_length:
                    yield left_pos, right_pos, length
