"""Byte-pair merging as its definition states it, and the test whether two tokens can stand side by side."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from leadscope.llm.common import Memo

RankOf = Callable[[str, str], int | None]


def merge_all(symbols: Iterable[str], rank_of: RankOf) -> tuple[list[str], tuple[str, str] | None]:
    """Join the adjacent pair of the lowest rank, the leftmost of equals, until no pair has a rank.

    Returns the tokens and the pair joined last.
    """
    parts, joined = list(symbols), None
    while len(parts) > 1:
        best, at = None, 0
        for i in range(len(parts) - 1):
            rank = rank_of(parts[i], parts[i + 1])
            if rank is not None and (best is None or rank < best):
                best, at = rank, i
        if best is None:
            break
        joined = parts[at], parts[at + 1]
        parts[at:at + 2] = [parts[at] + parts[at + 1]]
    return parts, joined


class Neighbours:
    """Whether merging the characters of two tokens gives these two tokens again.

    A sequence of tokens is the encoding of its text exactly when every
    adjacent pair passes, which is what lets an encoder work from left to
    right instead of merging the whole text.

    ``made`` has the pair that each token of several characters is merged
    from.  Merges of the two tokens are undone from the last to the first.
    The pair fails if the parts that then meet would have been joined before
    the merge just undone: by a lower rank, or by an equal one further left.
    """

    def __init__(self, rank_of: RankOf, made: dict[str, tuple[str, str]]):
        self.rank_of = rank_of
        self.made = {token: (*pair, rank_of(*pair)) for token, pair in made.items()}
        self.fits = Memo(self._re_merge, 1_000_000)

    def _re_merge(self, pair: tuple[str, str]) -> bool:
        left, right = pair
        single = ("", "", -1)
        before = None
        while True:
            rank = self.rank_of(left, right)
            if rank is not None and (before is None or rank < before):
                return False
            _, left_end, of_left = self.made.get(left, single)
            right_start, _, of_right = self.made.get(right, single)
            if of_left < 0 and of_right < 0:
                return True
            if of_left > of_right:
                left, before = left_end, of_left
            else:
                right, before = right_start, of_right + 1
