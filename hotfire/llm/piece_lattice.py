"""Streaming Viterbi search for the best segmentation of text into vocabulary pieces.

A unigram model scores a path by the sum of its pieces' log-probabilities. A BPE model has no such scores, but its
encoding is the only path on which every pair of adjacent pieces is the BPE encoding of their concatenation
(Berglund and van der Merwe, 2023). Disallowing all other transitions lets the same search find that path.
"""

from collections.abc import Iterable, Iterator, Mapping
from math import inf

# SentencePiece scores an out-of-vocabulary character this far below the lowest-scoring piece.
_UNKNOWN_PENALTY = 10.0
_MAX_CACHE_SIZE = 400_000


class _Window:
    """Matcher state: the longest suffix of the input read so far that could still be a prefix of a piece."""

    def __init__(
        self,
        text: str,
        endings: list[tuple[str, int, float, dict[str, bool]]],
        open_lengths: list[int],
    ):
        self.text = text
        # Pieces that end here, longest first, as (text, length, score, cache of allowed predecessors).
        self.endings = endings
        # Distances back to the boundaries where a later piece may start.
        self.open_lengths = open_lengths
        self.after: dict[str, _Window] = {}


class PieceLattice:
    """Segments text with a vocabulary of ``{piece: score}``. With ``merges``, scores are BPE merge priorities."""

    def __init__(self, scores: Mapping[str, float], merges: bool):
        self._scores, self._merges = scores, merges
        self._prefixes = {
            piece[:length] for piece in scores for length in range(1, len(piece) + 1)
        }
        self._longest = max(map(len, scores), default=1)
        self._unknown_score = min(scores.values(), default=0.0) - _UNKNOWN_PENALTY
        self._forget()

    def _forget(self) -> None:
        self._windows = {"": _Window("", [], [0])}
        self._allowed: dict[str, dict[str, bool]] = {}
        self._remembered = 0

    def _slide(self, window: _Window, character: str) -> _Window:
        text = window.text + character
        while len(text) > 1 and text not in self._prefixes:
            text = text[1:]
        if text not in self._windows:
            suffixes = [text[start:] for start in range(len(text))]
            pieces = [
                suffix
                for suffix in suffixes
                if suffix in self._scores or len(suffix) == 1
            ]
            endings = [
                (
                    piece,
                    len(piece),
                    self._score(piece),
                    self._allowed.setdefault(piece, {}),
                )
                for piece in pieces
            ]
            open_lengths = [
                0,
                *(len(suffix) for suffix in suffixes if suffix in self._prefixes),
            ]
            self._windows[text] = _Window(text, endings, open_lengths)
        self._remembered += 1
        window.after[character] = self._windows[text]
        return self._windows[text]

    def _score(self, piece: str) -> float:
        return 0.0 if self._merges else self._scores.get(piece, self._unknown_score)

    def _may_follow(self, previous: str, piece: str) -> bool:
        """Return whether BPE encodes ``previous + piece`` as these two pieces, merging leftmost first on ties."""
        self._remembered += 1
        symbols = list(previous + piece)
        while len(symbols) > 1:
            priorities = [
                self._scores.get(left + right, -inf)
                for left, right in zip(symbols, symbols[1:])
            ]
            if (max_priority := max(priorities)) == -inf:
                break
            merge_idx = priorities.index(max_priority)
            symbols[merge_idx : merge_idx + 2] = [
                symbols[merge_idx] + symbols[merge_idx + 1]
            ]
        return symbols == ([previous, piece] if previous else [piece])

    def segment(self, characters: Iterable[str]) -> Iterator[str]:
        """Yield the pieces on the best path. An out-of-vocabulary character is emitted as its own piece.

        Only the boundaries since the last flush are buffered. Whenever the buffer outgrows the longest piece, the
        surviving paths are backtracked, and everything before the boundary where they converge is emitted.
        """
        if self._remembered > _MAX_CACHE_SIZE:
            self._forget()
        merges = self._merges
        window = self._windows[""]
        flush_threshold = self._longest
        # For each buffered boundary, the best path's score and its last piece, whose length is the backpointer.
        path_scores, last_pieces = [0.0], [""]
        for character in characters:
            window = window.after.get(character) or self._slide(window, character)
            best_score, best_piece = -inf, character
            for piece, length, score, transition_cache in window.endings:
                if (path_score := path_scores[-length] + score) <= best_score:
                    continue
                if merges:
                    previous = last_pieces[-length]
                    if (is_allowed := transition_cache.get(previous)) is None:
                        is_allowed = transition_cache[previous] = self._may_follow(
                            previous, piece
                        )
                    if not is_allowed:
                        continue
                best_score, best_piece = path_score, piece
            path_scores.append(best_score)
            last_pieces.append(best_piece)
            if len(last_pieces) > flush_threshold:
                common_boundary = _last_common_boundary(
                    last_pieces, window.open_lengths
                )
                yield from _backtrack_path(last_pieces, common_boundary)
                del path_scores[:common_boundary], last_pieces[:common_boundary]
                flush_threshold = max(
                    self._longest, 2 * len(last_pieces) - self._longest
                )
        yield from _backtrack_path(last_pieces, len(last_pieces) - 1)


def _last_common_boundary(last_pieces: list[str], open_lengths: list[int]) -> int:
    """Return the latest boundary shared by all surviving paths."""
    boundaries = {len(last_pieces) - 1 - length for length in open_lengths}
    while len(boundaries) > 1:
        boundaries.remove(latest := max(boundaries))
        boundaries.add(latest - len(last_pieces[latest]))
    return boundaries.pop()


def _backtrack_path(last_pieces: list[str], boundary: int) -> list[str]:
    path = []
    while boundary:
        path.append(piece := last_pieces[boundary])
        boundary -= len(piece)
    return path[::-1]
