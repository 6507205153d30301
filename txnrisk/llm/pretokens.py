"""Pre-tokenise text by scanning overlapping chunks independently.

Split patterns have no lookbehind, so two scans that share a pre-token boundary agree from that
point on. A chunk may start mid-word and produce incorrect pre-tokens at first, but its scan is
correct from the first boundary it shares with the previous scan.
"""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import regex

# Maximum number of characters the pattern may read past a pre-token to determine where it ends.
_LOOKAHEAD = 4


@dataclass(frozen=True)
class PreTokeniser:
    """Regex pre-tokeniser that scans long texts in chunks. The pattern must match every character.

    ``unassigned`` is a regex class of characters to treat as neither letters nor numbers.
    """

    pattern: str
    unassigned: str
    chunk_chars: int
    overlap_chars: int

    def chunks(self, text: str) -> Iterator[tuple[int, str]]:
        """Yield each chunk's start offset and text, including its overlap with the next chunk."""
        for start in range(0, len(text), self.chunk_chars):
            yield start, text[start : start + self.chunk_chars + self.overlap_chars]

    def scan_chunk(self, chunk: str) -> np.ndarray:
        """Return a chunk's pre-token lengths, excluding any that subsequent text could change."""
        lengths = self._lengths(chunk)
        return lengths[
            : np.searchsorted(lengths.cumsum(), len(chunk) - _LOOKAHEAD, side="right")
        ]

    def stitch(self, text: str, scans: Iterable[tuple[int, np.ndarray]]) -> np.ndarray:
        """Merge ordered ``(start, lengths)`` chunk scans into the full text's pre-token lengths.

        If two scans share no boundary in their overlap, e.g. inside a very long word, the text is
        rescanned from the last confirmed boundary. The end of the text is also scanned here, as is
        any text that was too short to be chunked.
        """
        default_window_size = self.overlap_chars + _LOOKAHEAD
        confirmed_lengths = []
        position = 0
        window_size = default_window_size
        for start, lengths in scans:
            boundaries = start + np.concatenate([[0], lengths.cumsum()])
            while position < boundaries[-1] and position + window_size // 2 < len(text):
                index = np.searchsorted(boundaries, position)
                if boundaries[index] == position:
                    confirmed_lengths.append(lengths[index:])
                else:
                    confirmed_lengths.append(
                        self.scan_chunk(text[position : position + window_size])
                    )
                position += int(confirmed_lengths[-1].sum())
                window_size = (
                    default_window_size
                    if len(confirmed_lengths[-1])
                    else 2 * window_size
                )
        return np.concatenate([*confirmed_lengths, self._lengths(text[position:])])

    def _lengths(self, text: str) -> np.ndarray:
        text = re.sub(self.unassigned, "\ufffd", text)
        matches = regex.findall(self.pattern, text, concurrent=False)
        lengths = np.fromiter(map(len, matches), np.int32, len(matches))
        if lengths.sum() != len(text):
            raise ValueError(
                "The split pattern must match every character, without capture groups"
            )
        return lengths
