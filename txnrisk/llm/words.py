"""Vectorized tokenization of a batch of texts into lowercase words."""

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from txnrisk.llm.ragged import to_binary_array, lengths_to_offsets, true_runs

_SPACE = ord(" ")


@dataclass(frozen=True)
class Words:
    """A tokenized batch, in text order. A word is a sequence of letters, marks and digits."""

    vocabulary: pa.StringArray
    """The distinct lowercase words."""
    codes: np.ndarray
    """Each word's index in the vocabulary."""
    offsets: np.ndarray
    """The words of text ``i`` are those from ``offsets[i]`` up to ``offsets[i + 1]``."""
    starts: np.ndarray
    """Each word's start offset within its text, in code points."""
    lengths: np.ndarray
    """Each word's length in code points."""

    @classmethod
    def of(cls, texts: list[str]) -> "Words":
        """Tokenize a batch of texts."""
        code_points = _normalized_code_points(" ".join(texts))
        starts, ends = true_runs(code_points != _SPACE)
        text_starts = lengths_to_offsets([len(text) + 1 for text in texts])
        offsets = np.searchsorted(starts, text_starts)

        utf8_bytes = str(code_points.data, "utf-32-le").encode()
        byte_starts, byte_ends = true_runs(
            np.frombuffer(utf8_bytes, np.uint8) != _SPACE
        )
        tokens = to_binary_array(
            lengths_to_offsets(byte_ends - byte_starts),
            utf8_bytes.translate(None, b" "),
        )
        encoded_tokens = tokens.dictionary_encode()
        return cls(
            vocabulary=encoded_tokens.dictionary.cast(pa.string()),
            codes=encoded_tokens.indices.to_numpy(),
            offsets=offsets,
            starts=starts - np.repeat(text_starts[:-1], np.diff(offsets)),
            lengths=ends - starts,
        )

    def text_numbers(self) -> np.ndarray:
        """Return the index of each word's source text in the batch."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def count_pairs(
    text_ids: np.ndarray, term_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct (text ID, term ID) pairs and their counts."""
    pairs, counts = np.unique((text_ids << 32) | term_ids, return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


def hash_terms(terms: pa.StringArray) -> np.ndarray:
    """Return an unsigned 64-bit hash of each term that is stable across processes."""
    term_bytes = terms.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, term_bytes), np.uint64, len(terms))


def normalize_text(text: str) -> str:
    """Lowercase the text and replace each non-word character with a space."""
    return str(_normalized_code_points(text).data, "utf-32-le")


def _normalized_code_points(text: str) -> np.ndarray:
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    charset = [*range(128), *np.unique(code_points[code_points > 127]).tolist()]
    lookup_table = np.zeros(charset[-1] + 1, "<u4")
    lookup_table[charset] = [
        (
            ord(character.lower()[0])
            if unicodedata.category(character)[0] in "LMN"
            else _SPACE
        )
        for character in map(chr, charset)
    ]
    return lookup_table[code_points]
