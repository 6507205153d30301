"""Cached pre-token encoding, so that each distinct pre-token is tokenized only once per task."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from txnrisk.llm.ragged import to_list_array

ID_LIST_TYPE = pa.list_(pa.int32())

_MEMORY_BYTES = 24 << 20


class PieceEncoder:
    """Encodes pre-tokens (pieces) and caches their token ids within a fixed memory budget."""

    def __init__(
        self, encode_uncached: Callable[[pa.StringArray], pa.ListArray]
    ) -> None:
        self._encode_new = encode_uncached
        self._pieces = pa.array([], pa.binary())
        self._ids = pa.array([], ID_LIST_TYPE)

    def encode(self, pieces: pa.BinaryArray, text_offsets: np.ndarray) -> pa.ListArray:
        """Return each text's token ids. Consecutive ``text_offsets`` delimit a text's pieces."""
        dict_encoded = pieces.dictionary_encode()
        ids = self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        return to_list_array(ids.offsets.to_numpy()[text_offsets], ids.values)

    def _ids_of(self, distinct_pieces: pa.BinaryArray) -> pa.ListArray:
        if self._pieces.nbytes + self._ids.nbytes > _MEMORY_BYTES:
            # Frequent pieces tend to be cached early, so evict the newer half.
            half = len(self._pieces) // 2
            self._pieces, self._ids = self._pieces[:half], self._ids[:half]

        matches = pc.index_in(self._pieces, distinct_pieces)
        cache_indices = np.full(len(distinct_pieces), -1)
        cache_indices[matches.drop_null().to_numpy()] = np.flatnonzero(
            matches.is_valid()
        )
        is_cache_miss = cache_indices < 0
        cache_indices[is_cache_miss] = len(self._pieces) + np.arange(
            is_cache_miss.sum()
        )

        new_pieces = distinct_pieces.filter(is_cache_miss)
        self._pieces = pa.concat_arrays([self._pieces, new_pieces])
        self._ids = pa.concat_arrays(
            [self._ids, self._encode_new(new_pieces.cast(pa.string()))]
        )
        return self._ids.take(cache_indices)
