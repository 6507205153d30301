"""Batch tokenisation with the Hugging Face ``tokenizers`` library."""

import json
import os
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

from txnrisk.llm import ragged
from txnrisk.llm.documents import Kernel
from txnrisk.llm.pieces import ID_LIST_TYPE, PieceEncoder

_WORDS_PER_CALL = 256


def make_tokenising_kernel(tokenizer_json: str) -> Kernel:
    """Build a kernel that encodes texts as token ids, from the contents of a tokenizer JSON file.

    No special tokens are added, and any in the input are encoded as ordinary text. A plain
    byte-level tokenizer encodes only distinct words, which gives the same ids several times faster.
    """
    # Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if not _supports_wordwise_encoding(tokenizer):
        return partial(_encode_whole, tokenizer)

    # A byte-level vocabulary represents each byte as one character.
    vocabulary = tokenizer.get_vocab()
    token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
    token_bytes[list(vocabulary.values())] = [*map(len, vocabulary)]
    return partial(
        _encode_by_word, PieceEncoder(partial(_encode_segments, tokenizer, token_bytes))
    )


def _encode_whole(tokenizer: Tokenizer, texts: pa.StringArray) -> pa.ListArray:
    encode = partial(tokenizer.encode_batch_fast, add_special_tokens=False)
    return pa.array([encode([text])[0].ids for text in texts.to_pylist()], ID_LIST_TYPE)


def _encode_segments(
    tokenizer: Tokenizer, token_bytes: np.ndarray, pieces: pa.StringArray
) -> pa.ListArray:
    """Encode each segment. Space-prefixed words never merge, so many are batched into one call."""
    is_word = pc.match_substring_regex(pieces, r"^ [\pL\pN]").to_numpy(
        zero_copy_only=False
    )
    order = np.argsort(~is_word, kind="stable")
    n_words = is_word.sum()
    offsets, data = ragged.flatten_bytes(pieces.take(order))
    chunks = ragged.to_binary_array(
        offsets[np.r_[:n_words:_WORDS_PER_CALL, n_words : len(offsets)]], data
    )
    ids = _encode_whole(tokenizer, chunks.cast(pa.string())).flatten().to_numpy()
    token_offsets = np.searchsorted(
        ragged.lengths_to_offsets(token_bytes[ids]), offsets
    )
    return ragged.to_list_array(token_offsets, ids).take(
        np.argsort(order, kind="stable")
    )


def _supports_wordwise_encoding(tokenizer: Tokenizer) -> bool:
    pre_tokenizer_config = (
        json.loads(tokenizer.pre_tokenizer.__getstate__())
        if tokenizer.pre_tokenizer
        else {}
    )
    return (
        {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}.items()
        <= pre_tokenizer_config.items()
        and tokenizer.normalizer is None
        and isinstance(model := tokenizer.model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and None not in map(tokenizer.token_to_id, pre_tokenizers.ByteLevel.alphabet())
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _encode_by_word(pieces: PieceEncoder, texts: pa.Array) -> pa.ListArray:
    """Split texts at context-independent byte-level pre-token boundaries and encode the segments.

    These boundaries fall before a space adjacent to a visible ASCII character, and between an ASCII
    letter and a following ASCII non-letter.
    """
    offsets, data = ragged.flatten_bytes(texts)
    is_visible = (data > ord(" ")) & (data <= ord("~"))
    is_letter = (data | 0x20) - ord("a") < 26
    is_space = data == ord(" ")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 128)
    is_boundary[1:-1] |= is_visible[:-1] & is_space[1:]
    is_boundary[:-2] |= is_space[:-1] & is_visible[1:]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return pieces.encode(
        ragged.to_binary_array(boundaries, data), np.searchsorted(boundaries, offsets)
    )
