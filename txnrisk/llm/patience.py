"""Word sequence alignment using the patience diff algorithm."""

from bisect import bisect_left
from collections import Counter
from collections.abc import Hashable, Sequence

Pair = tuple[int, int]


def align(template: Sequence[Hashable], text: Sequence[Hashable]) -> list[Pair]:
    """Return (template index, text index) pairs of matching words, increasing in both indices.

    Words that occur exactly once in each sequence are anchors. The longest order-preserving
    subsequence of anchors is aligned first. The gaps between them are then aligned the same way,
    since a word that repeats globally may be unique within a gap. A gap with no anchors falls back
    to matching the common prefix and suffix.
    """
    pairs: list[Pair] = []
    gaps = [(range(len(template)), range(len(text)))]
    while gaps:
        template_range, text_range = gaps.pop()
        text_positions = _unique_word_positions(text, text_range)
        anchors = [
            (pos, text_positions[word])
            for word, pos in _unique_word_positions(template, template_range).items()
            if word in text_positions
        ]
        matches = longest_increasing_subsequence(anchors) or _match_prefix_and_suffix(
            template, text, template_range, text_range
        )
        if matches:
            pairs += matches
            bounds = [
                (template_range.start - 1, text_range.start - 1),
                *matches,
                (template_range.stop, text_range.stop),
            ]
            gaps += [
                (range(left[0] + 1, right[0]), range(left[1] + 1, right[1]))
                for left, right in zip(bounds, bounds[1:])
                if right[0] - left[0] > 1 and right[1] - left[1] > 1
            ]
    return sorted(pairs)


def longest_increasing_subsequence(pairs: Sequence[Pair]) -> list[Pair]:
    """Return a longest subsequence with increasing second elements, using patience sorting."""
    pile_tops: list[int] = []
    chains: list[tuple] = [()]
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        chains[pile + 1 : pile + 2] = [(pair, chains[pile])]
    subsequence, node = [], chains[-1]
    while node:
        pair, node = node
        subsequence.append(pair)
    return subsequence[::-1]


def _unique_word_positions(
    words: Sequence[Hashable], positions: range
) -> dict[Hashable, int]:
    counts = Counter(words[positions.start : positions.stop])
    return {words[pos]: pos for pos in positions if counts[words[pos]] == 1}


def _match_prefix_and_suffix(
    template: Sequence[Hashable],
    text: Sequence[Hashable],
    template_range: range,
    text_range: range,
) -> list[Pair]:
    max_len, prefix_len, suffix_len = min(len(template_range), len(text_range)), 0, 0
    while (
        prefix_len < max_len
        and template[template_range[prefix_len]] == text[text_range[prefix_len]]
    ):
        prefix_len += 1
    while (
        prefix_len + suffix_len < max_len
        and template[template_range[-1 - suffix_len]]
        == text[text_range[-1 - suffix_len]]
    ):
        suffix_len += 1
    return [
        (template_range[i], text_range[i])
        for i in [*range(prefix_len), *range(-suffix_len, 0)]
    ]
