"""Brute-force reference implementations of the text comparison operators, for small inputs."""

from __future__ import annotations

from collections import Counter
from itertools import combinations


def shingle_set(text: str | None, size: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return (
        {
            tuple(words[start : start + size])
            for start in range(max(1, len(words) - size + 1))
        }
        if words
        else set()
    )


def near_duplicate_components(
    texts: dict[int, str | None], shingle_size: int, threshold_percent: int = 80
) -> dict[int, int]:
    shingle_sets = {
        doc_id: shingle_set(text, shingle_size) for doc_id, text in texts.items()
    }
    components = {doc_id: doc_id for doc_id in texts}
    for (left_id, left), (right_id, right) in combinations(shingle_sets.items(), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= threshold_percent * (
            len(left) + len(right) - overlap
        ):
            min_label, max_label = sorted([components[left_id], components[right_id]])
            components = {
                doc_id: min_label if label == max_label else label
                for doc_id, label in components.items()
            }
    return components


def remove_repeated_substrings(
    texts: dict[int, str | None], window: int
) -> dict[int, tuple[list[tuple[int, int]], bytes]]:
    """Return the removed byte ranges and the remaining bytes for each document."""
    seen, results = set(), {}
    for doc_id in sorted(texts):
        data, removed = (texts[doc_id] or "").encode(), []
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                extends_previous = removed and removed[-1][1] >= start
                removed.append(
                    (removed.pop()[0] if extends_previous else start, start + window)
                )
            seen.add(data[start : start + window])
        boundaries = [0, *(offset for span in removed for offset in span), len(data)]
        results[doc_id] = removed, b"".join(
            data[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        )
    return results


def best_window_similarity(text: str, item: str) -> float:
    """Return the highest weighted Jaccard similarity between the item and any text window of the same length.

    Assumes both inputs contain only plain lowercase words.
    """

    def compute_shingle_weights(words: list[bytes]) -> Counter:
        return Counter(
            shingle
            for shingle in zip(words, words[1:], words[2:])
            for _ in b"".join(shingle)
        )

    words = text.encode().split()
    item_words = item.encode().split()
    item_weights = compute_shingle_weights(item_words)
    size = len(item_words)
    windows = (
        compute_shingle_weights(words[start : start + size])
        for start in range(max(1, len(words) - size + 1))
    )
    return max(
        (window & item_weights).total() / (window | item_weights).total()
        for window in windows
    )
