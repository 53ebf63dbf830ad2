"""Plain-Python reference implementations of the corpus operators."""

from __future__ import annotations

import itertools
import math
import os
import re
import statistics
import unicodedata
from collections import Counter, defaultdict

Document = tuple[int | None, str | None]


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles(text: str | None, width: int) -> set[tuple[str, ...]]:
    words = split_on_whitespace(lower_ascii(text))
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def near_duplicate_groups(
    docs: list[Document], width: int, min_percent: int = 80
) -> list[tuple]:
    shingle_sets = [(doc_id, shingles(text, width)) for doc_id, text in docs]
    labels = {doc_id: doc_id for doc_id, _ in docs}
    for (id_a, set_a), (id_b, set_b) in itertools.combinations(
        [row for row in shingle_sets if row[0] is not None], 2
    ):
        common = len(set_a & set_b)
        if (
            common
            and 100 * common >= min_percent * (len(set_a) + len(set_b) - common)
            and labels[id_a] != labels[id_b]
        ):
            low, high = sorted((labels[id_a], labels[id_b]))
            labels = {
                doc_id: low if label == high else label
                for doc_id, label in labels.items()
            }
    return [
        (doc_id, len(ngrams), labels[doc_id], labels[doc_id] == doc_id)
        for doc_id, ngrams in shingle_sets
    ]


def find_runs(flags: list[bool]) -> list[tuple[int, int]]:
    return [match.span() for match in re.finditer(b"\x01+", bytes(flags))]


def find_repeated_spans(
    docs: list[Document], length: int
) -> dict[int, tuple[list[tuple[int, int]], bytes]]:
    """Return, per document, the spans covered by previously seen ``length``-byte windows and the remaining bytes."""
    seen: set[bytes] = set()
    result = {}
    for doc_id, text in sorted(docs):
        data = (text or "").encode()
        removed = [False] * len(data)
        for start in range(len(data) - length + 1):
            window = data[start : start + length]
            if window in seen:
                removed[start : start + length] = [True] * length
            seen.add(window)
        result[doc_id] = find_runs(removed), bytes(
            byte for byte, drop in zip(data, removed, strict=True) if not drop
        )
    return result


def maximal_repeats(
    sequences: list[bytes], min_length: int
) -> dict[bytes, set[tuple[int, int]]]:
    occurrences = defaultdict(set)
    for seq_id, data in enumerate(sequences):
        for start, end in itertools.combinations(range(len(data) + 1), 2):
            if end - start >= min_length:
                occurrences[data[start:end]].add((seq_id, start))

    def is_maximal(substring: bytes, positions: set[tuple[int, int]]) -> bool:
        left_contexts = {
            sequences[seq_id][start - 1 : start] if start else seq_id
            for seq_id, start in positions
        }
        right_contexts = {
            sequences[seq_id][start + len(substring) :][:1] or seq_id
            for seq_id, start in positions
        }
        return len(left_contexts) > 1 and len(right_contexts) > 1

    return {
        substring: positions
        for substring, positions in occurrences.items()
        if is_maximal(substring, positions)
    }


def extend_repeated_windows(
    docs: list[Document], length: int
) -> set[frozenset[tuple[int, int, int]]]:
    """Return each repeated window's ``(doc_id, start, end)`` spans, extended while all its occurrences match."""
    data = {doc_id: text.encode() for doc_id, text in docs}
    occurrences = defaultdict(list)
    groups = set()
    for doc_id, text in data.items():
        for start in range(len(text) - length + 1):
            occurrences[text[start : start + length]].append((doc_id, start))
    for positions in occurrences.values():
        if len(positions) > 1:
            left = len(
                os.path.commonprefix(
                    [data[doc_id][:start][::-1] for doc_id, start in positions]
                )
            )
            right = len(
                os.path.commonprefix(
                    [data[doc_id][start:] for doc_id, start in positions]
                )
            )
            groups.add(
                frozenset(
                    (doc_id, start - left, start + right) for doc_id, start in positions
                )
            )
    return groups


def benchmark_hits(
    docs: list[Document], items: list[Document], width: int
) -> list[tuple]:
    """Return each document's n-gram overlap with the benchmark as ``(doc_id, n_words, n_hit, sorted item ids)``."""
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = normalized_words(text)
        for start in range(max(len(words) - width + 1, bool(words))):
            ngram_index[tuple(words[start : start + width])].add(item_id)
    ngram_sizes = {len(ngram) for ngram in ngram_index}
    result = []
    for doc_id, text in docs:
        words, hits, matched_ids = normalized_words(text), set(), set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + size])):
                    hits.update(range(start, start + size))
                    matched_ids |= item_ids
        result.append(
            (
                doc_id,
                len(words),
                len(hits),
                sorted(str(item) for item in matched_ids if item is not None),
            )
        )
    return result


def base_statistics(text: str | None) -> tuple:
    """Return ``(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed)``."""
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
    )


def normalized_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def count_character_classes(text: str | None) -> list[int]:
    """Count non-uppercase letters, uppercase letters, digits, whitespace, punctuation, ``!?``, symbols and others."""

    def classify(char: str) -> int:
        matches = [
            index
            for index, members in ((3, " \t\n\v\f\r"), (5, "!?"), (6, "#*$%&|<>"))
            if char in members
        ]
        category = unicodedata.category(char)
        return (
            matches[0]
            if matches
            else (
                1
                if category == "Lu"
                else {"L": 0, "M": 0, "N": 2, "P": 4}.get(category[0], 7)
            )
        )

    counts = Counter(map(classify, text or ""))
    return [counts[index] for index in range(8)]


def language_reference(texts: list[str]) -> tuple[list[float], list[str], list[int]]:
    """Return the character class weights, the top 20 words, and their counts plus a total for all other words."""
    per_mille = [
        [round(1000 * count / len(text)) for count in count_character_classes(text)]
        for text in texts
        if text
    ]
    freqs = Counter(word for text in texts for word in normalized_words(text))
    top_words = sorted(freqs, key=lambda word: (-freqs[word], word.encode()))[:20]
    counts = [freqs[word] for word in top_words]
    return (
        [statistics.median(col) + 1 for col in zip(*per_mille)],
        top_words,
        [*counts, freqs.total() - sum(counts)],
    )


def quality_verdict(
    text: str | None, references: list[tuple]
) -> tuple[bool, float | None, float | None]:
    """Return ``(kept, character_distance, word_distance)`` using the default thresholds."""

    def jensen_shannon_distance(*histograms: list[float]) -> float:
        pairs = zip(
            *(
                [count / sum(histogram) for count in histogram]
                for histogram in histograms
            )
        )
        return math.sqrt(
            sum(
                prob * math.log2(2 * prob / sum(pair))
                for pair in pairs
                for prob in pair
                if prob
            )
            / 2
        )

    words = normalized_words(text)
    class_counts = count_character_classes(text)
    char_dist = None
    word_dist = None
    passed = not base_statistics(text)[-1]
    if sum(class_counts) >= 200:
        char_dist = min(
            jensen_shannon_distance(class_counts, weights)
            for weights, _, _ in references
        )
        passed &= char_dist**2 <= 0.18**2 + 8 / (4 * math.log(2) * sum(class_counts))
    if len(words) >= 50:
        count_pairs = (
            ([words.count(word) for word in top_words], ref)
            for _, top_words, ref in references
        )
        word_dist = min(
            jensen_shannon_distance([*counts, len(words) - sum(counts)], ref)
            for counts, ref in count_pairs
        )
        passed &= word_dist**2 <= 0.33**2 + 21 / (4 * math.log(2) * len(words))
    return passed, char_dist, word_dist


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[tuple[int, int]]:
    """Pack chunks one at a time using best-fit decreasing and return the ``(window, offset)`` of each."""
    used, placements = [], {}
    for chunk in sorted(range(len(lengths)), key=lambda chunk: -lengths[chunk]):
        candidates = [
            window
            for window, tokens in enumerate(used)
            if tokens + lengths[chunk] <= capacity
        ]
        window = max(candidates, key=used.__getitem__, default=len(used))
        used += [0] * (window == len(used))
        placements[chunk] = window, used[window]
        used[window] += lengths[chunk]
    return [placements[chunk] for chunk in range(len(lengths))]


def quantize_embedding(
    embedding: list[float | None] | None, scale: int
) -> list[int] | None:
    if embedding is None or not all(
        value is not None and math.isfinite(value) for value in embedding
    ):
        return None
    return [math.floor(scale * value) for value in embedding]


def k_means(
    points: list[list[int]], centroids: list[list[int]], iterations: int
) -> tuple[list, list[tuple[int, int]]]:
    """Run Lloyd's algorithm on integers and return the centroids and each point's ``(squared distance, cluster)``."""

    def find_nearest_centroid(point: list[int]) -> tuple[int, int]:
        return min(
            (sum((a - b) ** 2 for a, b in zip(point, centroid)), i)
            for i, centroid in enumerate(centroids)
        )

    for _ in range(iterations):
        clusters = defaultdict(list)
        for point in points:
            clusters[find_nearest_centroid(point)[1]].append(point)
        means = (
            [sum(column) // len(column) for column in zip(*clusters[i])]
            for i in range(len(centroids))
        )
        centroids = [mean or centroid for mean, centroid in zip(means, centroids)]
    return centroids, list(map(find_nearest_centroid, points))
