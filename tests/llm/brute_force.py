"""Brute-force reference implementations that give the operators' expected results."""

import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

from tests.llm.corpora import Document

_PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sliding_windows(items, length: int) -> list:
    return [items[start : start + length] for start in range(len(items) - length + 1)]


def remove_repeated_spans(texts: list[str | None], window: int) -> list[list[str]]:
    """Return each text's words after removing n-grams that occur more than once in the corpus."""
    tokenized = [tuple(split_words(text)) for text in texts]
    counts = Counter(
        ngram for words in tokenized for ngram in sliding_windows(words, window)
    )
    results = []
    for words in tokenized:
        starts = [
            pos
            for pos, ngram in enumerate(sliding_windows(words, window))
            if counts[ngram] > 1
        ]
        removed = {pos for start in starts for pos in range(start, start + window)}
        results.append([word for pos, word in enumerate(words) if pos not in removed])
    return results


def remove_seen_substrings(
    rows: list[Document], length: int
) -> list[tuple[bytes, int]]:
    """Remove substrings of ``length`` bytes that also occur in a document with a lower id.

    Return the remaining bytes and the number of removed spans for each document.
    """
    contents = [
        (2**63 if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    first_seen = {
        substring: sort_key
        for sort_key, data in sorted(contents, reverse=True)
        for substring in sliding_windows(data, length)
    }
    results = []
    for sort_key, data in contents:
        removal_mask = bytearray(len(data))
        for pos, substring in enumerate(sliding_windows(data, length)):
            if first_seen[substring] < sort_key:
                removal_mask[pos : pos + length] = b"x" * length
        remaining = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results.append((remaining, len(re.findall(b"x+", removal_mask))))
    return results


def find_near_duplicate_groups(
    rows: list[Document], shingle_size: int, threshold: float
) -> list[tuple]:
    """Group rows into connected components by the Jaccard similarity of their shingles.

    Return (id, shingle count, degree, minimum id in the component, component label) per row.
    """
    shingle_sets = []
    for _, text in rows:
        tokens = tuple((text or "").encode().lower().split())
        shingle_sets.append(
            set(sliding_windows(tokens, min(shingle_size, len(tokens))))
            if tokens
            else set()
        )
    degrees, labels, min_similarity = (
        [0] * len(rows),
        list(range(len(rows))),
        Fraction(str(threshold)),
    )
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap and overlap >= min_similarity * (len(left) + len(right) - overlap):
            degrees[i] += 1
            degrees[j] += 1
            labels = [labels[i] if label == labels[j] else label for label in labels]
    labeled_ids = [
        (doc_id, label)
        for (doc_id, _), label in zip(rows, labels)
        if doc_id is not None
    ]
    min_id_by_label = {
        label: doc_id for doc_id, label in sorted(labeled_ids, reverse=True)
    }
    return [
        (doc_id, len(shingles), degree, min_id_by_label.get(label), label)
        for (doc_id, _), shingles, degree, label in zip(
            rows, shingle_sets, degrees, labels
        )
    ]


def find_pii_spans(text: str | None) -> list[tuple[str, int, int]]:
    def is_valid(kind: str, value: str) -> bool:
        digits = [int(digit) for digit in re.findall("[0-9]", value)]
        if kind == "ip":
            return all(int(octet) <= 255 for octet in value.split("."))
        if kind == "card":
            luhn = sum(digits[-1::-2]) + sum(
                sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
            )
            return 16 <= len(digits) <= 19 and luhn % 10 == 0
        return kind == "email" or 8 <= len(digits) <= 15

    return [
        (kind, *match.span())
        for kind, pattern in _PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    ]


def compute_quality_counts(text: str | None) -> tuple:
    """Count words, characters in words, symbols, duplicate lines and repeated words.

    The last element of the result is true if the text fails the base quality checks.
    """
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    num_repeated = len(words) - len(remove_repeated_spans([text], 5)[0])
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        num_repeated,
        len(words) < 10 or 100 * num_repeated > 20 * len(words),
    )


def compute_mix_targets(sizes: dict, weights: dict, epochs: int) -> dict:
    """Allocate words by weight, capping each source at ``epochs`` and redistributing the excess."""
    capped: dict = {}
    while True:
        uncapped = [source for source in sizes if source not in capped]
        words_per_weight = (sum(sizes.values()) - sum(capped.values())) / sum(
            weights[source] for source in uncapped
        )
        newly_capped = {
            s: epochs * sizes[s]
            for s in uncapped
            if words_per_weight * weights[s] > epochs * sizes[s]
        }
        if not newly_capped:
            return capped | {
                source: words_per_weight * weights[source] for source in uncapped
            }
        capped |= newly_capped
