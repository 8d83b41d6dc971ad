"""Single-machine reference implementations of the corpus operators, written from their definitions."""

import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, groupby

import numpy as np

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def is_luhn_valid(digits: str) -> bool:
    weighted_digits = [
        int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits))
    ]
    return sum(value // 10 + value % 10 for value in weighted_digits) % 10 == 0


def extract_digits(match: re.Match) -> str:
    return re.sub("[^0-9]", "", match[0])


SECRET_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 8,
    ),
    "access": ("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 16),
    "hex": ("[0-9a-f]+", lambda match: len(match[0]) >= 32),
}
PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match[0].split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda match: 13 <= len(extract_digits(match)) <= 19
        and is_luhn_valid(extract_digits(match)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def find_rule_spans(text: str | None, rules: dict) -> list[tuple[str, int, int]]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match)
    ]


def smallest_reachable(nodes, edges) -> dict:
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for src, dst in edges:
        low, high = sorted((find_root(src), find_root(dst)))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def shingles(text: str | None, width: int) -> set:
    words = WORD_PATTERN.findall((text or "").encode().lower().decode())
    return (
        {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))}
        if words
        else set()
    )


def jaccard_components(texts: dict, width: int, threshold: str) -> dict:
    """Return each document's shingle count and component ID, comparing all pairs that share a shingle."""
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    inverted_index = defaultdict(list)
    for doc_id, doc_shingles in shingle_sets.items():
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter(
        pair for doc_ids in inverted_index.values() for pair in combinations(doc_ids, 2)
    )
    min_similarity = Fraction(threshold)
    edges = [
        pair
        for pair, n in overlaps.items()
        if n
        >= min_similarity
        * (len(shingle_sets[pair[0]]) + len(shingle_sets[pair[1]]) - n)
    ]
    roots = smallest_reachable(texts, edges)
    return {doc_id: (len(shingle_sets[doc_id]), roots[doc_id]) for doc_id in texts}


def remove_duplicate_substrings(texts: list, length: int) -> list[tuple[list, bytes]]:
    """Return the removed byte spans and the remaining bytes of each text."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        data[i : i + length] for data in encoded for i in range(len(data) - length + 1)
    )
    results = []
    for data in encoded:
        removed_mask = np.zeros(len(data), bool)
        for i in range(len(data) - length + 1):
            if counts[data[i : i + length]] > 1:
                removed_mask[i : i + length] = True
        runs = [
            list(offsets)
            for is_removed, offsets in groupby(
                range(len(data)), removed_mask.tolist().__getitem__
            )
            if is_removed
        ]
        results.append(
            (
                [(run[0], run[-1] + 1) for run in runs],
                np.frombuffer(data, np.uint8)[~removed_mask].tobytes(),
            )
        )
    return results


def remove_duplicate_lines(texts: dict, window_size: int = 3) -> dict:
    seen, results = set(), {}
    for doc_id in sorted(texts):
        lines, removed_indices = (texts[doc_id] or "").split("\n"), set()
        for i in range(len(lines) - window_size + 1):
            window = tuple(
                line.strip(" \t\r\x0b\x0c") for line in lines[i : i + window_size]
            )
            if window in seen and any(window):
                removed_indices.update(range(i, i + window_size))
            seen.add(window)
        results[doc_id] = texts[doc_id] and "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
    return results
