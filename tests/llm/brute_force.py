"""Brute-force reference implementations of the corpus operators, for operator and job tests."""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from itertools import combinations

from tests.llm.corpus import Doc, ascii_lower

# Secret type -> (regex, capture group to check, minimum length of that group).
SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
        2,
        12,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}


def find_benchmark_hits(
    docs, items, window_size=10, shingle_size=4, min_containment=1.0
) -> Iterator[tuple]:
    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))

    def is_match(window, candidate):
        size = min(shingle_size, len(window))
        offsets = range(len(window) - size + 1)
        matches = [window[i : i + size] == candidate[i : i + size] for i in offsets]
        return len(candidate) == len(window) and sum(matches) >= math.ceil(
            min_containment * len(matches)
        )

    # Exact matches can be indexed by window prefix; fuzzy matches may start with any token.
    prefix_length = 2 if min_containment == 1 else 0
    windows_by_prefix = defaultdict(list)
    for item_id, tokens in ((item_id, tokenize(text)) for item_id, text in items):
        for i in range(max(len(tokens) - window_size + 1, bool(tokens))):
            windows_by_prefix[tuple(tokens[i : i + prefix_length])].append(
                (item_id, tokens[i : i + window_size])
            )
    for doc in docs:
        tokens, hit_positions, matched_ids = tokenize(doc.text), set(), set()
        for i in range(len(tokens)):
            for prefix in {
                tuple(tokens[i : i + size]) for size in range(prefix_length + 1)
            }:
                for item_id, window in windows_by_prefix.get(prefix, ()):
                    if is_match(window, tokens[i : i + len(window)]):
                        hit_positions.update(range(i, i + len(window)))
                        matched_ids.add(item_id)
        starts = sorted(i for i in hit_positions if i - 1 not in hit_positions)
        ends = sorted(i + 1 for i in hit_positions if i + 1 not in hit_positions)
        yield doc.doc_id, len(tokens), len(hit_positions), list(
            zip(starts, ends)
        ), sorted(matched_ids - {None})


def get_shingles(text: str | None, size: int = 5) -> set:
    tokens = re.findall(r"\S+", ascii_lower(text), re.A)
    return {
        tuple(tokens[i : i + size])
        for i in range(max(len(tokens) - size + 1, bool(tokens)))
    }


def find_connected_components(docs: Sequence[Doc], size: int = 5) -> list[tuple]:
    shingle_sets, labels = [get_shingles(doc.text, size) for doc in docs], list(
        range(len(docs))
    )
    for a, b in combinations(range(len(docs)), 2):
        min_size, max_size = sorted([len(shingle_sets[a]), len(shingle_sets[b])])
        overlap = 100 * min_size >= 80 * max_size and len(
            shingle_sets[a] & shingle_sets[b]
        )
        if overlap and 100 * overlap >= 80 * (min_size + max_size - overlap):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    min_doc_ids = {}
    for doc, label in zip(docs, labels):
        min_doc_ids[label] = min(
            {doc.doc_id, min_doc_ids.get(label)} - {None}, default=None
        )
    return [
        (doc.doc_id, len(shingles), min_doc_ids[label])
        for doc, shingles, label in zip(docs, shingle_sets, labels)
    ]


def find_pattern_spans(text: str | None) -> list[tuple]:
    spans = [
        (secret_type, *match.span())
        for secret_type, (pattern, group, min_length) in SECRET_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def compute_text_metrics(text: str | None) -> tuple:
    """Count words, characters in words, symbols, duplicate lines and words in repeated trigrams."""
    words = re.findall(r"\S+", text or "", re.A)
    lines = [line for line in (text or "").split("\n") if re.search(r"\S", line, re.A)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
