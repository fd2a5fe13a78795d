"""Brute-force (all-pairs) reference implementations of the similarity joins."""

import itertools
import re


def word_shingles(text, size):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def compute_degrees_and_components(ids, edges):
    """Return each node's degree and the minimum id in its connected component."""
    adjacency = {node: set() for node in ids}
    for node, neighbour in edges:
        adjacency[node].add(neighbour)
        adjacency[neighbour].add(node)
    roots = {}
    for root in sorted(ids):
        stack = [root]
        while stack:
            node = stack.pop()
            if node not in roots:
                roots[node] = root
                stack += adjacency[node]
    return {node: len(neighbours) for node, neighbours in adjacency.items()}, roots


def expected_jaccard_rows(texts, shingle_size, threshold):
    sets = {doc_id: word_shingles(text, shingle_size) for doc_id, text in texts.items()}
    numerator, denominator = threshold.as_integer_ratio()

    def meets_threshold(left, right):
        overlap = len(left & right)
        return overlap > 0 and denominator * overlap >= numerator * (
            len(left) + len(right) - overlap
        )

    edges = [
        (a, b)
        for a, b in itertools.combinations(sets, 2)
        if meets_threshold(sets[a], sets[b])
    ]
    degrees, roots = compute_degrees_and_components(sets, edges)
    return {
        doc_id: (doc_id, len(shingles), roots[doc_id], degrees[doc_id])
        for doc_id, shingles in sets.items()
    }
