"""Synthetic text generation, pure-Python reference implementations and query plan helpers."""

import re
import string
from itertools import combinations

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_words(rng, count, vocab_size=100_000):
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def split_words(text, pattern):
    return re.findall(pattern, (text or "").translate(_LOWER))


def shingles(text, size):
    words = split_words(text, r"[^\x20\x09-\x0D]+")
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    }


def components(ids, edges):
    """Map each ID to the smallest ID in its connected component, using union-find."""
    parent = {node: node for node in ids}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for src, dst in edges:
        low, high = sorted((find_root(src), find_root(dst)))
        parent[high] = low
    return {node: find_root(node) for node in ids}


def find_duplicate_groups(texts, shingle_size):
    """Map each document ID to its near-duplicate cluster, using all-pairs Jaccard similarity."""
    shingle_sets = {
        doc_id: shingles(text, shingle_size) for doc_id, text in texts.items()
    }

    def is_similar(left, right):
        if 5 * min(len(left), len(right)) < 4 * max(len(left), len(right), 1):
            return False
        return 9 * len(left & right) >= 4 * (len(left) + len(right))

    return components(
        shingle_sets,
        [
            (a, b)
            for a, b in combinations(shingle_sets, 2)
            if is_similar(shingle_sets[a], shingle_sets[b])
        ],
    )


def make_overlap_finder(items, ngram_size=10):
    """Return a function mapping a text to its word count, matched word positions and matching item IDs."""
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    ngram_index = {}
    for item_id, text in items:
        words = split_words(text, pattern)
        for start in range(max(len(words) - ngram_size + 1, bool(words))):
            ngram_index.setdefault(tuple(words[start : start + ngram_size]), set()).add(
                item_id
            )
    lengths = set(map(len, ngram_index))

    def find_overlap(text):
        words = split_words(text, pattern)
        matched_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + length])):
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        return len(words), matched_positions, matched_ids - {None}

    return find_overlap


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(df):
    """Return the total number of shuffle records written. `df` must have been collected with AQE disabled."""
    total = 0
    plans = [df._jdf.queryExecution().executedPlan()]
    while plans:
        plan = plans.pop()
        plans += [
            plan.children().apply(index) for index in range(plan.children().size())
        ]
        if plan.nodeName() == "Exchange":
            total += plan.metrics().apply("shuffleRecordsWritten").value()
    return total


def assert_runs_without_python(df):
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", physical_plan(df))
