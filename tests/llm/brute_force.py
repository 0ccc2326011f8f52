"""Brute-force reference implementations, operating on a mapping from ids to texts."""

import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np

ASCII_LOWER = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def windows(sequence, size):
    return [
        tuple(sequence[start : start + size])
        for start in range(len(sequence) - size + 1)
    ]


def connected_component_roots(ids, edges):
    neighbors, roots = defaultdict(list), {}
    for a, b in edges:
        neighbors[a].append(b)
        neighbors[b].append(a)
    for start in sorted(ids):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = start
                stack += neighbors[node]
    return roots


def near_duplicates(texts):
    """Return ``(n_shingles, component_id)`` by id, comparing all pairs that share a shingle."""
    shingle_sets, postings = {}, defaultdict(list)
    for doc_id, text in texts.items():
        words = split_words((text or "").translate(ASCII_LOWER))
        shingle_sets[doc_id] = (
            set(windows(words, min(5, len(words)))) if words else set()
        )
        for shingle in shingle_sets[doc_id]:
            postings[shingle].append(doc_id)
    overlaps = Counter(
        pair for ids in postings.values() for pair in combinations(ids, 2)
    )
    edges = [
        (a, b)
        for (a, b), n in overlaps.items()
        if 100 * n >= 75 * (len(shingle_sets[a]) + len(shingle_sets[b]) - n)
    ]
    roots = connected_component_roots(texts, edges)
    return {doc_id: (len(shingle_sets[doc_id]), roots[doc_id]) for doc_id in texts}


def unrepeated_words(texts, size=13):
    """Return each text's words, excluding those in a window that also occurs in an earlier text."""
    seen, kept_words = set(), {}
    for doc_id in sorted(texts):
        words = split_words(texts[doc_id])
        doc_windows = windows(words, size)
        removed = {
            start + offset
            for start, window in enumerate(doc_windows)
            if window in seen
            for offset in range(size)
        }
        kept_words[doc_id] = [
            word for position, word in enumerate(words) if position not in removed
        ]
        seen.update(doc_windows)
    return kept_words


def quality_measures(text):
    """Return ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    counts = Counter(windows(words, 5))
    repeated = {
        start + offset
        for start, ngram in enumerate(windows(words, 5))
        if counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def find_base_secrets(text):
    """Return ``(kind, start, end, value_start)`` for each base rule match, sorted by start."""
    assign_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assign_pattern, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (kind, *match.span(), match.start(group))
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def find_base_licenses(text):
    """Return the word count, and ``(start word index, label)`` for each occurrence of a base phrase."""
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWER)
    )
    phrases = {
        "under the mit license": "mit",
        "apache license version 2": "apache-2",
        "cc by nc": "cc-by-nc",
    }
    matches = [
        (start, label)
        for phrase, label in phrases.items()
        for start, window in enumerate(windows(words, len(phrase.split())))
        if " ".join(window) == phrase
    ]
    return len(words), sorted(matches)


def similar_vectors(rows, threshold=0.93):
    """Return ``(n_links, component_id)`` by id, given ``(vec_id, embedding, label)`` rows."""
    groups, edges = defaultdict(list), []
    for vec_id, vector, label in rows:
        if (
            label is not None
            and vector
            and None not in vector
            and np.isfinite(vector).all()
            and any(vector)
        ):
            groups[label, len(vector)].append(
                (vec_id, np.array(vector) / np.abs(vector).max())
            )
    for members in groups.values():
        normalized = np.array(
            [vector / np.linalg.norm(vector) for _, vector in members]
        )
        edges += [
            (members[i][0], members[j][0])
            for i, j in np.argwhere(np.triu(normalized @ normalized.T >= threshold, 1))
        ]
    degrees = Counter(node for edge in edges for node in edge)
    roots = connected_component_roots([row[0] for row in rows], edges)
    return {vec_id: (degrees[vec_id], root) for vec_id, root in roots.items()}
