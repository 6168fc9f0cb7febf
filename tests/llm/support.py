"""Small synthetic corpora and brute-force reference implementations of the operators."""

import random
import re
from collections import Counter

import xxhash

from kilowatch.session import create_small_df

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYLLABLES = "ka lo mi ne ru sa ti vo wen dar ül é shi bro quen fa".split()


def create_documents_df(spark, rows, partitions=3):
    return create_small_df(spark, rows, "doc_id bigint, text string").repartition(
        partitions
    )


def with_conflicting_columns(df, names):
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in names.split()))


def collect_by_id(df, key="doc_id"):
    return {row[key]: row for row in df.collect()}


def prose(seed, num_words=120):
    """Generate random sentences of synthetic words, a few sentences per line."""
    rng = random.Random(seed)
    text = ""
    while num_words > 0:
        length = min(num_words, rng.randint(6, 14))
        sentence = (
            "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(length)
        )
        text += " ".join(sentence).capitalize() + rng.choice([". ", ". ", ".\n"])
        num_words -= length
    return text.strip()


def reference_connected_components(nodes, edges):
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for a, b in edges:
        low, high = sorted((find_root(a), find_root(b)))
        parent[high] = low
    return {node: find_root(node) for node in nodes}


def reference_simhash(text):
    words = WORD.findall(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def reference_statistics(text):
    words = WORD.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + j for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for j in range(8)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
    }


def reference_substring_dedup(rows, window_size):
    """Return the removed spans and the remaining bytes for each document id."""
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - window_size + 1):
            if data[start : start + window_size] in seen:
                duplicate_mask[start : start + window_size] = b"\1" * window_size
            seen.add(data[start : start + window_size])
        spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
        results[doc_id] = spans, bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
    return results
