"""Naive reference implementations of the operators, and synthetic test data."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.support import make_dataframe, sort_rows

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Synthetic texts covering whitespace variants, control characters, emoji and a recently added Unicode letter.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n \t",
    "one",
    "it's  they're   we'LL 's\n\n  indented\ttab \r\n end  ",
    "no"
    + chr(0xA0)
    + " break"
    + chr(0x3000)
    + chr(0x2028)
    + "wide\x1c\x1f sep \x85 next",
    "nul\x00byte 12345 3.14 <|endoftext|> a<|endoftext|>b  <unk> <s>",
    "Ünïcödé straße İstanbul 日本語のテキスト 🙂🙂 \N{LOWER ONE EIGHTH BLOCK} \N{DOUBLE QUESTION MARK}7",
    "a" + chr(0x88F) + "'s",
    "a" * 5001,
]
# Column names the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = (
    "id",
    "key",
    "row",
    "size",
    "salt",
    "place",
    "score",
    "count",
    "chunk",
    "draw",
    "copies",
    "label",
    "kept",
)


def documents(spark, rows) -> DataFrame:
    return with_conflicting_columns(
        make_dataframe(
            spark, "doc_id long, text string, lang string, source string", rows
        )
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: lit(f"own {name}")
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        }
    )


def generate_text(
    seed: int, num_words: int, alphabet: str = "abcdefghiklmnoprstu"
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )


def sha256(text: str | None) -> str:
    return hashlib.sha256((text or "").encode()).hexdigest()


def ngram_buckets(text: str | None, sizes: tuple[int, ...], bits: int) -> list[int]:
    def hash_to_bucket(ngram: str) -> int:
        hash_value = 1
        for character in ngram:
            hash_value = (hash_value + ord(character)) * 0x9E3779B1 % 2**32
        return hash_value >> 32 - bits

    padded = f" {(text or '').lower()} "
    return [
        hash_to_bucket(padded[i : i + size])
        for size in sizes
        for i in range(len(padded) - size + 1)
    ]


def exact_duplicates(docs: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in docs:
        groups[text or ""].append(doc_id)
    canonical_ids = {
        text: max(ids, key=lambda doc_id: (doc_id is not None, doc_id or 0))
        for text, ids in groups.items()
    }
    return sort_rows(
        (
            doc_id,
            canonical_ids[text or ""],
            len(groups[text or ""]),
            doc_id == canonical_ids[text or ""],
            sha256(text),
        )
        for doc_id, text in docs
    )


def shingles(text: str | None) -> set[tuple]:
    words = WORD.findall(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return (
        {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}
        if words
        else set()
    )


def components(edges) -> dict[int, int]:
    parent = {}

    def find_root(node: int) -> int:
        while parent.setdefault(node, node) != node:
            node = parent[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parent[max_root] = min_root
    return {node: find_root(node) for node in parent}


def near_duplicates(docs: list[tuple]) -> list[tuple]:
    doc_shingles = [(doc_id, shingles(text)) for doc_id, text in docs]
    candidates = [
        (doc_id, ngrams)
        for doc_id, ngrams in doc_shingles
        if ngrams and doc_id is not None
    ]
    cluster_ids = components(
        (id_a, id_b)
        for (id_a, ngrams_a), (id_b, ngrams_b) in combinations(candidates, 2)
        if 4 * min(len(ngrams_a), len(ngrams_b))
        >= 3 * max(len(ngrams_a), len(ngrams_b))
        and 7 * len(ngrams_a & ngrams_b) >= 3 * (len(ngrams_a) + len(ngrams_b))
    )
    return sort_rows(
        (n, len(ngrams), cluster_ids.get(n, n), cluster_ids.get(n, n) == n)
        for n, ngrams in doc_shingles
    )


def top_inner_products(queries: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    def find_top_k(query_id: int, query: list[int]) -> list[tuple]:
        scores = [
            (-sum(map(int.__mul__, query, item)), item_id)
            for item_id, item in items
            if item_id != query_id
        ]
        return [
            (query_id, rank, item_id, -score)
            for rank, (score, item_id) in enumerate(sorted(scores)[:k], 1)
        ]

    return sort_rows(hit for query in queries for hit in find_top_k(*query))


def known_secrets(text: str | None) -> list[tuple[str, int, int]]:
    rules = {
        "assign": (
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            12,
        ),
        "access": ("AKIA[A-Z0-9]+", 0, 18),
        "hex": ("[0-9a-f]+", 0, 16),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in rules.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def water_filling(sizes: dict, weights: dict, budget: float, max_epochs: float) -> dict:
    targets, uncapped = {}, {source for source in sizes if weights.get(source, 0) > 0}
    while uncapped:
        level = (budget - sum(targets.values())) / sum(
            weights[source] for source in uncapped
        )
        capped = {
            source
            for source in uncapped
            if weights[source] * level > max_epochs * sizes[source]
        }
        targets |= {
            source: min(weights[source] * level, max_epochs * sizes[source])
            for source in capped or uncapped
        }
        uncapped -= targets.keys()
    return dict.fromkeys(sizes, 0.0) | targets
