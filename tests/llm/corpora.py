"""Small synthetic test corpora and brute-force reference implementations."""

import random
import re
import string

from pyspark.sql.functions import lit

from shelfcast.llm.text import WORD_PATTERN

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "ONE",
    "two words",
    " padded \r\n text\x0b here\x0c",
    "no\u00a0break and\u2003wide spaces",
    "Ünïcödé 漢字 😀 text",
    "12 34 -- !!",
    "nul\x00inside and nul\x00",
    "x" * 20_000,
]

# Column names that the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = [
    "block",
    "row",
    "place",
    "spans",
    "host",
    "n",
    "word",
    "count",
    "score",
    "digest",
    "n_tokens",
    "c0",
    "a.b",
]


def make_documents_df(spark, texts, partitions=3):
    """Create a documents DataFrame from a list of texts or a dict of texts keyed by ID."""
    items = texts.items() if isinstance(texts, dict) else enumerate(texts)
    return make_df(
        spark,
        [(doc_id, text, "en", "web", len(text or "")) for doc_id, text in items],
        partitions=partitions,
    )


def make_df(spark, rows, schema=DOCUMENT_SCHEMA, partitions=3):
    return spark.createDataFrame(rows, schema).coalesce(partitions)


def with_conflicting_columns(df):
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def split_words(text):
    return re.findall(WORD_PATTERN, text or "")


def split_lowercase_words(text):
    return split_words(
        (text or "").translate(
            str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
        )
    )


def prose(rng, n_words, vocabulary=5000):
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n_words)]


def apply_random_edits(rng, words, n_edits):
    """Return a copy of ``words`` with random substitutions, insertions and deletions."""
    words = list(words)
    for _ in range(n_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randrange(2)] = prose(rng, rng.randrange(2), 20)
    return words


def make_texts_with_duplicates(seed, n_groups=40):
    """Generate edge-case texts plus groups of exact duplicates, near-duplicates and edit chains, many sharing boilerplate."""
    rng = random.Random(seed)
    boilerplate = prose(rng, 45)
    texts = EDGE_CASE_TEXTS * 2
    for group in range(n_groups):
        words = prose(
            rng, rng.choice([0, 3, 8, 15, 30, 63, 130, 260])
        ) + boilerplate * (group % 2)
        for _ in range(rng.choice([1, 2, 3, 25])):
            variant = apply_random_edits(rng, words, rng.randrange(4))
            texts.append(" ".join(variant))
            words = variant if group % 3 == 0 else words
    rng.shuffle(texts)
    return {7 * index - 100: text for index, text in enumerate(texts)}


def reference_connected_components(nodes, edges):
    parents = {node: node for node in nodes}

    def find(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for src, dst in edges:
        low, high = sorted([find(src), find(dst)])
        parents[high] = low
    return {node: find(node) for node in nodes}
