"""Test the conversation trie against a reference dictionary of all prefixes. All chat turns are synthetic."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm import conversation_trie, zfast
from shelfcast.llm.arrays import lengths_to_offsets
from shelfcast.llm.conversation_trie import BatchConfig, ConversationTrie
from shelfcast.llm.id_digests import compute_id_list_digests
from shelfcast.llm.zfast import KEY_DTYPE, ZFastTrie, two_fattest
from tests.helpers import collect_sorted_rows
from tests.llm import corpora

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
NODE_COLUMNS = [
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_tokens",
]

strings = st.lists(st.text("ab", min_size=1, max_size=24), min_size=1, max_size=20)


def build_paths(texts):
    prefixes = [text[: n + 1] for text in texts for n in range(len(text))]
    lengths = np.array([len(text) for text in texts])
    keys = np.array(
        [hashlib.md5(prefix.encode()).digest() for prefix in prefixes], KEY_DTYPE
    )
    return keys, lengths_to_offsets(lengths)[:-1], lengths


def test_two_fattest_returns_number_with_most_trailing_zeros():
    intervals = [(low, high) for high in range(1, 70) for low in range(high)]
    expected = [
        max(range(low + 1, high + 1), key=lambda n: n & -n) for low, high in intervals
    ]
    assert two_fattest(*np.array(intervals).T).tolist() == expected


@settings(deadline=None)
@given(strings, strings)
def test_trie_nodes_and_exit_nodes_match_brute_force(inserted_texts, query_texts):
    trie = ZFastTrie.of(*build_paths(inserted_texts))
    concatenated = "".join(inserted_texts)
    extents = [
        concatenated[origin : origin + depth]
        for origin, depth in zip(trie.origin, trie.depth)
    ]
    prefixes = {text[:n] for text in inserted_texts for n in range(len(text) + 1)}
    assert sorted(extents) == sorted(
        {
            *inserted_texts,
            *(p for p in prefixes if p and {p + "a", p + "b"} <= prefixes),
        }
    )
    for text, node, match_length in zip(
        query_texts, *trie.locate(*build_paths(query_texts))
    ):
        assert match_length == max(
            n for n in range(len(text) + 1) if text[:n] in prefixes
        )
        exit_extent = min(
            (extent for extent in extents if extent.startswith(text[:match_length])),
            key=len,
        )
        assert node == (extents.index(exit_extent) if match_length else -1)


def test_deep_search_uses_logarithmic_number_of_probes(monkeypatch):
    trie = ZFastTrie.of(*build_paths(["a" * n + "b" for n in range(500)]))
    original_look_up = zfast.look_up
    probes = []
    monkeypatch.setattr(
        zfast,
        "look_up",
        lambda keys, table: probes.append(keys) or original_look_up(keys, table),
    )
    assert (
        trie.locate(*build_paths(["a" * 431 + "c"]))[1] == [431] and len(probes) <= 10
    )


def make_conversations(seed):
    rng = random.Random(seed)
    turns = [
        ("user", "hi"),
        ("assistant", "hi"),
        ("user", "Ünï 漢字"),
        ("", ""),
        ("a:", "b"),
        ("a", ":b"),
    ]
    chats = [
        [("system", "Be brief.")] * (n % 2) + rng.choices(turns, k=rng.randrange(6))
        for n in range(250)
    ]
    long_chat = [("user", f"turn {n}") for n in range(90)]
    chats += [long_chat[: rng.randrange(90)] + turns[: n % 2] for n in range(20)] + [
        [("user", "x" * 500_000)]
    ] * 2
    chats += [turns[:4]] * 120
    rng.shuffle(chats)
    return {3 * n - 200: chat for n, chat in enumerate(chats)}


def reference_trie_nodes(chats):
    ids_by_prefix = defaultdict(list)
    for conv_id, chat in chats.items():
        for depth in range(len(chat) + 1):
            ids_by_prefix[tuple(chat[:depth])].append(conv_id)
    parents = [node[:-1] for node in ids_by_prefix if node]
    leaves = set(ids_by_prefix) - set(parents)
    for node, ids in ids_by_prefix.items():
        subtree = [prefix for prefix in ids_by_prefix if prefix[: len(node)] == node]
        saved_tokens = sum(
            (len(ids_by_prefix[prefix]) - 1) * len(prefix[-1][1].encode())
            for prefix in subtree
            if prefix
        )
        parent_conv_id = min(ids_by_prefix[node[:-1]]) if node else None
        yield min(ids), len(node), parent_conv_id, len(ids), parents.count(node), len(
            leaves.intersection(subtree)
        ), saved_tokens


@pytest.mark.parametrize(
    "batching, needs_more_trunks", [(BatchConfig(), False), (BatchConfig(150, 1), True)]
)
def test_nodes_match_reference_trie_regardless_of_batching(
    spark, monkeypatch, batching, needs_more_trunks
):
    chats = make_conversations(0)
    trunk_calls = []
    original_trunk_edges = conversation_trie._trunk_edges
    monkeypatch.setattr(
        conversation_trie,
        "_trunk_edges",
        lambda *args: trunk_calls.append(1) or original_trunk_edges(*args),
    )
    rows = [
        (conv_id, 2 * n - 5 if n else None, role or None, text or None)
        for conv_id, chat in chats.items()
        for n, (role, text) in enumerate(chat)
    ]
    turns_df = corpora.with_conflicting_columns(
        corpora.make_df(spark, [*rows[::-1], (None, 0, "user", "lost")], TURN_SCHEMA)
    )
    ids_df = spark.createDataFrame([(conv_id,) for conv_id in chats], "conv_id long")
    trie = ConversationTrie.build(turns_df, ids_df, batching=batching)
    assert collect_sorted_rows(trie.nodes(), *NODE_COLUMNS) == sorted(
        reference_trie_nodes(chats)
    )
    assert (len(trunk_calls) > 1) == needs_more_trunks

    turns_by_node = {
        bytes(row.node): row for row in trie.shared_turns(turns_df).collect()
    }

    def reconstruct_chat(node):
        row = turns_by_node.get(bytes(node))
        return [*reconstruct_chat(row.parent), (row.role, row.text)] if row else []

    assert {
        conv_id: reconstruct_chat(node) for conv_id, node in trie.ends.collect()
    } == chats


def test_tied_turns_sort_deterministically_and_duplicates_are_counted(spark):
    tied_turns = [(0, "user", "a"), (0, "user", "bb"), (0, "user", "bb")]
    rows = [(1, *turn) for turn in tied_turns] + [
        (2, *turn) for turn in tied_turns[::-1]
    ]
    nodes = collect_sorted_rows(
        ConversationTrie.build(corpora.make_df(spark, rows, TURN_SCHEMA)).nodes(),
        *NODE_COLUMNS,
    )
    assert len(nodes) == 4 and nodes[0] == (1, 0, None, 2, 1, 1, 5)


def test_empty_input_returns_no_nodes(spark):
    assert (
        ConversationTrie.build(corpora.make_df(spark, [], TURN_SCHEMA))
        .nodes()
        .collect()
        == []
    )


def test_id_digests_are_independent_of_run_size(spark):
    groups = {"hot": range(-1500, 1500), "one": [7], None: [9, 10]}
    df = spark.createDataFrame(
        [(name, n) for name, ids in groups.items() for n in ids[::-1]],
        "name string, n long",
    )
    expected = {
        name: hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        for name, ids in groups.items()
    }
    assert (
        dict(compute_id_list_digests(df, "name", "n", run_ids=100).collect())
        == expected
    )
