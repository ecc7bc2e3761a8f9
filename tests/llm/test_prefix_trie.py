"""The trie of conversation beginnings against a plain one, and the radix tree under it."""

import random
from collections import Counter

import plain
import pytest

from salesmart.llm.prefix_trie import prefix_trie
from salesmart.llm.radix_tree import Direct, Indexed, Listed, RadixTree

CONVERSATIONS = "conv_id long, turns array<struct<role: string, text: string>>"


def made_up(count, seed=1):
    """Made-up chats from a few short turns, so that many share a beginning, end early or are equal."""
    chooser = random.Random(seed)
    say = lambda: (chooser.choice(["user", "assistant"]), chooser.choice(["yes", "yes it is", "é 日本", ""]))
    return [(i * chooser.choice([1, 70_001]), [say() for _ in range(chooser.choice([0, 1, 2, 3, 6]))]) for i in range(count)]


@pytest.mark.parametrize("block_keys", [1, 2, 7, 20_000])
def test_nodes_equal_the_plain_trie_whatever_the_blocks(spark, block_keys):
    chats = made_up(300)
    found = prefix_trie(spark.createDataFrame(chats, CONVERSATIONS).repartition(5), block_keys)
    assert Counter(map(tuple, found.collect())) == plain.trie(chats)


def test_one_beginning_shared_by_most(spark):
    chats = [(i, [("user", "hello there"), ("assistant", f"chat {i}")]) for i in range(200)]
    chats += [(i, [("user", "hello there")]) for i in range(200, 400)] + [(-5, [("user", "hello")])]
    found = prefix_trie(spark.createDataFrame(chats, CONVERSATIONS).repartition(4), 10)
    assert Counter(map(tuple, found.collect())) == plain.trie(chats)


def test_nulls_count_as_empty_and_other_columns_are_ignored(spark):
    rows = [(1, None, "a"), (2, [], "b"), (3, [(None, None)], "c"), (4, [("", "")], None), (None, [("user", "x")], "d")]
    found = prefix_trie(spark.createDataFrame(rows, CONVERSATIONS + ", depth string"))
    assert Counter(map(tuple, found.collect())) == plain.trie([(1, []), (2, []), (3, [("", "")]), (4, [("", "")])])


def test_a_conversation_of_thousands_of_turns(spark):
    turns = [("user", str(i)) for i in range(3000)]
    found = prefix_trie(spark.createDataFrame([(1, turns), (2, turns[:2000])], CONVERSATIONS)).collect()
    assert len(found) == 3001
    assert {row["saved_tokens"] for row in found if row["depth"] == 0} == {2000}


def test_no_conversations_give_no_nodes(spark):
    assert prefix_trie(spark.createDataFrame([], CONVERSATIONS)).collect() == []


def test_radix_tree_walks_keys_in_order_and_resizes_its_nodes():
    chooser = random.Random(2)
    keys = {bytes(chooser.choices(range(256), k=chooser.choice([0, 1, 2, 3, 40]))) for _ in range(3000)}
    keys |= {b"ab" + bytes([i]) for i in range(10)} | {b"cd" + bytes([i]) for i in range(40)}
    tree = RadixTree()
    for key in chooser.sample(sorted(keys), len(keys)):
        tree.insert(key, key)
    assert [node.value for node, entered in tree.walk() if entered and node.value is not None] == sorted(keys)
    assert tree.size == len(keys)
    kinds = {type(node.children) for node, _ in tree.walk()}
    assert kinds == {Listed, Indexed, Direct}
