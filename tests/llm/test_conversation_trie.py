"""The trie of shared beginnings against one built from plain dictionaries."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from auditlens.llm import conversation_trie as trie


def plain_trie(conversations: dict[int, tuple]) -> set[tuple]:
    members, children = defaultdict(list), defaultdict(list)
    for conv_id in sorted(conversations):
        for depth in range(len(conversations[conv_id]) + 1):
            members[conversations[conv_id][:depth]].append(conv_id)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
    return {(members[n][0], len(n), members[n[:-1]][0] if n else None, len(members[n]), len(children[n]), leaves[n], saved[n],
             hashlib.sha256(",".join(str(c) for c in members[n] if conversations[c] == n).encode()).hexdigest()) for n in members}


@pytest.mark.parametrize("shard_turns", [3, 40, 1 << 20])
def test_equals_a_plain_trie_however_it_is_cut(spark, shard_turns):
    # Made-up chats over few different turns, so that many begin alike; a third are the same.
    chance = random.Random(3)
    turns = [("user", "a"), ("user", ""), ("", "é€"), ("assistant", "a"), ("a", "sk"), ("as", "k")]
    chats = {i: tuple(chance.choices(turns, k=chance.choice([0, 1, 2, 3, 9]))) for i in range(-20, 150)}
    chats |= {i: (turns[0],) * 4 for i in range(150, 230)} | {1_000: (turns[2],) * 200}
    rows = [(c, n if n else None, role or None, text or None, 0) for c, own in chats.items() for n, (role, text) in enumerate(own)]
    chance.shuffle(rows)
    found = trie.shared_beginnings(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, path int").repartition(4),
                                   spark.createDataFrame([(c,) for c in chats], "conv_id long"), shard_turns)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(plain_trie(chats), key=str)


def test_no_conversations_give_no_nodes(spark):
    assert trie.shared_beginnings(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).count() == 0


@pytest.mark.parametrize("nodes", [1, 2, 33, 700, 5000])
def test_closing_parentheses_are_found(nodes):
    chance, opens, excess = random.Random(nodes), [True], 1
    while opens.count(True) < nodes:
        up = excess == 1 or chance.random() < 0.55
        opens.append(up)
        excess += 1 if up else -1
    opens += [False] * excess
    stack, closing = [], {}
    for i, up in enumerate(opens):
        if up:
            stack.append(i)
        else:
            closing[stack.pop()] = i
    at = np.flatnonzero(opens)
    assert trie.Parentheses(np.array(opens)).find_close(at).tolist() == [closing[i] for i in at]
