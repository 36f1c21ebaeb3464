"""The trie of conversations against one built from all their starts; all turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np

from exposure_lake.llm.conversation_trie import gather_turns, prefix_trie
from exposure_lake.llm.parentheses import BalancedParentheses

SCHEMA = "conv_id long, turns array<struct<role string, text string>>, depth string"


def _by_starts(conversations):
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id, turns, _ in conversations:
        turns = tuple((r or "", t or "") for r, t in turns or [])
        ends[turns].append(conv_id)
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
    children = Counter(start[:-1] for start in members if start)
    leaves, saved = Counter(), Counter()
    for start, some in members.items():
        words = len(re.findall("[^\x20\x09-\x0d]+", start[-1][1])) if start else 0
        for depth in range(len(start) + 1):
            leaves[start[:depth]] += children[start] == 0
            saved[start[:depth]] += (len(some) - 1) * words
    return Counter((min(some), len(s), min(members[s[:-1]]) if s else None, len(some), children[s], leaves[s], saved[s],
                    hashlib.sha256(",".join(map(str, sorted(ends[s]))).encode()).hexdigest()) for s, some in members.items())


def test_nodes_equal_those_of_all_starts_at_any_size_of_shards(spark):
    rng = random.Random(3)
    some = [(i * 7 % 997, [(rng.choice("ab"), rng.choice(["", "x y", "z", None])) for _ in range(rng.choice([0, 1, 1, 2, 3, 5, 9]))], "x") for i in range(400)]
    some += [(2000 + i, [("a", "x y"), ("b", "z")], None) for i in range(200)] + [(5, None, None), (5, [], None), (9000, [("a", "long")] * 800, None)]
    table = spark.createDataFrame(some, SCHEMA)
    for shard_turns in (1, 25, 100_000):
        assert Counter(map(tuple, prefix_trie(table, shard_turns).collect())) == _by_starts(some)


def test_an_empty_table_has_no_nodes_and_turns_are_ordered(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = spark.createDataFrame([(1, 2, "b", "two"), (1, None, None, "none"), (1, 1, "a", None), (1, 2, "a", "two")], "conv_id long, turn long, role string, text string")
    assert [tuple(t) for t in gather_turns(rows).first()["turns"]] == [("", "none"), ("a", ""), ("a", "two"), ("b", "two")]


def test_subtrees_end_at_the_matching_parenthesis():
    rng = random.Random(2)
    for _ in range(300):
        is_open, depth = [True], 1
        while depth:
            is_open.append(depth < 30 and len(is_open) < 80 and rng.random() < 0.6)
            depth += 1 if is_open[-1] else -1
        stack, close = [], {}
        for i, opening in enumerate(is_open):
            if opening:
                stack.append(i)
            else:
                close[stack.pop()] = i
        assert BalancedParentheses(np.array(is_open)).find_close().tolist() == [close[i] for i in sorted(close)]
