"""The trie against one built turn by turn."""

import hashlib
import random
from collections import defaultdict

from spark_insights.llm import prefix_trie

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def expected_nodes(paths):
    members, ends = defaultdict(list), defaultdict(list)
    for conv, path in sorted(paths.items()):
        prefix = 0
        for depth in range(len(path) + 1):
            prefix = hash((prefix, path[depth - 1])) if depth else 0
            members[prefix, depth].append((conv, path[depth - 1][1] if depth else ""))
            parent = (hash_before, depth - 1) if depth else None
            hash_before = prefix
            if parent:
                parents[prefix, depth] = parent
        ends[prefix, len(path)].append(conv)
    total = {node: [(len(m) - 1) * len(m[0][1].split()), 0, 0] for node, m in members.items()}
    for node in sorted(members, key=lambda n: -n[1]):
        total[node][1] = total[node][1] or 1
        if node[1]:
            up = total[parents[node]]
            up[0], up[1], up[2] = up[0] + total[node][0], up[1] + total[node][1], up[2] + 1
    digest = lambda found: hashlib.sha256(",".join(map(str, found)).encode()).hexdigest()
    return sorted(((m[0][0], node[1], members[parents[node]][0][0] if node[1] else None, len(m), total[node][2], total[node][1], total[node][0],
                    digest(ends[node])) for node, m in members.items()), key=repr)


parents = {}


def test_trie_against_one_built_turn_by_turn(spark):
    pick = random.Random(6)
    # made-up turns: many share their first ones; two conversations of several thousand turns part late
    paths = {c: [(pick.choice(["user", ""]), pick.choice(["", "a b", " c\td\n", "e"])) for _ in range(pick.randrange(6))] for c in range(400)}
    long = [("user", f"turn {i}") for i in range(5000)]
    paths |= {-7: long, 900: long[:3000], 901: long[:2048] + [("user", "other")], 902: long[:1], 10 ** 12: []}
    rows = [(c, None if i == 0 else i, role or None, text or None, 1) for c, path in paths.items() for i, (role, text) in enumerate(path)]
    pick.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "lost", 1)], "conv_id long, turn int, role string, text string, depth int").repartition(4)
    ids = spark.createDataFrame([(c,) for c in [*paths, 5]], "conv_id long")
    assert sorted(map(tuple, prefix_trie.build_trie(turns, ids).select(COLUMNS).collect()), key=repr) == expected_nodes(paths)


def test_small_and_empty_tables(spark):
    turns = spark.createDataFrame([(1, 1, "user", "a b"), (1, 1, "user", "a b")], "conv_id long, turn int, role string, text string")
    found = prefix_trie.build_trie(turns).select("conv_id", "depth", "n_convs", "n_leaves").collect()
    assert sorted(map(tuple, found)) == [(1, 0, 1, 1), (1, 1, 1, 1), (1, 2, 1, 1)]
    assert prefix_trie.build_trie(turns.limit(0)).count() == 0
