"""The tree of shared beginnings against a plain dictionary of prefixes."""

import hashlib
from collections import defaultdict

from faregrid.llm.conversation_tree import prefix_tree

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def plain_tree(conversations):
    """All columns of every beginning, from nested loops over ``{id: turns}``."""
    members, children = defaultdict(list), defaultdict(set)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
    for node in members:
        if node:
            children[node[:-1]].add(node)

    def below(node):
        yield node
        for child in children[node]:
            yield from below(child)

    rows = []
    for node, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        under = list(below(node))
        rows.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
                     len(children[node]), sum(not children[n] for n in under),
                     sum((len(members[n]) - 1) * len(n[-1][1]) for n in under if n),
                     hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=repr)


def test_tree_equals_nested_loops(spark):
    # Made-up turns: copies, beginnings of others, nulls, repeated rows and a very long text.
    talks = {k: [("user", "hi"), ("assistant", "yes" * (k % 3))][:k % 4] for k in range(1, 40)}
    talks |= {5000: talks[3], 90: [("", "")], 91: [("", ""), ("", "")], 92: [("user", "z" * 200_000)],
              93: [("user", "h"), ("i", "")]}
    rows = [(c, t, role or None, text or None, "own") for c, turns in talks.items() for t, (role, text) in enumerate(turns)]
    rows += [(None, 1, "user", "nobody's", "own")]
    ids = spark.createDataFrame([(c,) for c in talks] * 2, "conv_id long")
    got = prefix_tree(spark.createDataFrame(rows, SCHEMA), conversations=ids).collect()
    assert sorted(map(tuple, got), key=repr) == plain_tree(talks)


def test_turns_without_number_come_first(spark):
    rows = spark.createDataFrame([(1, 0, "b", "", ""), (1, None, "a", "", ""), (2, 5, "a", "", "")], SCHEMA)
    assert sorted(map(tuple, prefix_tree(rows).collect()), key=repr) == plain_tree(
        {1: [("a", ""), ("b", "")], 2: [("a", "")]})
    assert prefix_tree(rows.limit(0)).count() == 0
