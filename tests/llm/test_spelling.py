"""Spelling groups against all single edits of every word."""

import random
import re
from collections import Counter

import numpy as np

from spark_insights.llm import spelling


def expected_groups(texts, factor=10):
    runs = (re.findall("[A-Za-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t)) for t in texts if t)
    n = {w: k for w, k in Counter(w for found in runs for w in found if len(w) > 6).items() if k > 1}
    letters = {c for w in n for c in w}
    rows, form = [], {}
    for w in n:
        edits = {w[:i] + c + w[i + r:] for i in range(len(w) + 1) for c in [*letters, ""] for r in (0, 1)} - {w}
        near = sorted((-n[e], e) for e in edits if e in n)
        if near and -near[0][0] >= factor * n[w]:
            form[w] = near[0][1]
        rows.append((w, n[w], len(near)))
    root = lambda w: root(form[w]) if w in form else w
    return sorted((*r, form.get(r[0]), n.get(form.get(r[0])), root(r[0])) for r in rows)


def test_spellings_against_all_edits(spark):
    pick = random.Random(5)
    # made-up words: edits of edits of some common ones, over 512 that share most letters, and a very long pair
    common = ["importance", "Éternité", "aaaaaaaaa", "abababab", "straßenbahn", "x" * 3000 + "y", "word×word"]
    words = [w for w in common for _ in range(300)] + [f"{a}{b}vwxyz" for a in "abcdefghijklmnopqrstuvwxyzàáâã" for b in "abcdefghijklmnopqrstuvwxyzàáâã"] * 2
    for _ in range(3000):
        w = list(pick.choice(common[:5]))
        for _ in range(pick.choice([1, 1, 1, 2, 3])):
            i = pick.randrange(len(w))
            w[i:i + pick.randint(0, 1)] = pick.choice(["", "a", "b", "é"])
        words.append("".join(w))
    words += ["x" * 3000] * 2
    pick.shuffle(words)
    texts = [" ,1".join(words[i:i + 50]) for i in range(0, len(words), 50)] + [None, "", "12 --"]
    docs = spark.createDataFrame([(t, "w", 1) for t in texts], "text string, word string, n int").repartition(3)
    found = spelling.group_spellings(docs).select("word", "n", "n_near", "form", "form_n", "root").collect()
    assert sorted(map(tuple, found)) == expected_groups(texts)


def test_tables_without_words(spark):
    docs = spark.createDataFrame([("short", 1), (None, 2)], "text string, doc_id int")
    assert spelling.group_spellings(docs).count() == spelling.group_spellings(docs.limit(0)).count() == 0


def test_index_compares_only_within_groups_and_across_blocks():
    words = ["letters", "lettera", "letter", "letters"]
    pairs = lambda group, block: sorted(zip(*(x.tolist() for x in spelling.one_edit_apart(words, np.array(group), np.array(block)))))
    assert pairs([0, 0, 0, 1], [-1] * 4) == [(0, 1), (0, 2), (1, 0), (1, 2), (2, 0), (2, 1)]
    assert pairs([0, 0, 0, 1], [0, 1, 1, -1]) == [(0, 1), (0, 2), (1, 0), (2, 0)]
