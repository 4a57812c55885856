"""Exact copies, spelling variants and conversation trees against brute force."""

import hashlib
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from reviewdesk.llm.exact_copies import exact_copies, without_copies
from reviewdesk.llm.spelling import one_edit_apart, spelling_variants
from reviewdesk.llm.turn_tree import conversation_tree

DOCS = "doc_id long, text string"
TURNS = "conv_id long, turn int, role string, text string"


def test_exact_copies_match_brute_force(spark):
    random.seed(3)
    texts = ["", None, "a", "A", "a ", "é", "é", "long " * 20000]
    # One text has a large share of the rows.
    rows = [(i, random.choice(texts + ["common"] * 8 + [f"own {i}"] * 8)) for i in range(3000)]
    rows += [(5, rows[5][1]), (None, "common"), (None, "common")]
    table = spark.createDataFrame(rows, DOCS).withColumns({"address": F.lit("x"), "possible": F.lit(1), "row": F.lit(2)})
    largest, size = {}, Counter(t or "" for i, t in rows if i is not None)
    for i, text in rows:
        if i is not None:
            largest[text or ""] = max(i, largest.get(text or "", i))
    expected = [
        (i, i if i is None else largest[t or ""], 1 if i is None else size[t or ""], i is None or largest[t or ""] == i, hashlib.sha256((t or "").encode()).hexdigest())
        for i, t in rows
    ]
    key = lambda r: (r[0] is None, r[0] or 0)
    assert sorted(map(tuple, exact_copies(table).collect()), key=key) == sorted(expected, key=key)
    kept = without_copies(table)
    assert kept.columns == table.columns
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=lambda r: str(r)) == sorted(((i, t) for (i, t), e in zip(rows, expected) if e[3]), key=lambda r: str(r))


def test_no_documents_have_no_copies(spark):
    empty = spark.createDataFrame([], DOCS)
    assert exact_copies(empty).count() == without_copies(empty).count() == spelling_variants(empty).count() == 0


def brute_variants(texts):
    fold = lambda run: "".join(c.lower() if c < "\x80" else c for c in run)
    counts = Counter(fold(run) for text in texts for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}

    def edits(word):
        letters = {c for w in words for c in w}
        for i in range(len(word) + 1):
            yield word[:i] + word[i + 1 :]
            for c in letters:
                yield word[:i] + c + word[i:]
                yield word[:i] + c + word[i + 1 :]

    near = {w: {e for e in edits(w) if e in words and e != w} for w in words}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda o: (-words[o], o), default=None)
        form[w] = best if best and words[best] >= 2 * words[w] else None
    for w in words:
        root = w
        while form[root]:
            root = form[root]
        yield w, words[w], form[w], words.get(form[w]), len(near[w]), root


def test_spelling_variants_match_brute_force(spark):
    random.seed(5)
    parts = ["tion", "an", "é", "ss", "the", "o", "ÿ", "ba", "ab", "aaa", "ing", "Er"]
    vocabulary = ["".join(random.choices(parts, k=random.randint(2, 5))) for _ in range(400)] + ["a" * n for n in range(4, 14)] + ["x" * 3000, "x" * 3001]
    for word in list(vocabulary):
        for _ in range(random.randint(0, 4)):
            at = random.randrange(len(word))
            vocabulary.append(random.choice([word[:at] + word[at + 1 :], word[:at] + "o" + word[at:], word[:at] + "é" + word[at + 1 :]]))
    texts = [None, "", "12 _", *[" ".join(random.choices(vocabulary, [1 / (1 + i % 50) for i in range(len(vocabulary))], k=200)) for _ in range(100)], *["x" * 3000 + "." + "x" * 3001] * 5]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS).withColumn("word", F.lit("x"))
    found = spelling_variants(docs).select("word", "n", "form", "form_n", "n_near", "root").collect()
    expected = sorted(brute_variants(texts))
    assert any(row[2] and row[5] != row[2] for row in expected)
    assert sorted(map(tuple, found)) == expected


def test_one_edit():
    assert one_edit_apart("abc", "abd") and one_edit_apart("abc", "ac") and one_edit_apart("bc", "abc") and one_edit_apart("ab", "abc")
    assert not one_edit_apart("abc", "abc") and not one_edit_apart("abc", "acb") and not one_edit_apart("a", "abc")


def brute_tree(conversations):
    nodes = {}
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:d]), []).append(conv)
    children = Counter(node[:-1] for node in nodes if node)
    leaves, saved = Counter(), Counter()
    for node, members in nodes.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += node not in children
            saved[node[:d]] += (len(members) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
    for node, members in nodes.items():
        ends = ",".join(str(c) for c in sorted(c for c in members if len(conversations[c]) == len(node)))
        parent = min(nodes[node[:-1]]) if node else None
        yield min(members), len(node), parent, len(members), children[node], leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()


def test_conversation_tree_matches_brute_force(spark):
    random.seed(7)
    conversations = {c: [(random.choice(["user", ""]), random.choice(["yes", "no  no", ""])) for _ in range(random.randint(0, 6))] for c in range(200)}
    # A long conversation, others that leave it on the way, and many equal ones.
    long = [("user", f"turn {i % 7}") for i in range(150)]
    conversations |= {1000 + i: long[: i * 5] + [("user", "leave")] * (i % 3) for i in range(30)}
    conversations |= {2000 + i: long[:9] for i in range(100)}
    rows = [(c, t or None, role or None, text or None) for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    random.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "lost")], TURNS).withColumns({"node": F.lit("x"), "depth": F.lit(1)})
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    expected = sorted(brute_tree(conversations), key=str)
    # The small bound splits the tree over and over; the large one adds it up at once.
    for whole in (20, 1 << 16):
        assert sorted(map(tuple, conversation_tree(turns, ids, whole).collect()), key=str) == expected


def test_odd_conversation_tables(spark):
    assert conversation_tree(spark.createDataFrame([], TURNS)).count() == 0
    turnless = conversation_tree(spark.createDataFrame([], TURNS), spark.createDataFrame([(7,), (9,)], "conv_id long"))
    assert [r[:7] for r in turnless.collect()] == [(7, 0, None, 2, 0, 1, 0)]
