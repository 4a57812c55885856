"""Duplicates of documents, lines and vectors against brute force; token ids against the tokenizers' own."""

import os
import random
import re
import zlib

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from reviewdesk.llm import line_dedup, near_duplicates, token_files, vector_duplicates


def roots(ids, linked):
    """{id: least id reachable} by comparing all pairs."""
    root = {i: i for i in ids}
    for a in ids:
        for b in ids:
            if a < b and root[a] != root[b] and linked(a, b):
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = {i: new if r == old else r for i, r in root.items()}
    return root


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} if words else set()


def test_documents_left_in_a_bucket_are_linked_in_blocks():
    import pandas as pd

    sets = {1: range(100), 2: range(10, 110), 3: range(20, 120), 4: range(500, 600), 5: range(505, 605)}
    found = near_duplicates._links_within(pd.DataFrame({"id": list(sets), "shingles": [np.array(x) for x in sets.values()]}))
    assert sorted(zip(found["a"], found["b"])) == [(1, 2), (1, 3), (4, 5)]


def edited(line, times):
    for _ in range(times):
        at = random.randrange(len(line))
        line = line[:at] + random.choice(["", "x" + line[at : at + 1], "y"]) + line[at + 1 :]
    return line


def test_lines_within_the_edits_share_a_key(spark):
    random.seed(2)
    pairs = []
    for _ in range(3000):
        line = "".join(random.choices("abcdé ", k=random.randint(40, 60)))
        pairs.append((line, edited(line, 2)))
    table = spark.createDataFrame([(i, *pair) for i, pair in enumerate(pairs)], "i int, a string, b string").filter(F.levenshtein("a", "b") <= 2)
    keys = [line_dedup.with_keys(table.select("i", line_dedup.wide(F.col(c)).alias("wide")), "wide", line_dedup._places(2)).select("i", "key") for c in "ab"]
    assert keys[0].join(keys[1], ["i", "key"]).select("i").distinct().count() == table.count() > 2000


def test_unlike_lines_with_a_common_segment_match_brute_force(spark):
    # Made-up lines: many share their first, middle or last part, and some are near copies of others.
    random.seed(8)
    letters = lambda n: "".join(random.choices("abcdefé", k=n))
    common, lines = [letters(20) for _ in range(3)], []
    for i in range(500):
        parts = [letters(random.choice([19, 20, 20, 21])) for _ in range(3)]
        parts[i % 3] = common[i % 3]
        lines += [edited("".join(parts), k) for k in range(random.choice([1, 1, 1, 2, 3]))]
    table = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "doc_id long, text string")
    close = table.crossJoin(table.toDF("other", "other_text")).filter("doc_id < other AND levenshtein(text, other_text, 2) >= 0")
    linked = {(r.doc_id, r.other) for r in close.select("doc_id", "other").collect()}
    first = roots(range(len(lines)), lambda a, b: (a, b) in linked)
    assert len(linked) > 200
    found = {r.doc_id for r in line_dedup.without_repeated_lines(table, keep_emptied=False).collect()}
    assert found == set(first.values())


def test_vector_links_match_brute_force(spark):
    rng = np.random.default_rng(4)
    rows = []
    for group in range(60):
        base = rng.normal(size=16)
        rows += [(base + rng.normal(size=16) * 0.05, group % 3) for _ in range(rng.integers(1, 12))]
    rows = [(i, [float(x) for x in v], label) for i, (v, label) in enumerate(rows)]
    rows += [(900, rows[0][1], 0), (901, [x * 3 for x in rows[0][1]], 0), (902, rows[0][1], None), (903, None, 0), (904, [0.0] * 16, 0)]
    rows += [(905, [float("nan")] * 16, 0), (906, [None] * 16, 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    usable = {i: (np.array(v) / np.linalg.norm(v), label) for i, v, label in rows if i < 902}
    near = lambda a, b: usable[a][1] == usable[b][1] and usable[a][0] @ usable[b][0] >= 0.93
    links = {i: sum(near(i, j) for j in usable if j != i) for i in usable}
    found = {r.vec_id: r for r in vector_duplicates.link_vectors(table).collect()}
    assert len(found) == len(rows)
    assert all(found[i].n_links <= links[i] for i in usable)
    assert sum(found[i].n_links for i in usable) >= 0.9 * sum(links.values())
    expected = roots(list(usable), near)
    assert np.mean([found[i].component_id == expected[i] for i in usable]) >= 0.95
    assert all((found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True) for i in range(902, 907))


def test_vector_links_are_counted_across_many_shards(spark, monkeypatch):
    # 240 centres, fitted on few of the vectors, as in a table of millions.
    monkeypatch.setattr(vector_duplicates, "SHARD_ROWS", 10)
    monkeypatch.setattr(vector_duplicates, "SAMPLE_ROWS", 300)
    rng = np.random.default_rng(7)
    first, aside = rng.normal(size=(2, 1200, 32))
    first /= np.linalg.norm(first, axis=1, keepdims=True)
    aside -= (aside * first).sum(axis=1, keepdims=True) * first
    second = 0.935 * first + np.sqrt(1 - 0.935**2) * aside / np.linalg.norm(aside, axis=1, keepdims=True)
    vectors = np.concatenate([first, second])
    table = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, label int")
    links = (vectors @ vectors.T >= 0.93).sum(axis=1) - 1
    linked = vector_duplicates.link_vectors(table)
    found = {r.vec_id: r.n_links for r in linked.collect()}
    assert all(found[i] <= n for i, n in enumerate(links))
    assert sum(found.values()) >= 0.9 * links.sum()
    audited = range(0, len(vectors), 10)
    assert vector_duplicates.audit_recall(table, linked, 10) == pytest.approx(sum(found[i] for i in audited) / links[audited].sum())


@pytest.fixture(scope="module")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]


ODD_TEXTS = [None, "", " ", "a  b", " a\n\n b ", "x" * 700, "é中\t<|endoftext|> don't", "▁a ▁", " " * 90, "ab  " * 60 + "the end", "the words of a text, and more. " * 30]


def test_frames_hold_any_ids():
    rng = np.random.default_rng(5)
    for ids in ([], [5], [2**32 - 1, 0, 7] * 5, range(9000), [3] * 4097, rng.integers(0, 50_000, 10_000), [*range(50), 4_000_000_000]):
        ids = np.array(ids, np.uint32)
        assert (token_files.unpack_ids(token_files.pack_ids(ids)) == ids).all()
