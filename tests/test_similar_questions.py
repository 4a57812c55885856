"""Questions with nearly the same text, among many that share a small vocabulary."""

import random

import pytest
from pyspark.sql import functions as F

from reviewdesk.operators import similarity


def made_up_sets(count, vocabulary, sizes, seed):
    """Random sets of made-up words; every third is an earlier one with some words changed."""
    rng, sets = random.Random(seed), []
    for i in range(count):
        if i % 3 == 2:
            words = set(rng.choice(sets))
            for _ in range(rng.randrange(1 + len(words) // 5)):
                words ^= {f"w{rng.randrange(vocabulary)}"}
        else:
            size = rng.choice(sizes)
            words = set()
            while len(words) < size:
                words.add(f"w{int(vocabulary * rng.random() ** 2)}")
        sets.append(words or {"w0"})
    return sets


@pytest.mark.parametrize("t", [0.5, 0.8, 0.95])
def test_no_similar_pair_is_missed(spark, t):
    sets = made_up_sets(450, 900, [1, 2, 3, 4, 5, 8, 10, 20, 50, 62, 66, 80, 300], 5)
    questions = spark.createDataFrame([(f"{i:04}", " ".join(s)) for i, s in enumerate(sets)], "uuid string, body_searchable string")
    expected = {}
    for i, a in enumerate(sets):
        for j in range(i):
            alike = len(a & sets[j]) / len(a | sets[j])
            if alike >= t:
                expected[f"{j:04}", f"{i:04}"] = alike
    found = similarity.near_duplicate_questions(questions, t).collect()
    assert len(found) == len(expected) > 50
    assert {(a, b): alike for a, b, alike in found} == expected


def test_a_shared_vocabulary_makes_few_candidates(spark):
    sets = made_up_sets(6000, 400, [20, 30, 40], 6)
    frame = spark.createDataFrame([(sorted(s),) for s in sets], "words array<string>").distinct()
    numbered = similarity.number_sets(frame)
    candidates = similarity.candidate_pairs(numbered, 0.8)
    # Each set shares a rare word with hundreds of others.
    assert candidates.count() < 2 * similarity.similar_sets(numbered, 0.8).count()
    assert candidates.filter(F.col("_a") >= F.col("_b")).count() == 0


def test_only_asked_sets_are_searched_for(spark):
    frame = spark.createDataFrame([(sorted(s),) for s in made_up_sets(2000, 400, [5, 20, 40], 7)], "words array<string>").distinct()
    numbered = similarity.number_sets(frame)
    ids = {r._sid for r in numbered.filter("_n % 9 = 0").collect()}
    pairs = {(r._a, r._b) for r in similarity.similar_sets(numbered, 0.8).collect()}
    candidates = {(r._a, r._b) for r in similarity.candidate_pairs(numbered, 0.8, F.col("_n") % 9 == 0).collect()}
    expected = {pair for pair in pairs if ids & set(pair)}
    assert 0 < len(expected) <= len(candidates) < len(pairs)
    assert expected <= candidates
    assert all(ids & set(pair) for pair in candidates)
