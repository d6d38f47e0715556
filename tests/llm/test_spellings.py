"""Spelling groups against a comparison of every pair of words."""

import random

import pytest

from thermolake.llm.spellings import group_spellings, split_words


def _near(a, b):
    """Whether one inserted, deleted or replaced letter turns a into b."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def _expected(counts):
    near = {w: [v for v in counts if _near(w, v)] for w in counts}
    form = {}
    for w, found in near.items():
        best = min(found, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 2 * counts[w] else None
    rows = set()
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, counts[w], len(near[w]), counts.get(form[w])))
    return rows


def test_groups_equal_pairwise_comparison(spark):
    # Made-up words over few letters, so that many are near and letters repeat in a row.
    draw = random.Random(5)
    counts = {"".join(draw.choices("aabé", k=draw.randint(5, 8))): draw.choice([3, 3, 5, 8, 40, 90]) for _ in range(300)}
    words = [(w,) for w, n in counts.items() for _ in range(n)]
    rare = [("aaaaaaaaaaaa",), ("aaaa",), ("aaaa",), ("aaaa",), (None,), (None,), (None,)]
    found = group_spellings(spark.createDataFrame(words + rare, "word string"))
    assert {tuple(r) for r in found.collect()} == _expected(counts)


def test_chain_of_forms_ends_at_its_last_word(spark):
    chain = ["abcde", "abcdef", "abcdefg", "abcdefgh", "abcdefghi", "abcdefghij"]
    words = [(w,) for i, w in enumerate(chain) for _ in range(3 * 2**i)]
    found = {r.word: r for r in group_spellings(spark.createDataFrame(words, "word string")).collect()}
    assert {r.root for r in found.values()} == {chain[-1]}
    assert [found[w].form for w in chain] == [*chain[1:], None]


def test_words_of_odd_texts(spark):
    docs = spark.createDataFrame(
        [(1, "École ÉCOLE x²y A1b", "en"), (2, None, "en"), (3, "", "en"), (None, "Wörter-Buch" * 20_000, "de")], "doc_id long, text string, word string"
    )
    found = split_words(docs)
    # Only A to Z change to lower case.
    assert [r.word for r in found.where("doc_id = 1").collect()] == ["École", "École", "x", "y", "a", "b"]
    assert found.where("doc_id is null").count() == 20_001


def test_no_words(spark):
    assert group_spellings(spark.createDataFrame([], "word string")).count() == 0
    with pytest.raises(ValueError):
        group_spellings(spark.createDataFrame([], "word string"), ratio=1.0)
