"""Spelling variants against all pairs of a small vocabulary."""

from __future__ import annotations

import random

import pytest

from sensorlake.llm import spelling


def near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at:] == b[at + 1 :] or a[at + 1 :] == b[at + 1 :]


def expected(counts: dict[str, int], dominance: float) -> dict:
    form, n_near = {}, {}
    for word, n in counts.items():
        others = [o for o in counts if near(word, o)]
        n_near[word] = len(others)
        best = min(others, key=lambda o: (-counts[o], o), default=None)
        form[word] = best if best and counts[best] >= dominance * n else None
    found = {}
    for word, n in counts.items():
        root = word
        while form[root]:
            root = form[root]
        found[word] = (form[word], root, n, n_near[word], counts.get(form[word]))
    return found


@pytest.mark.parametrize("alphabet, symbols", [("ab", 2), ("abcdefgé", 8), ("æøåßþabc日本", 4)])
def test_variants_match_all_pairs(spark, alphabet, symbols):
    draw = random.Random(len(alphabet))
    words = {"".join(draw.choices(alphabet, k=draw.randint(1, 7))) for _ in range(400)}
    words |= {w[:2] + draw.choice(alphabet) + w[2:] for w in list(words)[:100]}
    counts = {w: draw.choice([1, 2, 3, 10, 30, 100, 1000, 1000]) for w in sorted(words)}
    table = spark.createDataFrame(list(counts.items()), "word string, n long").repartition(3)
    rows = spelling.spelling_variants(table, dominance=3, symbols=symbols).collect()
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows} == expected(counts, 3)
    assert len(rows) == len(counts)


def test_long_words_and_no_words(spark):
    long = "xyz" * 40_000  # made up: one unbroken run of letters
    table = spark.createDataFrame([(long, 50), (long[:777] + long[778:], 2), (long + "zz", 3)], "word string, n long")
    rows = {len(r.word): r for r in spelling.spelling_variants(table).collect()}
    assert rows[len(long) - 1].root == long and rows[len(long) + 2].n_near == 0
    pairs = [(long, long[:-1]), (long[1:], long), ("q" + long[1:], long), (long[:-1] + "q", long), ("q" + long[1:], long[:-1]), (long[::-1], long)]
    checked = spark.createDataFrame(pairs, "a string, b string").select(spelling._one_edit("a", "b"))
    assert [r[0] for r in checked.collect()] == [True] * 4 + [False] * 2
    assert spelling.spelling_variants(table.limit(0)).count() == 0
    with pytest.raises(ValueError):
        spelling.spelling_variants(table, dominance=1)


def test_vocabulary_of_odd_texts(spark):
    texts = ["Straße STRASSE straße ÉTÉ été", None, "", "12 34", "d'Été-Straße", "Été"]
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, word int")
    words = spelling.word_occurrences(docs)
    assert {r.word: r.n for r in spelling.vocabulary(words, min_length=3, min_count=1).collect()} == {
        "straße": 3, "strasse": 1, "ÉtÉ": 1, "été": 1, "Été": 2}
    assert [r.word for r in spelling.vocabulary(words).collect()] == []
    assert [r.word for r in spelling.vocabulary(words, min_length=6).collect()] == ["straße"]
