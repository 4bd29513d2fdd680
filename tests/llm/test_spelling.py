"""Spelling variants against a plain comparison of all words with all others."""

import random
from collections import Counter

import pytest

from tidelog.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def expected(texts, min_length=7, min_count=2, dominance=10):
    words = Counter(w for t in texts for w in spelling._LETTERS.findall(spelling.lower_ascii(t or "")))
    words = {w: n for w, n in words.items() if len(w) >= min_length and n >= min_count}
    form, rows = {}, {}
    for w, n in words.items():
        near = sorted((v for v in words if one_edit(w, v)), key=lambda v: (-words[v], v))
        form[w] = near[0] if near and words[near[0]] >= dominance * n else None
        rows[w] = (form[w], n, len(near), words[near[0]] if form[w] else None)
    for w in rows:
        root = w
        while form[root]:
            root = form[root]
        rows[w] = (w, rows[w][0], root, *rows[w][1:])
    return sorted(rows.values())


def found(spark, texts, **options):
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    return sorted(map(tuple, spelling.spelling_variants(docs, **options).collect()))


@pytest.mark.parametrize("seed", range(3))
def test_all_near_words_are_found(spark, seed):
    rng = random.Random(seed)
    # Made-up words of few letters, so that many are one edit apart, some by a letter inserted in the middle.
    base = ["".join(rng.choices("abé", k=rng.randint(6, 10))) for _ in range(150)]
    texts = [" ".join(rng.choices(base, k=60)) + ". " + " ".join(base[:3] * rng.randint(1, 40)) for _ in range(40)]
    assert found(spark, texts) == expected(texts)
    assert found(spark, texts, min_length=3, min_count=1, dominance=3) == expected(texts, 3, 1, 3)


def test_forms_lead_to_a_root_and_ties_to_the_first_word(spark):
    # Made-up words: each occurs ten times as often as the one before, and differs from it by one letter.
    chain = ["variantxyz " * 2, "variantxy " * 20, "variantx " * 200, "Variant " * 2000]
    ties = ["colourb " * 30, "coloura " * 30, "colouré " * 3]
    texts = [*chain, *ties, None, "", "12 ... !"]
    rows = found(spark, texts)
    assert rows == expected(texts)
    roots = {r[0]: (r[1], r[2]) for r in rows}
    assert roots["variantxyz"] == ("variantxy", "variant")
    assert roots["colouré"] == ("coloura", "coloura")


def test_lists_are_whole_in_any_blocks(spark):
    rng = random.Random(5)
    words = {"".join(rng.choices("abc", k=rng.randint(7, 8))) for _ in range(1500)}
    near = spelling.near_words(spark.createDataFrame([(w, 1) for w in words], "word string, n long"), block_rows=50)
    assert Counter((r.word, r.near) for r in near.collect()) == Counter((a, b) for a in words for b in words if one_edit(a, b))


def test_no_words_give_no_rows(spark):
    assert found(spark, []) == [] and found(spark, [None, "short"]) == []
