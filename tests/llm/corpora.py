"""Small corpora, all made up for the tests, with the odd rows that every operator must bear."""

import numpy as np

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, mask string, seed int, root bigint, _own string, _found string"


def frame(spark, rows):
    """Documents from (doc_id, text) pairs, with extra columns whose names operators use inside."""
    return spark.createDataFrame([(i, t, None, None, len(t or ""), "m", 1, 7, "o", "f") for i, t in rows], DOCS)


def words(rng, n, vocabulary=400):
    return " ".join(f"w{k}" for k in rng.integers(0, vocabulary, n))


def odd_rows(rng):
    """Null and empty texts, a null id, a repeated row, a repeated id, white space only, and a very long text."""
    again = words(rng, 60)
    rows = [(1, None), (2, ""), (None, words(rng, 30)), (3, again), (3, again), (3, words(rng, 30)), (4, " \n\t \n"), (5, "é漢 ß\x00 😀 word")]
    return [*rows, (6, words(rng, 50_000)), (7, again.upper())]


def rng():
    return np.random.default_rng(5)
