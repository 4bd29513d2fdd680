"""Quality, language and language-model scores: held-out accuracy, exact counts and odd rows."""

import math
import os
import re
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpora import frame, odd_rows, rng
from tidelog.llm import jobs, lm
from tidelog.sources.tables import table


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_quality_of_held_out_documents(spark, folder):
    scored = jobs.quality_scores(spark, folder).where("held_out").join(table(spark, folder, "labels"), "doc_id").collect()
    assert len(scored) > 20
    assert np.mean([r.predicted == r.quality for r in scored]) > 0.95


def test_language_of_held_out_documents(spark, folder):
    docs = table(spark, folder, "documents").select("doc_id", "lang", "text")
    found = jobs.document_languages(spark, folder).join(docs, "doc_id").where("held_out and lang is not null and length(text) > 40").collect()
    assert np.mean([r.lang_pred == r.lang for r in found]) > 0.9


def test_models_bear_odd_rows_and_empty_tables(spark):
    from tidelog.llm import language, quality

    docs = frame(spark, odd_rows(rng()))
    nothing = docs.limit(0)
    model = quality.fit(docs, spark.createDataFrame([(6, 0), (7, 1), (8, 1)], "doc_id bigint, quality int"))
    assert all(0 <= r.score <= 1 for r in quality.score_quality(docs, model).collect())
    unlearned = quality.fit(nothing, spark.createDataFrame([], "doc_id bigint, quality int"))
    assert {r.score for r in quality.score_quality(docs, unlearned).collect()} == {0.5}
    found = language.identify_languages(docs, language.fit(docs.withColumn("lang", docs.mask))).collect()
    assert Counter(r.lang_pred for r in found) == {"m": 7, "und": 3}
    assert {r.lang_pred for r in language.identify_languages(docs, language.fit(nothing)).collect()} == {"und"}
    assert quality.score_quality(nothing, model).count() == 0


def _tokens(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or "")), None]


def test_counts_and_base_score_are_exact(spark, monkeypatch):
    monkeypatch.setattr(lm, "FREQUENT_WORDS", 50)  # most words take the way over the join
    rows = odd_rows(rng())
    docs = frame(spark, rows)
    trained = [r for r in rows if r[0] != 7]
    counts = Counter(t for _, text in trained for t in _tokens(text))
    total, size = sum(counts.values()), sum(counts.values()) + 0.5 * (len(counts) + 1)
    model, known = lm.fit(docs.where("doc_id is null or doc_id <> 7"))
    found = lm.score_texts(docs, model, known).collect()
    want = sorted((i or 0, len(t), sum(w in counts for w in t), sum(math.log10((counts[w] + 0.5) / size) for w in t)) for i, t in ((i, _tokens(t)) for i, t in rows))
    for row, (i, n, n_known, base) in zip(sorted(found, key=lambda r: (r.doc_id or 0, r.n_tokens, r.n_known, r.base_score)), want, strict=True):
        assert (row.doc_id or 0, row.n_tokens, row.n_known, row.train_tokens) == (i, n, n_known, total)
        assert row.base_score == pytest.approx(base, rel=1e-9)
        assert row.score <= 0
    assert lm.score_texts(docs.limit(0), model, known).count() == 0


def test_scores_equal_a_plain_model_with_all_counts(spark, monkeypatch):
    monkeypatch.setattr(lm, "BLOCK_TEXT", 2000)
    monkeypatch.setattr(lm, "PART_BYTES", 20_000)
    monkeypatch.setattr(lm, "ROOM", 200)  # so wide a filter takes next to nothing for seen that isn't
    monkeypatch.setattr(lm, "FREQUENT_WORDS", 20)
    r = rng()
    texts = [" ".join(f"w{int(w)}" for w in r.zipf(1.3, int(r.integers(0, 60))) % 5000) for _ in range(300)]
    docs = frame(spark, list(enumerate(texts)))
    model, known = lm.fit(docs.where("doc_id < 200"))
    assert len(model.filter) > 2

    def rounded(n):
        at = np.searchsorted(lm.LEVELS, n, "right")
        return (lm.LEVELS[at - 1] + lm.LEVELS[at] - 1) / 2 if n else 0

    words, pairs = Counter(), Counter()
    for text in texts[:200]:
        words.update(_tokens(text))
        pairs.update(zip([None, *_tokens(text)], _tokens(text)))
    size = words.total() + 0.5 * (len(words) + 1)
    for row in lm.score_texts(docs, model, known).collect():
        want = 0
        for before, word in zip([None, *_tokens(texts[row.doc_id])], _tokens(texts[row.doc_id])):
            context = rounded(words[before])
            weight = model.weights[int(math.log2(context + 1))]
            likely = (1 - weight) * (rounded(words[word]) + 0.5) / size + weight * min(rounded(pairs[before, word]), context) / max(context, 1)
            want += math.log10(likely)
        assert row.score == pytest.approx(want, rel=1e-9)


def test_a_filter_half_full_reads_no_count_too_low(spark):
    texts = [f"a{k} b{k} c{k % 100}" for k in range(5000)]
    model, _ = lm.fit(frame(spark, list(enumerate(texts))))
    import pyarrow as pa

    seen, _ = next(lm.tokens(pa.array(texts)))
    new, _ = next(lm.tokens(pa.array([text.replace("b", "d") for text in texts])))
    assert (model.frequency(lm.pairs(seen)) >= 1).all()
    assert 0.02 < np.mean(model.frequency(new[1::4]) > 0) < 0.1


def test_an_untrained_model_still_scores(spark):
    docs = frame(spark, odd_rows(rng()))
    model, known = lm.fit(docs.limit(0))
    assert all(r.n_known == 0 and r.base_score == 0 for r in lm.score_texts(docs, model, known).collect())


def test_weights_are_fitted_on_every_text(spark):
    phrase = "one two three four five six seven eight"
    few = frame(spark, [(k, phrase) for k in range(5)])
    model, _ = lm.fit(few)
    unnamed, _ = lm.fit(few.withColumn("doc_id", F.lit(None).cast("bigint")))
    assert model.weights.max() > 0.5
    assert unnamed.weights.tolist() == model.weights.tolist()


def test_a_text_scores_alike_behind_any_other():
    import pyarrow as pa

    from tidelog.llm.quality import term_counts
    from tidelog.llm.text import slices

    texts = ["Ends in a row of marks!!!", "", "Short.", "x", "1234 and so on", "Short."]
    together = np.vstack([term_counts(part) for part in slices(pa.array(texts))])
    alone = np.vstack([term_counts(part) for text in texts for part in slices(pa.array([text]))])
    assert (together == alone).all()


def test_phrases_equal_a_plain_parse():
    from tidelog.llm.language import _steps, phrases, suffix_automaton

    r = rng()
    for _ in range(50):
        sample, text = r.integers(0, 4, 60), r.integers(0, 6, 40)  # the sample lacks two of the letters
        count, at = 0, 0
        while at < len(text):
            size = next(n for n in range(len(text) - at, -1, -1) if n == 0 or any((sample[k : k + n] == text[at : at + n]).all() for k in range(61 - n)))
            count, at = count + 1, at + max(size, 1)
        found = phrases(text.reshape(-1, 1).astype(np.int32), np.array([len(text)]), _steps(suffix_automaton(sample, 6)))
        assert found.tolist() == [count]


def test_repeated_ngrams_are_looked_up_once(monkeypatch):
    looked_up, levels = [], lm.Part.levels
    monkeypatch.setattr(lm.Part, "levels", lambda part, ngrams, block: looked_up.extend(ngrams) or levels(part, ngrams, block))
    bits = np.full(8, 255, np.uint8)  # every n-gram has every level
    part = lm.Part(0, np.zeros(1, np.uint64), np.full(1, 64, np.uint64), bits)
    model = lm.Model([SimpleNamespace(value=part)], 1, None, 1, 1, np.zeros(1))
    assert (model.frequency(np.array([7, 9, 7, 7], np.uint64)) == lm._MIDDLE[-1]).all()
    assert sorted(looked_up) == [7, 9]
