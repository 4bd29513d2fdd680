"""Packing, fingerprints, benchmark items and licences against plain computations over made-up documents."""

import hashlib
import os
import zlib
from itertools import combinations

import numpy as np
from tokenizers import Tokenizer

from corpora import frame, odd_rows, rng, words
from tidelog.llm import decontamination, fingerprints, jobs, licenses, packing
from tidelog.llm.text import mix


def _ids(text):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def test_packed_pieces_hold_the_tokenizers_ids_without_gaps(spark):
    rows = [(10 + k, t) for k, (_, t) in enumerate(odd_rows(rng()))] + [(30, " <|endoftext|> a\n\n b"), (31, "\xa0don't  ")]
    found = jobs.packed_sequences(frame(spark, rows)).collect()
    for i, text in rows:
        ids, own = _ids(text), sorted((r for r in found if r.doc_id == i), key=lambda r: r.piece)
        assert [r.piece for r in own] == list(range(len(own))) and sum(r.length for r in own) == len(ids)
        assert [r.length for r in own[1:]] == [2048] * (len(own) - 1)
        for r in own:
            assert r.ids_crc32 == zlib.crc32(np.array(ids[r.start : r.start + r.length], "<u4").tobytes())
    ends = {}
    for r in sorted(found, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 2048
    assert len(ends) == -(-sum(r.length for r in found) // 2048)
    assert jobs.packed_sequences(frame(spark, rows).limit(0)).count() == 0


def test_fullest_combination_matches_all_sums():
    r = rng()
    for _ in range(200):
        counts, room = np.append(0, r.integers(0, 3, 12)), int(r.integers(0, 30))
        sums = {0}
        for length, n in enumerate(counts):
            sums = {s + length * k for s in sums for k in range(n + 1)}
        chosen = packing.fullest(counts, room)
        assert all(n <= counts[length] for length, n in chosen.items())
        assert sum(length * n for length, n in chosen.items()) == max(s for s in sums if s <= room)


def test_syncmers_are_kmers_with_the_smallest_part_at_an_edge():
    points = rng().integers(97, 100, 500).astype(np.uint32)
    small = fingerprints._inner_hashes(points)
    width = fingerprints.ANCHOR - fingerprints.INNER + 1
    want = [k for k in range(len(points) - fingerprints.ANCHOR + 1) if min(small[k : k + width]) in (small[k], small[k + width - 1])]
    assert fingerprints.closed_syncmers(points)[0].tolist() == want
    assert len(np.unique(mix(np.arange(1000, dtype=np.uint64)))) == 1000


def test_short_texts_have_fingerprints_of_their_own():
    r = rng()
    for size in range(1, 60):
        for _ in range(20):
            a, b = (fingerprints.fingerprint("".join(map(chr, r.integers(97, 123, size)))) for _ in range(2))
            assert len(a[0]) and fingerprints.likeness(a, a) == 1
            assert size < 8 or fingerprints.likeness(a, b) == 0
    assert not len(fingerprints.fingerprint("")[0])


def test_fingerprints_of_edited_texts(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "RANGE_CHARS", 4000)  # several ranges, whose borders must not show
    r = rng()
    rows = [(3 * k, t) for k, (_, t) in enumerate(odd_rows(r))] + [(100 + k, words(r, 200)) for k in range(30)]
    found = {r.doc_id: r for r in fingerprints.fingerprint_documents(frame(spark, rows)).collect()}
    texts = [t or "" for _, t in sorted(rows)]
    for (i, _), text, following in zip(sorted(rows), texts, [*texts[1:], texts[0]], strict=True):
        moved = len(text) // 4
        edited = text[: len(text) - moved] + following[:moved]
        assert (found[i].n_chars, found[i].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert found[i].fingerprint == fingerprints.as_text(fingerprints.fingerprint(text))
        if len(text) > 500:
            assert found[i].near_edited > 0.5 > 0.1 > found[i].near_next
    assert fingerprints.fingerprint_documents(frame(spark, odd_rows(r))).count() == len(odd_rows(r))
    assert fingerprints.fingerprint_documents(frame(spark, rows).limit(0)).count() == 0


def test_benchmark_items_are_found_with_replaced_words(spark):
    r = rng()
    items = [(k, words(r, 15, 10_000)) for k in range(8)] + [(8, None), (9, "not there"), (10, "")]
    rows = odd_rows(r)
    for k, item in items[:8]:
        changed = item.split()
        for at in r.choice(15, k % 5, replace=False):  # up to 3 of 15 leave 0.8 of them
            changed[at] = "other"
        rows.append((50 + k, f"{words(r, 40)}\n{', '.join(changed).upper()} {words(r, 20)}"))
    found = decontamination.find_benchmark_items(frame(spark, rows), spark.createDataFrame(items, "item_id bigint, text string")).collect()
    assert sorted((r.doc_id, r.item_id, r.start, r.matched) for r in found) == [(50 + k, k, 40, 15 - k % 5) for k in range(8) if k % 5 <= 3]
    assert decontamination.find_benchmark_items(frame(spark, rows), spark.createDataFrame([], "item_id bigint, text string")).count() == 0


def test_items_of_any_length_are_found_with_any_fifth_of_their_words_replaced(spark):
    items, rows = [], []
    for n in range(1, 16):
        item = [f"q{n}x{k}" for k in range(n)]
        items.append((n, "«" + " ".join(item) + "?"))
        for replaced in combinations(range(n), n // 5):
            changed = ["other" if k in replaced else w for k, w in enumerate(item)]
            rows.append((len(rows) * 20 + n, f"“{' '.join(['before'] * (len(rows) % 3) + changed)} after it"))
    found = decontamination.find_benchmark_items(frame(spark, rows), spark.createDataFrame(items, "item_id bigint, text string")).collect()
    assert sorted((r.doc_id, r.item_id, r.start) for r in found) == sorted((i, i % 20, i // 20 % 3) for i, _ in rows)


def test_memory_does_not_grow_with_the_square_of_a_text_that_repeats_an_item(spark):
    item = "the quick brown fox jumps over a lazy dog while seven wizards mix potions near old stone bridges"
    docs, items = [(1, f"first {f'{item} ' * 500}"), (2, f"{'before ' * 200}{item}")], [(1, item)]
    found = decontamination.find_benchmark_items(frame(spark, docs), spark.createDataFrame(items, "item_id bigint, text string")).collect()
    assert sorted((r.doc_id, r.start, r.matched) for r in found) == [(1, 1, 18), (2, 200, 18)]


def test_licences_are_found_reflowed_and_repeated(spark):
    grant = licenses.TEMPLATES["MIT grant"]
    commented = "\n".join(f" * {grant[k : k + 60]}" for k in range(0, len(grant), 60)).replace("without restriction", "with no limit")
    rows = [*odd_rows(rng()), (20, f"code\n{grant}\nmore code here\n{grant}"), (21, grant[: len(grant) // 2]), (22, commented)]
    found = licenses.find_licenses(frame(spark, rows)).where("license = 'MIT grant'").collect()
    assert [(r.doc_id, r.coverage) for r in found if r.doc_id == 20] == [(20, 1.0)] * 2
    assert {r.doc_id for r in found} == {20, 22}
    (place,) = {rows[-3][1][r.first_char : r.end_char] for r in found if r.doc_id == 20}
    assert place == grant.rstrip(".")


def test_every_license_is_found_reflowed_and_edited(spark):
    names, rows = list(licenses.TEMPLATES), []
    for k, text in enumerate(licenses.TEMPLATES.values()):
        words = text.split()
        if len(words) > 12:
            words[len(words) // 2] = "changed"
        lines = [" ".join(words[at : at + 7]) for at in range(0, len(words), 7)]
        rows.append((k, "Some code\n# " + "\n# ".join(lines) + "\nmore code"))
    found = {(r.doc_id, r.license) for r in licenses.find_licenses(frame(spark, rows)).collect()}
    assert {(k, name) for k, name in enumerate(names)} <= found
    # The notices of the GNU licenses differ in a word or two; each is only taken for itself.
    gnu = {"GPL notice", "LGPL notice", "AGPL notice"}
    assert {(k, name) for k, name in found if name in gnu} == {(names.index(name), name) for name in gnu}


def test_alignment_recurses_between_anchors():
    text, template = "a x b b c d e".split(), "a b b c e".split()
    assert licenses.align(text, template) == [(0, 0), (2, 1), (3, 2), (4, 3), (6, 4)]
