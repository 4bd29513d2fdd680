"""Near duplicates and line dedup against plain loops over made-up documents."""

import re
from collections import defaultdict
from itertools import combinations

import pytest
import xxhash

from corpora import frame, odd_rows, rng, words
from tidelog.llm import line_dedup, simhash


def _fingerprint(text, size=3):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    shingles = [found[k : k + size] for k in range(len(found) - size + 1)] or ([found] if found else [])
    hashes = [xxhash.xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _roots(values, bits):
    root = {v: v for v in values}

    def top(v):
        while root[v] != v:
            v = root[v]
        return v

    for a, b in combinations(values, 2):
        if (a ^ b).bit_count() <= bits:
            root[top(a)] = top(b)
    return {v: top(v) for v in values}


def _near_copies(r):
    base = words(r, 800).split()
    rows = [(100 + k, " ".join([*base[:k], "changed", *base[k + 1 :]])) for k in range(12)]
    return rows + [(200 + k, words(r, 3)) for k in range(40)]


@pytest.mark.parametrize("bits", [0, 1, 2, 3])
def test_groups_match_a_comparison_of_all_pairs(spark, bits):
    r = rng()
    rows = odd_rows(r) + _near_copies(r)
    prints = [_fingerprint(t) for _, t in rows]
    root, ids = _roots(set(prints), bits), defaultdict(list)
    for (i, _), p in zip(rows, prints):
        ids[root[p]] += [] if i is None else [i]
    want = sorted((i or 0, p, min(ids[root[p]])if ids[root[p]] else 0) for (i, _), p in zip(rows, prints))
    found = simhash.near_duplicate_groups(frame(spark, rows), max_bits=bits).collect()
    assert sorted((r.doc_id or 0, r.fingerprint % 2**64, r.component_id or 0) for r in found) == want


def test_one_document_of_each_group_stays(spark):
    rows = odd_rows(rng()) + _near_copies(rng())
    docs = frame(spark, rows)
    kept = simhash.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    root = _roots({_fingerprint(t) for _, t in rows}, 2)
    assert sorted(root[_fingerprint(r.text)] for r in kept.collect()) == sorted(set(root.values()))
    assert simhash.keep_one_of_each_group(docs.limit(0)).count() == 0


def _without_repeats(rows, size=3):
    """Windows of lines in the order of ids; later ones go."""
    seen, out = set(), {}
    for i, text in sorted(rows):
        lines = text.split("\n")
        filled = [(k, line.strip(" ")) for k, line in enumerate(lines) if line.strip(" ")]
        gone = set()
        for k in range(len(filled) - size + 1):
            window = tuple(line for _, line in filled[k : k + size])
            if window in seen:
                gone |= set(range(filled[k][0], filled[k + size - 1][0] + 1))
            seen.add(window)
        out[i] = "\n".join(line for k, line in enumerate(lines) if k not in gone)
    return out


@pytest.mark.parametrize("sampled", [line_dedup.SAMPLED, 200])  # with a threshold of 2, all repeated windows are taken as common
def test_repeated_passages_go_except_for_the_first(spark, monkeypatch, sampled):
    monkeypatch.setattr(line_dedup, "SAMPLED", sampled)
    r = rng()
    passage = "\n".join(f"shared line {k}" for k in range(5))
    rows = [(k, "\n".join([*(f"own {k} {n}" for n in r.integers(0, 3, 4)), passage, "", f"end {k}"][:: 1 if k % 3 else -1])) for k in range(30)]
    rows.append((40, "\n".join(["same"] * 9)))
    got = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(frame(spark, rows)).collect()}
    assert got == _without_repeats(rows)


def test_repeated_sentences_go_from_within_lines(spark):
    passage = "The first sentence is shared.  So is the second one! And is the third?"
    rows = [
        (1, passage),
        (2, passage),
        (3, f"An own beginning. {passage} An own end."),
        (4, f"An own beginning here. {passage}\nA line of its own."),
        (5, f"A line ahead\n{passage} More in the same line."),
        (6, "Written by J. R. R. Miller."),
        (7, "Read by J. R. R. Smith."),
    ]
    got = {r.doc_id: (r.text, r.lines_removed) for r in line_dedup.remove_repeated_lines(frame(spark, rows)).collect()}
    assert got == {
        1: (passage, 0),
        2: ("", 3),
        3: ("An own beginning. An own end.", 3),
        4: ("An own beginning here.\nA line of its own.", 3),
        5: ("A line ahead\nMore in the same line.", 3),
        6: (rows[5][1], 0),
        7: (rows[6][1], 0),
    }


def test_line_dedup_bears_odd_rows(spark):
    rows = odd_rows(rng())
    docs = frame(spark, rows)
    found = line_dedup.remove_repeated_lines(docs)
    assert found.columns == [*docs.columns, "lines_removed"]
    assert sorted(map(str, ((r.doc_id, r.text) for r in found.collect()))) == sorted(map(str, rows))
    assert line_dedup.remove_repeated_lines(docs.limit(0)).count() == 0
