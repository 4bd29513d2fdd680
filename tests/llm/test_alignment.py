"""Token alignment against a plain one, from whole texts and byte by byte."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from tidelog.llm import alignment, perfect_hash

FOLDER = os.environ["TOKENIZER_DIR"]
FILES = f"{FOLDER}/byte_bpe_50k", f"{FOLDER}/piece_bpe_32k.model"

# Texts made up for the test: odd white space, control strings, bytes beyond ASCII, and one that no token can give back.
TEXTS = [
    "The cat sat.", " two  spaces ", "line\nline\r\n end \r", "tabs\t\tand 　wide space", "<|endoftext|> </s> <0x41>", "naïve 日本語 😀😀 é",
    "a\x00b\x1cc!\x1cd", "\n", " ", "   ", "", None, "lost ▁ mark", "The cat sat.", "x" * 300, "don't we'll, (a) [b]; 12345 3.14", "\r\r x\r", "﻿mark ​zero",
]


def byte_of_character():
    """The character that stands for each byte in a byte-level vocabulary: printable ones for themselves, the rest from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + k): b for k, b in enumerate(rest)}


def plain(texts):
    first, second = Tokenizer.from_file(f"{FILES[0]}.json"), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    first.encode_special_tokens = True
    own, counts, byte_of = [], Counter(), byte_of_character()
    for text in texts:
        links, groups, n = [], [], (0, 0)
        if text:
            a, b = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
            a_bytes = [bytes(byte_of[c] for c in first.id_to_token(k)) for k in a]
            b_bytes = [bytes([int(second.id_to_piece(k)[3:5], 16)]) if second.is_byte(k) else second.id_to_piece(k).replace("▁", " ").encode() for k in b]
            if b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
                of_a, of_b = ([k for k, part in enumerate(parts) for _ in part] for parts in (a_bytes, b_bytes))
                links = [(a[i], b[j]) for i, j in sorted(set(zip(of_a, of_b)))]
                n = len(a), len(b)
                ends_a, ends_b = np.cumsum([len(x) for x in a_bytes]), np.cumsum([len(x) for x in b_bytes])
                start = 0
                for end in sorted({*ends_a.tolist()} & {*ends_b.tolist()}):
                    groups.append("|".join(",".join(str(k) for k, e in zip(ids, ends) if start < e <= end) for ids, ends in ((a, ends_a), (b, ends_b))))
                    start = end
        counts.update(set(links))
        own.append((n, groups, links))
    best = {}
    for (a, _), n in counts.items():
        best[a] = max(n, best.get(a, 0))
    return [
        (*n, len(groups), len(links), sum(counts[x] == best[x[0]] for x in links), sum(counts[x] for x in links), hashlib.sha256(";".join(groups).encode()).hexdigest() if links else "")
        for n, groups, links in own
    ]


@pytest.mark.parametrize("part_pairs", [alignment.PART_PAIRS, 20])
def test_alignment_equals_a_plain_one(spark, part_pairs):
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(TEXTS)], "doc_id long, text string, pair string").repartition(3)
    rows = sorted(map(tuple, alignment.align_tokens(docs, *FILES, part_pairs=part_pairs).collect()))
    assert [r[1:] for r in rows] == plain(TEXTS)


def test_no_documents(spark):
    assert alignment.align_tokens(spark.createDataFrame([], "doc_id long, text string"), *FILES).count() == 0


@pytest.mark.parametrize("size", [0, 1, 2, 1000, 100_000])
def test_perfect_hash_numbers_every_key_once(size):
    keys = np.random.default_rng(size).permutation(3 * size)[:size].astype(np.int64) << 20
    assert sorted(perfect_hash.build(keys).numbers(keys).tolist()) == list(range(size))
