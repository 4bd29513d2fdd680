"""Token ids of whole texts, at a fraction of the tokenizer's own cost.

A byte-level tokenizer never joins what stands before and behind a white-space
boundary, so the ids of a text are those of its words in turn. Each task keeps
the ids of words it has seen. A vocabulary is two files of one name: base64
tokens with their ids (``.tiktoken``), and the tokenizer's definition
(``.json``), which lists the control tokens.
"""

from __future__ import annotations

import base64
import json
import re
from array import array
from functools import cache

import tiktoken

#: Words whose ids a task keeps, at most; it then starts anew.
CACHED_WORDS = 700_000

#: How a byte-level tokenizer parts a text before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: What the tokenizer's own pattern takes as white space.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_RUN = re.compile(f"^[{_SPACE}]|[{_SPACE}]{{2}}")
_CHUNK = re.compile(f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")


class _Ids(dict):
    """The ids of a chunk as 32-bit numbers. A key stands for itself behind a space, or behind a line end."""

    def __init__(self, vocabulary: str):
        super().__init__()
        with open(f"{vocabulary}.tiktoken", "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        with open(f"{vocabulary}.json", encoding="utf-8") as definition:
            self.control = {t["content"]: array("I", [t["id"]]).tobytes() for t in json.load(definition)["added_tokens"]}
        self._control = re.compile("(" + "|".join(map(re.escape, self.control)) + ")") if self.control else None
        self._encode = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.line_end = len(self["\n"])

    def __missing__(self, key: str) -> bytes:
        ids = self[key] = self.plain(key if key[:1] == "\n" else " " + key)
        return ids

    def plain(self, text: str) -> bytes:
        return array("I", self._encode(text)).tobytes()

    def of(self, text: str) -> bytes:
        """The ids of a whole text. A control token in it is taken as such, and parts the text."""
        parts = self._control.split(text) if self._control else [text]
        return b"".join([self.control[part] if k % 2 else self._words(part) for k, part in enumerate(parts)])

    def _words(self, text: str) -> bytes:
        if len(self) > CACHED_WORDS:
            self.clear()
        if _RUN.search(text):
            # Runs of white space, and any that a text begins with, form tokens of their own: take them apart as the tokenizer does.
            return b"".join([self[c[1:]] if c[0] == " " and len(c) > 1 and not c[1:].isspace() else self.plain(c) for c in _CHUNK.findall(text)])
        # A line end before each line's first word; the first line's is taken off again.
        return b"".join(map(self.__getitem__, ("\n" + text).replace("\n", " \n").split(" ")[1:]))[self.line_end :]


@cache
def ids_of(vocabulary: str) -> _Ids:
    return _Ids(vocabulary)
