"""Token ids of whole texts, as the ``tokenizers`` library gives them.

A byte-level BPE vocabulary never joins text across a space that a word
follows. So a text is split at spaces, and each distinct word is encoded once a
task, by the faster ``tiktoken`` with the same vocabulary. Texts with unusual
white space or letters beyond Latin, where the two libraries may split
differently, go to ``tokenizers`` whole.
"""

from __future__ import annotations

import array
import base64
import os
import re

import numpy as np

SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
UNUSUAL = re.compile(r"^\s|^$|[^\x00-ɏ]|[\x1c-\x1f\x85\xa0]")
MAX_WORDS = 1_000_000  # words remembered, about 200 MB


class _Unusual(Exception):
    """A word whose text is encoded as a whole."""


class Words(dict):
    """The ids of a space and each word, as 32-bit numbers."""

    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        if UNUSUAL.search(word):
            raise _Unusual
        if len(self) >= MAX_WORDS:
            self.clear()
        ids = self[word] = array.array("I", self.encode(" " + word)).tobytes()
        return ids


class Tokenizer:
    """``byte_bpe_50k`` from a folder that holds it both as ``.json`` and as ``.tiktoken`` ranks."""

    def __init__(self, folder: str | None = None):
        import tiktoken

        self.folder = folder or os.environ["TOKENIZER_DIR"]
        with open(os.path.join(self.folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.fast = tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.words = Words(self.fast)
        self.whole = None

    def _encode_whole(self, text: str) -> np.ndarray:
        if self.whole is None:
            from tokenizers import Tokenizer as Library

            self.whole = Library.from_file(os.path.join(self.folder, "byte_bpe_50k.json"))
            self.whole.encode_special_tokens = True  # their strings are ordinary text here
        return np.array(self.whole.encode(text, add_special_tokens=False).ids, "<u4")

    def __call__(self, text: str) -> np.ndarray:
        first, space, rest = text.partition(" ")
        try:
            if UNUSUAL.search(first) and first:
                raise _Unusual
            begin = array.array("I", self.fast(first)).tobytes()
            return np.frombuffer(begin + b"".join(map(self.words.__getitem__, rest.split(" "))) if space else begin, "<u4")
        except _Unusual:
            return self._encode_whole(text)
