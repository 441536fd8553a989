"""Token ids of whole texts, encoded inside tasks with a public tokenizer file.

The tokenizer drops white space and never merges across it, so a text's ids
are those of its pieces in order.  Each Python worker remembers the ids of the
pieces it has met, which spares most of the encoding: natural text repeats its
words.  Texts for which splitting could change the ids go to the tokenizer
whole.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

# File of the tokenizer used by default, in the folder that TOKENIZER_DIR names.
TOKENIZER_FILE = "word_bpe_49k.json"

# Pieces one worker remembers before it starts afresh; about 150 bytes each.
MEMO_PIECES = 1_000_000

# New words encoded in one call.
LEARN_TOGETHER = 1_000

# Lower-case Latin-1 letters, or a run of anything else but white space.
_LETTERS = "a-zªµºß-öø-ÿ"
_PIECES = re.compile(f"[{_LETTERS}]+|[^\\s{_LETTERS}]+")

# Control characters that Python takes for white space and the tokenizer does not.
_NOT_SPACE = "\x1c\x1d\x1e\x1f"


def tokenizer_path(path: str | None = None) -> str:
    """`path`, or the default file in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def _latin(text: str) -> bool:
    if text.isascii():
        return True
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return False
    return True


class PieceEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, with a memo of pieces."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.memo: dict[str, bytes] = {}
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype="<u4")

    def _learn_words(self, words: list[str]) -> None:
        """Remember the ids of new runs of letters; each is one word, so they are encoded together."""
        for i in range(0, len(words), LEARN_TOGETHER):
            part = words[i : i + LEARN_TOGETHER]
            ids = self._ids(" ".join(part))
            ends = ((np.flatnonzero(self.ends_word[ids]) + 1) * ids.itemsize).tolist()
            data = ids.tobytes()
            self.memo.update([(w, data[a:b]) for w, a, b in zip(part, [0, *ends], ends)])

    def _learn(self, chunks: set[str]) -> None:
        """Remember the ids of new chunks of text that lie between white space."""
        memo = self.memo
        mixed = [c for c in chunks if not c.isalpha()]
        # An apostrophe can join its neighbours into one token, so such chunks stay whole.
        parts = {c: [c] if "'" in c else [c[:-1], c[-1]] if c[:-1].isalpha() else _PIECES.findall(c) for c in mixed}
        new = {p for pieces in parts.values() for p in pieces}.union(chunks.difference(mixed)).difference(memo)
        self._learn_words([p for p in new if p.isalpha()])
        memo.update([(p, self._ids(p).tobytes()) for p in new if not p.isalpha()])
        memo.update([(c, b"".join([memo[p] for p in pieces])) for c, pieces in parts.items()])

    def encode(self, text: str) -> bytes:
        """The ids of the whole text."""
        if "<|" in text or not _latin(text) or any(c in text for c in _NOT_SPACE):
            return self._ids(text).tobytes()
        chunks = text.lower().split()
        new = set(chunks).difference(self.memo)
        if new:
            if len(self.memo) + len(new) > MEMO_PIECES:
                self.memo.clear()
                new = set(chunks)
            self._learn(new)
        return b"".join(map(self.memo.__getitem__, chunks))


@lru_cache(maxsize=2)
def encoder(path: str) -> PieceEncoder:
    """This worker's encoder for a tokenizer file; it outlives a task."""
    return PieceEncoder(path)


def encode_column(texts: pa.Array, path: str, end_id: int) -> list[bytes]:
    """Ids of each text (null: empty) as little-endian unsigned 32-bit integers, then `end_id`."""
    encode, end = encoder(path).encode, end_id.to_bytes(4, "little")
    return [encode(text.as_py() or "") + end for text in texts]
