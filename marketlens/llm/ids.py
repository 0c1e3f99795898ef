"""Token ids of texts under a vocabulary that drops white space, remembered word by word."""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

import numpy as np

from marketlens.llm.text import Memo, byte_symbols

#: Words of plain letters, which case folding leaves composed, and marks after them.
PLAIN = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,!?;:]*)")


class IdEncoder:
    """Ids as the tokenizers library gives them, without added special tokens.

    Vocabularies that drop white space encode each word by itself, so equal words are encoded
    once. Others are refused.
    """

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._library = Tokenizer.from_file(path)
        self._library.no_truncation()
        self._library.no_padding()
        apart = [i for word in ("A", "b1", ".") for i in self._ids([word])[0]]
        if self._ids(["A \n b1\t."])[0] != apart:
            raise ValueError(f"{path}: only vocabularies that drop white space are supported")
        symbols = byte_symbols()
        self._symbols = {c: "".join(symbols[b] for b in chr(c).encode()) for c in range(256)}
        self._runs = Memo(self._encode_runs)
        self._plain = True
        probes = [b"Word", b"don", "Élève,".encode(), b"x?!", "straße".encode()]
        self._plain = self._encode_words(probes) == [
            array("I", i).tobytes() for i in self._ids([p.decode() for p in probes])
        ]
        self._words = Memo(self._encode_words)

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self._library.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_runs(self, runs: list[str]) -> list[bytes]:
        tokenize = self._library.model.tokenize
        found = [r and tokenize(r.translate(self._symbols)) for r in runs]
        return [array("I", [t.id for t in tokens]).tobytes() for tokens in found]

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        # The vocabulary splits letters from marks, so plain words need only its merges.
        texts = [w.decode() for w in words]
        plain = [PLAIN.fullmatch(t) if self._plain else None for t in texts]
        letters = self._runs.lookup([m[1].lower() for m in plain if m])
        marks = self._runs.lookup([m[2] for m in plain if m])
        rest = iter(self._ids([t for t, m in zip(texts, plain, strict=True) if not m]))
        return [
            next(letters) + next(marks) if m else array("I", next(rest)).tobytes() for m in plain
        ]

    def encode(self, text: str | None, end: int) -> np.ndarray:
        """The ids of a text (none if it is null or empty) and then `end`."""
        ids = self._words.lookup((text or "").encode().split())
        return np.frombuffer(b"".join([*ids, end.to_bytes(4, "little")]), "<u4")


@lru_cache(maxsize=4)
def encoder(path: str) -> IdEncoder:
    """One per Python worker, so that what it remembers serves all its tasks."""
    return IdEncoder(path)
