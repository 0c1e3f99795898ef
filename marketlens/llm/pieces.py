"""SentencePiece encoding whose pieces keep their place in the original text, and decoding."""

from __future__ import annotations

import hashlib
import re
from array import array
from functools import lru_cache

import numpy as np
import sentencepiece
from pyspark.sql import DataFrame
from sentencepiece import sentencepiece_model_pb2 as model_pb

from marketlens.llm.text import Memo, map_texts

BLANK = "▁"  # how pieces write a space


class CharacterMap:
    """The compiled character map of a model: a double-array trie over UTF-8 prefixes.

    The blob holds the trie's size in bytes, its 32-bit units, and zero-ended replacements.
    """

    def __init__(self, blob: bytes) -> None:
        size = int.from_bytes(blob[:4], "little")
        self._units = np.frombuffer(blob, "<u4", size // 4, 4).tolist() if blob else []
        self._replacements = blob[4 + size :]

    def __bool__(self) -> bool:
        return bool(self._units)

    def longest(self, data: bytes, start: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest mapped prefix of data[start:]."""
        if not self._units:
            return None
        found = None
        node = self._child(0)
        for i in range(start, len(data)):
            node ^= data[i]
            unit = self._units[node]
            if unit & 0x800000FF != data[i]:
                break
            node ^= self._child(node)
            if unit >> 8 & 1:
                found = i + 1 - start, self._units[node] & 0x7FFFFFFF
        if found is None:
            return None
        at = found[1]
        return found[0], self._replacements[at : self._replacements.index(0, at)]

    def _child(self, node: int) -> int:
        unit = self._units[node]
        return unit >> 10 << ((unit & 0x200) >> 6)


class PieceEncoder:
    """Encodes texts as the library does and gives every piece's byte span in the text.

    Models need byte fallback, white space as a prefix and no user-defined symbols.
    """

    def __init__(self, path: str) -> None:
        spec = model_pb.ModelProto()
        with open(path, "rb") as file:
            spec.ParseFromString(file.read())
        kinds = model_pb.ModelProto.SentencePiece
        inner = re.compile(f"[^{BLANK}]{BLANK}")
        if (
            not spec.trainer_spec.byte_fallback
            or spec.trainer_spec.treat_whitespace_as_suffix
            or any(p.type == kinds.USER_DEFINED or inner.search(p.piece) for p in spec.pieces)
        ):
            raise ValueError(f"{path}: this kind of model is not supported")
        self.decoder = sentencepiece.SentencePieceProcessor(model_proto=spec.SerializeToString())
        rules = spec.normalizer_spec
        self._map = CharacterMap(rules.precompiled_charsmap)
        self._prefix, self._squeeze = rules.add_dummy_prefix, rules.remove_extra_whitespaces
        self.is_byte = np.array([p.type == kinds.BYTE for p in spec.pieces])
        self._widths = np.array(
            [
                1 if p.type == kinds.BYTE else len(p.piece.replace(BLANK, " ").encode())
                for p in spec.pieces
            ]
        )
        # Texts reach the segmentation already normalised.
        rules.precompiled_charsmap = b""
        rules.add_dummy_prefix = rules.remove_extra_whitespaces = False
        self._segmenter = sentencepiece.SentencePieceProcessor(model_proto=spec.SerializeToString())
        self._words = Memo(self._encode_words)
        self._spaced = re.compile(" +[^ ]*|[^ ]+")

    def normalise(self, text: str) -> tuple[str, np.ndarray]:
        """The normalised text, and for each of its bytes and its end the byte it came from."""
        data = text.encode()
        parts: list[bytes] = []
        source: list[int] = []
        at, after_space = 0, self._squeeze
        while at < len(data):
            used, new = self._map.longest(data, at) or self._character(data, at)
            new = new.replace(BLANK.encode(), b" ")
            if after_space:
                new = new.lstrip(b" ")
            if new:
                if not parts and self._prefix:
                    parts.append(b" ")
                    source.append(at)
                parts.append(new)
                source += [at] * len(new)
                after_space = self._squeeze and new.endswith(b" ")
            at += used
        out, end = b"".join(parts), len(data)
        if self._squeeze and (kept := out.rstrip(b" ")) != out:
            out, end = kept, source[len(kept)]
        return out.decode(), np.array([*source[: len(out)], end], np.int64)

    @staticmethod
    def _character(data: bytes, at: int) -> tuple[int, bytes]:
        size = 1 + (data[at] >= 0xC0) + (data[at] >= 0xE0) + (data[at] >= 0xF0)
        return size, data[at : at + size]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        ids = self._segmenter.encode([w.replace(" ", BLANK) for w in words], num_threads=1)
        return [array("I", i).tobytes() for i in ids]

    def encode(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a text without begin and end, and the byte after each piece in the text.

        A piece starts where the one before it ends; bytes that normalisation drops belong to
        the piece after them.
        """
        if not text:
            return np.empty(0, "<u4"), np.empty(0, np.int64)
        source = None
        if self._map or self._squeeze or BLANK in text:
            text, source = self.normalise(text)
        elif self._prefix:
            text = " " + text
        # No piece has a space after another character, so words are encoded one by one.
        if text[:1] != " " or "  " in text or text[-1:] == " ":
            words = self._spaced.findall(text)
        else:
            words = [" " + w for w in text[1:].split(" ")]
        ids = np.frombuffer(b"".join(self._words.lookup(words)), "<u4")
        ends = self._widths[ids].cumsum()
        return ids, source[ends] if source is not None else ends - self._prefix


@lru_cache(maxsize=4)
def encoder(path: str) -> PieceEncoder:
    """One per Python worker, so that what it remembers serves all its tasks."""
    return PieceEncoder(path)


def encode_texts(docs: DataFrame, path: str, text: str = "text") -> DataFrame:
    """Ids of every text with begin and end ids, and the byte span of each piece between them.

    Returns doc_id, ids, starts, ends (arrays; spans without the begin and end ids). Null and
    empty texts have only those two ids.
    """

    def run(texts: list[str | None]) -> list[list]:
        own = encoder(path)
        rows = [(with_ends(own, ids), ends) for ids, ends in map(own.encode, texts)]
        starts = [np.concatenate([[0], ends[:-1]]) if len(ends) else ends for _, ends in rows]
        return [[ids for ids, _ in rows], starts, [ends for _, ends in rows]]

    return map_texts(docs, run, "ids array<int>, starts array<long>, ends array<long>", text)


def with_ends(own: PieceEncoder, ids: np.ndarray) -> np.ndarray:
    """The ids between the model's begin and end ids."""
    ends = np.array([own.decoder.bos_id(), own.decoder.eos_id()], "<u4")
    return np.concatenate([ends[:1], ids, ends[1:]])


def encoding_digests(docs: DataFrame, path: str, text: str = "text") -> DataFrame:
    """Digests of every text's ids and of the text that they decode to.

    Returns doc_id, n_tokens, ids_sha256 (32-bit little-endian ids), decoded_sha256 (UTF-8) and
    covered_bytes, the end of the last piece in the original text.
    """

    def run(texts: list[str | None]) -> list[list]:
        own = encoder(path)
        encoded = [own.encode(t) for t in texts]
        ids = [with_ends(own, i) for i, _ in encoded]
        decoded = own.decoder.decode([i.tolist() for i in ids], num_threads=1)
        return [
            [len(i) for i in ids],
            [hashlib.sha256(i.tobytes()).hexdigest() for i in ids],
            [hashlib.sha256(d.encode()).hexdigest() for d in decoded],
            [int(ends[-1]) if len(ends) else 0 for _, ends in encoded],
        ]

    fields = "n_tokens long, ids_sha256 string, decoded_sha256 string, covered_bytes long"
    return map_texts(docs, run, fields, text)
