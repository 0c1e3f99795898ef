"""Token ids of a corpus in binary files whose document boundaries are Elias-Fano encoded.

A file holds consecutive documents in ascending doc_id order:

    ids        one little-endian 16- or 32-bit integer each, all documents without a gap
    ends       Elias-Fano code of where each document ends
    documents  Elias-Fano code of the doc_ids, counted from the file's first one
    footer     little-endian 64-bit: bytes of ids, bytes of ends, first doc_id, rows without a
               doc_id (they come first), width of an id
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.ids import encoder
from marketlens.llm.storage import open_folder
from marketlens.llm.text import slices

FOOTER, HEADER = "<qqqqq", "<qqq"
#: Every how manieth value has its place in the upper bits noted.
SAMPLE = 256


class EliasFano:
    """A non-decreasing sequence of integers from 0 in about 2 + log2(last / count) bits each.

    The low bits of the values are packed side by side. The upper bits are one bit string in
    which value i sets the bit `(value >> low) + i`. `select` starts at the nearest noted place.
    """

    def __init__(self, count: int, low: int, lows: bytes, upper: bytes, places: bytes) -> None:
        self.count, self._low, self._lows, self._upper = count, low, lows, upper
        self._places = np.frombuffer(places, "<u4")

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        count = len(values)
        last = int(values[-1]) if count else 0
        low = max(0, (last // max(1, count)).bit_length() - 1)
        bits = (values[:, None] >> np.arange(low)) & 1
        set_at = (values >> low) + np.arange(count)
        upper = np.zeros(int(set_at[-1]) + 1 if count else 0, np.uint8)
        upper[set_at] = 1
        pack = lambda x: np.packbits(x.astype(np.uint8).ravel(), bitorder="little").tobytes()
        return cls(count, low, pack(bits), pack(upper), set_at[::SAMPLE].astype("<u4").tobytes())

    def select(self, i: int) -> int:
        """Value i."""
        place = int(self._places[i // SAMPLE])
        left = i % SAMPLE
        at = place >> 3
        window = self._upper[at] >> (place & 7) << (place & 7)
        while left >= window.bit_count():
            left -= window.bit_count()
            at += 1
            window = self._upper[at]
        for _ in range(left):
            window &= window - 1
        high = at * 8 + (window & -window).bit_length() - 1 - i
        first = i * self._low
        chunk = int.from_bytes(self._lows[first >> 3 : (first + self._low + 7) >> 3], "little")
        return high << self._low | chunk >> (first & 7) & (1 << self._low) - 1

    def to_bytes(self) -> bytes:
        head = struct.pack(HEADER, self.count, self._low, len(self._upper))
        return head + self._places.tobytes() + self._upper + self._lows

    @classmethod
    def from_bytes(cls, data: bytes) -> EliasFano:
        count, low, upper = struct.unpack_from(HEADER, data)
        places = struct.calcsize(HEADER) + 4 * -(-count // SAMPLE)
        lows = places + upper
        return cls(count, low, data[lows:], data[places:lows], data[struct.calcsize(HEADER) : places])


def write_token_files(
    docs: DataFrame, folder: str, path: str, end: int, text: str = "text", wide: bool = False
) -> DataFrame:
    """Writes the ids of all texts, each followed by `end`; returns one row per file.

    Files follow each other in ascending doc_id order (rows without one come first) and hold
    16-bit ids unless `wide`. Null texts count as empty and repeated rows are kept. Returned
    are name, start (ids in all files before it) and n_tokens. Only files in this table belong
    to the corpus: a task that ran twice leaves one more.
    """
    spark = docs.sparkSession
    width = 4 if wide else 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, at = open_folder(folder)
        part = TaskContext.get().partitionId()
        name = f"{part:06d}-{uuid.uuid4().hex}.ids"
        ends: list[int] = []
        numbers: list[np.ndarray] = []
        total = missing = 0
        files.create_dir(at, recursive=True)
        with files.open_output_stream(f"{at}/{name}") as out:
            for batch in batches:
                for rows in slices(batch, text):
                    own = rows.column("doc_id")
                    missing += own.null_count
                    numbers.append(own.drop_null().to_numpy(zero_copy_only=False))
                    for value in rows.column(text).to_pylist():
                        ids = encoder(path).encode(value, end)
                        if not wide and ids.max() > 0xFFFF:
                            raise ValueError("16-bit files can't hold these ids; use wide=True")
                        out.write(ids.astype(f"<u{width}").tobytes())
                        total += len(ids)
                        ends.append(total)
            if ends:
                known = np.concatenate(numbers).astype(np.int64)
                first = int(known[0]) if len(known) else 0
                codes = [EliasFano.of(x).to_bytes() for x in (np.array(ends), known - first)]
                foot = struct.pack(FOOTER, total * width, len(codes[0]), first, missing, width)
                out.write(b"".join([*codes, foot]))
        if ends:
            yield pa.RecordBatch.from_pydict({"part": [part], "name": [name], "n_tokens": [total]})

    files = (
        docs.select("doc_id", text)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", F.xxhash64(text))
        .mapInArrow(run, "part long, name string, n_tokens long")
        .collect()
    )
    start, rows = 0, []
    for file in sorted(files):
        rows.append((file.name, start, file.n_tokens))
        start += file.n_tokens
    return spark.createDataFrame(rows, "name string, start long, n_tokens long")


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """Every document of the files: doc_id, start (ids of all documents before it), n_tokens
    and ids_crc32 of its ids as little-endian 32-bit integers. A file is read in order, one
    document at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, at = open_folder(folder)
        for batch in batches:
            for file in batch.to_pylist():
                with system.open_input_file(f"{at}/{file['name']}") as source:
                    yield from _documents(source, file["start"])

    parts = max(1, min(files.count(), 10_000))
    fields = "doc_id long, start long, n_tokens long, ids_crc32 long"
    return files.repartition(parts, "name").mapInArrow(run, fields)


def _documents(source: pa.NativeFile, start: int) -> Iterator[pa.RecordBatch]:
    codes_end = source.size() - struct.calcsize(FOOTER)
    foot = source.read_at(struct.calcsize(FOOTER), codes_end)
    n_ids, n_ends, first, missing, width = struct.unpack(FOOTER, foot)
    ends = EliasFano.from_bytes(source.read_at(n_ends, n_ids))
    rest = n_ids + n_ends
    documents = EliasFano.from_bytes(source.read_at(codes_end - rest, rest))
    source.seek(0)
    before, rows = 0, []
    for i in range(ends.count):
        end = ends.select(i)
        ids = np.frombuffer(source.read((end - before) * width), f"<u{width}").astype("<u4")
        number = None if i < missing else first + documents.select(i - missing)
        rows.append((number, start + before, end - before, zlib.crc32(ids)))
        before = end
        if len(rows) == 10_000 or i == ends.count - 1:
            columns = [pa.array(x, pa.int64()) for x in zip(*rows, strict=True)]
            names = ["doc_id", "start", "n_tokens", "ids_crc32"]
            yield pa.RecordBatch.from_arrays(columns, names)
            rows = []


def token_file_digests(docs: DataFrame, folder: str, path: str, end: int) -> DataFrame:
    """Writes the corpus to files in `folder` and describes every document read back from them."""
    return read_token_files(write_token_files(docs, folder, path, end), folder)
