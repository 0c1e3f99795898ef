"""Shared helpers: run a function over whole texts in Arrow batches, with bounded memory."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

#: Text bytes handed to a function at once; one longer text comes alone.
SLICE_BYTES = 4 << 20
#: Words a memo remembers in one Python worker before it starts afresh.
MEMO_WORDS = 300_000


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in `folder`, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_symbols() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabulary files."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class Memo:
    """Results by word, computed for all new words of a call at once and bounded in number."""

    def __init__(self, compute: Callable[[list], Iterable], limit: int = MEMO_WORDS) -> None:
        self._compute, self._limit = compute, limit
        self._known: dict = {}

    def lookup(self, words: list) -> Iterator:
        """The result of every word, in order."""
        if len(self._known) > self._limit:
            self._known = {}
        new = list(set(words).difference(self._known))
        if new:
            self._known.update(zip(new, self._compute(new), strict=True))
        return map(self._known.__getitem__, words)


def slices(batch: pa.RecordBatch, text: str) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of a batch with about SLICE_BYTES of text each."""
    lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_pylist()
    start = size = 0
    for i, n in enumerate(lengths):
        if size and size + n > SLICE_BYTES:
            yield batch.slice(start, i - start)
            start, size = i, 0
        size += n
    if start < len(lengths):
        yield batch.slice(start)


def map_texts(
    docs: DataFrame,
    function: Callable[[list[str | None]], list[list]],
    fields: str,
    text: str = "text",
    carry: Iterable[str] = ("doc_id",),
) -> DataFrame:
    """The `carry` columns of every row plus the columns that `function` makes of its text.

    `function` gets a list of whole texts (None where the text is null) and returns one list
    per column of `fields` (DDL). Rows keep their partition; nothing is shuffled.
    """
    carry = list(carry)
    made = StructType.fromDDL(fields)
    schema = StructType([*docs.select(*carry).schema.fields, *made.fields])
    out = _arrow_types(made)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                columns = function(part.column(text).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part.column(c) for c in carry]
                    + [pa.array(c, t) for c, (_, t) in zip(columns, out, strict=True)],
                    names=[*carry, *(name for name, _ in out)],
                )

    return docs.select(*dict.fromkeys([*carry, text])).mapInArrow(run, schema)


def _arrow_types(schema: StructType) -> list[tuple[str, pa.DataType]]:
    from pyspark.sql.pandas.types import to_arrow_type

    return [(f.name, to_arrow_type(f.dataType)) for f in schema.fields]
