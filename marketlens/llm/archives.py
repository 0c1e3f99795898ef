"""Web archives (WARC) that hold every payload once.

Pages whose payload another page has too become revisit records, which refer to that page's
response instead of repeating it. Only headers are compared: their digests are shuffled, and the
payloads follow once, into the archives. Archives are gzip files with one member per record, as
archive tools expect.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.spread import join_groups
from marketlens.llm.storage import open_folder
from marketlens.llm.text import slices

#: Smaller payloads are always stored: a revisit record would hardly save anything.
LEAST_BYTES = 1000
#: An archive is closed once it has this size.
ARCHIVE_BYTES = 1 << 30
COMPRESSION = 6
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HEADER = "record_id string, record_type string, page_id long, payload_bytes long, payload_digest string, refers_to string"


def find_originals(pages: DataFrame, least: int = LEAST_BYTES) -> DataFrame:
    """Pages (page_id, url, html) with digest, and with the page_id and url of their original.

    The original of equal payloads of at least `least` bytes is the page with the largest page_id;
    other pages have none. Null payloads are empty, and a null page_id is the smallest.
    """
    own = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    own = own.withColumn("digest", F.sha1("html"))
    sizes = own.where(F.octet_length("html") >= least).groupBy("digest")
    groups = sizes.agg(F.count("*").alias("n"), F.max(F.struct("page_id", "url")).alias("original"))
    return join_groups(own, groups.where("n > 1"), "digest", "page_id", pages.count())


def record_uri(digest: str, page: int | None) -> str:
    """The same for the same page and payload, so that revisits can name it without looking it up."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{digest}/{page}').urn}>"


def _address(url: str | None, record: str) -> str:
    return quote(url, safe="!#$%&'()*+,/:;=?@[]~") if url else record.strip("<>")


def format_record(page: dict, date: str) -> bytes:
    """A response record, or a revisit record if another page is the original."""
    digest, original = page["digest"], page["original"]
    payload = page["html"].encode()
    record = record_uri(digest, page["page_id"])
    revisit = original is not None and original["page_id"] != page["page_id"]
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": record,
        "WARC-Date": date,
        "WARC-Target-URI": _address(page["url"], record),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
    }
    if page["page_id"] is not None:
        fields["Page-ID"] = page["page_id"]
    if revisit:
        target = record_uri(digest, original["page_id"])
        fields["WARC-Profile"] = PROFILE
        fields["WARC-Refers-To"] = target
        fields["WARC-Refers-To-Target-URI"] = _address(original["url"], target)
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    if not revisit:
        block += payload
    fields |= {"Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"".join([b"WARC/1.1\r\n", head.encode(), b"\r\n", block, b"\r\n\r\n"])


def write_archives(pages: DataFrame, folder: str, least: int = LEAST_BYTES) -> DataFrame:
    """Writes a record per page into archives in `folder` and returns their names.

    Payloads that several pages have are stored once (see `find_originals`); repeated rows of an
    original are all stored. The names are kept in `folder` too. Only archives named there
    belong to the result: a task that ran twice leaves more.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, at = open_folder(folder)
        files.create_dir(at, recursive=True)
        out, names = None, []
        for batch in batches:
            for rows in slices(batch, "html"):
                for page in rows.to_pylist():
                    if out is None or out.tell() >= ARCHIVE_BYTES:
                        if out:
                            out.close()
                        names.append(f"{uuid.uuid4().hex}.warc.gz")
                        out = files.open_output_stream(f"{at}/{names[-1]}", compression=None)
                    out.write(gzip.compress(format_record(page, date), COMPRESSION, mtime=0))
        if out:
            out.close()
            yield pa.RecordBatch.from_pydict({"archive": names})

    listed = f"{folder}/archives"
    find_originals(pages, least).mapInArrow(run, "archive string").write.parquet(listed)
    return pages.sparkSession.read.schema("archive string").parquet(listed)


def read_records(source) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and block of every record of an open archive."""
    with io.BufferedReader(gzip.GzipFile(fileobj=source), 1 << 20) as data:
        while version := data.readline():
            if not version.startswith(b"WARC/"):
                raise ValueError(f"not the start of a WARC record: {version[:80]!r}")
            fields = {}
            while line := data.readline().rstrip(b"\r\n"):
                name, _, value = line.decode().partition(":")
                fields[name.lower()] = value.strip()
            yield fields, data.read(int(fields["content-length"]))
            data.read(4)


def describe(fields: dict[str, str], block: bytes) -> tuple:
    """A record's row in `index_archives`; a response whose payload has another digest is an error."""
    revisit = fields["warc-type"] == "revisit"
    digest = base64.b32decode(fields["warc-payload-digest"].removeprefix("sha1:")).hex()
    payload = memoryview(block)[block.index(b"\r\n\r\n") + 4 :]
    if not revisit and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"damaged payload in record {fields['warc-record-id']}")
    page = int(fields["page-id"]) if "page-id" in fields else None
    size = None if revisit else len(payload)
    return fields["warc-record-id"], fields["warc-type"], page, size, digest, fields.get("warc-refers-to")


def index_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Reads the archives and keeps in `folder` what the headers of their records say (HEADER).

    Payloads are checked against their digests. Revisit records have no payload_bytes, and refer
    to a record_id.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, at = open_folder(folder)
        for batch in batches:
            for name in batch.column("archive").to_pylist():
                with files.open_input_file(f"{at}/{name}") as source:
                    found = [describe(*record) for record in read_records(source)]
                columns = [pa.array(c, t) for c, t in zip(zip(*found, strict=True), types, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names)

    text, long = pa.string(), pa.int64()
    names, types = [f.split()[0] for f in HEADER.split(", ")], [text, text, long, long, text, text]
    parts = max(1, min(archives.count(), 10_000))
    archives.repartition(parts).mapInArrow(run, HEADER).write.parquet(f"{folder}/index")
    return archives.sparkSession.read.schema(HEADER).parquet(f"{folder}/index")


def resolve_revisits(headers: DataFrame) -> DataFrame:
    """Every record with the payload that it stands for.

    Returns page_id, payload_bytes, payload_digest, record_type and refers_to, the page_id of the
    response that a revisit record refers to (else null).
    """
    revisits = headers.groupBy(F.col("refers_to").alias("target")).agg(F.count("*").alias("n"))
    responses = headers.where("record_type = 'response'").groupBy(F.col("record_id").alias("target"))
    sizes = responses.agg(F.first("page_id").alias("original"), F.first("payload_bytes").alias("size"))
    # Records that refer to none are dealt by their own id.
    rows = headers.withColumn("target", F.coalesce("refers_to", "record_id"))
    resolved = join_groups(rows, sizes.join(revisits, "target"), "target", "record_id", headers.count())
    return resolved.select(
        "page_id",
        F.coalesce("payload_bytes", "size").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        F.when(F.col("record_type") == "revisit", F.col("original")).alias("refers_to"),
    )
