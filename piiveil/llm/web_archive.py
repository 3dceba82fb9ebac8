"""Web archives (WARC) with a two-level capture index.

Pages are written as compressed records, one gzip member each. The index sorts all
captures by a key with the host reversed, so pages of a site stand together, and
stores them in compressed blocks. A sparse directory names the first capture of each
block. A lookup finds the block by binary search in the directory, the capture by
binary search in the block, and then reads only the bytes of that record.

Tasks write files of their own below a shared folder and return what they wrote. Only
files that a finished task returned are ever read, so a task can be run again.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import math
import uuid
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from piiveil.llm.groups import stored
from piiveil.session import checkpoint_dir

CAPTURED_AT = "2026-01-01T00:00:00Z"
BLOCK_LINES = 1000
READ_AHEAD = 4 << 20
LEVEL = 4
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URL_SAFE = "%/:?#[]@!$&'()*+,;=~-._"
CAPTURE = "url_key string, page_id long, file string, offset long, length long"


def url_key(url: str | None) -> str:
    """Sort key of a URL: reversed host, then path and query, all in lower case."""
    try:
        parts = urlsplit(url or "")
        host = (parts.hostname or "").removeprefix("www.")
        port = f":{parts.port}" if parts.port else ""
    except ValueError:
        return quote((url or "").lower(), safe=_URL_SAFE)
    return quote((",".join(reversed(host.split("."))) + port + ")" + (parts.path or "/")
                  + (f"?{parts.query}" if parts.query else "")).lower(), safe=_URL_SAFE)


def _placed(key: str, page_id: int | None) -> tuple[str, float]:
    """Sort order of the index: a missing page id comes first."""
    return key, -math.inf if page_id is None else page_id


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One WARC record. A revisit keeps the headers of the response but not its payload."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    headers = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
               f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {CAPTURED_AT}",
               f"WARC-Target-URI: {quote(url or 'about:blank', safe=_URL_SAFE)}", f"WARC-Payload-Digest: sha1:{digest}",
               "Content-Type: application/http; msgtype=response"]
    if refers_to is None:
        block += payload
    else:
        headers += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {IDENTICAL}"]
    return "\r\n".join([*headers, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"


def read_record(data: bytes) -> dict:
    """Page, type and payload of a record; a response's payload must match its digest."""
    head, _, rest = data.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(headers["Content-Length"])].partition(b"\r\n\r\n")
    size = int(http.rpartition(b"Content-Length: ")[2])
    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    page = lambda name: int(headers[name].removeprefix("<urn:page:")[:-1]) if headers.get(name, "<urn:page:>") != "<urn:page:>" else None
    if headers["WARC-Type"] == "response" and (
            len(payload) != size or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest):
        raise ValueError(f"damaged record {headers['WARC-Record-ID']}")
    return {"page_id": page("WARC-Record-ID"), "payload_bytes": size, "payload_digest": digest,
            "record_type": headers["WARC-Type"], "refers_to": page("WARC-Refers-To")}


def _new_file(folder: str, ending: str):
    system, path = fs.FileSystem.from_uri(folder)
    system.create_dir(path)
    name = f"{uuid.uuid4().hex}.{ending}"
    return f"{folder}/{name}", system.open_output_stream(f"{path}/{name}", compression=None)


def _write_records(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, out, at = None, None, 0
        for batch in batches:
            found = []
            pages = zip(batch["page_id"].to_pylist(), batch["url"].to_pylist(),
                        batch["html"].cast(pa.binary()).to_pylist(), batch["refers_to"].to_pylist())
            for page_id, url, html, refers_to in pages:
                if out is None:
                    name, out = _new_file(folder, "warc.gz")
                data = gzip.compress(record(page_id, url, html or b"", refers_to), LEVEL, mtime=0)
                out.write(data)
                found.append((url_key(url), page_id, name, at, len(data)))
                at += len(data)
            yield _table(found, _CAPTURE_ARROW)
        if out is not None:
            out.close()
    return run


_CAPTURE_ARROW = pa.schema([("url_key", pa.string()), ("page_id", pa.int64()), ("file", pa.string()),
                            ("offset", pa.int64()), ("length", pa.int64())])


def _table(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], f.type) for i, f in enumerate(schema)],
                                      schema=schema)


def write_archive(pages: DataFrame, folder: str, min_revisit_bytes: int = 0) -> DataFrame:
    """Write a record per row of ``pages`` (``page_id``, ``url``, ``html``) below ``folder``.

    Of pages with equal payloads of at least ``min_revisit_bytes``, the one with the
    largest id holds the payload, and the others refer to it. A NULL html is an
    empty payload. Returns one capture per record: ``url_key``, ``page_id``,
    ``file``, ``offset`` and ``length``. Ids should be unique. A page without an id
    keeps its payload and is found by its URL; of several at one URL, the last is found.
    """
    payload = F.coalesce(F.encode("html", "UTF-8"), F.lit(b""))
    known = pages.select("page_id", F.unhex(F.sha2(payload, 256)).alias("same"), F.length(payload).alias("size"))
    last = known.where(F.col("size") >= min_revisit_bytes).groupBy("same", "size").agg(
        F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    revisits = known.join(last, ["same", "size"]).where("page_id != refers_to").select("page_id", "refers_to")
    rows = pages.select("page_id", "url", "html").join(revisits, "page_id", "left")
    return stored(rows.mapInArrow(_write_records(folder), CAPTURE))


def _write_blocks(folder: str, block_lines: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, out, at, lines, directory = None, None, 0, [], []

        def flush() -> None:
            nonlocal name, out, at, lines
            if out is None:
                name, out = _new_file(folder, "index")
            data = zlib.compress("\n".join("\t".join("" if x is None else str(x) for x in line) for line in lines).encode())
            out.write(data)
            directory.append((*lines[0][:2], at, len(data)))
            at, lines = at + len(data), []

        for batch in batches:
            for line in zip(*(batch[c].to_pylist() for c in _CAPTURE_ARROW.names)):
                lines.append(line)
                if len(lines) == block_lines:
                    flush()
        if lines:
            flush()
        if out is not None:
            data = zlib.compress(json.dumps(directory).encode())
            out.write(data)
            out.close()
            yield _table([(*directory[0][:2], name, at, len(data))], _CAPTURE_ARROW)
    return run


def build_index(captures: DataFrame, folder: str, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Sort captures by key and page into compressed blocks of ``block_lines`` below ``folder``.

    Each index file covers a range of its own and ends with its sparse directory:
    the first capture of every block. A key with very many captures is split
    between files. Returns one row per index file: its first capture, and where
    its directory stands.
    """
    ordered = captures.repartitionByRange("url_key", "page_id").sortWithinPartitions("url_key", "page_id")
    return stored(ordered.mapInArrow(_write_blocks(folder, block_lines), CAPTURE))


@lru_cache(maxsize=16)
def _opened(file: str):
    system, path = fs.FileSystem.from_uri(file)
    return system.open_input_file(path)


def _range(file: str, offset: int, length: int) -> bytes:
    return _opened(file).read_at(length, offset)


@lru_cache(maxsize=4)
def _directory(file: str, offset: int, length: int) -> list[tuple]:
    return [(*_placed(*entry[:2]), *entry[2:]) for entry in json.loads(zlib.decompress(_range(file, offset, length)))]


@lru_cache(maxsize=4)
def _block(file: str, offset: int, length: int) -> tuple[list[tuple], list[tuple]]:
    lines = [line.split("\t") for line in zlib.decompress(_range(file, offset, length)).decode().split("\n")]
    found = [(x[0], int(x[1]) if x[1] else None, x[2], int(x[3]), int(x[4])) for x in lines]
    return [_placed(*x[:2]) for x in found], found


def _find(files: list[tuple]):
    starts = [_placed(*f[:2]) for f in files]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for request in map(_placed, batch["url_key"].to_pylist(), batch["page_id"].to_pylist()):
                file = bisect_right(starts, request) - 1
                if file < 0:
                    continue
                directory = _directory(*files[file][2:])
                entry = directory[max(0, bisect_right(directory, (*request, math.inf)) - 1)]
                keys, lines = _block(files[file][2], *entry[2:])
                place = bisect_right(keys, request) - 1
                if place >= 0 and keys[place] == request:
                    found.append(lines[place])
            yield _table(found, _CAPTURE_ARROW)
    return run


def find_captures(requests: DataFrame, index: DataFrame) -> DataFrame:
    """Look up pages (``url``, ``page_id``) in the index. Returns their captures;
    pages that were never captured have none. Only the list of index files, one entry
    per task that wrote the index, goes to every task."""
    files = sorted((tuple(row) for row in index.collect()), key=lambda f: (*_placed(*f[:2]), *f[2:]))
    wanted = requests.mapInArrow(_keys, "url_key string, page_id long")
    return wanted.repartitionByRange("url_key", "page_id").sortWithinPartitions("url_key", "page_id").mapInArrow(
        _find(files), CAPTURE)


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([pa.array([url_key(u) for u in batch["url"].to_pylist()], pa.string()),
                                          batch["page_id"]], names=["url_key", "page_id"])


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read the records; those that follow each other in a file are read at once."""
    for batch in batches:
        found, data, name, begin, finish = [], b"", None, 0, 0
        places = list(zip(*(batch[c].to_pylist() for c in ("file", "offset", "length"))))
        for i, (file, offset, length) in enumerate(places):
            if file != name or offset + length > finish:
                name, begin, finish = file, offset, offset + length
                for after in places[i + 1:]:
                    if after[:2] != (file, finish) or finish - begin > READ_AHEAD:
                        break
                    finish += after[2]
                data = _range(file, begin, finish - begin)
            found.append(read_record(gzip.decompress(data[offset - begin:offset - begin + length])))
        yield pa.RecordBatch.from_pylist(found, schema=_RECORD_ARROW)


_RECORD_ARROW = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                           ("record_type", pa.string()), ("refers_to", pa.int64())])


def read_captures(captures: DataFrame) -> DataFrame:
    """Read the records of captures. Returns ``page_id``, ``payload_bytes``,
    ``payload_digest`` (base32 SHA-1), ``record_type`` and ``refers_to``, the page that
    holds the payload of a revisit. A damaged payload fails the read."""
    return captures.repartitionByRange("file", "offset").sortWithinPartitions("file", "offset").mapInArrow(
        _read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all rows of ``pages``, index the archive, and read every page back
    through the index."""
    folder = f"{checkpoint_dir(spark).rstrip('/')}/archives/{uuid.uuid4().hex}"
    pages = spark.read.parquet(f"{root}/pages.parquet")
    index = build_index(write_archive(pages, f"{folder}/warc"), f"{folder}/index")
    return read_captures(find_captures(pages.select("url", "page_id"), index))
