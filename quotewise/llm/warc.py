"""Web archives with one gzip member per record, and their offset index.

Some crawlers compress a whole WARC file as a single gzip stream, which can
only be read from its start. The normaliser inflates such a stream once,
writes every record as a gzip member of its own, and writes a sidecar index
with each record's offset and length, so readers can fetch single records.
Streams are handled in pieces; memory does not grow with the archive.

Defined cases: an empty archive gives an empty one; archives that already
have several members are accepted; a truncated archive raises ValueError.
"""

from __future__ import annotations

import json
import uuid
import zlib
from collections.abc import Iterator
from typing import IO

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

CHUNK = 1 << 20
LEVEL = 6
GZIP = 31  # window bits of a gzip wrapper
INDEX = "archive string, offset long, length long, record_type string, record_id string"
RECORD = "record_id string, record_type string, headers map<string,string>, block binary"


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and inner path of a URI or local path."""
    return fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)


def encode_header(record_type: str, record_id: str, length: int, **fields: str) -> bytes:
    """A WARC/1.1 record header; underscores in field names become hyphens."""
    lines = ["WARC/1.1", f"WARC-Type: {record_type}", f"WARC-Record-ID: <{record_id}>"]
    lines += [f"{name.replace('_', '-')}: {value}" for name, value in fields.items()]
    return "\r\n".join([*lines, f"Content-Length: {length}", "", ""]).encode()


def decode_header(header: bytes) -> dict[str, str]:
    """Header fields by lower-case name, without angle brackets around ids."""
    lines = header.decode("utf-8", "replace").split("\r\n")
    if not lines[0].startswith("WARC/"):
        raise ValueError(f"not a WARC record: {lines[0][:40]!r}")
    pairs = (line.split(":", 1) for line in lines[1:] if ":" in line)
    return {name.strip().lower(): value.strip().strip("<>") for name, value in pairs}


def inflate(stream: IO[bytes]) -> Iterator[bytes]:
    """The inflated pieces of a gzip stream of one or more members."""
    member, fed = zlib.decompressobj(GZIP), False
    while data := stream.read(CHUNK):
        while data:
            fed = True
            yield member.decompress(data, CHUNK)
            data = member.unconsumed_tail or member.unused_data
            if member.eof:
                member, fed = zlib.decompressobj(GZIP), False
    if fed:
        raise ValueError("the archive ends inside a gzip member")


def split_records(pieces: Iterator[bytes]) -> Iterator[tuple[dict[str, str], Iterator[bytes]]]:
    """Each record's header fields and the pieces of the whole record, header included."""
    held = bytearray()

    def more() -> bool:
        for piece in pieces:
            if piece:
                held.extend(piece)
                return True
        return False

    def take(n: int) -> Iterator[bytes]:
        while n:
            if not held and not more():
                raise ValueError("the archive ends inside a record")
            part = bytes(held[:n])
            del held[: len(part)]
            n -= len(part)
            yield part

    while held or more():
        while (end := held.find(b"\r\n\r\n")) < 0:
            if not more():
                raise ValueError("the archive ends inside a record header")
        fields = decode_header(bytes(held[:end]))
        record = take(end + 4 + int(fields["content-length"]) + 4)
        yield fields, record
        for _ in record:  # what the caller left unread
            pass


def normalise_archive(source: str, folder: str) -> pd.DataFrame:
    """Rewrite one archive below ``folder`` with a member per record; returns its index rows."""
    store, path = open_store(source)
    target, inner = open_store(folder)
    name = f"{path.rsplit('/', 1)[-1].removesuffix('.warc.gz')}-{uuid.uuid4().hex[:12]}.warc.gz"
    rows, offset = [], 0
    target.create_dir(inner, recursive=True)
    with store.open_input_stream(path, compression=None) as stream, target.open_output_stream(f"{inner}/{name}", compression=None) as out:
        for fields, record in split_records(inflate(stream)):
            member, length = zlib.compressobj(LEVEL, zlib.DEFLATED, GZIP), 0
            for piece in record:
                length += out.write(member.compress(piece))
            length += out.write(member.flush())
            rows.append((f"{folder}/{name}", offset, length, fields["warc-type"], fields["warc-record-id"]))
            offset += length
    index = pd.DataFrame(rows, columns=["archive", "offset", "length", "record_type", "record_id"])
    with target.open_output_stream(f"{inner}/{name}.index.jsonl") as out:
        for row in index.drop(columns="archive").to_dict("records"):
            out.write(json.dumps(row).encode() + b"\n")
    return index


def normalise_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Normalise every archive named in column ``archive``; returns the offset index of all records.

    Each attempt writes new files, so a repeated task cannot damage earlier
    ones. Write the index down before using it: it names the files that count.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for archive in batch["archive"]:
                yield normalise_archive(archive, folder)

    return archives.select("archive").mapInPandas(run, INDEX)


def read_records(index: DataFrame) -> DataFrame:
    """record_id, record_type, headers and block of every indexed record, fetched by offset."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for archive, rows in batch.groupby("archive"):
                store, path = open_store(archive)
                with store.open_input_file(path) as file:
                    records, held = [], 0
                    for row in rows.sort_values("offset").itertuples():
                        file.seek(row.offset)
                        data = zlib.decompress(file.read(row.length), GZIP)
                        end = data.index(b"\r\n\r\n")
                        records.append((row.record_id, row.record_type, decode_header(data[:end]), data[end + 4 : -4]))
                        held += len(data)
                        if held > 8 * CHUNK:
                            yield pd.DataFrame(records, columns=["record_id", "record_type", "headers", "block"])
                            records, held = [], 0
                    yield pd.DataFrame(records, columns=["record_id", "record_type", "headers", "block"])

    return index.select("archive", "offset", "length", "record_type", "record_id").mapInPandas(run, RECORD)


def archive_list(spark: SparkSession, paths: list[str]) -> DataFrame:
    """A frame of archive paths, one task each."""
    return spark.createDataFrame([(p,) for p in paths], "archive string").repartition(max(1, len(paths)), "archive")
