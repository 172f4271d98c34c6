"""Whole-file gzip streams are rewritten with a member per record and read back."""

from __future__ import annotations

import gzip

import pytest

from quotewise.llm import warc


def test_round_trip(spark, tmp_path):
    blocks = [b"", b"short", b"\r\n\r\n" * 9, bytes(range(256)) * 9000]
    records = [warc.encode_header("response", f"urn:x:{i}", len(b)) + b + b"\r\n\r\n" for i, b in enumerate(blocks)]
    (tmp_path / "one.warc.gz").write_bytes(gzip.compress(b"".join(records)))
    (tmp_path / "none.warc.gz").write_bytes(gzip.compress(b""))
    paths = [str(tmp_path / n) for n in ("one.warc.gz", "none.warc.gz")]
    index = spark.createDataFrame(warc.normalise_archives(warc.archive_list(spark, paths), str(tmp_path / "out")).toPandas(), warc.INDEX)
    found = {r.record_id: bytes(r.block) for r in warc.read_records(index).collect()}
    assert found == {f"urn:x:{i}": b for i, b in enumerate(blocks)}
    row = index.filter("record_id = 'urn:x:1'").first()
    with open(row.archive, "rb") as file:
        file.seek(row.offset)
        assert gzip.decompress(file.read(row.length)) == records[1]


def test_truncated_archive(tmp_path):
    whole = gzip.compress(warc.encode_header("response", "urn:x:1", 5) + b"short\r\n\r\n")
    (tmp_path / "cut.warc.gz").write_bytes(whole[:-12])
    with pytest.raises(ValueError):
        warc.normalise_archive(str(tmp_path / "cut.warc.gz"), str(tmp_path / "out"))
