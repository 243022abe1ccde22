"""Archives as other readers see them: gzip members read one by one. All rows are made up here."""

import hashlib
import zlib
from collections import defaultdict

import pyarrow as pa
import pytest

from drivelog.llm import archives


def members_of(data: bytes):
    """The records of a file, each unpacked on its own."""
    while data := data.lstrip(b"\0"):
        member = zlib.decompressobj(31)
        yield member.decompress(data)
        assert member.eof
        data = member.unused_data


def test_each_record_is_a_member(spark, tmp_path):
    texts = ["<p>é</p>" * 200, "", None, "short", *(f"page {i} " * 150 for i in range(9))]
    rows = [(i, f"http://a/{i}", texts[i % len(texts)], "x") for i in range(60)]
    captures = spark.createDataFrame(rows, "key long, url string, payload string, payload_digest string").repartition(3)
    path = str(tmp_path / "warc")
    archives.write_archives(archives.resolve_revisits(captures), path)
    records = [r for f in (tmp_path / "warc").glob("*.txt") for r in members_of(f.read_bytes())]
    assert len(records) == len(rows)
    alike = defaultdict(list)
    for key, _, text, _ in rows:
        alike[text or ""].append(key)
    seen = {}
    for record in records:
        assert record.startswith(b"WARC/1.1\r\n") and record.endswith(b"\r\n\r\n")
        head, http, payload = record[:-4].split(b"\r\n\r\n", 2)
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        assert int(fields["Content-Length"]) == len(http) + 4 + len(payload)
        seen[int(fields["WARC-Record-ID"][15:-1])] = fields, payload.decode()
    for text, keys in alike.items():
        for key in keys:
            fields, payload = seen[key]
            assert fields["WARC-Payload-Digest"] == "sha1:" + hashlib.sha1(text.encode()).hexdigest()
            again = len(text.encode()) >= 1000 and key != max(keys)
            assert (fields["WARC-Type"], payload) == (("revisit", "") if again else ("response", text))
            assert fields.get("WARC-Refers-To") == (f"<urn:x-capture:{max(keys)}>" if again else None)


@pytest.mark.parametrize("block_bytes", [1, 40, 4_000_000])
@pytest.mark.parametrize("sizes", [[5, 2**24 + 3, 7], [2**24], [3, 4, 5], [2**24 - 1, 2**24 + 1]])
def test_very_long_records(monkeypatch, sizes, block_bytes):
    monkeypatch.setattr(archives, "BLOCK_BYTES", block_bytes)
    batch = pa.RecordBatch.from_pydict({"record": ["x" * n for n in sizes]})
    file = b"".join(b.as_py() + b"\0" for blocks in archives._compressed(iter([batch])) for b in blocks["members"])
    assert [len(r) for r in members_of(file)] == sizes
