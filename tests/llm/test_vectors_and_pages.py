"""Vector search against brute force, and web archives against the pages that they hold. All rows are made up for the tests."""

import gzip
import hashlib

import numpy as np
from pyspark.sql import functions as F

from seqtally.llm import vector_graph, warc
from seqtally.sources.storage import shared_folder


def test_nearest_vectors_match_brute_force(spark):
    x = np.random.default_rng(1).normal(size=(900, 16))
    x[700:800] = x[5]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(x)]
    odd = [(900, None, "x"), (901, [0.0] * 16, "x"), (902, [float("nan")] + [1.0] * 15, "x"), (903, [None] + [1.0] * 15, "x"), (None, [1.0] * 16, "x")]
    df = spark.createDataFrame(rows + odd + rows[:3], "vec_id long, embedding array<double>, first string")
    got = vector_graph.nearest_vectors(df, df.where("vec_id % 10 = 5"), shard_rows=300, query_rows=40).collect()
    units = x / np.linalg.norm(x, axis=1, keepdims=True)
    hits = total = 0
    for q in range(5, 900, 10):
        cosines = units @ units[q]
        cosines[q] = -2
        best = sorted(range(900), key=lambda i: (-round(cosines[i], 9), i))[:5]
        mine = sorted((r for r in got if r.query_id == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in mine] == [1, 2, 3, 4, 5]
        assert all(abs(r.score - cosines[r.vec_id]) < 1e-9 for r in mine)
        hits += len({r.vec_id for r in mine} & set(best))
        total += 5
    assert hits / total >= 0.95
    assert [r.vec_id for r in sorted((r for r in got if r.query_id == 705), key=lambda r: r["rank"])] == [5, 700, 701, 702, 703]
    assert vector_graph.nearest_vectors(df.limit(0), df).count() == 0


def test_archives_give_back_pages_and_skip_unwanted_records(spark):
    long = "<p>é</p>" * 400
    pages = [(1, "http://a.example/1", long), (2, None, long), (3, "http://a.example/3\r\nX: y", "short"), (4, "http://a.example/4", "short"), (5, "http://a.example/5", None), (6, "u", long), (7, "u", "z" * 300000)]
    path = shared_folder(spark)
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    records = warc.read_archives(spark, path)
    rows = {int(r.record_id[10:-1]): r for r in records.collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in rows.items()} == {i: ("revisit", "<urn:page:6>") if i in (1, 2) else ("response", None) for i in range(1, 8)}
    for i, _, html in pages:
        data = (html or "").encode()
        assert rows[i].payload_bytes == len(data) and rows[i].payload_digest == "sha1:" + hashlib.sha1(data).hexdigest()
        assert rows[i].payload == (None if i in (1, 2) else data)
    wanted = warc.read_archives(spark, path, payloads=False).where(F.col("record_type") == "revisit")
    assert sorted(r.record_id for r in wanted.collect()) == ["<urn:page:1>", "<urn:page:2>"]
    fs, folder = warc.filesystem(path)
    from pyarrow.fs import FileSelector

    archives = [f.path for f in fs.get_file_info(FileSelector(folder)) if f.path.endswith(".gz")]
    text = b"".join(gzip.decompress(fs.open_input_file(p).read()) for p in archives)
    assert text.count(b"WARC/1.1\r\n") == 7


def test_archives_of_other_writers_are_read(spark):
    def record(i, kind, content_type, block):
        head = f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:{i}>\r\nContent-Type: {content_type}\r\nContent-Length: {len(block)}\r\n\r\n"
        return head.encode() + block + b"\r\n\r\n"

    noise = np.random.default_rng(2).bytes(300000)
    http = b"HTTP/1.1 200 OK\r\nContent-Length: 300000\r\n\r\n" + noise
    records = [record(0, "warcinfo", "application/warc-fields", b"software: made up\r\n"), record(1, "response", "application/http; msgtype=response", http), record(2, "resource", "text/plain", b"a\r\n\r\nb"), record(3, "response", "application/http", b"HTTP/1.1 204 None\r\n\r\n")]
    # The stated length of this invented response is wrong.
    records.append(record(4, "response", "application/http", b"HTTP/1.1 200 OK\r\nContent-Length: 5\r\n\r\nseventeen letters"))
    expected = [("<urn:0>", 19, b"software: made up\r\n"), ("<urn:1>", 300000, noise), ("<urn:2>", 6, b"a\r\n\r\nb"), ("<urn:3>", 0, b""), ("<urn:4>", 17, b"seventeen letters")]
    for name, data in [("a.warc.gz", b"".join(map(gzip.compress, records))), ("b.warc.gz", gzip.compress(b"".join(records))), ("c.warc", b"".join(records))]:
        path = shared_folder(spark)
        fs, folder = warc.filesystem(path)
        fs.create_dir(folder)
        with fs.open_output_stream(f"{folder}/{name}", compression=None) as out:
            out.write(data)
        rows = warc.read_archives(spark, path).collect()
        assert [(r.record_id, r.payload_bytes, r.payload and bytes(r.payload) or r.payload) for r in rows] == expected
        rows = warc.read_archives(spark, path, payloads=False).where("record_type = 'response'").collect()
        assert [(r.record_id, r.payload_bytes, r.payload) for r in rows] == [("<urn:1>", 300000, None), ("<urn:3>", 0, None), ("<urn:4>", 17, None)]
        assert warc.read_archives(spark, f"{path}/{name}").count() == len(records)
