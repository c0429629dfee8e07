"""Web archives (WARC) as a Spark data source that writes and reads them."""

from __future__ import annotations

import hashlib
import uuid
import zlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, In, InputPartition, WriterCommitMessage

SCHEMA = "record_type string, record_id string, target_uri string, date string, refers_to string, payload_digest string, payload_bytes long, payload binary"
#: Columns that come from a record's own headers and can decide whether it is wanted.
HEADERS = {"record_type": b"warc-type", "record_id": b"warc-record-id", "target_uri": b"warc-target-uri", "date": b"warc-date", "refers_to": b"warc-refers-to", "payload_digest": b"warc-payload-digest"}
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"


def filesystem(path: str):
    """The file system of a path or URI, and the path in it."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(path if "://" in path or path.startswith("file:") else f"file://{path}")


def member(head: bytes, block: bytes) -> bytes:
    """One record as a gzip member of two deflate blocks, whose extra field holds the sizes of both.

    A reader that wants only the headers can stop after them and go on at the next member.
    """
    parts = []
    for data in (head, block + b"\r\n\r\n"):
        z = zlib.compressobj(3, zlib.DEFLATED, -15)
        parts.append(z.compress(data) + z.flush(zlib.Z_FULL_FLUSH if data is head else zlib.Z_FINISH))
    whole = head + block + b"\r\n\r\n"
    size = 24 + len(parts[0]) + len(parts[1]) + 8
    extra = b"sl" + (8).to_bytes(2, "little") + size.to_bytes(4, "little") + (len(whole) & 0xFFFFFFFF).to_bytes(4, "little")
    return b"\x1f\x8b\x08\x04" + bytes(5) + b"\xff" + len(extra).to_bytes(2, "little") + extra + parts[0] + parts[1] + zlib.crc32(whole).to_bytes(4, "little") + (len(whole) & 0xFFFFFFFF).to_bytes(4, "little")


def record(row: dict) -> bytes:
    """A response with its payload, or a revisit with the headers of the response alone."""
    payload = row["payload"] or b""
    http = HTTP.format(len(payload)).encode()
    digest = hashlib.sha1(payload).hexdigest()
    revisit = row["record_type"] == "revisit"
    block = http if revisit else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {row['record_type']}", f"WARC-Record-ID: {row['record_id']}", f"WARC-Date: {row['date']}", "Content-Type: application/http; msgtype=response", f"WARC-Payload-Digest: sha1:{digest}"]
    if row["target_uri"]:
        lines.append("WARC-Target-URI: " + "".join(row["target_uri"].split()))
    if revisit:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: {row['refers_to']}", "WARC-Truncated: length"]
    lines.append(f"Content-Length: {len(block)}")
    return member(("\r\n".join(lines) + "\r\n\r\n").encode(), block)


@dataclass
class Written(WriterCommitMessage):
    path: str | None


class WarcWriter(DataSourceArrowWriter):
    """Each task writes one file, under a name that no other attempt has; the job removes those of failed tasks."""

    def __init__(self, path: str):
        self.path = path

    def write(self, iterator):
        fs, folder = filesystem(self.path)
        fs.create_dir(folder, recursive=True)
        path, out = f"{folder}/{uuid.uuid4().hex}.warc.gz", None
        for batch in iterator:
            for at in range(0, batch.num_rows, 64):
                for row in batch.slice(at, 64).to_pylist():
                    out = out or fs.open_output_stream(path, compression=None)
                    out.write(record(row))
        if out:
            out.close()
        return Written(path if out else None)

    def commit(self, messages):
        """A `_manifest` names the files of finished tasks, and only those are read."""
        fs, folder = filesystem(self.path)
        fs.create_dir(folder, recursive=True)
        with fs.open_output_stream(f"{folder}/_manifest-{uuid.uuid4().hex}") as out:
            out.write("".join(f"{m.path.rpartition('/')[2]}\n" for m in messages if m and m.path).encode())

    def abort(self, messages):
        fs, _ = filesystem(self.path)
        for m in messages:
            if m and m.path:
                fs.delete_file(m.path)


@dataclass
class Archive(InputPartition):
    path: str


class Content:
    """The bytes of an archive, plain or inflated, taken in bounded chunks.

    Gzip members may hold one record, several or a part of one. Where a member
    states its length (extra field sl) and holds one record, `next_record`
    jumps over what is left of it.
    """

    FIRST, MOST = 1 << 12, 1 << 18

    def __init__(self, stream):
        self.stream, self.data, self.inflate, self.after, self.step = stream, b"", None, None, self.FIRST
        self.raw = stream.read(self.step)
        self.packed = self.raw[:2] == b"\x1f\x8b"

    def more(self) -> bool:
        """Adds a chunk to `data`; False at the end of the archive."""
        while True:
            if not self.raw:
                self.raw = self.stream.read(self.step)
                self.step = min(2 * self.step, self.MOST)
            if not self.packed:
                self.data, new, self.raw = self.data + self.raw, self.raw, b""
                return bool(new)
            if self.inflate is None:
                # Zeros may fill up the space behind the last member.
                self.raw = self.raw.lstrip(b"\0")
                if not self.raw:
                    self.raw = self.stream.read(self.step)
                    if not self.raw:
                        return False
                    continue
                self.begin()
            if not self.raw:
                raise EOFError("the archive ends inside a gzip member")
            new = self.inflate.decompress(self.raw, self.step)
            self.raw = self.inflate.unconsumed_tail
            if self.inflate.eof:
                self.raw, self.inflate, self.after = self.inflate.unused_data, None, None
            if new:
                self.data += new
                return True

    def begin(self):
        """Starts a member, and notes where the next one begins if it says so."""
        start = self.stream.tell() - len(self.raw)
        while len(self.raw) < 12 and (new := self.stream.read(self.FIRST)):
            self.raw += new
        self.inflate, self.after = zlib.decompressobj(31), None
        if len(self.raw) >= 12 and self.raw[3] & 4:
            size = int.from_bytes(self.raw[10:12], "little")
            while len(self.raw) < 12 + size and (new := self.stream.read(self.FIRST)):
                self.raw += new
            extra, at = self.raw[12:12 + size], 0
            while at + 4 <= len(extra):
                length = int.from_bytes(extra[at + 2:at + 4], "little")
                if extra[at:at + 2] == b"sl" and length == 8:
                    self.after = start + int.from_bytes(extra[at + 4:at + 8], "little")
                at += 4 + length

    def head(self) -> bytes | None:
        """The next record's header lines, or None at the end."""
        self.data = self.data.lstrip(b"\r\n")
        while not self.data:
            if not self.more():
                return None
            self.data = self.data.lstrip(b"\r\n")
        while (end := self.data.find(b"\r\n\r\n")) < 0:
            if not self.more():
                raise EOFError("the archive ends inside a record's headers")
        head, self.data = self.data[:end], self.data[end + 4:]
        return head

    def take(self, size: int) -> bytes:
        """The next `size` bytes."""
        parts, held = [], 0
        while held + len(self.data) < size:
            held += len(self.data)
            parts.append(self.data)
            self.data = b""
            if not self.more():
                raise EOFError("the archive ends inside a record")
        parts.append(self.data[:size - held])
        self.data = self.data[size - held:]
        return b"".join(parts)

    def next_record(self, left: int):
        """Goes on behind the `left` bytes that remain of a record's block."""
        if self.after:
            self.stream.seek(self.after)
            self.data, self.raw, self.inflate, self.after, self.step = b"", b"", None, None, self.FIRST
            return
        if not self.packed and left > len(self.data) + len(self.raw):
            self.stream.seek(self.stream.tell() + left - len(self.data) - len(self.raw))
            self.data, self.raw, self.step = b"", b"", self.FIRST
            return
        while left > len(self.data):
            left -= len(self.data)
            self.data = b""
            if not self.more():
                raise EOFError("the archive ends inside a record")
        self.data = self.data[left:]


class WarcReader(DataSourceReader):
    """One partition per archive; a record's payload is inflated only if its headers pass the filters."""

    def __init__(self, path: str, payloads: bool):
        self.path, self.payloads, self.wanted = path, payloads, {}

    def pushFilters(self, filters):
        for f in filters:
            name = f.attribute[0] if isinstance(f, (EqualTo, In)) and len(f.attribute) == 1 else None
            if name in HEADERS:
                values = {f.value} if isinstance(f, EqualTo) else set(f.value)
                self.wanted[name] = self.wanted.get(name, values) & values
            else:
                yield f

    def partitions(self):
        from pyarrow import fs as pafs

        fs, folder = filesystem(self.path)
        if fs.get_file_info(folder).type == pafs.FileType.File:
            return [Archive(folder)]
        found = fs.get_file_info(pafs.FileSelector(folder))
        lists = [f.path for f in found if f.base_name.startswith("_manifest-")]
        names = {n for p in lists for n in fs.open_input_stream(p).read().decode().split()}
        return [Archive(f.path) for f in sorted(found, key=lambda f: f.path) if f.base_name.endswith((".warc.gz", ".warc")) and (not lists or f.base_name in names)]

    def read(self, partition):
        if not isinstance(partition, Archive):
            return
        fs, _ = filesystem(self.path)
        with fs.open_input_file(partition.path) as stream:
            content = Content(stream)
            while (lines := content.head()) is not None:
                head = {k.strip().lower(): v.strip().decode("utf-8", "replace") for k, _, v in (x.partition(b":") for x in lines.split(b"\r\n")[1:])}
                row = {name: head.get(key) for name, key in HEADERS.items()}
                left = int(head[b"content-length"])
                if any(row[name] not in values for name, values in self.wanted.items()):
                    content.next_record(left)
                    continue
                http, length = b"", None
                if head.get(b"content-type", "").lower().startswith("application/http"):
                    # The block's own headers end at an empty line, or with the block.
                    while b"\r\n\r\n" not in http and left:
                        if not content.data and not content.more():
                            raise EOFError("the archive ends inside a record")
                        new = content.take(min(left, len(content.data)))
                        http, left = http + new, left - len(new)
                    http, _, begun = http.partition(b"\r\n\r\n")
                    # Only a revisit, which holds no payload, needs the length that the server stated.
                    length = len(begun) + left if row["record_type"] != "revisit" else next((int(v) for k, _, v in (x.partition(b":") for x in http.split(b"\r\n")) if k.strip().lower() == b"content-length" and v.strip().isdigit()), None)
                else:
                    begun, length = b"", left
                payload = None
                if self.payloads and row["record_type"] != "revisit":
                    payload, left = begun + content.take(left), 0
                yield (*row.values(), length, payload)
                content.next_record(left)


class WarcSource(DataSource):
    """`spark.read.format("warc")` for .warc.gz and .warc files; with option payloads=false, payloads are passed over and null."""

    @classmethod
    def name(cls):
        return "warc"

    def schema(self):
        return SCHEMA

    def reader(self, schema):
        return WarcReader(self.options["path"], self.options.get("payloads", "true") == "true")

    def writer(self, schema, overwrite):
        return WarcWriter(self.options["path"])


def write_archives(pages: DataFrame, path: str, least: int = 1000, page_id: str = "page_id", url: str = "url", html: str = "html", date: str = "2026-01-01T00:00:00Z") -> None:
    """A WARC record for each page, in archives under path (a new folder that all executors share).

    Of equal payloads of at least `least` bytes, the page with the largest id is
    stored whole and the others refer to it. Null pages have an empty payload;
    rows that repeat an id are stored again as they are. Record ids hold the page id.
    """
    spark = pages.sparkSession
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    chosen = pages.select(F.col(page_id).alias("page_id"), F.col(url).cast("string").alias("target_uri"), F.coalesce(F.encode(F.col(html), "UTF-8"), F.lit(b"")).alias("payload"))
    # The payloads themselves are dealt by page, so that many copies of one page do not meet in a task.
    digests = chosen.where(F.length("payload") >= least).select("page_id", F.sha1("payload").alias("digest"))
    whole = digests.groupBy("digest").agg(F.max("page_id").alias("kept"), F.min("page_id").alias("least")).where("kept > least").drop("least")
    revisits = digests.join(whole, "digest").where("page_id < kept").select("page_id", "kept").distinct()
    urn = lambda c: F.concat(F.lit("<urn:page:"), c.cast("string"), F.lit(">"))
    chosen.join(revisits, "page_id", "left").select(
        F.when(F.col("kept").isNull(), "response").otherwise("revisit").alias("record_type"),
        F.coalesce(urn(F.col("page_id")), F.lit("<urn:page:>")).alias("record_id"),
        "target_uri",
        F.lit(date).alias("date"),
        urn(F.col("kept")).alias("refers_to"),
        F.lit(None).cast("string").alias("payload_digest"),
        F.lit(None).cast("long").alias("payload_bytes"),
        "payload",
    ).write.format("warc").mode("append").save(path)


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """All records of the archives under path."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    return spark.read.format("warc").option("payloads", str(payloads).lower()).load(path)
