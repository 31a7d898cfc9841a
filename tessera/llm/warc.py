"""Web archives (WARC 1.1): a writer made of column expressions and a Python data source.

Writing: each record is one text value, so Spark's text writer stores archives on any file
system it knows, with its usual protection against lost tasks. Records whose payload equals
that of an earlier record become ``revisit`` records without a payload.

Reading: ``spark.read.format("warc")`` plans files into partitions by size. Equality filters
on ``record_type`` and on ``record_id``, ``target_uri``, ``refers_to`` and ``digest`` are
pushed down: headers are parsed first, and the block of a record that they rule out, or
any block with option ``payload`` set to ``false``, is skipped without being decoded.
In plain files that is a seek; in ``.gz`` files the bytes are unpacked and dropped.
"""

from __future__ import annotations

import gzip
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, InputPartition

from tessera.llm.common import read_corpus, scratch_path

SCHEMA = ("record_id string, record_type string, target_uri string, date string, refers_to string, "
          "digest string, payload_bytes long, payload binary")
HEADERS = {"record_id": "warc-record-id", "record_type": "warc-type", "target_uri": "warc-target-uri", "date": "warc-date",
           "refers_to": "warc-refers-to", "digest": "warc-payload-digest"}
CRLF = "\r\n"


def _one_line(c: Column) -> Column:
    """A header value can't hold line breaks or other control characters."""
    return F.regexp_replace(c, r"[\x00-\x1F\x7F]", " ")


def write_archive(pages: DataFrame, path: str, id_col: str, uri_col: str, text_col: str, smallest_shared: int = 100,
                  compression: str = "gzip") -> None:
    """Write one record per row. Ids must be unique and are kept as ``urn:record:<id>``.

    Of the rows with equal payloads of at least ``smallest_shared`` bytes, the one with the
    smallest id is the ``response``; the others are ``revisit`` records that name it. A null
    text is an empty payload; a null address becomes the record's own name. ``compression``
    is "gzip" or "none"; readers can seek past payloads only in archives without it.
    """
    rows = pages.select(F.col(id_col).alias("id"), F.col(uri_col).alias("uri"), F.coalesce(text_col, F.lit("")).alias("body"))
    rows = rows.withColumns({"digest": F.sha2("body", 256), "n": F.octet_length("body")})
    shared = (rows.where(F.col("n") >= smallest_shared).groupBy("digest")
              .agg(F.min("id").alias("first"), F.count("*").alias("copies")).where("copies > 1").select("digest", "first"))
    rows = rows.join(shared, "digest", "left")
    again = F.col("first").isNotNull() & (F.col("first") != F.col("id"))
    name = lambda c: F.concat(F.lit("<urn:record:"), c.cast("string"), F.lit(">"))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Content-Length: "), F.col("n"), F.lit(CRLF * 2))
    block_bytes = F.octet_length(http) + F.when(again, 0).otherwise(F.col("n"))
    uri = F.coalesce(_one_line(F.col("uri")), F.concat(F.lit("urn:record:"), F.col("id").cast("string")))
    record = F.concat(
        F.lit(f"WARC/1.1{CRLF}WARC-Type: "), F.when(again, "revisit").otherwise("response"),
        F.lit(f"{CRLF}WARC-Record-ID: "), name(F.col("id")), F.lit(f"{CRLF}WARC-Target-URI: "), uri,
        F.lit(f"{CRLF}WARC-Date: "), F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        F.when(again, F.concat(F.lit(f"{CRLF}WARC-Refers-To: "), name(F.col("first")),
                               F.lit(f"{CRLF}WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))).otherwise(""),
        F.lit(f"{CRLF}WARC-Payload-Digest: sha256:"), F.col("digest"),
        F.lit(f"{CRLF}Content-Type: application/http;msgtype=response{CRLF}Content-Length: "), block_bytes, F.lit(CRLF * 2),
        http, F.when(again, "").otherwise(F.col("body")))
    rows.select(record.alias("value")).write.option("lineSep", CRLF * 2).option("compression", compression).text(path)


class Files(InputPartition):
    def __init__(self, paths: list[str]):
        self.paths = paths


def _file_system(path: str):
    from pyarrow import fs

    return fs.FileSystem.from_uri(path) if ":/" in path else (fs.LocalFileSystem(), path)


class WarcReader(DataSourceReader):
    def __init__(self, options: dict):
        self.path = options["path"]
        self.bytes_per_task = int(options.get("bytesPerPartition", 128 << 20))
        self.with_payload = str(options.get("payload", "true")).lower() != "false"
        self.wanted: dict[str, object] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for f in filters:
            column = f.attribute[0] if isinstance(f, EqualTo) and len(f.attribute) == 1 else None
            if column in HEADERS and self.wanted.get(column, f.value) == f.value:
                self.wanted[column] = f.value
            else:
                yield f

    def partitions(self) -> list[InputPartition]:
        """Whole files, small ones together: where a record starts is known only from the one before."""
        from pyarrow import fs

        system, root = _file_system(self.path)
        found = system.get_file_info(root)
        if found.type == fs.FileType.Directory:
            infos = system.get_file_info(fs.FileSelector(root, recursive=True))
        else:
            infos = [found]
        files = sorted((i.size, i.path) for i in infos if i.type == fs.FileType.File and i.size and i.base_name[0] not in "_.")
        tasks, held = [], 0
        for size, path in files:
            if not tasks or held + size > self.bytes_per_task:
                tasks.append([])
                held = 0
            tasks[-1].append(path)
            held += size
        return [Files(t) for t in tasks] or [Files([])]

    def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
        system = _file_system(self.path)[0]
        names = [*HEADERS, "payload_bytes", "payload"]
        kinds = [pa.string()] * len(HEADERS) + [pa.int64(), pa.binary()]
        rows, held = [], 0
        for path in partition.paths:
            with system.open_input_file(path) as raw:
                packed = path.endswith(".gz")
                for row in self.records(gzip.GzipFile(fileobj=raw) if packed else raw):
                    rows.append(row)
                    held += len(row[-1] or b"") + 200
                    if held > 8 << 20:
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
                        rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    def records(self, file) -> Iterator[tuple]:
        buffer = _Lines(file)
        while (head := buffer.headers()) is not None:
            size = int(head.get("content-length", 0))
            row = {c: head.get(h) for c, h in HEADERS.items()}
            row["digest"] = row["digest"] and row["digest"].removeprefix("sha256:")
            for c in ("record_id", "refers_to"):
                row[c] = row[c] and row[c].strip("<>")
            if any(row[c] != v for c, v in self.wanted.items()):
                buffer.skip(size)
                continue
            payload, full = None, size
            if "application/http" in head.get("content-type", ""):
                http, used = buffer.http(size)
                full = int(http["content-length"]) if http.get("content-length", "").isdigit() else size - used
                size -= used
            if self.with_payload and row["record_type"] != "revisit":
                payload = buffer.take(size)
            else:
                buffer.skip(size)
            yield (*row.values(), full, payload)


class _Lines:
    """Header lines and blocks of one archive, read in turn."""

    def __init__(self, file, chunk: int = 1 << 20):
        self.file, self.chunk, self.held, self.at = file, chunk, b"", 0

    def _more(self) -> bool:
        new = self.file.read(self.chunk)
        self.held, self.at = self.held[self.at:] + new, 0
        return bool(new)

    def _until(self, mark: bytes) -> bytes | None:
        while (end := self.held.find(mark, self.at)) < 0:
            if not self._more():
                return None
        got, self.at = self.held[self.at:end], end + len(mark)
        return got

    @staticmethod
    def _parse(lines: bytes) -> dict[str, str]:
        pairs = (x.partition(b":") for x in lines.split(b"\r\n")[1:])
        return {k.strip().lower().decode("latin-1"): v.strip().decode("utf-8", "replace") for k, _, v in pairs}

    def headers(self) -> dict[str, str] | None:
        while (got := self._until(b"\r\n\r\n")) is not None:
            if got.strip():
                return self._parse(got.lstrip())
        return None

    def http(self, size: int) -> tuple[dict[str, str], int]:
        """Headers of an HTTP message at the start of a block of ``size`` bytes, and their length."""
        while len(self.held) - self.at < size and self.held.find(b"\r\n\r\n", self.at) < 0 and self._more():
            pass
        end = self.held.find(b"\r\n\r\n", self.at, self.at + size)
        if end < 0:
            return {}, 0
        got, used = self.held[self.at:end], end + 4 - self.at
        self.at = end + 4
        return self._parse(got), used

    def take(self, size: int) -> bytes:
        parts = [self.held[self.at:self.at + size]]
        self.at += len(parts[0])
        if (rest := size - len(parts[0])) > 0:
            parts.append(self.file.read(rest))
        return b"".join(parts)

    def skip(self, size: int) -> None:
        inside = min(size, len(self.held) - self.at)
        self.at += inside
        if (rest := size - inside) > 0:
            self.file.seek(rest, 1)


class WarcSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return WarcReader(self.options)


def read_archive(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """Records of all archives below ``path``; ``payload`` is null for revisits, ``payload_bytes`` and ``digest`` never."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    return spark.read.format("warc").option("payload", str(payload).lower()).load(path)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, read the archives back and report each record.

    The digest of a response is computed from the payload read back; a revisit has none, and
    reports what its header says of the full payload.
    """
    path = scratch_path(spark, "archive")
    write_archive(read_corpus(spark, data_dir, "pages"), path, "page_id", "url", "html")
    records = read_archive(spark, path)
    number = lambda c: F.regexp_extract(c, r"(-?\d+)$", 1).cast("long")
    return records.select(
        number("record_id").alias("page_id"), "payload_bytes",
        F.coalesce(F.sha2("payload", 256), "digest").alias("payload_digest"), "record_type",
        F.when(F.col("refers_to").isNotNull(), number("refers_to")).alias("refers_to"), "target_uri")
