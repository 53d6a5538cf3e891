"""Reading and writing web archives compressed with Zstandard.

A ``.warc.zst`` archive starts with a skippable frame that holds the
compression dictionary; every record after it is one frame of its own.  The
reader streams an archive frame by frame, so neither a task nor the driver ever
holds a whole archive, and checks each record's headers, lengths and digest.

Archives are opened through ``pyarrow.fs``, so they may be local or in any store
that it reaches.  Addresses as Spark writes them (``s3a://``, ``wasbs://``) are
translated; keys and regions come from the environment of the executors, as the
store's own tools read them.
"""

from __future__ import annotations

import base64
import hashlib
import io
import struct
import uuid
from datetime import datetime, timezone

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlog.llm.staging import stage, table
from roadlog.session import run_dir, ship_with_tasks

ship_with_tasks(__name__)

#: The skippable frame's magic number for dictionaries, and that of Zstandard frames.
DICTIONARY_FRAME = 0x184D2A5D
ZSTD_MAGIC = 0xFD2FB528
READ_BYTES = 1 << 18
#: A dictionary is trained on an archive's first records, up to this many bytes.
TRAIN_BYTES = 1 << 20
DICTIONARY_BYTES = 16 << 10

REQUIRED = ("WARC-Type", "WARC-Record-ID", "WARC-Date", "Content-Length")
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORDS = ("archive string, position long, record_type string, record_id string, target_uri string, "
           "refers_to string, payload_bytes long, payload_digest string, payload binary, error string")


def digest_label(sha1: bytes) -> str:
    return base64.b32encode(sha1).decode()


def record_bytes(record_id: str, uri: str | None, payload: bytes, refers_to: str | None = None,
                 date: str | None = None) -> bytes:
    """One WARC/1.1 record of an HTTP response, or a revisit of ``refers_to``.

    A revisit has the HTTP headers, with the payload's length, but no payload.
    """
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    block = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
             f"Content-Length: {len(payload)}\r\n\r\n").encode()
    headers = [("WARC-Type", "revisit" if refers_to else "response"), ("WARC-Record-ID", f"<{record_id}>"),
               ("WARC-Date", date), ("WARC-Payload-Digest", f"sha1:{digest_label(hashlib.sha1(payload).digest())}"),
               ("Content-Type", "application/http;msgtype=response")]
    if uri:
        headers.append(("WARC-Target-URI", " ".join(uri.split())))
    if refers_to:
        headers += [("WARC-Refers-To", f"<{refers_to}>"), ("WARC-Profile", REVISIT_PROFILE)]
    else:
        block += payload
    headers.append(("Content-Length", str(len(block))))
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers) + "\r\n"
    return head.encode("utf-8") + block + b"\r\n\r\n"


def _headers(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines.decode("utf-8").split("\r\n")[1:])
    return {k.strip().lower(): v.strip() for k, _, v in pairs}


def parse_record(data: bytes) -> dict:
    """Fields of a record; raises ValueError where headers or lengths are wrong."""
    head, found, rest = data.partition(b"\r\n\r\n")
    if not found or not head.startswith(b"WARC/1."):
        raise ValueError("no WARC header")
    headers = _headers(head)
    if missing := [h for h in REQUIRED if h.lower() not in headers]:
        raise ValueError(f"missing header {', '.join(missing)}")
    length = int(headers["content-length"])
    if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"block of {len(rest) - 4} bytes, header says {length}")
    http, _, payload = rest[:length].partition(b"\r\n\r\n")
    is_response = headers["warc-type"] == "response"
    size = int(_headers(http).get("content-length", len(payload)))
    digest = headers.get("warc-payload-digest", "").removeprefix("sha1:")
    if is_response:
        if size != len(payload):
            raise ValueError(f"payload of {len(payload)} bytes, header says {size}")
        if digest and digest != digest_label(hashlib.sha1(payload).digest()):
            raise ValueError("payload digest differs")
    bare = lambda name: headers.get(name, "").strip("<>") or None
    return {"record_type": headers["warc-type"], "record_id": bare("warc-record-id"),
            "target_uri": headers.get("warc-target-uri"), "refers_to": bare("warc-refers-to"),
            "payload_bytes": size, "payload_digest": digest or None,
            "payload": payload if is_response else None}


def write_dictionary(out, dictionary: bytes) -> None:
    out.write(struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary)


def read_dictionary(source) -> tuple[zstandard.ZstdCompressionDict | None, bytes]:
    """The dictionary of an open archive, and bytes read beyond it.

    The dictionary may itself be a Zstandard frame; an archive without one
    starts with its first record.
    """
    head = source.read(8)
    if len(head) < 8 or struct.unpack("<I", head[:4])[0] != DICTIONARY_FRAME:
        return None, head
    size = struct.unpack("<I", head[4:])[0]
    data = source.read(size)
    if len(data) != size:
        raise ValueError("the dictionary frame is cut short")
    if size >= 4 and struct.unpack("<I", data[:4])[0] == ZSTD_MAGIC:
        data = zstandard.ZstdDecompressor().decompressobj().decompress(data)
    return zstandard.ZstdCompressionDict(data), b""


def read_frames(source):
    """(position, record bytes) of each frame after the dictionary frame."""
    dictionary, buffer = read_dictionary(source)
    reader = zstandard.ZstdDecompressor(dict_data=dictionary) if dictionary else zstandard.ZstdDecompressor()
    position = 0
    while buffer or (buffer := source.read(READ_BYTES)):
        frame, parts = reader.decompressobj(), []
        while True:
            parts.append(frame.decompress(buffer))
            buffer = frame.unused_data
            if frame.eof:
                break
            if not (buffer := source.read(READ_BYTES)):
                raise ValueError("the archive ends inside a frame")
        yield position, b"".join(parts)
        position += 1


def store_address(uri: str) -> str:
    """``uri``, as Spark's file systems name it, in the form that ``pyarrow.fs`` reads."""
    scheme, colon, rest = uri.partition(":")
    if not colon or scheme.lower() != "file" and not rest.startswith("//"):
        return uri
    scheme = scheme.lower()
    if scheme == "file":
        return "file:///" + rest.lstrip("/")
    if scheme in ("wasb", "wasbs"):
        scheme, rest = scheme.replace("wasb", "abfs"), rest.replace(".blob.", ".dfs.", 1)
    return f"{'s3' if scheme in ('s3a', 's3n') else scheme}:{rest}"


def _open(uri: str):
    from pyarrow import fs
    return fs.FileSystem.from_uri(store_address(uri))


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """Records of the archives named in column ``archive``.

    A record with wrong headers or lengths gives a row whose ``error`` says what
    is wrong and whose other fields are null; reading goes on with the next
    frame.  After bytes that are no frame the rest of that archive can't be
    found, which its last row reports.
    """
    names = [c.split()[0] for c in RECORDS.split(", ")]

    def read(frames):
        for frame in frames:
            for archive in frame["archive"]:
                rows, held = [], 0
                for row in _records(archive):
                    held += row.get("payload_bytes") or 0
                    if not payloads:
                        row["payload"] = None
                    rows.append(row)
                    if held > 32 << 20 or len(rows) >= 5000:
                        yield _typed(pd.DataFrame(rows, columns=names))
                        rows, held = [], 0
                yield _typed(pd.DataFrame(rows, columns=names))

    return archives.select("archive").mapInPandas(read, RECORDS)


def _typed(frame: pd.DataFrame) -> pd.DataFrame:
    frame = frame.astype({"position": "Int64", "payload_bytes": "Int64"})
    text = [c for c in frame.columns if c not in ("position", "payload_bytes")]
    return frame.assign(**{c: frame[c].astype(object).where(frame[c].notna(), None) for c in text})


def _records(archive: str):
    filesystem, path = _open(archive)
    position = -1
    with filesystem.open_input_stream(path) as source:
        try:
            for position, data in read_frames(source):
                try:
                    yield {"archive": archive, "position": position, **parse_record(data)}
                except ValueError as e:
                    yield {"archive": archive, "position": position, "error": str(e)}
        except (ValueError, zstandard.ZstdError) as e:
            yield {"archive": archive, "position": position + 1, "error": str(e)}


def write_archives(records: DataFrame, folder: str) -> DataFrame:
    """Write ``records`` (id, uri, payload, refers_to) and list the archives.

    Each task streams its rows into one archive under a name of its own, so a
    task that runs again never touches the files of another.  Read the archives
    by the returned list (archive, records): a lost task may leave a file that
    is not on it.
    """
    def write(frames):
        archive = f"{folder}/{uuid.uuid4().hex}.warc.zst"
        rows = ((r.id, r.uri, bytes(r.payload or b""), r.refers_to)
                for frame in frames for r in frame.itertuples(index=False))
        first, held = [], 0
        for row in rows:
            first.append(record_bytes(*row))
            held += len(first[-1])
            if held >= TRAIN_BYTES:
                break
        if not first:
            return
        dictionary = train_dictionary(first)
        filesystem, path = _open(archive)
        filesystem.create_dir(path.rpartition("/")[0], recursive=True)
        packer = (zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
                  if dictionary else zstandard.ZstdCompressor())
        count = 0
        with filesystem.open_output_stream(path) as out:
            write_dictionary(out, dictionary)
            for data in first:
                out.write(packer.compress(data))
                count += 1
            for row in rows:
                out.write(packer.compress(record_bytes(*row)))
                count += 1
        yield pd.DataFrame({"archive": [archive], "records": [count]})

    listed = records.select("id", "uri", "payload", "refers_to").mapInPandas(write, "archive string, records long")
    return stage(listed, "archive_list")


def train_dictionary(samples: list[bytes]) -> bytes:
    """Dictionary from the first records, empty where they are too few or too alike."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, [s[:64 << 10] for s in samples]).as_bytes()
    except zstandard.ZstdError:
        return b""


def page_records(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Archive records of ``pages`` (page_id, url, html), equal payloads stored once.

    Of pages with equal payloads of at least ``min_bytes`` bytes, that with the
    smallest id holds the payload and the others revisit it.  A null html is an
    empty payload.  Rows that repeat a page id and its payload are stored alike.
    """
    pages = pages.select("page_id", "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    digests = pages.select("page_id", F.sha1("payload").alias("sha1"), F.length("payload").alias("size"))
    firsts = digests.where(F.col("size") >= min_bytes).groupBy("sha1").agg(
        F.min("page_id").alias("first"), F.count("*").alias("copies")).where("copies > 1")
    again = (digests.where(F.col("size") >= min_bytes).join(firsts, "sha1").where("page_id != first")
             .groupBy("page_id", "sha1").agg(F.min("first").alias("first")))
    name = lambda c: F.concat(F.lit("urn:page:"), F.col(c).cast("string"))
    return (pages.withColumn("sha1", F.sha1("payload")).join(again, ["page_id", "sha1"], "left")
            .select(F.coalesce(name("page_id"), F.lit("urn:page:")).alias("id"), F.col("url").alias("uri"),
                    "payload", name("first").alias("refers_to")))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every web page, written to archives and read back from them.

    A record that fails validation has an ``error``; there is none after a
    sound run.
    """
    archives = write_archives(page_records(table(spark, root, "pages")), run_dir(spark, "web_archives"))
    records = read_archives(archives.repartition(max(1, archives.count())), payloads=False)
    number = lambda c: F.regexp_extract(c, r"^urn:page:(-?\d+)$", 1).try_cast("long")
    return records.select(number("record_id").alias("page_id"), "payload_bytes", "payload_digest",
                          "record_type", number("refers_to").alias("refers_to"), "error")
