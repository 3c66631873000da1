"""Web archives: WARC records in ZIP packages, written and read in parallel.

A package is a ZIP file with two stored members: ``archive/data.warc.gz``, one
gzip member per record, and ``indexes/index.cdxj``, one line per record with its
place in the archive.  Readers find both through the ZIP directories, ZIP64 ones
included, and then fetch single records by byte range.  Nothing is extracted.

A payload that occurs again is stored once: later records are revisits that name
the record holding it.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import struct
import uuid
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave.session import materialize

ARCHIVE, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
MIN_REVISIT_BYTES = 100
PACKAGE_BYTES = 256 << 20
BLOCK_BYTES = 8 << 20  # records this close in a package are read by one task
RECORD_ID = "urn:starweave:page:"


def _location(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path)


def encode_record(key: str | None, url: str | None, payload: bytes, digest: str, refers_to: str | None,
                  date: str) -> bytes:
    """One WARC record; a revisit keeps the HTTP header and leaves out the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    header = {"WARC-Type": "response" if refers_to is None else "revisit",
              "WARC-Record-ID": f"<{RECORD_ID}{'' if key is None else key}>", "WARC-Date": date,
              "WARC-Target-URI": None if url is None else "".join(url.splitlines()).strip(),
              "WARC-Payload-Digest": f"sha256:{digest}",
              "WARC-Refers-To": None if refers_to is None else f"<{RECORD_ID}{refers_to}>",
              "WARC-Profile": None if refers_to is None else
              "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
              "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    lines = "".join(f"{k}: {v}\r\n" for k, v in header.items() if v is not None)
    return f"WARC/1.1\r\n{lines}\r\n".encode("utf-8", "surrogatepass") + block + b"\r\n\r\n"


def decode_record(record: bytes) -> dict:
    """Fields of a record that ``encode_record`` or another writer made."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = {}
    for line in head.decode("utf-8", "surrogatepass").split("\r\n")[1:]:
        name, _, value = line.partition(":")
        fields[name.lower()] = value.strip()
    block = rest[:int(fields["content-length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    size = next((int(h.partition(b":")[2]) for h in http.split(b"\r\n")
                 if h.lower().startswith(b"content-length:")), len(payload))
    revisit = fields["warc-type"] == "revisit"
    name = lambda field: fields.get(field, "").strip("<>").removeprefix(RECORD_ID) or None
    return {"record_id": name("warc-record-id"), "record_type": fields["warc-type"],
            "url": fields.get("warc-target-uri"), "refers_to": name("warc-refers-to"), "payload_bytes": size,
            "payload_digest": fields["warc-payload-digest"].partition(":")[2] if revisit
            else hashlib.sha256(payload).hexdigest(), "payload": None if revisit else payload}


def write_packages(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html", date: str = "1970-01-01T00:00:00Z",
                   package_bytes: int = PACKAGE_BYTES) -> DataFrame:
    """Archive every page under ``folder``; returns (path, size, records) per package.

    Among equal payloads of ``MIN_REVISIT_BYTES`` or more the smallest id is the
    response and the others revisit it.  Null html counts as empty.  Rows that
    share the smallest id are all responses.  An attempt that fails leaves files
    that no returned row names.
    """
    rows = pages.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{url_col}`").cast("string").alias("url"),
                        F.coalesce(F.col(f"`{html_col}`"), F.lit("")).alias("html"))
    rows = rows.withColumn("digest", F.sha2("html", 256))
    repeated = materialize(rows.where((F.octet_length("html") >= MIN_REVISIT_BYTES) & F.col("id").isNotNull())
                               .groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n"))
                               .where("n > 1").select("digest", "first"), "warc-repeated")
    rows = (rows.join(repeated, "digest", "left")
                .select(F.col("id").cast("string").alias("id"), "url", "html", "digest",
                        F.when(F.col("first") < F.col("id"), F.col("first")).cast("string").alias("refers_to")))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, root = _location(folder)
        records = (r for batch in batches for r in batch.astype(object).where(batch.notna(), None)
                   .itertuples(index=False, name=None))
        record = next(records, None)
        while record is not None:
            name = f"pages-{uuid.uuid4().hex}.wacz"
            index, offset = [], 0
            with system.open_output_stream(f"{root}/{name}") as out, zipfile.ZipFile(out, "w") as package:
                with package.open(ARCHIVE, "w", force_zip64=True) as archive:
                    while record is not None and offset < package_bytes:
                        key, url, html, digest, refers_to = record
                        member = gzip.compress(encode_record(
                            key, url, html.encode("utf-8", "surrogatepass"), digest, refers_to, date), 3, mtime=0)
                        archive.write(member)
                        index.append(json.dumps({"offset": offset, "length": len(member)}))
                        offset += len(member)
                        record = next(records, None)
                package.writestr(INDEX, "\n".join(index))
            size = system.get_file_info(f"{root}/{name}").size
            yield pd.DataFrame({"path": [f"{folder}/{name}"], "size": [size], "records": [len(index)]})

    return materialize(rows.mapInPandas(write, "path string, size long, records long"), "warc-packages")


def zip_members(file, size: int) -> dict[str, tuple[int, int]]:
    """{name: (offset of the data, length)} of the stored members of a ZIP file.

    Reads the directories only: the end record, the ZIP64 one where a number does
    not fit the former, and the central directory.
    """
    def read(offset: int, length: int) -> bytes:
        file.seek(offset)
        return file.read(length)

    tail_start = max(0, size - 65_557)
    tail = read(tail_start, size - tail_start)
    at = tail.rfind(b"PK\x05\x06")
    if at < 0:
        raise ValueError("not a ZIP file: no end record")
    entries, length, start = struct.unpack_from("<HII", tail, at + 10)
    if entries == 0xFFFF or length == 0xFFFFFFFF or start == 0xFFFFFFFF:
        # The locator in front of the end record points to the ZIP64 end record.
        signature, _, place, _ = struct.unpack("<4sIQI", read(tail_start + at - 20, 20))
        if signature != b"PK\x06\x07":
            raise ValueError("not a ZIP file: no ZIP64 locator")
        entries, length, start = struct.unpack_from("<QQQ", read(place, 56), 32)
    directory, at, members = read(start, length), 0, {}
    for _ in range(entries):
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, full, names, extras, comments = struct.unpack_from("<IIHHH", directory, at + 20)
        place, = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46:at + 46 + names].decode("utf-8")
        extra = directory[at + 46 + names:at + 46 + names + extras]
        while len(extra) >= 4:
            kind, n = struct.unpack_from("<HH", extra)
            if kind == 1:  # ZIP64: only the numbers that did not fit, in this order
                wide = iter(struct.unpack_from(f"<{n // 8}Q", extra, 4))
                full = next(wide) if full == 0xFFFFFFFF else full
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                place = next(wide) if place == 0xFFFFFFFF else place
            extra = extra[4 + n:]
        if method == 0:
            own_name, own_extra = struct.unpack("<HH", read(place + 26, 4))
            members[name] = (place + 30 + own_name + own_extra, packed)
        at += 46 + names + extras + comments
    return members


def read_packages(packages: DataFrame) -> DataFrame:
    """Records of the packages at ``path`` (with their ``size``): record_id,
    record_type, url, refers_to, payload_bytes, payload_digest and payload.

    A revisit has no payload of its own; its size and digest are those of the
    payload it repeats.  Packages without records yield none.
    """
    def locate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, size in zip(batch["path"], batch["size"]):
                system, name = _location(path)
                with system.open_input_file(name) as file:
                    members = zip_members(file, int(size))
                    start, length = members[INDEX]
                    file.seek(start)
                    entries = [json.loads(line) for line in file.read(length).decode().splitlines()]
                yield pd.DataFrame({"path": path, "start": [members[ARCHIVE][0] + e["offset"] for e in entries],
                                    "length": [e["length"] for e in entries]})

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, places in batch.groupby("path"):
                system, name = _location(path)
                with system.open_input_file(name) as file:
                    found = []
                    for start, length in zip(places["start"], places["length"]):
                        file.seek(int(start))
                        found.append(decode_record(gzip.decompress(file.read(int(length)))))
                yield pd.DataFrame(found)

    places = packages.select("path", "size").mapInPandas(locate, "path string, start long, length long")
    return (places.repartition("path", F.floor(F.col("start") / BLOCK_BYTES))
                  .mapInPandas(fetch, "record_id string, record_type string, url string, refers_to string, "
                                      "payload_bytes long, payload_digest string, payload binary"))
