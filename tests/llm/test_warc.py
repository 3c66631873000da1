import hashlib
import io
import struct
import zipfile

from starweave.llm.warc import read_packages, write_packages, zip_members
from starweave.session import new_work_dir


def test_archives_give_back_every_page(spark):
    same = "<p>" + "same " * 40 + "</p>"
    pages = [(1, "http://a", "short"), (2, "http://b", "short"), (3, None, same), (4, "http://c\r\nX: y", same),
             (5, "http://d", None), (6, "http://e", "é\r\n\r\n漢字" * 50), (7, "http://f", same)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    packages = write_packages(df, new_work_dir(spark, "archive-test"), package_bytes=300)
    rows = {int(r["record_id"]): r for r in read_packages(packages).collect()}
    assert sorted(rows) == [p[0] for p in pages]
    for key, _, html in pages:
        payload = (html or "").encode()
        row = rows[key]
        assert row["payload_bytes"] == len(payload)
        assert row["payload_digest"] == hashlib.sha256(payload).hexdigest()
        revisit = key in (4, 7)
        assert (row["record_type"], row["refers_to"]) == (("revisit", "3") if revisit else ("response", None))
        assert row["payload"] == (None if revisit else payload)


def test_no_pages_give_no_records(spark):
    none = spark.createDataFrame([], "page_id long, url string, html string")
    assert read_packages(write_packages(none, new_work_dir(spark, "archive-test"))).count() == 0


def test_reads_zip64_directories():
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as package:
        package.writestr("one", b"first")
        package.writestr("two", b"second")
    data = out.getvalue()
    at = data.rindex(b"PK\x05\x06")
    entries, length, start = struct.unpack_from("<HII", data, at + 10)
    # The same directory, announced by ZIP64 records as in a package over 4 GB.
    wide = struct.pack("<4sQHHIIQQQQ", b"PK\x06\x06", 44, 45, 45, 0, 0, entries, entries, length, start)
    locator = struct.pack("<4sIQI", b"PK\x06\x07", 0, at, 1)
    end = struct.pack("<4sHHHHIIH", b"PK\x05\x06", 0, 0, 0xFFFF, 0xFFFF, 0xFFFFFFFF, 0xFFFFFFFF, 0)
    data = data[:at] + wide + locator + end
    members = zip_members(io.BytesIO(data), len(data))
    assert {n: data[s:s + size] for n, (s, size) in members.items()} == {"one": b"first", "two": b"second"}
