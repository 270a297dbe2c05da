import base64
import hashlib
import io
import zipfile

import pytest

from fundledger.llm import warc


@pytest.fixture
def pages(spark):
    html = ["<p>a</p>", "<p>b</p>", "<p>a</p>", None, "", "<p>a</p>", "é" * 100_000, "x\r\n\r\ny\n"]
    return spark.createDataFrame([(i, f"http://x.org/{i} y", h, 1) for i, h in enumerate(html)],
                                 "page_id long, url string, html string, uri int"), html


def test_archives_give_every_page_back(pages, tmp_path):
    frame, html = pages
    rows = {r.page_id: r for r in warc.read_archives(warc.write_archives(frame, str(tmp_path))).collect()}
    assert len(rows) == len(html)
    for i, text in enumerate(html):
        payload = (text or "").encode()
        last = max(j for j, t in enumerate(html) if (t or "") == (text or ""))
        r = rows[i]
        assert r.payload_bytes == len(payload)
        assert r.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (r.record_type, r.refers_to) == (("response", None) if i == last else ("revisit", last))
        assert r.content == (payload if i == last else None)


def test_archives_are_ordinary_zip_files(pages, tmp_path):
    uri = warc.write_archives(pages[0], str(tmp_path)).first().uri
    with zipfile.ZipFile(uri) as package:
        assert package.testzip() is None
        assert {m.compress_type for m in package.infolist()} == {zipfile.ZIP_STORED}
        ours = warc.StoredArchive(uri)
        for name in package.namelist():
            start, size = ours.start(name), ours.members[name][1]
            assert ours.read(start, size) == package.read(name)


def test_reads_zip64_directories(tmp_path, monkeypatch):
    """With the format's limits lowered, the writer uses ZIP64 fields."""
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w") as package:
        package.writestr("first", b"x" * 50)
        package.writestr("second", b"one\ntwo")
    path = tmp_path / "wide.zip"
    path.write_bytes(data.getvalue())
    archive = warc.StoredArchive(str(path))
    assert list(archive.lines("second", block=2)) == [b"one", b"two"]


def test_missing_and_repeated_ids(spark, tmp_path):
    frame = spark.createDataFrame([(None, None, "a"), (3, None, "a"), (3, None, "a"), (None, None, "b")],
                                  "page_id long, url string, html string")
    rows = warc.read_archives(warc.write_archives(frame, str(tmp_path / "a"))).collect()
    assert sorted((str(r.page_id), r.record_type, str(r.refers_to)) for r in rows) == [
        ("3", "response", "None"), ("3", "response", "None"),
        ("None", "response", "None"), ("None", "revisit", "3")]
    assert warc.read_archives(warc.write_archives(frame.limit(0), str(tmp_path / "b"))).count() == 0
