import gzip
import hashlib

import pytest

from tessera.llm.warc import read_archive, write_archive

PAGES = [(0, "http://a/0", "x" * 100), (7, "http://a/7", "x" * 100), (3, None, "x" * 100), (4, "http://a/4\r\nWARC-Type: fake", None), (5, "u", ""),
         (6, "u", "short"), (8, "u", "short"), (9, "u", "é\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n" + "ß" * 2_000_000)]


def written(spark, tmp_path, rows=PAGES, compression="gzip"):
    path = str(tmp_path / f"archive-{compression}")
    write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), path, "page_id", "url", "html", compression=compression)
    return path


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_round_trip(spark, tmp_path, compression):
    path = written(spark, tmp_path, compression=compression)
    rows = {int(r["record_id"].rsplit(":", 1)[1]): r for r in read_archive(spark, path).collect()}
    assert set(rows) == {p[0] for p in PAGES}
    for page, uri, html in PAGES:
        body, r = (html or "").encode(), rows[page]
        assert (r["payload_bytes"], r["digest"]) == (len(body), hashlib.sha256(body).hexdigest())
        if page in (3, 7):
            assert (r["record_type"], r["refers_to"], r["payload"]) == ("revisit", "urn:record:0", None)
        else:
            assert (r["record_type"], r["refers_to"], bytes(r["payload"])) == ("response", None, body)
    assert rows[7]["target_uri"] == "http://a/7" and rows[3]["target_uri"] == "urn:record:3"


def test_filters_reach_the_reader(spark, tmp_path):
    path = written(spark, tmp_path)
    revisits = read_archive(spark, path).where("record_type = 'revisit' and target_uri = 'http://a/7'")
    assert [r["record_id"] for r in revisits.collect()] == ["urn:record:7"]
    assert all(r["payload"] is None and r["digest"] for r in read_archive(spark, path, payload=False).collect())


def test_compressed_and_empty_archives(spark, tmp_path):
    record = b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <r%d>\r\nContent-Length: 3\r\n\r\na%db\r\n\r\n"
    (tmp_path / "x.warc.gz").write_bytes(b"".join(gzip.compress(record % (i, i)) for i in range(5)))
    assert sorted((r["record_id"], bytes(r["payload"])) for r in read_archive(spark, str(tmp_path / "x.warc.gz")).collect()) == [
        (f"r{i}", b"a%db" % i) for i in range(5)]
    assert read_archive(spark, written(spark, tmp_path, [])).count() == 0
