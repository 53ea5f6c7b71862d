import gzip

from pyarrow import fs

from chipledger.llm import warc
from chipledger.sources.fs import workspace

PAGES = [
    (1, "http://a.org/x y\n", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "http://b.org", None), (4, "http://b.org", ""),
    (5, "http://c.org", "\r\n\r\nWARC/1.1\r\n\r\n"), (9, "http://c.org", "<p>é</p>"), (10, "u", "long " * 100_000),
    *[(i, "hot", "same page") for i in range(20, 60)],
]


def test_round_trip(spark):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").selectExpr("*", "'x' AS size", "1 AS digest")
    folders = [workspace(spark, "warc-test") for _ in range(2)]
    manifest = warc.write_warc(pages, folders[0], roll_bytes=1500).collect()
    again = warc.write_warc(pages.repartition(7), folders[1], roll_bytes=1500).collect()
    assert sorted(manifest) == sorted(again) and len(manifest) > 3
    rows = {row["page_id"]: row for row in warc.read_warc(spark, folders[0]).collect()}
    assert sorted(rows) == sorted(page[0] for page in PAGES)
    payload = {i: (html or "").encode() for i, _, html in PAGES}
    for i, row in rows.items():
        first = max(j for j in payload if payload[j] == payload[i])
        assert (row["payload_bytes"], row["payload_digest"]) == (len(payload[i]), warc.digest(payload[i]))
        assert (row["record_type"], row["refers_to"]) == (("response", None) if i == first else ("revisit", first))
        assert row["payload"] == (payload[i] if i == first else None)
    assert rows[1]["url"] == "http://a.org/x%20y%0A"
    storage, root = fs.FileSystem.from_uri(folders[0])
    with storage.open_input_stream(f"{root}/part-00000000.warc.gz", compression=None) as stream:
        assert gzip.decompress(stream.read()).startswith(b"WARC/1.1\r\n")


def test_small_payloads_stay_responses(spark):
    folder = workspace(spark, "warc-test")
    warc.write_warc(spark.createDataFrame(PAGES, "page_id long, url string, html string"), folder, least_bytes=9)
    kinds = {row["page_id"]: row["record_type"] for row in warc.read_warc(spark, folder).collect()}
    assert (kinds[3], kinds[4], kinds[1], kinds[20]) == ("response", "response", "revisit", "revisit")


def test_repeated_rows_and_missing_ids(spark):
    rows = [(1, "u", "one")] * 3 + [(2, "u", "one"), (2, "v", "one"), (2, None, "one"), (None, "u", "one"), (3, None, None), (3, None, None)]
    folder = workspace(spark, "warc-test")
    manifest = warc.write_warc(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3), folder).collect()
    assert sum(file["records"] for file in manifest) == 3
    found = sorted((r["page_id"], r["url"], r["record_type"], r["refers_to"]) for r in warc.read_warc(spark, folder).collect())
    assert found == [(1, "u", "revisit", 2), (2, "v", "response", None), (3, "urn:page:3", "response", None)]


def test_no_pages(spark):
    folder = workspace(spark, "warc-test")
    assert warc.write_warc(spark.createDataFrame([], "page_id long, url string, html string"), folder).count() == 0
    assert warc.read_warc(spark, folder).count() == 0
