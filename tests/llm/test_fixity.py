"""Damage that the test itself does to an archive must be found, and nothing else."""

from pyspark.sql import functions as F

from tunestar.llm.fixity import archive_records, damaged_records


def test_records_follow_the_archive_format(spark):
    pages = spark.createDataFrame([(1, "http://a.example/", "<p>é</p>"), (2, None, None), (1001, "http://b.example/", "x"), (None, "u", "y")],
                                  "page_id long, url string, html string")
    rows = sorted(archive_records(pages).collect())
    assert [(r.file, r.offset) for r in rows if r.file != "pages-0.warc"][0] == ("pages-1.warc", 0)
    first, second = (bytes(r.record) for r in rows if r.file == "pages-0.warc")
    assert second and rows[1].offset == len(first)
    head, body = first.split(b"\r\n\r\n", 1)
    assert head.startswith(b"WARC/1.0\r\nWARC-Type: resource\r\n") and b"Content-Length: 9" in head and body == "<p>é</p>\r\n\r\n".encode()


def test_damage_is_located(spark):
    pages = spark.createDataFrame([(i, f"http://site.example/{i}", "text " * (i % 700)) for i in range(3000)], "page_id long, url string, html string")
    records = archive_records(pages, 1500).checkpoint()
    assert damaged_records(records, records).count() == 0
    rows = records.select("file", "offset", "length").orderBy("file", "offset").collect()
    changed, lost = {tuple(r)[:2] for r in rows[7::500]}, {tuple(r)[:2] for r in rows[100::900]}
    key = F.concat_ws("@", "file", "offset")
    at = lambda spots: key.isin([f"{f}@{o}" for f, o in spots])
    copy = records.where(~at(lost)).withColumn("record", F.when(at(changed), F.lit(b"damaged")).otherwise(F.col("record")))
    found = {(r.file, r.offset, r.state) for r in damaged_records(records, copy).collect()}
    assert found == {(*c, "changed") for c in changed} | {(*x, "missing") for x in lost}
    back = {(r.file, r.offset, r.state) for r in damaged_records(copy, records).collect()}
    assert back == {(*c, "changed") for c in changed} | {(*x, "added") for x in lost}
    assert damaged_records(records.limit(0), records.limit(0)).count() == 0
