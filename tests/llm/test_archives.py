"""ARC parsing by version and declared length, and WARC identifiers."""

import gzip
import io

import pytest
from pyspark.sql import functions as F

from linemill.llm import archives

# Made up for the test: a record in each version of the format, with a line break and a header inside a payload.
V1 = (
    b"filedesc://x.arc 0.0.0.0 20010203040506 text/plain 8\n1 0 test\n"
    b"http://a/b c 1.2.3.4 20010203040506 text/html 26\nHTTP/1.0 200 OK\r\n\r\nab\n\ncd\n"
)
V2 = (
    b"filedesc://x.arc 0.0.0.0 20010203040506 text/plain 200 - - 0 x.arc 9\n2 0 test\n\n"
    b"http://a/ 1.2.3.4 2001 text/html 200 - - 76 x.arc 5\nplain\n"
)


def test_versions():
    (one,) = archives.arc_records(io.BytesIO(V1))
    assert (one["url"], one["date"], one["head"], one["payload"]) == (
        "http://a/b c", "20010203040506", b"HTTP/1.0 200 OK\r\n\r\n", b"ab\n\ncd\n",
    )
    (two,) = archives.arc_records(io.BytesIO(V2))
    assert (two["url"], two["version"], two["head"], two["payload"]) == ("http://a/", 2, b"", b"plain")
    with pytest.raises(EOFError):
        list(archives.arc_records(io.BytesIO(V1[:-5])))


def test_conversion(spark, tmp_path):
    (tmp_path / "arc").mkdir()
    (tmp_path / "arc/one.arc.gz").write_bytes(gzip.compress(V1))
    (tmp_path / "arc/two.arc").write_bytes(V2)
    archives.convert_archives(spark, f"{tmp_path}/arc", f"{tmp_path}/warc", F.length("url").cast("long"))
    rows = {r.url: r for r in archives.read_warc(spark, f"{tmp_path}/warc").collect()}
    assert rows["http://a/b c"].payload == b"ab\n\ncd\n"
    assert rows["http://a/b c"].date == "2001-02-03T04:05:06Z"
    assert rows["http://a/"].date == "1970-01-01T00:00:00Z"


def test_identifiers_hold_their_key(spark):
    keys = [0, 1, -1, 2**63 - 1, -(2**63), 123456789012345]
    df = spark.createDataFrame([(k,) for k in keys], "k long").withColumn("id", archives.record_id(F.col("k")))
    rows = df.withColumn("back", archives.record_key(F.col("id"))).collect()
    assert all(r.k == r.back and len(r.id) == len("<urn:uuid:>") + 36 for r in rows)
