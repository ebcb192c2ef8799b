"""Archives written and read back, against digests computed in Python."""

import base64
import hashlib
import uuid

from tributary.llm.warc import read_archives, write_archives
from tributary.streaming.checkpoints import checkpoint_dir

SCHEMA = "page_id long, url string, html string, value string, payload_digest string"


def round_trip(spark, rows, least_bytes=0):
    path = f"{checkpoint_dir(spark)}/test-{uuid.uuid4().hex}"
    write_archives(spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA), path, least_bytes)
    return read_archives(spark, path).collect()


def slow(rows, least_bytes):
    out = []
    for page, url, html in rows:
        payload = (html or "").encode()
        same = [p for p, _, h in rows if (h or "") == (html or "") and p is not None]
        keeper = max(same, default=None) if len(payload) >= least_bytes else page
        first = keeper is None or page == keeper
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        out.append((page, url, "response" if first else "revisit", digest, len(payload), None if first else keeper,
                    payload if first else None))
    return out


def test_round_trip(spark):
    tricky = "<p>\r\n\r\nWARC/1.1\r\n\r\n</p>é\n\r\n\r\n"
    rows = [(1, "http://a/é", "same"), (2, "http://b", "same"), (9, None, "same"), (3, "http://c", None),
            (4, "http://d", ""), (5, "http://e", tricky), (6, "http://f", tricky + "\r\n"), (7, "", "x" * 2_000_000),
            (None, "http://g", "same"), (None, "http://h", "alone"), (9, None, "same"), (2, "http://b", "other"),
            (-1, "http://i", "same")]
    for least in (0, 5):
        got = [tuple(r[:6]) + (None if r.payload is None else bytes(r.payload),) for r in round_trip(spark, rows, least)]
        assert sorted(got, key=repr) == sorted(slow(rows, least), key=repr)


def test_line_breaks_in_addresses_and_empty_table(spark):
    assert round_trip(spark, [(1, "http://a\r\nX: y", "t")])[0].url == "http://aX: y"
    assert round_trip(spark, []) == []
