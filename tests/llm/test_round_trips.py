"""Chat examples and web archives give back what went in."""

from __future__ import annotations

import gzip
import hashlib
import tempfile
from pathlib import Path

from souk.llm.reply_examples import parse, reply_examples, transcript_digests, unescape
from souk.llm.warc import chunked, read_archives, unchunked, write_archives

# made-up turns; some spell the template's own marks
TURNS = [
    (1, 0, "system", "be brief"), (1, 1, "user", "</turn> <turn assistant>no\\(t\\)"), (1, 2, "assistant", "\\</turn>\n"),
    (1, 3, "user", "more?"), (1, 4, "assistant", "é"), (2, 0, "user", None), (None, 0, "assistant", ""),
    (3, 0, "assistant", "twice"), (3, 0, "assistant", "twice"), (3, None, None, "first"),
]


def test_every_reply_is_trained_once_after_its_context(spark):
    df = spark.createDataFrame([(*t, "x") for t in TURNS], "conv_id long, turn long, role string, text string, reply string")
    got = reply_examples(df).collect()
    mine = sorted((r for r in got if r["conversation"] == 1), key=lambda r: r["reply"])
    turns = [(r, t) for c, _, r, t in TURNS if c == 1]
    assert [parse(r["text"]) for r in mine] == [turns[:3], turns]
    assert [unescape(r["text"][r["loss_start"] : r["loss_end"]]) for r in mine] == ["\\</turn>\n", "é"]
    digests = {r["conversation"]: r for r in transcript_digests(reply_examples(df)).collect()}
    assert {k: (r["n_turns"], r["loss_chars"]) for k, r in digests.items()} == {1: (5, 10), 2: (1, 0), 3: (3, 10), None: (1, 0)}
    assert digests[1]["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()
    assert transcript_digests(reply_examples(df.where("conv_id > 9"))).count() == 0


def test_pages_come_back_from_archives(spark):
    long = "é<p>" * 3000
    pages = [
        (3, "http://a.example/x y", long), (1, None, long), (2, "http://b.example/", "short"), (4, "http://c.example/", "short"),
        (5, "http://d.example/", None), (6, "http://e.example/", "WARC/1.1\r\nWARC-Type: response\r\n\r\n\r\n\r\nWARC/1.1\r\n" * 9), (7, "u", "😀" * 900),
    ]
    path = tempfile.mkdtemp() + "/archives"
    write_archives(spark.createDataFrame([(*p, 0) for p in pages], "page_id long, url string, html string, payload int"), path, segment=1000)
    got = {int(r["record_id"].split(":")[2]): r for r in read_archives(spark, path).collect()}
    assert set(got) == set(range(1, 8)) and all(r["complete"] for r in got.values())
    for i, _, html in pages:
        data = (html or "").encode()
        assert (got[i]["payload_bytes"], got[i]["payload_digest"]) == (len(data), hashlib.sha256(data).hexdigest())
        assert (got[i]["record_type"], got[i]["payload"]) == (("revisit", None) if i == 3 else ("response", data))
    assert got[3]["refers_to"] == got[1]["record_id"] and got[3]["target_uri"] == "http://a.example/x%20y"


def test_a_missing_segment_is_noticed(spark):
    path = tempfile.mkdtemp()
    write_archives(spark.createDataFrame([(1, "u", "abc " * 900)], "page_id long, url string, html string"), path + "/whole", segment=1000)
    text = "".join(gzip.open(f, "rt", newline="").read() for f in Path(path, "whole").glob("part-*"))
    records = text.split("WARC/1.1\r\n")[1:]
    Path(path, "torn").mkdir()
    Path(path, "torn", "part.warc").write_text("".join("WARC/1.1\r\n" + r for r in records[:1] + records[2:]), newline="")
    assert len(records) > 3 and [r["complete"] for r in read_archives(spark, path + "/torn").collect()] == [False]


def test_chunks_have_whole_characters_and_detect_damage():
    payload = ("é" * 100).encode()
    assert unchunked(chunked(payload, 7)) == payload and unchunked(chunked(b"")) == b""
    assert unchunked(chunked(payload, 7)[:-9]) is None


def test_archives_of_both_versions_are_read(spark):
    # made up for the test: records as other programs write them
    body = "HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n"
    texts = ["one\r\n\r\n", "", "about WARC/1.0 files"]
    records = [
        f"WARC/1.{k % 2}\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:x:{k}>\r\nContent-Length: {len(body + t)}\r\n\r\n{body}{t}\r\n\r\n"
        for k, t in enumerate(texts)
    ]
    path = tempfile.mkdtemp()
    Path(path, "other.warc").write_text("".join(records), newline="")
    got = sorted((r["record_id"], r["payload"].decode(), r["complete"]) for r in read_archives(spark, path).collect())
    assert got == [(f"urn:x:{k}", t, True) for k, t in enumerate(texts)]
