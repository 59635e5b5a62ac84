"""Quality rules, decontamination and archives against plain Python."""

import hashlib
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from samples import LONG, ODD_TEXTS, documents, prose, words

from diffract.llm.decontamination import benchmark_hits
from diffract.llm.quality_rules import judge
from diffract.llm.warc import read_archives, write_archives


def test_quality_measures(spark):
    texts = ODD_TEXTS + ["a b c d e f a b c d e g h i j k", "# one\n\n# one\n$ two & <b>"]
    for r in judge(documents(spark, texts)).collect():
        text = texts[r.doc_id] or ""
        w = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(tuple(w[i : i + 5]) for i in range(len(w) - 4))
        covered = {i + j for i in range(len(w) - 4) if windows[tuple(w[i : i + 5])] > 1 for j in range(5)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        failed = len(w) < 10 or 100 * len(covered) > 20 * len(w)
        assert tuple(r)[1:7] == (
            len(w), sum(map(len, w)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered), failed
        )
        assert not (failed and r.kept)


def test_limits_follow_the_group(spark):
    usual = [prose(i, 80) for i in range(40)]
    odd = " ".join(w + "###" for w in prose(77, 80).split())
    kept = {r.doc_id: r.kept for r in judge(documents(spark, [*usual, odd])).collect()}
    assert all(kept[i] for i in range(40)) and not kept[40]
    assert judge(documents(spark, [])).count() == 0


def test_moderate_values_fail_where_the_group_has_none(spark):
    usual = [prose(i, 80) for i in range(40)]
    words = prose(77, 80).split()
    lines = [prose(100 + i, 20) for i in range(8)]
    odd = [
        " ".join(w.upper() if i % 8 == 0 else w for i, w in enumerate(words)),
        "\n".join([*lines, "read on", "read on", "read on"]),
        " ".join(w * 2 for w in words),
    ]
    rows = {r.doc_id: r for r in judge(documents(spark, usual + odd)).collect()}
    assert all(rows[i].kept for i in range(40))
    assert not any(rows[i].base_failed or rows[i].kept for i in range(40, 43))


def test_benchmark_passages(spark):
    item = LONG.split()
    items = [" ".join(item[50:90]), "short item of six words here", None, "", " ".join(item[60:75]), "9 " * 12]
    texts = ODD_TEXTS + [
        "x " + " ".join(item[50:60]).upper() + " y", " ".join(item[50:59]) + " y", "a SHORT item, of six words here! short item of six words",
        " ".join(item[61:72] + ["cut"] + item[72:85]), "9 " * 30,
    ]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    split = lambda x: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), x or ""))
    windows = {(i, tuple(w[j : j + 10])) for i, w in enumerate(map(split, items)) if w for j in range(max(1, len(w) - 9))}
    found = {}
    for r in benchmark_hits(documents(spark, texts).withColumn("found", F.lit(1)), benchmark).collect():
        found.setdefault(r.doc_id, {}).setdefault(r.item_id, set()).update(r.places)
    for doc_id, text in enumerate(texts):
        w = split(text)
        hits = [(i, at, len(x)) for i, x in windows for at in range(len(w) - len(x) + 1) if tuple(w[at : at + len(x)]) == x]
        assert set().union(*found.get(doc_id, {}).values()) == {at + k for _, at, n in hits for k in range(n)}
        assert set(found.get(doc_id, {})) == {i for i, _, _ in hits}
    assert benchmark_hits(documents(spark, ["a b"]), benchmark.limit(0)).count() == 0
    assert benchmark_hits(documents(spark, []), benchmark).count() == 0


def test_archive_round_trip(spark, tmp_path):
    pages = ["<p>" + LONG, "tiny", "tiny", None, "", "<p>" + LONG, "WARC/1.1\r\n\r\n\r\n" * 30, "é😀" * 40000, "x" * 16384, "é😀" * 40000]
    rows = [(10 - i, None if i == 1 else f"http://a.example/{i}", html) for i, html in enumerate(pages)]
    path = str(tmp_path / "archive")
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), path)
    got = {int(re.search(r"\d+", r.record_id)[0]): r for r in read_archives(spark, path).collect()}
    assert len(got) == len(pages)
    for i, html in enumerate(pages):
        payload, r = (html or "").encode(), got[10 - i]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        first = 10 - max(j for j, other in enumerate(pages) if other == html)
        if len(payload) >= 100 and first != 10 - i:
            assert (r.record_type, r.refers_to, r.payload) == ("revisit", f"<urn:page:{first}>", None)
        else:
            assert (r.record_type, r.refers_to, bytes(r.payload)) == ("response", None, payload)


def test_damaged_archive_is_an_error(spark, tmp_path):
    import gzip

    # Deliberately lacks the second of its two segments.
    head = "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:1>\r\nWARC-Segment-Number: 1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    (tmp_path / "part.gz").write_bytes(gzip.compress(head.encode()))
    with pytest.raises(Exception, match="incomplete record"):
        read_archives(spark, str(tmp_path)).collect()
