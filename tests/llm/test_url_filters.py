"""Captures judged by the list entries of their time, against a plain search through all entries."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from collabscope.llm.url_filters import filter_captures, host_of, sites_of

CAPTURES = "capture_id long, url string, fetched_at timestamp, site string"
ENTRIES = "site string, listed_at timestamp, action string"


def plain_decision(host, fetched, entries):
    labels = host.split(".")
    for level in range(len(labels)):
        site = ".".join(labels[level:])
        held = [(when, action) for name, when, action in entries if name == site and when <= fetched]
        if held:
            return site, max(held)[1]
    return None, None


def test_hosts_and_sites(spark):
    urls = [
        ("https://User@WWW.Example.org.:80/a?b", "www.example.org"), ("//a.b/c", "a.b"), ("a.b/c", None), ("", None),
        ("http://10.0.0.1/x", "10.0.0.1"), (None, None),
    ]
    frame = spark.createDataFrame(urls, "url string, host string")
    assert frame.where(~host_of(F.col("url")).eqNullSafe(F.col("host"))).count() == 0
    sites = frame.where("host IS NOT NULL").select("host", sites_of(F.col("host")).alias("s")).collect()
    assert dict(sites)["www.example.org"] == ["www.example.org", "example.org", "org"]
    assert dict(sites)["10.0.0.1"] == ["10.0.0.1"]


def test_decisions_equal_a_plain_search(spark):
    draw = random.Random(3)
    start = datetime(2021, 1, 1)
    hosts = ["a.org", "www.a.org", "b.a.org", "c.net", "x.c.net", "d.com"]
    entries = [
        (draw.choice([*hosts, "org"]), start + timedelta(days=draw.randrange(700)), draw.choice(["block", "allow"]))
        for _ in range(25)
    ]
    entries += [entries[0], (entries[1][0], entries[1][1], "warn")]
    captures = [(i, f"http://{draw.choice(hosts)}/{i}", start + timedelta(days=draw.randrange(900)), "s") for i in range(300)]
    captures += [captures[0], (900, None, start, "s"), (901, "http://a.org", None, "s")]
    got = filter_captures(
        spark.createDataFrame(captures, CAPTURES), spark.createDataFrame([*entries, (None, start, "block")], ENTRIES)
    ).collect()
    assert len(got) == len(captures)
    times = {i: when for i, _, when, _ in captures}
    for row in got:
        site = action = None
        if row["host"] and times[row["capture_id"]]:
            site, action = plain_decision(row["host"], times[row["capture_id"]], entries)
        assert (row["site"], row["action"], row["blocked"]) == (site, action, action == "block")


def test_no_rows(spark):
    captures, entries = spark.createDataFrame([], CAPTURES), spark.createDataFrame([], ENTRIES)
    assert filter_captures(captures, entries).count() == 0
    one = spark.createDataFrame([(1, "http://a.org", datetime(2021, 1, 1), "s")], CAPTURES)
    assert [r["blocked"] for r in filter_captures(one, entries).collect()] == [False]
