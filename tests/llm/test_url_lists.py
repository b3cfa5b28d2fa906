from datetime import datetime

from ledgerlens.llm import url_lists

ENTRIES = [
    ("host", "Bad.example", "add", 5), ("host", "bad.example", "add", 7), ("host", "bad.example", "remove", 10),
    ("host", "bad.example", "add", 20), ("url", "shop.example/a/b", "add", 3), ("host", "x.bad.example", "add", 8),
    ("host", "late.example", "remove", 2), ("host", "same.example", "remove", 4), ("host", "same.example", "add", 4),
    (None, "null.example", "add", 1), ("host", None, "add", 1), ("host", "null.example", None, 1),
]


def day(n):
    return datetime(2024, 1, n) if n else None


def test_entries_hold_only_while_active(spark):
    entries = spark.createDataFrame([(k, v, a, day(d)) for k, v, a, d in ENTRIES],
                                    "kind string, value string, action string, changed_at timestamp")
    cases = {
        ("http://bad.example/", 4): None, ("http://bad.example/", 5): "bad.example", ("HTTPS://www.BAD.example:80", 9): "bad.example",
        ("http://bad.example/", 10): None, ("http://bad.example/", 25): "bad.example", ("http://notbad.example/", 25): None,
        ("http://a.x.bad.example./p", 9): "x.bad.example", ("http://a.x.bad.example/p", 12): "x.bad.example",
        ("//shop.example/A/b/?q=1#top", 3): "shop.example/a/b", ("http://shop.example/a", 3): None,
        ("http://user:pw@same.example", 4): "same.example", ("http://late.example", 9): None, ("http://null.example", 9): None,
        ("no address", 9): None, (None, 9): None, ("", 9): None, ("http://bad.example/none", None): None,
    }
    rows = [(i, url, day(d), "clash") for i, (url, d) in enumerate(cases)]
    captures = spark.createDataFrame(rows + rows[:2], "page_id long, url string, fetched_at timestamp, value string")
    got = {r.id: r.value for r in url_lists.judge_captures(captures, entries).collect()}
    assert got == dict(enumerate(cases.values()))
    assert not any(r.blocked for r in url_lists.judge_captures(captures, entries.where("false")).collect())
    assert url_lists.judge_captures(captures.where("false"), entries).count() == 0
