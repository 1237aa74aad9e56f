import datetime as dt
import random

from pyspark.sql import functions as F

from clickprep.llm.revisits import canonical_url, resolve_revisits

SCHEMA = "record_id long, kind string, url string, fetched_at timestamp, status int, headers map<string,string>, body string, span int"


def test_canonical_url(spark):
    urls = ["http://WWW.a.example:80/x/?b=2&a=1&utm_source=n#top", "https://a.example/x?a=1&b=2", "https://me@a.example:443/x/?gclid=q&a=1&b=2"]
    got = spark.createDataFrame([(u,) for u in urls], "u string").select(canonical_url(F.col("u"))).distinct().collect()
    assert [r[0] for r in got] == ["a.example/x?a=1&b=2"]


def test_addresses_without_scheme_or_host(spark):
    want = {"www.a.example/x?b=1": "a.example/x?b=1", "//A.example:443/x/": "a.example/x", "a.example:8080": "a.example:8080",
            "dns:a.example": "dns:a.example", "a.example/to?u=http://b.example/y": "a.example/to?u=http://b.example/y",
            "": None, "/x": None, "http:///x": None, "?a=1": None}
    got = spark.createDataFrame([(u,) for u in want], "u string").select("u", canonical_url(F.col("u"))).collect()
    assert {r[0]: r[1] for r in got} == want


def test_equals_brute_force(spark):
    rng = random.Random(12)
    start = dt.datetime(2024, 5, 1)
    rows = []
    for i in range(600):
        url = None if rng.random() < 0.02 else rng.choice(["http://hot.example/", "https://hot.example", f"http://s.example/{rng.randrange(40)}"])
        kind = rng.choice(["response", "revisit"])
        headers = rng.choice([None, {}, {"ETag": f'"{rng.randrange(2)}"', "Date": str(i)}, {"etag": 'W/"1"'}, {"ETAG": '"7"', "etag": '"1"'}, {"Last-Modified": f"day {rng.randrange(2)}"}])
        rows.append((i, kind, url, start + dt.timedelta(seconds=rng.randrange(9000)), 304 if kind == "revisit" else rng.choice([200, 200, 404]), headers, f"body {i}", 1))
    low = lambda h: {k.lower(): v for k, v in (h or {}).items()}
    key = lambda u: u and u.split("://")[1].rstrip("/")
    want = {}
    for i, kind, url, at, _, headers, _, _ in rows:
        if kind == "revisit":
            full = [(r[3], r[0]) for r in rows if r[1] == "response" and r[4] == 200 and url and key(r[2]) == key(url) and r[3] < at]
            if not full:
                want[i] = (None, "unknown", None, None)
                continue
            r = rows[max(full)[1]]
            old, new, bare = low(r[5]), low(headers), lambda t: t and t.removeprefix("W/")
            if "etag" in old and "etag" in new:
                differ = bare(old["etag"]) != bare(new["etag"])
            else:
                differ = "last-modified" in old and "last-modified" in new and old["last-modified"] != new["last-modified"]
            want[i] = (r[0], "changed", None, None) if differ else (r[0], "resolved", old | new, r[6])
    records = spark.createDataFrame(rows, SCHEMA)
    for span in (60, 3600):
        got = {r.record_id: (r.response_id, r.outcome, r.headers, r.body) for r in resolve_revisits(records, span).collect()}
        assert got == want
    assert resolve_revisits(records.limit(0)).count() == 0


def test_repeated_rows_and_ids(spark):
    at = lambda minute: dt.datetime(2024, 5, 1, 0, minute)
    rows = [(1, "response", "http://a.example/f?ref=main", at(0), 200, {}, "main", 0), (1, "response", "http://a.example/f?ref=dev", at(1), 200, {}, "dev", 0),
            (2, "revisit", "http://a.example/f?ref=main", at(2), 304, {}, None, 0), (2, "revisit", "http://a.example/f?ref=dev", at(2), 304, {}, None, 0)]
    got = resolve_revisits(spark.createDataFrame(rows * 2, SCHEMA)).collect()
    assert sorted((r.record_id, r.url.split("=")[1], r.body) for r in got) == [(2, "dev", "dev")] * 2 + [(2, "main", "main")] * 2
