"""Resolves crawl records that say "not modified" to the page content they stand for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Query parameters that name where a visitor came from, not what the page is.
TRACKING = r"^(utm_[a-z]+|fbclid|gclid|sessionid)="
# A 304 response may update stored headers except those that describe the stored body.
BODY_HEADERS = ("content-encoding", "content-length", "content-range", "content-type", "transfer-encoding")


def canonical_url(url: Column) -> Column:
    """One form for all spellings of an address: no scheme, ``www.``, default port, fragment,
    tracking parameters or trailing slash; lower-case host; parameters in order. Null if there is no host.

    An address without ``//`` begins with its host."""
    host = F.regexp_replace(F.lower(F.regexp_extract(url, r"^(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?)?([^/?#]*)", 1)), r"^www\.|:(80|443)?$", "")
    path = F.regexp_replace(F.regexp_extract(url, r"^(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?[^/?#]*([^?#]*)", 1), "/+$", "")
    query = F.array_sort(F.filter(F.split(F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1), "&"), lambda p: (p != "") & ~F.lower(p).rlike(TRACKING)))
    return F.concat(F.when(host != "", host), path, F.when(F.size(query) > 0, F.concat(F.lit("?"), F.array_join(query, "&"))).otherwise(""))


def _entries(headers: str) -> Column:
    """Header names in lower case with their values; of names that differ in case only, the last counts."""
    lowered = F.transform(F.coalesce(F.map_entries(headers), F.array()), lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    later = lambda i: F.transform(F.slice(lowered, i + 2, F.size(lowered)), lambda e: e["key"])
    return F.filter(lowered, lambda e, i: ~F.array_contains(later(i), e["key"]))


def _header(name: str) -> Column:
    return F.element_at(F.map_from_entries(_entries("headers")), name)


def resolve_revisits(records: DataFrame, span_seconds: int = 3600) -> DataFrame:
    """Gives every revisit record the content of the latest earlier full response.

    ``records`` hold ``record_id, kind`` ("response" or "revisit"), ``url, fetched_at,
    status, headers`` (a map) and ``body``. A revisit looks for the latest record with
    status 200 of the same canonical URL that was fetched before it; of several at one
    time, the one with the greatest id counts. ``outcome`` is "resolved"; "changed" if an
    entity tag or, without tags, a modification date contradicts that response; or
    "unknown" if there is none. Every revisit row gives one row, repeated rows and ids included. Resolved revisits carry the response's body and its
    headers, updated by those of the revisit that a 304 response may change.

    The latest response is first found per URL and ``span_seconds``, and then within a span
    only, so that the records of a URL visited very often are not sorted in one task.
    Records without URL or time are never found.
    """
    visits = records.select(
        "record_id", F.col("kind").alias("kind"), canonical_url(F.col("url")).alias("page"), "fetched_at",
        F.floor(F.unix_timestamp("fetched_at") / span_seconds).alias("span"),
        F.when((F.col("kind") == "response") & (F.col("status") == 200),
               F.struct("fetched_at", "record_id", _header("etag").alias("etag"), _header("last-modified").alias("modified"))).alias("full"),
        _header("etag").alias("etag"), _header("last-modified").alias("modified"))
    keyed = visits.where("page is not null and fetched_at is not null")
    spans = keyed.groupBy("page", "span").agg(F.max("full").alias("last"))
    before = F.max("last").over(Window.partitionBy("page").orderBy("span").rowsBetween(Window.unboundedPreceding, -1))
    spans = spans.select("page", "span", before.alias("before"))
    earlier = F.max("full").over(Window.partitionBy("page", "span").orderBy(F.unix_micros("fetched_at")).rangeBetween(Window.unboundedPreceding, -1))
    near = keyed.withColumn("near", earlier).where("kind = 'revisit'")
    found = near.join(spans, ["page", "span"]).withColumn("full", F.coalesce("near", "before"))
    # The answer depends on page and time alone, which also tell rows of one id apart.
    found = found.dropDuplicates(["page", "fetched_at"]).select("page", "fetched_at", "full")

    revisits = records.where("kind = 'revisit'").select("record_id", canonical_url(F.col("url")).alias("page"), "url", "fetched_at", "headers", _header("etag").alias("etag"), _header("last-modified").alias("modified"))
    known = F.col("full").isNotNull()
    contradicts = F.coalesce(F.regexp_replace("etag", "^W/", "") != F.regexp_replace("full.etag", "^W/", ""), F.col("modified") != F.col("full.modified"), F.lit(False))
    judged = revisits.join(found, ["page", "fetched_at"], "left").select(
        "record_id", "page", "url", "fetched_at", F.col("full.fetched_at").alias("stored_at"), F.col("headers").alias("new"), F.col("full.record_id").alias("response_id"),
        F.when(~known, "unknown").when(contradicts, "changed").otherwise("resolved").alias("outcome"))
    stored = records.where("kind = 'response' and status = 200").select(
        canonical_url(F.col("url")).alias("page"), F.col("fetched_at").alias("stored_at"), F.col("record_id").alias("response_id"),
        F.col("headers").alias("old"), "body", F.lit("resolved").alias("outcome")).dropDuplicates(["page", "stored_at", "response_id"])
    update = F.filter(_entries("new"), lambda e: ~e["key"].isin(*BODY_HEADERS))
    names = F.transform(update, lambda e: e["key"])
    merged = F.map_from_entries(F.concat(F.filter(_entries("old"), lambda e: ~F.array_contains(names, e["key"])), update))
    resolved = F.col("outcome") == "resolved"
    return (judged.join(stored, ["page", "stored_at", "response_id", "outcome"], "left")
            .select("record_id", "url", "fetched_at", "response_id", "outcome", F.when(resolved, merged).alias("headers"), "body"))
