"""Resolve "not modified" captures of a web archive to the full response that they stand for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Query parameters that name a visitor's way to a page, not the page.
TRACKING = r"^(utm_[a-z]+|ref|fbclid|gclid|sessionid|sid)(=|$)"
#: Headers of a "not modified" answer that replace those of the stored response.
RENEWED = ("age", "cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary")


def canonical_url(url: Column) -> Column:
    """One spelling for a page: small letters and no default port in the host, no fragment or tracking
    parameters, sorted parameters, no slash at the end.  A text without a host is only trimmed."""
    bare = F.regexp_replace(F.trim(url), r"#.*$", "")
    host = F.lower(F.regexp_extract(bare, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?]*)", 1))
    host = F.regexp_replace(F.regexp_replace(host, r"^.*@", ""), r"(:80|:443)?\.?$", "")
    path = F.regexp_replace(F.regexp_extract(bare, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?]*([^?]*)", 1), r"/+$", "")
    pairs = F.array_sort(F.filter(F.split(F.regexp_extract(bare, r"\?(.*)$", 1), "&"), lambda x: (x != "") & ~F.lower(x).rlike(TRACKING)))
    return F.when(host == "", bare).otherwise(
        F.concat(host, path, F.when(F.size(pairs) > 0, F.concat(F.lit("?"), F.array_join(pairs, "&"))).otherwise("")))


def resolve_revisits(captures: DataFrame, chunk_seconds: int = 3600) -> DataFrame:
    """Match every revisit with the latest earlier full response of the same page.

    ``captures`` has record_id, url, captured_at, kind ('response' or 'revisit') and headers (a map with
    names in any case, of which the first in order counts); other columns are ignored.  Returns one row per revisit: record_id, page (the
    canonical URL), captured_at, outcome, response_id and headers.  The outcome is

    * 'resolved' if the revisit's ETag, or else its Last-Modified date, is the response's;
    * 'changed' if the validator differs, 'unverified' if the two have none in common to compare;
    * 'missing' if there is no earlier response, or the revisit's URL or time is null.

    Only a resolved revisit has a response_id and headers: those of the response, with the ones that a
    "not modified" answer may renew.  Of captures at the same time, those of smaller record_id are earlier.

    A page may have any share of all captures: the search first runs inside chunks of time, then over
    one row per page and chunk.  Payloads stay where they are; response_id finds them.
    """
    named = F.transform(F.array_sort(F.map_entries("headers")), lambda x: F.struct(F.lower(x["key"]).alias("key"), x["value"].alias("value")))
    small = F.map_from_entries(F.filter(named, lambda x, i: F.array_position(named["key"], x["key"]) == i + 1))
    rows = captures.select(
        "record_id", canonical_url(F.col("url")).alias("page"), "captured_at", "kind",
        F.coalesce(small, F.create_map().cast("map<string,string>")).alias("headers"),
        F.floor(F.unix_seconds(F.col("captured_at").cast("timestamp")) / chunk_seconds).alias("chunk"))
    response = F.when(F.col("kind") == "response", F.struct("record_id", "headers"))
    placed = rows.where("page is not null and captured_at is not null").withColumn("response", response)
    in_chunk = Window.partitionBy("page", "chunk").orderBy("captured_at", "record_id").rowsBetween(Window.unboundedPreceding, -1)
    revisits = placed.withColumn("near", F.last("response", ignorenulls=True).over(in_chunk)).where(
        "kind = 'revisit'").drop("response")
    chunks = placed.groupBy("page", "chunk").agg(
        F.max_by("response", F.when(F.col("response").isNotNull(), F.struct("captured_at", "record_id"))).alias("latest"))
    before = Window.partitionBy("page").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = chunks.select("page", "chunk", F.last("latest", ignorenulls=True).over(before).alias("far"))
    joined = revisits.join(carried, ["page", "chunk"]).withColumn("found", F.coalesce("near", "far")).drop("near", "far")
    lost = rows.where("kind = 'revisit' and (page is null or captured_at is null)").withColumn(
        "found", F.lit(None).cast(joined.schema["found"].dataType))

    def both(name: str) -> tuple[Column, Column]:
        return F.col("headers")[name], F.col("found.headers")[name]

    tag, old_tag = both("etag")
    date, old_date = both("last-modified")
    weak = [F.regexp_replace(x, "^W/", "") for x in (tag, old_tag)]
    same = F.coalesce(weak[0] == weak[1], date == old_date)
    outcome = F.when(F.col("found").isNull(), "missing").when(same, "resolved").when(~same, "changed").otherwise("unverified")
    renewed = F.map_filter("headers", lambda name, _: name.isin(*RENEWED))
    merged = F.map_concat(F.map_filter("found.headers", lambda name, _: ~F.array_contains(F.map_keys(renewed), name)), renewed)
    return joined.unionByName(lost, allowMissingColumns=True).withColumn("outcome", outcome).select(
        "record_id", "page", "captured_at", "outcome",
        F.when(F.col("outcome") == "resolved", F.col("found.record_id")).alias("response_id"),
        F.when(F.col("outcome") == "resolved", merged).alias("headers"))
