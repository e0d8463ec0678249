"""Resolve not-modified revisits of a web crawl to the response they stand for.

A crawler that asks for a page again with a validator gets a short
"304 Not Modified" answer, which the archive keeps as a revisit record without
a body.  Each revisit is matched to the latest earlier full response of the
same canonical URL, the validators are compared, and the headers that a 304 may
update are merged into those of the stored response.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from tessera.llm.frames import with_value

# Fields that describe the stored body or one connection; a 304 never replaces them.
FIXED_HEADERS = (
    "connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive",
    "proxy-authenticate", "proxy-authorization", "te", "trailer", "transfer-encoding", "upgrade",
)


def canonical_url(url: Column) -> Column:
    """Lower-case scheme and host, no default port, user or fragment, and ``/`` for an empty path."""
    bare = F.regexp_replace(F.trim(url), "#.*$", "")
    site = F.lower(F.regexp_extract(bare, r"^([A-Za-z][A-Za-z0-9+.-]*://[^/?]*)", 1))
    rest = F.substring(bare, F.length(site) + 1, F.length(bare))
    site = F.regexp_replace(site, r"://[^/@]*@", "://")
    site = F.regexp_replace(site, r"^(http://.*):80$|^(https://.*):443$", "$1$2")
    rest = F.when(site == "", rest).when(rest.startswith("/"), rest).otherwise(F.concat(F.lit("/"), rest))
    return F.concat(site, rest)


def _lower_names(headers: Column) -> Column:
    """The headers as entries with lower-case names; of repeated names the last one counts."""
    entries = F.transform(F.map_entries(F.coalesce(headers, F.create_map().cast("map<string,string>"))),
                          lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    return F.filter(entries, lambda e, i: ~F.exists(
        F.slice(entries, i + 2, F.greatest(F.size(entries) - i - 1, F.lit(0))), lambda x: x["key"] == e["key"]))


def _strong(tag: Column) -> Column:
    """An entity tag without its weakness mark, for weak comparison."""
    return F.regexp_replace(F.trim(tag), "^W/", "")


def resolve_revisits(records: DataFrame, block_seconds: int = 86_400) -> DataFrame:
    """One row per revisit record, with the response it stands for.

    ``records`` has ``record_id, url, fetched_at, record_type`` (``response`` or
    ``revisit``), ``status, headers`` (map) and ``body``; other columns are not
    read.  A full response has type ``response`` and status 200.  At equal
    times a response comes before a revisit, and of two responses the larger
    ``record_id`` counts as later.

    ``outcome`` is ``resolved``; ``no_earlier_response`` (also for a null URL or
    time); ``changed`` if an entity tag, or without one a modification date,
    differs from the stored one; or ``no_validator`` if there is none to
    compare.  Only resolved rows carry ``headers`` (merged) and ``body``.
    Repeated revisits each get a row, and repeated responses count once; of
    different bodies under one id, URL and time the largest is taken.

    The timeline of a URL is cut into blocks of ``block_seconds``.  Only the
    last response of each block is carried forward, so a URL that holds a large
    part of the crawl is spread over its blocks.
    """
    base = with_value(
        records.select("record_id", "url", "fetched_at", "record_type", "status", "headers"), "canonical", canonical_url(F.col("url"))
    )
    base = with_value(base, "_h", _lower_names(F.col("headers")))
    is_full = (F.col("record_type") == "response") & (F.col("status") == 200)
    is_revisit = F.col("record_type") == "revisit"
    events = base.where(is_full | is_revisit).select(
        "record_id", "url", "canonical", "fetched_at",
        F.coalesce(is_full, F.lit(False)).alias("_full"),
        F.floor(F.unix_timestamp("fetched_at") / block_seconds).alias("_block"),
        F.col("_h").alias("_headers"),
    )
    response = F.struct("fetched_at", "record_id", F.col("_headers").alias("headers"))
    placed = events.where(F.col("canonical").isNotNull() & F.col("fetched_at").isNotNull())

    # The last response of each block, then the one before each block: a row per URL and block.
    blocks = placed.groupBy("canonical", "_block").agg(F.max(F.when(F.col("_full"), response)).alias("_last"))
    earlier = Window.partitionBy("canonical").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = blocks.select("canonical", "_block", F.last("_last", ignorenulls=True).over(earlier).alias("_before"))

    within = (
        Window.partitionBy("canonical", "_block")
        .orderBy("fetched_at", F.col("_full").desc(), "record_id")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    found = placed.withColumn("_here", F.last(F.when(F.col("_full"), response), ignorenulls=True).over(within))
    matched = (
        found.where(~F.col("_full"))
        .join(carried, ["canonical", "_block"], "left")
        .select("record_id", "url", "canonical", "fetched_at", "_headers", F.coalesce("_here", "_before").alias("_of"))
    )
    lost = events.where(~F.col("_full") & (F.col("canonical").isNull() | F.col("fetched_at").isNull()))
    matched = matched.unionByName(
        lost.select("record_id", "url", "canonical", "fetched_at", "_headers").withColumn("_of", F.lit(None).cast(matched.schema["_of"].dataType))
    )

    matched = with_value(matched, "_new", F.map_from_entries("_headers"))
    matched = with_value(matched, "_old", F.map_from_entries("_of.headers"))
    new, old = F.col("_new"), F.col("_old")
    tag, old_tag = _strong(new["etag"]), _strong(old["etag"])
    date, old_date = F.trim(new["last-modified"]), F.trim(old["last-modified"])
    outcome = (
        F.when(F.col("_of").isNull(), "no_earlier_response")
        .when(tag.isNotNull() & old_tag.isNotNull(), F.when(tag == old_tag, "resolved").otherwise("changed"))
        .when(date.isNotNull() & old_date.isNotNull(), F.when(date == old_date, "resolved").otherwise("changed"))
        .otherwise("no_validator")
    )
    updates = F.map_filter(new, lambda k, v: ~k.isin(list(FIXED_HEADERS)))
    merged = F.map_concat(F.map_filter(old, lambda k, v: ~F.map_contains_key(updates, k)), updates)
    judged = with_value(matched, "outcome", outcome).select(
        "record_id", "url", "canonical", "fetched_at", "outcome",
        F.col("_of.record_id").alias("response_id"),
        F.col("_of.fetched_at").alias("response_at"),
        F.when(F.col("outcome") == "resolved", merged).alias("headers"),
    )
    # A response is found by its id, URL and time, and repeated ones count once.
    bodies = with_value(records.where(is_full).select("record_id", "url", "fetched_at", "body"), "_url", canonical_url(F.col("url")))
    bodies = bodies.groupBy(F.col("record_id").alias("_id"), F.col("fetched_at").alias("_at"), "_url").agg(F.max("body").alias("body"))
    same = (F.col("outcome") == "resolved") & (F.col("response_at") == F.col("_at")) & (F.col("canonical") == F.col("_url"))
    return judged.join(bodies, same & F.col("response_id").eqNullSafe(F.col("_id")), "left").drop("_id", "_at", "_url")
