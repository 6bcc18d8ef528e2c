"""Resolution of "not modified" records in web archives.

A crawler that finds a page unchanged stores a revisit record without a body.
Each revisit is matched with the latest earlier full response of the same
canonical URL.  If the validators agree, it takes that response's body and its
headers, updated by those headers that a "304 Not Modified" reply may change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Header fields that describe the stored body; a 304 reply must not replace them.
BODY_HEADERS = ("content-encoding", "content-length", "content-md5", "content-range", "content-type", "transfer-encoding")


def canonical_url(url: Column) -> Column:
    """The URL without scheme, www., default port and fragment, with a lower-case host and no slash at its end."""
    plain = F.regexp_replace(F.trim(url), "(?s)#.*$", "")
    host = F.lower(F.regexp_extract(plain, "(?i)^(?:https?://)?(?:www\\.)?([^/?]*)", 1))
    rest = F.regexp_extract(plain, "(?is)^(?:https?://)?[^/?]*(.*)$", 1)
    return F.concat(F.regexp_replace(host, ":(80|443)$", ""), F.regexp_replace(rest, "/+$", ""))


def merge_headers(stored: Column, fresh: Column) -> Column:
    """Stored headers, replaced and extended by those of the 304 reply that do not describe the body."""
    allowed = F.map_filter(fresh, lambda name, _: ~name.isin(*BODY_HEADERS))
    return F.map_concat(F.map_filter(stored, lambda name, _: ~F.map_contains_key(allowed, name)), allowed)


def lower_names(headers: Column) -> Column:
    """Header names in lower case; of several equal names the last value counts."""
    entries = F.map_entries(F.coalesce(headers, F.create_map().cast("map<string,string>")))
    return F.aggregate(entries, F.create_map().cast("map<string,string>"), lambda out, e: F.map_concat(
        F.map_filter(out, lambda name, _: name != F.lower(e["key"])), F.create_map(F.lower(e["key"]), e["value"])))


def resolve_revisits(records: DataFrame, span_seconds: int = 86_400) -> DataFrame:
    """One row per revisit record, with the response it stands for.

    ``records`` has record_id, kind ("response" or "revisit"), url, fetched_at
    (timestamp), headers (map<string,string>) and digest (of the body).  The
    result has the revisit's record_id, url and fetched_at, ``refers_to`` (the
    record_id of the latest response fetched before it), that response's digest,
    the merged headers, and ``status``:

    * ``resolved``: the validators agree.  ETags are compared if both records
      have one (weakly, without ``W/``), otherwise Last-Modified dates.
    * ``changed``: they differ, so the response is not what the server confirmed.
    * ``unconfirmed``: there is no validator that both records have.
    * ``missing``: there is no earlier response.  Null URLs and times never match.

    Only resolved rows have a digest and merged headers; the others keep their
    own.  Of responses with equal times the one with the largest record_id
    counts as latest.  Repeated revisits give repeated rows.

    A busy URL is not gathered in one task: the search runs within spans of time
    first, and the last response of each span is then carried on to later ones.
    """
    name = F.col("headers")
    known = records.select(
        "record_id", "kind", "url", "fetched_at", lower_names(name).alias("headers"), "digest",
        canonical_url(F.col("url")).alias("key"), F.floor(F.unix_micros("fetched_at") / (span_seconds * 1_000_000)).alias("span"))
    full = F.when(F.col("kind") == "response", F.struct("record_id", "fetched_at", "headers", "digest"))
    found = known.where("key is not null and fetched_at is not null and kind in ('response', 'revisit')")
    # Revisits come before responses of the same instant, so a response must be strictly earlier.
    order = [F.col("fetched_at"), F.col("kind").desc(), F.col("record_id")]
    inside = found.withColumn("stored", F.last(full, ignorenulls=True).over(Window.partitionBy("key", "span").orderBy(*order)))
    latest = found.where("kind = 'response'").groupBy("key", "span").agg(
        F.max_by(full, F.struct("fetched_at", "record_id")).alias("carried"))
    spans = found.select("key", "span").distinct().join(latest, ["key", "span"], "left").withColumn(
        "carried", F.last("carried", ignorenulls=True).over(
            Window.partitionBy("key").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)))
    revisits = inside.where("kind = 'revisit'").join(spans, ["key", "span"]).withColumn(
        "stored", F.coalesce("stored", "carried"))
    lost = known.where("kind = 'revisit' and (key is null or fetched_at is null)")
    revisits = revisits.unionByName(lost, allowMissingColumns=True)

    def validator(header: str) -> tuple[Column, Column]:
        return tuple(F.regexp_replace(F.trim(h[header]), "^W/", "") for h in (F.col("headers"), F.col("stored.headers")))

    (tag, stored_tag), (date, stored_date) = validator("etag"), validator("last-modified")
    agree = F.coalesce(tag == stored_tag, date == stored_date)
    status = (F.when(F.col("stored").isNull(), "missing").when(agree, "resolved").when(~agree, "changed")
              .otherwise("unconfirmed"))
    resolved = F.col("status") == "resolved"
    return revisits.withColumn("status", status).select(
        "record_id", "url", "fetched_at", "status", F.col("stored.record_id").alias("refers_to"),
        F.when(resolved, F.col("stored.digest")).otherwise(F.col("digest")).alias("digest"),
        F.when(resolved, merge_headers(F.col("stored.headers"), F.col("headers"))).otherwise(F.col("headers")).alias("headers"))
