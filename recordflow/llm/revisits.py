"""Web captures that say "not modified", given back the page they refer to.

A crawler that revisits a page gets status 304 when nothing changed, and archives a record without a body. Such
a record stands for the latest earlier response of the same address that holds a whole page. It is resolved only if their
validators agree, and brings newer values for the headers that a 304 may update.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.operators.scan import ROWS_PER_PIECE, asc, ordered_scan
from recordflow.session import stored

# Headers of a 304 that replace those of the stored response. Those that describe the body keep their value.
UPDATED = ("age", "cache-control", "date", "etag", "expires", "last-modified", "server", "set-cookie", "vary", "warning")
# Query parameters that name a visit and not a page.
TRACKING = r"^(utm_[^=]*|fbclid|gclid)(=|$)"
# What a revisit can stand for: a whole page. Errors, redirects and parts of a page are captures of their own.
WHOLE_PAGE = (200, 203)


def canonical_url(url: Column) -> Column:
    """One spelling of an address: no scheme, user, ``www.``, standard port, fragment, tracking parameter or final slash;
    host in lower case and parameters in order."""
    plain = F.regexp_replace(F.trim(url), r"#.*$", "")
    rest = F.regexp_replace(plain, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//", "")
    host = F.lower(F.regexp_extract(rest, r"^([^/?]*)", 1))
    host = F.regexp_replace(F.regexp_replace(host, r"^.*@|:(80|443)$", ""), r"^www\.", "")
    path = F.regexp_replace(F.regexp_extract(rest, r"^[^/?]*([^?]*)", 1), r"/+$", "")
    query = F.array_sort(F.filter(F.split(F.regexp_extract(rest, r"\?(.*)$", 1), "&"), lambda p: (p != "") & ~p.rlike(TRACKING)))
    return F.concat(host, path, F.when(F.size(query) > 0, F.concat(F.lit("?"), F.array_join(query, "&"))).otherwise(""))


def resolve_revisits(captures: DataFrame, rows_per_piece: int = ROWS_PER_PIECE) -> DataFrame:
    """Every capture, with revisits filled in from the response they stand for.

    ``captures`` has ``record_id``, ``url``, ``captured_at``, ``status`` (304 marks a revisit), ``headers`` (map of
    lower-case names), ``digest`` (of the body, also sent with revisits where known) and ``body``. The result has
    the same columns with the merged ``status``, ``headers``, ``digest`` and ``body``, and:

    - ``canonical_url``;
    - ``source_id``: the response that a revisit was filled from;
    - ``outcome``: ``full`` for any response, ``resolved``, ``changed`` if a validator (entity tag, modification time or
      digest) is known on both sides and differs, or ``missing`` if no whole page of the address is earlier.

    A response counts as earlier than a revisit of the same moment; of several at one moment the largest
    ``record_id`` counts. Captures without address or time are ``missing`` unless full. Other columns are dropped.
    Captures are ordered by narrow rows, and an address with a large share of them is split by time, so that
    no task sorts it whole; bodies move once, to the revisits that need them.
    """
    names = ["record_id", "url", "captured_at", "status", "headers", "digest", "body"]
    rows = captures.select(*names).withColumn("canonical_url", canonical_url(F.col("url")))
    revisit = F.coalesce(F.col("status") == 304, F.lit(False))
    placed = F.col("canonical_url").isNotNull() & F.col("captured_at").isNotNull()

    narrow = rows.where(placed).select(
        "canonical_url",
        "captured_at",
        revisit.cast("int").alias("is_revisit"),
        "record_id",
        F.when(F.col("status").isin(*WHOLE_PAGE), F.struct("record_id", "status", "headers", "digest")).alias("response"),
        F.when(revisit, F.struct("headers", "digest")).alias("sent"),
    )
    order = [asc("captured_at"), asc("is_revisit"), asc("record_id")]
    held = ordered_scan(narrow, ["canonical_url"], order, carry={"source": "response"}, rows_per_piece=rows_per_piece)

    def differs(old: Column, new: Column) -> Column:
        return F.coalesce(old != new, F.lit(False))

    changed = differs(F.col("source.digest"), F.col("sent.digest"))
    for name in ("etag", "last-modified"):
        changed = changed | differs(F.col("source.headers")[name], F.col("sent.headers")[name])
    found = stored(
        held.where("is_revisit = 1 and source is not null")
        .select(F.col("record_id").alias("of"), F.col("canonical_url").alias("at"), F.col("captured_at").alias("when"), "source", changed.alias("changed"))
        .dropDuplicates(["of", "at", "when"]),
        "revisits",
    )

    fresh = F.map_filter(F.coalesce("headers", F.create_map().cast("map<string,string>")), lambda name, _: name.isin(*UPDATED))
    old_headers = F.coalesce("source.headers", F.create_map().cast("map<string,string>"))
    merged = F.map_concat(F.map_filter(old_headers, lambda name, _: ~F.map_contains_key(fresh, name)), fresh)
    resolved = F.col("source").isNotNull() & ~F.col("changed")
    full = rows.where(~revisit).select(*names, "canonical_url", F.lit(None).cast(rows.schema["record_id"].dataType).alias("source_id"), F.lit("full").alias("outcome"))
    asked = rows.where(revisit).join(
        found, (F.col("record_id") == F.col("of")) & (F.col("canonical_url") == F.col("at")) & (F.col("captured_at") == F.col("when")), "left"
    )
    # Only revisits that get a body meet the bodies; the others would all wait for one missing key.
    bodies = rows.where(~revisit).select(
        F.col("record_id").alias("body_id"), F.col("canonical_url").alias("body_url"), F.col("body").alias("source_body")
    ).dropDuplicates(["body_id", "body_url"])
    given = asked.where(resolved).join(bodies, (F.col("source.record_id") == F.col("body_id")) & (F.col("canonical_url") == F.col("body_url")), "left")
    rest = asked.where(~F.coalesce(resolved, F.lit(False)))
    revisits = given.unionByName(rest, allowMissingColumns=True).select(
        "record_id",
        "url",
        "captured_at",
        F.when(resolved, F.col("source.status")).otherwise(F.col("status")).alias("status"),
        F.when(resolved, merged).otherwise(F.col("headers")).alias("headers"),
        F.when(resolved, F.coalesce("source.digest", "digest")).otherwise(F.col("digest")).alias("digest"),
        F.when(resolved, F.col("source_body")).otherwise(F.col("body")).alias("body"),
        "canonical_url",
        F.when(resolved, F.col("source.record_id")).alias("source_id"),
        F.when(resolved, "resolved").when(F.col("changed"), "changed").otherwise("missing").alias("outcome"),
    )
    return full.unionByName(revisits)
