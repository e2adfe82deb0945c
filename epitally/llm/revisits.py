"""Resolve a crawl's "not modified" records into full responses.

When a server answers 304, a crawler stores a revisit record without a body. Its body is that of
the latest earlier full response for the same canonical URL, provided that their validators match.
Its headers are that response's, updated as a cache would update them (RFC 9111, section 3.2).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    exists,
    expr,
    floor,
    get,
    isnull,
    least,
    lit,
    lower,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    struct,
    trim,
    unix_seconds,
    when,
)

from epitally.functions.core import bind_once
from epitally.operators.joins import salted_join
from epitally.storage.folders import materialize_to_parquet

NOT_MODIFIED_PROFILE = "/revisit/server-not-modified"

# A 304 cannot override these headers: they describe the stored body or are hop-by-hop.
PROTECTED_HEADERS = (
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
    "content-type",
    "connection",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
)

# Query parameters used only to track the traffic source.
TRACKING_PARAMETERS = r"^(utm_[a-z]+|fbclid|gclid)(=|$)"

# A URL's captures are sorted within periods of this length, so no single task sorts them all.
PERIOD_SECONDS = 3600

_URL = r"^\s*<?([^:/?#]+://[^/?#>\s]*|)([^?#>]*)\??([^#>]*)"


def canonical_url(url: Column) -> Column:
    """Normalise a URL by lowercasing its scheme and host and sorting its query parameters.

    A default port, the fragment and tracking parameters are dropped, and an empty path is ``/``.
    Null and blank URLs return null.
    """
    origin, path, query = (
        regexp_extract(trim(url), _URL, group) for group in (1, 2, 3)
    )
    origin = regexp_replace(
        lower(origin), r"^(http://.*):80$|^(https://.*):443$", "$1$2"
    )
    params = F.filter(
        split(query, "&"), lambda p: (p != "") & ~p.rlike(TRACKING_PARAMETERS)
    )
    base_url = concat(origin, coalesce(nullif(path, lit("")), lit("/")))
    sorted_query = nullif(array_join(sort_array(params), "&"), lit(""))
    return when(trim(url) != "", concat_ws("?", base_url, sorted_query))


def resolve_revisits(
    records: DataFrame, period_seconds: int = PERIOD_SECONDS
) -> DataFrame:
    """Return one row per not-modified record in a table with the ``warc.parse_warc`` schema.

    These are revisits with the not-modified profile, and all revisits and responses with status
    304. A row has the record's ``record_id``, ``url`` and ``captured_at``, the ``original_id`` and
    ``original_at`` of the latest strictly earlier response with status 200, and an ``outcome``:

    - ``resolved``: all validators present in both match. ``headers`` and ``payload`` hold the full
      response; for the other outcomes they are null.
    - ``mismatch``: the ETag (weak comparison), Last-Modified (used if either ETag is missing), the
      payload digest or the referenced record ID differs.
    - ``unverified``: the two records have no validator in common.
    - ``no_original``: there is no such response, or the record has no URL or timestamp.

    Timestamp ties go to the greatest ``record_id``. Duplicate responses count once, and duplicate
    revisits each produce a row. Null headers are treated as empty, and payloads are never
    truncated. Other columns are ignored, and empty input returns no rows.
    """
    is_full = expr("record_type = 'response' AND status = 200")
    is_revisit = expr("record_type IN ('response', 'revisit') AND status = 304") | (
        (col("record_type") == "revisit")
        & col("profile").endswith(NOT_MODIFIED_PROFILE)
    )
    captures = records.filter(is_full | is_revisit).select(
        monotonically_increasing_id().alias("row"),
        is_full.eqNullSafe(True).alias("is_full"),
        canonical_url(col("url")).alias("key"),
        coalesce("headers", array()).alias("headers"),
        *["record_id", "url", "captured_at", "refers_to", "payload_digest", "payload"],
    )
    # Parquet column pruning avoids reading the payloads until the final join.
    captures = materialize_to_parquet(captures, "captures")
    revisits = captures.filter("NOT is_full").drop("payload")
    latest_originals = _as_of_join_originals(captures, period_seconds)
    revisits = salted_join(
        revisits, latest_originals, ["key", "captured_at"], "row", "left"
    )

    # Both join inputs are plain shuffles, so Spark can split the skewed partition of a hot response.
    # Unmatched revisits get unique join keys to spread them across partitions.
    revisits = revisits.withColumn(
        "original", expr("coalesce(original, -1 - row)")
    ).alias("new")
    originals = captures.filter("is_full").alias("old")
    joined = revisits.join(
        originals.hint("merge"), expr("new.original = old.row"), "left"
    )
    is_resolved = col("outcome") == "resolved"
    return joined.withColumn("outcome", _revisit_outcome()).select(
        "new.record_id",
        "new.url",
        "new.captured_at",
        col("old.record_id").alias("original_id"),
        col("old.captured_at").alias("original_at"),
        "outcome",
        when(is_resolved, _merge_headers()).alias("headers"),
        when(is_resolved, col("old.payload")).alias("payload"),
    )


def _as_of_join_originals(captures: DataFrame, period_seconds: int) -> DataFrame:
    """As-of join each revisit's URL and timestamp to the preceding ``original`` row.

    The match is either in the same period or is the URL's latest response from an earlier period.
    """
    response = when(col("is_full"), struct("captured_at", "record_id", "row"))
    capture_times = (
        captures.dropna(subset=["key", "captured_at"])
        .groupBy("key", "captured_at")
        .agg(F.max(response).alias("latest"), bool_or(~col("is_full")).alias("asked"))
        .withColumn("period", floor(unix_seconds("captured_at") / period_seconds))
    )

    def latest_before(order_col: str, *partition_cols: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(order_col)
        return F.max("latest").over(window.rowsBetween(Window.unboundedPreceding, -1))

    periods = capture_times.groupBy("key", "period").agg(
        F.max("latest").alias("latest")
    )
    prior_latest = periods.select(
        "key", "period", latest_before("period", "key").alias("carried")
    )
    original = coalesce(latest_before("captured_at", "key", "period"), "carried").row
    joined = capture_times.join(
        prior_latest.hint("merge"), ["key", "period"]
    ).withColumn("original", original)
    return joined.filter("asked").select("key", "captured_at", "original")


def _header_value(table_alias: str, name: str) -> Column:
    """Return a header's comma-separated values, or null if it is missing or empty."""
    values = F.filter(
        f"{table_alias}.headers", lambda header: lower(header["name"]) == name
    )["value"]
    return nullif(array_join(values, ","), lit(""))


def _revisit_outcome() -> Column:
    etags = [
        regexp_replace(_header_value(side, "etag"), "^W/", "")
        for side in ("new", "old")
    ]
    last_modified = [_header_value(side, "last-modified") for side in ("new", "old")]
    # A missing validator makes its comparison null, and ``least`` skips nulls.
    validators_match = least(
        coalesce(etags[0] == etags[1], last_modified[0] == last_modified[1]),
        expr("upper(new.payload_digest) = upper(old.payload_digest)"),
        expr("new.refers_to = old.record_id"),
    )
    validation_outcome = get(
        lit(["mismatch", "resolved"]), validators_match.cast("int")
    )
    unmatched_outcome = when(isnull("old.row"), "no_original")
    return coalesce(unmatched_outcome, validation_outcome, lit("unverified"))


def _merge_headers() -> Column:
    """Return the original headers that are not overridden, then the revisit's allowed headers."""
    connection_options = split(
        lower(coalesce(_header_value("new", "connection"), lit(""))), r"\s*,\s*"
    )

    def is_allowed(header: Column) -> Column:
        name = lower(header["name"])
        return ~name.isin(*PROTECTED_HEADERS) & ~array_contains(
            connection_options, name
        )

    def apply_updates(updates: Column) -> Column:
        def is_retained(old: Column) -> Column:
            return ~exists(
                updates, lambda new: lower(new["name"]) == lower(old["name"])
            )

        return concat(F.filter("old.headers", is_retained), updates)

    return bind_once(F.filter("new.headers", is_allowed), apply_updates)
