"""Resolve "not modified" revisit records in a web archive to their original responses.

On an HTTP 304, a crawler stores only the headers. The payload comes from the latest prior full
response for the same canonical URL, provided that the validators of both match. That response's
headers are then updated from the revisit, as in an HTTP cache (RFC 9111, sections 3.2 and 4.3.4).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    bool_or,
    coalesce,
    col,
    concat,
    floor,
    get,
    last,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_replace,
    split,
    struct,
    substring_index,
    unix_seconds,
    when,
)

from ledgerlens.llm.corpus import let, store
from ledgerlens.llm.urls import canonical_url
from ledgerlens.plans.skew import skew_aware_join

# These headers describe the stored payload or are hop-by-hop, so a revisit never updates them.
PROTECTED_HEADERS = (
    *(
        "content-length",
        "content-encoding",
        "content-range",
        "content-type",
        "content-md5",
    ),
    *("connection", "keep-alive", "proxy-connection", "proxy-authenticate"),
    *("proxy-authentication-info", "proxy-authorization", "te", "trailer"),
    *("transfer-encoding", "upgrade"),
)

_CAPTURE_KEY = ["canonical_url", "fetched_at"]
_SECONDS_PER_HOUR = 3600


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return one row per not-modified revisit in the output of `warc.parse_archives`.

    `outcome` is one of `resolved`, `validator_mismatch`, `no_validator`, `no_earlier_response` and
    `unaddressable` (missing URL or date). `original_id` and `original_at` identify the matched
    response. Only resolved revisits have merged `headers` and a `payload`, which may be empty.

    A full response has status 200 and is not truncated. It must be strictly earlier than the
    revisit, and timestamp ties go to the greatest record id. Revisits are not deduplicated.
    """
    record_type = col("record_type")
    status = col("status")
    is_full_response = (
        (record_type == "response")
        & (status == 200)
        & ~col("is_truncated").eqNullSafe(True)
    )
    has_not_modified_profile = (record_type == "revisit") & col("profile").endswith(
        "/server-not-modified"
    )
    is_revisit = has_not_modified_profile | (
        record_type.isin("revisit", "response") & (status == 304)
    )
    payload = when(is_full_response, coalesce("payload", lit(b"")))
    captures = store(
        records.filter(is_full_response | is_revisit).select(
            "record_id",
            "url",
            canonical_url(col("url")).alias("canonical_url"),
            "fetched_at",
            "payload_digest",
            coalesce("headers", array()).alias("headers"),
            when(is_full_response, monotonically_increasing_id()).alias("content_id"),
            payload.alias("payload"),
        )
    ).rows
    revisits = captures.filter(col("content_id").isNull()).drop("content_id", "payload")
    originals = store(_find_latest_prior_response(captures.dropna(subset=_CAPTURE_KEY)))
    is_resolved = col("outcome") == "resolved"
    classified = store(
        skew_aware_join(revisits, originals.rows, _CAPTURE_KEY, "left")
        .withColumn("outcome", _classify_outcome())
        .select(
            "record_id",
            "url",
            *_CAPTURE_KEY,
            "outcome",
            col("original.record_id").alias("original_id"),
            col("original.fetched_at").alias("original_at"),
            when(is_resolved, _merge_headers()).alias("headers"),
            when(is_resolved, col("original.content_id")).alias("content_id"),
        )
    ).rows
    originals.discard()
    payloads = captures.select("content_id", "payload").dropna()
    resolved = skew_aware_join(classified.filter(is_resolved), payloads, ["content_id"])
    all_revisits = resolved.unionByName(
        classified.filter(~is_resolved), allowMissingColumns=True
    )
    return all_revisits.drop("content_id")


def _find_latest_prior_response(captures: DataFrame) -> DataFrame:
    """As-of join each revisit's URL and timestamp to the latest prior response, as `original`.

    Captures are aggregated to one row per URL and timestamp, then windowed by URL and hour. Each
    hour is seeded with the latest response from earlier hours, so no URL has to fit in one task.
    """
    is_response = col("content_id").isNotNull()
    response = struct(
        "fetched_at", "record_id", "content_id", "payload_digest", "headers"
    )
    timeline = store(
        captures.groupBy(*_CAPTURE_KEY)
        .agg(
            F.max(when(is_response, response)).alias("response"),
            bool_or(~is_response).alias("is_asked"),
        )
        .withColumn("hour", floor(unix_seconds("fetched_at") / _SECONDS_PER_HOUR))
    ).rows

    def get_prior_response(*partition_cols: str, order_by: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(order_by)
        return last("response", True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    hourly_seeds = (
        timeline.groupBy("canonical_url", "hour")
        .agg(
            F.max("response").alias("response"), bool_or("is_asked").alias("is_needed")
        )
        .withColumn("response", get_prior_response("canonical_url", order_by="hour"))
        .filter("is_needed")
        .drop("is_needed")
    )
    return (
        timeline.unionByName(hourly_seeds, allowMissingColumns=True)
        .withColumn(
            "original",
            get_prior_response("canonical_url", "hour", order_by="fetched_at"),
        )
        .filter("is_asked")
        .select(*_CAPTURE_KEY, "original")
    )


def _get_header(headers: Column, name: str) -> Column:
    return get(F.filter(headers, lambda header: header["name"] == name), 0)["value"]


def _classify_outcome() -> Column:
    """Classify a revisit by the first validator both sides have: ETag, Last-Modified or digest.

    ETags use weak comparison. Differing digests of the same algorithm are always a mismatch.
    """
    header_cols = col("headers"), col("original.headers")
    etag, original_etag = (
        regexp_replace(_get_header(headers, "etag"), "^W/", "")
        for headers in header_cols
    )
    modified_at, original_modified_at = (
        _get_header(headers, "last-modified") for headers in header_cols
    )
    digest = lower("payload_digest")
    original_digest = lower("original.payload_digest")
    is_same_algorithm = substring_index(digest, ":", 1) == substring_index(
        original_digest, ":", 1
    )
    digests_match = when(is_same_algorithm, digest == original_digest)
    validators_match = coalesce(
        etag == original_etag, modified_at == original_modified_at, digests_match
    )
    return (
        when(
            col("canonical_url").isNull() | col("fetched_at").isNull(), "unaddressable"
        )
        .when(col("original").isNull(), "no_earlier_response")
        .when(~validators_match | ~digests_match, "validator_mismatch")
        .when(validators_match, "resolved")
        .otherwise("no_validator")
    )


def _merge_headers() -> Column:
    """Return the original headers that are not overridden, then the revisit's allowed headers."""
    connection = lower(coalesce(_get_header(col("headers"), "connection"), lit("")))
    excluded_names = concat(lit(list(PROTECTED_HEADERS)), split(connection, r"\s*,\s*"))

    def drop_headers(headers_col: str, names: Column) -> Column:
        return F.filter(
            headers_col, lambda header: ~array_contains(names, header["name"])
        )

    def apply_updates(updates: Column) -> Column:
        return concat(drop_headers("original.headers", updates["name"]), updates)

    return let(
        let(excluded_names, lambda names: drop_headers("headers", names)), apply_updates
    )
