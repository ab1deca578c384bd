"""Giving "304 Not Modified" revisit records the content that they stand for.

A crawler that is told a page has not changed stores only the reply's headers. The page is the
latest earlier full response for the same canonical URL, if its validators agree. All matching is done
on headers; payloads are joined only at the end, and shuffled once.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    coalesce,
    col,
    concat,
    floor,
    isnull,
    last,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    rtrim,
    sort_array,
    split,
    struct,
    unix_seconds,
    when,
)

from epiloom.llm.frames import let, stored
from epiloom.llm.warc import parse_headers, get_header_value
from epiloom.operators.skew import SALT_COLUMN, salt_join_inputs

# Headers a 304 response must not update: hop-by-hop headers and those describing the stored body (RFC 9111, 3.2).
NON_UPDATABLE_HEADERS = (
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
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
    "content-type",
)
# Query parameters used only for visitor tracking.
_TRACKING_PARAM_PATTERN = "(?i)^(utm_[a-z]+|gclid|fbclid)(=|$)"
_URL_PARTS_PATTERN = (
    r"(?i)^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\.)?([^/?#]*?)\.?(?::80|:443)?(?=[/?#]|$)"
    r"/?([^?#]*)\??([^#]*)"
)
_TIME_BUCKET_SECONDS = 3600


def canonical_url(url: Column) -> Column:
    """Canonicalize a URL for comparison, following web archive conventions.

    Drops the scheme, user info, ``www.``, default port, fragment and tracking parameters, lowercases the
    host, replaces an empty path with ``/`` and sorts the query parameters. Returns null if there is no host.
    """
    host, path, query = (
        regexp_extract(url, _URL_PARTS_PATTERN, group) for group in (1, 2, 3)
    )
    query_params = sort_array(
        F.filter(
            split(query, "&"),
            lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN),
        )
    )
    normalized_url = concat(
        lower(host), lit("/"), path, lit("?"), array_join(query_params, "&")
    )
    return let(
        rtrim(normalized_url, lit("?")),
        lambda trimmed: when(~trimmed.startswith("/"), trimmed),
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Match each not-modified revisit in the output of ``parse_records`` to its original response.

    Returns one row per revisit with record_id, url, canonical_url, date, outcome, original_id and
    original_date. The original is the latest strictly earlier, non-truncated response with status 200;
    ties go to the greatest id. ``outcome`` is ``resolved`` if the validators match, ``unvalidated`` if
    the revisit has none, ``mismatch`` if they differ, or ``no_response``. The first two outcomes also
    populate ``http_headers`` (the original's, updated by the revisit's) and ``payload`` (of any size).

    Revisits and responses with a null URL or date never match. Duplicate revisits each produce a row;
    duplicate responses are deduplicated. Other columns are ignored.
    """
    is_full = (
        (col("record_type") == "response")
        & (col("http_status") == 200)
        & ~col("truncated")
    )
    is_not_modified = col("profile").contains("server-not-modified") | (
        col("http_status") == 304
    )
    is_revisit = (col("record_type") == "revisit") & is_not_modified
    metadata_columns = [
        "record_key",
        "record_id",
        "url",
        "date",
        "refers_to",
        "payload_digest",
        "http_head",
    ]
    type_flags = [is_full.alias("is_full"), is_revisit.alias("is_revisit")]
    metadata = stored(
        records.select(
            *metadata_columns,
            canonical_url(col("url")).alias("canonical_url"),
            *type_flags
        )
    )
    revisits = metadata.filter("is_revisit")
    responses = metadata.filter("is_full")
    with_originals = revisits.join(
        stored(_asof_join_responses(revisits, responses)),
        ["canonical_url", "date"],
        "left",
    )
    classified = stored(
        with_originals.withColumns(
            {"outcome": _classify_revisit(), "row": monotonically_increasing_id()}
        )
    )
    needs_payload = col("outcome").isin("resolved", "unvalidated")
    keyed_revisits = classified.withColumn(
        "payload_key", when(needs_payload, col("original.record_key"))
    )
    payloads = records.select(col("record_key").alias("payload_key"), "payload")
    keyed_revisits, payloads = salt_join_inputs(
        keyed_revisits, payloads, "payload_key", [col("row")]
    )
    # Deduplicating on the join keys drops duplicates map-side first, and the join reuses the same shuffle.
    join_keys = ["payload_key", SALT_COLUMN]
    return keyed_revisits.join(
        payloads.dropDuplicates(join_keys).hint("merge"), join_keys, "left"
    ).select(
        "record_id",
        "url",
        "canonical_url",
        "date",
        "outcome",
        col("original.record_id").alias("original_id"),
        col("original.date").alias("original_date"),
        when(
            needs_payload, _merge_headers(col("original.http_head"), col("http_head"))
        ).alias("http_headers"),
        "payload",
    )


def _asof_join_responses(revisits: DataFrame, responses: DataFrame) -> DataFrame:
    """Find the ``original`` response for each revisit URL and date with an as-of join.

    Each URL's history is split into hourly buckets that are searched independently. A revisit with no
    earlier response in its bucket falls back to the latest one from previous buckets, so for any URL
    a task sorts at most one hour of rows, or one row per hour.
    """
    key_columns = [
        "canonical_url",
        floor(unix_seconds("date") / _TIME_BUCKET_SECONDS).alias("period"),
        "date",
    ]
    response = struct(
        "date", "record_key", "record_id", "payload_digest", "http_head"
    ).alias("response")
    events = responses.select(*key_columns, response, lit(False).alias("asks"))
    events = events.unionByName(
        revisits.select(*key_columns, lit(True).alias("asks")), allowMissingColumns=True
    )
    events = events.dropna(subset=["canonical_url", "date"])

    def find_previous_response(
        partition_columns: list[str], order_column: str, output_column: str
    ) -> DataFrame:
        aggregated = events.groupBy(*partition_columns, order_column).agg(
            F.max("response").alias("response"), F.max("asks").alias("asks")
        )
        window = (
            Window.partitionBy(*partition_columns)
            .orderBy(order_column)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        with_previous = aggregated.withColumn(
            output_column, last("response", ignorenulls=True).over(window)
        )
        return with_previous.filter("asks").select(
            *partition_columns, order_column, output_column
        )

    same_period = find_previous_response(["canonical_url", "period"], "date", "near")
    earlier_period = find_previous_response(["canonical_url"], "period", "far")
    candidates = same_period.join(earlier_period, ["canonical_url", "period"])
    return candidates.select(
        "canonical_url", "date", coalesce("near", "far").alias("original")
    )


def _classify_revisit() -> Column:
    """Classify a revisit by the first validator on both sides: weak ETag, Last-Modified, payload digest, record id."""

    def get_validators(
        head_column: str, digest_column: str, id_column: str
    ) -> list[Column]:
        etag = regexp_replace(get_header_value(col(head_column), "ETag"), "^W/", "")
        return [
            etag,
            get_header_value(col(head_column), "Last-Modified"),
            col(digest_column),
            col(id_column),
        ]

    revisit_validators = get_validators("http_head", "payload_digest", "refers_to")
    original_validators = get_validators(
        "original.http_head", "original.payload_digest", "original.record_id"
    )
    return (
        when(isnull("original"), "no_response")
        .when(
            coalesce(
                *[
                    new == old
                    for new, old in zip(revisit_validators, original_validators)
                ]
            ),
            "resolved",
        )
        .when(coalesce(*revisit_validators).isNull(), "unvalidated")
        .otherwise("mismatch")
    )


def _merge_headers(original_head: Column, revisit_head: Column) -> Column:
    revisit_head = coalesce(revisit_head, lit(""))
    connection_options = split(
        lower(coalesce(get_header_value(revisit_head, "Connection"), lit(""))),
        r"\s*,\s*",
    )

    def get_updatable_headers(hop_by_hop_names: Column) -> Column:
        def is_updatable(header: Column) -> Column:
            return ~header["name"].isin(*NON_UPDATABLE_HEADERS) & ~array_contains(
                hop_by_hop_names, header["name"]
            )

        return F.filter(parse_headers(revisit_head), is_updatable)

    def apply_updates(updates: Column) -> Column:
        unchanged = F.filter(
            parse_headers(original_head),
            lambda header: ~array_contains(updates["name"], header["name"]),
        )
        return concat(unchanged, updates)

    return let(let(connection_options, get_updatable_headers), apply_updates)
