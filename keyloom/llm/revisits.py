"""Restore pages that a crawler recorded only as "304 Not Modified".

An as-of join matches each revisit to the latest earlier full response for the same canonical URL. If their
validators match, the revisit inherits that response's payload and headers, with the headers updated according to
HTTP caching rules (RFC 9111, sections 3.2 and 4.3.4).

To handle skew, the join runs on a range-partitioned timeline without payloads, so even a URL with a third of all
captures is spread across many tasks. The last preceding response is carried forward into each partition.
Payloads are shuffled once, and a response is replicated only for the partitions it is carried into.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyloom.operators.ordering import range_sorted
from keyloom.workspace import write_aside

_IS_FULL_RESPONSE = "record_type = 'response' AND status = 200 AND truncated IS NOT TRUE AND captured_at IS NOT NULL"
_IS_NOT_MODIFIED = """record_type = 'revisit' AND profile LIKE '%/server-not-modified%'
                      OR record_type IN ('revisit', 'response') AND status = 304"""

# Sentinel partition id for a response matched within its own partition.
_NOT_CARRIED = -1

# Headers that a 304 does not update: hop-by-hop headers and those that describe the stored payload.
_UNMERGED_HEADERS = (
    "connection",
    "keep-alive",
    "proxy-connection",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
    "content-length",
    "content-encoding",
    "content-range",
    "content-type",
    "content-md5",
)

# Tracking query parameters, which do not affect page content.
_TRACKING_PARAMETER = r"(?i)^(utm_[a-z]+|gclid|fbclid)(=|$)"


def canonicalize_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it is not an absolute URL.

    Lowercases the scheme and host, resolves dot segments, uppercases percent escapes and sorts query parameters.
    Strips user info, default ports, tracking parameters and the fragment.
    """
    url_pattern = r"^\s*([A-Za-z][A-Za-z0-9+.-]*://)(?:[^/?#]*@)?([^/?#\s]+)([^?#]*)(?:\?([^#]*))?"
    scheme, host, path, query = (
        F.regexp_extract(F.trim(url), url_pattern, group) for group in (1, 2, 3, 4)
    )
    origin = F.regexp_replace(
        F.lower(F.concat(scheme, host)), r"^(http://.*):80$|^(https://.*):443$", "$1$2"
    )
    pairs = F.split(_uppercase_percent_escapes(query), "&")
    parameters = F.filter(
        pairs, lambda pair: (pair != "") & ~pair.rlike(_TRACKING_PARAMETER)
    )
    sorted_query = F.nullif(F.array_join(F.sort_array(parameters), "&"), F.lit(""))
    return F.when(
        scheme != "",
        F.concat_ws(
            "?",
            F.concat(origin, _uppercase_percent_escapes(_remove_dot_segments(path))),
            sorted_query,
        ),
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return one row per not-modified revisit in ``records``, which must have the ``warc.parse_archives`` schema.

    Each row has the revisit's ``record_id``, ``url`` and ``captured_at``. ``refers_to`` and ``refers_to_date``
    identify the latest strictly earlier, untruncated response with status 200. ``outcome`` is one of:

    - ``resolved``: the validators match, and the merged ``headers`` and the ``payload`` are populated.
    - ``mismatch``: the digests, ETags or Last-Modified dates differ, which indicates a missing capture.
    - ``unverified``: the revisit has validators, but none that is also present on the response.
    - ``no_response``: there is no such response, or the revisit has no usable URL or timestamp.

    A revisit without validators is assumed to match. Timestamp ties between responses are broken by highest record
    id. Responses are deduplicated, but revisits are not. Null headers are treated as empty and extra columns are
    ignored. Empty input yields empty output.
    """
    empty_headers = F.array().cast(records.schema["headers"].dataType)
    captures = records.withColumns(
        {
            "page": canonicalize_url(F.col("url")),
            "headers": F.coalesce("headers", empty_headers),
        }
    )
    is_response = F.expr(_IS_FULL_RESPONSE)
    is_revisit = F.expr(_IS_NOT_MODIFIED)
    version = F.xxhash64("url", "captured_at", "record_id", "headers", "payload")
    timeline = captures.filter(is_response | is_revisit).select(
        "page",
        "captured_at",
        "record_id",
        F.when(is_response, version).alias("version"),
        F.when(is_revisit, F.struct("url", "payload_digest", "headers")).alias(
            "revisit"
        ),
    )
    revisits, carryover = _join_versions_as_of(write_aside(timeline))

    responses = captures.filter(is_response).select(
        version.alias("version"),
        F.col("captured_at").alias("refers_to_date"),
        F.struct("record_id", "payload_digest", "headers", "payload").alias("stored"),
    )
    join_keys = ["version", "refers_to_date", "carried_into"]
    # Small enough to broadcast: at most one row per timeline partition.
    target_partitions = F.broadcast(
        carryover.groupBy("version").agg(F.collect_list("stretch").alias("stretches"))
    )
    replicas = responses.join(target_partitions, "version", "left").withColumn(
        "carried_into",
        F.explode(F.array_append(F.coalesce("stretches", F.array()), _NOT_CARRIED)),
    )
    replicas = replicas.select(*join_keys, "stored").dropDuplicates(join_keys)
    joined = revisits.join(replicas, join_keys, "left").withColumn(
        "outcome", _validation_outcome()
    )
    is_resolved = F.col("outcome") == "resolved"
    return joined.select(
        "record_id",
        "revisit.url",
        "captured_at",
        "outcome",
        F.col("stored.record_id").alias("refers_to"),
        "refers_to_date",
        F.when(
            is_resolved,
            _merge_headers(F.col("stored.headers"), F.col("revisit.headers")),
        ).alias("headers"),
        F.when(is_resolved, F.col("stored.payload")).alias("payload"),
    )


def _join_versions_as_of(timeline: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the revisits with their matched ``version``, and the version carried into each partition (``stretch``).

    Rows are sorted by page and timestamp, so the running maximum is the latest response for its page. On timestamp
    ties, revisits sort before responses.
    """
    sort_cols = ["page", "captured_at", "is_response"]
    partitioned = range_sorted(
        timeline.withColumn("is_response", F.col("version").isNotNull()), *sort_cols
    )
    partitioned = write_aside(partitioned.withColumn("stretch", F.spark_partition_id()))
    response = F.when(
        F.expr("is_response AND page IS NOT NULL"),
        F.struct("page", "captured_at", "record_id", "version"),
    )
    preceding_window = Window.orderBy("stretch").rowsBetween(
        Window.unboundedPreceding, -1
    )
    last_responses = partitioned.groupBy("stretch").agg(F.max(response).alias("last"))
    carryover = write_aside(
        last_responses.select(
            "stretch", F.max("last").over(preceding_window).alias("carried")
        )
    )
    running_window = (
        Window.partitionBy("stretch", "page")
        .orderBy(*sort_cols[1:])
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    revisits = partitioned.withColumn(
        "near", F.max(response).over(running_window)
    ).filter("NOT is_response")
    latest_response = F.coalesce(
        "near", F.when(F.col("carried.page") == F.col("page"), F.col("carried"))
    )
    versioned_revisits = revisits.join(F.broadcast(carryover), "stretch").select(
        "record_id",
        "captured_at",
        "revisit",
        latest_response["version"].alias("version"),
        latest_response["captured_at"].alias("refers_to_date"),
        F.when(F.isnull("near"), F.col("stretch"))
        .otherwise(_NOT_CARRIED)
        .alias("carried_into"),
    )
    return versioned_revisits, carryover.select("stretch", "carried.version")


def _uppercase_percent_escapes(text: Column) -> Column:
    def uppercase_escape(part: Column, index: Column) -> Column:
        return F.when(index == 0, part).otherwise(
            F.concat(F.upper(F.left(part, F.lit(2))), F.substr(part, F.lit(3)))
        )

    return F.array_join(F.transform(F.split(text, "%"), uppercase_escape), "%")


def _remove_dot_segments(path: Column) -> Column:
    """Return ``path`` as an absolute path with "." and ".." segments resolved."""

    def apply_segment(acc: Column, segment: Column) -> Column:
        parent_path = F.regexp_replace(acc, "/[^/]*$", "")
        child_path = F.concat(acc, F.lit("/"), segment)
        return (
            F.when(segment == ".", acc)
            .when(segment == "..", parent_path)
            .otherwise(child_path)
        )

    segments = F.split(
        F.substr(F.regexp_replace(path, r"(/\.\.?)$", "$1/"), F.lit(2)), "/"
    )
    return F.aggregate(segments, F.lit(""), apply_segment)


def _header_names(headers: Column) -> Column:
    return F.transform(headers, lambda header: F.lower(header["name"]))


def _header_value(headers: Column, name: str) -> Column:
    return F.get(F.filter(headers, lambda header: F.lower(header["name"]) == name), 0)[
        "value"
    ]


def _validation_outcome() -> Column:
    """Classify a revisit by comparing its validators with those of the stored response.

    ETags take precedence over Last-Modified if both sides have one. A strong revisit ETag only matches a strong one.
    """
    etag, stored_etag = (
        _header_value(F.col(f"{side}.headers"), "etag")
        for side in ("revisit", "stored")
    )
    date, stored_date = (
        _header_value(F.col(f"{side}.headers"), "last-modified")
        for side in ("revisit", "stored")
    )
    digests_match = F.col("revisit.payload_digest") == F.col("stored.payload_digest")
    etags_match = (etag == stored_etag) | (etag == F.concat(F.lit("W/"), stored_etag))
    validators_match = F.coalesce(etags_match, date == stored_date, digests_match)
    return (
        F.when(F.isnull("stored"), "no_response")
        .when(~validators_match | ~digests_match, "mismatch")
        .when(validators_match | (etag.isNull() & date.isNull()), "resolved")
        .otherwise("unverified")
    )


def _merge_headers(stored_headers: Column, new_headers: Column) -> Column:
    """Append the mergeable ``new_headers`` to ``stored_headers``, dropping stored headers with the same names."""
    hop_by_hop_names = F.split(
        F.lower(F.coalesce(_header_value(new_headers, "connection"), F.lit(""))),
        r"\s*,\s*",
    )

    def is_mergeable(header: Column) -> Column:
        name = F.lower(header["name"])
        return ~name.isin(*_UNMERGED_HEADERS) & ~F.array_contains(
            hop_by_hop_names, name
        )

    def apply_updates(updates: Column) -> Column:
        retained = F.filter(
            stored_headers,
            lambda header: ~F.array_contains(
                _header_names(updates), F.lower(header["name"])
            ),
        )
        return F.concat(retained, updates)

    # Wrap the updates in a one-element array so they are evaluated once rather than per stored header.
    return F.transform(F.array(F.filter(new_headers, is_mergeable)), apply_updates)[0]
