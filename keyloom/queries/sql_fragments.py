"""DuckDB SQL fragments shared by the queries' SQL statements."""

from keyloom.record import CHECKED_FIELDS, FIELDS, FIELD_NAMES

RECORD_COLUMNS = ", ".join(FIELD_NAMES)
_ZERO_FILLED_COLUMNS = ", ".join(
    f"coalesce({field.name}, {field.zero!r}) AS {field.name}" for field in FIELDS
)

FEED = f"(SELECT seq, sent_at, {_ZERO_FILLED_COLUMNS} FROM org_feed)"
STORE = f"(SELECT {_ZERO_FILLED_COLUMNS} FROM org_store)"
PROBES = "(SELECT probe_id, request_id, asked_at, coalesce(org, '') AS probe_key FROM key_probes)"
LATEST_RECORDS = f"(SELECT {RECORD_COLUMNS}, seq FROM {FEED} QUALIFY row_number() OVER (PARTITION BY org ORDER BY seq DESC) = 1)"

_VALIDATION_FLAGS = ", ".join(
    f"{field} IN (SELECT entry FROM domain_values WHERE list_name = '{list_name}') AS {field}_found"
    for list_name, field in CHECKED_FIELDS.items()
)
VALIDATED_FEED = f"(SELECT *, {_VALIDATION_FLAGS} FROM {FEED})"


def value_counts(relation: str) -> str:
    """Build a subquery that counts the values of each validated field as ``list_name``, ``entry`` and ``n``."""
    count_queries = [
        f"SELECT '{list_name}' AS list_name, {field} AS entry, count(*) AS n FROM {relation} GROUP BY ALL"
        for list_name, field in CHECKED_FIELDS.items()
    ]
    return f"({' UNION ALL '.join(count_queries)})"


def key_hash(key: str) -> str:
    """Build a SQL expression for the unsigned 64-bit FNV-1a hash of ``key``."""
    key_bytes = f"list_transform(regexp_extract_all(hex({key}), '..'), lambda pair: ('0x' || pair)::INT::HUGEINT)"
    hash_step = (
        "lambda state, byte: xor(state, byte) * 1099511628211 % 18446744073709551616"
    )
    return f"list_reduce(list_prepend(14695981039346656037::HUGEINT, {key_bytes}), {hash_step})"


def shard(key: str, num_shards: int | str = 32) -> str:
    """Build a SQL expression for the shard number of ``key``."""
    return f"({key_hash(key)} % {num_shards})::INT"


def _varint_size(value: str) -> str:
    return f"(length(bin(({value})::BIGINT)) + 6) // 7"


def framed_size(length: str) -> str:
    """Build a SQL expression for the size of a ``length``-byte payload plus its tag and length prefix."""
    return f"(1 + {_varint_size(length)} + {length})"


MESSAGE_SIZE = " + ".join(
    (
        f"if({field.name} = '', 0, {framed_size(f'strlen({field.name})')})"
        if field.is_text
        else f"if({field.name} = 0, 0, 1 + {_varint_size(field.name)})"
    )
    for field in FIELDS
)
