"""Queries over the CSV files in ``csv_lines``."""

from pyspark.sql import DataFrame, SparkSession

from keyloom.functions.csv_text import STANDARD_HEADER
from keyloom.plans import check_jobs, csv_jobs
from keyloom.queries.sql_fragments import (
    MESSAGE_SIZE,
    PROBES,
    RECORD_COLUMNS,
    framed_size,
    shard,
    value_counts,
)
from keyloom.record import FIELDS, Field
from keyloom.sources.tables import table_location
from keyloom.streaming.loads import stream_csv_to_store
from keyloom.workspace import allocate_scratch_path


def _typed_field_sql(field: Field) -> str:
    value = f"fields[{field.number}]"
    return (
        value
        if field.is_text
        else f"((({value}::HUGEINT + 2147483648) & 4294967295) - 2147483648)::INT"
    )


_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'
_BAD_INTEGER_CASES = " ".join(
    f"""WHEN NOT regexp_full_match(fields[{field.number}], '[+-]?[0-9]+')
        OR TRY_CAST(fields[{field.number}] AS BIGINT) IS NULL THEN '{field.name}'"""
    for field in FIELDS
    if not field.is_text
)
_CHECKED_LINES_CTE = f"""
WITH split AS (
    SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY line_id) AS line_no,
           CASE WHEN regexp_full_match(raw_line || ',', '({_FIELD_PATTERN},)+') THEN list_transform(
               regexp_extract_all(raw_line || ',', '{_FIELD_PATTERN},', 1),
               lambda field: if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)) END AS fields
    FROM csv_lines),
headers AS (
    SELECT file_id, line_id AS header_id, fields AS names FROM split WHERE raw_line <> ''
    QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY line_id) = 1),
checked AS MATERIALIZED (
    SELECT *, CASE {_BAD_INTEGER_CASES} END AS bad_integer,
           CASE WHEN coalesce(len(names), 0) < 9 THEN 'header' WHEN fields IS NULL THEN 'quoting'
                WHEN len(fields) <> len(names) THEN 'width' WHEN bad_integer IS NOT NULL THEN 'integer' END AS reason
    FROM split JOIN headers USING (file_id) WHERE raw_line <> '' AND line_id > header_id),
good AS MATERIALIZED (
    SELECT line_id, file_id, fields, {", ".join(f"{_typed_field_sql(field)} AS {field.name}" for field in FIELDS)}
    FROM checked WHERE reason IS NULL),
accepted AS (SELECT * FROM good WHERE file_id NOT IN (SELECT file_id FROM checked WHERE reason IS NOT NULL)),
latest AS (SELECT * FROM accepted QUALIFY row_number() OVER (PARTITION BY org ORDER BY line_id DESC) = 1)
"""


def _lines_location(folder: str) -> str:
    return table_location(folder, "csv_lines")


CSV_SCAN_SQL = f"""{_CHECKED_LINES_CTE}
SELECT line_id, file_id, {", ".join(f"fields[{field.number}] AS {field.name}" for field in FIELDS)}
FROM checked WHERE reason IS NULL OR reason = 'integer'
"""


def csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return the nine fields of every well-formed data line as strings, before type casting."""
    return csv_jobs.read_text_fields(spark, _lines_location(folder))


TYPED_PROJECTION_SQL = (
    f"{_CHECKED_LINES_CTE} SELECT line_id, file_id, {RECORD_COLUMNS} FROM accepted"
)


def typed_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Return the typed records from the accepted files."""
    return csv_jobs.read_records(
        spark, _lines_location(folder), allocate_scratch_path(spark)
    )


CSV_WIDE_RECORDS_SQL = f"""{_CHECKED_LINES_CTE}
SELECT line_id, fields[1]::BIGINT AS idx, org AS id, org_name, website, country AS ctry, description AS descr,
       fields[7]::BIGINT AS founded, industry, fields[9]::BIGINT AS no_emp
FROM accepted
"""


def csv_wide_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read the accepted files as plain records with 64-bit integers."""
    return csv_jobs.read_records(
        spark, _lines_location(folder), allocate_scratch_path(spark), wide=True
    ).drop("file_id")


CSV_SALVAGE_RECORDS_SQL = (
    f"{_CHECKED_LINES_CTE} SELECT line_id, file_id, {RECORD_COLUMNS} FROM good"
)


def csv_salvage_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return a record for every valid line, including those in rejected files."""
    return csv_jobs.salvage_csv(
        spark, _lines_location(folder), allocate_scratch_path(spark)
    )


CSV_BAD_RECORDS_SQL = f"""{_CHECKED_LINES_CTE}
SELECT line_id, file_id, line_no, raw_line, reason, if(reason = 'integer', bad_integer, NULL) AS bad_field
FROM checked WHERE reason IS NOT NULL
"""


def csv_bad_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return every invalid line with its position and rejection reason."""
    return csv_jobs.list_bad_lines(
        spark, _lines_location(folder), allocate_scratch_path(spark)
    )


CSV_FILE_REPORT_SQL = f"""{_CHECKED_LINES_CTE}
SELECT file_id, len(headers.names)::INT AS header_width,
       coalesce(headers.names = {list(STANDARD_HEADER)}, false) AS usual_header,
       count(line_id) AS data_lines, count(reason) AS bad_lines,
       min(line_id) FILTER (reason IS NOT NULL) AS first_bad_line_id, count(reason) = 0 AS accepted
FROM (SELECT DISTINCT file_id FROM csv_lines) LEFT JOIN headers USING (file_id) LEFT JOIN checked USING (file_id)
GROUP BY ALL
"""


def csv_file_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each file's header checks, line counts and whether it can be loaded."""
    return csv_jobs.report_csv_files(spark, _lines_location(folder))


PREPARE_DATASET_SQL = f"""{_CHECKED_LINES_CTE}
SELECT unnest(['shards', 'json', 'list']) AS output_name, count(*) AS entries, count(DISTINCT org) AS distinct_keys,
       coalesce(sum(no_emp), 0)::BIGINT AS total FROM accepted
UNION ALL SELECT 'key_list', count(*), count(DISTINCT org), NULL FROM accepted
UNION ALL SELECT 'map', count(*), count(*), coalesce(sum(no_emp), 0)::BIGINT FROM latest
UNION ALL SELECT 'value_lists', count(*), NULL, coalesce(sum(n), 0)::BIGINT FROM {value_counts("accepted")}
"""


def prepare_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Write all six output formats and return summary metrics for each."""
    return csv_jobs.prepare_dataset(
        spark, _lines_location(folder), allocate_scratch_path(spark)
    )


CSV_TO_SHARDS_SQL = f"""{_CHECKED_LINES_CTE}
SELECT shard, count(org) AS records, count(DISTINCT org) AS distinct_keys,
       coalesce(sum({framed_size("size")}), 0)::BIGINT AS n_bytes,
       arg_min(org, line_id) AS first_org, arg_max(org, line_id) AS last_org
FROM (SELECT range::INT AS shard FROM range(32))
LEFT JOIN (SELECT {shard("org")} AS shard, {MESSAGE_SIZE} AS size, org, line_id FROM accepted) USING (shard)
GROUP BY shard
"""


def csv_to_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write 32 hash shards and summarize each."""
    return csv_jobs.csv_to_store(
        spark, _lines_location(folder), allocate_scratch_path(spark), layout="shards"
    )


CSV_TO_PROTO_LIST_SQL = f"{_CHECKED_LINES_CTE} SELECT row_number() OVER (ORDER BY line_id) AS pos, {RECORD_COLUMNS} FROM accepted"


def csv_to_proto_list(spark: SparkSession, folder: str) -> DataFrame:
    """Write one binary list and read it back in order."""
    return csv_jobs.csv_to_store(
        spark, _lines_location(folder), allocate_scratch_path(spark), layout="list"
    )


PREPARE_LOAD_AND_PROBE_SQL = f"""{_CHECKED_LINES_CTE}
SELECT unnest(['list', 'map', 'shards', 'store']) AS layout, key_list, count(probe_key) AS probes, count(org) AS found,
       count(probe_key) - count(org) AS not_found, coalesce(sum(no_emp), 0)::BIGINT AS employees
FROM (VALUES ('exported'), ('probes')) AS lists(key_list)
LEFT JOIN (SELECT 'exported' AS key_list, org AS probe_key FROM accepted
           UNION ALL SELECT 'probes', probe_key FROM {PROBES}) USING (key_list)
LEFT JOIN latest ON probe_key = org
GROUP BY key_list
"""


def prepare_load_and_probe(spark: SparkSession, folder: str) -> DataFrame:
    """Run the export, load and lookup steps, and return metrics per layout and key list."""
    keys = table_location(folder, "key_probes")
    return check_jobs.prepare_load_and_probe(
        spark, _lines_location(folder), keys, allocate_scratch_path(spark)
    )


STREAM_CSV_INGEST_SQL = (
    f"{_CHECKED_LINES_CTE} SELECT {RECORD_COLUMNS}, file_id FROM latest"
)


def stream_csv_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all CSV files into a keyed store and return its records."""
    return stream_csv_to_store(
        spark, _lines_location(folder), allocate_scratch_path(spark)
    )
