"""Expected output schema of each built-in query."""

RECORD_SCHEMA = (
    "idx int, org string, org_name string, website string, country string, description string, "
    "founded int, industry string, no_emp int"
)

EXPECTED_SCHEMAS = {
    "append_shard_changes": f"shard int, seq bigint, outcome string, n_bytes bigint, {RECORD_SCHEMA}",
    "approx_distinct_keys": "grain string, entry string, records bigint, approx_keys bigint",
    "approx_hot_keys": "org string, shard int, approx_rows bigint",
    "approx_key_filter": "probe_key string, probes bigint, maybe_stored boolean",
    "approx_key_overlap": "left_table string, right_table string, approx_union bigint, approx_shared bigint",
    "approx_record_size_quantiles": "shard int, pct int, records bigint, approx_bytes bigint",
    "bucketed_fetch": f"probe_key string, probes bigint, found boolean, {RECORD_SCHEMA}",
    "bucketed_point_lookup": f"probe_key string, found boolean, {RECORD_SCHEMA}",
    "bucketed_probe": "request_id bigint, probes bigint, found bigint, not_found bigint",
    "bucketed_upsert": f"{RECORD_SCHEMA}, seq bigint, outcome string",
    "bulk_fetch": f"probe_key string, probes bigint, found boolean, {RECORD_SCHEMA}",
    "cleanse_and_load": f"{RECORD_SCHEMA}, stored boolean, seq bigint, repaired bigint, rejected bigint",
    "column_profile": (
        "field_name string, n_rows bigint, n_null bigint, n_zero bigint, n_distinct bigint, n_padded bigint, "
        "lowest bigint, highest bigint"
    ),
    "corrupt_input_report": "table_name string, row_key string, n_bytes bigint, detail string",
    "country_industry_summary": "grain string, country string, industry string, orgs bigint, employees bigint",
    "csv_bad_records": (
        "line_id bigint, file_id bigint, line_no bigint, raw_line string, reason string, bad_field string"
    ),
    "csv_file_report": (
        "file_id bigint, header_width int, usual_header boolean, data_lines bigint, bad_lines bigint, "
        "first_bad_line_id bigint, accepted boolean"
    ),
    "csv_salvage_records": f"line_id bigint, file_id bigint, {RECORD_SCHEMA}",
    "csv_scan": (
        "line_id bigint, file_id bigint, idx string, org string, org_name string, website string, country string, "
        "description string, founded string, industry string, no_emp string"
    ),
    "csv_to_proto_list": f"pos bigint, {RECORD_SCHEMA}",
    "csv_to_shards": (
        "shard int, records bigint, distinct_keys bigint, n_bytes bigint, first_org string, last_org string"
    ),
    "csv_wide_records": (
        "line_id bigint, idx bigint, id string, org_name string, website string, ctry string, descr string, "
        "founded bigint, industry string, no_emp bigint"
    ),
    "dataset_stats": (
        "records bigint, distinct_keys bigint, list_bytes bigint, map_bytes bigint, max_message_bytes bigint"
    ),
    "decode_records": f"entry_key string, corrupt boolean, {RECORD_SCHEMA}",
    "domain_counts_merge": "list_name string, entry string, n_before bigint, n_added bigint, n bigint",
    "domain_list_changes": (
        "list_id bigint, previous_list_id bigint, list_name string, entry string, outcome string, records bigint"
    ),
    "domain_list_export": "list_name string, entry string, n bigint",
    "domain_list_scan": "list_name string, entry string, n bigint",
    "domain_validate": (
        "seq bigint, org string, country string, industry string, country_found boolean, industry_found boolean"
    ),
    "duplicate_key_report": (
        "org string, n_rows bigint, sends bigint, versions bigint, first_seq bigint, last_seq bigint"
    ),
    "encode_records": "seq bigint, org string, payload_hex string, n_bytes int",
    "erase_keys": "table_name string, row_key string, corrupt boolean, erased bigint, kept bigint, n_bytes bigint",
    "fetch_from_store": f"probe_key string, probes bigint, found boolean, corrupt boolean, {RECORD_SCHEMA}",
    "flag_implausible_records": (
        f"origin string, seq bigint, {RECORD_SCHEMA}, reasons string, score double, likelier_industry string"
    ),
    "indexed_fetch": f"probe_key string, probes bigint, found boolean, {RECORD_SCHEMA}",
    "json_envelope_export": f"pos bigint, members string, {RECORD_SCHEMA}",
    "json_envelope_scan": f"doc_id bigint, pos bigint, {RECORD_SCHEMA}",
    "json_salvage_records": f"doc_id bigint, pos bigint, {RECORD_SCHEMA}",
    "key_history": f"{RECORD_SCHEMA}, version_no bigint, from_seq bigint, to_seq bigint",
    "key_list_export": "pos bigint, org string",
    "key_probe": "request_id bigint, probes bigint, found bigint, not_found bigint",
    "keyed_table_refresh": f"{RECORD_SCHEMA}, seq bigint",
    "keyed_table_upsert": f"{RECORD_SCHEMA}, seq bigint, outcome string",
    "layout_agreement": (
        "lookup_key string, in_store boolean, in_list boolean, in_map boolean, in_shards boolean, versions int, "
        "agree boolean"
    ),
    "link_duplicate_orgs": "org string, cluster_org string, cluster_size bigint",
    "load_and_validate": (
        "corrupt_docs bigint, records bigint, country_found bigint, country_not_found bigint, "
        "industry_found bigint, industry_not_found bigint, stored_keys bigint, stored_employees bigint, "
        "stored_entries bigint"
    ),
    "lookalike_keys": "org string, folded_key string, group_size bigint",
    "lookup_as_of": f"probe_id bigint, found boolean, seq bigint, {RECORD_SCHEMA}",
    "match_report": (
        "records bigint, country_found bigint, country_not_found bigint, industry_found bigint, "
        "industry_not_found bigint"
    ),
    "merge_all_sources": f"{RECORD_SCHEMA}, origin string, n_origins int",
    "migrate_store_to_shards": (
        "shard int, entries bigint, corrupt bigint, mismatched bigint, migrated bigint, n_bytes bigint"
    ),
    "point_lookup": f"probe_key string, shard int, found boolean, {RECORD_SCHEMA}",
    "predict_missing_industry": "org string, row_role string, industry string, predicted_industry string",
    "prepare_dataset": "output_name string, entries bigint, distinct_keys bigint, total bigint",
    "prepare_load_and_probe": (
        "layout string, key_list string, probes bigint, found bigint, not_found bigint, employees bigint"
    ),
    "probe_list_snapshot": "request_id bigint, probes bigint, found bigint, not_found bigint",
    "probe_map_snapshot": "request_id bigint, probes bigint, found bigint, not_found bigint",
    "probe_shards": "request_id bigint, probes bigint, found bigint, not_found bigint, shards_touched int",
    "proto_list_scan": f"file_id bigint, pos bigint, {RECORD_SCHEMA}",
    "proto_list_write": f"pos bigint, {RECORD_SCHEMA}",
    "proto_map_export": "map_key string, entry_hex string",
    "proto_map_scan": f"map_key string, file_id bigint, {RECORD_SCHEMA}",
    "proto_offset_index": "org string, file_id bigint, byte_offset bigint, n_bytes bigint",
    "proto_salvage_records": f"table_name string, file_id bigint, pos bigint, map_key string, {RECORD_SCHEMA}",
    "rechunk_json_envelopes": (
        "chunk_no bigint, first_doc_id bigint, last_doc_id bigint, records bigint, first_org string, "
        "last_org string, employees bigint"
    ),
    "reshard_dataset": f"shard int, pos bigint, {RECORD_SCHEMA}",
    "restore_from_layouts": f"{RECORD_SCHEMA}, votes int, mended string",
    "revalidate_store": "org string, list_name string, entry string, now_found boolean",
    "review_submissions": f"submission_id bigint, {RECORD_SCHEMA}, reasons string, score double, likelier_industry string",
    "sample_records": f"rank_no int, {RECORD_SCHEMA}",
    "shard_assign": "org string, shard int",
    "shard_audit": (
        "shard int, files bigint, corrupt_files bigint, empty_files bigint, n_bytes bigint, records bigint, "
        "distinct_keys bigint, misrouted bigint"
    ),
    "shard_compaction": f"shard int, pos bigint, {RECORD_SCHEMA}",
    "shard_distribution": "num_shards int, shard int, records bigint, distinct_keys bigint, load_ratio double",
    "sharded_bulk_fetch": f"probe_key string, shard int, found boolean, {RECORD_SCHEMA}",
    "sharded_scan": f"shard int, file_id bigint, {RECORD_SCHEMA}",
    "sharded_table_fetch": f"probe_key string, probes bigint, shard int, found boolean, {RECORD_SCHEMA}",
    "sharded_table_write": f"shard int, seq bigint, {RECORD_SCHEMA}",
    "similar_name_pairs": "org_a string, org_b string, distance int",
    "sorted_range_export": "batch_no bigint, pos int, org string, n_bytes int",
    "split_oversized_shards": "modulus bigint, remainder bigint, records bigint, distinct_keys bigint",
    "store_change_set": "org string, field_name string, old_value string, new_value string, seq bigint",
    "store_to_csv": f"{RECORD_SCHEMA}",
    "stream_csv_ingest": f"{RECORD_SCHEMA}, file_id bigint",
    "stream_drop_redeliveries": f"seq bigint, shard int, {RECORD_SCHEMA}",
    "stream_json_to_shards": (
        "shard int, records bigint, distinct_keys bigint, country_found bigint, industry_found bigint, "
        "n_bytes bigint, last_org string"
    ),
    "stream_json_to_store": f"{RECORD_SCHEMA}, doc_id bigint, country_found boolean, industry_found boolean",
    "stream_key_lookup": f"probe_id bigint, request_id bigint, probe_key string, found boolean, {RECORD_SCHEMA}",
    "stream_keyed_upsert": f"{RECORD_SCHEMA}, seq bigint",
    "stream_live_domain_counts": "list_name string, entry string, n bigint",
    "stream_validation_counts": (
        "hour_start timestamp_ntz, records bigint, country_found bigint, country_not_found bigint, "
        "industry_found bigint, industry_not_found bigint"
    ),
    "top_missed_keys": "rank_no int, probe_key string, probes bigint, requests bigint",
    "typed_projection": f"line_id bigint, file_id bigint, {RECORD_SCHEMA}",
    "unknown_value_suggestions": (
        "list_name string, unknown_value string, records bigint, suggestion string, distance int"
    ),
    "validate_against_stored_lists": "list_name string, records bigint, found bigint, not_found bigint",
}
