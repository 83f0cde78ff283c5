"""Pure-Python reference implementations that compute expected results for queries without an SQL statement."""

import re
from collections import Counter, defaultdict
from functools import cached_property
from itertools import batched, combinations, pairwise, takewhile

import duckdb
import pyarrow.parquet as pq

from keyloom.queries.csv_queries import TYPED_PROJECTION_SQL
from tests import plain_codecs as codecs
from tests.odd_tables import HOT_KEY, SCHEMAS
from tests.plain_codecs import decode, encode, fnv1a, frame, fill_nulls_with_defaults

NULL_RECORD = (None,) * 9
CHECKED_FIELDS = {"Ctry": "country", "Ind": "industry"}


def levenshtein(left, right):
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


def near(left, right):
    """Return the edit distance if it is at most two, otherwise None."""
    if abs(len(left) - len(right)) > 2 or len(set(left) - set(right)) > 2:
        return None
    return distance if (distance := levenshtein(left, right)) <= 2 else None


def find_connected_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return components


def group_by(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def normalize_text(text):
    return text.strip(" ").lower()


def shard(key, num_shards=32):
    return fnv1a(key) % num_shards


class Tables:
    """A directory of tables loaded into memory, parsed and decoded."""

    def __init__(self, data_dir):
        self.arrow = {
            name: pq.read_table(f"{data_dir}/{name}.parquet").select(
                list(SCHEMAS[name])
            )
            for name in SCHEMAS
        }

    def rows(self, name):
        """Return a table's rows sorted by its first column."""
        return sorted(
            (tuple(row.values()) for row in self.arrow[name].to_pylist()),
            key=lambda row: row[0],
        )

    def sql(self, statement):
        with duckdb.connect() as connection:
            for name, table in self.arrow.items():
                connection.register(name, table)
            result = connection.sql(statement)
            return result.columns, result.fetchall()

    @cached_property
    def feed(self):
        return [
            (seq, fill_nulls_with_defaults(fields))
            for seq, _, *fields in self.rows("org_feed")
        ]

    @cached_property
    def store(self):
        return [
            fill_nulls_with_defaults(row.values())
            for row in self.arrow["org_store"].to_pylist()
        ]

    @cached_property
    def probes(self):
        return [
            (request_id, key or "") for _, request_id, _, key in self.rows("key_probes")
        ]

    @cached_property
    def json_records(self):
        documents = [
            (doc_id, codecs.parse_envelope(body) or [])
            for doc_id, body in self.rows("json_docs")
        ]
        return [
            (doc_id, pos, record)
            for doc_id, records in documents
            for pos, record in enumerate(records, 1)
        ]

    @cached_property
    def editions(self):
        parsed = [
            (list_id, codecs.parse_lists(body))
            for list_id, body in self.rows("val_lists")
        ]
        return [
            (
                list_id,
                {
                    (name, value): n
                    for name in CHECKED_FIELDS
                    for value, n in lists.get(name, {}).items()
                },
            )
            for list_id, lists in parsed
            if lists is not None
        ]

    @cached_property
    def current_lists(self):
        return self.editions[-1][1] if self.editions else {}

    @cached_property
    def stored_lists(self):
        return {(name, value): n for name, value, n in self.rows("domain_values")}

    @cached_property
    def list_records(self):
        files = [
            (file_id, decode(payload, "list") or [])
            for file_id, payload in self.rows("list_files")
        ]
        return [
            (file_id, pos, record)
            for file_id, records in files
            for pos, record in enumerate(records, 1)
        ]

    @cached_property
    def map_entries(self):
        files = [
            (file_id, decode(payload, "map") or [])
            for file_id, payload in self.rows("map_files")
        ]
        return {
            key: (file_id, record)
            for file_id, entries in files
            for key, record in entries
        }

    @cached_property
    def shard_records(self):
        files = self.rows("shard_files")
        return [
            (shard_id, file_id, record)
            for file_id, shard_id, payload in files
            for record in decode(payload, "list") or []
        ]

    @cached_property
    def shard_answers(self):
        return {
            record.org: record
            for shard_id, _, record in self.shard_records
            if shard_id == shard(record.org)
        }

    @cached_property
    def dump(self):
        return {key: decode(payload) for key, payload in self.rows("kv_entries")}


def get_match_flags(record, lists):
    return [
        (name, getattr(record, field)) in lists
        for name, field in CHECKED_FIELDS.items()
    ]


def count_matches(records, lists):
    return [
        sum(get_match_flags(record, lists)[field_index] for record in records)
        for field_index in range(2)
    ]


def compute_match_stats(records, lists):
    return len(records), *(
        count
        for found in count_matches(records, lists)
        for count in (found, len(records) - found)
    )


def assign_shard_positions(records, num_shards):
    shards = group_by(records, lambda record: shard(record.org, num_shards))
    return [
        (shard_id, pos, *record)
        for shard_id, group in shards.items()
        for pos, record in enumerate(group, 1)
    ]


def erased(payload, layout, keys):
    """Remove the frames containing any of ``keys`` from a valid list or map payload."""

    def contains_key(field):
        items = decode(field, layout)
        return items and not keys.isdisjoint(
            [items[0][0], items[0][1].org] if layout == "map" else [items[0].org]
        )

    return b"".join(
        field
        for field in codecs.split_top_level_fields(payload)
        if not contains_key(field)
    )


class ExpectedResults(Tables):
    """One method per query, each returning that query's expected rows."""

    def json_envelope_scan(self):
        return [(doc_id, pos, *record) for doc_id, pos, record in self.json_records]

    def json_salvage_records(self):
        for doc_id, body in self.rows("json_docs"):
            yield from (
                (doc_id, pos, *record)
                for pos, record in enumerate(codecs.salvage_envelope(body), 1)
            )

    def load_and_validate(self):
        records = [record for *_, record in self.json_records]
        num_corrupt = sum(
            codecs.parse_envelope(body) is None for _, body in self.rows("json_docs")
        )
        employees_by_org = {record.org: record.no_emp for record in records}
        counts = compute_match_stats(records, self.current_lists)
        return [
            (
                num_corrupt,
                *counts,
                len(employees_by_org),
                sum(employees_by_org.values()),
                len(self.current_lists),
            )
        ]

    def validate_against_stored_lists(self):
        total, *counts = compute_match_stats(
            [record for *_, record in self.json_records], self.stored_lists
        )
        return [("Ctry", total, *counts[:2]), ("Ind", total, *counts[2:])]

    def rechunk_json_envelopes(self, chunk_size=1000):
        for chunk_id, chunk in enumerate(batched(self.json_records, chunk_size), 1):
            doc_ids, _, records = zip(*chunk)
            employees = sum(record.no_emp for record in records)
            yield chunk_id, doc_ids[0], doc_ids[-1], len(records), records[
                0
            ].org, records[-1].org, employees

    def stream_json_to_store(self):
        latest = {
            record.org: (record, doc_id) for doc_id, _, record in self.json_records
        }
        return [
            (*record, doc_id, *get_match_flags(record, self.current_lists))
            for record, doc_id in latest.values()
        ]

    def stream_json_to_shards(self):
        shards = group_by(
            (record for *_, record in self.json_records),
            lambda record: shard(record.org),
        )
        for shard_id in range(32):
            records = shards[shard_id]
            keys = [record.org for record in shards[shard_id]]
            match_counts = count_matches(records, self.current_lists)
            num_bytes = len(frame(*map(encode, records)))
            yield shard_id, len(records), len(set(keys)), *match_counts, num_bytes, (
                keys[-1] if keys else None
            )

    def proto_list_scan(self):
        return [(file_id, pos, *record) for file_id, pos, record in self.list_records]

    def proto_map_scan(self):
        return [
            (key, file_id, *record)
            for key, (file_id, record) in self.map_entries.items()
        ]

    def proto_offset_index(self):
        locations = {}
        for file_id, payload in self.rows("list_files"):
            end = 0
            for message in (
                codecs.Frames.FromString(payload).contents
                if decode(payload, "list")
                else []
            ):
                end = payload.index(frame(message), end) + len(frame(message))
                locations[decode(message).org] = (
                    file_id,
                    end - len(message),
                    len(message),
                )
        return [(key, *location) for key, location in locations.items()]

    def decode_records(self):
        return [
            (key, record is None, *(record or NULL_RECORD))
            for key, record in self.dump.items()
        ]

    def migrate_store_to_shards(self):
        shards = group_by(self.rows("kv_entries"), lambda row: shard(row[0]))
        for shard_id in range(32):
            entries = shards[shard_id]
            num_corrupt = sum(self.dump[key] is None for key, _ in entries)
            migrated = [
                payload
                for key, payload in entries
                if self.dump[key] and self.dump[key].org == key
            ]
            yield shard_id, len(entries), num_corrupt, len(entries) - num_corrupt - len(
                migrated
            ), len(migrated), len(frame(*migrated))

    def sharded_scan(self):
        latest = {
            (shard_id, record.org): (shard_id, file_id, *record)
            for shard_id, file_id, record in self.shard_records
        }
        return [row for row in latest.values() if row[0] in (2, 5, 12, 18)]

    def shard_audit(self):
        shards = group_by(self.rows("shard_files"), lambda row: row[1])
        for shard_id in {*range(32), *shards}:
            files = [payload for *_, payload in shards[shard_id]]
            keys = [
                record.org
                for stored_shard_id, _, record in self.shard_records
                if stored_shard_id == shard_id
            ]
            num_corrupt = sum(decode(payload, "list") is None for payload in files)
            key_stats = (
                len(keys),
                len(set(keys)),
                sum(shard(key) != shard_id for key in keys),
            )
            yield shard_id, len(files), num_corrupt, files.count(b""), sum(
                map(len, files)
            ), *key_stats

    def shard_compaction(self):
        return assign_shard_positions(
            (record for _, record in sorted(self.shard_answers.items())), 32
        )

    def reshard_dataset(self):
        return assign_shard_positions((record for *_, record in self.shard_records), 48)

    def layout_agreement(self):
        layouts = [
            {key: record for key, record in self.dump.items() if record},
            {record.org: record for *_, record in self.list_records},
            {key: record for key, (_, record) in self.map_entries.items()},
            self.shard_answers,
        ]
        for key in set().union(*layouts):
            present = [key in layout for layout in layouts]
            num_versions = len({layout[key] for layout in layouts if key in layout})
            yield key, *present, num_versions, all(present) and num_versions == 1

    def _binary_files(self):
        for name, layout in (
            ("list_files", "list"),
            ("map_files", "map"),
            ("shard_files", "list"),
        ):
            yield from (
                (name, layout, file_id, payload)
                for file_id, *_, payload in self.rows(name)
            )

    def proto_salvage_records(self):
        for name, layout, file_id, payload in self._binary_files():
            if decode(payload, layout) is None:
                fields = (
                    decode(field, layout)
                    for field in codecs.split_top_level_fields(payload)
                )
                recovered = [
                    item
                    for items in takewhile(lambda items: items is not None, fields)
                    for item in items
                ]
                for pos, item in enumerate(recovered, 1):
                    key, record = item if layout == "map" else (None, item)
                    yield name, file_id, pos, key, *record

    def erase_keys(self):
        keys_to_erase = {key for _, key in self.probes}
        for key, payload in self.rows("kv_entries"):
            if self.dump[key] is None:
                yield "kv_entries", key, True, None, None, None
            else:
                is_retained = keys_to_erase.isdisjoint([key, self.dump[key].org])
                yield "kv_entries", key, False, int(not is_retained), int(
                    is_retained
                ), is_retained * len(payload)
        for name, layout, file_id, payload in self._binary_files():
            if (original_records := decode(payload, layout)) is None:
                yield name, str(file_id), True, None, None, None
            else:
                remaining_payload = erased(payload, layout, keys_to_erase)
                yield name, str(file_id), False, len(original_records) - len(
                    decode(remaining_payload, layout)
                ), len(decode(remaining_payload, layout)), len(remaining_payload)

    def restore_from_layouts(self):
        layouts = {
            "store": self.dump,
            "map": {key: record for key, (_, record) in self.map_entries.items()},
            "list": {record.org: record for *_, record in self.list_records},
            "shards": self.shard_answers,
        }
        for key in set().union(*layouts.values()):
            votes = [
                records[key]
                for records in layouts.values()
                if records.get(key) and records[key].org == key
            ]
            if winner := max(votes, key=votes.count, default=None):
                yield *winner, votes.count(winner), ",".join(
                    name for name in layouts if layouts[name].get(key) != winner
                )

    def cleanse_and_load(self):
        normalized_lookup = group_by(
            self.stored_lists, lambda pair: (pair[0], normalize_text(pair[1]))
        )

        def canonicalize(name, value):
            candidates = (
                [(name, value)]
                if (name, value) in self.stored_lists
                else normalized_lookup[name, normalize_text(value)]
            )
            return candidates[0][1] if len(candidates) == 1 else None

        stored = {record.org: (record, None) for record in self.store}
        repaired = Counter()
        rejected = Counter()
        for seq, raw in dict(self.feed).items():
            record = raw._replace(
                **{
                    field: canonicalize(name, getattr(raw, field))
                    for name, field in CHECKED_FIELDS.items()
                }
            )
            if None in record:
                rejected[raw.org] += 1
            else:
                repaired[raw.org] += record != raw
                stored[raw.org] = record, seq
        for key in {*stored, *rejected}:
            record, seq = stored.get(
                key, (codecs.Record(*NULL_RECORD)._replace(org=key), None)
            )
            yield *record, key in stored, seq, repaired[key], rejected[key]

    def corrupt_input_report(self):
        parsers = {
            "json_docs": codecs.parse_envelope,
            "val_lists": codecs.parse_lists,
            "kv_entries": decode,
            "list_files": lambda payload: decode(payload, "list"),
            "map_files": lambda payload: decode(payload, "map"),
            "shard_files": lambda payload: decode(payload, "list"),
        }
        for name, parse in parsers.items():
            for key, *_, content in self.rows(name):
                if parse(content) is None:
                    yield name, str(key), len(
                        content.encode() if isinstance(content, str) else content
                    )

    def fetch_from_store(self):
        for key, count in Counter(key for _, key in self.probes).items():
            record = self.dump.get(key)
            yield key, count, key in self.dump, key in self.dump and record is None, *(
                record or NULL_RECORD
            )

    def indexed_fetch(self):
        latest = {record.org: record for *_, record in self.list_records}
        counts = Counter(key for _, key in self.probes)
        return [
            (key, count, key in latest, *latest.get(key, NULL_RECORD))
            for key, count in counts.items()
        ]

    def _from_shards(self, keys):
        return [
            (
                key,
                shard(key),
                key in self.shard_answers,
                *self.shard_answers.get(key, NULL_RECORD),
            )
            for key in keys
        ]

    def sharded_bulk_fetch(self):
        return self._from_shards({key for _, key in self.probes})

    def append_shard_changes(self):
        for key, (seq, record) in {
            record.org: (seq, record) for seq, record in self.feed
        }.items():
            change_type = {None: "inserted", record: "unchanged"}.get(
                self.shard_answers.get(key), "updated"
            )
            yield shard(key), seq, change_type, len(frame(encode(record))) * (
                change_type != "unchanged"
            ), *record

    def point_lookup(self):
        return self._from_shards([HOT_KEY, HOT_KEY.lower(), ""])

    def _probe(self, stored_keys):
        for request_id, probes in group_by(self.probes, lambda probe: probe[0]).items():
            hits = sum(key in stored_keys for _, key in probes)
            yield request_id, len(probes), hits, len(probes) - hits, len(
                {shard(key) for _, key in probes}
            )

    def probe_list_snapshot(self):
        return [
            row[:-1]
            for row in self._probe({record.org for *_, record in self.list_records})
        ]

    def probe_map_snapshot(self):
        return [row[:-1] for row in self._probe(self.map_entries)]

    def probe_shards(self):
        return self._probe(self.shard_answers)

    def merge_all_sources(self):
        sources = {
            "store": self.store,
            "csv": [
                codecs.Record(*row[2:])
                for row in sorted(self.sql(TYPED_PROJECTION_SQL)[1])
            ],
            "json": [record for *_, record in self.json_records],
            "feed": [record for _, record in self.feed],
        }
        tagged_records = (
            (record, source)
            for source, records in sources.items()
            for record in records
        )
        for versions in group_by(tagged_records, lambda pair: pair[0].org).values():
            record, source = versions[-1]
            yield *record, source, len({source for _, source in versions})

    def encode_records(self):
        return [
            (seq, record.org, encode(record).hex(), len(encode(record)))
            for seq, record in self.feed
        ]

    def proto_map_export(self):
        return {
            record.org: frame(codecs.entry(record.org, encode(record))).hex()
            for _, record in self.feed
        }.items()

    def domain_list_scan(self):
        return [(*key, count) for key, count in self.current_lists.items()]

    def match_report(self):
        return [
            compute_match_stats([record for _, record in self.feed], self.current_lists)
        ]

    def _feed_values(self):
        return Counter(
            (name, getattr(record, field))
            for _, record in self.feed
            for name, field in CHECKED_FIELDS.items()
        )

    def unknown_value_suggestions(self):
        for (name, value), count in self._feed_values().items():
            if (name, value) not in self.stored_lists:
                entries = [
                    (entry, n)
                    for (list_name, entry), n in self.stored_lists.items()
                    if list_name == name and entry
                ]
                candidates = [
                    (near(normalize_text(value), normalize_text(entry)), -n, entry)
                    for entry, n in entries
                ]
                distance, _, entry = min(
                    (c for c in candidates if c[0] is not None), default=NULL_RECORD[:3]
                )
                yield name, value, count, entry, distance

    def domain_list_changes(self):
        counts = self._feed_values()
        for (previous_id, before), (list_id, after) in pairwise(self.editions):
            for key in before.keys() ^ after.keys():
                yield list_id, previous_id, *key, (
                    "added" if key in after else "removed"
                ), counts[key]

    def revalidate_store(self):
        for record in self.store:
            for key in (
                (name, getattr(record, field)) for name, field in CHECKED_FIELDS.items()
            ):
                if (key in self.stored_lists) != (key in self.current_lists):
                    yield record.org, *key, key in self.current_lists

    def similar_name_pairs(self):
        candidates = [
            record
            for record in self.store
            if record.country and normalize_text(record.org_name)
        ]
        for records in group_by(candidates, lambda record: record.country).values():
            for a, b in combinations(records, 2):
                if (
                    distance := near(
                        normalize_text(a.org_name), normalize_text(b.org_name)
                    )
                ) is not None:
                    yield *sorted([a.org, b.org]), distance

    def link_duplicate_orgs(self):
        orgs_by_match_key = defaultdict(list)
        for record in self.store:
            if (
                host := re.sub("^https?://", "", normalize_text(record.website))
                .removeprefix("www.")
                .split("/")[0]
            ):
                orgs_by_match_key[host].append(record.org)
            if normalize_text(record.org_name) and record.country:
                orgs_by_match_key[
                    normalize_text(record.org_name), record.country
                ].append(record.org)
        edges = [edge for keys in orgs_by_match_key.values() for edge in pairwise(keys)]
        clusters = find_connected_components(
            [record.org for record in self.store], edges
        )
        return [(key, min(cluster), len(cluster)) for key, cluster in clusters.items()]
