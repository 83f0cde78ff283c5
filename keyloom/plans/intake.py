"""The ingestion step of most jobs: load valid input and quarantine the rest in the job's output."""

from pyspark.sql import DataFrame

from keyloom.operators import csv_lines
from keyloom.operators.envelopes import scan_envelopes
from keyloom.operators.faults import corrupt, sound
from keyloom.operators.value_lists import current_lists, parse_editions
from keyloom.sources.csv_files import read_lines
from keyloom.sources.json_files import read_documents
from keyloom.sources.snapshots import Draft
from keyloom.sources.value_list_files import read_editions, write_lookup_tables
from keyloom.workspace import write_aside


def ingest_csv(draft: Draft, source: str, wide: bool = False) -> csv_lines.LoadResult:
    """Load the CSV files that have no invalid lines. Rejected files are listed in ``refused_files``."""
    load_result = csv_lines.load_strictly(read_lines(draft.spark, source), wide)
    draft.quarantine("refused_files", load_result.refused)
    return load_result


def take_json(draft: Draft, source: str) -> DataFrame:
    """Return the records of valid envelopes, parsed once. Corrupt ones are quarantined in ``corrupt_documents``."""
    scanned = scan_envelopes(read_documents(draft.spark, source), write_aside)
    draft.quarantine("corrupt_documents", corrupt(scanned, "doc_id"))
    return sound(scanned)


def ingest_value_lists(draft: Draft, source: str) -> DataFrame:
    """Write the latest valid edition as the draft's lookup tables. Quarantine corrupt ones in ``corrupt_editions``."""
    editions = read_editions(draft.spark, source)
    draft.quarantine("corrupt_editions", corrupt(parse_editions(editions), "list_id"))
    return current_lists(editions, lambda lists: write_lookup_tables(draft, lists))
