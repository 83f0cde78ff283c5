"""Key lookups in a large streaming state table, at a cost that scales with the batch size."""

from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.sources.snapshots import Snapshot

_CELL_BITS = 12
_MAX_RANGES = 32

# Log2 of the maximum number of 64-bit words in the bitmap filter, which caps its broadcast at tens of megabytes.
_BITMAP_FILTER_BITS = 21


def read_state_for_keys(
    snapshot: Snapshot, dataset: str, batch_df: DataFrame, key: str
) -> DataFrame:
    """Return the rows of ``dataset`` whose integer ``key`` occurs in ``batch_df``, plus a few false positives.

    The dataset's files should be sorted by key so that only pages overlapping the batch's key ranges are read, and
    one very late row costs one page. A bitmap filter then drops most non-matching rows. The dataset is not shuffled.
    """
    state_df = snapshot.table(dataset)
    if not snapshot.datasets[dataset]:
        return state_df
    word_index = F.shiftrightunsigned(F.xxhash64(key), 64 - _BITMAP_FILTER_BITS)
    bit_index_sql = f"int(xxhash64({key}) & 63)"
    bitmap_df = batch_df.groupBy(word_index.alias("word")).agg(
        F.expr(f"bit_or(shiftleft(1L, {bit_index_sql})) AS bits")
    )
    in_bitmap = (word_index == F.col("word")) & F.expr(
        f"getbit(bits, {bit_index_sql}) = 1"
    )
    # An inner join is safe because each row matches at most one word. A semi join would be pushed down into
    # each part, with a separate bitmap for each.
    return (
        state_df.filter(_build_key_range_filter(batch_df, key))
        .join(F.broadcast(bitmap_df), in_bitmap)
        .drop("word", "bits")
    )


def _build_key_range_filter(batch_df: DataFrame, key: str) -> Column:
    """Build a predicate of a few ranges that cover the batch's keys and exclude the widest gaps between them."""
    min_key, max_key = batch_df.agg(F.min(key), F.max(key)).first()
    if min_key is None:
        return F.lit(False)
    bucket = F.shiftright(key, max((max_key - min_key).bit_length() - _CELL_BITS, 0))
    bounds = sorted(
        row[1:]
        for row in batch_df.groupBy(bucket).agg(F.min(key), F.max(key)).collect()
    )
    widest_gaps = sorted(
        range(1, len(bounds)), key=lambda i: bounds[i - 1][1] - bounds[i][0]
    )[: _MAX_RANGES - 1]
    spans = pairwise([0, *sorted(widest_gaps), len(bounds)])
    return reduce(
        or_,
        (
            F.col(key).between(bounds[start][0], bounds[end - 1][1])
            for start, end in spans
        ),
    )
