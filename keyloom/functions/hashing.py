"""The 64-bit FNV-1a key hash used to assign records to shards.

Spark has neither FNV nor wrapping 64-bit multiplication, and its expressions can only access individual bytes by
copying them. The hash is therefore a Java UDF, with performance comparable to Spark's built-in hashes.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from keyloom.functions.jvm_functions import JavaFunction
from keyloom.record import DEFAULT_SHARDS

# Standard 64-bit FNV parameters.
FNV_OFFSET_BASIS = 0xCBF29CE484222325
FNV_PRIME = 0x100000001B3

_fnv1a = JavaFunction(
    "Fnv1a",
    "bigint",
    f"""
    long state = {FNV_OFFSET_BASIS:#x}L;
    if (argument != null) {{
        for (byte next : (byte[]) argument) state = (state ^ (next & 255)) * {FNV_PRIME:#x}L;
    }}
    return Long.valueOf(state);
    """,
)


def key_hash(key: Column | str) -> Column:
    """Return the 64-bit hash of a key's UTF-8 bytes as a signed ``bigint``. Null keys hash as the empty string."""
    return _fnv1a((F.col(key) if isinstance(key, str) else key).cast("binary"))


def hash_sort_key(key: Column | str) -> Column:
    """Return a ``bigint`` with the same sort order as the key's unsigned hash."""
    return key_hash(key).bitwiseXOR(F.lit(-(2**63)))


def unsigned_remainder(value: Column, modulus: Column | int) -> Column:
    """Compute a ``bigint``, treated as unsigned, modulo an ``int``. The value is halved first to avoid overflow."""
    return (
        (F.shiftrightunsigned(value, 1) % modulus * 2 + value.bitwiseAND(1)) % modulus
    ).cast("int")


def shard_for_key(key: Column | str, num_shards: int = DEFAULT_SHARDS) -> Column:
    """Return the key's shard: its unsigned hash modulo ``num_shards``."""
    if num_shards < 1:
        raise ValueError(f"num_shards must be positive, not {num_shards}")
    if num_shards.bit_count() == 1:
        return key_hash(key).bitwiseAND(num_shards - 1).cast("int")
    return unsigned_remainder(key_hash(key), num_shards)


def get_shards_for_keys(keys: Sequence[str], num_shards: int) -> list[int]:
    """Compute :func:`shard_for_key` on the driver for a few keys, to prune files before any Spark job runs."""

    def update_hash(state: int, byte: int) -> int:
        return (state ^ byte) * FNV_PRIME % 2**64

    return [
        reduce(update_hash, key.encode(), FNV_OFFSET_BASIS) % num_shards for key in keys
    ]
