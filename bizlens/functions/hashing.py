"""Deterministic hashes of ids: stable splits, folds and seeded draws.

All are JVM expressions, so they stay inside whole-stage codegen and give the
same answer however the data is partitioned.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def le_bytes_hex(c: str | Column) -> Column:
    """Hex of a bigint's 8 bytes in little-endian two's complement order."""
    h = F.lpad(F.hex(_col(c).cast("bigint")), 16, "0")
    return F.concat(*[F.substring(h, 15 - 2 * i, 2) for i in range(8)])


def id_crc32(c: str | Column) -> Column:
    """CRC32 (as zlib computes it) of the id's 8 little-endian bytes, 0 .. 2^32-1."""
    return F.crc32(F.unhex(le_bytes_hex(c)))


def is_test_by_hash(c: str | Column, test_ratio: float) -> Column:
    """True for rows whose id hash falls in the lowest ``test_ratio`` of the
    32-bit range. Adding rows never moves an existing row to the other side."""
    return id_crc32(c) < F.lit(test_ratio * TWO_POW_32)


def hash_fold(c: str | Column, k: int) -> Column:
    """Fold number 0..k-1 from the id hash."""
    return (id_crc32(c) % F.lit(k)).cast("int")


def seeded_uniform(seed: int | str, *keys: str | Column) -> Column:
    """Uniform draw in [0, 1) from md5 of ``'<seed>:<key>...'``.

    The same expression can be written in other SQL engines
    (first 15 hex digits of md5 as an integer, divided by 2^60)."""
    parts = [F.lit(f"{seed}")]
    for k in keys:
        parts += [F.lit(":"), _col(k).cast("string")]
    digest = F.md5(F.concat(*parts))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("double") / F.lit(float(2 ** 60))
