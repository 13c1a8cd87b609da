"""Row content hashes that are deterministic across runs, retries and partitionings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from samefirm.functions.text import ColumnOrName

DRAW_BITS = 60


def fingerprint(*columns: ColumnOrName) -> Column:
    """Return a 128-bit digest of the column names and values, for use as a surrogate join key."""
    return F.unhex(F.substring(F.sha2(F.to_json(F.struct(*columns)), 256), 1, 32))


def random_draw(seed: int, *key: ColumnOrName) -> Column:
    """Return a uniform integer in ``[0, 2 ** DRAW_BITS)`` determined only by the seed and key."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key), 64 - DRAW_BITS)
