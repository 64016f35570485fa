"""The one-hash visitor bitmap position.

A user's position is a base-61 polynomial hash of the decimal text of its id,
reduced modulo the bitmap size B after every step: start at 0 and, for each
character c (a leading '-' for negative ids), h = (h * 61 + code(c)) mod B.
B must be a power of two, so reducing at every step equals the 64-bit
wrap-and-mask form; keeping h below B also keeps h * 61 far from overflow.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Factor of the polynomial hash and the default bitmap size (2^29 bits).
HASH_FACTOR = 61
DEFAULT_BITS = 1 << 29


def check_bits(bits: int) -> int:
    if bits <= 0 or bits & (bits - 1) or bits > (1 << 56):
        raise ValueError("bitmap size must be a power of two no larger than 2^56")
    return bits


def visitor_offset(user_id: Column, bits: int = DEFAULT_BITS) -> Column:
    """Bitmap position in [0, bits) of a BIGINT user id."""
    bits = check_bits(bits)
    chars = F.split(user_id.cast("string"), "")
    return F.aggregate(
        chars, F.lit(0).cast("bigint"),
        lambda h, c: F.pmod(h * HASH_FACTOR + F.ascii(c).cast("bigint"), F.lit(bits)))
