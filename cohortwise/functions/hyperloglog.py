"""Approximate distinct counts of 64-bit hashes, with one row per non-empty register.

Group by ``register``, take the maximum ``rank``, then aggregate with ``estimate`` (Flajolet et al.,
"HyperLogLog", 2007). The standard error is about 1%, and small counts are nearly exact.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

PRECISION = 14
NUM_REGISTERS = 1 << PRECISION

_BIAS_CORRECTION = 0.7213 / (1 + 1.079 / NUM_REGISTERS)
# Linear counting is more accurate when more than this fraction of the registers is empty.
_EMPTY_REGISTER_THRESHOLD = 0.05


def register(hash_value: Column) -> Column:
    """Return the register index, taken from the leading bits of the hash."""
    return F.shiftrightunsigned(hash_value, 64 - PRECISION)


def rank(hash_value: Column) -> Column:
    """Return one plus the number of trailing zeros in the bits after the register index."""
    sentinel_bit = 1 << 64 - PRECISION
    low_bits = hash_value.bitwiseAND(sentinel_bit - 1).bitwiseOR(sentinel_bit)
    return F.bit_count(low_bits.bitwiseXOR(low_bits - 1))


def estimate(max_rank: Column) -> Column:
    """Aggregate the non-empty registers into an approximate count of distinct hashes."""
    num_empty = NUM_REGISTERS - F.count("*")
    linear_estimate = -NUM_REGISTERS * F.log(num_empty / NUM_REGISTERS)
    hll_estimate = (
        _BIAS_CORRECTION * NUM_REGISTERS**2 / (F.sum(F.pow(0.5, max_rank)) + num_empty)
    )
    cardinality = F.when(
        num_empty > _EMPTY_REGISTER_THRESHOLD * NUM_REGISTERS, linear_estimate
    ).otherwise(hll_estimate)
    return F.round(cardinality).cast("bigint")
