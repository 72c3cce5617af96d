"""Order keys for first/last and seeded picks inside a group.

Keys are structs compared field by field, which keeps ties exact: first by the
row's time offset inside its bucket, then by trade id.  ``min_by``/``max_by`` on a
struct key plan an aggregate with a partial step before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Seeded pick: a row's rank is a hash of its id computed with exact integer
# arithmetic modulo the Mersenne prime 2^31 - 1, so no product overflows a long.
_PRIME = 2147483647
_MIX_A = 1103515245
_MIX_B = 48271
# One round favours the middle of several consecutive ids at one time; two pick evenly.
_ROUNDS = 2


def time_id_key(offset_micros: Column, trade_id: Column) -> Column:
    """Order rows by (offset inside the bucket, trade id)."""
    return F.struct(offset_micros.alias("t"), trade_id.alias("id"))


def seeded_rank(trade_id: Column, offset_micros: Column, seed: int) -> Column:
    """A pseudo-random rank in [0, 2^31 - 1) of a row, from its trade id and time offset, fixed for a seed."""
    p = F.lit(_PRIME)
    k = F.pmod(F.pmod(trade_id, p) * F.lit(_MIX_A) + F.pmod(offset_micros, p) + F.lit(seed % _PRIME), p)
    for _ in range(_ROUNDS):
        k = F.pmod(F.pmod(k * k, p) * F.lit(_MIX_B) + k, p)
    return k


def pick_key(trade_id: Column, offset_micros: Column, seed: int) -> Column:
    """Seeded rank, ties broken by trade id.

    Rows left tied share trade id and time; in a tick table those are copies.
    """
    return F.struct(seeded_rank(trade_id, offset_micros, seed).alias("r"), trade_id.alias("id"))


def seeded_rank_sql(trade_id_sql: str, offset_sql: str, seed: int) -> str:
    """The same rank as a portable SQL expression (used by reference SQL in tests)."""
    p = _PRIME
    k = f"(((({trade_id_sql} % {p} + {p}) % {p}) * {_MIX_A} + (({offset_sql}) % {p}) + {seed % p}) % {p})"
    for _ in range(_ROUNDS):
        k = f"((({k} * {k} % {p}) * {_MIX_B} + {k}) % {p})"
    return k
