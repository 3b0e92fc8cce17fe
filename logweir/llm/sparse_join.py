"""Join a corpus to a lookup table that few of its rows match, without shuffling the unmatched rows.

A table too large to broadcast is summarised in a blocked Bloom filter, which sets a few bits of one 64-bit cell per
key. The filter is itself a DataFrame, sized to fit within the broadcast limit. Only the rows that pass the filter are
shuffled for the exact join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.functions.columns import quote_identifier
from logweir.llm.frames import temp_column_name
from logweir.operators.lookup import get_broadcast_limit, fits_broadcast

BYTES_PER_CELL = 32
BITS_PER_KEY = 4
# Above this load the false positive rate exceeds 25%, so the filter is not worth the extra scan.
MAX_KEYS_PER_CELL = 20

_KEEPS_UNMATCHED = {"inner": False, "left_semi": False, "left": True, "left_anti": True}


def join_sparse(
    df: DataFrame, lookup_df: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Return the same result as ``df.join(lookup_df, join_key, how)`` for an inner, left, left_semi or left_anti join.

    Null keys never match. ``lookup_df`` is read several times, so it should be materialised. ``join_key`` must have
    the same type on both sides.
    """
    if how not in _KEEPS_UNMATCHED:
        raise ValueError(
            f"a sparse join is one of {', '.join(_KEEPS_UNMATCHED)}, not {how}"
        )
    if df.schema[join_key].dataType != lookup_df.schema[join_key].dataType:
        raise TypeError(f"{join_key} must have the same type on both sides")
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), join_key, how)
    num_cells = get_broadcast_limit(df.sparkSession) // BYTES_PER_CELL
    if lookup_df.count() > MAX_KEYS_PER_CELL * num_cells:
        return df.join(lookup_df, join_key, how)

    cell_col = temp_column_name()
    bits_col = temp_column_name()
    key_cell, key_mask = _bloom_cell_and_mask(join_key, num_cells)
    bloom_df = lookup_df.groupBy(key_cell.alias(cell_col)).agg(
        F.bit_or(key_mask).alias(bits_col)
    )
    probed_df = df.join(F.broadcast(bloom_df), key_cell == F.col(cell_col), "left")
    might_match = F.col(bits_col).bitwiseAND(key_mask).eqNullSafe(key_mask)
    joined_df = (
        probed_df.where(might_match)
        .drop(cell_col, bits_col)
        .join(lookup_df, join_key, how)
    )
    if _KEEPS_UNMATCHED[how]:
        return joined_df.unionByName(
            probed_df.where(~might_match).drop(cell_col, bits_col),
            allowMissingColumns=True,
        )
    return joined_df


def _bloom_cell_and_mask(join_key: str, num_cells: int) -> tuple[Column, Column]:
    """Return the key's Bloom filter cell index and bit mask.

    Each of the hash's lowest 6-bit fields selects one mask bit, and the remaining bits select the cell.
    """
    hash_sql = f"xxhash64({quote_identifier(join_key)})"
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright({hash_sql}, {6 * n}) & 63))"
        for n in range(BITS_PER_KEY)
    )
    return F.expr(
        f"shiftrightunsigned({hash_sql}, {6 * BITS_PER_KEY}) % {num_cells}"
    ), F.expr(mask_sql)
