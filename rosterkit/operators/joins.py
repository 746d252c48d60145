"""Join helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DecimalType,
    MapType,
    StringType,
    StructType,
)

from rosterkit.functions.text import column

# Largest side that is broadcast to every executor: rows, and bytes of data.
DEFAULT_BROADCAST_ROWS = 200_000
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
# Spark gives tables that it knows nothing about a size beyond any real one.
NO_ESTIMATE = 1 << 60


def _value_bytes(name: str, kind: DataType) -> Column:
    if isinstance(kind, (StringType, BinaryType)):
        return F.coalesce(F.octet_length(column(name)), F.lit(0))
    if isinstance(kind, (ArrayType, MapType, StructType)):
        return F.coalesce(F.octet_length(F.to_json(F.struct(column(name)))), F.lit(0))
    return F.lit(16 if isinstance(kind, DecimalType) else 8)


def _row_bytes(df: DataFrame) -> Column:
    """Bytes of one row's values: text by length, nested values by their JSON
    length, and 8 bytes (16 for decimals) for every other value."""
    parts = [_value_bytes(f.name, f.dataType) for f in df.schema.fields]
    return reduce(lambda a, b: a + b, parts, F.lit(0))


def estimated_bytes(df: DataFrame) -> int:
    """Spark's own estimate of the size of ``df``, from its plan; runs no job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(
    df: DataFrame,
    max_rows: int | None = DEFAULT_BROADCAST_ROWS,
    max_bytes: int = DEFAULT_BROADCAST_BYTES,
) -> bool:
    """True when ``df`` has at most ``max_rows`` rows holding at most ``max_bytes``.

    A table whose plan is estimated above ``max_bytes`` is turned down without
    a job. Only a small one, or one made in the session and so without an
    estimate, is counted, whole, by one aggregation that every
    task combines before it sends anything. Pass the table as it was read, not
    an aggregate that would be computed twice. ``max_rows=None`` or ``0`` turns
    broadcasting off.
    """
    if not max_rows or max_bytes < estimated_bytes(df) < NO_ESTIMATE:
        return False
    found = df.agg(
        F.count(F.lit(1)).alias("rows"), F.sum(_row_bytes(df)).alias("bytes")
    ).first()
    return found["rows"] <= max_rows and (found["bytes"] or 0) <= max_bytes


def maybe_broadcast(df: DataFrame, max_rows: int | None = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it passes :func:`fits_broadcast`, else unchanged."""
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


def prefixed(df: DataFrame, prefix: str, names: Sequence[str] | None = None) -> DataFrame:
    """Rename ``names`` (all columns by default) of ``df`` to ``prefix + name``."""
    names = df.columns if names is None else names
    return df.withColumnsRenamed({n: prefix + n for n in names})


def keys_equal(left_keys: Sequence[str], right_keys: Sequence[str], null_safe: bool) -> Column:
    """Equality of key columns named uniquely across both join sides.

    With ``null_safe`` a null equals a null; otherwise a null matches nothing.
    """
    pairs = [
        column(ln).eqNullSafe(column(rn)) if null_safe else column(ln) == column(rn)
        for ln, rn in zip(left_keys, right_keys, strict=True)
    ]
    return reduce(lambda a, b: a & b, pairs)


def rows_without_partner(
    df: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    *,
    null_safe: bool = False,
    broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS,
    small: bool | None = None,
) -> DataFrame:
    """Rows of ``df`` whose ``keys`` equal those of no row of ``other``.

    ``other`` is reduced to its distinct keys before it is shuffled, so copies
    of one row, however many, cost one row per task. When ``df`` is small
    enough to broadcast, ``other`` is not shuffled at all: its rows are
    semi-joined against the broadcast keys of ``df``, which leaves at most one
    row per key of ``df`` to deduplicate. ``small`` passes on a size check
    already made for ``df``, so it is not counted again.

    Where nulls are equal, the keys are compared as one struct, whose null
    fields equal each other. The distinct structs then lie where the join
    needs them and are not shuffled a second time.
    """
    tag = "__other_"
    tagged = [tag + k for k in keys]
    if small is None:
        small = fits_broadcast(df, broadcast_rows)
    if small:
        wanted = prefixed(df.select(*select_columns(keys)).distinct(), tag)
        found = (
            other.select(*select_columns(keys))
            .join(F.broadcast(wanted), keys_equal(keys, tagged, null_safe), "left_semi")
            .distinct()
        )
        found = F.broadcast(prefixed(found, tag))
    elif null_safe:
        whole = F.struct(*select_columns(keys))
        return df.join(other.select(whole.alias(tag)).distinct(), whole == F.col(tag), "left_anti")
    else:
        found = prefixed(other.select(*select_columns(keys)).distinct(), tag)
    return df.join(found, keys_equal(keys, tagged, null_safe), "left_anti")


# Bits per row of a filter, the most bits of one, and the longs of 64 bits in each of its rows.
FILTER_BITS, MOST_FILTER_BITS, FILTER_LONGS = 16, 1 << 29, 512
BLOCK, BITS = "__block", "__bits"


def by_possible_partner(
    df: DataFrame, other: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """``df`` in two parts: rows that may equal a row of ``other`` in ``keys``, and all others.

    No row of the second part has a partner, whether nulls are equal or not, so
    a join need not shuffle it. ``other`` marks the hashes of its keys in a
    bitmap of 16 bits a row and 64 MB at most, which is broadcast. A key marks
    four bits of one word, so fewer than one row in a hundred without a partner
    stands in the first part too; it is more if ``other`` has over 33 million rows.
    """
    if any(df.schema[k].dataType != other.schema[k].dataType for k in keys):
        return df, df.limit(0)
    rows = other.count()
    size = min(max(1 << (rows * FILTER_BITS).bit_length(), 64 * FILTER_LONGS), MOST_FILTER_BITS)
    hashed = F.xxhash64(*select_columns(keys))
    slot = F.pmod(hashed, F.lit(size))
    word = F.shiftright(slot, 6)
    bit = slot.bitwiseAND(F.lit(63)).cast("int")
    # The slot takes 29 bits of the hash at most; the other three marks come from those above.
    places = [bit, *(F.shiftright(hashed, n).bitwiseAND(F.lit(63)).cast("int") for n in (40, 46, 52))]
    marks = reduce(
        lambda a, b: a.bitwiseOR(b), (F.call_function("shiftleft", F.lit(1).cast("long"), p) for p in places)
    )
    # Every word is present, so that its place in the sorted list is known.
    empty = df.sparkSession.range(size // 64).select(F.col("id").alias("word"), F.lit(0).cast("long").alias("bits"))
    marked = other.select(word.alias("word"), marks.alias("bits"))
    blocks = (
        marked.unionByName(empty)
        .groupBy("word")
        .agg(F.bit_or("bits").alias("bits"))
        .groupBy(F.floor(F.col("word") / FILTER_LONGS).alias(BLOCK))
        .agg(F.sort_array(F.collect_list(F.struct("word", "bits")))["bits"].alias(BITS))
    )
    place = F.pmod(word, F.lit(FILTER_LONGS)).cast("int")
    bits = F.get(BITS, place)
    # Most rows without a partner fail at the first mark.
    all_marked = (F.getbit(bits, bit) == 1) & (bits.bitwiseAND(marks) == marks)
    met = (F.shiftright(slot, 15) == F.col(BLOCK)) & all_marked
    return df.join(F.broadcast(blocks), met, "left_semi"), df.join(F.broadcast(blocks), met, "left_anti")


def select_columns(names: Sequence[str]) -> list[Column]:
    return [column(n) for n in names]
