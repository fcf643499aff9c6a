"""Finds the smallest sets of columns whose values identify a row.

A set of columns is a key exactly if no two different rows agree in all of it.  So a key has a
column outside of every set in which two rows agree.  ``minimal_keys`` starts with single
columns.  Each set that fails shows rows that agree, and their agreement rules out many other
sets untested; the next candidates are the smallest sets that none of the agreements found so
far contains.

Most sets fail already among few rows, so a large table's candidates are tried on a part of it
first.  Only those that pass there are tested on all rows.  A row whose values in some columns
are its own agrees with no other row in any larger set.  So a few sets of one or two columns,
the bases, are counted once, and each candidate needs only the rows that share the values of a
base within it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import (BinaryType, DateType, DecimalType, IntegralType, StringType,
                               TimestampType)

from stockledger.session import fresh_path

# Pairs of agreeing rows to look at for each set that fails; more of them save passes.
WITNESSES = 32
# About as many rows and as many values of each candidate are tried first.
TRIED_FIRST = 10_000
# Bits that tell which values of a base are shared.  With more shared values than bits, more
# rows than necessary are compared, at the same result.
MOST_SLOTS = 1 << 26
SLOTS_A_BITMAP = 1 << 15
MIX = np.uint64(0x9E3779B97F4A7C15)


def cell(field) -> Column:
    """A value as a 64-bit number, equal for equal values.

    Numbers and times never collide.  Two of n different texts do with a chance of n^2 / 2^65.
    """
    value = F.col(f"`{field.name}`")
    if isinstance(field.dataType, IntegralType):
        value = value.cast("long")
    elif isinstance(field.dataType, DateType):
        value = F.unix_date(value).cast("long")
    elif isinstance(field.dataType, StringType):
        value = value.cast("binary")
    elif not isinstance(field.dataType, (BinaryType, DecimalType, TimestampType)):
        value = value.cast("string")
    return F.xxhash64(value)


def distinct_rows(df: DataFrame) -> DataFrame:
    """The distinct rows as one number for each column, and a bit in ``nulls`` for each NULL."""
    fields = df.schema.fields
    nulls = sum((F.when(F.col(f"`{f.name}`").isNull(), F.lit(1 << i)).otherwise(F.lit(0))
                 for i, f in enumerate(fields)), F.lit(0)).cast("long")
    location = fresh_path(df.sparkSession, "distinct-rows")
    df.select(*[cell(f).alias(f"c{i}") for i, f in enumerate(fields)],
              nulls.alias("nulls")).distinct().write.parquet(location)
    return df.sparkSession.read.parquet(location)


def smallest_outside(agreements: set[int], columns: int) -> set[int]:
    """The minimal non-empty column sets, as bit masks, that no agreement contains."""
    everything = (1 << columns) - 1
    found = {1 << i for i in range(columns)}
    for agreed in sorted(agreements, key=int.bit_count, reverse=True):
        outside = [1 << i for i in range(columns) if (everything ^ agreed) >> i & 1]
        inside = {s for s in found if s & agreed == s}
        found -= inside
        grown = {s | column for s in inside for column in outside}
        found |= {g for g in grown if not any(s & g == s for s in found)}
    return found


def members(mask: int) -> list[int]:
    return [i for i in range(mask.bit_length()) if mask >> i & 1]


def combined(cells: list[np.ndarray], mask: int) -> np.ndarray:
    """One number for each row's values in a column set; the NULL bits are the last cell."""
    values = cells[-1] & np.uint64(mask)
    for i in members(mask):
        values = (values + cells[i]) * MIX
        values ^= values >> np.uint64(29)
    return values


def _cells(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [column.to_numpy(zero_copy_only=False).view(np.uint64) for column in batch.columns]


def values_of(rows: DataFrame, sets: list[int], part: int = 1,
              shared: dict[int, np.ndarray] | None = None) -> DataFrame:
    """Each row's value in each column set, as ``set_no``, ``value`` and ``row_no``.

    With ``part``, only one in so many rows and all rows of one in so many values.  With the
    ``shared`` values of bases, only rows that share the value of a base within the set.
    """
    everything = (1 << len(rows.columns) - 1) - 1
    bases = {mask: next((b for b in shared or {} if b & mask == b), None) for mask in sets}

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = _cells(batch)
            row_no = combined(cells, everything)
            near = {}
            for base in {b for b in bases.values() if b is not None}:
                slots = combined(cells, base) % np.uint64(8 * len(shared[base]))
                bits = shared[base][slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype("u1")
                near[base] = np.flatnonzero(bits & 1)
            found = []
            for mask in sets:
                values, own = combined(cells, mask), row_no
                if part > 1:
                    chosen = (values % np.uint64(part) == 0) | (own % np.uint64(part) == 0)
                    values, own = values[chosen], own[chosen]
                elif bases[mask] is not None:
                    values, own = values[near[bases[mask]]], own[near[bases[mask]]]
                found.append((values, own))
            values, own = (np.concatenate(part).view(np.int64) for part in zip(*found, strict=True))
            set_no = np.repeat(np.arange(len(sets), dtype=np.int32), [len(v) for v, _ in found])
            yield pa.RecordBatch.from_arrays([pa.array(set_no), pa.array(values), pa.array(own)],
                                             ["set_no", "value", "row_no"])

    return rows.mapInArrow(compute, "set_no int, value long, row_no long")


def agreements(rows: DataFrame, sets: list[int], part: int = 1,
               shared: dict[int, np.ndarray] | None = None) -> dict[int, set[int]]:
    """For each column set in which different rows agree, all that such rows agree in."""
    pairs = (values_of(rows, sets, part, shared).groupBy("set_no", "value")
             .agg(F.min("row_no").alias("low"), F.max("row_no").alias("high"))
             .where("low < high")
             .groupBy("set_no", F.pmod("value", F.lit(WITNESSES)))
             .agg(F.min(F.struct("low", "high")).alias("pair")).select("set_no", "pair.*").collect())
    if not pairs:
        return {}
    wanted = np.array(sorted({no for p in pairs for no in (p.low, p.high)}), np.int64)
    everything = (1 << len(rows.columns) - 1) - 1

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_no = combined(_cells(batch), everything).view(np.int64)
            yield batch.append_column("row_no", pa.array(row_no)).filter(
                pa.array(np.isin(row_no, wanted)))

    schema = ", ".join(f"{c} long" for c in [*rows.columns, "row_no"])
    found_rows = {row.row_no: row for row in rows.mapInArrow(look_up, schema).collect()}
    found: dict[int, set[int]] = {}
    for p in pairs:
        a, b = found_rows[p.low], found_rows[p.high]
        same = sum(1 << i for i in range(len(rows.columns) - 1)
                   if a[i] == b[i] and not (a.nulls ^ b.nulls) >> i & 1)
        # Else only the combined numbers are equal, not the values.
        if same & sets[p.set_no] == sets[p.set_no]:
            found.setdefault(sets[p.set_no], set()).add(same)
    return found


def choose_bases(rows: DataFrame, keys: list[int], part: int) -> list[int]:
    """Sets of one or two columns that spare most comparisons of the ``keys``, best first."""
    small = sorted({1 << i | 1 << j for key in keys
                    for i, j in [*combinations(members(key), 2), *((i, i) for i in members(key))]})
    # Of these values all rows are there, so it shows which of them are shared.
    whole = F.col("value").bitwiseAND(F.lit(part - 1)) == 0
    counts = values_of(rows, small, part).where(whole).groupBy("set_no", "value").agg(
        F.count(F.lit(1)).alias("n"))
    alone = {small[row.set_no]: row.alone for row in counts.groupBy("set_no").agg(
        (F.count_if(F.col("n") == 1) / F.sum("n")).alias("alone")).collect()}
    chosen: list[int] = []
    left = set(keys)
    while left:
        # Counting a base costs as much as testing one key on all rows.
        gains = {base: share * sum(base & key == base for key in left) - 1
                 for base, share in alone.items()}
        best = max(gains, key=gains.get, default=None)
        if best is None or gains[best] <= 0:
            break
        chosen.append(best)
        left = {key for key in left if best & key != best}
    return sorted(chosen, key=alone.get, reverse=True)


def shared_values(rows: DataFrame, bases: list[int], count: int) -> dict[int, np.ndarray]:
    """For each base, bits that are set for all values which several rows share."""
    slots = min(MOST_SLOTS, max(SLOTS_A_BITMAP, 1 << (8 * count).bit_length()))
    # The number is unsigned, so its remainder by a power of two is that of its last bits.
    slot = F.col("value").bitwiseAND(F.lit(slots - 1))
    bitmaps = (values_of(rows, bases).groupBy("set_no", "value")
               .agg(F.min("row_no").alias("low"), F.max("row_no").alias("high"))
               .where("low < high")
               .groupBy("set_no", F.shiftright(slot, 15).alias("place"))
               .agg(F.bitmap_construct_agg(slot.bitwiseAND(F.lit(SLOTS_A_BITMAP - 1)))
                    .alias("bits")).collect())
    found = {base: np.zeros(slots // 8, np.uint8) for base in bases}
    for row in bitmaps:
        start = row.place * SLOTS_A_BITMAP // 8
        found[bases[row.set_no]][start:start + SLOTS_A_BITMAP // 8] = np.frombuffer(
            row.bits, np.uint8)
    return found


def keys_of(rows: DataFrame, count: int) -> list[int]:
    """The minimal keys of distinct rows, as bit masks."""
    # A power of two, so that the last bits of a value tell its part.
    part, shared = 1 << max(0, (count // TRIED_FIRST).bit_length() - 1), None
    agreed: set[int] = set()
    unique: set[int] = set()
    while True:
        keys = sorted(smallest_outside(agreed, len(rows.columns) - 1))
        untested = [key for key in keys if key not in unique]
        if not untested:
            return keys
        failed = agreements(rows, untested, part) if part > 1 else {}
        if not failed:
            if part > 1 and shared is None:
                bases = choose_bases(rows, untested, part)
                shared = shared_values(rows, bases, count) if bases else {}
            failed = agreements(rows, untested, 1, shared)
            unique |= set(untested) - set(failed)
        agreed = agreed.union(*failed.values())


def minimal_keys(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Every minimal key of each table, with the distinct rows that are NULL in part of it.

    Repeated rows count once, and NULL equals NULL.  With at most one distinct row every single
    column is a key.  Columns hold plain values, not arrays or structs.
    """
    found = []
    for name, df in tables.items():
        rows = distinct_rows(df)
        nulls = rows.groupBy("nulls").count().collect()
        for key in keys_of(rows, sum(n for _, n in nulls)):
            found.append((name, ",".join(df.columns[i] for i in members(key)), key.bit_count(),
                          sum(n for bits, n in nulls if bits & key)))
    return spark.createDataFrame(
        found, "table_name string, key_columns string, column_count int, null_rows long")
