"""Key discovery against a search through all column sets."""

import random
from itertools import combinations

from stockledger.operators import keys
from stockledger.operators.keys import minimal_keys, smallest_outside
from stockledger.plans import checks
from tests.helpers import duck


def keys_by_search(rows, columns):
    rows = set(rows)
    found = []
    for size in range(1, len(columns) + 1):
        for chosen in combinations(range(len(columns)), size):
            if any(set(key) <= set(chosen) for key in found):
                continue
            if len({tuple(row[i] for i in chosen) for row in rows}) == len(rows):
                found.append(chosen)
    return {(",".join(columns[i] for i in key), len(key),
             sum(any(row[i] is None for i in key) for row in rows)) for key in found}


def test_keys_equal_a_search_through_all_column_sets(spark):
    columns = ["a", "b", "c", "d", "e"]
    rng = random.Random(5)
    tables = {f"t{n}": [tuple(rng.choice([None, "", "x", "y" * 40, "y" * 39, "="][:kinds])
                              for _ in columns) for _ in range(size)]
              for n, (size, kinds) in enumerate([(0, 2), (1, 3), (2, 2), (6, 3), (12, 4),
                                                 (25, 6), (40, 6), (60, 5)])}
    tables["repeated"] = [("x", None, "y", "", "x")] * 4
    frames = {name: spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns))
              for name, rows in tables.items()}
    got = minimal_keys(spark, frames).collect()
    assert len(got) == len(set(got))
    for name, rows in tables.items():
        assert {tuple(r)[1:] for r in got if r.table_name == name} == \
            keys_by_search(rows, columns), name


def test_large_tables_are_tried_in_part_and_compared_where_values_are_shared(spark, monkeypatch):
    monkeypatch.setattr(keys, "TRIED_FIRST", 40)
    columns = ["a", "b", "c", "d", "e"]
    rng = random.Random(3)
    # One row in ten repeats the first column of the row before it.
    rows = [(str(i - (i % 10 == 1)), rng.choice([None, "x", "y"]), str(i % 300), "uv"[i % 2],
             rng.choice([None, *"0123456789"])) for i in range(600)]
    compared = []
    values_of = keys.values_of

    def counted(rows, sets, part=1, shared=None):
        found = values_of(rows, sets, part, shared)
        if shared:
            compared.append(found.count() / len(sets))
        return found

    monkeypatch.setattr(keys, "values_of", counted)
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns))
    got = minimal_keys(spark, {"t": df}).collect()
    assert {tuple(r)[1:] for r in got} == keys_by_search(rows, columns)
    assert compared and max(compared) < len(rows)


def test_candidates_avoid_every_agreement():
    assert smallest_outside(set(), 3) == {0b001, 0b010, 0b100}
    assert smallest_outside({0b011}, 3) == {0b100}
    assert smallest_outside({0b011, 0b110}, 3) == {0b101}


def test_found_keys_are_unique_in_the_tables(spark, small_dir):
    con = duck(small_dir)

    def count(rows):
        return con.sql(f"SELECT count(*) FROM ({rows})").fetchall()[0][0]

    found = checks.discover_keys_job(spark, small_dir).collect()
    assert len({r.table_name for r in found}) == 6
    for r in found:
        assert count(f"SELECT DISTINCT {r.key_columns} FROM {r.table_name}") == \
            count(f"SELECT DISTINCT * FROM {r.table_name}")
