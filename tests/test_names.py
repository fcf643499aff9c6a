"""Similar item names on made-up names, against a comparison of all pairs."""

import random

import pytest

from stockledger.operators.names import similar_item_names

SCHEMA = "sku string, product_name string"


def parts(name):
    return {name[i:i + 3] for i in range(max(1, len(name) - 2))}


def all_pairs(rows, threshold):
    named = [(sku, name, parts(" ".join(name.lower().split()))) for sku, name in rows
             if name and name.strip()]
    return {(a, b, name_a, name_b, len(x & y) / len(x | y))
            for a, name_a, x in named for b, name_b, y in named
            if a < b and len(x & y) / len(x | y) >= threshold}


@pytest.mark.parametrize("threshold", [0.3, 0.8, 1.0])
def test_pairs_equal_a_comparison_of_all_names(spark, threshold):
    rng = random.Random(3)
    words = ["olive", "oil", "crème", "茶茶", "tea", "a", "bolt", "10", "mm"]
    names = [" ".join(rng.choices(words, k=rng.randint(1, 5))) for _ in range(80)]
    names += [n.upper() + "  " for n in names[:10]] + ["x" * 300, "x" * 299 + "y", "ab", "AB",
                                                       None, "", " \t ", "b", "😀😀 tea", "😀😀 teas"]
    rows = [(f"S{i:03}", name) for i, name in enumerate(names)]
    got = similar_item_names(spark.createDataFrame(rows, SCHEMA), threshold).collect()
    assert len(got) == len(set(got))
    assert {tuple(r) for r in got} == all_pairs(rows, threshold)


def test_no_items_and_wrong_thresholds(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert similar_item_names(none, 0.8).count() == 0
    with pytest.raises(ValueError):
        similar_item_names(none, 0)
