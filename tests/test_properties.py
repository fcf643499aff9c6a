"""Property tests: the numeric-text rule against a plain reading of it, and the contract split."""

import re
from decimal import ROUND_HALF_UP, Context, Decimal, InvalidOperation

from hypothesis import given, settings, strategies as st

from stockledger import schemas
from stockledger.functions.numeric import safe_to_decimal
from stockledger.operators.quality import label_contract

NUMBER = re.compile(r"-?([0-9]+\.?[0-9]*|\.[0-9]+)")


def expected(text):
    """The rule read literally: keep ASCII digits, minus and dot, then parse strictly."""
    if text is None:
        return None
    kept = "".join(ch for ch in text if ch in "0123456789.-")
    if not NUMBER.fullmatch(kept):
        return None
    try:
        value = Decimal(kept).quantize(Decimal("1e-10"), rounding=ROUND_HALF_UP,
                                       context=Context(prec=80))
    except InvalidOperation:
        return None
    return value if value.copy_abs() < 10 ** 28 else None


TEXT = st.one_of(
    st.none(),
    st.text(alphabet="0123456789.-+,$ ()eE%−١abc", max_size=14),
    st.from_regex(r"-?[0-9]{0,30}(\.[0-9]{0,12})?", fullmatch=True),
)


@settings(max_examples=40, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=40))
def test_safe_to_decimal_matches_literal_reading(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(safe_to_decimal("s")).collect()]
    for text, value in zip(texts, got):
        want = expected(text)
        assert (value is None and want is None) or value == want, repr(text)


ROW = st.tuples(
    st.one_of(st.none(), st.sampled_from(["T1", "T2", ""])),
    st.one_of(st.none(), st.just("I1")),
    st.one_of(st.none(), st.sampled_from(["", " ", "0001"])),
    st.one_of(st.none(), st.just("S")),
    st.one_of(st.none(), st.integers(-2**31, 2**31 - 1)),
    st.one_of(st.none(), st.decimals(min_value=-99999999, max_value=99999999, places=2,
                                     allow_nan=False)))


@settings(max_examples=25, deadline=None)
@given(st.lists(ROW, max_size=30))
def test_valid_plus_rejected_is_the_batch(spark, rows):
    import datetime as dt
    full = [(t, i, u, s, None, q, p, dt.datetime(2024, 1, 1), "IN", None, None, 1,
             dt.datetime(2024, 1, 2)) for t, i, u, s, q, p in rows]
    df = label_contract(spark.createDataFrame(full, schemas.TXN_FEED))
    out = df.collect()
    assert len(out) == len(rows)
    for r in out:
        assert r.is_valid == (len(r.broken_rules) == 0)
        overflow = (r.quantity is not None and r.unit_price is not None
                    and abs(Decimal(r.quantity) * r.unit_price) > Decimal("9999999999.99"))
        assert ("total_value_overflow" in r.broken_rules) == overflow
        assert (r.total_value is None) == (r.quantity is None or r.unit_price is None or overflow)


SIDE = st.lists(st.tuples(st.sampled_from(["1", "2", "3", None]),
                          st.sampled_from(["a", "b", None]), st.sampled_from([1, 2, None])),
                max_size=12)


@settings(max_examples=25, deadline=None)
@given(SIDE, SIDE)
def test_reconcile_matches_set_comparison(spark, left, right):
    from stockledger.operators.reconcile import reconcile

    schema = "id string, a string, b int"
    got = {r.id: (r.status, list(r.changed_columns)) for r in reconcile(
        spark.createDataFrame(left, schema), spark.createDataFrame(right, schema), "id",
        ["a", "b"]).collect()}
    want = {}
    for key in {r[0] for r in left + right if r[0] is not None}:
        src = {r[1:] for r in left if r[0] == key}
        tgt = {r[1:] for r in right if r[0] == key}
        if not tgt:
            want[key] = ("added", [])
        elif not src:
            want[key] = ("removed", [])
        elif src == tgt:
            want[key] = ("unchanged", [])
        else:
            cols = [c for i, c in enumerate(["a", "b"])
                    if {t[i] for t in src} != {t[i] for t in tgt}]
            want[key] = ("changed", cols)
    assert got == want
