"""Properties of the silver and gold layers over generated transactions."""

from __future__ import annotations

import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from vaultline.plans import gold
from vaultline.plans.silver import cleanse
from vaultline.schema import BRONZE_SCHEMA, CONTRACT_COLUMNS

# Made-up field values for the test, with the kinds of dirt landing files carry.
_TEXT = st.sampled_from(["", " ", "asia 2", "Europe", "europe1", "12", "　africa", "UNKNOWN", None])
_NUMBER = st.sampled_from(["1.005", "-0.004", "none", "7e2", "12_345", "NaN", "1,5", " 40 ", "100.004", None])
_TYPE = st.sampled_from(["sale", " SALE", "purchase", "Scam", "sale ", None])
_WALLET = st.sampled_from(["0xabc", " 0xabc", "0xABC", None, "0xdef"])
_ROW = st.tuples(
    st.one_of(st.none(), st.integers(1704067200, 1735689599)),
    _WALLET,
    _NUMBER,
    _TYPE,
    _TEXT,
    _NUMBER,
)


def _plain(rows):
    """Rows as sortable tuples; NaN as a marker, since NaN never equals itself."""
    return sorted((tuple("nan" if v != v else v for v in r) for r in rows), key=str)


def _bronze(spark, rows):
    full = []
    for ts, receiver, amount, kind, region, risk in rows:
        values = {c: None for c in CONTRACT_COLUMNS}
        values.update(
            timestamp=ts, receiving_address=receiver, amount=amount, transaction_type=kind,
            location_region=region, risk_score=risk,
        )
        full.append(tuple(values[c] for c in CONTRACT_COLUMNS))
    return spark.createDataFrame(full, BRONZE_SCHEMA)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(_ROW, min_size=0, max_size=40), seed=st.integers(0, 1000))
def test_silver_and_gold_laws(spark, rows, seed):
    bronze = _bronze(spark, rows)
    silver = cleanse(bronze)
    # Silver keeps every row.
    assert silver.count() == len(rows)
    # Region counts add up to the rows with a region.
    regions = gold.risk_by_region(silver).collect()
    assert sum(r.total_transactions for r in regions) == silver.where(F.col("location_region").isNotNull()).count()
    assert [r.position for r in regions] == list(range(1, len(regions) + 1))
    # Results do not depend on row order.
    shuffled = rows[:]
    random.Random(seed).shuffle(shuffled)
    again = cleanse(_bronze(spark, shuffled))
    assert _plain(gold.risk_by_region(again).collect()) == _plain(regions)
    top = gold.top_latest_sales(silver).collect()
    assert _plain(gold.top_latest_sales(again).collect()) == _plain(top)
    assert len(top) <= 3
