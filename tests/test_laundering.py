"""Loops of payments and closeness to scams against direct computations. All transactions here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import duckdb
import numpy as np
import pytest

from helpers import arrow_rows, df_rows, same_rows
from vaultline import jobs
from vaultline import jobs_sql as SQL
from vaultline.operators.crowded import crowded_keys, dealt_out, repeated

START = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
SCHEMA = "timestamp timestamp, sending_address string, receiving_address string, transaction_type string"


def payments(spark, rows):
    """Payments from (hour, sender, receiver[, type])."""
    return spark.createDataFrame([(None if r[0] is None else START + dt.timedelta(hours=r[0]), *r[1:3], r[3] if len(r) > 3 else "SALE") for r in rows], SCHEMA)


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "odd"])
def test_loops_equal_their_sql(spark, data_root, size):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW txn_landing AS SELECT * FROM read_parquet('{data_root}/{size}/txn_landing.parquet')")
    assert same_rows(df_rows(jobs.money_loops(spark, f"{data_root}/{size}")), arrow_rows(con.sql(SQL.MONEY_LOOPS_SQL).to_arrow_table()))


def loops_of(rows):
    """Every loop, by walking all series of payments."""
    found = {}

    def walk(wallets, holder, first, last):
        for hour, payer, payee, *_ in moves:
            if payer == holder and hour > last and hour <= first + 168:
                if payee == wallets[0] and len(wallets) >= 2 and len(wallets) < 5:
                    loop = (*wallets, holder)
                    found[loop] = min(found.get(loop, hour), hour)
                if payee not in wallets and payee != holder and len(wallets) < 4:
                    walk((*wallets, holder), payee, first, hour)

    moves = {r for r in rows if r[0] is not None and r[1] and r[2] and r[1] != r[2]}
    for hour, payer, payee, *_ in moves:
        walk((payer,), payee, hour, hour)
    return found


def exposures_of(rows):
    """The exact exposures, from one system of equations."""
    sides = [(a, b, kind) for _, s, r, kind in rows for a, b in ([(s, r)] if s == r else [(s, r), (r, s)]) if a]
    names = sorted({a for a, _, _ in sides})
    own = np.array([np.mean([k in ("SCAM", "PHISHING") for a, _, k in sides if a == n]) for n in names])
    matrix, right = np.eye(len(names)), own.copy()
    for i, name in enumerate(names):
        others = [names.index(b) for a, b, _ in sides if a == name and b]
        if others:
            right[i] /= 2
            for j in others:
                matrix[i, j] -= 0.5 / len(others)
    return dict(zip(names, zip(own, np.linalg.solve(matrix, right)), strict=True))


def test_rows_of_a_crowded_key_are_dealt_out(spark):
    left = spark.range(5000).selectExpr("if(id % 3 = 0, 'hot', concat('k', id)) as key", "id")
    right = spark.createDataFrame([("hot", 1), ("hot", 2), ("k1", 3), (None, 4)], "key string, value int")
    crowded = crowded_keys(left, ["key"], slices=10, least=100)
    assert [(r.key, r.parts) for r in crowded.collect()] == [("hot", 4)]
    joined = dealt_out(left, crowded).join(repeated(right, crowded), ["key", "part"])
    assert joined.select("part").where("key = 'hot'").distinct().count() == 4
    assert same_rows(df_rows(joined.select("key", "id", "value")), df_rows(left.join(right, "key").select("key", "id", "value")))
