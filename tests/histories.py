"""Small built histories: snapshots and payouts from short rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from yieldlake import schemas

RUNS = [f"2020-0{m}-10T08:00:00" for m in range(1, 7)]
BASE = {"position": 0, "url": "u", "fund_type": "papel", "sector": "", "shares": 1, "holders": 1, "price": 10.0}


def snapshots(spark, *rows):
    names = schemas.SNAPSHOTS.fieldNames()
    filled = [{**BASE, "snapshot_id": i, **row} for i, row in enumerate(rows, 1)]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in filled], schemas.SNAPSHOTS)


def payouts(spark, *rows):
    """Rows of (snapshot, date, amount), their price being 10."""
    return spark.createDataFrame([(s, i, d, 10.0, Decimal(a)) for i, (s, d, a) in enumerate(rows)], schemas.PAYOUTS)


def day(month: int, number: int = 5) -> dt.date:
    return dt.date(2020, month, number)


def found(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns or df.columns).collect()), key=repr)
