"""History analyses on small built histories where the answer is known."""

from __future__ import annotations

from yieldlake import schemas
from yieldlake.operators import history as H


def _snap(sid, run, pos, ticker, ftype, sector):
    return (sid, run, pos, "u", ticker, None, ftype, sector, None, 1, 1, None, None,
            None, None, None, None, None, None)


def test_fund_type_changes_follow_each_funds_own_runs(spark):
    rows = [
        _snap(1, "R1", 0, "AAA11", "tijolo", "galpões"),
        _snap(2, "R2", 0, "AAA11", "tijolo", "galpões"),
        _snap(3, "R3", 0, "AAA11", "híbrido", ""),          # reclassified
        _snap(4, "R1", 1, "BBB11", "papel", ""),
        _snap(5, "R3", 1, "BBB11", "papel", "recebíveis"),  # absent from R2; sector set in R3
        _snap(6, "R2", 2, "CCC11", "tijolo", "outros"),
        _snap(7, "R3", 2, "CCC11", "tijolo", "outros"),
        _snap(8, "R3", 5, "CCC11", "papel", ""),            # listed twice: least position counts
    ]
    s = spark.createDataFrame(rows, schemas.SNAPSHOTS)
    got = sorted(tuple(r) for r in H.fund_type_changes(s).collect())
    assert got == [
        ("AAA11", "R3", "R2", "tijolo", "galpões", "híbrido", ""),
        ("BBB11", "R3", "R1", "papel", "", "papel", "recebíveis"),
    ]
