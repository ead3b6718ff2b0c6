"""Jobs without a fixed result compared with brute-force versions written
row by row in pandas on the smallest tables (every operation crossed with
every month-end, no windows)."""

import datetime as dt
import os

import pandas as pd

from creditflow import jobs
from creditflow.plans.factoring import decompose_payments

AS_OF = dt.date(2025, 12, 31)


def _month_ends(start: dt.date, stop: dt.date):
    y, m = start.year, start.month
    while (y, m) <= (stop.year, stop.month):
        nxt = dt.date(y + (m == 12), m % 12 + 1, 1)
        yield nxt - dt.timedelta(days=1)
        y, m = nxt.year, nxt.month


def _local(ts):
    return None if pd.isna(ts) else (ts - pd.Timedelta(hours=5)).date()


def test_online_panel_against_brute_force(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    req = pd.read_parquet(f"{root}/requests.parquet")
    hdr = pd.read_parquet(f"{root}/payment_headers.parquet")
    dec = decompose_payments(spark.read.parquet(f"{root}/payments.parquet")).toPandas()
    live = req[req.status.isin(["disbursed", "finished"])]
    parents = set(live.parent_code.dropna())
    live = live[~live.code.isin(parents)]
    by_code = req.set_index("code")
    deals = pd.read_parquet(f"{root}/deals.parquet").dropna(subset=["auction_code", "disbursed_on"])
    crm = deals.groupby("auction_code").disbursed_on.min().to_dict()
    hdr["fin"] = hdr.status.str.strip().str.lower() == "finished"
    pays = dec.merge(hdr[["header_id", "request_id", "fin"]], on="header_id")
    expected = {}
    for r in live.itertuples():
        start = _local(r.disbursed_at)
        if start is None and isinstance(r.parent_code, str) and r.parent_code in by_code.index:
            start = _local(by_code.loc[r.parent_code].disbursed_at)
        if start is None:
            start = crm.get(r.code) or crm.get(r.parent_code)
        if start is None:
            start = _local(r.planned_disbursement_at)
        if start is None and isinstance(r.parent_code, str) and r.parent_code in by_code.index:
            start = _local(by_code.loc[r.parent_code].planned_disbursement_at)
        if start is None:
            continue
        mine = pays[(pays.request_id == r.request_id) & pays.paid_on.notna()]
        mine = mine[mine.paid_on >= start]
        closed_on = mine.paid_on.max() if (len(mine) and mine.fin.any()) else None
        stop = min(closed_on, AS_OF) if closed_on is not None else AS_OF
        financed = r.financing if pd.notna(r.financing) else r.financing_total
        for cut in _month_ends(start, stop):
            upto = mine[mine.paid_on <= cut]
            period = cut.year * 100 + cut.month
            cap = upto.capital.sum() if len(upto) else 0
            closed = (closed_on is not None and (closed_on.year, closed_on.month) == (cut.year, cut.month)) or (
                period >= 202405 and abs(float(financed) - float(cap)) < 1)
            if closed:
                balance = 0
            elif len(upto):
                last = upto.sort_values("paid_at").iloc[-1]
                balance = last.new_capital if pd.notna(last.new_capital) else financed
            else:
                balance = financed
            expected[(r.code, period)] = (round(float(upto.total_paid.sum()), 2), round(float(cap), 2),
                                          round(float(balance), 2))
    got = jobs.online_factoring_panel(spark, root).select(
        "code", "period", "total_paid", "capital_paid", "balance").collect()
    got = {(g.code, g.period): (round(float(g.total_paid), 2), round(float(g.capital_paid), 2),
                                round(float(g.balance), 2)) for g in got}
    assert set(got) == set(expected)
    diff = [k for k in got if got[k] != expected[k]]
    assert not diff, [(k, got[k], expected[k]) for k in diff[:5]]
