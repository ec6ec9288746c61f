"""Views over the full summary against a pandas computation over the same summary rows."""

from __future__ import annotations

import math

import pandas as pd
import pytest

from payfold.plans import dashboard as D
from payfold.plans.inputs import load_inputs
from payfold.plans.summary import build_summary
from payfold.schemas import SUMMARY_FACETS


@pytest.fixture(scope="module")
def setup(spark, data_root):
    root = f"{data_root}/odd"
    pdf = build_summary(load_inputs(spark, root)).toPandas()
    for c in ("ctc", "ctc_usd", "fixed_pay", "total_pay"):
        pdf[c] = pdf[c].astype(float)
    return root, pdf


def close(a, b):
    if a is None or b is None or (isinstance(a, float) and math.isnan(a)):
        return (a is None or math.isnan(a)) and (b is None or (isinstance(b, float) and math.isnan(b)))
    return abs(a - b) <= 1e-6 * max(1.0, abs(b))


def test_kpis_inside_default_range(spark, setup):
    root, pdf = setup
    got = {r.period: r for r in D.summary_kpi_report(spark, root).collect()}
    exp_all = pdf["experience"].fillna(0)
    for period, g in pdf.groupby("period"):
        top = g["experience"].max()
        hi = 0 if pd.isna(top) else int(top)
        kept = g[exp_all[g.index].between(0, hi)]
        if kept.empty:
            assert period not in got
            continue
        r = got[period]
        usd = kept["ctc_usd"].dropna()
        assert r.rows == len(kept)
        assert close(r.sum_usd, float(usd.sum()))
        assert close(r.median_usd, float(usd.median()) if len(usd) else None)
        assert close(r.sum_total, float(kept["total_pay"].fillna(0).sum()))


def test_facet_lists(spark, setup):
    root, pdf = setup
    got = {(r.period, r.facet, r.value): r.position
           for r in D.summary_facet_values(spark, root).collect()}
    expected = {}
    for period, g in pdf.groupby("period"):
        for f in SUMMARY_FACETS:
            vals = sorted({str(v) for v in g[f].dropna()})
            for i, v in enumerate(vals, 1):
                expected[(period, f, v)] = i
    assert got == expected


def test_chart_series(spark, setup):
    root, pdf = setup
    got = {(r.period, r.source): r.avg_ctc for r in D.summary_avg_ctc_by_source(spark, root).collect()}
    exp = pdf.groupby(["period", "source"])["ctc"].mean()
    assert set(got) == set(exp.index)
    assert all(close(got[k], None if pd.isna(v) else float(v)) for k, v in exp.items())
    got = {(r.period, r.currency): r.avg_usd
           for r in D.summary_avg_usd_by_currency(spark, root).collect()}
    exp = pdf.dropna(subset=["currency"]).groupby(["period", "currency"])["ctc_usd"].mean()
    assert set(got) == set(exp.index)
    assert all(close(got[k], None if pd.isna(v) else float(v)) for k, v in exp.items())
    got = {(r.period, r.country): r.avg_ctc
           for r in D.summary_avg_ctc_by_country(spark, root).collect()}
    exp = pdf.dropna(subset=["country"]).groupby(["period", "country"])["ctc"].mean()
    assert set(got) == set(exp.index)
