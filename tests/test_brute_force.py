"""Jobs without reference SQL, checked against direct pandas computations."""

import os

import numpy as np
import pandas as pd

from ledgerflow.plans import quality


def test_approx_profiles_within_tolerance(spark, small_dir):
    raw = pd.read_parquet(os.path.join(small_dir, "opportunity_records.parquet"))
    distinct = {r.column_name: r for r in quality.approx_distinct_profile(spark, small_dir).collect()}
    for col in ["opportunity_id", "customer", "stage", "notes"]:
        exact = raw[col].dropna().nunique()
        assert abs(distinct[col].approx_distinct - exact) <= 0.05 * exact + 1
        assert distinct[col].n == len(raw)
    fences = {r.column_name: r for r in quality.approx_outliers_iqr(spark, small_dir).collect()}
    for col in ["amount", "probability", "actual_revenue"]:
        v = np.sort(raw[col].astype(float).dropna().to_numpy())
        n = len(v)
        r = fences[col]
        for q, p in ((r.q1, 0.25), (r.q3, 0.75)):
            ranks = np.nonzero(v == q)[0]
            assert len(ranks) and min(abs(ranks - p * (n - 1))) <= 0.01 * n + 1
        assert r.outlier_count == int(((v < r.lower) | (v > r.upper)).sum())
