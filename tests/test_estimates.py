"""Estimating and sampling jobs meet their stated bounds, checked against
exact answers computed here."""

import math
import os

from pyspark.sql import functions as F

from tests.conftest import data_root
from tidepool.plans import reports, words
from tidepool.plans.inputs import structured_reports

TABLES = os.path.join(data_root(), "sf0.01")
ODD = os.path.join(data_root(), "odd")


def test_approx_distinct_within_ten_percent(spark):
    for tables in (TABLES, ODD):
        est = {r.window_start: (r.tokens, r.approx_distinct) for r in
               words.approx_distinct_words_per_window(spark, tables).collect()}
        exact = {r.window_start: (r.tokens, r.distinct_words) for r in
                 words.distinct_words_per_window(spark, tables).where("tokens > 0").collect()}
        assert est.keys() == exact.keys() and est
        for w, (tokens, approx) in est.items():
            assert tokens == exact[w][0]
            assert abs(approx - exact[w][1]) <= 0.1 * exact[w][1]


def test_lateness_quantiles_rank_bound(spark):
    for tables in (TABLES, ODD):
        s = structured_reports(spark, tables).where(F.col("event_time").isNotNull())
        hour = F.timestamp_micros(F.unix_micros("timestamp") - F.pmod(F.unix_micros("timestamp"), F.lit(3_600_000_000)))
        values = {}
        for r in s.select(hour.alias("h"), (F.unix_millis("timestamp") - F.unix_millis("event_time")).alias("l")).collect():
            values.setdefault(r.h, []).append(r.l)
        for r in reports.approx_lateness_quantiles(spark, tables).collect():
            xs = sorted(values[r.hour_start])
            n = len(xs)
            assert r.records == n
            for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
                target = math.ceil(q * n)
                ranks = [i + 1 for i, x in enumerate(xs) if x == v]
                assert ranks, "the estimate is a value that occurs"
                assert min(abs(k - target) for k in ranks) <= 0.01 * n
