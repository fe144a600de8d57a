"""Random bars against a brute-force computation of the report rules."""

import math

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from barledger.operators.daily import daily_report
from tests.helpers import bars_frame

DAYS = ["2024-09-02", "2024-09-03", "2024-09-05", "2024-09-07"]
TIMES = ["08:00", "08:01", "12:30", "17:35"]
PRICES = st.one_of(
    st.sampled_from([0.0, 0.125, 0.545, 1.015, 2.675, 10.0]),
    st.floats(min_value=0, max_value=500, allow_nan=False, allow_infinity=False),
    st.just(float("nan")),
)
BAR = st.tuples(
    st.sampled_from(["DE1", "DE2", "US3"]),
    st.sampled_from(DAYS),
    st.sampled_from(TIMES),
    PRICES,
    PRICES,
    PRICES,
    st.integers(min_value=0, max_value=1000),
    st.sampled_from(["ok", "ok", "ok", None]),
)


def _round2(x):
    return None if x is None else float(np.round(x, 2)) + 0.0


def brute_force(rows):
    """The report rules written out plainly over Python tuples."""
    clean = [r for r in rows if r[7] is not None and not any(math.isnan(v) for v in r[3:6])]
    days = {}
    for isin, day, time, start, high, low, volume, _ in clean:
        days.setdefault((isin, day), []).append((time, start, high, low, volume))
    out = {}
    for isin in sorted({k[0] for k in days}):
        previous = None
        for day in sorted(d for i, d in days if i == isin):
            bars = sorted(days[(isin, day)], key=lambda b: (b[0], b[1]))
            close = bars[-1][1]
            change = None
            if previous is not None and previous != 0:
                change = _round2((close - previous) / previous * 100)
            out[(isin, day)] = (
                _round2(bars[0][1]),
                _round2(close),
                _round2(min(b[3] for b in bars)),
                _round2(max(b[2] for b in bars)),
                sum(b[4] for b in bars),
                change,
            )
            previous = close
    return out


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(BAR, min_size=1, max_size=30))
def test_report_matches_brute_force(spark, rows):
    got = {(r[0], r[1].isoformat()): tuple(r[2:]) for r in daily_report(bars_frame(spark, rows)).collect()}
    assert got == brute_force(rows)
