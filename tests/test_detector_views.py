"""The detector's preview and its threshold sweep, against plain counts over its own rows."""

from __future__ import annotations

from burstwatch.plans import detect, reports


def test_preview_shows_the_first_rows_in_order(spark, mid_dir):
    rows = detect.run_detect_anomalies(spark, mid_dir).collect()
    first = sorted(rows, key=lambda r: (r.window_start, r.source_ip.encode()))[:10]
    assert detect.run_preview(spark, mid_dir).collect() == first


def test_threshold_sweep_counts_what_each_threshold_flags(spark, mid_dir):
    rows = detect.run_detect_anomalies(spark, mid_dir).collect()
    found = reports.run_threshold_sweep(spark, mid_dir).collect()
    assert len(found) > 3
    for r in found:
        flagged = [w for w in rows if w.hits > r.threshold]
        assert tuple(r)[1:] == (len(flagged), len({w.source_ip for w in flagged}), sum(w.hits for w in flagged))
