"""The command line runs the streaming detector and the persist job end to end."""

from __future__ import annotations

import json

import pytest
from burstwatch.__main__ import main
from burstwatch.plans import anomaly_table as at
from burstwatch.plans import archive, detect
from burstwatch.session import run_folder
from burstwatch.sources.tables import read_table
from burstwatch.streaming import notify, persist


def _key(rows):
    return sorted((r.window_start, r.source_ip, r.hits, r.score) for r in rows)


def test_detect_sql_command_publishes_flagged_groups(spark, mid_dir):
    base = run_folder(spark, "cli-sql")
    assert main(["detect-sql", mid_dir, f"{base}/out"]) == 0
    records = [json.loads(r.value) for r in spark.read.json(f"{base}/out/anomaly_stream").collect()]
    got = sorted((r["SOURCEIPADDRESS"], r["OCCURRENCE"], r["SCORE"]) for r in records)
    want = sorted((r.source_ip, r.total, 1) for r in detect.run_detect_anomalies_sql(spark, mid_dir).collect())
    assert got == want and want


def test_commands_for_deliveries_take_files_or_a_connector(spark, mid_dir):
    base = run_folder(spark, "cli-follow")
    read_table(spark, mid_dir, "anomaly_deliveries").write.parquet(f"{base}/in")
    assert main(["follow", f"{base}/in", f"{base}/table", "--drain"]) == 0
    assert sorted(persist.read_anomaly_table(spark, f"{base}/table").collect()) == sorted(at.run_persist_anomalies(spark, mid_dir).collect())
    body = """body='{"Records":[]}'"""
    columns = ["--column", "batch_id=value", "--column", "delivered_at=timestamp", "--column", body]
    assert main(["notify", "-", f"{base}/notices", "--drain", "--format", "rate-micro-batch", "--option", "rowsPerBatch=5", *columns]) == 0
    assert notify.stored_records(spark, f"{base}/notices").count() == 0


def test_pseudonymise_command_needs_its_secret(spark, small_dir, monkeypatch):
    base = run_folder(spark, "cli-pseudonymise")
    command = ["pseudonymise", f"{small_dir}/audit_stream.parquet", f"{base}/shared"]
    monkeypatch.delenv(archive.SECRET_VARIABLE, raising=False)
    with pytest.raises(SystemExit, match="secret"):
        main(command)
    monkeypatch.setenv(archive.SECRET_VARIABLE, "made up for this test")
    assert main(command) == 0
    expected = archive.pseudonymise_archive(read_table(spark, small_dir, "audit_stream"), b"made up for this test")
    assert sorted(spark.read.parquet(f"{base}/shared").collect()) == sorted(expected.collect())
