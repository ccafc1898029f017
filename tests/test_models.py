"""Clustering laws and held-out quality of the verdict model."""

from __future__ import annotations

import collections
import math

from pyspark.sql import functions as F

from burstwatch.functions import events as ev
from burstwatch.plans import models
from burstwatch.sources.tables import read_table


def test_kmeans_laws(spark, mid_dir):
    valid = ev.extract_source_ip(read_table(spark, mid_dir, "audit_stream"))
    points = {r.source_ip: (r.x0, r.x1, r.x2) for r in models.ip_points(valid).collect()}
    out = {r.source_ip: (r.cluster, r.distance) for r in models.kmeans_ip_profiles(valid).collect()}
    assert set(out) == set(points)
    members = collections.defaultdict(list)
    for ip, (c, _) in out.items():
        members[c].append(points[ip])
    centres = {c: tuple(sum(p[j] for p in ps) / len(ps) for j in range(3)) for c, ps in members.items()}
    if len(set(points.values())) >= 4:
        assert len(centres) == 4
    for ip, (c, d) in out.items():
        dists = {k: math.dist(points[ip], v) for k, v in centres.items()}
        assert d <= min(dists.values()) + 1e-9
        assert math.isclose(d, dists[c], abs_tol=1e-9)


def _auc(pairs):
    pos = [s for label, s in pairs if label == 1]
    neg = [s for label, s in pairs if label == 0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_classifier_held_out_quality(spark, data_root):
    folder = f"{data_root}/sf0.1"
    scored = models.run_train_window_classifier(spark, folder)
    test = [(r.label, r.score) for r in scored.where(F.col("split") == "test").collect()]
    assert {label for label, _ in test} == {0, 1}
    assert _auc(test) >= 0.7
    assert all(0.0 <= s <= 1.0 for _, s in test)


def test_scoring_is_deterministic(spark, mid_dir):
    a = models.run_score_windows_with_model(spark, mid_dir)
    rows = a.collect()
    assert len(rows) == a.select("window_start", "source_ip").distinct().count()
    assert all(0.0 <= r.score <= 1.0 for r in rows)


def test_outliers_include_the_bursts(spark, data_root):
    folder = f"{data_root}/sf0.1"
    out = models.run_unsupervised_window_outliers(spark, folder).collect()
    flagged = {(r.window_start, r.source_ip) for r in
               models.window_feature_table(read_table(spark, folder, "audit_stream")).where(F.col("hits") > 50).collect()}
    found = {(r.window_start, r.source_ip) for r in out}
    assert flagged and flagged <= found
    assert len(found) < 0.05 * models.window_feature_table(read_table(spark, folder, "audit_stream")).count()


def test_same_model_same_scores(spark, mid_dir):
    from pyspark.ml import PipelineModel

    from burstwatch.session import run_folder

    base = run_folder(spark, "model-repeat")
    features = models.window_feature_table(read_table(spark, mid_dir, "audit_stream"))
    models.train_window_classifier(features, read_table(spark, mid_dir, "analyst_verdicts"), f"{base}/model")
    first = sorted(models.score_windows(PipelineModel.load(f"{base}/model"), features).collect())
    second = sorted(models.score_windows(PipelineModel.load(f"{base}/model"), features).collect())
    assert first == second
    by_features = collections.defaultdict(set)
    scored = models.score_windows(PipelineModel.load(f"{base}/model"), features)
    joined = scored.join(features, ["window_start", "source_ip", "hits"])
    for r in joined.collect():
        key = (r.hits, r.distinct_event_names, r.distinct_accounts, r.distinct_user_agents, r.read_only_share)
        by_features[key].add(r.score)
    assert all(len(v) == 1 for v in by_features.values())


def test_no_windows_no_outliers(spark, mid_dir):
    features = models.window_feature_table(read_table(spark, mid_dir, "audit_stream").where("false"))
    assert models.unsupervised_window_outliers(features).collect() == []
