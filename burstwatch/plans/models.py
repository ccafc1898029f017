"""Learned views of address behaviour: clustering, a verdict classifier, and outliers.

Features come from the per-window groups (one row per address and window), and
models are Spark ML estimators trained and applied as distributed jobs. Only
model parameters (a few centres or coefficients) ever reach the driver.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burstwatch.functions import events as ev
from burstwatch.operators import profiles
from burstwatch.operators import windows as win
from burstwatch.plans.review import label_pairs
from burstwatch.session import checkpoint_root, checkpointed, run_folder
from burstwatch.sources.tables import read_table

FEATURES = ["hits", "distinct_event_names", "distinct_accounts", "distinct_user_agents", "read_only_share"]
OUTLIER_COLUMNS = ["window_start", "source_ip", *FEATURES, "outlier_score"]
TEST_FROM = dt.datetime(2024, 3, 6, tzinfo=dt.timezone.utc)


# ---------------------------------------------------------------------------
# Clustering addresses
# ---------------------------------------------------------------------------


def ip_points(valid: DataFrame, min_groups: int = 5) -> DataFrame:
    """Per address with enough active windows: (ln(1+total), ln(1+peak), ln(1+windows))."""
    groups = win.count_by_ip_window(valid)
    per_ip = groups.groupBy("source_ip").agg(
        F.sum("hits").alias("total"), F.max("hits").alias("peak"), F.count(F.lit(1)).alias("windows")
    )
    return per_ip.where(F.col("windows") >= min_groups).select(
        "source_ip",
        F.log1p("total").alias("x0"),
        F.log1p("peak").alias("x1"),
        F.log1p("windows").alias("x2"),
    )


def _nearest(centres: list[list[float]]):
    dist = [
        F.sqrt(sum((F.col(f"x{j}") - F.lit(c[j])) ** 2 for j in range(3)))
        for c in centres
    ]
    best = F.least(*dist)
    cluster = F.coalesce(*[F.when(d == best, F.lit(i)) for i, d in enumerate(dist)])
    return cluster, best


def kmeans_ip_profiles(valid: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster addresses into ``k`` behaviour groups; returns ``source_ip, cluster, distance``.

    Spark ML's k-means (k-means|| start) finds the clusters; a few more Lloyd
    rounds, each one distributed aggregate, then run until no centre moves
    beyond float rounding, so that every centre is the mean of its members and
    every address sits with its nearest centre. A cluster that empties restarts
    at the point farthest from its centre.
    """
    # The points are read once per round: a reliable checkpoint in the shared
    # folder cuts their lineage, so a lost executor does not re-parse the events.
    checkpoint_root(valid.sparkSession)
    points = ip_points(valid).checkpoint()
    model = KMeans(k=k, seed=seed, maxIter=100, tol=0.0, featuresCol="features").fit(
        VectorAssembler(inputCols=["x0", "x1", "x2"], outputCol="features").transform(points)
    )
    centres = [list(map(float, c)) for c in model.clusterCenters()]
    moved = float("inf")
    while moved > 1e-12:
        cluster, distance = _nearest(centres)
        assigned = points.withColumn("cluster", cluster).withColumn("distance", distance)
        means = assigned.groupBy("cluster").agg(*[F.avg(f"x{j}").alias(f"m{j}") for j in range(3)]).collect()
        updated = [list(c) for c in centres]
        for row in means:
            updated[int(row["cluster"])] = [float(row[f"m{j}"]) for j in range(3)]
        empty = set(range(len(centres))) - {int(row["cluster"]) for row in means}
        if empty:
            # An emptied cluster restarts at the point farthest from its centre.
            far = assigned.orderBy(F.col("distance").desc(), F.col("source_ip")).limit(len(empty)).collect()
            for idx, row in zip(sorted(empty), far):
                updated[idx] = [float(row[f"x{j}"]) for j in range(3)]
        moved = max(abs(a - b) for c0, c1 in zip(centres, updated) for a, b in zip(c0, c1))
        centres = updated
    cluster, distance = _nearest(centres)
    out = points.select("source_ip", cluster.cast("int").alias("cluster"), distance.cast("double").alias("distance"))
    return out


# ---------------------------------------------------------------------------
# Learning from analyst verdicts
# ---------------------------------------------------------------------------


def window_feature_table(raw: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
    """Per (window, address) features used by the verdict model, of all groups or only those in ``pairs``."""
    events = ev.profile_events(raw)
    if pairs is not None:
        theirs = pairs.select("source_ip", "window_start")
        events = win.assign_tumbling_window(events).join(theirs, ["source_ip", "window_start"], "left_semi")
    return profiles.window_features(events)


def _model_pipeline() -> Pipeline:
    assembler = VectorAssembler(inputCols=[f"f_{c}" for c in FEATURES], outputCol="raw_features")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True)
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=200, regParam=0.01)
    return Pipeline(stages=[assembler, scaler, lr])


def _with_model_inputs(features: DataFrame) -> DataFrame:
    cols = {f"f_{c}": F.log1p(F.col(c).cast("double")) for c in FEATURES if c != "read_only_share"}
    cols["f_read_only_share"] = F.col("read_only_share").cast("double")
    return features.withColumns(cols)


def train_window_classifier(
    features: DataFrame, verdicts: DataFrame, model_path: str | None = None, test_from: dt.datetime = TEST_FROM
) -> tuple[PipelineModel, DataFrame]:
    """Fit the verdict model on pairs before ``test_from``; return it and scored labelled pairs.

    Labelled pairs are the current malicious/benign verdicts whose window has
    events; they are small next to the feature table, and the join keeps only
    them. The model is saved to ``model_path`` when given.
    """
    labels = label_pairs(verdicts).select("source_ip", "window_start", "label")
    labelled = _with_model_inputs(features.join(labels, ["source_ip", "window_start"], "inner")).withColumn(
        "split", F.when(F.col("window_start") >= F.lit(test_from), F.lit("test")).otherwise(F.lit("train"))
    )
    labelled = checkpointed(labelled)  # fitting reads it many times
    train = labelled.where(F.col("split") == "train")
    model = _model_pipeline().fit(train)
    if model_path:
        model.write().overwrite().save(model_path)
    scored = model.transform(labelled).select(
        "source_ip",
        "window_start",
        F.col("label").cast("int").alias("label"),
        "split",
        vector_to_array("probability")[1].cast("double").alias("score"),
    )
    return model, scored


def score_windows(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Probability of ``malicious`` for every (window, address) group."""
    return model.transform(_with_model_inputs(features)).select(
        "window_start", "source_ip", "hits", vector_to_array("probability")[1].cast("double").alias("score")
    )


def run_train_window_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A verdict model learned from analyst reviews, with held-out scores; the model is saved."""
    verdicts = read_table(spark, tables_dir, "analyst_verdicts")
    features = window_feature_table(read_table(spark, tables_dir, "audit_stream"), label_pairs(verdicts))
    model_path = f"{run_folder(spark, 'verdict-model')}/model"
    _, scored = train_window_classifier(features, verdicts, model_path)
    return scored


def run_score_windows_with_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and save the model, load it back as a scoring job would, score every group."""
    base = run_folder(spark, "window-scores")
    checkpoint_root(spark)
    features = window_feature_table(read_table(spark, tables_dir, "audit_stream")).checkpoint()
    train_window_classifier(features, read_table(spark, tables_dir, "analyst_verdicts"), f"{base}/model")
    model = PipelineModel.load(f"{base}/model")
    scores = score_windows(model, features)
    scores.write.mode("overwrite").parquet(f"{base}/scores")
    return spark.read.parquet(f"{base}/scores")


# ---------------------------------------------------------------------------
# Unsupervised outliers
# ---------------------------------------------------------------------------


def unsupervised_window_outliers(features: DataFrame, cutoff_quantile: float = 0.75, iqr_factor: float = 3.0) -> DataFrame:
    """Windows that are far from typical on several features together, without labels.

    Every feature is put on a robust scale (distance from its median in units of
    its inter-quartile range, both estimated with ``percentile_approx``); the
    outlier score is the root mean square of those distances. A window is an
    outlier when its score exceeds the score distribution's upper quartile by
    more than ``iqr_factor`` inter-quartile ranges, a cut taken from the data.
    """
    model_cols = {
        "l_hits": F.log1p("hits"),
        "l_names": F.log1p("distinct_event_names"),
        "l_accounts": F.log1p("distinct_accounts"),
        "l_agents": F.log1p("distinct_user_agents"),
        "ro": F.col("read_only_share"),
    }
    feats = features.withColumns(model_cols)
    stats = feats.agg(
        *[F.percentile_approx(c, [0.25, 0.5, 0.75], 10_000).alias(c) for c in model_cols]
    ).first()
    if stats["l_hits"] is None:  # no windows at all
        return feats.withColumn("outlier_score", F.lit(0.0)).select(*OUTLIER_COLUMNS)
    scaled = []
    for c in model_cols:
        q1, med, q3 = (float(v) for v in stats[c])
        spread = (q3 - q1) or 1.0
        scaled.append(((F.col(c) - F.lit(med)) / F.lit(spread)) ** 2)
    scored = feats.withColumn("outlier_score", F.sqrt(sum(scaled) / F.lit(len(scaled))))
    q = scored.agg(F.percentile_approx("outlier_score", [0.25, cutoff_quantile], 10_000).alias("q")).first()["q"]
    cut = float(q[1]) + iqr_factor * (float(q[1]) - float(q[0]))
    if not math.isfinite(cut):
        cut = float("inf")
    return scored.where(F.col("outlier_score") > F.lit(cut)).select(*OUTLIER_COLUMNS)


def run_unsupervised_window_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unusual windows from several features together, without labels."""
    checkpoint_root(spark)
    features = window_feature_table(read_table(spark, tables_dir, "audit_stream")).checkpoint()
    return unsupervised_window_outliers(features)


def run_kmeans_ip_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses clustered into four behaviour groups."""
    return kmeans_ip_profiles(ev.extract_source_ip(read_table(spark, tables_dir, "audit_stream")))
