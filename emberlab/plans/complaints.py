"""Jobs on sparse categorical features of consumer complaints: encoding, dimensionality reduction, clustering, and
outcome models that never densify the feature vectors.
"""

from __future__ import annotations

from functools import partial, reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlab.functions.expressions import constant_array
from emberlab.functions.projection import random_projection
from emberlab.functions.randomness import DEFAULT_SEED
from emberlab.functions.vectors import euclidean_distances, indicator_vector
from emberlab.models.boosting import BoostingParams, fit_boosted_trees
from emberlab.models.kmeans import Clustering, fit_kmeans, fit_xmeans
from emberlab.models.sparse_pca import fit_sparse_pca
from emberlab.models.sparse_ridge import fit_sparse_ridge
from emberlab.models.svd import fit_svd
from emberlab.operators.density import dbscan
from emberlab.operators.encoding import hashed_buckets, one_hot_encode
from emberlab.operators.partitioning import (
    repartition_across_cores,
    repartition_if_few_files,
)
from emberlab.operators.splits import assign_folds, sample_rows
from emberlab.operators.statistics import value_frequencies
from emberlab.plans import job
from emberlab.session import run_concurrently
from emberlab.sources.files import write_keyed_lines
from emberlab.sources.schemas import (
    COMPLAINT_CATEGORICAL_COLUMNS,
    COMPLAINT_OUTCOME_COLUMNS,
)
from emberlab.sources.tables import read_table, create_summary_table
from emberlab.storage import Workspace, checkpoint, materialize

HASH_BUCKETS = 50_000
CLUSTER_DIMENSIONS = 30
DELAY_BOOSTING = BoostingParams(trees=100, depth=6, learning_rate=0.3, column="vector")

_KEY = ("complaint_id",)


@job
def complaint_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the nine categorical columns and return the nonzero entries of the sparse matrix."""
    return one_hot_encode(
        _load_categories(spark, data_dir), "complaint_id", COMPLAINT_CATEGORICAL_COLUMNS
    )[0]


@job
def complaint_hashed_svd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash the categories into 50,000 features (no vocabulary needed) and reduce them to 100 dimensions with SVD."""
    df = checkpoint(_hashed_features(spark, data_dir))
    return (
        fit_svd(df, _KEY, HASH_BUCKETS, 100)
        .project(df, _KEY, "vector", "coordinates")
        .drop("vector")
    )


@job
def complaint_random_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce the hashed features to 100 dimensions by Gaussian random projection, in one scan with no fitting."""
    return (
        _hashed_features(spark, data_dir)
        .withColumn("coordinates", random_projection("vector", 100))
        .drop("vector")
    )


@job
def complaint_probe_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the distances from ten sampled complaints to all others before and after a 100-dimensional SVD.

    Both sets of distances are also written as TSV, sorted in ascending order for each probe.
    """
    df = _svd_features(spark, data_dir, 100).withColumn("ones", F.map_keys("vector"))
    probes = sample_rows(df, _KEY, 10).collect()
    svd_distances = euclidean_distances(
        "coordinates", np.array([probe.coordinates for probe in probes])
    )
    probe_features = constant_array([probe.ones for probe in probes], "array<bigint>")[
        F.col("probe")
    ]
    pairs = df.select(
        "complaint_id",
        "ones",
        F.posexplode(svd_distances).alias("probe", "distance_after"),
    ).select(
        constant_array([probe.complaint_id for probe in probes], "bigint")[
            F.col("probe")
        ].alias("probe_id"),
        "complaint_id",
        F.sqrt(2 * F.size(F.array_except("ones", probe_features))).alias(
            "distance_before"
        ),
        "distance_after",
    )
    distances = checkpoint(pairs.where(F.col("probe_id") != F.col("complaint_id")))

    def write_sorted(name: str) -> None:
        writer = (
            distances.select("probe_id", "complaint_id", name)
            .orderBy("probe_id", name, "complaint_id")
            .write
        )
        _workspace(spark, data_dir).publish(
            name, partial(writer.partitionBy("probe_id").csv, sep="\t")
        )

    run_concurrently(
        spark,
        lambda: write_sorted("distance_before"),
        lambda: write_sorted("distance_after"),
    )
    return distances


@job
def complaint_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all complaints with k-means (k=15) on their categorical features, reduced to 30 dimensions."""
    workspace = _workspace(spark, data_dir)
    df = _svd_features(spark, data_dir, CLUSTER_DIMENSIONS)
    fit = partial(fit_kmeans, df, "coordinates", [15], keep_bounds=True)
    model = Clustering.load(
        workspace.bundle("kmeans", lambda folder: fit()[0].save(folder))
    )
    workspace.report_figures(
        "kmeans",
        **{name: np.array(value).tolist() for name, value in vars(model).items()},
    )
    return df.select(
        "complaint_id", "coordinates", model.nearest("coordinates").alias("cluster_no")
    )


@job
def complaint_cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each of the 15 clusters by company response and consumer dispute rate."""
    clustered = complaint_kmeans(spark, data_dir).join(
        read_table(spark, data_dir, "complaints"), "complaint_id"
    )
    profile = value_frequencies(clustered, COMPLAINT_OUTCOME_COLUMNS, ["cluster_no"])
    return profile.withColumnRenamed("column_name", "outcome").drop("distinct_values")


@job
def complaint_elbow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the k-means distortion for 3 to 49 clusters. All 141 runs share the same passes over the data."""
    k_values = range(3, 50)
    models = fit_kmeans(
        _svd_features(spark, data_dir, CLUSTER_DIMENSIONS),
        "coordinates",
        k_values,
        tolerance=5e-4,
    )
    distortions = [model.distortion for model in models]
    curve = create_summary_table(
        spark, zip(k_values, distortions, strict=True), "k int, distortion double"
    )
    _workspace(spark, data_dir).publish(
        "elbow", lambda path: write_keyed_lines(curve, "k", "distortion", path)
    )
    return curve


@job
def complaint_xmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all complaints in 30 dimensions with X-means, selecting k (up to 3,000) by an information criterion."""
    df = _svd_features(spark, data_dir, CLUSTER_DIMENSIONS)
    model = fit_xmeans(df, "coordinates", max_clusters=3000)
    _workspace(spark, data_dir).report_figures(
        "xmeans", clusters=len(model.centres), distortion=model.distortion
    )
    return df.select(
        "complaint_id", "coordinates", model.nearest("coordinates").alias("cluster_no")
    )


@job
def complaint_dbscan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dense clusters and outliers among all complaints with DBSCAN in 5 dimensions."""
    points = _svd_features(spark, data_dir, 5).select(
        F.col("complaint_id").alias("id"), "coordinates"
    )
    padded = F.slice(F.concat("coordinates", F.array_repeat(F.lit(0.0), 5)), 1, 5)
    clustered = dbscan(
        points.withColumn("point", padded), dimensions=5, radius=0.2, min_points=5
    )
    return clustered.select(
        F.col("id").alias("complaint_id"), "coordinates", "point_role", "cluster_id"
    )


@job
def complaint_category_pca(
    spark: SparkSession, data_dir: str, dimensions: int = 30
) -> DataFrame:
    """Run PCA on the centred one-hot features and return the loadings of every category, including rare ones.

    Also writes each complaint's coordinates and reports the cumulative explained variance ratio.
    """
    workspace, (df, features) = _workspace(spark, data_dir), _one_hot_matrix(
        spark, data_dir
    )
    pca = fit_sparse_pca(df, _KEY, features.count(), dimensions)
    num_rows = df.count()
    feature_stats = features.withColumn(
        "mean", F.try_divide("row_count", F.lit(num_rows))
    )

    def build_variance_report() -> DataFrame:
        sum_squares = (
            feature_stats.agg(F.expr("sum(row_count * (1 - mean))")).first()[0] or 1.0
        )
        rows = zip(
            range(1, dimensions + 1),
            pca.variances,
            np.cumsum(pca.variances) * (num_rows - 1) / sum_squares,
        )
        return create_summary_table(
            spark, rows, "component int, variance double, cumulative_share double"
        )

    workspace.report(f"variance_of_{dimensions}_components", build_variance_report)
    workspace.publish(
        f"coordinates_on_{dimensions}_components", pca.coordinates.write.parquet
    )
    loadings = feature_stats.join(pca.loadings, "index").where(
        F.lit(len(pca.variances) > 0)
    )
    return loadings.select(
        "feature", "mean", "loadings", constant_array(pca.variances).alias("variances")
    )


@job
def complaint_dispute_effects(
    spark: SparkSession, data_dir: str, strength: float = 10
) -> DataFrame:
    """Jointly estimate the effect of each company, product and location on the dispute rate with ridge regression."""
    labelled = _label_complaints(spark, data_dir, "consumer_disputed", "Yes", "No")
    matrix, features = _one_hot_matrix(spark, data_dir)
    train_df = materialize(matrix.join(labelled.select(*_KEY, "label"), *_KEY))
    model = fit_sparse_ridge(train_df, _KEY, features.count(), strength)
    _workspace(spark, data_dir).report_figures(
        f"dispute_effects_at_{strength}",
        rmse=model.rmse,
        baseline_rmse=model.baseline_rmse,
        passes=model.passes,
    )
    weights = create_summary_table(
        spark, enumerate(model.function.weights), "index long, weight double"
    )
    counts = (
        train_df.select(F.explode(F.map_keys("vector")).alias("index"))
        .groupBy("index")
        .count()
    )
    intercept = F.lit(float(model.function.intercept)).alias("intercept")
    effects = features.join(counts, "index").join(weights, "index")
    return effects.select(
        "feature", F.col("count").alias("row_count"), "weight", intercept
    )


@job
def complaint_delay_boosting(
    spark: SparkSession, data_dir: str, folds: int = 3, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return out-of-fold predictions of late responses from boosted trees on 50,000 sparse features.

    Also reports the training and validation log loss after each boosting round.
    """
    labelled = _label_complaints(spark, data_dir, "timely_response", "No", "Yes")
    hashed = labelled.select(
        *_KEY,
        "label",
        hashed_buckets(COMPLAINT_CATEGORICAL_COLUMNS, HASH_BUCKETS).alias("buckets"),
    )
    df = assign_folds(hashed, _KEY, folds, seed).withColumn(
        "vector", indicator_vector("buckets")
    )
    fold_configs = [(DELAY_BOOSTING, F.col("fold") != fold) for fold in range(folds)]
    models = fit_boosted_trees(
        df, _KEY, {"vector": HASH_BUCKETS}, fold_configs, seed, watch=True
    )
    curve = [
        (round_no, *losses)
        for round_no, losses in enumerate(np.mean([m.curve for m in models], axis=0), 1)
    ]
    losses = create_summary_table(
        spark, curve, "round_no int, train_log_loss double, validation_log_loss double"
    )
    _workspace(spark, data_dir).report(
        f"delay_boosting_in_{folds}_folds_by_seed_{seed}", lambda: losses
    )
    scored = (
        df.where(F.col("fold") == fold).withColumn(
            "probability", model.probability("vector")
        )
        for fold, model in enumerate(models)
    )
    return reduce(DataFrame.union, scored).select(
        *_KEY, "fold", F.col("label").alias("is_late"), "probability"
    )


def _label_complaints(
    spark: SparkSession, data_dir: str, column: str, positive: str, negative: str
) -> DataFrame:
    """Keep complaints whose `column` is `positive` or `negative`, and add a `label` that is true for `positive`."""
    filtered = read_table(spark, data_dir, "complaints").where(
        F.col(column).isin(positive, negative)
    )
    return filtered.withColumn("label", F.col(column) == positive)


def _one_hot_matrix(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Return each complaint's one-hot `vector` and a lookup table of `index`, `feature` and `row_count`."""

    def encode(folder: Workspace) -> None:
        cells = materialize(
            one_hot_encode(
                _load_categories(spark, data_dir),
                "complaint_id",
                COMPLAINT_CATEGORICAL_COLUMNS,
            )[0]
        )
        vector = indicator_vector(F.sort_array(F.collect_list("feature_index")))
        folder.write(
            "rows",
            repartition_across_cores(cells, *_KEY)
            .groupBy(*_KEY)
            .agg(vector.alias("vector")),
        )
        features = cells.groupBy(F.col("feature_index").alias("index"), "feature").agg(
            F.count("*").alias("row_count")
        )
        folder.write("features", features)

    bundle = _workspace(spark, data_dir).bundle("one_hot_matrix", encode)
    return bundle.read("rows"), bundle.read("features")


def _workspace(spark: SparkSession, data_dir: str) -> Workspace:
    return Workspace.for_inputs(spark, data_dir, "complaints")


def _load_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    def select_categories() -> DataFrame:
        return repartition_if_few_files(
            read_table(spark, data_dir, "complaints").select(
                *_KEY, *COMPLAINT_CATEGORICAL_COLUMNS
            )
        )

    return _workspace(spark, data_dir).table("categories", select_categories)


def _hashed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    buckets = hashed_buckets(COMPLAINT_CATEGORICAL_COLUMNS, HASH_BUCKETS)
    df = _load_categories(spark, data_dir).select(*_KEY, buckets.alias("buckets"))
    return df.withColumn("vector", indicator_vector("buckets"))


def _svd_features(spark: SparkSession, data_dir: str, dimensions: int) -> DataFrame:
    """Return each complaint's one-hot `vector` and its projection (`coordinates`) onto the top singular vectors."""

    def fit_and_project() -> DataFrame:
        df, features = _one_hot_matrix(spark, data_dir)
        return fit_svd(df, _KEY, features.count(), dimensions).project(
            df, _KEY, "vector", "coordinates"
        )

    return _workspace(spark, data_dir).table(
        f"reduced_to_{dimensions}", fit_and_project
    )
