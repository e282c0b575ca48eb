"""Labelled image jobs: train/test splitting, augmentation and classification with dense and convolutional networks."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlab.models.layers import Convolution, Dense
from emberlab.models.networks import Network, TrainingSchedule
from emberlab.operators.metrics import multiclass_metrics
from emberlab.operators.partitioning import repartition_if_few_files
from emberlab.operators.pictures import augment, grey_values, decode_images
from emberlab.operators.splits import TrainTestSplit
from emberlab.plans import Job, job
from emberlab.session import run_concurrently
from emberlab.sources.labelled_files import select_digits, select_pets
from emberlab.sources.tables import read_table
from emberlab.storage import Workspace, checkpoint

DIGIT_IMAGE_SIZE = 28
PET_IMAGE_SIZE = 24
PET_CLASSES = ("cat", "dog")

DENSE_NETWORKS = {
    "one_layer": Network((DIGIT_IMAGE_SIZE**2,), [Dense(1000, "tanh"), Dense(10)]),
    "two_layers": Network(
        (DIGIT_IMAGE_SIZE**2,), [Dense(1000, "tanh"), Dense(2000, "tanh"), Dense(10)]
    ),
}
DENSE_SCHEDULE = TrainingSchedule(
    epochs=6, learning_rate=0.03, batch_size=64, shard_rows=512, epochs_per_average=2
)

DIGIT_CNN = Network(
    (DIGIT_IMAGE_SIZE, DIGIT_IMAGE_SIZE, 1),
    [
        Convolution(20, 5, pooling=2),
        Convolution(50, 5, pooling=2),
        Dense(500, "relu"),
        Dense(10),
    ],
)
PET_CNN = Network(
    (PET_IMAGE_SIZE, PET_IMAGE_SIZE, 1),
    [
        Convolution(8, 3, "relu"),
        Convolution(8, 3, "relu", pooling=2),
        Convolution(16, 3, "relu"),
        Convolution(16, 3, "relu", pooling=2),
        Dense(64, "relu"),
        Dense(len(PET_CLASSES)),
    ],
)
DIGIT_SCHEDULE = TrainingSchedule(
    epochs=6, learning_rate=0.01, batch_size=16, shard_rows=256, epochs_per_average=2
)
PET_SCHEDULE = TrainingSchedule(
    epochs=24, learning_rate=0.01, batch_size=16, shard_rows=256, epochs_per_average=4
)


@job
def pet_image_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the pet images by file name and persist an 80/20 train/validation split."""
    byte_count = F.length("file_bytes").cast("long").alias("byte_count")
    return _load_pet_splits(spark, data_dir).select(
        "file_path", "label", byte_count, "is_train"
    )


@job
def pet_image_augmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist ten rotated, flipped and cropped variants of each pet image, named by source, crop box and transform."""
    workspace = _get_workspace(spark, data_dir)

    def build_augmented_images() -> DataFrame:
        images = decode_images(
            select_pets(read_table(spark, data_dir, "labelled_files"))
        )
        workspace.report(
            "invalid_pictures",
            lambda: images.where(~F.col("is_valid")).select("file_path"),
        )
        prefix = F.regexp_replace("file_path", r"\.pgm\z", "")
        new_path = F.concat(
            F.concat_ws("_", prefix, F.col("box").cast("array<string>"), "transform"),
            F.lit(".pgm"),
        )
        augmented = augment(repartition_if_few_files(images), "file_path")
        return augmented.select(
            "file_path",
            "transform",
            "cropped",
            "box",
            "image",
            new_path.alias("new_path"),
        )

    return workspace.table("augmented_pets", build_augmented_images).drop("new_path")


@job
def digit_dense_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the test digits using fully connected networks with one and two hidden layers."""
    digits = _load_digit_features(spark, data_dir)
    train_df = digits.where("is_train")

    def fit_and_predict(model_name: str) -> DataFrame:
        model = DENSE_NETWORKS[model_name].fit(train_df, ["file_path"], DENSE_SCHEDULE)
        return _classify(model, digits, model_name)

    steps = (partial(fit_and_predict, model_name) for model_name in DENSE_NETWORKS)
    return _evaluate_predictions(
        spark, data_dir, "dense_networks", run_concurrently(spark, *steps)
    )


@job
def image_conv_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the held-out digit and pet images with CNNs. Pet labels are 0 for cat and 1 for dog.

    Models are checkpointed during training, so an interrupted run resumes from the latest checkpoint.
    """
    workspace = _get_workspace(spark, data_dir)

    def fit_and_predict(
        model_name: str,
        network: Network,
        schedule: TrainingSchedule,
        load_features: Job,
    ) -> DataFrame:
        images = load_features(spark, data_dir)
        train_df = images.where("is_train")
        model = network.fit_resumably(
            train_df, ["file_path"], schedule, workspace.child(f"{model_name}_network")
        )
        return _classify(model, images, model_name)

    steps = (
        partial(
            fit_and_predict, "digits", DIGIT_CNN, DIGIT_SCHEDULE, _load_digit_features
        ),
        partial(fit_and_predict, "pets", PET_CNN, PET_SCHEDULE, _load_pet_features),
    )
    return _evaluate_predictions(
        spark, data_dir, "convolutional_networks", run_concurrently(spark, *steps)
    )


def _get_workspace(spark: SparkSession, data_dir: str) -> Workspace:
    return Workspace.for_inputs(spark, data_dir, "labelled_files")


def _load_pet_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    def write_splits(path: str) -> None:
        files = select_pets(read_table(spark, data_dir, "labelled_files"))
        pets = TrainTestSplit(test_share=0.2).at_random(files, ["file_path"])
        pets.select("file_path", "file_bytes", "label", "is_train").write.parquet(
            path, partitionBy="is_train"
        )

    workspace = _get_workspace(spark, data_dir)
    workspace.publish("pets", write_splits)
    return workspace.read(
        "pets", "file_path string, file_bytes binary, label string, is_train boolean"
    )


def _load_digit_features(spark: SparkSession, data_dir: str) -> DataFrame:
    images = decode_images(
        repartition_if_few_files(
            select_digits(read_table(spark, data_dir, "labelled_files"))
        )
    )
    valid_df = images.where(
        F.col("is_valid")
        & (F.col("width") == DIGIT_IMAGE_SIZE)
        & (F.col("height") == DIGIT_IMAGE_SIZE)
    )
    return valid_df.select(
        "file_path",
        "is_train",
        "label",
        grey_values(DIGIT_IMAGE_SIZE).alias("features"),
    )


def _load_pet_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load features for the valid pet images, adding a horizontally flipped copy of each training image."""
    images = decode_images(
        _load_pet_splits(spark, data_dir).where(F.col("label").isin(*PET_CLASSES))
    )
    valid_df = images.where(F.col("is_valid") & (F.length("pixels") > 0))
    flipped_df = augment(valid_df.where("is_train"), "file_path").where(
        "transform = 'flip_h' AND NOT cropped"
    )
    flipped_df = decode_images(flipped_df, "image").withColumn(
        "file_path", F.concat_ws(" ", "file_path", "transform")
    )
    label = (F.array_position(F.lit(list(PET_CLASSES)), F.col("label")) - 1).cast("int")
    union_df = valid_df.unionByName(flipped_df.select(*valid_df.columns))
    return union_df.select(
        "file_path",
        "is_train",
        label.alias("label"),
        grey_values(PET_IMAGE_SIZE).alias("features"),
    )


def _classify(network: Network, images: DataFrame, model_name: str) -> DataFrame:
    predicted_class = (
        F.array_position("probabilities", F.array_max("probabilities")) - 1
    ).cast("int")
    scored = network.predict(images.where(~F.col("is_train")))
    predictions = scored.withColumns(
        {"model": F.lit(model_name), "predicted": predicted_class}
    )
    return checkpoint(
        predictions.select("model", "file_path", "label", "predicted", "probabilities")
    )


def _evaluate_predictions(
    spark: SparkSession, data_dir: str, report_name: str, dfs: list[DataFrame]
) -> DataFrame:
    scored = reduce(DataFrame.union, dfs)
    _get_workspace(spark, data_dir).report(
        report_name, lambda: multiclass_metrics(scored, "label", "predicted", ["model"])
    )
    return scored
