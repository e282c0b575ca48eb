"""Training datasets with labels encoded in the file paths. Inputs have the columns (`file_path`, `file_bytes`)
and come from a table or from `read_file_tree`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberlab.functions.text import decode_entities, strip_tags
from emberlab.functions.web import decode_utf8


def select_reviews(files: DataFrame) -> DataFrame:
    """Select labelled reviews matching `reviews/SPLIT/LABEL/ID.txt`, with both raw and markup-stripped text."""
    path_parts = F.split("file_path", "/")
    content = decode_utf8("file_bytes")
    return _filter_by_path(
        files, "reviews", r"[^/]*/(?!unsup/)[^/]*/[^/]*\.txt"
    ).select(
        "file_path",
        F.regexp_replace(path_parts[3], r"\.txt\z", "").alias("review_id"),
        (path_parts[1] == "train").alias("is_train"),
        (path_parts[2] == "pos").alias("is_positive"),
        content.alias("content"),
        strip_tags(decode_entities(content)).alias("clean_text"),
    )


def select_pets(files: DataFrame) -> DataFrame:
    """Select files matching `pets/LABEL.ID.pgm` and add a `label` column."""
    return _filter_by_path(files, "pets", r"[^/]*\.pgm").withColumn(
        "label", F.regexp_extract("file_path", "/([^.]*)", 1)
    )


def select_digits(files: DataFrame) -> DataFrame:
    """Select files matching `digits/SPLIT/DIGIT.ID.pgm` and add `label` and `is_train` columns."""
    label = F.regexp_extract("file_path", r"/([0-9])\.", 1).try_cast("int")
    digits = _filter_by_path(files, "digits", r"(train|test)/[0-9](\.[^/]*)?\.pgm")
    return digits.withColumns(
        {"label": label, "is_train": F.col("file_path").startswith("digits/train/")}
    )


def _filter_by_path(files: DataFrame, folder: str, pattern: str) -> DataFrame:
    """Keep files in `folder` that match `pattern`. The redundant prefix check enables predicate pushdown."""
    path = F.col("file_path")
    return files.where(
        path.startswith(f"{folder}/") & path.rlike(rf"\A{folder}/{pattern}\z")
    )
