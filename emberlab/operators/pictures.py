"""Decode, augment and resize binary PGM greyscale images for use as neural network input."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberlab.functions.batches import from_matrix, arrow_batch_udf, elementwise_udf
from emberlab.functions.expressions import pushdown_barrier
from emberlab.functions.randomness import DEFAULT_SEED, uniform

TRANSFORMS = {
    "cw90": lambda pixels: np.rot90(pixels, -1),
    "cw180": lambda pixels: np.rot90(pixels, -2),
    "cw270": lambda pixels: np.rot90(pixels, -3),
    "flip_h": np.fliplr,
    "flip_v": np.flipud,
}

_PGM_HEADER_PATTERN = r"\AP5\n([0-9]+) ([0-9]+)\n255\n"
_CROP_FRACTIONS = (0.35, 0.6)
_AUGMENTATION_SCHEMA = (
    "array<struct<transform:string, cropped:boolean, box:array<int>, image:binary>>"
)


def decode_images(files: DataFrame, content_col: str = "file_bytes") -> DataFrame:
    """Add `width`, `height`, row-major `pixels`, and `is_valid` (whether the pixel count matches the header)."""
    with_header = files.withColumn(
        "_header",
        pushdown_barrier(
            F.regexp_extract(
                F.decode(content_col, "ISO-8859-1"), _PGM_HEADER_PATTERN, 0
            )
        ),
    )
    width, height = (
        F.regexp_extract("_header", _PGM_HEADER_PATTERN, group).try_cast("int")
        for group in (1, 2)
    )
    pixels = F.substr(content_col, F.length("_header") + 1)
    is_valid = F.length(pixels).eqNullSafe(width.cast("long") * height)
    parsed = with_header.withColumns(
        {"width": width, "height": height, "pixels": pixels, "is_valid": is_valid}
    )
    return parsed.drop("_header")


def augment(images: DataFrame, key: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Generate ten variants of each valid image of at least 3x3 pixels: every transform, with and without a crop.

    Adds `transform`, `cropped`, the `box` [left, top, width, height] in the source, and the new `image`.
    """

    def sample_crop(transform: str, dim: str) -> tuple[Column, Column]:
        low, high = _CROP_FRACTIONS
        start, size = (
            uniform(key, F.lit(transform), purpose=label, seed=seed)
            for label in (f"{dim} offset", dim)
        )
        offset = F.floor(F.col(dim) / 2 * start)
        return offset, F.least(
            F.floor(F.col(dim) * (low + (high - low) * size)), F.col(dim) - offset
        )

    def build_spec(transform: str, cropped: bool) -> Column:
        (left, width), (top, height) = sample_crop(transform, "width"), sample_crop(
            transform, "height"
        )
        box = (
            F.array(left, top, width, height)
            if cropped
            else F.array(F.lit(0), F.lit(0), "width", "height")
        )
        fields = {
            "transform": transform,
            "cropped": cropped,
            "box": box.cast("array<int>"),
        }
        return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))

    def apply_specs(image: dict) -> list[dict]:
        source = np.frombuffer(image["pixels"], np.uint8).reshape(-1, image["width"])
        for variant in image["copies"]:
            left, top, width, height = variant["box"]
            result = TRANSFORMS[variant["transform"]](
                source[top : top + height, left : left + width]
            )
            variant["image"] = (
                b"P5\n%d %d\n255\n" % result.shape[::-1] + result.tobytes()
            )
        return image["copies"]

    specs = F.array(
        *(
            build_spec(transform, cropped)
            for transform in TRANSFORMS
            for cropped in (False, True)
        )
    )
    variants = elementwise_udf(apply_specs, _AUGMENTATION_SCHEMA)(
        F.struct("pixels", "width", specs.alias("copies"))
    )
    return images.where(F.col("is_valid") & (F.least("width", "height") >= 3)).select(
        "*", F.inline(variants)
    )


def grey_values(size: int) -> Column:
    """Resize a valid, non-empty image to `size` x `size` by nearest neighbour and normalize its pixels to [0, 1]."""

    def resize(buffers: pa.Array, widths: pa.Array) -> pa.Array:
        resized = np.zeros((len(buffers), size, size), np.float32)
        for image, buffer, width in zip(
            resized, buffers.to_pylist(), widths.to_pylist(), strict=True
        ):
            source = np.frombuffer(buffer, np.uint8).reshape(-1, width)
            rows, columns = (
                (2 * np.arange(size) + 1) * length // (2 * size)
                for length in source.shape
            )
            image[:] = source[rows][:, columns]
        return from_matrix(resized.reshape(len(resized), -1) / np.float32(255))

    return arrow_batch_udf(resize, "array<float>")("pixels", "width")
