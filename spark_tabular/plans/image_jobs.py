"""Jobs over decoded item pictures: catalog, preparation for a network, augmentation and
embedding into the item vector table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_tabular.operators import images as img
from spark_tabular.sources.tables import read_table


def load_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return img.catalog(read_table(spark, data_dir, "item_images"), "mode", "data")


def run_image_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Picture files with a numeric stem: item id and whether the picture decoded fully."""
    return img.catalog(read_table(spark, data_dir, "item_images"))


def valid_pictures(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_catalog(spark, data_dir).where(F.col("valid"))


def run_prepare_images(spark: SparkSession, data_dir: str, size: int = 8) -> DataFrame:
    """Valid pictures resized to size x size by nearest neighbour and centred per channel."""
    return valid_pictures(spark, data_dir).select("origin", "item_id", img.resized_pixels(size).alias("pixels"))


def one_picture_per_item(pictures: DataFrame) -> DataFrame:
    """The first origin of each item (an item resent in another folder is embedded once).

    A ``min`` over a struct led by the origin combines map-side, so an item sent many times
    does not gather all its copies in one task.
    """
    rest = [c for c in pictures.columns if c not in ("item_id", "origin")]
    first = pictures.groupBy("item_id").agg(F.min(F.struct("origin", *rest)).alias("_p"))
    return first.select(*[F.col(f"_p.{c}").alias(c) if c != "item_id" else F.col(c) for c in pictures.columns])


def check_variant_ids(items: DataFrame, copies: int, stride: int) -> None:
    """Stop if two variants would get the same id: items whose ids differ by ``stride`` up to ``copies`` - 1 times."""
    ids = items.select("item_id").distinct().select(F.explode(F.sequence(F.lit(1), F.lit(copies))).alias("variant"), "item_id")
    twice = ids.groupBy((F.col("item_id") + F.lit(stride) * F.col("variant")).alias("id")).count().where("count > 1").first()
    if twice:
        raise ValueError(f"several variants would get the id {twice.id}; choose another stride than {stride}")


def run_augment_images(spark: SparkSession, data_dir: str, copies: int = 5, stride: int = 10000) -> DataFrame:
    """Five randomly warped variants of each item picture, with id + stride * variant."""
    pictures = valid_pictures(spark, data_dir)
    check_variant_ids(pictures, copies, stride)
    pics = one_picture_per_item(pictures)
    variants = pics.select("*", F.explode(F.sequence(F.lit(1), F.lit(copies))).alias("variant"))
    keyed = variants.withColumn("_key", F.concat_ws(":", F.col("item_id").cast("string"), F.col("variant").cast("string")))
    out = img.augment(keyed, "_key")
    return out.select((F.col("item_id") + F.lit(stride) * F.col("variant")).alias("item_id"), "variant",
                      "height", "width", F.lit(3).alias("n_channels"), "pixels")


def run_embed_items(spark: SparkSession, data_dir: str, size: int = 8, dim: int = 128, model=None) -> DataFrame:
    """One pooled vector per distinct item picture from a frozen network (by default a fixed
    random-projection stand-in); the model runs once per item, never per triplet member."""
    pics = one_picture_per_item(valid_pictures(spark, data_dir)).select(
        "item_id", img.resized_pixels(size).alias("pixels"))
    network = model or img.FrozenProjection(size * size * 3, dim)
    return img.embed(pics, network, dim).select("item_id", F.lit(0).alias("variant"), "vector")


# Reference answer for run_image_catalog (DuckDB dialect).
IMAGE_CATALOG_SQL = """
SELECT origin, CAST(regexp_extract(regexp_extract(origin, '([^/]*)$', 1), '^([0-9]+)\\.[jJ][pP][gG]$', 1) AS BIGINT) AS item_id,
       height > 0 AND width > 0 AND n_channels > 0 AND octet_length(data) = height * width * n_channels AS valid,
       height, width, n_channels
FROM item_images
WHERE regexp_extract(regexp_extract(origin, '([^/]*)$', 1), '^([0-9]+)\\.[jJ][pP][gG]$', 1) <> ''
"""
