"""Promotion receipts enriched with promotion details."""

from pyspark.sql import DataFrame, SparkSession

from pollscope.operators.joins import join_dimension
from pollscope.sources import Exports, Warehouse


def build_promo_receipts(exports: Exports) -> DataFrame:
    """Inner join receipts to promotions, suffixing conflicting column names with ``_log`` or ``_event``."""
    receipts = exports.log("receipt").selectExpr(
        "id AS id_log",
        "user_id",
        "event_id",
        "created_at AS created_at_log",
        "plus_point AS plus_point_log",
    )
    promotions = exports["promotions"].selectExpr(
        "id AS event_id",
        "title",
        "plus_point AS plus_point_event",
        "created_at AS created_at_event",
    )
    joined = join_dimension(receipts, promotions, "event_id", spread_by="id_log")
    return joined.select(*receipts.columns, *promotions.drop("event_id").columns)


def promo_receipts(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Export promotion receipts with each promotion's title, points offered and creation time."""
    return Warehouse(spark, target).publish(
        "promo_receipts", build_promo_receipts(Exports(spark, source_dir))
    )
