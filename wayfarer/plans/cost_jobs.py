"""Least-cost terrain jobs: cost distance, back-links and the least-cost route.

Each elevation raster's weighted cost surface (per scenario) is the input;
the source is the cell at row 0, col 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.operators import cost, raster
from wayfarer.plans.terrain import _cells, _tiles, cost_inputs
from wayfarer.session import stored_table


def cost_surfaces(spark: SparkSession, data_dir: str, slope: DataFrame | None = None) -> DataFrame:
    """scenario, raster_id, row, col, cost, s for every elevation cell with a slope; `slope` may stand in for one to be worked out."""
    fresh, land = cost_inputs(spark, data_dir)
    costs = raster.weighted_cost(slope or fresh, land)
    return stored_table(costs.join(raster.raster_cell_size(_tiles(spark, data_dir)), "raster_id"), "cost-surfaces")


def cost_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least accumulated cost from the source cell to every reachable cell of each surface."""
    return cost.cost_distance(cost_surfaces(spark, data_dir))


def cost_backlink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Direction code of the next cell towards the source for every reached cell."""
    costs = cost_surfaces(spark, data_dir)
    return cost.cost_backlinks(cost.cost_distance(costs), costs)


def least_cost_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-cost path from each surface's far corner back to the source."""
    costs = cost_surfaces(spark, data_dir)
    dist = stored_table(cost.cost_distance(costs), "cost-distance")
    links = cost.cost_backlinks(dist, costs)
    return cost.follow_paths(links, dist)


def write_least_cost_route(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Terrain job: writes slope, class, cost, distance, back-link and path tables; returns the path."""
    slope = stored_table(raster.slope_degrees(_cells(spark, data_dir, keep_frame=True)), "slope", out_dir)
    slope.select("raster_id", "row", "col", raster.slope_class(F.col("slope_deg")).alias("slope_class")).write.mode(
        "overwrite").parquet(f"{out_dir}/slope_class")
    costs = cost_surfaces(spark, data_dir, slope)
    costs.write.mode("overwrite").parquet(f"{out_dir}/cost")
    dist = cost.cost_distance(costs)
    dist.write.mode("overwrite").parquet(f"{out_dir}/cost_distance")
    dist = spark.read.parquet(f"{out_dir}/cost_distance")
    links = cost.cost_backlinks(dist, costs)
    links.write.mode("overwrite").parquet(f"{out_dir}/cost_backlink")
    path = cost.follow_paths(spark.read.parquet(f"{out_dir}/cost_backlink"), dist)
    path.write.mode("overwrite").parquet(f"{out_dir}/least_cost_path")
    return spark.read.parquet(f"{out_dir}/least_cost_path")
