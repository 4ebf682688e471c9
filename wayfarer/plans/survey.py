"""Travel-survey jobs: leg matrix, linked-trip endpoints and origin-destination flows.

Each job takes the Spark session and the folder holding the landed tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wayfarer.operators import survey as ops
from wayfarer.sources.tables import read_table


def _legs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "survey_legs")


def od_leg_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survey legs per ordered pair of different block groups, busiest first."""
    return ops.od_leg_matrix(_legs(spark, data_dir))


def linked_trip_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Origin and destination block group of every linked trip."""
    return ops.linked_trip_endpoints(_legs(spark, data_dir))


def low_income_od_flows(spark: SparkSession, data_dir: str, income: str = "<$25K") -> DataFrame:
    """Linked-trip flows for households in one income band (under $25K by default)."""
    legs = _legs(spark, data_dir)
    households = read_table(spark, data_dir, "survey_households")
    return ops.od_by_attribute(ops.linked_trip_endpoints(legs), legs, households, "income_broad", income)


def write_low_income_od_flows(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Writes the low-income flow table; returns it re-read."""
    low_income_od_flows(spark, data_dir).write.mode("overwrite").parquet(f"{out_dir}/low_income_od_flows")
    return spark.read.parquet(f"{out_dir}/low_income_od_flows")


def od_flows_by_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linked-trip flows for every household income band at once."""
    legs = _legs(spark, data_dir)
    households = read_table(spark, data_dir, "survey_households")
    return ops.od_by_income(ops.linked_trip_endpoints(legs), legs, households)


def od_flows_by_race_ethnicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linked-trip flows for every race and ethnicity group of the travellers at once."""
    legs = _legs(spark, data_dir)
    return ops.od_by_traveller(ops.linked_trip_endpoints(legs), legs, read_table(spark, data_dir, "survey_persons"))


def work_purpose_od_flows(spark: SparkSession, data_dir: str, purpose: str = "Work") -> DataFrame:
    """Linked-trip flows where any leg has the given purpose."""
    legs = _legs(spark, data_dir)
    return ops.od_by_purpose(ops.linked_trip_endpoints(legs), legs, purpose)


def vehicle_dominant_od_flows(spark: SparkSession, data_dir: str, mode: str = "Vehicle") -> DataFrame:
    """Linked-trip flows for trips whose longest-distance mode is the given one, ties included."""
    legs = _legs(spark, data_dir)
    return ops.od_by_dominant_mode(ops.linked_trip_endpoints(legs), legs, mode)


def demographic_trip_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip and household statistics per race and ethnicity group."""
    return ops.demographic_trip_stats(
        _legs(spark, data_dir),
        read_table(spark, data_dir, "survey_persons"),
        read_table(spark, data_dir, "survey_households"),
    )
