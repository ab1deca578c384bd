"""Output tables of the load jobs, stored under one root directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from epiloom.operators.flatten import STORED_ORDER
from epiloom.sources.table import Table


class Store:
    """Tables for facts (partitioned by month), locations, rejected downloads and completed load runs."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.facts = Table.by_month(spark, f"{path}/facts")
        self.locations = Table(spark, f"{path}/locations")
        self.rejected_files = Table(spark, f"{path}/rejected_files")
        self.load_runs = Table(spark, f"{path}/load_runs")

    def observations(self) -> DataFrame:
        """Read the facts with a sortable ``obs_id``, as expected by exploration, training and scoring."""
        return self.facts.read_with_months().withColumn("obs_id", struct(*STORED_ORDER))

    def location_info(self) -> DataFrame:
        """Read the location rows; the latest row for each location has the highest ``info_id``."""
        return self.locations.read().withColumnRenamed("record_id", "info_id")
