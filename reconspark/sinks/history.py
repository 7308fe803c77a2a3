"""A history of findings in which each run day's figures and detail rows change together.

Every attempt at a run day writes its tables to folders of its own, partitioned
by report format, year, month and day.  Only then is a commit added that names
the attempt and holds its figures.  Readers follow the last commit of each day:
a stopped attempt is never seen, and a new one replaces all tables of its day at
once, even if it found nothing.  Other days are not touched.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reconspark.sinks.delimited import path_exists

COMMIT = "report_format string, run_date date, run_id bigint, attempt string, committed bigint, figures map<string, bigint>"


class FindingsHistory:
    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def new_attempt(self) -> str:
        return uuid.uuid4().hex

    def write(self, table: str, rows: DataFrame, report_format: str, run_date, attempt: str) -> None:
        """Detail rows of one attempt; nobody sees them before the commit."""
        rows.write.mode("overwrite").parquet(
            f"{self.root}/{table}/report_format={report_format}/year={run_date.year}/month={run_date.month}"
            f"/day={run_date.day}/attempt={attempt}")

    def commit(self, report_format: str, run_date, run_id: int, attempt: str, figures: dict[str, int]) -> None:
        """Make an attempt the current one of its day."""
        row = (report_format, run_date, run_id, attempt, time.time_ns(), figures)
        self.spark.createDataFrame([row], COMMIT).coalesce(1).write.mode("append").parquet(f"{self.root}/commits")

    def commits(self) -> DataFrame:
        """The current commit of each report format and day."""
        path = f"{self.root}/commits"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], COMMIT)
        last = Window.partitionBy("report_format", "run_date").orderBy(F.desc("committed"), F.desc("attempt"))
        return (self.spark.read.schema(COMMIT).parquet(path)
                .withColumn("newer", F.row_number().over(last)).where("newer = 1").drop("newer"))

    def figures(self) -> DataFrame:
        """``run_date, finding, n_rows`` of every finding with rows."""
        return self.commits().select("run_date", F.explode("figures").alias("finding", "n_rows")).where("n_rows > 0")

    def details(self, table: str) -> DataFrame:
        """Detail rows of one table (``source``, ``published`` or ``gaps``) with the ``run_date`` they belong to."""
        rows = self.spark.read.option("basePath", f"{self.root}/{table}").parquet(f"{self.root}/{table}")
        current = self.commits().select("attempt", "run_date")
        return rows.join(current, "attempt").drop("report_format", "year", "month", "day", "attempt")
