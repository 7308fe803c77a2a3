"""Period-bound reads of a relational source.

Two ways in, both one bound query per period:

* :func:`bound_period_queries` runs a user SQL template over views of the
  session (any Spark source registered as a view), binding ``:start`` and
  ``:end`` as parameters rather than pasting text.
* :func:`read_jdbc_by_period` reads a database table through Spark's JDBC
  source with one partition per period, so periods are read in parallel.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def period_bounds(period_start: dt.date, period_end: dt.date) -> dict:
    """Bound values of a period: start 00:00:00 through end 23:59:59.999999."""
    return {
        "start": f"{period_start.isoformat()} 00:00:00",
        "end": f"{period_end.isoformat()} 23:59:59.999999",
    }


def bound_period_queries(spark: SparkSession, sql_template: str, periods) -> DataFrame:
    """Run ``sql_template`` once per period with ``:start`` / ``:end`` bound; tag each result.

    The per-period results are appended into one plan, so all periods run in
    the same job and a failing period fails it.
    """
    parts = []
    for period_start, period_end in periods:
        part = spark.sql(sql_template, args=period_bounds(period_start, period_end))
        parts.append(part.select(
            F.lit(period_start).alias("period_start"), F.lit(period_end).alias("period_end"), "*"
        ))
    if not parts:
        raise ValueError("no periods to query")
    return reduce(lambda a, b: a.unionByName(b), parts)


def read_jdbc_by_period(spark: SparkSession, url: str, table: str, date_column: str, periods,
                        properties: dict | None = None) -> DataFrame:
    """Read ``table`` with one JDBC partition per period (half-open day ranges)."""
    predicates = [
        f"{date_column} >= TIMESTAMP '{s.isoformat()} 00:00:00' AND "
        f"{date_column} < TIMESTAMP '{(e + dt.timedelta(days=1)).isoformat()} 00:00:00'"
        for s, e in periods
    ]
    return spark.read.jdbc(url, table, predicates=predicates, properties=properties or {})
