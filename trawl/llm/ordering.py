"""Global order and running totals without bringing all rows to one task.

Values are dealt into ranges of about equal row counts. A range is then small
enough to sort in one task, and what came before it is a sum over ranges.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trawl.session import ship_package


def prepare(spark: SparkSession) -> SparkSession:
    """Ship the package to local Python workers and bound the rows of an Arrow batch."""
    ship_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    return spark


def n_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def range_number(df: DataFrame, value: Column, n: int) -> Column:
    """Number (0 to ``n`` - 1) of the value range of a bigint column, ascending; nulls are in the first.

    The ``n`` cut points are percentiles of all rows, so the driver holds ``n`` numbers.
    """
    shares = [i / n for i in range(1, n)]
    cuts = df.agg(F.percentile_approx(value, shares, 10_000)).first()[0] if shares else []
    bounds = np.unique(np.array(cuts or [], dtype=np.int64))

    @F.arrow_udf("int")
    def number(values: pa.Array) -> pa.Array:
        found = np.searchsorted(bounds, pc.fill_null(values, 0).to_numpy(zero_copy_only=False), side="left")
        return pa.array(np.where(values.is_null().to_numpy(zero_copy_only=False), 0, found).astype(np.int32))

    return number(value)


def totals_before(rows: DataFrame, number: str, amount: str, within: list[str] | None = None) -> DataFrame:
    """Per range (and group of ``within``), the sum of ``amount`` in all earlier ranges, as ``before``.

    The window runs over one row for each range, not over the rows themselves.
    """
    keys = within or []
    sums = rows.groupBy(*keys, number).agg(F.sum(amount).alias("_sum"))
    earlier = Window.partitionBy(*(keys or [F.lit(0)])).orderBy(number).rowsBetween(Window.unboundedPreceding, -1)
    return sums.select(*keys, number, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("before"))
