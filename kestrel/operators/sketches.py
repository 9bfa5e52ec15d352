"""One-pass, bounded-memory summaries.

``frequent_items`` is the Misra-Gries summary, kept per partition with at most
``k`` counters and merged as in Agarwal et al., "Mergeable Summaries" (2012):
each estimate undercounts by at most ``total / (k + 1)`` and never overcounts.
Distinct counts use Spark's DataSketches HLL aggregate and quantiles use
``percentile_approx``.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from kestrel.session import materialize


def frequent_items(df: DataFrame, key: str, k: int) -> tuple[DataFrame, int]:
    """Misra-Gries estimates ``(key, est)`` with at most ``k`` rows, and the row total.

    Rows with a null key are not counted. Each partition streams its Arrow
    batches through at most ``k`` counters; partition summaries are summed by
    key and reduced to ``k`` counters again. Only ``k + 1`` counts reach the
    driver, to find the final threshold.
    """
    key_field = df.schema[key]
    out_schema = StructType(
        [
            StructField(key, key_field.dataType, True),
            StructField("est", LongType(), False),
            StructField("is_total", LongType(), False),
        ]
    )

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Defined inside the task function so that it ships with it by value.
        def reduce_counters(counts: pd.Series) -> pd.Series:
            """Keep at most ``k`` counters: subtract the (k+1)-th largest, drop the rest."""
            if len(counts) <= k:
                return counts
            threshold = counts.nlargest(k + 1).iloc[-1]
            return counts[counts > threshold] - threshold

        counters = pd.Series(dtype="int64")
        total = 0
        for batch in batches:
            values = batch[key].dropna()
            total += len(values)
            if values.empty:
                continue
            counters = counters.add(values.value_counts(), fill_value=0).astype("int64")
            counters = reduce_counters(counters)
        out = pd.DataFrame({key: counters.index, "est": counters.values.astype("int64")})
        out["is_total"] = 0
        totals = pd.DataFrame({key: [None], "est": [total], "is_total": [1]})
        yield pd.concat([out, totals], ignore_index=True)

    partial = df.select(key).mapInPandas(summarize, out_schema)
    merged = materialize(partial.groupBy(key, "is_total").agg(F.sum("est").alias("est")))
    total = merged.where("is_total = 1").agg(F.sum("est")).first()[0] or 0
    counters = merged.where("is_total = 0").select(key, "est")
    top = counters.orderBy(F.desc("est")).limit(k + 1).collect()
    threshold = top[k]["est"] if len(top) > k else 0
    result = counters.where(F.col("est") > threshold).select(
        key, (F.col("est") - F.lit(threshold)).alias("est")
    )
    return result, int(total)


def approx_distinct(col: str, lg_config_k: int = 14):
    """HLL estimate of distinct values; exact for small sets, about 0.8% error at lgK 14."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), lg_config_k)).cast("double")


def approx_quantiles(df: DataFrame, value: str, qs: list[float], accuracy: int = 10_000, by: list[str] | None = None) -> DataFrame:
    """Approximate quantiles of ``value`` (rank error about 1 / ``accuracy``)."""
    agg = F.percentile_approx(value, qs, accuracy).alias("qv")
    grouped = df.groupBy(*by) if by else df
    return grouped.agg(agg, F.max(value).alias("max_value"), F.count(value).alias("n"))
