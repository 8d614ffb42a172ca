"""Student score summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventfold.operators import analytics
from eventfold.sources.tables import read_table


def score_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per gender (null is a group): students, lowest, highest and mean score."""
    return analytics.score_stats(read_table(spark, tables_dir, "students"))


# Expected-result SQL (DuckDB); the mean is summed as a decimal, as the job does.
SCORE_STATS_SQL = """
SELECT gender, count(*) AS students, min(score) AS min_score, max(score) AS max_score,
       avg(score) AS avg_score
FROM students GROUP BY gender
"""
