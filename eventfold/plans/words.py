"""Word counts over text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventfold.operators import analytics
from eventfold.sources.tables import read_table


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every token split at runs of ASCII white space, case-sensitively.

    Tokens are produced inside the scan's stage and counted with a partial
    aggregate per task, so a very common word costs one row per task in the
    shuffle.
    """
    return analytics.word_count(read_table(spark, tables_dir, "word_lines"))


# Expected-result SQL (DuckDB): split at runs of the six ASCII white-space characters.
WORD_COUNT_SQL = r"""
WITH t AS (SELECT unnest(regexp_split_to_array(value, '[ \t\n\x0B\f\r]+')) AS word FROM word_lines)
SELECT word, count(*) AS count FROM t WHERE word <> '' GROUP BY word
"""
