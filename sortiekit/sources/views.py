"""Running SQL over a named view, with values bound as parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame


def sql_view(df: DataFrame, name: str, sql: str, args: dict | None = None, global_view: bool = False) -> DataFrame:
    """Register ``df`` as view ``name`` (replacing one of that name) and run ``sql`` on it.

    Values go in ``args`` and are referenced as ``:name`` markers, so they are
    bound as literals and never spliced into the query text.  A global view
    is addressed as ``global_temp.<name>``.
    """
    if global_view:
        df.createOrReplaceGlobalTempView(name)
    else:
        df.createOrReplaceTempView(name)
    return df.sparkSession.sql(sql, args=args or {})
