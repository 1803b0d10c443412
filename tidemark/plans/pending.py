"""What the next run does for each configured table, decided as one DataFrame.

Per active entry, with ``high`` its connection's newest position, ``ck`` its
current checkpoint and ``low`` its change table's oldest position:

=================================  ==========  ==============  ========
condition                          action      from_lsn        to_lsn
=================================  ==========  ==============  ========
no checkpoint row (no replica)     snapshot    NULL            high
no change table                    failed      NULL            NULL
``ck`` above ``high``              failed      NULL            NULL
``ck`` equal to ``high``           none        ck              high
otherwise                          changes     ck, else low    high
=================================  ==========  ==============  ========

A checkpoint below ``low`` is not an error: a file feed's oldest row is not a
retention bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.plans.manifest import active_entries, table_id_column
from tidemark.state.checkpoints import read_checkpoints


def pending_ranges(
    manifest: DataFrame,
    checkpoints: DataFrame,
    high_marks: DataFrame,
    low_marks: DataFrame,
) -> DataFrame:
    """Plan the next run.

    ``high_marks`` is ``connection_id, high_lsn`` (see
    :func:`tidemark.sources.scans.high_watermark`); ``low_marks`` is
    ``source_table, low_lsn`` with one row per existing change table.
    All inputs are small; the result is one row per active entry.
    """
    entries = (
        active_entries(manifest)
        .select("connection_id", "source_table", "target_dataset", "target_table")
        .distinct()
        .withColumn("table_id", table_id_column())
    )
    current = read_checkpoints(checkpoints).select(
        "table_id", F.col("last_lsn").alias("ck"), F.lit(True).alias("has_replica")
    )
    lows = low_marks.select("source_table", F.col("low_lsn").alias("low"), F.lit(True).alias("has_changes"))
    highs = high_marks.select("connection_id", F.col("high_lsn").alias("high"))
    j = entries.join(current, "table_id", "left").join(highs, "connection_id", "left").join(lows, "source_table", "left")
    ck, high = F.col("ck"), F.col("high")
    action = (
        F.when(F.col("has_replica").isNull(), F.lit("snapshot"))
        .when(F.col("has_changes").isNull(), F.lit("failed"))
        .when(ck.isNotNull() & (ck > high), F.lit("failed"))
        .when(ck.isNotNull() & (ck == high), F.lit("none"))
        .otherwise(F.lit("changes"))
    )
    j = j.withColumn("action", action)
    from_lsn = F.when(F.col("action").isin("changes", "none"), F.coalesce(ck, F.col("low")))
    to_lsn = F.when(F.col("action") != "failed", high)
    return j.select(
        "connection_id",
        "target_dataset",
        "target_table",
        "action",
        from_lsn.alias("from_lsn"),
        to_lsn.alias("to_lsn"),
    )
