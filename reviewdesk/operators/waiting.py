"""How long questions wait, counting those that are still open.

An average over finished questions leaves out the slow ones that have no final status yet.  The product-limit
estimate uses them as long as they are known to have waited.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewdesk.functions.days import ntz_micros

FINAL = ("answered", "failed", "canceled")


def answer_time_survival(questions: DataFrame, statuses: DataFrame) -> DataFrame:
    """Per channel and whole minute at which questions were settled: at_risk, settled and share_waiting.

    Questions without a final status wait until the log's last change.  Windows run over one row per channel and minute.
    """
    dated = statuses.filter("created_at IS NOT NULL")
    last = dated.agg(F.max("created_at").alias("log_end"))
    settled = dated.filter(F.col("status").isin(*FINAL)).groupBy(F.col("question_uuid").alias("uuid")).agg(F.min("created_at").alias("settled_at"))
    asked = questions.filter("created_at IS NOT NULL").select("uuid", "user_type_external", "created_at")
    waits = asked.join(settled, "uuid", "left").crossJoin(F.broadcast(last))
    micros = ntz_micros(F.coalesce("settled_at", "log_end")) - ntz_micros("created_at")
    waits = waits.select("user_type_external", F.greatest(F.lit(0), F.floor(micros / 60_000_000)).cast("long").alias("minutes"), "settled_at")
    counts = waits.groupBy("user_type_external", "minutes").agg(F.count(F.lit(1)).alias("waited"), F.count("settled_at").alias("settled"))
    by_wait = Window.partitionBy("user_type_external").orderBy("minutes")
    at_risk = F.sum("waited").over(by_wait.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    counts = counts.withColumn("at_risk", at_risk).filter("settled > 0")
    # Nobody waits on once all at risk are settled, and the logarithm of nothing left isn't a number.
    left = F.col("at_risk") - F.col("settled")
    share = F.exp(F.sum(F.when(left > 0, F.log(left / F.col("at_risk"))).otherwise(0)).over(by_wait))
    return counts.select("user_type_external", "minutes", "at_risk", "settled", F.when(left == 0, 0.0).otherwise(share).alias("share_waiting"))
