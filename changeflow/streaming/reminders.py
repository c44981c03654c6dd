"""Reminders for new customers who have not ordered yet, from the order and customer change logs together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.operators.customers import signup_reminders
from changeflow.operators.records import inserted_orders, to_messages
from changeflow.sources.log import append_log, read_log, read_log_stream, read_messages
from changeflow.streaming.jobs import Trigger

REMINDER = "customer_id long, signed_up_at timestamp, due_at timestamp, name string, email string"


def signup_reminders_stream(
    spark: SparkSession,
    customer_log: str,
    order_log: str,
    output: str,
    checkpoint: str,
    wait: str = "24 hours",
    trigger: Trigger = None,
    backend: str = "parquet",
    options: dict[str, str] | None = None,
):
    """Publish one message per customer who placed no order within ``wait`` of signing up.

    The order log's newest time is the job's clock. Each micro-batch publishes what fell due since the clock of the one before, which is
    kept beside the checkpoint, and what was due already when its sign-up arrived. A batch that is run again after a failure finds the
    same clock and replaces its own messages, so nothing earlier has to be read to publish each reminder once.
    """
    clocks = f"{checkpoint.rstrip('/')}-clock"

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        before = spark.read.parquet(f"{clocks}/batch={batch_id - 1}").first()[0] if batch_id else None
        clock = F.greatest(F.lit(before).cast("timestamp"), F.max(F.when(F.col("of_orders"), F.col("log_ts")))).alias("clock")
        batch.agg(clock).write.mode("overwrite").parquet(f"{clocks}/batch={batch_id}")
        now = spark.read.parquet(f"{clocks}/batch={batch_id}").first()[0]
        if now is not None:
            people, orders = (read_log(spark, log, backend, options=options) for log in (customer_log, order_log))
            due = signup_reminders(people, inserted_orders(orders, dedupe=False), F.lit(now), wait)
            arrived = batch.where(~F.col("of_orders")).select("log_partition", "log_offset", F.lit(True).alias("arrived")).distinct()
            news = due.join(arrived, ["log_partition", "log_offset"], "left").where(F.col("arrived") | F.lit(before is None) | (F.col("due_at") > F.lit(before).cast("timestamp")))
            reminders = news.select("customer_id", "signed_up_at", "due_at", "name", "email")
            append_log(to_messages(reminders, key=F.col("customer_id")), output, batch_id, backend, options)
        batch.unpersist()

    both = [read_log_stream(spark, log, backend, options=options, spread=False).select("log_partition", "log_offset", "log_ts", F.lit(of_orders).alias("of_orders"))
            for log, of_orders in ((order_log, True), (customer_log, False))]
    writer = both[0].unionByName(both[1]).writeStream.option("checkpointLocation", checkpoint).foreachBatch(publish)
    return writer.trigger(**(trigger or {"processingTime": "1 minute"})).start()


def published_reminders(spark: SparkSession, output: str) -> DataFrame:
    """Every reminder in the output log."""
    return read_messages(spark, output).select(F.from_json("msg_value", REMINDER).alias("m")).select("m.*")
