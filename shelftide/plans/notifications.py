"""Notification outbox that throttles and aggregates alerts from a flapping price or stock status.

Whether an alert is sent depends on the last one sent, but no task iterates over a product's alerts sequentially.
Instead, each timestamp points to the first one at least a cooldown period later, and the alerts to send are those
reachable through these pointers. Each iteration doubles the pointers' reach (pointer jumping), so a year of
consecutive daily notifications takes nine iterations, regardless of how many alerts fall in between.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lag, lit, max_by, min_by, pmod

from shelftide.functions.dates import from_micros, to_micros
from shelftide.operators.ordered import OrderedGroups, previous
from shelftide.operators.rows import union_all
from shelftide.session import map_concurrently
from shelftide.sources.scratch import materialize, scratch_scope
from shelftide.sources.store import Store, Write, WriteResult

OUTBOX_TABLE = "alert_outbox"
COOLDOWN_PERIOD = timedelta(hours=24)
NOTIFICATION_GROUP_KEY = ["product_id", "alert_type"]


def fill_outbox(store: Store, cooldown: timedelta = COOLDOWN_PERIOD) -> WriteResult:
    """Upsert and return the notifications that are new or now cover more alerts. Nothing is sent.

    A stored notification may have been delivered, so it is retained even if a backfilled alert would now precede it.
    """
    with scratch_scope():
        changed = notifications(store.read("price_alerts"), cooldown).subtract(
            store.read(OUTBOX_TABLE)
        )
        return store.commit(Write("upsert", OUTBOX_TABLE, changed))[OUTBOX_TABLE]


def notifications(
    alerts: DataFrame, cooldown: timedelta = COOLDOWN_PERIOD
) -> DataFrame:
    """Return the alerts that occur at least `cooldown` after the last one sent for the same product and type.

    Each row includes the number of alerts it covers, and the timestamp and price of the latest. Alerts with a null
    timestamp or type are ignored, and timestamp ties are broken by id.
    """
    if cooldown <= timedelta(0):
        raise ValueError("The quiet period must be positive.")
    alerts_by_time = alerts.dropna(subset=["created_at", "alert_type"]).groupBy(
        *NOTIFICATION_GROUP_KEY, to_micros("created_at").alias("time")
    )
    aggregates = [
        F.min("id").alias("id"),
        count("*").alias("alerts"),
        max_by("new_price", "id").alias("price"),
    ]
    alerts_by_time = materialize(alerts_by_time.agg(*aggregates))
    send_times = _compute_send_times(
        alerts_by_time.select(*NOTIFICATION_GROUP_KEY, "time"),
        cooldown // timedelta(microseconds=1),
    )
    flagged = alerts_by_time.join(
        send_times.withColumn("sent", col("time")),
        [*NOTIFICATION_GROUP_KEY, "time"],
        "left",
    )
    with_previous_send = OrderedGroups(
        flagged, NOTIFICATION_GROUP_KEY, ["time"], shaped_like=alerts_by_time
    ).annotate(earlier=previous("sent"))
    aggregated = with_previous_send.groupBy(
        *NOTIFICATION_GROUP_KEY, coalesce("sent", "earlier").alias("sent_at")
    ).agg(
        min_by("id", "time").alias("alert_id"),
        F.sum("alerts").alias("alert_count"),
        from_micros(F.max("time")).alias("last_alert_at"),
        max_by("price", "time").alias("last_price"),
    )
    created_at = from_micros("sent_at").alias("created_at")
    return aggregated.select(
        "alert_id",
        *NOTIFICATION_GROUP_KEY,
        created_at,
        "alert_count",
        "last_alert_at",
        "last_price",
    )


def _compute_send_times(times: DataFrame, cooldown_micros: int) -> DataFrame:
    send_times = [materialize(_find_session_starts(times, cooldown_micros))]
    pointers = _find_next_allowed_times(times, cooldown_micros).join(
        send_times[0].withColumnRenamed("time", "to"),
        [*NOTIFICATION_GROUP_KEY, "to"],
        "left_anti",
    )
    pointers = materialize(pointers)
    while not pointers.isEmpty():
        reachable = pointers.join(
            union_all(send_times), [*NOTIFICATION_GROUP_KEY, "time"], "left_semi"
        ).selectExpr(*NOTIFICATION_GROUP_KEY, "to AS time")
        next_hops = pointers.selectExpr(
            *NOTIFICATION_GROUP_KEY, "time AS to", "to AS further"
        )
        doubled = pointers.join(next_hops, [*NOTIFICATION_GROUP_KEY, "to"]).selectExpr(
            *NOTIFICATION_GROUP_KEY, "time", "further AS to"
        )
        reachable, pointers = map_concurrently(
            times.sparkSession, materialize, [reachable, doubled]
        )
        send_times.append(reachable)
    return union_all(send_times)


def _find_session_starts(times: DataFrame, cooldown_micros: int) -> DataFrame:
    """Return the timestamps with no alert in the preceding cooldown period. These always trigger a notification."""
    time_buckets = times.groupBy(
        *NOTIFICATION_GROUP_KEY, col("time") - pmod("time", lit(cooldown_micros))
    )
    time_buckets = time_buckets.agg(
        F.min("time").alias("time"), F.max("time").alias("last")
    )
    gap = col("time") - lag("last").over(
        Window.partitionBy(*NOTIFICATION_GROUP_KEY).orderBy("time")
    )
    is_sent = coalesce(gap >= cooldown_micros, lit(True))
    return (
        time_buckets.withColumn("is_sent", is_sent)
        .filter("is_sent")
        .select(*NOTIFICATION_GROUP_KEY, "time")
    )


def _find_next_allowed_times(times: DataFrame, cooldown_micros: int) -> DataFrame:
    """Map each `time` to the first timestamp (`to`) at least a cooldown period later, using a forward as-of join."""
    cooldown_ends = times.select(
        *NOTIFICATION_GROUP_KEY, "time", (col("time") + cooldown_micros).alias("at")
    )
    timeline = union_all(
        [
            times.selectExpr(*NOTIFICATION_GROUP_KEY, "time AS at", "time AS target"),
            cooldown_ends,
        ]
    )
    with_next_time = OrderedGroups(
        timeline, NOTIFICATION_GROUP_KEY, [-col("at"), "time"]
    ).annotate(to=previous("target"))
    return with_next_time.select(*NOTIFICATION_GROUP_KEY, "time", "to").dropna()
