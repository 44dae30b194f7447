"""Nightly batch attribution, using the same tables as the streaming job."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from adstitch.events import CLICK, IMPRESSION, JOIN_KEY, EventType
from adstitch.functions.times import DAY, period
from adstitch.operators.attribution import ATTRIBUTED, CLICK_TTL_MS, PENDING
from adstitch.operators.keyed import latest, union_all
from adstitch.operators.retries import Backlog, RetryEverySlot
from adstitch.operators.skew import (
    needs_sample,
    estimate_partition_count,
    estimate_total_bytes,
)
from adstitch.session import SHUFFLE_PARTITIONS_SETTING, configured
from adstitch.sources.folders import Location
from adstitch.sources.outputs import materialize
from adstitch.sources.state import StateTable
from adstitch.streaming.attribution import AttributionJob, ClickedRequests
from adstitch.streaming.events import from_feeds, is_event


class NightlyJob(AttributionJob):
    """Run attribution with one retry slot and one commit per arrival day.

    Unmatched clicks carry over if their deadline is past midnight. A multi-day backfill does all its
    lookups in one join, so it scans the impression table once rather than once per day. The days are
    still committed sequentially.

    A day is complete once every feed has rows for a later day. Incomplete days may still receive
    data, so they share one provisional commit, which the next run recomputes.
    """

    def __init__(
        self,
        folder: Location,
        ttl_ms: int = CLICK_TTL_MS,
        *,
        buckets: int | None = None,
    ):
        super().__init__(folder, RetryEverySlot(DAY, ttl_ms), buckets=buckets)

    @property
    def _ads(self) -> StateTable:
        return StateTable(
            "ads",
            f"{super()._ads.schema}, written_day date",
            latest,
            self._impressions.buckets,
        )

    def unfinished_from_ms(self) -> int | None:
        """Return the midnight following the last finalized day, or None if no day is finalized."""
        last_finalized_day = self.state.last_commit().batch_id
        return None if last_finalized_day is None else (last_finalized_day + 1) * DAY

    def catch_up(
        self, feeds: Mapping[EventType, DataFrame], before_ms: int | None = None
    ) -> None:
        """Process all days after the last finalized one, excluding any that have not ended by `before_ms`."""
        arrival = F.col("arrival_ms")
        prev_day = self.state.last_commit().batch_id
        events = (
            from_feeds(feeds).drop("clock_ms").withColumn("day", period(arrival, DAY))
        )
        if prev_day is not None:
            events = events.filter(arrival >= self.unfinished_from_ms())
        daily_stats = _compute_daily_stats(events)
        days_by_kind = {
            kind: {stat.day for stat in daily_stats if stat.kind == kind.name} - {None}
            for kind in feeds
        }
        days = sorted(set().union(*days_by_kind.values()))
        if before_ms is not None:
            events, days = events.filter(arrival < before_ms // DAY * DAY), [
                d for d in days if d < before_ms // DAY
            ]
            daily_stats = [stat for stat in daily_stats if stat.day in days]
        if not days:
            return
        first_open = min(max(days_by_kind[kind] or days[:1]) for kind in feeds)

        with configured(self.spark, self.settings()):
            # The bucket count is sized for one day's writes, but the lookups shuffle all days at once.
            num_partitions = estimate_partition_count(
                events, sum(stat.bytes for stat in daily_stats)
            )
            with configured(
                self.spark, {SHUFFLE_PARTITIONS_SETTING: str(num_partitions)}
            ):
                clicks = self._settle(events, days, daily_stats)
            if len(days) > 1:
                # Partition by day in one pass to avoid a full scan for each day. Also partition by
                # rejection reason so the quarantine write does not rescan the whole day.
                events = materialize(events, ["day", "rejected"])
            # Days without events have no commit. Clicks that expire on them go into the next commit.
            for day in days:
                if day < first_open or day == days[-1]:
                    self._commit_days(
                        days[0] if prev_day is None else prev_day + 1,
                        day,
                        events,
                        clicks,
                        first_open,
                    )
                    prev_day = day

    def _settle(
        self, events: DataFrame, days: Sequence[int], daily_stats: Sequence[Row]
    ) -> DataFrame:
        """Compute the outcome and `settled_day` of each new or carried-over click. Pending clicks get a later day."""
        pending_clicks = self.state.unmerged(self._waiting)
        clicks = union_all([events.filter(is_event(CLICK)), pending_clicks]).select(
            "seq", "arrival_ms", *CLICK.columns
        )
        pending_requests = ClickedRequests.measure(pending_clicks)
        valid_stats = [stat for stat in daily_stats if stat.rejected is None]
        clicked = ClickedRequests(
            clicks.select(JOIN_KEY),
            pending_requests.count
            + sum(stat.rows for stat in valid_stats if stat.kind == CLICK.name),
            pending_requests.text_bytes
            + sum(stat.key_bytes for stat in valid_stats if stat.kind == CLICK.name),
        )
        row_count = pending_requests.count + sum(stat.rows for stat in valid_stats)

        impressions = clicked.narrow(
            events.filter(is_event(IMPRESSION)).select(*self._impressions.columns)
        )
        if needs_sample(self.spark, row_count):
            # Materialize so that detecting and summarizing hot keys do not each rescan and filter the whole feed.
            impressions = materialize(impressions)
        stored_impressions = self.stored_impressions(events, clicked)
        backlog = Backlog(
            clicks,
            impressions,
            days[-1] * DAY,
            stored=stored_impressions,
            row_count=row_count,
        )

        delay_days = F.col("attempts") - (F.col("outcome") != PENDING).cast("int")
        partition_columns = {
            "settled_day": period("arrival_ms", DAY) + delay_days,
            "carried": (delay_days > 0).cast("int"),
        }
        return materialize(
            self._policy.settle(backlog)
            .withColumns(partition_columns)
            .hint("rebalance", *partition_columns),
            list(partition_columns),
        )

    def _commit_days(
        self,
        start_day: int,
        end_day: int,
        events: DataFrame,
        clicks: DataFrame,
        first_open: int,
    ) -> None:
        settled_day = F.col("settled_day")
        events = events.filter(F.col("day").between(start_day, end_day))
        settled_clicks = clicks.filter(settled_day.between(start_day, end_day))
        attempts = end_day - period("arrival_ms", DAY) + 1
        pending_clicks = clicks.filter(
            (F.col("carried") == 1) & (settled_day > end_day) & (attempts > 0)
        )
        pending_clicks = pending_clicks.select("seq", "arrival_ms", *CLICK.columns)
        ads = settled_clicks.filter(F.col("outcome") == ATTRIBUTED)
        self.state.commit(
            end_day,
            add={
                self._impressions: events.filter(is_event(IMPRESSION)),
                self._quarantine: self._quarantine.conform(
                    events.filter("rejected IS NOT NULL")
                ).hint("rebalance"),
                self._settled: settled_clicks,
                self._ads: ads.withColumn(
                    "written_day", F.date_from_unix_date(settled_day.cast("int"))
                ),
            },
            replace={
                self._waiting: pending_clicks.withColumns(
                    {"outcome": F.lit(PENDING), "attempts": attempts}
                )
            },
            provisional=end_day >= first_open,
        )


def _compute_daily_stats(events: DataFrame) -> list[Row]:
    """Collect row counts and byte sizes by day, event type and rejection reason."""
    return (
        events.groupBy("day", "kind", "rejected")
        .agg(
            F.count("*").alias("rows"),
            estimate_total_bytes(events).alias("bytes"),
            F.sum(F.octet_length(JOIN_KEY)).alias("key_bytes"),
        )
        .collect()
    )
