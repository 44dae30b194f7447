"""Incremental attribution jobs that maintain the impression table, pending clicks and the Ad index."""

import logging
from collections.abc import Callable, Mapping, Sequence
from contextlib import nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from adstitch.events import (
    AD_FIELDS,
    ARRIVAL_ORDER,
    CLICK,
    ENVELOPE_SCHEMA,
    IMPRESSION,
    IMPRESSION_VALUE_COLUMNS,
    JOIN_KEY,
    to_ddl,
)
from adstitch.functions.values import sum_if
from adstitch.operators.attribution import ATTRIBUTED, PENDING
from adstitch.operators.keyed import latest, union_all, with_defaults
from adstitch.operators.retries import Backlog, RetryPolicy, RetryEverySlot
from adstitch.operators.skew import fits_broadcast, find_hot_keys, lookup, needs_sample
from adstitch.session import SHUFFLE_PARTITIONS_SETTING, cached
from adstitch.sources.bucketed import get_or_init_bucket_count
from adstitch.sources.folders import Location
from adstitch.sources.outputs import Output, materialize
from adstitch.sources.replay import Replay
from adstitch.sources.state import StateTable
from adstitch.streaming.events import is_event
from adstitch.streaming.job import StreamingJob


def _repartition_to_buckets(df: DataFrame, buckets: int | None) -> DataFrame:
    """Repartition `df` to match a bucketed table. With more partitions, Spark would shuffle the table instead."""
    return df.repartition(buckets, JOIN_KEY) if buckets else df


@dataclass(frozen=True)
class ClickedRequests:
    """The request IDs of a batch's clicks, with size statistics."""

    ids: DataFrame
    count: int
    text_bytes: int

    @classmethod
    def measure(cls, clicks: DataFrame) -> "ClickedRequests":
        count, key_bytes = clicks.agg(
            F.count("*"), F.sum(F.octet_length(JOIN_KEY))
        ).first()
        return cls(clicks.select(JOIN_KEY), count, key_bytes or 0)

    def narrow(self, df: DataFrame, buckets: int | None = None) -> DataFrame:
        """Semi-join `df` to the clicked request IDs. Bucketed rows and hot-key rows are never shuffled."""
        if fits_broadcast(self.ids, self.count, self.text_bytes):
            ids, hot_keys = F.broadcast(self.ids), []
        else:
            num_partitions = buckets or int(
                self.ids.sparkSession.conf.get(SHUFFLE_PARTITIONS_SETTING)
            )
            fits_memory = fits_broadcast(
                self.ids,
                self.count // num_partitions,
                self.text_bytes // num_partitions,
            )
            ids = _repartition_to_buckets(self.ids.distinct(), buckets).hint(
                "shuffle_hash" if fits_memory else "merge"
            )
            hot_keys = [] if buckets else find_hot_keys(df)
        return lookup(df, ids, "left_semi", hot=hot_keys).select(*df.columns)


class MatchingJob(StreamingJob):
    """Store impressions and assign each click one final outcome, from a stream of `streaming.events`.

    Tables: `impressions` keyed by request ID, `waiting_clicks`, the `settled_clicks` log and `quarantine`.
    State is kept in tables because a per-key stateful function would process all events for a hot request
    ID in a single task.

    Reaching the end of the input does not finalize clicks. A click stays pending as long as further input
    could change its outcome, and readers see its provisional outcome in the meantime.
    """

    # Impression columns that the job retains in addition to the request ID.
    details: Sequence[str] = ("impression_time",)
    is_bucketed = True

    def __init__(
        self,
        folder: Location,
        policy: RetryPolicy = RetryEverySlot(),
        *,
        buckets: int | None = None,
        mirrors: Mapping[str, Callable[[DataFrame], None]] | None = None,
    ):
        """`buckets` is the keyed tables' bucket count (default: one per core), fixed on first use of `folder`."""
        super().__init__(folder, mirrors)
        self._policy = policy
        self._fetched_ahead: DataFrame | None = None
        buckets = (
            get_or_init_bucket_count(folder, buckets) if self.is_bucketed else None
        )
        details_ddl = to_ddl(field for field in AD_FIELDS if field.name in self.details)
        click_ddl = f"{ENVELOPE_SCHEMA}, {to_ddl(CLICK.fields)}"
        match_ddl = (
            f"impression_seq bigint, impression_arrival_ms bigint, {details_ddl}"
        )
        self._impressions = StateTable(
            "impressions",
            f"{ENVELOPE_SCHEMA}, {JOIN_KEY} string, {details_ddl}",
            latest,
            buckets,
        )
        self._waiting = StateTable(
            "waiting_clicks",
            f"{click_ddl}, outcome string, attempts bigint, {match_ddl}",
        )
        self._settled = StateTable("settled_clicks", self._waiting.schema)
        self._quarantine = StateTable(
            "quarantine",
            f"kind string, rejected string, {click_ddl}, {details_ddl}, payload binary",
        )

    @classmethod
    def input_columns(cls) -> set[str]:
        return {"seq", "arrival_ms", *CLICK.columns, *cls.details}

    def seed(self, impressions: DataFrame) -> None:
        """Initialize state from a copy of an existing impression table. No-op if the job already has state."""
        self._seed({self._impressions: impressions})

    def _seed(self, tables: Mapping[StateTable, DataFrame]) -> None:
        if self.state.last_commit().version == 0:
            # Seeded rows get a null envelope, so any later write takes precedence.
            seeds = {
                table: with_defaults(_repartition_to_buckets(df, table.buckets))
                for table, df in tables.items()
            }
            self.state.commit(None, replace=seeds)

    def settings(self) -> dict[str, str]:
        """Match shuffle partitions to the bucket count, so an upsert's aggregation output is already bucketed."""
        buckets = self._impressions.buckets
        return super().settings() | (
            {SHUFFLE_PARTITIONS_SETTING: str(buckets)} if buckets else {}
        )

    def impressions(self) -> DataFrame:
        return self.state.read(self._impressions).drop("seq", "arrival_ms")

    def clicks(self) -> DataFrame:
        """Return all valid clicks so far, finalized or pending, with their matched impressions."""
        return union_all(
            [self.state.read(self._settled), self.state.read(self._waiting)]
        )

    def quarantine(self) -> DataFrame:
        return self.state.read(self._quarantine)

    def play(
        self,
        replay: Replay,
        build_events: Callable[[Callable[[str], DataFrame]], DataFrame],
    ) -> None:
        """Run a replay to completion. `build_events` takes a function that reads a table by name and returns events.

        Scanning the impression table in every batch would be quadratic in the history length. Instead, lookups
        for all batches after the first are prefetched in one pass, and each batch reads only its own partition.
        """
        prefetch_ids = replay.pending()[1:]
        prefetched = (
            self._fetch_ahead(build_events(replay.upcoming)) if prefetch_ids else None
        )
        events = build_events(replay.stream)
        try:
            for delivery_id in replay.deliver():
                self._fetched_ahead = (
                    prefetched.filter(F.col("delivery") == delivery_id)
                    if delivery_id in prefetch_ids
                    else None
                )
                self.start(events).awaitTermination()
        finally:
            self._fetched_ahead = None

    def _fetch_ahead(self, pending_events: DataFrame) -> DataFrame:
        """Prefetch the latest impression, as of the start of each `delivery`, for every request clicked in it."""
        stored = self.state.unmerged(self._impressions).withColumn(
            "delivery", F.lit(-1)
        )
        df = union_all(
            [pending_events.filter(is_event(IMPRESSION) | is_event(CLICK)), stored]
        )
        is_click = F.col("kind").eqNullSafe(CLICK.name)
        version = F.when(~is_click, F.struct(*ARRIVAL_ORDER, *self.details))
        # This aggregation reduces even a hot key to one row per delivery.
        agg_df = df.groupBy(JOIN_KEY, "delivery").agg(
            F.max(version).alias("version"), F.max(is_click).alias("clicked")
        )
        window = (
            Window.partitionBy(JOIN_KEY)
            .orderBy("delivery")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        matches = agg_df.withColumn("version", F.max("version").over(window)).filter(
            "clicked AND version IS NOT NULL"
        )
        return materialize(
            matches.select(JOIN_KEY, "version.*", "delivery").hint(
                "rebalance", "delivery"
            ),
            ["delivery"],
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        # The quarantine schema covers all event columns, including those missing from a single-type stream.
        new_events = self._quarantine.conform(batch_df, "clock_ms", "0L AS attempts")
        pending_clicks = self.state.read(self._waiting).select(
            *ARRIVAL_ORDER, *CLICK.columns, "attempts"
        )
        with cached(
            union_all(
                [new_events, pending_clicks.withColumn("kind", F.lit(CLICK.name))]
            )
        ) as events:
            stats = _compute_batch_stats(events)
            now_ms = self.advance_clock(stats.clock_ms)
            impressions = events.filter(is_event(IMPRESSION)).select(
                *self._impressions.columns
            )
            appends = {}
            if stats.impressions:
                appends[self._impressions] = impressions
            if stats.rejected:
                appends[self._quarantine] = events.filter("rejected IS NOT NULL").hint(
                    "rebalance"
                )
            if not stats.clicks:
                self.state.commit(batch_id, add=appends, clock_ms=now_ms)
                _log_batch(batch_id, stats, {})
                return

            clicks = events.filter(is_event(CLICK)).select(
                "seq", "arrival_ms", *CLICK.columns, "attempts"
            )
            clicked = ClickedRequests(
                clicks.select(JOIN_KEY), stats.clicks, stats.click_key_bytes
            )
            backlog = Backlog(
                clicks,
                clicked.narrow(impressions),
                self.expiry_clock(now_ms, stats.first_impression_ms),
                stored=self.stored_impressions(events, clicked),
                row_count=stats.clicks + stats.impressions,
            )
            # Without caching, hot-key detection and the hot-key summaries would each repeat the impression semi-join.
            maybe_cache = (
                cached
                if stats.impressions
                and needs_sample(events.sparkSession, backlog.row_count)
                else nullcontext
            )
            with maybe_cache(backlog.impressions), cached(
                self._policy.settle(backlog)
            ) as outcomes:
                is_final = self._policy.is_final(now_ms)
                counts = (
                    outcomes.groupBy(
                        F.when(is_final, F.col("outcome")).otherwise(PENDING)
                    )
                    .count()
                    .collect()
                )
                appends[self._settled] = outcomes.filter(is_final)
                appends |= self.on_attributed(
                    outcomes.filter(is_final & (F.col("outcome") == ATTRIBUTED)),
                    clicked,
                )
                overwrites = {self._waiting: outcomes.filter(~is_final)}
                self.state.commit(
                    batch_id, add=appends, replace=overwrites, clock_ms=now_ms
                )
                _log_batch(batch_id, stats, dict(counts))

    def expiry_clock(self, now_ms: int, first_impression_ms: int | None) -> int:
        """Return the time used for expiry checks, given the batch's earliest arrival on the impression source."""
        return now_ms

    def stored_impressions(
        self, events: DataFrame, clicked: ClickedRequests
    ) -> DataFrame:
        """Return impressions from previous batches, including at least the latest for each clicked request."""
        if self._fetched_ahead is None:
            stored = clicked.narrow(
                self.state.unmerged(self._impressions), self._impressions.buckets
            )
        else:
            stored = self._fetched_ahead.drop("delivery")
        matched_clicks = self.state.unmerged(self._waiting).filter(
            F.col(IMPRESSION.time).isNotNull()
        )
        matches = matched_clicks.select(
            *[F.col(f"impression_{c}").alias(c) for c in ARRIVAL_ORDER],
            JOIN_KEY,
            *self.details,
        )
        return stored.unionByName(matches.distinct())

    def on_attributed(
        self, attributed: DataFrame, clicked: ClickedRequests
    ) -> dict[StateTable, DataFrame]:
        """Return additional rows to commit with a batch, given its attributed clicks."""
        return {}


def _compute_batch_stats(events: DataFrame) -> Row:
    return events.agg(
        F.max("clock_ms").alias("clock_ms"),
        F.count_if(is_event(IMPRESSION)).alias("impressions"),
        F.count_if(is_event(CLICK)).alias("clicks"),
        sum_if(is_event(CLICK), F.octet_length(JOIN_KEY)).alias("click_key_bytes"),
        F.count("rejected").alias("rejected"),
        F.min(F.when(F.col("kind") == IMPRESSION.name, F.col("arrival_ms"))).alias(
            "first_impression_ms"
        ),
    ).first()


def _log_batch(batch_id: int, stats: Row, outcome_counts: Mapping[str, int]) -> None:
    counts = {"impressions": stats.impressions, "rejected": stats.rejected} | dict(
        sorted(outcome_counts.items())
    )
    logging.getLogger(__name__).info(
        "Batch %d: %s", batch_id, ", ".join(f"{n} {name}" for name, n in counts.items())
    )


class AttributionJob(MatchingJob):
    """A matching job that also upserts each request's latest attributed click into the `ads` index.

    An Ad stores the impression as of the match; later impressions never update it.
    """

    details = IMPRESSION_VALUE_COLUMNS

    @property
    def _ads(self) -> StateTable:
        return StateTable(
            "ads",
            f"{self._impressions.schema}, click_time bigint",
            latest,
            self._impressions.buckets,
        )

    def seed(self, impressions: DataFrame, ads: DataFrame | None = None) -> None:
        """Initialize state from copies of an existing impression table and Ad index."""
        self._seed(
            {self._impressions: impressions} | ({} if ads is None else {self._ads: ads})
        )

    def _provisional_ads(self) -> DataFrame:
        """Return the provisionally attributed clicks in the open time slot."""
        return self._ads.conform(
            self.state.read(self._waiting).filter(F.col("outcome") == ATTRIBUTED)
        )

    def ads(self) -> DataFrame:
        """Return the Ad index merged with the open slot's provisional Ads. Only the provisional Ads are shuffled."""
        ad = F.struct(
            *[
                name
                for name in self._ads.columns
                if name not in (JOIN_KEY, *ARRIVAL_ORDER)
            ]
        )
        updates = _repartition_to_buckets(
            latest(self._provisional_ads()), self._ads.buckets
        ).select(JOIN_KEY, ad.alias("newer"))
        joined = (
            self.state.read(self._ads)
            .select(JOIN_KEY, ad.alias("indexed"))
            .join(updates, JOIN_KEY, "full")
        )
        return joined.select(
            JOIN_KEY, F.coalesce("newer", "indexed").alias("ad")
        ).select(JOIN_KEY, "ad.*")

    def publish(
        self, names: Sequence[str] = ("impressions", "ads")
    ) -> dict[str, DataFrame]:
        """Write `<folder>/impressions` and `<folder>/ads` as plain Parquet tables with one row per request.

        They show the last commit, and any process may write them, also while the job runs.
        """
        readers = {"impressions": self.impressions, "ads": self.ads}
        return Output(self.spark, self.folder.path).write_all(
            **{name: readers[name]() for name in names}
        )

    def on_attributed(
        self, attributed: DataFrame, clicked: ClickedRequests
    ) -> dict[StateTable, DataFrame]:
        return {self._ads: attributed}
