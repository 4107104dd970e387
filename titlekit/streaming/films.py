"""Streaming jobs that incrementally update the film catalog, franchise totals and popularity ranking.

Each job uses a film's latest record, ordered by fetch time (event time) rather than arrival time.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnotnull, struct, when
from pyspark.sql.types import StructType

from titlekit.operators.latest import latest_per_key
from titlekit.operators.ranking import get_top_n
from titlekit.operators.skew import lookup_join
from titlekit.plans.analytics.league_tables import compute_franchise_totals
from titlekit.plans.catalog.curate import (
    FETCH_ORDER,
    clean_records,
    get_current_films,
    get_latest_fetches,
)
from titlekit.plans.ingest.payloads import (
    ARRIVAL_ORDER,
    check_payloads,
    open_quarantine,
    rejected_payloads,
    get_valid_records,
    drop_valid_bodies,
)
from titlekit.schemas import DOUBLE, BOOLEAN, FLOAT, TIMESTAMP_NTZ, LONG, STRING, record
from titlekit.settings import TOP_N, RELEASED
from titlekit.sources.catalog_store import CatalogStore
from titlekit.sources.scratch import stage_table
from titlekit.sources.versioned import KeyedTable, VersionedTable
from titlekit.streaming.runner import StreamingJob


class LiveCatalog(StreamingJob):
    """Validates incoming payloads, quarantines invalid ones, and upserts the rest into the catalog.

    To read the catalog, pass the job's ``output_dir`` to ``sources.tables.read_catalog``.
    """

    name = "catalog"
    inputs = ("film_payloads",)

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        super().__init__(spark, output_dir)
        self.films = CatalogStore.within(spark, self.output_dir)
        self.quarantine = open_quarantine(spark, self.output_dir)

    def changes(self, payloads: DataFrame) -> DataFrame:
        return drop_valid_bodies(check_payloads(payloads))

    def store(self, batch: DataFrame, step: int) -> None:
        self.films.write(
            get_current_films(get_valid_records(batch), ARRIVAL_ORDER), step
        )
        self.quarantine.append(rejected_payloads(batch), step)

    def result(self) -> DataFrame:
        return self.films.read()


class LiveFranchises(StreamingJob):
    """Incrementally updates franchise totals as films are corrected, moved between franchises or removed.

    A film's state is its latest franchise and metrics. ``members`` stores films bucketed by franchise, and
    ``homes`` is a reverse index of every franchise a film has belonged to, bucketed by film ID. ``buckets`` sets
    the bucket count for both. Each batch reads only the buckets for its films and their franchises, and recomputes
    totals only for those franchises.
    """

    name = "franchises"
    inputs = ("raw_films",)

    _KEY = "belongs_to_collection"
    _FIGURES = record(
        budget_musd=DOUBLE,
        revenue_musd=DOUBLE,
        vote_average=FLOAT,
        fetched_at=TIMESTAMP_NTZ,
        fetch_id=LONG,
    )
    _HOMES = record(belongs_to_collection=STRING, id=LONG)
    _MEMBERS = StructType([*_HOMES, *record(is_member=BOOLEAN), *_FIGURES])
    _TOTALS = record(
        belongs_to_collection=STRING,
        movie_count=LONG,
        total_budget=DOUBLE,
        mean_budget=DOUBLE,
        total_revenue=DOUBLE,
        mean_revenue=DOUBLE,
        mean_rating=DOUBLE,
    )

    def __init__(
        self, spark: SparkSession, output_dir: str | None = None, buckets: int = 16
    ):
        super().__init__(spark, output_dir)
        self._latest = partial(
            latest_per_key, keys=[self._KEY, "id"], order_by=FETCH_ORDER
        )
        bucketed_table = partial(VersionedTable, spark, buckets=buckets)
        self.members = bucketed_table(
            f"{self.output_dir}/members",
            self._MEMBERS,
            self._latest,
            bucket_by=self._KEY,
        )
        self.homes = bucketed_table(
            f"{self.output_dir}/homes",
            self._HOMES,
            lambda df: df.distinct(),
            bucket_by="id",
        )
        self.totals = KeyedTable(
            spark, f"{self.output_dir}/totals", self._TOTALS, [self._KEY]
        )

    def changes(self, records: DataFrame) -> DataFrame:
        films = clean_records(records.filter("id IS NOT NULL"), FETCH_ORDER)
        franchise = when(col("fate") == "kept", col(self._KEY)).alias("franchise")
        return latest_per_key(
            films.select("id", franchise, *self._FIGURES.names), ["id"], FETCH_ORDER
        )

    def store(self, batch: DataFrame, step: int) -> None:
        memberships = stage_table(
            self._memberships(batch, self.homes.read_buckets_of(batch, before=step))
        )
        self.members.append(memberships.rows, step)
        self.homes.append(memberships.rows.filter("is_member"), step)
        affected_keys = stage_table(memberships.rows.select(self._KEY).distinct())
        memberships.discard()
        bucket_members = self.members.read_buckets_of(affected_keys.rows)
        members = self._latest(
            lookup_join(bucket_members, affected_keys, [self._KEY], "id", "semi")
        )
        updated_totals = compute_franchise_totals(members.filter("is_member"))
        self.totals.upsert(
            affected_keys.rows.join(updated_totals, self._KEY, "left"),
            step,
            "movie_count IS NULL",
        )
        affected_keys.discard()

    def _memberships(self, films: DataFrame, franchise_history: DataFrame) -> DataFrame:
        """Return a membership row for each film's current franchise and a tombstone for each former one."""
        current = films.filter("franchise IS NOT NULL").withColumn(
            self._KEY, col("franchise")
        )
        is_member = col("franchise").eqNullSafe(col(self._KEY))
        former = films.join(franchise_history, "id").filter(~is_member).distinct()
        return current.unionByName(former).withColumn("is_member", is_member)

    def result(self) -> DataFrame:
        return self.totals.read()


class LiveMostPopular(StreamingJob):
    """Publishes the most popular released films after each batch.

    Popularity can decrease, so any film may re-enter the top N and all films are stored. A batch normally reads
    only the published shortlist, which is always a contiguous prefix of the full ranking. A full rescan is needed
    only when fewer than ``size`` films remain in the shortlist.
    """

    name = "most-popular"
    inputs = ("raw_films",)

    _FILMS = record(
        id=LONG,
        fetched_at=TIMESTAMP_NTZ,
        fetch_id=LONG,
        title=STRING,
        popularity=DOUBLE,
    )

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str | None = None,
        size: int = TOP_N,
        reserve: int = 490,
    ):
        super().__init__(spark, output_dir)
        self._size, self._reserve = size, reserve
        self._latest = partial(latest_per_key, keys=["id"], order_by=FETCH_ORDER)
        self.films = VersionedTable(
            spark, f"{self.output_dir}/films", self._FILMS, self._latest
        )
        self.shortlist = VersionedTable(
            spark, f"{self.output_dir}/shortlist", self._FILMS
        )

    def changes(self, records: DataFrame) -> DataFrame:
        is_eligible = (col("status") == RELEASED) & isnotnull("title")
        return get_latest_fetches(
            records,
            "title",
            when(is_eligible, col("popularity").cast(DOUBLE)).alias("popularity"),
        )

    def store(self, batch: DataFrame, step: int) -> None:
        self.films.append(batch, step)
        candidates = (
            self._still_ahead(self.shortlist.read(before=step), batch) if step else None
        )
        if candidates is None:
            candidates = self.films.read().filter("popularity IS NOT NULL")
        self.shortlist.replace(
            candidates.orderBy(desc("popularity"), "id").limit(
                self._size + self._reserve
            ),
            step,
        )

    def _still_ahead(
        self, shortlist: DataFrame, updates: DataFrame
    ) -> DataFrame | None:
        """Return films ranked at or above the previous shortlist's cutoff, or None if fewer than ``size`` qualify."""
        sort_key = struct((-col("popularity")).alias("unpopularity"), "id")
        cutoff = shortlist.select(F.max(sort_key)).scalar()
        current = self._latest(shortlist.unionByName(updates))
        candidates = current.filter(isnotnull("popularity") & (sort_key <= cutoff))
        return candidates if candidates.count() >= self._size else None

    def result(self) -> DataFrame:
        films = self.shortlist.read().select("id", "title", "popularity", "fetched_at")
        return get_top_n(films, "popularity", size=self._size)


def stream_payloads_to_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream ``film_payloads`` and return the updated catalog."""
    return LiveCatalog(spark, output_dir).catch_up(data_dir)


def stream_franchise_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream ``raw_films`` and return the franchise totals."""
    return LiveFranchises(spark, output_dir).catch_up(data_dir)


def stream_most_popular(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream ``raw_films`` and return the ten most popular released films."""
    return LiveMostPopular(spark, output_dir).catch_up(data_dir)
