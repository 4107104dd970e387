"""Incremental catalogue updates: fetch the requested films from the service, persist the load, and upsert it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from titlekit.plans.catalog.merge import upsert_catalog
from titlekit.plans.ingest.load import (
    load,
    read_recorded_requests,
    load_recorded_service,
)
from titlekit.schemas import TIMESTAMP_NTZ
from titlekit.sources.catalog_store import CatalogStore
from titlekit.sources.folders import Folder
from titlekit.sources.scratch import resolve_output_dir
from titlekit.sources.service import Service
from titlekit.sources.tables import film_catalog

SECOND_LOAD_START = "2025-03-31 00:00:00"


def update_catalog(
    requests: DataFrame, service: Service, initial_catalog: DataFrame, output_dir: str
) -> DataFrame:
    """Fetch one load, upsert it into the catalogue under ``output_dir``, and return the updated catalogue.

    A new catalogue is seeded from ``initial_catalog``. The load's records and failed requests are retained in
    ``<output_dir>/loads/<number>``.
    """
    spark = requests.sparkSession
    loads_dir = f"{output_dir}/loads"
    load_number = (
        max(map(int, Folder(spark, loads_dir).finished_children("[0-9]*")), default=0)
        + 1
    )
    store = CatalogStore.find(spark, output_dir) or CatalogStore.within(
        spark, output_dir
    )
    upsert_catalog(
        store,
        initial_catalog,
        load(requests, service, f"{loads_dir}/{load_number:06d}"),
    )
    return store.read()


def fetch_and_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    film_ids: DataFrame | Sequence[int] | None = None,
    second_load_from: str = SECOND_LOAD_START,
) -> DataFrame:
    """Fetch ``film_requests`` in two loads and merge each in turn into ``film_catalog``, stored in ``output_dir``."""
    requests = read_recorded_requests(spark, data_dir, film_ids)
    service = load_recorded_service(spark, data_dir)
    initial_catalog = film_catalog(spark, data_dir)
    output_path = resolve_output_dir(spark, output_dir, "updated-catalog")
    in_first_load = col("requested_at") < lit(second_load_from).cast(TIMESTAMP_NTZ)
    update_catalog(
        requests.filter(in_first_load), service, initial_catalog, output_path
    )
    return update_catalog(
        requests.filter(~in_first_load), service, initial_catalog, output_path
    )
