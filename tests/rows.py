"""Builders of small inputs. Every film, person and reply here is made up for the tests."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from titlekit.schemas import TABLES

Row = dict[str, Any]

START = datetime(2025, 3, 1, 12)


def timestamp_at(**offset: float) -> datetime:
    """Return ``START`` plus an offset given as ``timedelta`` keyword arguments."""
    return START + timedelta(**offset)


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Mapping | Sequence]
) -> DataFrame:
    """Build a DataFrame from tuples or dicts. Missing keys become null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def append_table_file(data_dir: Path, table: str, rows: Iterable[Row]) -> None:
    """Append the rows to a table's directory as a new Parquet file."""
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(list(rows), to_arrow_schema(TABLES[table]))
    # Write to a hidden file, then rename it, so a running stream never reads a partial file.
    pq.write_table(arrow_table, table_dir / "_arriving")
    (table_dir / "_arriving").rename(
        table_dir / f"part-{len(list(table_dir.iterdir())):04d}.parquet"
    )


def create_data_dir(base_dir: Path, **tables: Iterable[Row]) -> str:
    """Write the given tables to a data directory under ``base_dir`` and return its path."""
    for table, rows in tables.items():
        append_table_file(base_dir / "tables", table, rows)
    return str(base_dir / "tables")


def read_rows(data_dir: str, table: str) -> list[Row]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in ascending order, nulls first, for comparison with an expected list."""
    rows = [tuple(row) for row in df.select(*(columns or ["*"])).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def film(film_id: int, **values: Any) -> Row:
    """Build a film catalogue row."""
    return {"id": film_id, "title": f"Film {film_id}", "cast_names": "", **values}


def make_credits(*names: str | None, job: str | None = None) -> list[Row]:
    """Build cast or crew entries with ids starting at 1."""
    return [
        {"id": person_id, "name": name, "job": job}
        for person_id, name in enumerate(names, 1)
    ]


def make_raw_record(fetch_id: int, film_id: int | None, **values: Any) -> Row:
    """Build a raw record that passes all quality filters by default. ``fetched_at`` increases with ``fetch_id``."""
    return {
        "fetch_id": fetch_id,
        "fetched_at": timestamp_at(minutes=fetch_id),
        "id": film_id,
        "title": f"Film {film_id}",
        "status": "Released",
        "budget": 1_000_000,
        "revenue": 2_000_000,
        "genres": [],
        "production_companies": [],
        "credits": {"cast": [], "crew": []},
        **values,
    }


def make_cast_entry(person_id: int = 7, **values: Any) -> Row:
    null_fields = dict.fromkeys(
        ["character", "gender", "order", "popularity", "profile_path"]
    )
    return {"id": person_id, "name": f"Actor {person_id}", **null_fields, **values}


def document(film_id: Any = 1, without: Sequence[str] = (), **values: Any) -> str:
    """Build a film document as JSON. By default it is valid and passes all quality filters."""
    nullable_fields = """adult video runtime vote_count popularity vote_average backdrop_path homepage imdb_id
        original_language original_title overview tagline release_date poster_path origin_country
        production_countries spoken_languages belongs_to_collection"""
    content = {
        "id": film_id,
        "title": f"Film {film_id}",
        "status": "Released",
        "budget": 1_000_000,
        "revenue": 2_000_000,
        "genres": [{"id": 1, "name": "Drama"}],
        "production_companies": [],
        "credits": {"cast": [make_cast_entry()], "crew": []},
        **dict.fromkeys(nullable_fields.split()),
        **values,
    }
    return json.dumps(
        {key: value for key, value in content.items() if key not in without}
    )


def make_payload(payload_id: int, body: str | None, **values: Any) -> Row:
    return {
        "payload_id": payload_id,
        "film_id": 1,
        "fetched_at": timestamp_at(minutes=payload_id),
        "body": body,
        **values,
    }


def request(request_id: int, film_id: int | None = None, **values: Any) -> Row:
    film_id = request_id if film_id is None else film_id
    return {
        "request_id": request_id,
        "film_id": film_id,
        "run_name": "nightly",
        "requested_at": START,
        **values,
    }


def make_response(
    request_id: int,
    attempt: int,
    status: int | None,
    body: str | None = None,
    **values: Any,
) -> Row:
    return {
        "request_id": request_id,
        "film_id": request_id,
        "endpoint": "movie",
        "attempt": attempt,
        "http_status": status,
        "body": body,
        "received_at": timestamp_at(seconds=attempt),
        **values,
    }
