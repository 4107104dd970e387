"""Tests for catalogue upserts, year partitions, version history, credits and data quality checks."""

from datetime import date

import pytest

from tests.rows import (
    timestamp_at,
    create_data_dir,
    film,
    make_df,
    make_credits,
    make_raw_record,
    sorted_tuples,
)
from titlekit.plans.catalog import (
    curate,
    dimensions,
    history,
    manual_credits,
    merge,
    quality,
    year_folders,
)
from titlekit.plans.catalog import people as credits
from titlekit.schemas import FILM_CATALOG, MANUAL_CREDITS, RAW_FILMS
from titlekit.sources.catalog_store import CatalogStore
from titlekit.sources.tables import read_catalog


def directed_by(*names):
    return {"cast": [], "crew": make_credits(*names, job="Director")}


def test_upsert_inserts_replaces_and_removes_idempotently(spark, tmp_path):
    catalog_df = make_df(
        spark, FILM_CATALOG, [film(film_id, tagline="Old") for film_id in (1, 2, 3)]
    )
    batch_df = make_df(
        spark,
        RAW_FILMS,
        [
            make_raw_record(1, 2),
            make_raw_record(2, 3, status="Canceled"),
            make_raw_record(3, 4),
            make_raw_record(4, None),
        ],
    )
    store = CatalogStore(spark, str(tmp_path))

    assert merge.upsert_catalog(store, catalog_df, batch_df) == {
        "inserted": 1,
        "replaced": 1,
        "removed": 1,
    }
    assert merge.upsert_catalog(store, catalog_df, batch_df) == {
        "inserted": 0,
        "replaced": 2,
        "removed": 0,
    }
    assert sorted_tuples(read_catalog(spark, str(tmp_path)), "id", "tagline") == [
        (1, "Old"),
        (2, None),
        (4, None),
    ]


def test_change_detection_distinguishes_null_from_empty_and_skips_unchanged_films(
    spark,
):
    catalog_df = curate.curate(
        make_df(
            spark,
            RAW_FILMS,
            [make_raw_record(film_id, film_id) for film_id in (1, 2, 3)],
        )
    )
    batch = [
        make_raw_record(1, 1),
        make_raw_record(2, 2, genres=None, runtime=90),
        make_raw_record(3, 3, title=None),
        make_raw_record(4, 4),
        make_raw_record(5, 5, title=None),
    ]
    assert sorted_tuples(
        merge.describe_changes(
            catalog_df, curate.get_current_films(make_df(spark, RAW_FILMS, batch))
        )
    ) == [
        (2, "updated", "genres|runtime"),
        (3, "removed", None),
        (4, "inserted", None),
    ]


def test_refresh_writes_only_affected_directors(spark, tmp_path):
    catalog = [
        film(film_id, director=name, revenue_musd=5.0)
        for film_id, name in enumerate(["Gone", "Poor", "Same"])
    ]
    batch = [
        make_raw_record(1, 0, credits=directed_by("New")),
        make_raw_record(2, 1, credits=directed_by("Poor"), revenue=0),
    ]
    data_dir = create_data_dir(tmp_path, film_catalog=catalog, raw_films=batch)
    for _ in range(2):
        totals_df = merge.director_table_refresh(
            spark, data_dir, f"{tmp_path}/directors"
        )
        assert sorted_tuples(totals_df) == [
            ("New", 1, 2.0, None),
            ("Poor", 1, None, None),
            ("Same", 1, 5.0, None),
        ]
    written_df = spark.read.parquet(f"{tmp_path}/directors/totals/*").filter("step = 1")
    assert sorted_tuples(written_df, "director") == [("Gone",), ("New",), ("Poor",)]


def test_incremental_upsert_writes_only_changed_films(spark, tmp_path):
    catalog_df = make_df(spark, FILM_CATALOG, map(film, range(50)))
    store = CatalogStore(spark, str(tmp_path))
    batches = [
        [make_raw_record(1, 1)],
        [
            make_raw_record(1, 1),
            make_raw_record(2, 2),
            make_raw_record(3, 3, title=None),
            make_raw_record(4, 77, title=None),
        ],
        [make_raw_record(0, 3)],
    ]
    for batch in batches:
        merge.upsert_catalog(store, catalog_df, make_df(spark, RAW_FILMS, batch))
    assert sorted_tuples(
        spark.read.parquet(f"{tmp_path}/*").filter("step > 0"), "step", "id"
    ) == [(1, 2), (1, 3), (2, 3)]
    assert sorted_tuples(store.read(), "id", "budget_musd") == [
        (film_id, 1.0 if film_id in (1, 2, 3) else None) for film_id in range(50)
    ]


def test_refresh_builds_on_committed_batches_and_aggregates_only_affected_directors(
    spark, tmp_path, as_if_huge, monkeypatch
):
    def make_batch(film_id, director):
        return curate.get_current_films(
            make_df(
                spark,
                RAW_FILMS,
                [make_raw_record(1, film_id, credits=directed_by(director))],
            )
        )

    table = merge.DirectorTable(spark, str(tmp_path))
    table.start_from(
        make_df(
            spark, FILM_CATALOG, [film(1, director="Busy"), film(2, director="Idle")]
        )
    )
    table.refresh(make_batch(3, "Busy"))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(table.totals, "upsert", lambda *_: 1 / 0)
        table.refresh(make_batch(5, "Busy"))

    original_director_totals = merge.director_totals
    aggregated_ids = []
    monkeypatch.setattr(
        merge,
        "director_totals",
        lambda films: aggregated_ids.extend(sorted_tuples(films, "id"))
        or original_director_totals(films),
    )
    table.refresh(make_batch(4, "Busy"))
    assert sorted_tuples(table.totals.read(), "director", "movie_count") == [
        ("Busy", 3),
        ("Idle", 1),
    ]
    assert aggregated_ids == [(1,), (3,), (4,)]


def test_dimension_tables_are_keyed_by_id_and_overwrite_previous_export(
    spark, tmp_path
):
    def make_genres(*entries):
        return [entry and {"id": entry[0], "name": entry[1]} for entry in entries]

    previous_data_dir = create_data_dir(
        tmp_path / "earlier",
        raw_films=[
            make_raw_record(1, 9, belongs_to_collection={"id": 5, "name": "Old"})
        ],
    )
    dimensions.film_dimension_tables(spark, previous_data_dir, f"{tmp_path}/out")
    raw_records = [
        make_raw_record(1, 1, genres=make_genres((7, "Outdated"))),
        make_raw_record(
            2,
            1,
            genres=make_genres(
                None, (None, "Keyless"), (7, "b|c"), (7, "b|c"), (8, "")
            ),
        ),
        make_raw_record(3, 2, genres=make_genres((7, "a"), (9, "b|c"))),
        make_raw_record(4, 3, genres=make_genres((7, "a"), (7, "a")), status="Rumored"),
    ]
    links = dimensions.film_dimension_tables(
        spark, create_data_dir(tmp_path, raw_films=raw_records), f"{tmp_path}/out"
    )
    expected = [
        (1, "7", 2, "b|c"),
        (1, "8", 4, None),
        (2, "7", 0, "b|c"),
        (2, "9", 1, "b|c"),
    ]
    assert sorted_tuples(links.drop("dimension")) == expected
    assert [path.name for path in tmp_path.glob("out/members/dimension=*")] == [
        "dimension=genres"
    ]


def test_overwriting_a_year_leaves_other_partitions_untouched(spark, tmp_path):
    films = [
        film(1, release_date=date(1999, 1, 1)),
        film(2, release_date=date(2020, 1, 1)),
        film(3),
    ]
    year_folders.write_partitioned_by_year(
        make_df(spark, FILM_CATALOG, films), str(tmp_path)
    )
    other_mtimes = {
        path: path.stat().st_mtime_ns
        for path in tmp_path.glob("*/*.parquet")
        if "=2020" not in str(path)
    }

    year_folders.overwrite_year_partitions(
        make_df(spark, FILM_CATALOG, [film(4, release_date=date(2020, 5, 5))]),
        str(tmp_path),
    )
    assert sorted_tuples(read_catalog(spark, str(tmp_path)), "id") == [(1,), (3,), (4,)]
    assert len(other_mtimes) == 2 and other_mtimes == {
        path: path.stat().st_mtime_ns for path in other_mtimes
    }


def test_version_history_handles_a_skewed_film_id(spark):
    budgets = [1] * 150 + [None] * 149 + [1]
    raw_records = [
        make_raw_record(fetch_id, 7, budget=budget)
        for fetch_id, budget in enumerate(budgets)
    ] + [make_raw_record(300, 8), make_raw_record(301, None)]
    versions = history.versions(
        make_df(spark, RAW_FILMS, raw_records + raw_records[:20])
    )
    assert sorted_tuples(
        versions, "id", "version_no", "budget", "valid_from", "valid_to", "fetch_count"
    ) == [
        (7, 1, 1, timestamp_at(minutes=0), timestamp_at(minutes=150), 150),
        (7, 2, None, timestamp_at(minutes=150), timestamp_at(minutes=299), 149),
        (7, 3, 1, timestamp_at(minutes=299), None, 1),
        (8, 1, 1_000_000, timestamp_at(minutes=300), None, 1),
    ]


def test_popularity_gain_uses_latest_non_null_reading_from_an_earlier_day(spark):
    readings = [(0, 9.0), (0, 1.0), (1, None), (5, 4.0), (6, 3.0)]
    raw_records = [
        make_raw_record(
            fetch_id, 7, fetched_at=timestamp_at(days=day), popularity=value
        )
        for fetch_id, (day, value) in enumerate(readings)
    ]
    gains = history.top_daily_popularity_gains(make_df(spark, RAW_FILMS, raw_records))
    assert sorted_tuples(gains) == [
        (timestamp_at(days=5).date(), 1, 7, 4.0, timestamp_at().date(), 3.0)
    ]


def test_people_are_keyed_by_id_and_counted_once_per_film(spark):
    raw_records = [
        make_raw_record(1, 1, credits={"cast": make_credits("Replaced"), "crew": []}),
        make_raw_record(
            2,
            1,
            credits={
                "cast": [None, *make_credits("Kim", "Kim"), *make_credits("Kim")],
                "crew": None,
            },
        ),
        make_raw_record(3, 2, credits=directed_by("Aka", "", None)),
    ]
    current_credits = credits.get_current_credits(
        make_df(spark, RAW_FILMS, raw_records)
    )
    assert sorted_tuples(
        current_credits.filter("kind = 'cast'"), "position", "person_id"
    ) == [(1, 1), (2, 2), (3, 1)]
    assert sorted_tuples(credits.build_people_directory(current_credits)) == [
        (1, "Kim", 1, 1, 1, 1),
        (2, "Kim", 1, 1, 1, 1),
        (3, None, 0, 1, 1, 0),
    ]


def test_duplicate_director_credit_does_not_count_as_co_directing(spark):
    duplicate_credits = {
        "cast": [],
        "crew": make_credits("Zed", job="Director")
        + make_credits("Abe", job="Director"),
    }
    raw_df = make_df(
        spark,
        RAW_FILMS,
        [
            make_raw_record(1, 1, credits=duplicate_credits),
            make_raw_record(2, 2, credits=directed_by("Zed", None), revenue=0),
        ],
    )
    assert sorted_tuples(credits.compute_credited_director_totals(raw_df)) == [
        (1, "Abe", 2, 1, 2.0, None),
        (2, None, 1, 1, None, None),
    ]


def test_column_profile_distinguishes_nulls_from_empty_values(spark):
    rows = [
        ("", 0.0, []),
        (" ", -0.0, [None]),
        (None, 1.5, [{"code": None}]),
        ("", None, None),
    ]
    profile = quality.profile_columns(
        make_df(
            spark, "text string, amount double, list array<struct<code:string>>", rows
        )
    )
    assert sorted_tuples(profile) == [
        ("amount", 4, 1, 0, 2),
        ("list", 4, 1, 1, 3),
        ("text", 4, 1, 2, 2),
    ]


def test_duplicate_detection_ignores_case_and_extra_spaces_but_not_accents(spark):
    titles = ["Élan  Vital", " ÉLAN VITAL ", "Elan Vital", "Élan\tVital", " ", ""]
    shared_fields = {"director": "D", "release_date": date(2000, 1, 1)}
    films = [
        film(film_id, title=title, **shared_fields)
        for film_id, title in enumerate(titles)
    ]
    duplicates = quality.find_duplicate_listings(make_df(spark, FILM_CATALOG, films))
    assert sorted_tuples(duplicates, "id", "main_id", "listing_count") == [
        (0, 0, 2),
        (1, 0, 2),
    ]


def test_name_variants_map_to_the_spelling_with_most_films(spark):
    films = [
        film(1, cast_names="ann lee|Bo| ", director="ANN LEE"),
        film(2, cast_names="ann lee|Ann  Lee|  "),
    ]
    assert sorted_tuples(
        quality.find_name_variants(make_df(spark, FILM_CATALOG, films))
    ) == [
        ("actor", "Ann  Lee", 1, "ann lee", 2),
        ("actor", "ann lee", 2, "ann lee", 2),
    ]


def test_manual_credit_names_resolve_to_catalog_spelling(spark, either_join):
    catalog = [
        film(1, director="Zoë Sørn", cast_names="Al Bo|ガク|Di Fu"),
        film(2, cast_names="Di-Fu|Di Fu"),
    ]
    expected = {
        **dict.fromkeys(["ZOE  SORN", " Zoe\u0308\u00a0Sørn"], ("Zoë Sørn", "variant")),
        **dict.fromkeys(
            ["Ａｌ\u3000Ｂｏ", "al-bo", "Al\tBo", "AlBo"], ("Al Bo", "variant")
        ),
        "カク": ("ガク", "variant"),
        "Di-Fu": ("Di-Fu", "exact"),
        "di fu": ("Di Fu", "ambiguous"),
        "Al Boo": (None, "unknown"),
    }
    manual_credits_df = make_df(
        spark,
        MANUAL_CREDITS,
        [(7, "al bo", "|".join([*expected, "", "\u3000", "AlBo"])), (8, None, "")],
    )
    resolved_df = manual_credits.resolve_names(
        manual_credits_df, make_df(spark, FILM_CATALOG, catalog)
    )
    expected_actors = sorted(
        (7, "actor", name, *match) for name, match in expected.items()
    )
    assert sorted_tuples(resolved_df) == [
        *expected_actors,
        (7, "director", "al bo", "Al Bo", "variant"),
    ]


def test_tiny_and_negative_amounts_are_flagged(spark):
    films = [
        film(1, budget_musd=0.0005, revenue_musd=-1.0),
        film(2, budget_musd=0.001),
        film(3),
    ]
    assert sorted_tuples(
        quality.find_suspect_amounts(make_df(spark, FILM_CATALOG, films)),
        "column_name",
        "problem",
        "roi",
    ) == [
        ("budget_musd", "tiny", -2000.0),
        ("revenue_musd", "negative", -2000.0),
    ]
