"""Tests for cleaning, deduplication and data quality checks."""

import logging
from datetime import date

import pyarrow.parquet as pq

from tests.rows import (
    timestamp_at,
    create_data_dir,
    make_df,
    make_credits,
    make_raw_record,
    sorted_tuples,
)
from titlekit.plans.catalog import curate, records
from titlekit.schemas import FILM_CATALOG, RAW_FILMS
from titlekit.settings import PLACEHOLDER_TEXTS


def apply_cleaning_step(spark, step, column, values, *output_columns):
    """Apply a cleaning step to the given values of one column and return the results in input order."""
    raw_df = make_df(
        spark,
        RAW_FILMS,
        [
            make_raw_record(fetch_id, 1, **{column: value})
            for fetch_id, value in enumerate(values)
        ],
    )
    cleaned_rows = sorted_tuples(
        step(raw_df), "fetch_id", *(output_columns or [column])
    )
    return [row[1] if len(row) == 2 else row[1:] for row in cleaned_rows]


def test_flatten_names_concatenates_names_unmodified(spark):
    genre_lists = [
        None,
        [],
        [None],
        make_credits(None),
        make_credits("", "A|B", None, " c", " c"),
    ]
    assert apply_cleaning_step(spark, records.flatten_names, "genres", genre_lists) == [
        None,
        "",
        "",
        "",
        "|A|B| c| c",
    ]


def test_summarise_credits_extracts_names_sizes_and_first_exact_director(spark):
    non_directors = [
        None,
        *make_credits("Lower", job="director"),
        *make_credits("Co", job="Co-Director"),
    ]
    credits = [
        None,
        {"cast": None, "crew": []},
        {
            "cast": [None, *make_credits("A", None, "A")],
            "crew": non_directors + make_credits("First", "Second", job="Director"),
        },
        {"cast": [], "crew": make_credits(None, "Second", job="Director")},
    ]
    columns = ["cast_names", "cast_size", "crew_size", "director"]
    assert apply_cleaning_step(
        spark, records.summarise_credits, "credits", credits, *columns
    ) == [
        ("", None, None, None),
        ("", None, 0, None),
        ("A|A", 4, 5, "First"),
        ("", 0, 2, None),
    ]


def test_parses_only_valid_dates_in_supported_formats(spark):
    valid_dates = {
        "1999": date(1999, 1, 1),
        "1999-05": date(1999, 5, 1),
        " 2020-02-29 ": date(2020, 2, 29),
    }
    invalid_dates = [
        None,
        "",
        " ",
        "TBA",
        "2019-02-30",
        "0000",
        "1999-5-1",
        "1999-05-01T10:00",
        "1999-05-01\n",
        "\t1999",
        "١٩٩٩",
    ]
    actual = apply_cleaning_step(
        spark,
        records.apply_catalog_types,
        "release_date",
        [*valid_dates, *invalid_dates],
    )
    assert actual == [*valid_dates.values(), *[None] * len(invalid_dates)]


def test_only_exact_placeholder_matches_become_null(spark):
    near_matches = [" N/A", "unknown", " "]
    actual = apply_cleaning_step(
        spark, records.null_placeholders, "tagline", [*near_matches, *PLACEHOLDER_TEXTS]
    )
    assert actual == near_matches + [None] * 9


def test_zero_amounts_become_null_and_negative_amounts_are_preserved(spark):
    budgets = [0, None, -500_000, 1]
    assert apply_cleaning_step(
        spark, records.null_unknown_figures, "budget", budgets, "budget_musd"
    ) == [None, None, -0.5, 1e-6]


def test_rating_is_null_without_votes(spark):
    rows = [
        make_raw_record(fetch_id, 1, vote_count=votes, vote_average=7.5)
        for fetch_id, votes in enumerate([0, None, 1])
    ]
    cleaned_df = records.null_unknown_figures(make_df(spark, RAW_FILMS, rows))
    assert sorted_tuples(cleaned_df, "fetch_id", "vote_average") == [
        (0, None),
        (1, None),
        (2, 7.5),
    ]


def test_invalid_casts_are_flagged_without_raising(spark, tmp_path):
    rows = [
        make_raw_record(1, 2**31, release_date=" "),
        make_raw_record(2, 2**31 - 1, release_date=""),
        make_raw_record(3, None),
    ]
    result_df = records.cast_ids_and_dates(
        spark, create_data_dir(tmp_path, raw_films=rows)
    )
    assert sorted_tuples(result_df, "fetch_id", "id_int", "bad_date") == [
        (1, None, True),
        (2, 2**31 - 1, False),
        (3, None, False),
    ]


def test_audit_assigns_outcomes_and_quarantines_dropped_records(spark, tmp_path):
    sparse_overrides = {"credits": None, "production_companies": None}
    rows = [
        make_raw_record(1, None),
        make_raw_record(2, 10),
        make_raw_record(3, 10, status="Released "),
        make_raw_record(4, 11, title=None, status=None),
        make_raw_record(5, 12, **sparse_overrides),
        make_raw_record(6, 13, **sparse_overrides, runtime=90),
        make_raw_record(7, 14, title=""),
        make_raw_record(7, 14, title=""),
        make_raw_record(8, 14, fetched_at=timestamp_at(days=-1)),
        make_raw_record(9, 15, fetched_at=timestamp_at()),
        make_raw_record(10, 15, fetched_at=timestamp_at()),
    ]
    data_dir = create_data_dir(tmp_path, raw_films=rows)
    outcomes = dict(
        sorted_tuples(
            curate.row_gate_audit(spark, data_dir, f"{tmp_path}/audit"),
            "fetch_id",
            "fate",
        )
    )
    drop_reasons = {
        1: "no_id",
        3: "not_released",
        4: "no_title",
        5: "too_sparse",
        **dict.fromkeys([2, 8, 9], "superseded"),
    }
    assert outcomes == drop_reasons | dict.fromkeys([6, 7, 10], "kept")

    quarantine_df = spark.read.parquet(f"{tmp_path}/audit/result=quarantine")
    assert dict(sorted_tuples(quarantine_df, "record.fetch_id", "fate")) == drop_reasons
    assert sorted_tuples(curate.curate_catalog(spark, data_dir), "id") == [
        (13,),
        (14,),
        (15,),
    ]


def test_curation_rules_are_configurable(spark):
    raw_df = make_df(
        spark,
        RAW_FILMS,
        [
            make_raw_record(1, 1),
            make_raw_record(
                2, 2, status="Director's cut", tagline="tbd", overview="N/A"
            ),
        ],
    )
    rules = curate.CurationRules(placeholders=["tbd"], status="Director's cut")
    assert sorted_tuples(
        curate.curate(raw_df, rules=rules), "id", "tagline", "overview"
    ) == [(2, None, "N/A")]


def test_catalog_is_written_with_gzip_and_omits_missing_input_column(
    spark, tmp_path, caplog
):
    caplog.set_level(logging.INFO, "titlekit")
    make_df(spark, RAW_FILMS, [make_raw_record(1, 1)]).drop(
        "poster_path"
    ).write.parquet(f"{tmp_path}/raw_films.parquet")
    catalog_df = curate.curate_catalog(spark, str(tmp_path), f"{tmp_path}/catalog")

    assert catalog_df.columns == [
        name for name in FILM_CATALOG.names if name != "poster_path"
    ]
    assert "Catalogue columns: id, title" in caplog.text
    (parquet_file,) = (tmp_path / "catalog").glob("*.parquet")
    assert pq.read_metadata(parquet_file).row_group(0).column(0).compression == "GZIP"
