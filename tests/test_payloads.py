"""Tests for JSON payload validation and type coercion. The invalid payloads are synthetic."""

import json

import pytest

from tests.compare import assert_matches_sql, assert_same_rows
from tests.rows import (
    timestamp_at,
    make_cast_entry,
    create_data_dir,
    document,
    make_df,
    make_payload,
    sorted_tuples,
)
from titlekit.plans.ingest import payloads, replay, replay_sql
from titlekit.schemas import FILM_PAYLOADS
from titlekit.sources.tables import read_catalog

MALFORMED = [("$", "malformed")]


def document_with_cast(*entries):
    return document(credits={"cast": list(entries), "crew": []})


def wrong_type_errors(path):
    return [(path, "wrong_type")]


CASES = {
    "plain": (document(), []),
    "indented and reordered": (
        json.dumps(json.loads(document()), indent=2, sort_keys=True),
        [],
    ),
    "escaped key": (document().replace('"title"', r'"title"'), []),
    "undeclared keys": (document(Title=5, extra={"id": None}), []),
    "null credits": (document(credits=None), []),
    "null body": (None, MALFORMED),
    "empty body": ("", MALFORMED),
    "cut off": (document()[:-1], MALFORMED),
    "text after the object": (document() + " trailing", MALFORMED),
    "bracket after the object": (document() + "]", MALFORMED),
    "two objects": (f"{document()},{document()}", MALFORMED),
    "list": (f"[{document()}]", MALFORMED),
    "json null": ("null", MALFORMED),
    "single quotes": (document().replace('"', "'"), MALFORMED),
    "bare NaN": (document(popularity=float("nan")), MALFORMED),
    "missing nullable key": (document(without=["homepage"]), [("homepage", "missing")]),
    "key in another case": (
        document(without=["title"], Title="x"),
        [("title", "missing")],
    ),
    "null title": (document(title=None), [("title", "null")]),
    "number as title": (document(title=5), wrong_type_errors("title")),
    "whole float as int": (document(budget=5.0), []),
    "exponent as int": (document(budget=1e18), []),
    "padded text as int": (document(budget=" +5.0 "), []),
    "boolean as int": (document(budget=True), []),
    "greatest int": (document(budget=2**63 - 1), []),
    "too great an int": (document(budget=2**63), wrong_type_errors("budget")),
    "least int": (document(budget=str(-(2**63))), []),
    "too great an int as text": (
        document(budget=str(2**63)),
        wrong_type_errors("budget"),
    ),
    "fraction as int": (document(budget=5.5), wrong_type_errors("budget")),
    "fraction text as int": (document(budget="5.5"), wrong_type_errors("budget")),
    "bare fraction as int": (document(budget=".0"), []),
    "exponent text as int": (document(budget="1e3", revenue="12500E-2"), []),
    "exponent that leaves a fraction": (
        document(budget="125e-2"),
        wrong_type_errors("budget"),
    ),
    "tiny fraction as int": (
        document(budget="5." + "0" * 30 + "1"),
        wrong_type_errors("budget"),
    ),
    "tiny number as int": (document(budget="1e-400"), wrong_type_errors("budget")),
    "huge exponent as int": (
        document(budget="1e99999999999"),
        wrong_type_errors("budget"),
    ),
    "too great a float": (
        document(popularity="1e400"),
        wrong_type_errors("popularity"),
    ),
    "empty text as int": (document(budget=""), wrong_type_errors("budget")),
    "list as int": (document(budget=[5]), wrong_type_errors("budget")),
    "text as float": (document(popularity="7.5"), []),
    "word as float": (document(popularity="NaN"), wrong_type_errors("popularity")),
    "suffixed text as float": (
        document(popularity="7.5f"),
        wrong_type_errors("popularity"),
    ),
    "word as bool": (document(adult="YeS", video="off"), []),
    "one as bool": (document(adult=1, video=0.0), []),
    "two as bool": (document(adult=2), wrong_type_errors("adult")),
    "other word as bool": (document(adult="maybe"), wrong_type_errors("adult")),
    "object as list": (document(genres={}), wrong_type_errors("genres")),
    "json text as list": (document(genres="[]"), wrong_type_errors("genres")),
    "list as object": (
        document(belongs_to_collection=[]),
        wrong_type_errors("belongs_to_collection"),
    ),
    "null element": (
        document(origin_country=["US", None]),
        [("origin_country.1", "null")],
    ),
    "scalar element": (
        document(genres=[{"id": 1, "name": "x"}, 5]),
        wrong_type_errors("genres.1"),
    ),
    "null cast": (
        document(credits={"cast": None}),
        [("credits.cast", "null"), ("credits.crew", "missing")],
    ),
    "deep fault": (
        document_with_cast(make_cast_entry(), make_cast_entry(order="first")),
        wrong_type_errors("credits.cast.1.order"),
    ),
    "several faults": (
        document(None, genres=[{}]),
        [("genres.0.id", "missing"), ("genres.0.name", "missing"), ("id", "null")],
    ),
}


def run_payload_checks(spark, rows):
    return payloads.check_payloads(make_df(spark, FILM_PAYLOADS, rows))


@pytest.fixture(scope="module")
def findings(spark):
    checked_df = run_payload_checks(
        spark,
        [
            make_payload(payload_id, body)
            for payload_id, (body, _) in enumerate(CASES.values())
        ],
    )
    return dict(zip(CASES, checked_df.orderBy("payload_id").collect()))


@pytest.mark.parametrize("case", CASES)
def test_validation_errors_and_verdict(findings, case):
    result = findings[case]
    expected_errors = CASES[case][1]
    assert sorted(map(tuple, result.faults)) == expected_errors
    assert result.verdict == (
        "malformed"
        if expected_errors == MALFORMED
        else "invalid" if expected_errors else "valid"
    )
    assert (result.record is None) == bool(expected_errors)


def test_coerces_numbers_at_any_depth_and_preserves_strings(spark):
    credits = {"cast": [make_cast_entry(id="+.8e1")], "crew": []}
    body = document(
        str(2**53 + 1),
        budget=" 5.0 ",
        revenue=True,
        popularity="7.5",
        tagline="N/A é",
        credits=credits,
    )
    (record,) = payloads.get_valid_records(
        run_payload_checks(spark, [make_payload(1, body)])
    ).collect()
    assert (record.id, record.budget, record.revenue, record.popularity) == (
        2**53 + 1,
        5,
        1,
        7.5,
    )
    assert (record.tagline, record.production_companies, record.spoken_languages) == (
        "N/A é",
        [],
        None,
    )
    assert record.credits.cast[0].asDict() == {
        "id": 8,
        "name": "Actor 7",
        "character": None,
    }


def test_valid_and_rejected_tables_account_for_all_input_rows(spark, tmp_path):
    rows = [
        make_payload(1, document()),
        make_payload(1, document()),
        make_payload(2, None),
        make_payload(3, document(title=None)),
    ]
    payloads.validate_payloads(
        spark, create_data_dir(tmp_path, film_payloads=rows), f"{tmp_path}/out"
    )
    for table, expected in [("valid", rows[:2]), ("rejected", rows[2:])]:
        stored_df = spark.read.parquet(f"{tmp_path}/out/result={table}").select(
            FILM_PAYLOADS.names
        )
        assert_same_rows(stored_df.toArrow().to_pylist(), expected)


def test_schema_drift_reports_keys_of_declared_objects_only(spark):
    repeated_key_body = document_with_cast(
        make_cast_entry(cast_id=1), make_cast_entry(cast_id=None), None, 5
    )
    rows = [
        make_payload(1, repeated_key_body),
        make_payload(1, repeated_key_body),
        make_payload(2, document_with_cast(make_cast_entry(cast_id=2))),
        make_payload(
            3, json.dumps({"Title": {"hidden": 1}, "genres": {"wrong shape": 1}})
        ),
        make_payload(4, '[{"in a list": 1}]'),
    ]
    assert sorted_tuples(
        payloads.detect_schema_drift(make_df(spark, FILM_PAYLOADS, rows))
    ) == [
        ("Title", 1, timestamp_at(minutes=3), timestamp_at(minutes=3)),
        ("credits.cast.cast_id", 2, timestamp_at(minutes=1), timestamp_at(minutes=2)),
    ]


def test_rule_violated_twice_in_one_document_counts_as_sole_cause(spark):
    null_names_body = document_with_cast(
        make_cast_entry(name=None), make_cast_entry(name=None)
    )
    rows = [
        make_payload(1, null_names_body),
        make_payload(1, null_names_body),
        make_payload(2, null_names_body.replace('"Film 1"', "1")),
    ]
    assert payloads.rank_validation_errors(
        run_payload_checks(spark, rows)
    ).collect() == [
        ("credits.cast.name", "null", 2, 1, timestamp_at(minutes=2), 1),
        ("title", "wrong_type", 1, 0, timestamp_at(minutes=2), 2),
    ]


def test_redirects_use_only_latest_valid_document(spark):
    rows = [
        make_payload(1, document(9), film_id=1),
        make_payload(2, document(1), film_id=1),
        make_payload(3, document(9), film_id=2),
        make_payload(4, document(2, title=None), film_id=2),
    ]
    assert sorted_tuples(payloads.find_redirects(run_payload_checks(spark, rows))) == [
        (2, 9, timestamp_at(minutes=3))
    ]


def test_film_is_stale_when_latest_payload_is_rejected(spark):
    bodies = [
        (1, ""),
        (1, document()),
        (2, document()),
        (2, document(title=None)),
        (3, None),
    ]
    rows = [
        make_payload(payload_id, body, film_id=film_id)
        for payload_id, (film_id, body) in enumerate(bodies)
    ]
    stale_df = payloads.find_stale_films(run_payload_checks(spark, rows))
    assert sorted_tuples(stale_df, "film_id", "verdict", "last_valid_at") == [
        (2, "invalid", timestamp_at(minutes=2)),
        (3, "malformed", None),
    ]


def test_rebuild_quarantines_invalid_document_and_keeps_previous_version(
    spark, tmp_path
):
    rows = [
        make_payload(1, document(title="Kept")),
        make_payload(2, document(title=None)),
    ]
    catalog_df = payloads.rebuild_catalog(
        make_df(spark, FILM_PAYLOADS, rows), str(tmp_path)
    )
    assert sorted_tuples(catalog_df, "id", "title") == [(1, "Kept")]
    assert sorted_tuples(
        spark.read.parquet(f"{tmp_path}/quarantine"), "body", "faults.path"
    ) == [(rows[1]["body"], ["title"])]


def test_replay_recovers_payloads_missing_only_nullable_keys_and_is_idempotent(
    spark, tmp_path
):
    def make_sparse_document(film_id, **overrides):
        credits = {"cast": [{"id": 1, "name": "Only"}], "crew": []}
        return document(
            film_id,
            without=["homepage"],
            credits=credits,
            tagline="Recovered",
            **overrides,
        )

    bodies = [
        *[
            document(1),
            make_sparse_document(1),
            make_sparse_document(2),
            document(2),
            make_sparse_document(3),
            make_sparse_document(3),
            document(4),
        ],
        *[
            make_sparse_document(4, status="Canceled"),
            make_sparse_document(5, status=None),
            make_sparse_document(6, budget="much"),
            document(7, without=["id"]),
        ],
    ]
    rows = [make_payload(payload_id, body) for payload_id, body in enumerate(bodies)]
    data_dir = create_data_dir(tmp_path, film_payloads=rows + rows[:2])
    output_dir = f"{tmp_path}/out"
    still_rejected = [(9, None, "still_rejected"), (10, None, "still_rejected")]
    recovered = [
        (1, 1, "replaced"),
        (2, 2, "superseded"),
        (4, 3, "superseded"),
        (5, 3, "inserted"),
        (7, 4, "removed"),
    ]
    for expected in ([*recovered, (8, 5, "gated"), *still_rejected], still_rejected):
        assert (
            sorted_tuples(replay.replay_quarantine(spark, data_dir, output_dir))
            == expected
        )
        assert sorted_tuples(read_catalog(spark, output_dir), "id", "tagline") == [
            (1, "Recovered"),
            (2, None),
            (3, "Recovered"),
        ]
        quarantine_df = payloads.open_quarantine(spark, output_dir).read()
        assert sorted_tuples(quarantine_df, "payload_id", "body") == [
            (9, bodies[9]),
            (10, bodies[10]),
        ]


def test_replayed_catalog_matches_rebuild_from_all_usable_documents(
    spark, small_tables, tmp_path
):
    replay.replay_quarantine(spark, small_tables, str(tmp_path))
    assert_matches_sql(
        read_catalog(spark, str(tmp_path)),
        replay_sql.CATALOG_AFTER_REPLAY,
        small_tables,
    )
