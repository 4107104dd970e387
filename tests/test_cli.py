"""End-to-end tests for the command-line interface."""

import pytest

from tests.rows import (
    create_data_dir,
    document,
    film,
    make_payload,
    make_raw_record,
    make_response,
    request,
    sorted_tuples,
)
from titlekit import cli, jobs
from titlekit.plans.ingest.load import load_recorded_service
from titlekit.sources.tables import read_catalog


@pytest.fixture
def titlekit(spark, capsys):
    """Provide a function that runs a CLI command and returns its stdout."""

    def run(*args):
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run


@pytest.fixture
def recorded(tmp_path):
    responses = [
        make_response(request_id, 0, 200, document(request_id))
        for request_id in (1, 2, 3)
    ]
    return create_data_dir(
        tmp_path,
        film_requests=[request(request_id) for request_id in (1, 2, 3, 4)],
        api_responses=responses,
    )


def test_ingest_from_an_id_file(spark, titlekit, recorded, tmp_path):
    (tmp_path / "ids.txt").write_text("1\n3\n4\n")
    titlekit(
        "ingest",
        tmp_path / "out",
        "--ids",
        tmp_path / "ids.txt",
        "--recorded",
        recorded,
    )
    assert sorted_tuples(read_catalog(spark, f"{tmp_path}/out/catalog"), "id") == [
        (1,),
        (3,),
    ]


def test_fetch_then_rebuild(spark, titlekit, recorded, tmp_path):
    titlekit(
        "fetch",
        f"{recorded}/film_requests.parquet",
        tmp_path / "ledger",
        "--recorded",
        recorded,
    )
    titlekit("rebuild", tmp_path / "ledger", tmp_path / "out")
    assert sorted_tuples(read_catalog(spark, f"{tmp_path}/out/catalog"), "id") == [
        (1,),
        (2,),
        (3,),
    ]


def test_live_service_requires_an_access_key(titlekit, tmp_path, monkeypatch):
    monkeypatch.delenv(cli.ACCESS_KEY_ENV_VAR, raising=False)
    with pytest.raises(SystemExit, match=cli.ACCESS_KEY_ENV_VAR):
        titlekit("load", tmp_path, "--url", "https://films.invalid/movie")


def test_rejects_output_directory_containing_the_input(titlekit, tmp_path):
    data_dir = create_data_dir(tmp_path, raw_films=[make_raw_record(1, 1)])
    with pytest.raises(SystemExit, match="holds the input"):
        titlekit("curate", f"file:{data_dir}/raw_films.parquet", f"{data_dir}/")
    with pytest.raises(SystemExit, match="holds the input"):
        titlekit("run", "curate_catalog", data_dir, "--output", data_dir)
    assert list(tmp_path.glob("*/raw_films.parquet/*.parquet"))


def test_curate_merge_rank_and_search(titlekit, tmp_path):
    first_dir = create_data_dir(tmp_path / "first", raw_films=[make_raw_record(1, 1)])
    second_dir = create_data_dir(
        tmp_path / "second",
        raw_films=[make_raw_record(2, 2, revenue=9_000_000, genres=[{"name": "Noir"}])],
    )
    titlekit("curate", f"{first_dir}/raw_films.parquet", tmp_path / "catalog")
    titlekit(
        "merge",
        tmp_path / "catalog",
        f"{second_dir}/raw_films.parquet",
        tmp_path / "merged",
    )

    rank_output = titlekit(
        "rank", tmp_path / "merged", "highest_roi", "--budget-floor", "1"
    )
    assert rank_output.index("Film 2") < rank_output.index("Film 1")
    search_output = titlekit("search", tmp_path / "merged", "--genre", "Noir")
    assert "Film 2" in search_output and "Film 1" not in search_output


def test_report_prints_all_sections(titlekit, tiny_tables):
    output = titlekit("report", f"{tiny_tables}/film_catalog.parquet")
    headings = [
        line for line in output.splitlines() if line.isupper() and line[0].isalpha()
    ]
    assert headings == [
        "HIGHEST REVENUE",
        "HIGHEST ROI",
        "SEARCH",
        "SEGMENTS",
        "FRANCHISES",
        "DIRECTORS",
    ]
    assert "rank|" in output and "median_roi|" in output


def test_charts_writes_one_directory_per_feed(titlekit, tiny_tables, tmp_path):
    titlekit("charts", f"{tiny_tables}/film_catalog.parquet", tmp_path)
    assert len(list(tmp_path.glob("*/_SUCCESS"))) == 5


def test_run_writes_output_for_batch_and_streaming_jobs(spark, titlekit, tmp_path):
    data_dir = create_data_dir(
        tmp_path, film_catalog=[film(1, director="Di")], film_requests=[request(1)]
    )
    assert "Di|" in titlekit(
        "run", "top_directors", data_dir, "--output", tmp_path / "directors"
    )
    assert sorted_tuples(spark.read.parquet(f"{tmp_path}/directors"), "director") == [
        ("Di",)
    ]
    assert "2025-03-01" in titlekit(
        "run", "stream_request_dedup", data_dir, "--output", tmp_path / "queue"
    )
    assert (tmp_path / "queue" / "checkpoint").is_dir()


def test_every_job_is_listed_with_a_description(titlekit):
    lines = [line.split(maxsplit=1) for line in titlekit("jobs").splitlines()]
    assert [name for name, _ in lines] == list(jobs.JOBS)


def test_loaded_records_can_be_curated_and_merged(spark, titlekit, recorded, tmp_path):
    catalog_path = f"{create_data_dir(tmp_path / 'old', film_catalog=[film(9)])}/film_catalog.parquet"
    titlekit("load", tmp_path / "load", "--recorded", recorded)
    titlekit("curate", tmp_path / "load" / "result=loaded", tmp_path / "curated")
    titlekit("merge", catalog_path, tmp_path / "load", tmp_path / "merged")
    assert sorted_tuples(read_catalog(spark, f"{tmp_path}/curated"), "id") == [
        (1,),
        (2,),
        (3,),
    ]
    assert sorted_tuples(read_catalog(spark, f"{tmp_path}/merged"), "id") == [
        (1,),
        (2,),
        (3,),
        (9,),
    ]

    with pytest.raises(SystemExit, match="lacks the columns fetch_id, fetched_at, id"):
        titlekit(
            "merge",
            catalog_path,
            f"{recorded}/film_requests.parquet",
            tmp_path / "refused",
        )
    assert not (tmp_path / "refused").exists()


def test_successive_updates_accumulate_and_compact_into_one_directory(
    spark, titlekit, recorded, tmp_path
):
    catalog_path = f"{create_data_dir(tmp_path / 'old', film_catalog=[film(9)])}/film_catalog.parquet"
    for ids in ("1\n4\n", "3\n"):
        (tmp_path / "ids.txt").write_text(ids)
        titlekit(
            "update",
            catalog_path,
            tmp_path / "out",
            "--ids",
            tmp_path / "ids.txt",
            "--recorded",
            recorded,
        )
    step_dirs = sorted(map(str, tmp_path.glob("out/films/steps-*")))
    assert titlekit("compact", tmp_path / "out").split() == step_dirs
    assert sorted_tuples(read_catalog(spark, f"{tmp_path}/out"), "id") == [
        (1,),
        (3,),
        (9,),
    ]
    assert sorted_tuples(
        spark.read.parquet(f"{tmp_path}/out/loads/000001/result=lost"), "film_id"
    ) == [(4,)]


def test_empty_id_list_does_not_overwrite_the_catalog(
    spark, titlekit, recorded, tmp_path, monkeypatch
):
    monkeypatch.setenv(cli.ACCESS_KEY_ENV_VAR, "made up for the test")
    monkeypatch.setattr(
        cli, "LiveService", lambda client: load_recorded_service(spark, recorded)
    )
    (tmp_path / "ids.txt").write_text("")
    ingest_args = [
        "ingest",
        tmp_path / "out",
        "--ids",
        tmp_path / "ids.txt",
        "--url",
        "https://films.invalid/movie",
    ]
    titlekit(*ingest_args, "--requests", f"{recorded}/film_requests.parquet")
    with pytest.raises(SystemExit, match="nothing to fetch"):
        titlekit(*ingest_args)
    assert read_catalog(spark, f"{tmp_path}/out/catalog").count() == 3


def test_streaming_catalog_supports_rank_but_rejects_merge(titlekit, tmp_path):
    payloads = [
        make_payload(1, document(1)),
        make_payload(2, document(2, status="Canceled")),
    ]
    data_dir = create_data_dir(
        tmp_path,
        film_payloads=payloads,
        raw_films=[make_raw_record(1, 3)],
        film_catalog=[],
    )
    titlekit(
        "run", "stream_payloads_to_catalog", data_dir, "--output", tmp_path / "live"
    )
    rank_output = titlekit("rank", tmp_path / "live", "highest_revenue")
    assert "Film 1" in rank_output and "Film 2" not in rank_output
    with pytest.raises(SystemExit, match="belongs to a stream"):
        titlekit(
            "merge",
            f"{data_dir}/film_catalog.parquet",
            f"{data_dir}/raw_films.parquet",
            tmp_path / "live",
        )
