"""Schemas for the API's film document and for every stored table."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
FLOAT = FloatType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()


def record(*, not_null: Collection[str] = (), **fields: DataType) -> StructType:
    """Build a struct type with the given fields in order, nullable unless listed in ``not_null``."""
    return StructType(
        [
            StructField(name, data_type, name not in not_null)
            for name, data_type in fields.items()
        ]
    )


def _array_without_nulls(element_type: DataType) -> ArrayType:
    return ArrayType(element_type, containsNull=False)


def _entity_struct(**extra_fields: DataType) -> StructType:
    return record(id=LONG, name=STRING, **extra_fields, not_null=("id", "name"))


# API document schemas. Every key is required; nullability determines whether its value may be null.
CREDITS_DOCUMENT = record(
    cast=_array_without_nulls(
        _entity_struct(
            character=STRING,
            gender=LONG,
            order=LONG,
            popularity=DOUBLE,
            profile_path=STRING,
        )
    ),
    crew=_array_without_nulls(
        _entity_struct(
            job=STRING,
            department=STRING,
            gender=LONG,
            popularity=DOUBLE,
            profile_path=STRING,
        )
    ),
    not_null=("cast", "crew"),
)

FILM_DOCUMENT = record(
    id=LONG,
    title=STRING,
    adult=BOOLEAN,
    video=BOOLEAN,
    runtime=LONG,
    vote_count=LONG,
    budget=LONG,
    revenue=LONG,
    popularity=DOUBLE,
    vote_average=DOUBLE,
    backdrop_path=STRING,
    homepage=STRING,
    imdb_id=STRING,
    original_language=STRING,
    original_title=STRING,
    overview=STRING,
    tagline=STRING,
    status=STRING,
    release_date=STRING,
    poster_path=STRING,
    origin_country=_array_without_nulls(STRING),
    genres=_array_without_nulls(_entity_struct()),
    production_companies=_array_without_nulls(
        _entity_struct(logo_path=STRING, origin_country=STRING)
    ),
    production_countries=_array_without_nulls(
        record(iso_3166_1=STRING, name=STRING, not_null=("iso_3166_1", "name"))
    ),
    spoken_languages=_array_without_nulls(
        record(
            english_name=STRING,
            iso_639_1=STRING,
            name=STRING,
            not_null=("english_name", "iso_639_1", "name"),
        )
    ),
    belongs_to_collection=_entity_struct(poster_path=STRING, backdrop_path=STRING),
    credits=CREDITS_DOCUMENT,
    not_null=("id", "title"),
)

VALIDATION_ERRORS = ArrayType(record(path=STRING, problem=STRING))

_COUNTRIES = ArrayType(record(iso_3166_1=STRING, name=STRING))

CREDITS_RECORD = record(
    cast=ArrayType(record(id=LONG, name=STRING, character=STRING)),
    crew=ArrayType(record(id=LONG, name=STRING, job=STRING, department=STRING)),
)

# The fields retained from a valid document.
FILM_RECORD = record(
    id=LONG,
    revenue=LONG,
    budget=LONG,
    popularity=FLOAT,
    runtime=LONG,
    title=STRING,
    vote_count=LONG,
    release_date=STRING,
    vote_average=FLOAT,
    tagline=STRING,
    overview=STRING,
    poster_path=STRING,
    original_language=STRING,
    status=STRING,
    production_companies=ArrayType(record(id=LONG, name=STRING, origin_country=STRING)),
    production_countries=_COUNTRIES,
    spoken_languages=ArrayType(
        record(english_name=STRING, iso_639_1=STRING, name=STRING)
    ),
    belongs_to_collection=record(
        id=LONG, name=STRING, poster_path=STRING, backdrop_path=STRING
    ),
    genres=ArrayType(record(id=LONG, name=STRING)),
    credits=CREDITS_RECORD,
)

FILM_REQUESTS = record(
    request_id=LONG, film_id=LONG, run_name=STRING, requested_at=TIMESTAMP_NTZ
)

API_RESPONSES = record(
    request_id=LONG,
    film_id=LONG,
    endpoint=STRING,
    attempt=INT,
    http_status=INT,
    retry_after=STRING,
    body=STRING,
    received_at=TIMESTAMP_NTZ,
)

FILM_PAYLOADS = record(
    payload_id=LONG, film_id=LONG, fetched_at=TIMESTAMP_NTZ, body=STRING
)

QUARANTINE = StructType(
    [*FILM_PAYLOADS, *record(verdict=STRING, faults=VALIDATION_ERRORS)]
)

RAW_FILMS = StructType([*record(fetch_id=LONG, fetched_at=TIMESTAMP_NTZ), *FILM_RECORD])

FILM_CATALOG = record(
    id=LONG,
    title=STRING,
    tagline=STRING,
    release_date=DATE,
    genres=STRING,
    belongs_to_collection=STRING,
    original_language=STRING,
    budget_musd=DOUBLE,
    revenue_musd=DOUBLE,
    production_companies=STRING,
    production_countries=_COUNTRIES,
    vote_count=LONG,
    vote_average=FLOAT,
    popularity=DOUBLE,
    runtime=LONG,
    overview=STRING,
    spoken_languages=STRING,
    poster_path=STRING,
    cast_names=STRING,
    cast_size=INT,
    director=STRING,
    crew_size=INT,
)

SAVED_SEARCHES = record(
    search_id=LONG, genres=ArrayType(STRING), actor=STRING, director=STRING
)

MANUAL_CREDITS = record(id=LONG, director=STRING, cast_names=STRING)

TABLES = {
    "film_requests": FILM_REQUESTS,
    "api_responses": API_RESPONSES,
    "film_payloads": FILM_PAYLOADS,
    "raw_films": RAW_FILMS,
    "film_catalog": FILM_CATALOG,
    "saved_searches": SAVED_SEARCHES,
    "manual_credits": MANUAL_CREDITS,
}
