"""DuckDB SQL equivalents of the name list expressions in ``names``."""


def distinct_names(column: str) -> str:
    """Return SQL for the distinct non-empty names in a pipe-delimited column."""
    return f"list_distinct(list_filter(string_split({column}, '|'), lambda piece: piece <> ''))"


FILM_GENRES = (
    f"(SELECT *, unnest({distinct_names('genres')}) AS genre FROM film_catalog)"
)
FILM_ACTORS = (
    f"(SELECT *, unnest({distinct_names('cast_names')}) AS actor FROM film_catalog)"
)
