"""The HTTP side of fetching, which runs inside tasks: one kept-alive connection, paced, with retries."""

from __future__ import annotations

import json
import re
import time
from collections.abc import Callable, Generator, Iterator
from contextlib import closing
from dataclasses import dataclass, field
from datetime import datetime, timezone
from http.client import HTTPConnection, HTTPException, HTTPSConnection
from typing import Any
from urllib.parse import urlencode, urljoin, urlsplit, urlunsplit

import pyarrow as pa

from titlekit.settings import (
    CALLS_PER_SECOND,
    CONNECTIONS,
    MAX_ATTEMPTS,
    TIMEOUT_SECONDS,
)

HTTP_TOO_MANY_REQUESTS = 429
_REDIRECT_STATUS_CODES = (301, 302, 303, 307, 308)
_MAX_REDIRECTS = 10

# A Retry-After header is honoured only in this form; dates, fractions and negative numbers are not.
RETRY_AFTER_PATTERN = " *([0-9]{1,9}) *"

_INVALID_JSON = object()
_REQUESTS_PER_OUTPUT_BATCH = 256

Response = dict[str, Any]


def open_connection(base_url: str, timeout_seconds: float) -> HTTPConnection:
    """A connection to the service's host, which opens on first use and again whenever it has been closed."""
    address = urlsplit(base_url)
    kind = HTTPSConnection if address.scheme == "https" else HTTPConnection
    return kind(address.netloc, timeout=timeout_seconds)


@dataclass(frozen=True)
class Client:
    """How to call the film service: ``<base_url>/<film id>`` and ``<base_url>/<film id>/credits``.

    ``connections`` tasks fetch at once, and each spaces its calls so that together they stay within
    ``calls_per_second``.
    """

    base_url: str
    access_key: str = field(repr=False)
    connections: int = CONNECTIONS
    calls_per_second: float = CALLS_PER_SECOND
    timeout_seconds: float = TIMEOUT_SECONDS
    max_tries: int = MAX_ATTEMPTS
    connect: Callable[[str, float], HTTPConnection] = open_connection
    sleep: Callable[[float], None] = time.sleep

    def __post_init__(self) -> None:
        if not self.access_key:
            raise ValueError("The film service needs an access key.")
        if urlsplit(self.base_url).scheme not in ("http", "https"):
            raise ValueError(
                f"The film service needs an http or https address, not {self.base_url!r}."
            )

    def call_for(
        self, requests: Iterator[pa.RecordBatch], schema: pa.Schema
    ) -> Iterator[pa.RecordBatch]:
        """Work through one task's requests in order, yielding the reply to every try."""
        with closing(self.connect(self.base_url, self.timeout_seconds)) as connection:
            for batch in requests:
                for start in range(0, len(batch), _REQUESTS_PER_OUTPUT_BATCH):
                    some = batch.slice(start, _REQUESTS_PER_OUTPUT_BATCH).to_pylist()
                    replies = [
                        reply
                        for request in some
                        for reply in self._replies(connection, request)
                    ]
                    yield pa.RecordBatch.from_pylist(replies, schema)

    def _replies(
        self, connection: HTTPConnection, request: dict[str, Any]
    ) -> Iterator[Response]:
        match (yield from self._ask(connection, request, "movie")):
            case {"credits": dict()}:
                pass
            case dict() as film if film:
                yield from self._ask(connection, request, "credits")

    def _ask(
        self, connection: HTTPConnection, request: dict[str, Any], endpoint: str
    ) -> Generator[Response, None, Any]:
        """Yield each try's reply until one is JSON under a good status, and return that JSON."""
        target = self._target(request["film_id"], endpoint)
        for attempt in range(self.max_tries):
            reply = self._call(
                connection, target, f"{request['request_id']}/{endpoint}/{attempt}"
            )
            yield {**request, **reply, "endpoint": endpoint, "attempt": attempt}
            answer = _parse_response_body(reply)
            if answer is not _INVALID_JSON:
                return answer
            wait = _get_backoff_seconds(reply, attempt)
            if wait > self.timeout_seconds:
                # The far end would drop the idle connection, and finding that out would cost a try.
                connection.close()
            self.sleep(wait)
        return None

    def _target(self, film_id: int, endpoint: str) -> str:
        film = f"{urlsplit(self.base_url).path.rstrip('/')}/{film_id}"
        key = urlencode({"api_key": self.access_key})
        return (
            f"{film}?{key}&append_to_response=credits"
            if endpoint == "movie"
            else f"{film}/credits?{key}"
        )

    def _call(self, connection: HTTPConnection, target: str, call_id: str) -> Response:
        next_turn = time.monotonic() + self.connections / self.calls_per_second
        reply: Response = {"http_status": None, "retry_after": None, "body": None}
        try:
            reply.update(self._get(connection, urljoin(self.base_url, target), call_id))
        except (OSError, HTTPException, ValueError):
            connection.close()
        reply["received_at"] = datetime.now(timezone.utc).replace(tzinfo=None)
        if (pause := next_turn - time.monotonic()) > 0:
            self.sleep(pause)
        return reply

    def _get(
        self,
        connection: HTTPConnection,
        url: str,
        call_id: str,
        redirects: int = _MAX_REDIRECTS,
    ) -> Response:
        """One try. Redirects are followed, on a connection of their own if need be, but never from https to http."""
        address = urlsplit(url)
        target = urlunsplit(("", "", address.path or "/", address.query, ""))
        connection.request(
            "GET",
            target,
            headers={"Accept": "application/json", "X-Request-Id": call_id},
        )
        response = connection.getresponse()
        body = response.read().decode("utf-8", errors="replace")
        if (
            redirects
            and response.status in _REDIRECT_STATUS_CODES
            and (location := response.getheader("Location"))
        ):
            moved = urlsplit(urljoin(url, location))
            if moved[:2] == address[:2]:
                return self._get(connection, moved.geturl(), call_id, redirects - 1)
            if moved.scheme in ("https", address.scheme):
                with closing(
                    self.connect(moved.geturl(), self.timeout_seconds)
                ) as elsewhere:
                    return self._get(elsewhere, moved.geturl(), call_id, redirects - 1)
        return {
            "http_status": response.status,
            "retry_after": response.getheader("Retry-After"),
            "body": body,
        }


def _parse_response_body(reply: Response) -> Any:
    if reply["http_status"] is None or reply["http_status"] >= 400:
        return _INVALID_JSON
    try:
        # ``int`` refuses NaN and Infinity, which Python would otherwise accept as JSON.
        return json.loads(reply["body"], parse_constant=int)
    except (ValueError, RecursionError):
        return _INVALID_JSON


def _get_backoff_seconds(reply: Response, attempt: int) -> int:
    asked = reply["http_status"] == HTTP_TOO_MANY_REQUESTS and re.fullmatch(
        RETRY_AFTER_PATTERN, reply["retry_after"] or ""
    )
    return int(asked[1]) if asked else 2**attempt
