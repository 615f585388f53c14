"""Write to an external search service from the executors using its bulk API.

A bulk request is a sequence of actions in newline-delimited JSON. The service returns an HTTP
status for each action, so a request can partially succeed.
"""

import hashlib
import json
import random
import sys
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from http import HTTPStatus
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class ActionResponse(NamedTuple):
    """The service's response to a single bulk action."""

    status: int
    error: str | None = None


class ServiceUnavailableError(RuntimeError):
    """Raised when actions still fail with transient errors after retries are exhausted."""


# Takes a request name and its actions, and returns one response per action, in order. Raising
# `OSError` marks the entire request as retryable.
Endpoint = Callable[[str, Sequence[str]], list[ActionResponse]]


@dataclass(frozen=True)
class HttpEndpoint:
    """An index's bulk API endpoint, such as `http://search.example:9200/products/_bulk`."""

    url: str
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    timeout_seconds: float = 60

    def __call__(self, name: str, actions: Sequence[str]) -> list[ActionResponse]:
        headers = {
            "Content-Type": "application/x-ndjson",
            "X-Opaque-Id": name,
            **self.headers,
        }
        request = urllib.request.Request(self.url, "".join(actions).encode(), headers)
        try:
            with urllib.request.urlopen(
                request, timeout=self.timeout_seconds
            ) as response:
                items = json.load(response)["items"]
        except urllib.error.HTTPError as exc:
            if _is_retryable(exc.code):
                raise
            if exc.code != HTTPStatus.REQUEST_ENTITY_TOO_LARGE:
                raise RuntimeError(f"The service refused the request: {exc}") from exc
            if len(actions) == 1:
                return [ActionResponse(exc.code, exc.reason)]
            midpoint = len(actions) // 2
            return self(name, actions[:midpoint]) + self(name, actions[midpoint:])
        results = [result for item in items for result in item.values()]
        return [
            ActionResponse(
                result["status"],
                json.dumps(result["error"]) if "error" in result else None,
            )
            for result in results
        ]


@dataclass(frozen=True)
class BulkPolicy:
    """Size limits and retry settings for bulk requests."""

    max_actions: int = 1000
    max_bytes: int = 5 << 20
    max_attempts: int = 6
    first_pause_seconds: float = 0.5


def build_bulk_action(id_col: str, is_deleted_col: str, document_col: str) -> Column:
    """Build the bulk action for a JSON document: either a delete or a partial upsert."""
    target = F.struct(F.col(id_col).alias("_id"))
    delete = F.concat(F.to_json(F.struct(target.alias("delete"))), F.lit("\n"))
    update = F.concat(
        F.to_json(F.struct(target.alias("update"))),
        F.lit('\n{"doc_as_upsert":true,"doc":'),
        document_col,
        F.lit("}\n"),
    )
    return F.when(F.col(is_deleted_col), delete).otherwise(update)


def send_actions(
    actions: DataFrame, endpoint: Endpoint, policy: BulkPolicy, batch_name: str
) -> DataFrame:
    """Send the `action` column to `endpoint` and add `status`, `error` and `attempts` columns.

    Requests are sent when the result is evaluated and are resent on task retries, so actions must
    be idempotent. A prolonged service outage fails the job instead of dead-lettering valid
    actions.
    """

    def send_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [
                result
                for request in _batch_actions(batch["action"].to_pylist(), policy)
                for result in _send_with_retries(request, endpoint, policy, batch_name)
            ]
            yield (
                batch.append_column(
                    "status", pa.array([r.status for r, _ in results], "int32")
                )
                .append_column(
                    "error", pa.array([r.error for r, _ in results], "string")
                )
                .append_column(
                    "attempts", pa.array([attempts for _, attempts in results], "int32")
                )
            )

    schema = f"{actions.schema.toDDL()}, status int, error string, attempts int"
    return actions.mapInArrow(send_partition, schema)


def _batch_actions(actions: list[str], policy: BulkPolicy) -> Iterator[list[str]]:
    request: list[str] = []
    request_bytes = 0
    for action in actions:
        size = len(action.encode())
        is_full = (
            len(request) == policy.max_actions
            or request_bytes + size > policy.max_bytes
        )
        if request and is_full:
            yield request
            request, request_bytes = [], 0
        request.append(action)
        request_bytes += size
    if request:
        yield request


def _send_with_retries(
    actions: list[str], endpoint: Endpoint, policy: BulkPolicy, batch_name: str
) -> list[tuple[ActionResponse, int]]:
    """Return each action's final response and attempt count, retrying only transient failures."""
    completed: dict[int, tuple[ActionResponse, int]] = {}
    for attempt in range(1, policy.max_attempts + 1):
        if attempt > 1:
            time.sleep(
                policy.first_pause_seconds
                * 2 ** (attempt - 2)
                * random.uniform(0.5, 1.5)
            )
        pending_indices = [
            index for index in range(len(actions)) if index not in completed
        ]
        request = [actions[index] for index in pending_indices]
        digest = hashlib.sha256("".join(request).encode()).hexdigest()[:24]
        try:
            responses = endpoint(f"{batch_name}-{digest}", request)
        except OSError as exc:
            responses = [
                ActionResponse(HTTPStatus.SERVICE_UNAVAILABLE, str(exc))
            ] * len(request)
        for index, response in zip(pending_indices, responses, strict=True):
            if not _is_retryable(response.status):
                completed[index] = (response, attempt)
        if len(completed) == len(actions):
            return [completed[index] for index in range(len(actions))]
    last_failure = next(
        response for response in responses if _is_retryable(response.status)
    )
    raise ServiceUnavailableError(
        f"Gave up after {policy.max_attempts} attempts: {last_failure}"
    )


def _is_retryable(status: int) -> bool:
    """Return whether `status` is a transient failure: a write conflict, throttling or an outage."""
    return (
        status in (HTTPStatus.CONFLICT, HTTPStatus.TOO_MANY_REQUESTS) or status >= 500
    )
