"""Read all hits of a query from an external search service in parallel, using a sliced scroll."""

import json
import sys
import urllib.request
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

# Pickle this module by value, so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_KEEP_ALIVE = "5m"

# Calls the service with an HTTP method, path and JSON body, and returns the parsed JSON response.
Client = Callable[[str, str, dict], dict]


@dataclass(frozen=True)
class HttpClient:
    """A JSON client for the service at a base URL, such as `http://search.example:9200`."""

    url: str
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    timeout_seconds: float = 60

    def __call__(self, method: str, path: str, body: dict) -> dict:
        headers = {"Content-Type": "application/json", **self.headers}
        data = json.dumps(body).encode()
        request = urllib.request.Request(self.url + path, data, headers, method=method)
        with urllib.request.urlopen(request, timeout=self.timeout_seconds) as response:
            return json.load(response)


def build_terms_query(text_field: str, clauses: Sequence[Sequence[str]]) -> dict:
    """Build a bool query requiring `text_field` to match at least one term from every clause."""
    return {
        "bool": {"must": [{"terms": {text_field: list(terms)}} for terms in clauses]}
    }


def scan_service(
    spark: SparkSession,
    client: Client,
    index: str,
    query: dict,
    slices: int,
    page_size: int = 100,
) -> DataFrame:
    """Return the `id` and JSON `document` of every hit.

    Use `mapping.parse_json_fields` to parse the documents into typed columns. Each task paginates
    through one slice. A retried task restarts its slice from the beginning.
    """

    def read_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for slice_id in (
            slice_id for batch in batches for slice_id in batch["id"].to_pylist()
        ):
            request = {"query": query, "size": page_size, "sort": ["_doc"]}
            if slices > 1:
                request["slice"] = {"id": slice_id, "max": slices}
            for hits in _fetch_pages(client, index, request):
                documents = [
                    json.dumps(hit["_source"], ensure_ascii=False) for hit in hits
                ]
                yield pa.record_batch(
                    {"id": [hit["_id"] for hit in hits], "document": documents}
                )

    slice_ids = spark.range(slices, numPartitions=slices)
    return slice_ids.mapInArrow(read_slices, "id string, document string")


def _fetch_pages(client: Client, index: str, request: dict) -> Iterator[list[dict]]:
    page = client("POST", f"/{index}/_search?scroll={_KEEP_ALIVE}", request)
    try:
        while True:
            if page["timed_out"] or page["_shards"]["failed"]:
                raise OSError(
                    f"The service answered for only a part of the index {index}"
                )
            if not page["hits"]["hits"]:
                return
            yield page["hits"]["hits"]
            scroll_request = {"scroll": _KEEP_ALIVE, "scroll_id": page["_scroll_id"]}
            page = client("POST", "/_search/scroll", scroll_request)
    finally:
        # Best-effort cleanup: a scroll context that cannot be cleared expires on its own.
        with suppress(OSError):
            client("DELETE", "/_search/scroll", {"scroll_id": page["_scroll_id"]})
