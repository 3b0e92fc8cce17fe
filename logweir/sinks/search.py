"""Send documents to a search cluster's bulk endpoint directly from the executors."""

import json
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.errors import PermanentError
from logweir.sinks.bulk import bulk_record

# HTTP status codes for transient, retryable failures.
RETRY_STATUSES = (408, 429, 500, 502, 503, 504)


class DocumentRejectedError(PermanentError):
    """The cluster rejected a document or request with a non-retryable error."""


@dataclass(frozen=True)
class HttpTransport:
    """Posts one bulk request and returns the parsed response. Raises OSError if the cluster is unavailable."""

    url: str
    headers: dict[str, str] = field(default_factory=dict, repr=False)
    timeout_seconds: float = 60

    def __call__(self, payload: bytes) -> dict:
        headers = {"Content-Type": "application/x-ndjson", **self.headers}
        request = urllib.request.Request(
            f"{self.url.rstrip('/')}/_bulk", payload, headers
        )
        try:
            with urllib.request.urlopen(
                request, timeout=self.timeout_seconds
            ) as response:
                return json.load(response)
        except urllib.error.HTTPError as error:
            if error.code in RETRY_STATUSES:
                raise
            raise DocumentRejectedError(
                f"the bulk request was refused with status {error.code}"
            ) from error


@dataclass(frozen=True)
class SearchSink:
    """Sends documents in size-limited bulk requests. Documents are overwritten by id, so retries are idempotent."""

    transport: Callable[[bytes], dict]
    request_bytes: int = 5 * 1024 * 1024
    attempts: int = 5
    pause_seconds: float = 1

    def write(self, documents: DataFrame) -> int:
        """Index all documents and return the number sent. Raises if any document cannot be indexed."""

        def send_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            records = (record for batch in batches for record in batch[0].to_pylist())
            yield pa.record_batch({"sent": [self.send(records)]})

        sent_counts = documents.select(bulk_record().cast("binary")).mapInArrow(
            send_partition, "sent bigint"
        )
        return sent_counts.agg(F.sum("sent")).first()[0] or 0

    def send(self, records: Iterable[bytes]) -> int:
        """Send one partition's bulk records in batches and return the number sent."""
        batch, batch_bytes, sent_count = [], 0, 0
        for record in records:
            if batch and batch_bytes + len(record) >= self.request_bytes:
                self._deliver(batch)
                batch, batch_bytes = [], 0
            batch.append(record)
            batch_bytes += len(record) + 1
            sent_count += 1
        if batch:
            self._deliver(batch)
        return sent_count

    def _deliver(self, pending: list[bytes]) -> None:
        last_error = None
        for attempt in range(self.attempts):
            if attempt:
                time.sleep(self.pause_seconds * 2 ** (attempt - 1))
            try:
                response = self.transport(b"\n".join(pending) + b"\n")
            except OSError as error:
                last_error = error
                continue
            if not (pending := _get_retryable_records(pending, response)):
                return
        raise ConnectionError(
            f"{len(pending)} documents undelivered after {self.attempts} attempts"
        ) from last_error


def _get_retryable_records(records: list[bytes], response: dict) -> list[bytes]:
    if not response["errors"]:
        return []
    retryable_records = []
    for record, item in zip(records, response["items"], strict=True):
        result = item["index"]
        if result["status"] in RETRY_STATUSES:
            retryable_records.append(record)
        elif result["status"] >= 300:
            raise DocumentRejectedError(
                f"document {result.get('_id')} was refused: {result.get('error')}"
            )
    return retryable_records
