"""Delivery of stored requests to the ERP with bounded parallelism.

The outbox is a table of requests; delivery spreads it over ``parallelism``
partitions (so at most that many requests are in flight) and each task sends
its requests through the caller's transport, keeping the raw response or the
transport error.  Responses are written once to an outcome log that later
steps read; nothing is decided inside the sending task.  Spark may rerun a
task, so delivery is at-least-once: the request carries a stable id (the
invoice id) that the receiver can use to recognise a repeat.
"""

from __future__ import annotations

import datetime as dt
import sys
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Ship the sending loop with the tasks so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RESPONSE_SCHEMA = "request_id string, response string, error string, sent_at timestamp_ntz"


def send_all(transport: Callable[[str], str]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """A ``mapInPandas`` function sending each request of a partition through ``transport``."""

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for request_id, body in zip(batch["request_id"], batch["body"]):
                try:
                    response, error = transport(body), None
                except Exception as exc:
                    response, error = None, f"{type(exc).__name__}: {exc}"
                out.append((request_id, response, error, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)))
            yield pd.DataFrame(out, columns=["request_id", "response", "error", "sent_at"])

    return send


def deliver(outbox: DataFrame, transport: Callable[[str], str], parallelism: int) -> DataFrame:
    """Responses of every ``(request_id, body)`` of ``outbox``, sent at most ``parallelism`` at a time."""
    if parallelism < 1:
        raise ValueError("parallelism must be at least 1")
    return (outbox.select("request_id", "body").repartition(parallelism, "request_id")
            .mapInPandas(send_all(transport), RESPONSE_SCHEMA))


def deliver_to_log(outbox: DataFrame, transport: Callable[[str], str], parallelism: int, log_path: str) -> str:
    """Send the outbox and append the responses to the outcome log at ``log_path`` in one write."""
    deliver(outbox, transport, parallelism).withColumn("logged_on", F.current_date()) \
        .write.mode("append").partitionBy("logged_on").parquet(log_path)
    return log_path
