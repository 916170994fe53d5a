"""Requests to the ERP that are sent once, whatever stops on the way.

1. Requests are stored before anything is sent.
2. A sending task notes in the shared folder that it begins a request, sends it, and notes
   the reply at once.  When Spark repeats the task, or a later run resumes after a crash,
   noted replies are taken as they are, and requests that were never begun are sent.
3. A request that was begun and has no noted reply is in doubt: the ERP may have accepted
   it.  It gets a reply row that says so, and isn't sent again.

What a reply means is not decided here.  Speculative execution must be off, since two copies
of a task would send at the same time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
import datetime as dt
import hashlib
import json
from pathlib import Path
import re
import sys

import pandas as pd
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facturo.sinks.tables import read_written

# Ship the sending loop with the tasks so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

REQUESTS = "kind string, key string, upload_id string, number long, members array<string>, body string"
STORED_REQUESTS = f"request_id string, {REQUESTS}"
REPLIES = "request_id string, sent_at timestamp_ntz, response string, error string"
IN_DOUBT = "in doubt: begun, and no reply was noted"


def shared_store(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a shared folder, and the folder's path in it."""
    uri = re.sub("^file:/+", "file:///", folder) if re.match("[a-z][a-z0-9+.-]*:/", folder) else Path(folder).absolute().as_uri()
    return fs.FileSystem.from_uri(uri)


#: The caller's way to the ERP: takes a request's kind and body, gives the raw reply.
Transport = Callable[[str, str], str]


def send_noted(request_id: str, kind: str, body: str, transport: Transport, store: fs.FileSystem, notes: str) -> tuple[str, str | None, str | None]:
    """(time, response, error) of one request: as noted earlier, in doubt, or from sending it now."""
    name = hashlib.sha256(request_id.encode()).hexdigest()
    folder = f"{notes}/{name[:2]}"
    begun, replied = f"{folder}/{name}.begun", f"{folder}/{name}.reply"
    found = [info.type == fs.FileType.File for info in store.get_file_info([begun, replied])]
    if found[1]:
        with store.open_input_stream(replied) as file:
            return tuple(json.loads(file.read()))
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None).isoformat()
    if found[0]:
        return now, None, IN_DOUBT
    store.create_dir(folder, recursive=True)
    with store.open_output_stream(begun) as file:
        file.write(now.encode())
    try:
        reply = now, transport(kind, body), None
    except Exception as exc:
        reply = now, None, f"{type(exc).__name__}: {exc}"
    with store.open_output_stream(f"{replied}.part") as file:
        file.write(json.dumps(reply).encode())
    store.move(f"{replied}.part", replied)
    return reply


class RequestLedger:
    """Stored requests and replies under one shared folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    @property
    def requests(self) -> DataFrame:
        return read_written(self.spark, f"{self.root}/requests", STORED_REQUESTS)

    @property
    def replies(self) -> DataFrame:
        """Every request that has a reply, with it."""
        return self.requests.join(read_written(self.spark, f"{self.root}/replies", REPLIES).dropDuplicates(["request_id"]), "request_id")

    def resume(self, transport: Transport, parallelism: int) -> None:
        """Bring every stored request without a reply to an end, at most ``parallelism`` at a time."""
        if parallelism < 1:
            raise ValueError("parallelism must be at least 1")
        root = self.root

        def send(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            store, path = shared_store(root)
            for batch in batches:
                rows = [(request_id, *send_noted(request_id, kind, body, transport, store, f"{path}/notes"))
                        for request_id, kind, body in zip(batch["request_id"], batch["kind"], batch["body"], strict=True)]
                sent = pd.DataFrame(rows, columns=["request_id", "sent_at", "response", "error"])
                yield sent.assign(sent_at=pd.to_datetime(sent["sent_at"], format="ISO8601"))

        answered = read_written(self.spark, f"{root}/replies", REPLIES).select("request_id")
        waiting = self.requests.select("request_id", "kind", "body").join(answered, "request_id", "left_anti")
        if not waiting.isEmpty():
            waiting.repartition(parallelism, "request_id").mapInPandas(send, REPLIES).write.mode("append").parquet(f"{root}/replies")

    def send(self, requests: DataFrame, transport: Transport, parallelism: int) -> None:
        """Store ``requests`` (see REQUESTS), then send them, and what an earlier run left unsent.

        A kind and key may be requested again; each time is a request of its own.
        """
        earlier = self.requests.groupBy("kind", "key").agg(F.count(F.lit(1)).alias("_earlier"))
        numbered = requests.join(earlier, ["kind", "key"], "left").withColumn(
            "request_id", F.concat_ws(":", "kind", "key", F.coalesce("_earlier", F.lit(0)).cast("string"))).drop("_earlier")
        numbered.write.mode("append").parquet(f"{self.root}/requests")
        self.resume(transport, parallelism)
