"""Posting and confirming invoices, and storing what the ERP made of them.

Everything lies in one folder: a ledger of requests and replies, and the current state of
all stored invoices.  Each function can stop at any point and be run again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facturo import schemas
from facturo.operators import outcomes, payloads, writeback
from facturo.operators.admission import AdmissionBook, billing_period
from facturo.operators.consolidated import ConsolidatedBook
from facturo.operators.requests import request_states
from facturo.operators.sequence import sequence_within
from facturo.rules import Rules
from facturo.sinks.ledger import RequestLedger, Transport
from facturo.sinks.tables import write_snapshot
from facturo.sinks.versions import VersionedTable
from facturo.sources.tables import Tables

def snapshot_invoice_state(history: DataFrame, root: str) -> str:
    """Write the latest state of every stored invoice as a new snapshot under ``root``.

    The log itself is only read; applying the same log again, or in another
    order, writes the same state.
    """
    return write_snapshot(outcomes.current_state(history), root)


def ledger_of(tables: Tables, folder: str) -> RequestLedger:
    return RequestLedger(tables.spark, f"{folder.rstrip('/')}/ledger")


def invoice_state(tables: Tables, folder: str) -> VersionedTable:
    return VersionedTable(tables.spark, f"{folder.rstrip('/')}/invoice_state")


def with_outcomes(tables: Tables, folder: str) -> Tables:
    """The tables with what was posted, confirmed and stored in ``folder`` added.

    Imports that read these tables see the stored invoices: an admission confirmed here
    counts as a repeat from then on.
    """
    replies = ledger_of(tables, folder).replies
    posts = replies.where("kind = 'post'").select(
        "upload_id", F.col("number").cast("int").alias("batch_no"), F.col("members").alias("invoice_keys"), "sent_at", "response")
    confirms = replies.where("kind = 'confirm'").select(F.col("key").alias("document_code"), F.col("sent_at").alias("received_at"), "response")
    journal = replies.where("kind = 'journal'").select("upload_id", F.col("number").alias("row_no"), "sent_at", "response", "error")
    return tables.replacing(
        invoice_post_replies=tables.invoice_post_replies.unionByName(posts),
        invoice_confirm_replies=tables.invoice_confirm_replies.unionByName(confirms),
        journal_replies=tables.journal_replies.unionByName(journal),
        invoice_history=tables.invoice_history.unionByName(invoice_state(tables, folder).read(schemas.INVOICE_HISTORY)))


def states_of(tables: Tables, rules: Rules) -> DataFrame:
    """What became of every request that the tables know of."""
    return request_states(tables.invoice_post_replies, tables.invoice_confirm_replies, tables.journal_replies, rules)


def settled_keys(states: DataFrame, kind: str, checked: DataFrame | None) -> DataFrame:
    """Keys that mustn't be sent again: accepted ones, and those in doubt unless somebody has checked them."""
    found = states.where((F.col("kind") == kind) & F.col("state").isin("accepted", "in_doubt"))
    if checked is not None:
        found = found.join(checked.select("kind", "key").withColumn("state", F.lit("in_doubt")), ["kind", "key", "state"], "left_anti")
    return found.select("key")


def _sendable(tables: Tables, flow: str, rules: Rules) -> tuple[DataFrame, tuple[str, str]]:
    """(upload_id, invoice, payload) of every invoice of ``flow`` whose upload may be sent, and their SOAP operation."""
    if flow == rules.flow_consolidated:
        book = ConsolidatedBook(tables, rules)
        found = payloads.consolidated_payloads(book.invoices, book.header_fields, book.sales_line, book.annex, book.dimensions,
                                               billing_period(tables.uploads, rules), rules)
        sendable = book.invoice_table.where("sendable").select("upload_id", "nit")
        return found.join(sendable, ["upload_id", "nit"], "left_semi").withColumnRenamed("nit", "invoice"), payloads.CONSOLIDATED_OPERATION
    book = AdmissionBook(tables, rules)
    to_send = book.resolved.join(book.gate.where("may_send"), "upload_id", "left_semi")
    found = payloads.invoice_payloads(to_send, book.headers, book.lines, book.dimensions, rules)
    return found.withColumnRenamed("group_code", "invoice"), payloads.INVOICE_OPERATION


def post_invoices(tables: Tables, folder: str, transport: Transport, parallelism: int, flow: str = Rules.flow_admission,
                  rules: Rules | None = None, size: int | None = None, checked: DataFrame | None = None) -> None:
    """Post the invoices of ``flow`` (admission or consolidated uploads) that may be sent, in batches of ``size``.

    First, what an earlier run left unsent is sent.  Invoices that the ERP accepted, ever,
    aren't posted again, nor are those in doubt, unless ``checked`` lists them (kind ``post``,
    key ``upload:invoice``).  Refused ones are, in new batches: batch numbers count on.
    """
    rules = rules or Rules()
    size = rules.invoices_per_request if size is None else size
    if size < 1:
        raise ValueError("batch size must be at least 1")
    ledger = ledger_of(tables, folder)
    ledger.resume(transport, parallelism)
    known = with_outcomes(tables, folder)
    found, operation = _sendable(known, flow, rules)
    complete = known.invoice_history.where("is_complete").select(F.concat_ws(":", "upload_id", "group_code").alias("key"))
    settled = settled_keys(states_of(known, rules), "post", checked).union(complete).distinct()
    waiting = found.withColumn("key", F.concat_ws(":", "upload_id", "invoice")).join(settled, "key", "left_anti")
    next_batch = known.invoice_post_replies.groupBy("upload_id").agg((F.max("batch_no") + 1).alias("_next"))
    place = F.col("_place")
    batches = (sequence_within(waiting.select("upload_id", "invoice"), ["upload_id"], ["invoice"], out="_place").join(next_batch, "upload_id", "left")
               .select("upload_id", "invoice", (F.coalesce("_next", F.lit(0)) + F.floor(place / size)).alias("batch_no"), (place % size).alias("pos")))
    ledger.send(payloads.batch_envelopes(found, batches, operation, "invoice").select(
        F.lit("post").alias("kind"), F.concat_ws(":", "upload_id", F.col("batch_no").cast("string")).alias("key"), "upload_id",
        F.col("batch_no").cast("long").alias("number"), "members", F.col("envelope").alias("body")), transport, parallelism)


def confirm_invoices(tables: Tables, folder: str, transport: Transport, parallelism: int, rules: Rules | None = None,
                     checked: DataFrame | None = None) -> None:
    """Ask once for the confirmation of every accepted invoice, of either flow, that has none.

    Refused confirmations are asked for again; those in doubt only if ``checked`` lists them
    (kind ``confirm``, key the document code).
    """
    rules = rules or Rules()
    ledger = ledger_of(tables, folder)
    ledger.resume(transport, parallelism)
    known = with_outcomes(tables, folder)
    stored = outcomes.current_state(known.invoice_history).where("is_complete")
    accepted = writeback.posting_answers(known.invoice_post_replies).select(F.col("accepted_code").alias("key"))
    confirmed = stored.where("is_confirm").select(F.col("document_code").alias("key"))
    waiting = (stored.select(F.col("document_code").alias("key")).union(accepted).where("key is not null").distinct()
               .join(confirmed.union(settled_keys(states_of(known, rules), "confirm", checked)), "key", "left_anti"))
    ledger.send(waiting.select(
        F.lit("confirm").alias("kind"), "key", F.lit(None).cast("string").alias("upload_id"), F.lit(None).cast("long").alias("number"),
        F.array("key").alias("members"), F.to_json(F.struct(F.col("key").alias("no"))).alias("body")), transport, parallelism)


def store_invoice_state(tables: Tables, folder: str, run_ts: dt.datetime, rules: Rules | None = None) -> str:
    """Merge all replies into the stored admission invoices, as the new current version of their state.

    Merging the same replies again changes nothing, and no stored invoice is lost.
    """
    rules = rules or Rules()
    known = with_outcomes(tables, folder)
    merged = writeback.merged_invoices(outcomes.current_state(known.invoice_history), known.uploads, known.invoice_post_replies,
                                       known.invoice_confirm_replies, rules.flow_admission)
    empty = tables.spark.createDataFrame([], schemas.INVOICE_HISTORY)
    rows = empty.unionByName(merged.withColumn("modified", F.lit(run_ts).cast("timestamp_ntz")), allowMissingColumns=True)
    return invoice_state(tables, folder).replace(rows)
