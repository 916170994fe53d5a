"""Recorded ERP replies merged into the invoices and requests they answer.

A posted batch is answered by one reply that lists a token per invoice, in request
order.  Nothing here depends on the order in which replies are read, so merging the
same ones again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facturo.functions.replies import soap_return_value
from facturo.operators.outcomes import BATCH_KEY, confirmation_codes


def posting_answers(post_replies: DataFrame) -> DataFrame:
    """(upload_id, invoice_key, accepted_code, post_error) of every invoice that was sent.

    The code is that of the first acceptance (a token of digits only).  The error is what
    the last batch with the invoice says: its token, or the raw reply if there is none.  A
    reply with more or fewer tokens than its batch has invoices answers none of them.
    """
    sent = post_replies.dropDuplicates(BATCH_KEY).withColumn("_pieces", F.split(soap_return_value(F.col("response")), ";", -1))
    tokens = F.slice("_pieces", 1, F.size("_pieces") - 1)
    answered = F.size("_pieces") - 1 == F.size("invoice_keys")
    members = (sent.withColumn("_tokens", F.when(answered, tokens))
               .select(*BATCH_KEY, "response", "_tokens", F.posexplode("invoice_keys").alias("pos", "invoice_key"))
               .withColumn("token", F.replace(F.get("_tokens", F.col("pos")), F.lit(" "), F.lit(""))))
    accepted = F.when(F.col("token").rlike(r"^[0-9]+\z"), F.struct("batch_no", "pos", "token"))
    message = F.coalesce(F.nullif("token", F.lit("")), "response")
    answers = members.where("invoice_key is not null").groupBy("upload_id", "invoice_key").agg(
        F.min(accepted).alias("_first"), F.max(F.struct("batch_no", "pos", message.alias("message"))).alias("_last"))
    return answers.select("upload_id", "invoice_key", F.col("_first.token").alias("accepted_code"),
                          F.when(F.col("_first").isNull(), F.col("_last.message")).alias("post_error"))


def confirmations(confirm_replies: DataFrame) -> DataFrame:
    """(document_code, reply_confirm, reply_dian) from the earliest reply that confirms each document."""
    read = confirm_replies.select("document_code", "received_at", *confirmation_codes(F.col("response")))
    first = read.where("confirmed").groupBy("document_code").agg(
        F.min(F.struct("received_at", "document_confirm", "confirm_dian")).alias("_c"))
    return first.select("document_code", F.col("_c.document_confirm").alias("reply_confirm"),
                        F.col("_c.confirm_dian").alias("reply_dian"))


def merged_invoices(state: DataFrame, uploads: DataFrame, post_replies: DataFrame, confirm_replies: DataFrame,
                    flow: str) -> DataFrame:
    """Stored invoices, and those sent for uploads of ``flow``, with the codes that the ERP gave them.

    What is stored as complete or confirmed stays as it is; replies only fill in the rest.
    """
    own = uploads.where(F.col("flow") == flow).select("upload_id")
    sent = posting_answers(post_replies).join(own, "upload_id", "left_semi").withColumnRenamed("invoice_key", "group_code")
    stored, confirmed = F.coalesce("is_complete", F.lit(False)), F.coalesce("is_confirm", F.lit(False))
    merged = (state.select("upload_id", "group_code", "document_code", "document_confirm", "confirm_dian", "is_complete", "is_confirm")
              .join(sent, ["upload_id", "group_code"], "full")
              .withColumn("document_code", F.when(stored, F.col("document_code")).otherwise(F.col("accepted_code")))
              .join(confirmations(confirm_replies).withColumn("_found", F.lit(True)), "document_code", "left"))
    return merged.select(
        "upload_id", "group_code", "document_code",
        F.when(confirmed, F.col("document_confirm")).otherwise(F.col("reply_confirm")).alias("document_confirm"),
        F.when(confirmed, F.col("confirm_dian")).otherwise(F.col("reply_dian")).alias("confirm_dian"),
        (stored | F.col("accepted_code").isNotNull()).alias("is_complete"),
        (confirmed | F.col("_found").isNotNull()).alias("is_confirm"))


def payer_posting(invoices: DataFrame, post_replies: DataFrame, confirm_replies: DataFrame) -> DataFrame:
    """Each payer invoice as confirmed, posted, to_send or held, with its codes or its error.

    ``invoices`` carry ``upload_id``, ``nit`` and ``sendable``.
    """
    posted = (invoices.select("upload_id", "nit", "sendable")
              .join(posting_answers(post_replies).withColumnRenamed("invoice_key", "nit"), ["upload_id", "nit"], "left")
              .withColumnRenamed("accepted_code", "document_code")
              .join(confirmations(confirm_replies).withColumn("_found", F.lit(True)), "document_code", "left"))
    status = (F.when(F.col("_found"), "confirmed").when(F.col("document_code").isNotNull(), "posted")
              .when(F.col("sendable"), "to_send").otherwise("held"))
    return posted.select("upload_id", "nit", status.alias("status"), "document_code",
                         F.col("reply_confirm").alias("document_confirm"), F.col("reply_dian").alias("confirm_dian"),
                         F.col("post_error").alias("error"))


def due_requests(pending: DataFrame, registry: DataFrame, dimensions: DataFrame, journal: DataFrame) -> DataFrame:
    """Requests still to send, in stages: patients (1), their dimensions (2), then journal entries (3).

    A dimension that both patients and journal entries need is due once; patients that
    were created and entries that were synced aren't due again.
    """
    created = registry.where("created_sync").select("group_code")
    patients = pending.join(created, "group_code", "left_anti").select(
        F.lit(1).alias("stage"), F.lit("patient").alias("kind"), F.col("group_code").alias("key"), F.col("dimension").alias("dimension_code"))
    entries = journal.where("outcome <> 'synced'").select(
        F.lit(3).alias("stage"), F.lit("journal").alias("kind"),
        F.concat_ws(":", "upload_id", F.col("row_no").cast("string")).alias("key"), "dimension_code")
    synced = dimensions.where("is_sync").select(F.col("code").alias("dimension_code"))
    codes = (pending.select(F.col("dimension").alias("dimension_code")).union(entries.select("dimension_code")).distinct()
             .where("dimension_code is not null").join(synced, "dimension_code", "left_anti"))
    due = codes.select(F.lit(2).alias("stage"), F.lit("dimension").alias("kind"), F.col("dimension_code").alias("key"), "dimension_code")
    return patients.unionByName(due).unionByName(entries)
