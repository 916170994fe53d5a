"""ERP outcomes: acknowledgements of posted batches, the current state of stored
invoices, confirmations, create replies and journal replies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facturo.functions.replies import (
    json_error_code,
    json_object_without_error,
    json_string_field,
    soap_return_value,
    xml_well_formed,
)
from facturo.rules import Rules

INVOICE_KEY = ["upload_id", "group_code"]
BATCH_KEY = ["upload_id", "batch_no"]


def batch_replies(history: DataFrame) -> DataFrame:
    """One reply per request batch: that of its earliest saved row (then lowest group code)."""
    return history.groupBy(*BATCH_KEY).agg(
        F.min_by("post_response", F.struct("modified", "group_code")).alias("reply"))


def acknowledgement_tokens(history: DataFrame) -> DataFrame:
    """Per batch, the reply's ``return_value`` split on ';' with the last piece dropped and spaces removed."""
    replies = batch_replies(history).withColumn("_text", soap_return_value(F.col("reply")))
    pieces = F.split(F.col("_text"), ";", -1)
    kept = F.slice(pieces, 1, F.greatest(F.size(pieces) - 1, F.lit(0)))
    return (replies.filter(F.col("_text").isNotNull())
            .select(*BATCH_KEY, F.posexplode(kept).alias("pos", "_piece"))
            .select(*BATCH_KEY, F.col("pos").cast("int"), F.replace(F.col("_piece"), F.lit(" "), F.lit("")).alias("token")))


def acknowledgement_match(history: DataFrame, tokens: DataFrame | None = None) -> DataFrame:
    """Each batch member matched to the token at its position, within its own batch only.

    A batch whose token count differs from its member count is flagged and none
    of its members completes; a failed batch never shifts codes onto another.
    """
    tokens = acknowledgement_tokens(history) if tokens is None else tokens
    members = history.select(*BATCH_KEY, "batch_pos", "group_code").distinct()
    member_counts = members.groupBy(*BATCH_KEY).agg(F.count(F.lit(1)).alias("_members"))
    token_counts = tokens.groupBy(*BATCH_KEY).agg(F.count(F.lit(1)).alias("_tokens"))
    replies = batch_replies(history)
    out = (members.join(member_counts, BATCH_KEY).join(token_counts, BATCH_KEY, "left").join(replies, BATCH_KEY)
           .withColumn("batch_flagged", F.coalesce("_tokens", F.lit(0)) != F.col("_members"))
           .join(tokens.withColumnRenamed("pos", "batch_pos"), BATCH_KEY + ["batch_pos"], "left"))
    token = F.when(~F.col("batch_flagged"), F.col("token"))
    is_code = F.coalesce(token.rlike(r"^[0-9]+\z"), F.lit(False))
    return out.select(
        *BATCH_KEY, "batch_pos", "group_code", token.alias("token"),
        F.when(is_code, token).alias("document_code"), is_code.alias("is_complete"),
        F.when(~F.col("batch_flagged") & ~is_code, F.when(token == "", F.col("reply")).otherwise(token)).alias("error"),
        "batch_flagged")


def current_state(history: DataFrame) -> DataFrame:
    """The latest saved state of each stored invoice, as an upsert of the log by key.

    Exact copies collapse first; then one aggregation per key keeps the row
    with the latest ``modified`` (ties: confirmed, then completed, then the
    greatest document code), the remaining columns making the choice total.
    Both steps combine partially before shuffling, so a key with very many
    versions costs no single task more than its share.
    """
    rows = history.dropDuplicates()
    rank = F.struct(
        F.col("modified"), F.coalesce("is_confirm", F.lit(False)).alias("c"),
        F.coalesce("is_complete", F.lit(False)).alias("k"), F.col("document_code").alias("d"),
        *[F.col(c) for c in ("nit", "document_code", "document_confirm", "confirm_dian", "is_complete",
                             "is_confirm", "is_valid", "batch_no", "batch_pos", "post_response", "confirm_response")])
    state = rows.groupBy(*INVOICE_KEY).agg(F.max(rank).alias("_s"), F.count(F.lit(1)).alias("versions"))
    return state.select(*INVOICE_KEY, *[F.col(f"_s.{c}").alias(c) for c in (
        "nit", "document_code", "document_confirm", "confirm_dian", "is_complete", "is_confirm")],
        F.col("_s.modified").alias("modified"), "versions")


def pending_confirmations(state: DataFrame) -> DataFrame:
    """Posted invoices still awaiting confirmation, with the key of their confirmation request."""
    return (state.filter(F.coalesce("is_complete", F.lit(False)) & ~F.coalesce("is_confirm", F.lit(False)))
            .select(*INVOICE_KEY, "document_code", F.col("document_code").alias("request_no")))


def confirmation_codes(reply: Column) -> list[Column]:
    """``confirmed``, ``document_confirm`` and ``confirm_dian`` as one confirmation reply states them."""
    value = json_string_field(reply, "value")
    confirmed = json_object_without_error(reply) & F.coalesce(value != "", F.lit(False))
    return [confirmed.alias("confirmed"),
            F.when(confirmed, F.substring_index(value, ";", 1)).alias("document_confirm"),
            F.when(confirmed & value.contains(";"), F.get(F.split(value, ";", -1), 1)).alias("confirm_dian")]


def confirmation_outcomes(history: DataFrame) -> DataFrame:
    """Each recorded confirmation reply read into the confirmation and tax-authority codes."""
    replies = (history.filter(F.col("confirm_response").isNotNull())
               .groupBy(*INVOICE_KEY, "modified").agg(F.max("confirm_response").alias("reply")))
    return replies.select(*INVOICE_KEY, "modified", *confirmation_codes(F.col("reply")))


def send_counts(state: DataFrame) -> DataFrame:
    """Per upload: invoices the ERP accepted and those it did not."""
    done = F.coalesce("is_complete", F.lit(False))
    return state.groupBy("upload_id").agg(F.count_if(done).alias("send_success"), F.count_if(~done).alias("send_error"))


def confirm_counts(state: DataFrame, uploads: DataFrame, rules: Rules) -> DataFrame:
    """Per invoice upload: completed invoices confirmed and still unconfirmed (zeros when none)."""
    ups = uploads.filter(F.col("flow").isin(rules.flow_admission, rules.flow_consolidated)).select("upload_id")
    done = state.filter(F.coalesce("is_complete", F.lit(False))).groupBy("upload_id").agg(
        F.count_if(F.coalesce("is_confirm", F.lit(False))).alias("confirmed"),
        F.count_if(~F.coalesce("is_confirm", F.lit(False))).alias("unconfirmed"))
    return ups.join(done, "upload_id", "left").select(
        "upload_id", F.coalesce("confirmed", F.lit(0)).cast("bigint").alias("confirmed"),
        F.coalesce("unconfirmed", F.lit(0)).cast("bigint").alias("unconfirmed"))


def reconciliation_rows(lines: DataFrame, state: DataFrame) -> DataFrame:
    """Billable admission rows joined to their stored invoice's confirmation and document codes."""
    return lines.join(state.select(*INVOICE_KEY, "document_confirm", "document_code"), INVOICE_KEY).select(
        "upload_id", "row_no", "group_code", "document_confirm", "document_code", "cells")


def create_outcome(reply: Column, rules: Rules) -> Column:
    """Created, Repeated (the ERP had it already) or Error, as the reply to one create request says."""
    repeated = F.coalesce(json_error_code(reply) == rules.repeated_entity_code, F.lit(False))
    return F.when(json_object_without_error(reply), F.lit("Created")).when(repeated, F.lit("Repeated")).otherwise(F.lit("Error"))


def create_outcomes(registry: DataFrame, dimensions: DataFrame, rules: Rules) -> DataFrame:
    """Recorded create replies of patients and dimensions classified as Created, Repeated or Error."""
    replies = (registry.filter(F.col("sync_response").isNotNull())
               .select(F.lit("patient").alias("source"), F.col("group_code").alias("key"), F.col("sync_response").alias("reply"))
               .unionByName(dimensions.filter(F.col("response").isNotNull())
                            .select(F.lit("dimension").alias("source"), F.col("code").alias("key"),
                                    F.col("response").alias("reply"))))
    outcome = create_outcome(F.col("reply"), rules)
    return replies.select("source", "key", outcome.alias("outcome")).withColumn(
        "synced", F.col("outcome").isin("Created", "Repeated"))


def sync_counts(pending: DataFrame, outcomes: DataFrame) -> DataFrame:
    """One row: pending patients and created, repeated and failed patients and dimensions."""
    rows = (pending.select(F.lit("pending").alias("source"), F.lit(None).cast("string").alias("outcome"))
            .unionByName(outcomes.select("source", "outcome")))

    def count(source: str, outcome: str | None = None):
        cond = F.col("source") == source
        if outcome is not None:
            cond = cond & (F.col("outcome") == outcome)
        return F.count_if(cond).cast("bigint")

    return rows.agg(
        count("pending").alias("pending"),
        count("patient", "Created").alias("patients_created"), count("patient", "Repeated").alias("patients_repeated"),
        count("patient", "Error").alias("patients_error"), count("dimension", "Created").alias("dimensions_created"),
        count("dimension", "Repeated").alias("dimensions_repeated"), count("dimension", "Error").alias("dimensions_error"))


def registry_sync_state(registry: DataFrame, dimensions: DataFrame, rules: Rules) -> DataFrame:
    """Patients after a sync: a patient is synced when it was created (or already existed)
    and its dimension is synced, and stays synced once it is stored so; a failed patient
    leaves its dimension untouched."""
    outcomes = create_outcomes(registry, dimensions, rules)
    pat = outcomes.filter(F.col("source") == "patient").select(F.col("key").alias("group_code"),
                                                                F.col("outcome").alias("patient_outcome"))
    dim = outcomes.filter(F.col("source") == "dimension").select(F.col("key").alias("dimension"),
                                                                 F.col("outcome").alias("dimension_outcome"))
    dim_state = dimensions.select(F.col("code").alias("dimension"), F.col("is_sync").alias("dimension_synced"))
    out = (registry.select("group_code", "dimension", "origin", "is_sync")
           .join(pat, "group_code", "left").join(dim, "dimension", "left").join(dim_state, "dimension", "left"))
    patient_ok = F.col("patient_outcome").isin("Created", "Repeated")
    dimension_ok = F.coalesce(F.col("dimension_synced"), F.lit(False)) | F.col("dimension_outcome").isin("Created", "Repeated")
    return out.select("group_code", "dimension", "patient_outcome",
                      F.when(patient_ok, F.col("dimension_outcome")).alias("dimension_outcome"),
                      (F.coalesce("is_sync", F.lit(False)) | F.coalesce(patient_ok & dimension_ok, F.lit(False))).alias("is_sync"))


def journal_outcomes(entries: DataFrame, dimensions: DataFrame, replies: DataFrame, rules: Rules) -> DataFrame:
    """Each journal entry as synced, sync_error, connection_error or not_sent, from its recorded replies.

    ``entries`` carry ``upload_id``, ``row_no`` and ``dimension_code``.  An entry is
    synced once any of its replies says so; otherwise its latest reply decides: a
    well-formed one is a sync error, anything else a connection error.  An entry without
    a reply wasn't sent, which is a sync error if its patient dimension failed to sync.
    """
    status = (F.when(F.col("error").isNotNull(), F.lit("connection_error"))
              .when(soap_return_value(F.col("response")).isin(*rules.journal_ok_replies), F.lit("synced"))
              .when(xml_well_formed(F.col("response")), F.lit("sync_error"))
              .otherwise(F.lit("connection_error")))
    latest = (replies.select("upload_id", "row_no", "sent_at", "response", "error", status.alias("_status"))
              .groupBy("upload_id", "row_no")
              .agg(F.max(F.struct(F.col("_status") == "synced", "sent_at", "_status", "response", "error")).alias("_r")))
    held = dimensions.filter(~F.coalesce("is_sync", F.lit(False))).select(
        F.col("code").alias("dimension_code"), F.lit("sync_error").alias("_held")).distinct()
    return (entries.join(latest, ["upload_id", "row_no"], "left").join(held, "dimension_code", "left")
            .select("upload_id", "row_no", "dimension_code",
                    F.coalesce("_r._status", "_held", F.lit("not_sent")).alias("outcome"),
                    F.col("_r.response").alias("response"), F.col("_r.error").alias("error")))


def journal_sync_counts(counts: DataFrame, classified: DataFrame) -> DataFrame:
    """Per dispensing upload counters after sending: synced, sync errors, connection errors, any error."""
    sent = classified.groupBy("upload_id").agg(
        F.count_if(F.col("outcome") == "synced").alias("_synced"),
        F.count_if(F.col("outcome") == "sync_error").alias("_sync_error"),
        F.count_if(F.col("outcome") == "connection_error").alias("_connection_error"))
    out = counts.drop("synced", "sync_error", "connection_error", "had_error").join(sent, "upload_id", "left")
    z = F.lit(0).cast("bigint")
    return out.select(
        *[c for c in counts.columns if c not in ("synced", "sync_error", "connection_error", "had_error")],
        F.coalesce("_synced", z).cast("bigint").alias("synced"),
        F.coalesce("_sync_error", z).cast("bigint").alias("sync_error"),
        F.coalesce("_connection_error", z).cast("bigint").alias("connection_error"),
        (F.coalesce("_sync_error", z) + F.coalesce("_connection_error", z) > 0).alias("had_error"))


def apply_outcomes(table: DataFrame, outcome_log: DataFrame, key: list[str], columns: list[str],
                   order: str = "modified") -> DataFrame:
    """Write the latest outcome of each key back onto ``table``; rows without an outcome are unchanged.

    The log is append-only; the latest attempt per key (by ``order``) wins.
    One aggregation reduces the log, then one left join applies it.
    """
    latest = outcome_log.groupBy(*key).agg(
        F.max_by(F.struct(*[F.col(c).alias(f"_new_{c}") for c in columns]), F.col(order)).alias("_o"))
    out = table.join(latest, key, "left")
    for c in columns:
        out = out.withColumn(c, F.when(F.col("_o").isNotNull(), F.col(f"_o._new_{c}")).otherwise(F.col(c)))
    return out.drop("_o")


def confirmation_requests(pending: DataFrame) -> DataFrame:
    """The confirmation request body of each pending invoice: its document code under ``no``."""
    return pending.select("upload_id", "group_code", F.to_json(F.struct(F.col("request_no").alias("no"))).alias("body"))
