"""What became of every request to the ERP, over all its attempts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facturo.functions.replies import soap_return_value
from facturo.operators.outcomes import BATCH_KEY, confirmation_codes
from facturo.rules import Rules


def _states(attempts: DataFrame, kind: str, key: Column, attempt: str, at: str) -> DataFrame:
    """One row per request from its attempts, which carry ``accepted`` and ``usable``."""
    state = (F.when(F.bool_or("accepted"), F.lit("accepted")).when(F.bool_and("usable"), F.lit("refused")).otherwise(F.lit("in_doubt")))
    return attempts.groupBy(key.alias("key")).agg(
        F.count_distinct(attempt).alias("attempts"), F.max(at).alias("last_at"), state.alias("state")
    ).select(F.lit(kind).alias("kind"), "key", "attempts", "last_at", "state")


def request_states(post_replies: DataFrame, confirm_replies: DataFrame, journal_replies: DataFrame, rules: Rules) -> DataFrame:
    """(kind, key, attempts, last_at, state) of every invoice posted, confirmation asked for and journal entry sent.

    ``accepted``: some attempt was.  ``in_doubt``: none was, and one has no usable answer, so
    the ERP may have accepted it unnoticed.  ``refused``: every attempt was answered with a
    refusal.  Replies that are read twice, or in another order, change nothing.
    """
    pieces = F.split(soap_return_value(F.col("response")), ";", -1)
    posts = (post_replies.dropDuplicates(BATCH_KEY).withColumn("_pieces", pieces)
             .withColumn("usable", F.coalesce(F.size("_pieces") - 1 == F.size("invoice_keys"), F.lit(False)))
             .select(*BATCH_KEY, "sent_at", "_pieces", "usable", F.posexplode("invoice_keys").alias("_pos", "_invoice")).where("_invoice is not null")
             .withColumn("accepted", F.col("usable") & F.replace(F.get("_pieces", F.col("_pos")), F.lit(" "), F.lit("")).rlike(r"^[0-9]+\z")))
    confirms = confirm_replies.dropDuplicates(["document_code", "received_at"]).select(
        "document_code", "received_at", confirmation_codes(F.col("response"))[0].alias("accepted"),
        F.json_object_keys("response").isNotNull().alias("usable"))
    answer = soap_return_value(F.col("response"))
    journal = (journal_replies.dropDuplicates(["upload_id", "row_no", "sent_at"])
               .withColumn("_answer", F.when(F.col("error").isNull(), answer))
               .withColumn("accepted", F.coalesce(F.col("_answer").isin(*rules.journal_ok_replies), F.lit(False)))
               .withColumn("usable", F.col("_answer").isNotNull()))
    return (_states(posts, "post", F.concat_ws(":", "upload_id", "_invoice"), "batch_no", "sent_at")
            .unionByName(_states(confirms, "confirm", F.col("document_code"), "received_at", "received_at"))
            .unionByName(_states(journal, "journal", F.concat_ws(":", "upload_id", F.col("row_no").cast("string")), "sent_at", "sent_at")))
