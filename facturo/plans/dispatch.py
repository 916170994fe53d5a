"""Sending patients, their dimensions and inventory journal entries, each after what it depends on.

A patient comes before its dimension, and a dimension before the journal entries that name
it.  What depends on a failure isn't sent; it stays due for the next run.  Requests and
replies go through the same ledger as the invoices'.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facturo.operators import outcomes, payloads, writeback
from facturo.operators.consumption import ConsumptionBook
from facturo.operators.patients import PatientBook
from facturo.plans.posting import ledger_of, settled_keys, states_of, with_outcomes
from facturo.rules import Rules
from facturo.sinks.ledger import Transport
from facturo.sources.tables import Tables

# Fields of a patient's create request, and the registry column behind each; the registry doesn't hold the last two.
_PATIENT_FIELDS = {
    "tipoIdentificacion": "nombre_identificacion", "numeroIdentificacion": "numero_identificacion", "primerNombre": "primer_nombre",
    "segundoNombre": "segundo_nombre", "primerApellido": "primer_apellido", "segundoApellido": "segundo_apellido",
    "numeroTelefonico": "numero_telefonico", "correoElectronico": "correo_electronico", "idPlan": "id_plan", "tipoUsuario": "nombre_usuario",
    "Eps": None, "Modalidad": None}


def with_registry_outcomes(tables: Tables, folder: str, rules: Rules) -> Tables:
    """The tables with the replies in ``folder``, and patients and dimensions as these leave them.

    A patient is synced only when it and its dimension are.
    """
    known = with_outcomes(tables, folder)
    replies = ledger_of(tables, folder).replies.where(F.col("kind").isin("patient", "dimension"))
    made = replies.where(outcomes.create_outcome(F.col("response"), rules) != "Error").select("kind", "key").distinct()
    patients = made.where("kind = 'patient'").select(F.col("key").alias("group_code"), F.lit(True).alias("_made"))
    codes = made.where("kind = 'dimension'").select(F.col("key").alias("code"), F.lit(True).alias("_made"))
    stored = known.patient_dimensions
    dimensions = (stored.join(codes, "code", "full")
                  .withColumn("is_sync", F.coalesce("is_sync", F.lit(False)) | F.coalesce("_made", F.lit(False))).select(*stored.columns))
    synced = dimensions.where("is_sync").select(F.col("code").alias("dimension"), F.lit(True).alias("_synced")).distinct()
    registry = known.patient_registry
    updated = (registry.join(patients, "group_code", "left").join(synced, "dimension", "left")
               .withColumn("created_sync", F.coalesce("created_sync", F.lit(False)) | F.coalesce("_made", F.lit(False)))
               .withColumn("is_sync", F.coalesce("is_sync", F.lit(False)) | F.coalesce(F.col("_made") & F.col("_synced"), F.lit(False)) |
                           (F.col("created_sync") & F.coalesce("_synced", F.lit(False)))))
    return known.replacing(patient_registry=updated.select(*registry.columns), patient_dimensions=dimensions)


def _due(known: Tables, rules: Rules) -> tuple[DataFrame, ConsumptionBook]:
    book = ConsumptionBook(known, rules)
    journal = outcomes.journal_outcomes(book.sited.where("found"), known.patient_dimensions, known.journal_replies, rules)
    return writeback.due_requests(PatientBook(known, rules).pending, known.patient_registry, known.patient_dimensions, journal), book


def _requests(bodies: DataFrame, kind: str) -> DataFrame:
    """Ledger requests from (key, body) and, for journal entries, (upload_id, number)."""
    missing = {"upload_id": F.lit(None).cast("string"), "number": F.lit(None).cast("long")}
    full = bodies.withColumns({name: value for name, value in missing.items() if name not in bodies.columns})
    return full.select(F.lit(kind).alias("kind"), "key", "upload_id", "number", F.array("key").alias("members"), "body")


def patient_bodies(registry: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """(key, body) of every registered patient's create request: the one ``stored`` at import (group_code, payload), else one made of its row."""
    made = F.to_json(F.struct(*(F.coalesce(F.col(column) if column else F.lit(None), F.lit("")).alias(name) for name, column in _PATIENT_FIELDS.items())))
    if stored is None:
        return registry.select(F.col("group_code").alias("key"), made.alias("body"))
    kept = stored.groupBy("group_code").agg(F.min("payload").alias("_stored"))
    return registry.join(kept, "group_code", "left").select(F.col("group_code").alias("key"), F.coalesce("_stored", made).alias("body"))


def dimension_bodies(known: Tables, rules: Rules) -> DataFrame:
    """(key, body) of the create request of every dimension that patients or dispensed drugs name.

    Its name is the stored one, else the patient's, else the one beside the drug.
    """
    named = (PatientBook(known, rules).dimension_actions.select("code", F.lit(0).alias("_rank"), "name")
             .union(ConsumptionBook(known, rules).dimension_actions.select("code", F.lit(1), "name")))
    first = named.groupBy("code").agg(F.min(F.struct("_rank", "name")).alias("_first"))
    stored = known.patient_dimensions.groupBy("code").agg(F.max("nombre").alias("nombre"))
    body = F.to_json(F.struct(F.col("code").alias("Code"), F.lit(rules.patient_dimension_code).alias("Dimension_Code"),
                              F.coalesce("nombre", "_first.name", F.lit("")).alias("Name"),
                              F.lit(rules.dimension_value_type).alias("Dimension_Value_Type"), F.lit(False).alias("Blocked")))
    return first.join(stored, "code", "left").select(F.col("code").alias("key"), body.alias("body"))


def send_registry_and_journal(tables: Tables, folder: str, transport: Transport, parallelism: int, rules: Rules | None = None,
                              patient_requests: DataFrame | None = None, checked: DataFrame | None = None) -> None:
    """Send every patient, dimension and journal request that is due, once, in the order in which they depend on each other.

    * A dimension waits while the request of one of its patients fails, and a journal entry while its dimension isn't synced.
    * Patients already created and entries already synced are never sent again.  A create
      request whose reply was lost is repeated, since the ERP tells what it has already; a journal
      entry in doubt isn't, unless ``checked`` lists it (kind ``journal``, key ``upload:row``).
    """
    rules = rules or Rules()
    ledger = ledger_of(tables, folder)
    ledger.resume(transport, parallelism)

    known = with_registry_outcomes(tables, folder, rules)
    due, _ = _due(known, rules)
    ledger.send(_requests(patient_bodies(known.patient_registry, patient_requests)
                          .join(due.where("stage = 1").select("key"), "key", "left_semi"), "patient"), transport, parallelism)

    known = with_registry_outcomes(tables, folder, rules)
    due, _ = _due(known, rules)
    failed = due.where("stage = 1").select(F.col("dimension_code").alias("key"))
    codes = due.where("stage = 2").select("key").join(failed, "key", "left_anti")
    ledger.send(_requests(dimension_bodies(known, rules).join(codes, "key", "left_semi"), "dimension"), transport, parallelism)

    known = with_registry_outcomes(tables, folder, rules)
    due, book = _due(known, rules)
    synced = known.patient_dimensions.where("is_sync").select(F.col("code").alias("dimension_code"))
    entries = (due.where("stage = 3").join(synced, "dimension_code", "left_semi").select("key")
               .join(settled_keys(states_of(known, rules), "journal", checked), "key", "left_anti"))
    envelope = payloads.soap_envelope(payloads.JOURNAL_OPERATION, F.concat(F.lit("["), F.col("payload"), F.lit("]")))
    bodies = payloads.journal_payloads(book.journal).select(
        F.concat_ws(":", "upload_id", F.col("row_no").cast("string")).alias("key"), "upload_id", F.col("row_no").alias("number"), envelope.alias("body"))
    ledger.send(_requests(bodies.join(entries, "key", "left_semi"), "journal"), transport, parallelism)
