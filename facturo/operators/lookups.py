"""Master-data lookups: one row per key, then plain equi-joins.

Every lookup first reduces its master to one row per key (latest ``modified``
wins, then the lowest code) so that a join can never multiply fact rows.  The
masters are small next to the sheets; no broadcast is forced here: Spark's
size-checked automatic broadcast and adaptive execution choose it at runtime,
and fall back to a shuffled join when a master turns out large.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from facturo.functions.cells import as_integer_text, text_before
from facturo.functions.text import match_key
from facturo.rules import Rules


def first_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One row per key: the first by ``order`` (planned as a per-key group limit)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def code_list(code_lists: DataFrame, name: str) -> DataFrame:
    return code_lists.filter(F.col("list_name") == name)


def customer_by_tax_id(customers: DataFrame) -> DataFrame:
    """One customer per tax id (latest modified, then lowest name) and the candidate count."""
    counts = customers.groupBy("tax_id").agg(F.count(F.lit(1)).alias("candidates"))
    chosen = first_per_key(customers.select("tax_id", "name", "modified"), ["tax_id"],
                           [F.col("modified").desc(), F.col("name").asc()])
    return chosen.join(counts, "tax_id").select("tax_id", "name", "candidates")


def resolve_customer(df: DataFrame, customers: DataFrame, nit: Column, regime: Column) -> DataFrame:
    """Adds ``customer`` and ``found``: the payer nit matched to an ERP tax id.

    ``base`` is the nit before its first ``_``.  The regime-specific tax id
    ``base-X`` (X the regime's first character) is preferred; otherwise ``base``
    itself; a miss keeps ``base``.
    """
    by_tax = customer_by_tax_id(customers).select("tax_id", "name")
    specific = by_tax.select(F.col("tax_id").alias("_tax_specific"), F.col("name").alias("_cust_specific"))
    plain = by_tax.select(F.col("tax_id").alias("_tax_base"), F.col("name").alias("_cust_base"))
    base = text_before(nit, "_")
    has_regime = regime.isNotNull() & (regime != "")
    out = (df.withColumns({
                "_tax_base": base,
                "_tax_specific": F.when(has_regime, F.concat(base, F.lit("-"), F.substring(regime, 1, 1)))})
             .join(specific, "_tax_specific", "left")
             .join(plain, "_tax_base", "left"))
    return out.select(
        *[c for c in out.columns if c not in ("_tax_base", "_tax_specific", "_cust_specific", "_cust_base")],
        F.coalesce("_cust_specific", "_cust_base", "_tax_base").alias("customer"),
        (F.col("_cust_specific").isNotNull() | F.col("_cust_base").isNotNull()).alias("found"))


def active_contracts(contracts: DataFrame, rules: Rules) -> DataFrame:
    """One active contract per customer (``id_cliente``): latest modified, then lowest name."""
    active = contracts.filter(match_key(F.col("estado_contrato")) == F.lit(rules.active_contract_status))
    return first_per_key(active.select("id_cliente", "id_contrato", "name", "modified", "item_code"), ["id_cliente"],
                         [F.col("modified").desc(), F.col("name").asc()])


def any_contract(contracts: DataFrame) -> DataFrame:
    """One contract per customer of any status: latest modified, then lowest name."""
    return first_per_key(contracts.select("id_cliente", "id_contrato", "name", "modified", "item_code"), ["id_cliente"],
                         [F.col("modified").desc(), F.col("name").asc()])


def sites_by_title(code_lists: DataFrame) -> DataFrame:
    """Sites keyed by the normalized title (``_site_key``), one per key."""
    sites = code_list(code_lists, "site").withColumn("_site_key", match_key(F.col("label")))
    return first_per_key(sites.select("_site_key", "code", "modified"), ["_site_key"],
                         [F.col("modified").desc(), F.col("code").asc()]).select(
        "_site_key", F.col("code").alias("_site_code"))


def resolve_site(df: DataFrame, code_lists: DataFrame, title: Column, out: str = "site_code",
                 found: str = "site_found") -> DataFrame:
    """Adds the ERP site code of a site title (lenient match); a miss keeps the raw title."""
    joined = df.withColumn("_site_key", match_key(title)).join(sites_by_title(code_lists), "_site_key", "left")
    return joined.select(*[c for c in joined.columns if c not in ("_site_key", "_site_code")],
                         F.coalesce(F.col("_site_code"), title).alias(out),
                         F.col("_site_code").isNotNull().alias(found))


def sites_by_number(code_lists: DataFrame) -> DataFrame:
    """Sites keyed by their source-system number read as an integer, one per value."""
    sites = (code_list(code_lists, "site").withColumn("_site_number", as_integer_text(F.col("number")))
             .filter(F.col("_site_number").isNotNull()))
    return first_per_key(sites.select("_site_number", "code", "modified"), ["_site_number"],
                         [F.col("modified").desc(), F.col("code").asc()]).select(
        "_site_number", F.col("code").alias("_site_code"))


def modalities(code_lists: DataFrame) -> DataFrame:
    """Cost centre → ERP modality code, one per cost centre (latest modified, lowest label)."""
    rows = code_list(code_lists, "modality").select("code", "label", "modified")
    return first_per_key(rows, ["code"], [F.col("modified").desc(), F.col("label").asc()]).select(
        F.col("code").alias("_modality_key"), F.col("label").alias("_modality_code"))


def resolve_modality(df: DataFrame, code_lists: DataFrame, cost_centre: Column, out: str = "modality",
                     found: str = "modality_found") -> DataFrame:
    """Adds the ERP modality of a cost centre; a miss keeps the raw cost centre."""
    joined = df.withColumn("_modality_key", cost_centre).join(modalities(code_lists), "_modality_key", "left")
    return joined.select(*[c for c in joined.columns if c not in ("_modality_key", "_modality_code")],
                         F.coalesce(F.col("_modality_code"), cost_centre).alias(out),
                         F.col("_modality_code").isNotNull().alias(found))


def items_by_alt_code(items: DataFrame) -> DataFrame:
    rows = items.filter(F.col("alt_item_code").isNotNull()).select("alt_item_code", "item_code", "modified")
    return first_per_key(rows, ["alt_item_code"], [F.col("modified").desc(), F.col("item_code").asc()]).select(
        F.col("alt_item_code").alias("_item_key"), F.col("item_code").alias("_item_code"))


def resolve_item(df: DataFrame, items: DataFrame, procedure: Column, service_type: Column, rules: Rules,
                 prefix: str = "item") -> DataFrame:
    """Adds ``item``, ``alt_code``, ``is_package`` and ``item_found`` for a procedure.

    The package procedure bypasses the catalogue and its service type decides
    the item; other procedures match the catalogue's alternate code exactly.  A
    miss gives item ''.
    """
    is_pkg_code = F.coalesce(procedure == F.lit(rules.package_procedure), F.lit(False))
    is_package = is_pkg_code & F.coalesce(service_type == F.lit(rules.package_service_type), F.lit(False))
    is_session = is_pkg_code & F.coalesce(service_type.isin(*rules.session_service_types), F.lit(False))
    joined = (df.withColumn("_item_key", F.when(~is_pkg_code, procedure))
                .join(items_by_alt_code(items), "_item_key", "left"))
    item = (F.when(is_package, F.lit(rules.package_item))
             .when(is_session, F.lit(rules.session_item))
             .when(is_pkg_code, F.lit(""))
             .otherwise(F.coalesce(F.col("_item_code"), F.lit(""))))
    return joined.select(
        *[c for c in joined.columns if c not in ("_item_key", "_item_code")],
        item.alias(prefix),
        F.when(is_package, F.lit(rules.package_alt_code)).otherwise(procedure).alias("alt_code"),
        is_package.alias("is_package"),
        (is_package | is_session | (~is_pkg_code & F.col("_item_code").isNotNull())).alias(f"{prefix}_found"))


def registered_numbers(registry: DataFrame) -> DataFrame:
    """Distinct id numbers of the patient registry."""
    return registry.select(F.col("numero_identificacion").alias("_patient_number")).distinct() \
        .withColumn("_patient_known", F.lit(True))
