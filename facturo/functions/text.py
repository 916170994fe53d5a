"""Text rules: normalized matching keys, names, purchase orders and operation types."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from facturo.functions.cells import as_number
from facturo.rules import Rules

# Accented capitals and the plain letters they compare equal to.
ACCENTED = "ÁÉÍÓÚÜÑ"
PLAIN = "AEIOUUN"


def match_key(c: Column) -> Column:
    """Key for a lenient title match: trailing spaces removed, upper-cased, Spanish accents dropped.

    Leading spaces still count.  Upper-casing first folds lower-case accented
    letters onto the capitals that are then translated.
    """
    return F.translate(F.upper(F.rtrim(c)), ACCENTED, PLAIN)


def full_name(first: Column, *rest: Column) -> Column:
    """The first name ('' if null), then each further non-empty name after one space."""
    parts = [F.coalesce(first, F.lit(""))]
    for name in rest:
        parts.append(F.when(name.isNotNull() & (name != ""), F.concat(F.lit(" "), name)).otherwise(F.lit("")))
    return F.concat(*parts)


def purchase_order(company_code: Column, nit: Column, rules: Rules) -> Column:
    """Purchase-order number of an invoice from its first line's company code.

    Named diabetic / non-diabetic payer nits give fixed labels; otherwise a known
    prefix is dropped and the text up to the next ``-`` is the number.  Any other
    code, or none, gives ''.
    """
    expr = None
    if rules.diabetic_nit is not None:
        expr = F.when(nit == F.lit(rules.diabetic_nit), F.lit("DIABETICO"))
    if rules.non_diabetic_nit is not None:
        cond = nit == F.lit(rules.non_diabetic_nit)
        expr = F.when(cond, F.lit("NO DIABETICO")) if expr is None else expr.when(cond, F.lit("NO DIABETICO"))
    for prefix, drop in rules.purchase_order_prefixes:
        cond = F.coalesce(company_code.startswith(prefix), F.lit(False))
        value = F.substring_index(F.substring(company_code, drop + 1, 1 << 30), "-", 1)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr.otherwise(F.lit(""))


def operation_type(copay: Column, consolidated: bool, rules: Rules) -> Column:
    """Tax operation type from the header copay (a number; anything else counts as 0)."""
    amount = F.coalesce(as_number(copay), F.lit(0.0))
    base = F.when(amount != 0, F.lit(rules.operation_with_copay)).otherwise(F.lit(rules.operation_without_copay))
    if consolidated:
        return F.concat(base, F.lit(rules.consolidated_operation_suffix))
    return base


def xml_escape(c: Column) -> Column:
    """Escape ``&``, ``<`` and ``>`` so text can sit inside an XML element."""
    return F.replace(F.replace(F.replace(c, F.lit("&"), F.lit("&amp;")), F.lit("<"), F.lit("&lt;")),
                     F.lit(">"), F.lit("&gt;"))
