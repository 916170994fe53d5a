"""Worked examples on small hand-built tables (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt

import pytest

T0 = dt.datetime(2025, 1, 1)


def soap(value: str) -> str:
    return ('<Soap:Envelope xmlns:Soap="http://schemas.xmlsoap.org/soap/envelope/"><Soap:Body>'
            f'<X_Result><return_value>{value}</return_value></X_Result></Soap:Body></Soap:Envelope>')


def billing(upload, row_no, **cells):
    values = [None] * 72
    for i, v in cells.items():
        values[int(i[1:])] = v
    kinds = "".join("-" if v is None else "s" for v in values)
    return (upload, row_no, values, kinds)


def base_cells(**extra):
    cells = {"c0": "PRV", "c2": "Sede Uno", "c7": "CC", "c8": "P1", "c14": "A1", "c22": "50", "c23": "AUT",
             "c24": "JF-123-9", "c26": "CONTRIBUTIVO", "c37": "900001_1", "c41": "1200", "c46": "HDI"}
    cells.update(extra)
    return cells


def test_purchase_order_examples(spark):
    from pyspark.sql import functions as F

    from facturo.functions.text import purchase_order
    from facturo.rules import Rules

    df = spark.createDataFrame([(c,) for c in ["JF-123-9", "EJC77-1", "EJC-77", "PL1234-9", "ABC", None]], "c string")
    got = [r[0] for r in df.select(purchase_order(F.col("c"), F.lit("x"), Rules())).collect()]
    assert got == ["123", "77", "", "1234", "", ""]


def dispensing(upload, row_no, cells):
    return (upload, row_no, cells, "".join("-" if v is None else "s" for v in cells))


def patient(upload, row_no, cells):
    return (upload, row_no, cells, "".join("-" if v is None else "s" for v in cells))


def test_conflicts_count_null_beside_a_value_but_not_an_all_null_field(spark):
    from facturo.operators import billing
    cols = ["upload_id", "group_code", "row_no", "nit", "site_title", "patient_id", "admission_id", "regime",
            "copay", "amount", "company_code", "id_type", "authorization", "extra_sessions"]

    def row(group, n, nit, auth, site="S1"):
        return ("U", group, n, nit, site, "P1", "AD1", "R", "0", "10", "C", "CC", auth, "0")

    rows = spark.createDataFrame([
        row("A", 1, "9", "X"), row("A", 2, None, "X"),           # payer: a value and a null
        row("B", 3, "9", None), row("B", 4, "9", None),          # authorization null on every row
        row("C", 5, "9", "X"), row("C", 6, "9", "X"),            # the same values repeated
        row("D", 7, "b", "X"), row("D", 8, "a", "X"), row("D", 9, "b", "X"),
    ], "upload_id string, group_code string, row_no long, " + ", ".join(f"{c} string" for c in cols[3:]))
    groups = billing.group_admissions(rows)
    flags = {r["group_code"]: (r["conflict_payer"], r["conflict_authorization"])
             for r in groups.select("group_code", "conflict_payer", "conflict_authorization").collect()}
    assert flags == {"A": (True, False), "B": (False, False), "C": (False, False), "D": (True, False)}
    found = {(r["group_code"], r["field"]): (list(r["values"]), r["has_null"], r["kept"])
             for r in billing.conflicts(groups, rows).collect()}
    assert found == {("A", "payer"): (["9"], True, "9"), ("D", "payer"): (["a", "b"], False, "b")}
