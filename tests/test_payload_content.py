"""Requests parsed back: what the ERP reads from the header of an admission and of a payer invoice."""

from __future__ import annotations

import json

from pyspark.sql import functions as F
from facturo.functions.cells import as_amount, is_number


def test_amounts_round_once_and_line_breaks_are_no_numbers(spark):
    frame = spark.createDataFrame([("0.335",)] * 3 + [("12\n",)], "v string")
    got = frame.agg(F.sum(as_amount(F.col("v"))).cast("decimal(18,2)"), F.count_if(is_number(F.col("v")))).first()
    assert (str(got[0]), got[1]) == ("1.01", 3)
