"""Patients, dimensions and journal entries sent to a stand-in ERP that writes down each call (its replies are made up for the test)."""

from __future__ import annotations

import json
from pathlib import Path
import time
import uuid

import pytest

from facturo import queries as q
from facturo.functions.replies import element_text
from facturo.operators.requests_sql import REQUEST_LEDGER_SQL
from tests.conftest import normalized, rows_of, run_duckdb


def stand_in_erp(calls: str, failing: tuple[str, ...] = ()):
    def erp(kind: str, body: str) -> str:
        request = json.loads(element_text(body, "diario"))[0] if kind == "journal" else json.loads(body)
        name = {"patient": "numeroIdentificacion", "dimension": "Code", "journal": "ShortcutDimension4Code"}[kind]
        Path(calls, uuid.uuid4().hex).write_text(json.dumps([time.time(), kind, request[name]]))
        if any(request[name].endswith(part) for part in failing):
            return '{"error": {"code": "Refused"}}'
        return "<E><return_value>Registro con exito;</return_value></E>" if kind == "journal" else '{"value": 1}'
    return erp


def called(calls: str) -> list[tuple[str, str]]:
    return [(kind, name) for _, kind, name in sorted(json.loads(f.read_text()) for f in Path(calls).iterdir())]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_request_states_match_reference_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = rows_of(q.request_ledger(spark, data_dir))
    assert got == normalized(run_duckdb(REQUEST_LEDGER_SQL, data_dir)) and len(got) > 0
