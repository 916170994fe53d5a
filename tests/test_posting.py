"""Posting and confirming through a stand-in ERP that counts its calls (its replies are made up for the test)."""

from __future__ import annotations

from collections import Counter
import datetime as dt
import json
from pathlib import Path
import uuid

import pytest
from pyspark.sql import functions as F

from facturo import queries as q
from facturo.functions.replies import element_text
from facturo.operators import outcomes
from facturo.operators.admission import AdmissionBook
from facturo.plans import posting
from facturo.rules import Rules
from facturo.sources.tables import Tables

RUN = dt.datetime(2027, 1, 1)


def stand_in_erp(calls: str, refuse: str = "", lose: bool = False):
    """Accepts every invoice but those with ``refuse`` in their key, and writes down each call; ``lose`` drops the replies."""
    def erp(kind: str, body: str) -> str:
        name = uuid.uuid4().hex
        if kind == "confirm":
            number = json.loads(body)["no"]
            Path(calls, f"confirm-{name}").write_text(number)
            reply = json.dumps({"value": f"FV{number};CUFE{number}"})
        else:
            invoices = json.loads(element_text(body, "factura") or element_text(body, "facturaPagador") or "[]")
            numbers = [i["ExternalDocumentNo"] for i in invoices]
            Path(calls, f"post-{name}").write_text("\n".join(numbers))
            codes = ["No" if refuse and refuse in json.dumps(i) else str(int(i["ExternalDocumentNo"][:12], 16)) for i in invoices]
            reply = f"<Envelope><Body><return_value>{';'.join(codes)};</return_value></Body></Envelope>"
        if lose:
            raise TimeoutError("no reply")
        return reply
    return erp


def called(calls: str, kind: str) -> Counter:
    return Counter(line for file in Path(calls).glob(f"{kind}-*") for line in file.read_text().splitlines())


@pytest.fixture()
def unanswered(spark, small_dir):
    """The stored tables without recorded replies and stored invoices."""
    tables = Tables(spark, small_dir)
    return tables.replacing(**{name: getattr(tables, name).limit(0) for name in
                               ("invoice_post_replies", "invoice_confirm_replies", "journal_replies", "invoice_history")})


@pytest.fixture()
def calls(tmp_path):
    return str(tmp_path)


def test_lost_replies_leave_requests_in_doubt(spark, unanswered, scratch, calls):
    posting.post_invoices(unanswered, scratch, stand_in_erp(calls, lose=True), 2)
    sent = called(calls, "post")
    posting.post_invoices(unanswered, scratch, stand_in_erp(calls), 2)
    assert called(calls, "post") == sent and set(sent.values()) == {1}
    states = posting.states_of(posting.with_outcomes(unanswered, scratch), Rules())
    assert {s.state for s in states.collect()} == {"in_doubt"}
    one = states.orderBy("key").limit(1)
    posting.post_invoices(unanswered, scratch, stand_in_erp(calls), 2, checked=one)
    assert sorted(called(calls, "post").values())[-2:] == [1, 2] or len(sent) == 1


def test_a_crash_between_reply_and_log_resends_nothing(spark, unanswered, scratch, calls, monkeypatch):
    """The run stops after the ERP answered and before the replies are stored; of one request only the start was noted."""
    ledger = posting.ledger_of(unanswered, scratch)
    monkeypatch.setattr(posting.RequestLedger, "resume", lambda *_: None)
    posting.post_invoices(unanswered, scratch, stand_in_erp(calls), 2, size=2)
    monkeypatch.undo()
    from facturo.sinks.ledger import send_noted, shared_store
    store, path = shared_store(ledger.root)
    requests = ledger.requests.orderBy("request_id").collect()
    for r in requests[1:3]:
        send_noted(r.request_id, r.kind, r.body, stand_in_erp(calls), store, f"{path}/notes")
    next(iter(sorted(Path(path, "notes").rglob("*.reply")))).rename(Path(scratch, "lost"))
    posting.post_invoices(unanswered, scratch, stand_in_erp(calls), 2, size=2)
    assert set(called(calls, "post").values()) == {1}
    replies = ledger.replies.collect()
    assert len(replies) == len(requests) and sum(r.error is not None for r in replies) == 1


def test_refused_invoices_are_posted_again_and_state_is_stored_whole(spark, small_dir, scratch, calls):
    tables = Tables(spark, small_dir)
    posting.post_invoices(tables, scratch, stand_in_erp(calls, refuse='"'), 2)
    first = called(calls, "post")
    posting.post_invoices(tables, scratch, stand_in_erp(calls), 2)
    posting.confirm_invoices(tables, scratch, stand_in_erp(calls), 2)
    assert set(called(calls, "post").values()) == {2} and len(first) == len(called(calls, "post"))
    before = {(r.upload_id, r.group_code) for r in outcomes.current_state(tables.invoice_history).collect()}
    posting.store_invoice_state(tables, scratch, RUN)
    state = sorted(map(tuple, posting.with_outcomes(tables, scratch).invoice_history.where(F.col("modified") == RUN).collect()), key=repr)
    posting.store_invoice_state(tables, scratch, RUN)
    known = posting.with_outcomes(tables, scratch)
    again = sorted(map(tuple, known.invoice_history.where(F.col("modified") == RUN).collect()), key=repr)
    assert state == again and before <= {(r[0], r[1]) for r in again}
    confirmed = {r.group_code for r in outcomes.current_state(known.invoice_history).where("document_confirm <> ''").collect()}
    rows = AdmissionBook(known).admission_rows.select("group_code", "is_repeat").distinct().collect()
    assert {r.group_code for r in rows if r.is_repeat} == confirmed & {r.group_code for r in rows}
    assert len(confirmed) > len({r.group_code for r in q.invoice_current_state(spark, small_dir).where("document_confirm <> ''").collect()})


def test_a_version_counts_once_it_is_marked(spark, scratch):
    from facturo.sinks.versions import VersionedTable
    table = VersionedTable(spark, f"{scratch}/state")
    rows = spark.range(3)
    assert table.read(rows.schema).count() == 0
    table.replace(rows)
    spark.range(9).write.parquet(f"{scratch}/state/99999999-stopped-before-its-marker")
    assert table.read(rows.schema).count() == 3
    table.replace(table.read(rows.schema).where("id > 0"))
    assert [r.id for r in table.read(rows.schema).orderBy("id").collect()] == [1, 2] and len(table.versions()) == 2


def test_sizes_below_one_are_refused(unanswered, scratch, calls):
    with pytest.raises(ValueError):
        posting.post_invoices(unanswered, scratch, stand_in_erp(calls), 2, size=0)
    with pytest.raises(ValueError):
        posting.post_invoices(unanswered, scratch, stand_in_erp(calls), 0)
