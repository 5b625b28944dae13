"""Stops and restarts: the incremental repayment merge and the outcome-label stream
must end with the same table as one full read."""

import datetime as dt

from riskspark.operators import incremental as M
from riskspark.operators import repayments as R
from riskspark.sources.tables import REPAYMENTS
from riskspark.streaming import jobs as J


def _made_up_repayments(spark):
    # made-up installment deliveries for the test: a duplicate, a correction that
    # lowers the DPD, a late record, an invalid status and case/blank variants
    def t(day):
        return dt.datetime(2022, 1, day, tzinfo=dt.timezone.utc)

    due = dt.date(2021, 12, 1)
    rows = [
        (1, 1, 1, due, None, 100.0, None, 30, "missed", t(1), 1),
        (1, 1, 1, due, None, 100.0, None, 30, "missed", t(1), 1),      # delivered twice
        (1, 1, 1, due, t(2), 100.0, 100.0, 0, " PAID", t(5), 3),       # later correction
        (1, 1, 2, due, None, 100.0, None, 45, "Missed", t(3), 2),
        (2, 2, 1, due, t(1), 50.0, 20.0, 3, "partial", t(2), 2),
        (2, 2, 2, due, None, 50.0, None, None, "missed", t(4), 4),
        (2, 2, 3, due, None, 50.0, None, 20, "bogus", t(4), 4),        # invalid status
        (3, 1, 1, due, None, 10.0, None, 15, "missed", t(9), 5),
        (3, 1, 1, due, None, 10.0, None, 12, "missed", t(1), 5),       # arrives late, older
    ]
    return spark.createDataFrame(rows, REPAYMENTS)


def test_incremental_merge_resumes_and_equals_full_read(spark, tmp_path):
    raw = _made_up_repayments(spark)
    table = str(tmp_path / "merge")
    M.merge_deliveries(raw, table, batches_per_commit=1, stop_after_commits=2)
    assert sorted(M.committed_batches(spark, table)) == [1, 2]
    out = M.merge_deliveries(raw, table, batches_per_commit=1, compact_every=2)
    full, _ = R.curate(raw)
    a = sorted(out.drop("last_batch").collect())
    b = sorted(full.drop("versions").collect())
    assert a == b
    again = M.merge_deliveries(raw, table, batches_per_commit=1)
    assert sorted(again.collect()) == sorted(out.collect())
    kept = {(r["loan_id"], r["installment_no"]): r for r in out.collect()}
    assert kept[(1, 1)]["status"] == "paid" and kept[(1, 1)]["last_batch"] == 3
    assert kept[(3, 1)]["days_past_due"] == 15
    assert (2, 3) not in kept


def test_outcome_label_stream_restart_matches_batch(spark, tmp_path):
    raw = _made_up_repayments(spark)
    src = tmp_path / "deliveries"
    for b in sorted(r[0] for r in raw.select("load_batch").distinct().collect()):
        raw.filter(f"load_batch = {b}").coalesce(1).write.parquet(str(src / f"batch={b:04d}_part"))
    # the stream reads files; lay them out flat in one folder
    flat = tmp_path / "flat"
    flat.mkdir()
    n = 0
    for f in sorted(src.rglob("*.parquet")):
        n += 1
        (flat / f"part-{n:04d}.parquet").write_bytes(f.read_bytes())
    out = str(tmp_path / "labels")
    J.outcome_label_stream(spark, str(flat), out, max_files=2)
    J.compact_labels(spark, out)
    J.compact_labels(spark, out)
    # a restart over the same files adds nothing and changes nothing
    J.outcome_label_stream(spark, str(flat), out, max_files=2)
    loans = spark.createDataFrame([(1,), (2,), (3,), (4,)], "loan_id long")
    got = sorted(J.current_labels(spark, loans, out).collect())
    want = sorted(R.outcome_labels(loans, R.latest_records(raw)).collect())
    assert got == want
    by_id = {r["loan_id"]: r for r in got}
    assert by_id[1]["worst_dpd"] == 45 and by_id[4]["installments"] == 0 and by_id[4]["label"] is None


def test_loan_outcomes_are_kept_without_a_python_call_for_each_loan(spark):
    raw = _made_up_repayments(spark)
    found = J._loan_outcomes(raw.where("installment_no <= 12"), 1, 12)
    assert "Python" not in found._jdf.queryExecution().toString() and "Pandas" not in found._jdf.queryExecution().toString()
    want = R.outcome_labels(raw.select("loan_id").distinct(), R.latest_records(raw)).drop("label")
    assert sorted(found.collect()) == sorted(want.collect())


def test_choosing_the_latest_record_moves_each_value_once(spark):
    found = R.latest_per_installment(_made_up_repayments(spark), R.CURATED + ["load_batch"])
    assert "max_by" not in found._jdf.queryExecution().toString()
    assert {(r.loan_id, r.installment_no): (r.days_past_due, r.load_batch) for r in found.collect()} == {
        (1, 1): (0, 3), (1, 2): (45, 2), (2, 1): (3, 2), (2, 2): (None, 4), (2, 3): (20, 4), (3, 1): (15, 5)}


def test_repeated_compaction_keeps_the_table(spark, tmp_path):
    raw = _made_up_repayments(spark)
    table = str(tmp_path / "merge")
    first = sorted(M.merge_deliveries(raw, table, batches_per_commit=2).collect())
    M.compact(spark, table)
    M.compact(spark, table)
    assert sorted(M.table_view(spark, table).collect()) == first


def _made_up_requests(spark, rows):
    # made-up scoring requests for the test: field text as a client would send it
    from riskspark.sources.tables import SCORE_REQUESTS

    return spark.createDataFrame(rows, SCORE_REQUESTS)


def test_request_stream_scores_late_and_retried_requests_once(spark, sf001, tmp_path):
    from riskspark.operators import card as C
    from riskspark.operators.requests import parse_requests
    from riskspark.plans.scoring import deployed_card

    def t(month, day):
        return dt.datetime(2022, month, day, tzinfo=dt.timezone.utc)

    def fields(score, amount, home="own"):
        return [("bureau_score", score), ("amount", amount), ("home_status", home)]

    first = [(1, t(6, 1), 10, "app", fields("640", " 12000 ")),
             (2, t(6, 2), 11, "web", fields("7x0", "500"))]                      # invalid number
    second = [(3, t(6, 20), None, "app", fields(None, "800", "RENT")),
              (1, t(6, 1), 10, "app", fields("640", " 12000 "))]                 # retry of request 1
    third = [(4, t(1, 5), 12, "broker", fields("-999", "")),                     # five months behind
             (3, t(6, 20), None, "app", fields(None, "800", "RENT"))]            # retry of request 3
    src = tmp_path / "requests"
    for n, rows in enumerate([first, second], start=1):
        _made_up_requests(spark, rows).coalesce(1).write.parquet(str(tmp_path / f"staged{n}"))
    src.mkdir()

    def publish(n):
        for f in sorted((tmp_path / f"staged{n}").glob("*.parquet")):
            (src / f"part-{n:04d}.parquet").write_bytes(f.read_bytes())

    intercept, variables = deployed_card(spark, sf001)
    out = str(tmp_path / "scored")
    publish(1)
    publish(2)
    J.request_score_stream(spark, str(src), intercept, variables, out, max_files=1)
    _made_up_requests(spark, third).coalesce(1).write.parquet(str(tmp_path / "staged3"))
    publish(3)
    J.request_score_stream(spark, str(src), intercept, variables, out, max_files=1)
    got = J.request_score_stream(spark, str(src), intercept, variables, out, max_files=1)
    got_rows = sorted(got.select("request_id", "received_at", "var_score_list", "model_score").collect())

    every = _made_up_requests(spark, first + second + third).dropDuplicates(["request_id"])
    parsed = parse_requests(every)
    want = C.apply_card(parsed.filter("valid"), intercept, variables, ["request_id", "received_at"],
                        numeric_text=True)
    assert got_rows == sorted(want.collect())
    assert [r["request_id"] for r in got_rows] == [1, 3, 4]
    quarantined = spark.read.parquet(f"{out}/quarantine")
    assert [r["request_id"] for r in quarantined.collect()] == [2]
