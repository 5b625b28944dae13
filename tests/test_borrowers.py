"""Applicant history and vintages on made-up loans, against plain loops over all rows."""

import datetime as dt
import random

from riskspark.operators import history as H
from riskspark.operators import repayments as R

START = dt.datetime(2021, 1, 1, tzinfo=dt.timezone.utc)
LOANS = "loan_id long, applicant_id long, applied_at timestamp"
RECORDS = "loan_id long, installment_no int, recorded_at timestamp, days_past_due int, status string"


def hour(n):
    return None if n is None else START + dt.timedelta(hours=n)


def made_up_book(seed, loans=60, records=600):
    """Made-up loans of few applicants, so that one has dozens, with installments corrected up and down."""
    r = random.Random(seed)
    book = [(i, r.choice([1, 1, 1, 2, 3]), r.choice([None, *range(0, 400, 5)])) for i in range(loans)]
    seen = [(r.randrange(loans + 3), r.randint(1, 3), r.randrange(0, 420, 5), r.choice([None, 0, 5, 20, 90]), r.choice(["paid", " Missed"]))
            for _ in range(records)]
    return book, seen + seen[:20]


def plain_history(book, seen):
    out = []
    for loan, applicant, t in book:
        earlier = {i: s for i, a, s in book if a == applicant and s is not None and t is not None and s < t}
        known = {}
        for i, n, at, dpd, status in seen:
            if i in earlier and at < t:
                rank = (at, dpd is not None, dpd or 0, status.strip().lower())
                known[i, n] = max(known.get((i, n), rank), rank)
        worst = [k[2] for k in known.values() if k[1]]
        out.append((loan, len(earlier), (t - max(earlier.values())) // 24 if earlier else None, len(known),
                    sum(k[3] == "missed" for k in known.values()), max(worst, default=None)))
    return out


def history(spark, book, seen):
    loans = spark.createDataFrame([(i, a, hour(t)) for i, a, t in book], LOANS)
    records = spark.createDataFrame([(i, n, hour(at), d, s) for i, n, at, d, s in seen], RECORDS)
    return sorted(tuple(r) for r in H.applicant_history(loans, records).collect())


def test_history_equals_a_loop_over_all_pairs(spark):
    for seed in (1, 2):
        book, seen = made_up_book(seed)
        assert history(spark, book, seen) == plain_history(book, seen)


def test_a_later_correction_changes_no_earlier_application(spark):
    book = [(1, 7, 0), (2, 7, 100), (3, 7, 200), (4, 7, 100)]
    seen = [(1, 1, 50, 30, "missed"), (2, 1, 150, 3, "paid")]
    before = history(spark, book, seen)
    assert before == [(1, 0, None, 0, 0, None), (2, 1, 4, 1, 1, 30), (3, 3, 4, 2, 1, 30), (4, 1, 4, 1, 1, 30)]
    after = history(spark, book, [*seen, (1, 1, 100, 0, "paid")])  # loaded at the moment of loans 2 and 4
    assert after == [*before[:2], (3, 3, 4, 2, 0, 3), before[3]]


def test_latest_installments_of_a_window(spark):
    rows = [(1, 1, 5, 40, "Missed "), (1, 1, 9, 0, "paid"), (1, 2, 5, None, "missed"), (1, 2, 5, 2, "partial"), (1, 13, 5, 99, "missed")]
    records = spark.createDataFrame([(i, n, hour(at), d, s) for i, n, at, d, s in rows], RECORDS)
    assert sorted(map(tuple, R.current_installments(records, 1, 12).collect())) == [(1, 1, 0, "paid"), (1, 2, 2, "partial")]
