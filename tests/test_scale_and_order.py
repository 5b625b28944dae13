"""Large counts, late load batches, date push-down, card codes and tree importance."""

import io
from contextlib import redirect_stdout

from tests.test_restarts import _made_up_repayments

from riskspark.operators import card as C
from riskspark.operators import evaluation as E
from riskspark.operators import incremental as M
from riskspark.operators import repayments as R
from riskspark.plans import sample


def test_load_batches_in_any_order_equal_one_full_read(spark, tmp_path):
    raw = _made_up_repayments(spark)
    table = str(tmp_path / "merge")
    M.merge_deliveries(raw.filter("load_batch >= 3"), table, compact_every=2)
    M.compact(spark, table)
    out = M.merge_deliveries(raw, table, compact_every=2)  # batches 1 and 2 come after the snapshot
    full, _ = R.curate(raw)
    assert sorted(out.drop("last_batch").collect()) == sorted(full.drop("versions").collect())
    done = M.committed_batches(spark, table)
    assert sorted(done) == [1, 2, 3, 4, 5] and len(set(done.values())) == 5


def test_auc_with_billions_of_each_class(spark):
    n = 4_000_000_000
    counts = spark.createDataFrame([(1.0, n // 2, 0), (2.0, n // 2, n // 2), (3.0, 0, n // 2)], "score double, bad long, good long")
    row = E.auc_ks_from_cumulative(E.cumulative(counts, [])).first()
    assert row["cnt"] == 2 * n and abs(row["auc"] - 0.875) < 1e-12 and abs(row["ks"] - 0.5) < 1e-12


def test_cohort_dates_reach_the_scan(spark, sf001):
    for frame, sign in ((sample.dev_sample(spark, sf001), "LessThan(applied_at"), (sample.oot_sample(spark, sf001), "GreaterThanOrEqual(applied_at")):
        with redirect_stdout(io.StringIO()) as plan:
            frame.explain("formatted")
        assert any("PushedFilters" in line and sign in line for line in plan.getvalue().splitlines())


def test_category_codes_that_look_like_numbers_stay_categories(spark):
    card = spark.createDataFrame([("x1", "grade", "5D", 10), ("x1", "grade", "-999.0", 5), ("x1", "grade", "1e3", 4)],
                                 "variable_no string, variable string, bin string, score long")
    kinds = {r["bin"]: (r["kind"], r["special_value"]) for r in C.parse_card(card).collect()}
    assert kinds == {"5D": ("category", None), "-999.0": ("special", -999.0), "1e3": ("special", 1000.0)}
