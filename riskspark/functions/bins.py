"""Bin specifications and the column expressions that assign a value to its bin.

A :class:`BinSpec` is the agreed binning of one feature: inner break points for a
numeric feature (bins are left-closed ``[lo,hi)`` between ``-inf`` and ``inf``),
special values that get their own bins, or category groups for a text feature.
Bin assignment compiles to one ``CASE`` expression per feature, so encoding and
counting stay inside whole-stage code generation with no join and no shuffle.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskspark.functions import sqltext as Q
from riskspark.functions.columns import col_of

MISSING = "missing"
GROUP_SEP = "%,%"

def fmt_number(x: float) -> str:
    """Bin-label text of a number: ``3000.0``, ``0.35``, ``-999.0``, ``inf``, ``-inf``."""
    x = float(x)
    if math.isinf(x):
        return "inf" if x > 0 else "-inf"
    return repr(x)


def interval_label(lo: float, hi: float) -> str:
    return f"[{fmt_number(lo)},{fmt_number(hi)})"


@dataclass(frozen=True)
class BinSpec:
    """Agreed bins of one feature."""

    variable: str
    breaks: tuple[float, ...] | None = None
    special_values: tuple[float, ...] = ()
    groups: tuple[str, ...] | None = None
    column: str | None = None  # source column when it differs from ``variable``

    @property
    def is_numeric(self) -> bool:
        return self.groups is None

    @property
    def source(self) -> str:
        return self.column or self.variable

    def edges(self) -> list[float]:
        inner = sorted(set(float(b) for b in (self.breaks or ()) if not math.isinf(float(b))))
        return [-math.inf, *inner, math.inf]

    def intervals(self) -> list[tuple[float, float]]:
        e = self.edges()
        return list(zip(e[:-1], e[1:]))

    def group_members(self) -> list[tuple[str, list[str]]]:
        out = []
        for g in self.groups or ():
            members = [m.strip().upper() for m in g.split(GROUP_SEP)]
            out.append((g, [m for m in members if m]))
        return out

    def bins(self) -> list[dict]:
        """Every known bin in listing order: missing, specials, intervals or groups."""
        rows = [dict(bin=MISSING, kind="missing", lower=None, upper=None, members=None, special=None)]
        for sv in self.special_values:
            rows.append(dict(bin=fmt_number(sv), kind="special", lower=None, upper=None, members=None,
                             special=float(sv)))
        if self.is_numeric:
            for lo, hi in self.intervals():
                rows.append(dict(bin=interval_label(lo, hi), kind="interval", lower=lo, upper=hi,
                                 members=None, special=None))
        else:
            for label, members in self.group_members():
                rows.append(dict(bin=label, kind="category", lower=None, upper=None, members=members,
                                 special=None))
        for i, r in enumerate(rows):
            r["bin_id"] = i
        return rows

    def value_sql(self) -> str:
        """SQL of the cleaned input value: double with NaN as NULL, or trimmed upper-cased text."""
        return Q.clean_double(self.source) if self.is_numeric else Q.clean_code(self.source)

    def value(self) -> Column:
        return F.expr(self.value_sql())

    def _case(self, result_of) -> str:
        """``CASE`` over the bins; ``result_of(label)`` gives each bin's SQL result."""
        v = self.value_sql()
        parts = [f"WHEN {v} IS NULL THEN {result_of(MISSING)}"]
        for sv in (self.special_values if self.is_numeric else ()):
            parts.append(f"WHEN {v} = {Q.number(sv)} THEN {result_of(fmt_number(sv))}")
        if self.is_numeric:
            ivs = self.intervals()
            for lo, hi in ivs[:-1]:
                parts.append(f"WHEN {v} < {Q.number(hi)} THEN {result_of(interval_label(lo, hi))}")
            lo, hi = ivs[-1]
            return "CASE " + " ".join(parts) + f" ELSE {result_of(interval_label(lo, hi))} END"
        for label, members in self.group_members():
            if members:
                parts.append(f"WHEN {Q.in_list(v, members)} THEN {result_of(label)}")
        return "CASE " + " ".join(parts) + " ELSE {other} END"

    def label_expr(self) -> Column:
        """Bin label of the value. Unknown categories keep their own text as label."""
        sql = self._case(Q.string)
        return F.expr(sql.replace("{other}", self.value_sql()) if not self.is_numeric else sql)

    def lookup_expr(self, values: dict[str, float], default: float = 0.0) -> Column:
        """Map the value's bin to a number (a WOE or points); unseen bins get ``default``."""
        def result_of(label: str) -> str:
            return Q.number(values.get(label, default))

        sql = self._case(result_of)
        if not self.is_numeric:
            known = {b["bin"] for b in self.bins()}
            # categories outside the agreed groups may still have a fitted bin of their own
            extra = [(k, x) for k, x in values.items() if k not in known]
            other = Q.number(default)
            if extra:
                v = self.value_sql()
                other = ("CASE " + " ".join(f"WHEN {v} = {Q.string(k)} THEN {Q.number(x)}" for k, x in extra)
                         + f" ELSE {Q.number(default)} END")
            sql = sql.replace("{other}", other)
        return F.expr(sql)


def collect_small(df: DataFrame, max_rows: int, what: str) -> list:
    """Collect a table that is small by construction, after proving it is.

    Used for parameter tables (bin edges, coefficients, cards) and for aggregates
    whose size is bounded by features x bins, never by loans.
    """
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"{what} has more than {max_rows} rows; refusing to bring it to the driver")
    return rows


def specs_from_table(bin_breaks: DataFrame, max_rows: int = 10_000) -> list[BinSpec]:
    """Bin specifications from a ``variable, breaks, special_values, groups`` table."""
    specs = []
    for r in collect_small(bin_breaks, max_rows, "bin_breaks"):
        groups = tuple(r["groups"]) if r["groups"] is not None else None
        breaks = tuple(float(b) for b in r["breaks"]) if r["breaks"] is not None else None
        if groups is None and breaks is None:
            breaks = ()
        specs.append(BinSpec(
            variable=r["variable"],
            breaks=breaks if groups is None else None,
            special_values=tuple(float(s) for s in (r["special_values"] or ())),
            groups=groups,
        ))
    return specs


def binned_long(df: DataFrame, specs: list[BinSpec], keep: list[str | Column]) -> DataFrame:
    """One row per (input row, feature): ``keep`` columns plus ``variable`` and ``bin``.

    The explode runs inside the scan stage; callers aggregate right after it, so the
    partial aggregate collapses the rows before any shuffle.
    """
    pairs = F.array(*[F.struct(F.lit(s.variable).alias("variable"), s.label_expr().alias("bin"))
                      for s in specs])
    keep_cols = [col_of(k) for k in keep]
    return df.select(*keep_cols, F.explode(pairs).alias("_vb")).select(
        *[c for c in df.select(*keep_cols).columns], F.col("_vb.variable").alias("variable"),
        F.col("_vb.bin").alias("bin"))
