"""Data-quality checks, key gates and audits.

A check returns a DataFrame of violations and passes when it is empty. Every check is a filter, an
aggregation or an anti-join that Spark distributes; the report of many rules reads each table a few
times, not once per rule.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.functions.columns import EMAIL_PATTERN

ERROR = "error"
WARN = "warn"


# --- single checks --------------------------------------------------------------------------------


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """``value, n`` for every non-NULL value held by two or more rows. Partial counts are combined
    before the shuffle, so a hot value costs one row per task."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )


def check_accepted_values(df: DataFrame, column: str, values: Iterable) -> DataFrame:
    """``value, n`` for every non-NULL value outside ``values`` (exact, case-sensitive)."""
    allowed = list(values)
    return (
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(*allowed))
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def check_relationships(child: DataFrame, column: str, parent: DataFrame, field_name: str) -> DataFrame:
    """Child rows whose non-NULL ``column`` matches no parent ``field_name``."""
    keys = parent.select(F.col(field_name).alias("_parent_key")).where(F.col("_parent_key").isNotNull()).distinct()
    present = child.where(F.col(column).isNotNull())
    return present.join(keys, present[column] == keys["_parent_key"], "left_anti")


def check_email(df: DataFrame, column: str) -> DataFrame:
    """Rows whose non-NULL ``column`` is not a well-formed e-mail address as a whole."""
    return df.where(F.col(column).isNotNull() & ~F.col(column).rlike(EMAIL_PATTERN))


def check_unique_combination(df: DataFrame, columns: Sequence[str], where: Column | None = None) -> DataFrame:
    """Tuples of ``columns`` held by two or more rows (after the optional filter)."""
    base = df.where(where) if where is not None else df
    return base.groupBy(*columns).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)


def key_violations(df: DataFrame, table: str, column: str) -> DataFrame:
    """``table_name, column_name, value, n`` for a key column: NULL (as one group) and every value
    held by two or more rows."""
    grouped = df.groupBy(F.col(column).cast("string").alias("value")).agg(F.count(F.lit(1)).alias("n"))
    bad = grouped.where(F.col("value").isNull() | (F.col("n") > 1))
    return bad.select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "value", "n")


def enforce_keys(marts: Mapping[str, DataFrame], keys: Mapping[str, Sequence[str]]) -> DataFrame:
    """All key violations across marts; empty means every write may proceed."""
    out = None
    for table, columns in keys.items():
        for column in columns:
            part = key_violations(marts[table], table, column)
            out = part if out is None else out.unionByName(part)
    return out


# --- rules and the report -------------------------------------------------------------------------


@dataclass(frozen=True)
class Rule:
    """One declared data test on a table column.

    ``check`` is ``not_null``, ``unique``, ``accepted_values`` or ``relationships``. ``values``
    holds accepted values; ``parent`` and ``parent_field`` name the referenced table and column.
    """

    table: str
    column: str
    check: str
    severity: str = ERROR
    values: tuple = field(default=())
    parent: str | None = None
    parent_field: str = "id"

    @property
    def name(self) -> str:
        return f"{self.table}_{self.check}_{self.column}"

    def failing_rows(self, tables: Mapping[str, DataFrame]) -> DataFrame:
        """The rows that fail the rule (for unique and accepted values: the offending values)."""
        df = tables[self.table]
        if self.check == "not_null":
            return check_not_null(df, self.column)
        if self.check == "unique":
            return check_unique(df, self.column)
        if self.check == "accepted_values":
            return check_accepted_values(df, self.column, self.values)
        if self.check == "relationships":
            return check_relationships(df, self.column, tables[self.parent], self.parent_field)
        raise ValueError(f"unknown check {self.check!r}")


def _rule_row(rule: Rule, failures: Column) -> list[Column]:
    status = F.when(failures == 0, F.lit("pass")).otherwise(F.lit("fail" if rule.severity == ERROR else "warn"))
    return [
        F.lit(rule.table).alias("table_name"),
        F.lit(rule.column).alias("column_name"),
        F.lit(rule.check).alias("check_name"),
        F.lit(rule.severity).alias("severity"),
        failures.cast("long").alias("failures"),
        status.alias("status"),
    ]


def quality_report(tables: Mapping[str, DataFrame], rules: Sequence[Rule]) -> DataFrame:
    """One row per rule: ``table_name, column_name, check_name, severity, failures, status``.

    Failures count failing rows; for ``unique`` and ``accepted_values`` they count distinct
    offending values. Rules are grouped so that each table is read a few times, not once per rule:
    one aggregate covers its not-null and accepted-values rules, one count over its unpivoted
    (column, value) pairs covers its unique rules, and each relationship is one anti-join.
    """
    parts: list[DataFrame] = []
    by_table: dict[str, list[Rule]] = {}
    for rule in rules:
        by_table.setdefault(rule.table, []).append(rule)
    for table, table_rules in by_table.items():
        df = tables[table]
        simple = [r for r in table_rules if r.check in ("not_null", "accepted_values")]
        if simple:
            aggs = []
            for i, r in enumerate(simple):
                c = F.col(r.column)
                if r.check == "not_null":
                    aggs.append(F.count_if(c.isNull()).alias(f"_r{i}"))
                else:
                    bad = c.isNotNull() & ~c.isin(*list(r.values))
                    aggs.append(F.count_distinct(F.when(bad, c)).alias(f"_r{i}"))
            counts = df.agg(*aggs)
            rows = [F.struct(*_rule_row(r, F.col(f"_r{i}"))) for i, r in enumerate(simple)]
            parts.append(counts.select(F.inline(F.array(*rows))))
        unique = [r for r in table_rules if r.check == "unique"]
        if unique:
            cells = df.select(F.inline(F.array(*[
                F.struct(F.lit(r.column).alias("_col"), F.col(r.column).cast("string").alias("_val")) for r in unique
            ]))).where(F.col("_val").isNotNull())
            repeated = cells.groupBy("_col", "_val").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
            per_col = repeated.groupBy("_col").agg(F.count(F.lit(1)).alias("_n"))
            # One row per unique rule, also for columns without repeated values.
            found = per_col.agg(F.map_from_entries(F.collect_list(F.struct("_col", "_n"))).alias("_m"))
            rows = [F.struct(*_rule_row(r, F.coalesce(F.col("_m")[r.column], F.lit(0)))) for r in unique]
            parts.append(found.select(F.inline(F.array(*rows))))
        for r in table_rules:
            if r.check == "relationships":
                counted = r.failing_rows(tables).agg(F.count(F.lit(1)).alias("_n"))
                parts.append(counted.select(*_rule_row(r, F.col("_n"))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- audits ---------------------------------------------------------------------------------------


def count_rows(df: DataFrame, predicate: Column | None = None, name: str = "n") -> DataFrame:
    """One row with the number of rows (matching ``predicate``), even for empty input."""
    return df.agg((F.count_if(predicate) if predicate is not None else F.count(F.lit(1))).cast("long").alias(name))


def audit_row_counts(pairs: Mapping[str, tuple[DataFrame, DataFrame]]) -> DataFrame:
    """``name, source_n, target_n, difference`` per (source, target) pair."""
    parts = []
    for name, (source, target) in pairs.items():
        parts.append(source.agg(F.lit(name).alias("name"), F.lit("source").alias("side"), F.count(F.lit(1)).alias("n")))
        parts.append(target.agg(F.lit(name).alias("name"), F.lit("target").alias("side"), F.count(F.lit(1)).alias("n")))
    counts = parts[0]
    for p in parts[1:]:
        counts = counts.unionByName(p)
    paired = counts.groupBy("name").agg(
        F.sum(F.when(F.col("side") == "source", F.col("n"))).cast("long").alias("source_n"),
        F.sum(F.when(F.col("side") == "target", F.col("n"))).cast("long").alias("target_n"),
    )
    return paired.withColumn("difference", (F.col("source_n") - F.col("target_n")).cast("long"))


def audit_duplicate_codes(docs: DataFrame, code: str = "code", doc_id: str = "_id") -> DataFrame:
    """``code, n_documents, n_rows`` for codes (NULL as one group) used by two or more documents."""
    return (
        docs.groupBy(F.col(code).alias("code"))
        .agg(F.count_distinct(F.col(doc_id)).alias("n_documents"), F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_documents") > 1)
    )


def audit_orphans(child: DataFrame, column: str, parent: DataFrame, field_name: str) -> DataFrame:
    """One row ``n, total``: child rows whose key is NULL or absent from the parent, and all rows."""
    keys = parent.select(F.col(field_name).alias("_parent_key")).where(F.col("_parent_key").isNotNull()).distinct()
    marked = child.join(keys, child[column] == keys["_parent_key"], "left")
    return marked.agg(
        F.count_if(F.col("_parent_key").isNull()).cast("long").alias("n"),
        F.count(F.lit(1)).cast("long").alias("total"),
    )


def audit_temporal_integrity(versions: DataFrame, key: str = "patient_id", current: str = "is_current") -> DataFrame:
    """``patient_id, version_count, current_count`` where the current count is not exactly one."""
    return (
        versions.groupBy(key)
        .agg(
            F.count(F.lit(1)).cast("long").alias("version_count"),
            F.count_if(F.coalesce(F.col(current), F.lit(False))).cast("long").alias("current_count"),
        )
        .where(F.col("current_count") != 1)
    )


# --- comparing tables -----------------------------------------------------------------------------


def table_diff(a: DataFrame, b: DataFrame, key: str, compared: Sequence[str]) -> DataFrame:
    """``key, change, changed_columns`` between two tables with a unique key: ``removed`` (only in
    ``a``), ``added`` (only in ``b``) or ``changed`` (some compared column differs, NULL equal to NULL).
    Equal rows are absent. Changed columns are listed in ``compared`` order."""
    left = a.select(F.col(key).alias("_k"), *[F.col(c).alias(f"_a_{c}") for c in compared], F.lit(True).alias("_in_a"))
    right = b.select(F.col(key).alias("_k"), *[F.col(c).alias(f"_b_{c}") for c in compared], F.lit(True).alias("_in_b"))
    j = left.join(right, "_k", "full_outer")
    diffs = F.array_compact(
        F.array(*[F.when(~F.col(f"_a_{c}").eqNullSafe(F.col(f"_b_{c}")), F.lit(c)) for c in compared])
    )
    change = (
        F.when(F.col("_in_b").isNull(), F.lit("removed"))
        .when(F.col("_in_a").isNull(), F.lit("added"))
        .when(F.size(diffs) > 0, F.lit("changed"))
    )
    changed_cols = F.when(change == "changed", diffs).otherwise(F.array().cast("array<string>"))
    return j.select(F.col("_k").alias(key), change.alias("change"), changed_cols.alias("changed_columns")).where(
        F.col("change").isNotNull()
    )
