"""The university's constraints, audited over the raw tables, repeated rows included."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.rules import exactly_one_non_null
from tallyhouse.operators import audit
from tallyhouse.operators.joins import union_all
from tallyhouse.plans.university import constraints
from tallyhouse.sources.catalog import Catalog
from tallyhouse.sources.scratch import materialize, scratch_scope
from tallyhouse.sources.store import Snapshot, TableStore


def missing_values(records: Catalog) -> DataFrame:
    """Count the rows checked and the null values for each required column."""
    required = constraints.REQUIRED_COLUMNS
    return union_all(
        audit.audit_not_null(records[table], table, required[table])
        for table in required
    )


def rule_breaches(records: Catalog) -> DataFrame:
    """Count the values checked and the violations for each range, allowed-value or pattern rule."""
    rules = constraints.value_rules()
    return union_all(
        audit.audit_rules(records[table], table, rules[table]) for table in rules
    )


def overlong_texts(records: Catalog) -> DataFrame:
    """Report each string that exceeds its column's maximum length, with its row ID."""
    return union_all(
        audit.audit_length(records[table], table, records[table].columns[0], limits)
        for table, limits in constraints.MAX_LENGTHS.items()
    )


def ambiguous_variations(records: Catalog) -> DataFrame:
    """Return the credit variations that have ``both`` an internal and an external equivalent, or ``neither``."""
    problem = F.when(F.col("int_equiv").isNull(), "neither").otherwise("both")
    violations = records.variations.where(
        ~exactly_one_non_null("int_equiv", "ext_equiv")
    )
    return violations.select(
        "enrolment_id", "pos", "student_id", "subject_code", problem.alias("problem")
    )


def inconsistent_credit(records: Catalog) -> DataFrame:
    """Find external subjects for which students received different sets of subject codes, and count students per code.

    Students who transfer the same external subject should receive the same credit. Their sets of codes are equal if
    and only if every code was granted to all of them, so comparing counts avoids collecting the sets.
    """
    decisions = (
        records.variations.select("ext_equiv", "subject_code", "student_id")
        .dropna()
        .distinct()
    )
    code_counts = decisions.groupBy("ext_equiv", "subject_code").agg(
        F.count("*").alias("n_students")
    )
    code_stats = code_counts.groupBy("ext_equiv").agg(
        F.count("*").alias("n_codes"), F.min("n_students").alias("fewest")
    )
    student_totals = decisions.groupBy("ext_equiv").agg(
        F.count_distinct("student_id").alias("everyone")
    )
    inconsistent = (
        code_stats.join(student_totals, "ext_equiv")
        .where("fewest < everyone")
        .select("ext_equiv", "n_codes")
    )
    return code_counts.join(inconsistent, "ext_equiv")


def check_keys(records: Catalog, output: str) -> DataFrame:
    """Publish each duplicate key value with its count as ``repeated_keys``, and return one summary row per key."""
    return _publish_violations(
        audit.audit_keys(records, constraints.KEYS), output, "repeated_keys"
    )


def check_foreign_keys(records: Catalog, output: str) -> DataFrame:
    """Publish each orphaned foreign key value as ``missing_keys``, and return one summary row per rule."""
    return _publish_violations(
        audit.audit_foreign_keys(records, constraints.FOREIGN_KEYS),
        output,
        "missing_keys",
    )


def evaluate_further_rules(records: Catalog) -> audit.Findings:
    """Check term names, ``LIST_KEYS`` and ``FURTHER_FOREIGN_KEYS``, and return a summary and violations per ``rule``."""
    fk_findings = audit.audit_foreign_keys(records, constraints.FURTHER_FOREIGN_KEYS)
    terms = records.semesters.select(
        F.lit("semesters.term").alias("rule"), "term"
    ).dropna()
    violation_dfs = [
        fk_findings.violations,
        terms.where(~F.col("term").isin(constraints.TERM_NAMES))
        .groupBy("rule", "term")
        .count(),
        *(audit.key_breaches(records[key.table], key) for key in constraints.LIST_KEYS),
    ]
    checked_counts = [
        fk_findings.summary.select("column_path", "n_checked"),
        terms.agg(F.lit("semesters.term"), F.count("*")),
        *(
            records[key.table].agg(F.lit(key.name), F.count("*"))
            for key in constraints.LIST_KEYS
        ),
    ]
    violations = materialize(
        union_all(df.toDF("rule", "value", "n_violations") for df in violation_dfs)
    )
    totals = violations.groupBy("rule").agg(F.sum("n_violations").alias("n_violations"))
    summary = (
        union_all(df.toDF("rule", "n_checked") for df in checked_counts)
        .join(totals, "rule", "left")
        .fillna(0)
    )
    return audit.Findings(summary, violations)


def check_further_rules(records: Catalog, output: str) -> DataFrame:
    """Publish the violations from ``evaluate_further_rules`` as ``further_breaches``, and return the summary."""
    return _publish_violations(
        evaluate_further_rules(records), output, "further_breaches"
    )


@scratch_scope()
def run_audits(records: Catalog, output: str) -> Snapshot:
    """Run every audit and publish all summaries and findings in one commit."""
    key_findings = audit.audit_keys(records, constraints.KEYS)
    fk_findings = audit.audit_foreign_keys(records, constraints.FOREIGN_KEYS)
    further_findings = evaluate_further_rules(records)
    tables = {
        "missing_values": missing_values(records),
        "rule_breaches": rule_breaches(records),
        "overlong_texts": overlong_texts(records),
        "ambiguous_variations": ambiguous_variations(records),
        "inconsistent_credit": inconsistent_credit(records),
        "key_summary": key_findings.summary,
        "repeated_keys": key_findings.violations,
        "foreign_key_summary": fk_findings.summary,
        "missing_keys": fk_findings.violations,
        "further_rule_summary": further_findings.summary,
        "further_breaches": further_findings.violations,
    }
    return TableStore(key_findings.summary.sparkSession, output).publish(tables)


def _publish_violations(
    findings: audit.Findings, output: str, table_name: str
) -> DataFrame:
    TableStore(findings.summary.sparkSession, output).publish(
        {table_name: findings.violations}
    )
    return findings.summary
