"""Enforce data quality checks between job stages."""

from __future__ import annotations

import logging
from functools import partial, reduce

from pyspark.sql import DataFrame

from cartoncast.errors import DataCheckError
from cartoncast.functions.literals import literal
from cartoncast.operators.checks import Check, CheckSuite
from cartoncast.sources.scratch import materialize
from cartoncast.sources.tables import Audit
from cartoncast.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def validate(warehouse: Warehouse, suite: CheckSuite, rows: DataFrame) -> None:
    """Run the check suite, store and log violations, and raise ``DataCheckError`` if a blocking check fails.

    The input is scanned only once unless a blocking check fails.
    """
    if suite.tolerant_checks:
        digest = materialize(suite.digest(rows), "check-digest")
        summary = suite.digest_summary(digest)
    else:
        summary = suite.summary(rows, quick=True)

    def get_violations(check: Check) -> DataFrame:
        name_expr = f"{literal(check.name)} AS check_name"
        if check in suite.tolerant_checks:
            return digest.selectExpr(
                name_expr,
                f"explode(array_repeat(tolerated_row, int(n_{check.name}))) AS violation",
            )
        return suite.violations(rows, check.name).selectExpr(
            name_expr, "to_json(struct(*)) AS violation"
        )

    passed_by_check = {row.check_name: row.passed for row in summary.collect()}
    failed_checks = [check for check in suite.checks if not passed_by_check[check.name]]
    violations_table = warehouse.violations(suite.table_name)
    if failed_checks:
        violations_table.replace(
            reduce(DataFrame.unionByName, map(get_violations, failed_checks))
        )
    elif violations_table.exists():
        violations_table.replace(violations_table.read().filter("false"))
    for check in failed_checks:
        log.warning(
            "%s breaks the check %s; see %s",
            suite.table_name,
            check.name,
            violations_table.path,
        )
    blocking_failures = [check.name for check in failed_checks if check.blocking]
    if blocking_failures:
        raise DataCheckError(
            f"{suite.table_name} failed the checks {blocking_failures}; see {violations_table.path}"
        )


def make_audit(warehouse: Warehouse, suite: CheckSuite) -> Audit:
    """Return an audit callback that validates a write against the suite before it is committed."""
    return partial(validate, warehouse, suite)


def publish_checked(
    warehouse: Warehouse,
    suite: CheckSuite,
    rows: DataFrame,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Overwrite the suite's table with ``rows`` if they pass validation, and return the stored rows."""
    return warehouse[suite.table_name].replace(
        rows, audit=make_audit(warehouse, suite), sizes=sizes
    )
