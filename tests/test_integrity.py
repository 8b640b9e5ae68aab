"""Integrity audits against a plain-Python reading of the declared rules."""

import pytest

from retailframes.plans import integrity as I

from . import brute
from .conftest import data


@pytest.mark.parametrize("store", ["sf0.01", "odd"])
def test_audit_matches_rules(spark, store):
    got = {tuple(r) for r in I.audit_store_integrity(spark, data(store)).collect()}
    want = brute.violations(data(store))
    assert got == want
    assert {r[1] for r in got} == {"not_null", "unique", "check", "enum", "foreign_key", "bounds"}


@pytest.mark.parametrize("name", ["not_null", "unique", "check", "enum", "foreign_key", "bounds"])
def test_each_check_is_its_rule(spark, name):
    job = {"not_null": I.check_not_null_job, "unique": I.check_unique_job, "check": I.check_predicates_job,
           "enum": I.check_enums_job, "foreign_key": I.check_foreign_keys_job, "bounds": I.check_bounds_job}[name]
    rows = job(spark, data("odd")).collect()
    got = {tuple(r) for r in rows}
    assert len(got) == len(rows), "violations are distinct"
    assert got == {v for v in brute.violations(data("odd")) if v[1] == name}


SQL = {"not_null": ("NOT_NULL_SQL", I.check_not_null_job), "unique": ("UNIQUE_SQL", I.check_unique_job),
       "check": ("CHECKS_SQL", I.check_predicates_job), "enum": ("ENUMS_SQL", I.check_enums_job),
       "foreign_key": ("FOREIGN_KEYS_SQL", I.check_foreign_keys_job), "bounds": ("BOUNDS_SQL", I.check_bounds_job)}


@pytest.mark.parametrize("store", ["sf0.01", "odd"])
@pytest.mark.parametrize("rule", sorted(SQL))
def test_checks_match_sql(spark, rule, store):
    from retailframes.plans import integrity_sql
    from .conftest import duck_rows, rows_of
    name, job = SQL[rule]
    assert rows_of(job(spark, data(store))) == duck_rows(data(store), getattr(integrity_sql, name))


def test_audit_matches_sql(spark):
    from retailframes.plans import integrity_sql
    from .conftest import duck_rows, rows_of
    assert rows_of(I.audit_store_integrity(spark, data("odd"))) == duck_rows(data("odd"), integrity_sql.AUDIT_SQL)
