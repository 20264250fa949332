"""Integrity jobs against SQL statements of the rules and a plain-Python unique check."""

from __future__ import annotations

import unicodedata

import pytest

from mfgflow.plans import integrity
from tests import brute
from tests.oracle import assert_same_rows, duckdb_result

CASES = [
    (integrity.check_not_null, integrity.CHECK_NOT_NULL_SQL),
    (integrity.check_non_negative, integrity.CHECK_NON_NEGATIVE_SQL),
    (integrity.check_codes, integrity.CHECK_CODES_SQL),
    (integrity.check_primary_key, integrity.CHECK_PRIMARY_KEY_SQL),
    (integrity.check_foreign_keys, integrity.CHECK_FOREIGN_KEYS_SQL),
    (integrity.load_raw_tables, integrity.LOAD_RAW_TABLES_SQL),
    (integrity.cascade_update, integrity.CASCADE_UPDATE_SQL),
    (integrity.cascade_delete, integrity.CASCADE_DELETE_SQL),
    (integrity.restrict_delete, integrity.RESTRICT_DELETE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_sql(spark, data_root, folder, job, sql):
    d = f"{data_root}/{folder}"
    assert_same_rows(job(spark, d), duckdb_result(d, sql))


def _fold(s):
    return "".join(c for c in unicodedata.normalize("NFD", s.casefold()) if not unicodedata.combining(c))


def _unique_brute(d):
    company = brute.load(d, "company").drop_duplicates()
    out = set()
    for col, key in (("company_name", _fold), ("business_no", lambda x: x)):
        groups = {}
        for r in company.itertuples():
            v = getattr(r, col)
            if v is None or r.id is None:
                continue
            groups.setdefault(key(v), set()).add(int(r.id))
        for ids in groups.values():
            kept = min(ids)
            out |= {("company", col, i, kept) for i in ids if i != kept}
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_unique_names(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    got = {tuple(r) for r in integrity.check_unique_names(spark, d).collect()}
    assert got == _unique_brute(d)


def test_unique_ignores_case_and_accents(spark, tmp_path):
    # Firms made up for the test.
    rows = [(1, "Café", "1"), (2, "CAFE", "2"), (3, "cafe ", "3"), (4, "Other", "1")]
    spark.createDataFrame(rows, "id long, company_name string, business_no string") \
        .selectExpr("id", "company_name", "business_no", "'p' as phone", "'e' as email",
                    "'a' as address", "cast(null as string) as fax") \
        .write.parquet(str(tmp_path / "company.parquet"))
    got = {tuple(r) for r in integrity.check_unique_names(spark, str(tmp_path)).collect()}
    assert got == {("company", "company_name", 2, 1), ("company", "business_no", 4, 1)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_integrity_report_counts_rows(spark, data_root, folder, tmp_path):
    d = f"{data_root}/{folder}"
    report = {(r.table_name, r.rule): r.violating_rows
              for r in integrity.integrity_report(spark, d, str(tmp_path / "r")).collect()}
    nn = {(r.table_name, r.column_name): r.null_rows for r in integrity.check_not_null(spark, d).collect()}
    fk = {(r.table_name, r.column_name): r.rows for r in integrity.check_foreign_keys(spark, d).collect()}
    pk = {}
    for r in integrity.check_primary_key(spark, d).collect():
        pk[r.table_name] = pk.get(r.table_name, 0) + r.copies
    for table, n in pk.items():
        assert report[(table, "primary_key")] == n
    for (table, col), n in nn.items():
        assert report[(table, "not_null")] >= n
    for (table, col), n in fk.items():
        assert report[(table, "foreign_key")] >= n
