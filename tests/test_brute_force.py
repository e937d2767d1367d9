"""Jobs without reference SQL checked against direct Python computations over the same
rows: upload parsing against the csv module, reason keys against unicodedata."""

from __future__ import annotations

import csv
import datetime as dt
import re
import unicodedata
from collections import Counter, defaultdict

import duckdb
import pytest

from shelfwise.operators import reference_sql as ref
from shelfwise.plans import jobs

NULLS = {"", "NA", "N/A", "null", "NULL", "NaN", "nan"}
NUMBER = re.compile(r"^-?[0-9]+(\.[0-9]+)?$")
DATE = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_reason_keys_match_python(spark, data_root, tables):
    from .compare import duckdb_result

    data_dir = f"{data_root}/{tables}"
    rows = duckdb_result(data_dir, ref.IMPUTED_REFUNDS)
    lines, units = Counter(), defaultdict(float)
    for reason, qty in zip(rows.reason, rows.return_quantity):
        text = None if reason is None or reason != reason else reason
        key = " ".join(unicodedata.normalize("NFKC", text).lower().split()) if text is not None else ""
        key = key or "unknown"
        lines[key] += 1
        units[key] += qty
    got = {r.reason_key: (r.lines, r.units) for r in jobs.returns_by_reason(spark, data_dir).collect()}
    assert set(got) == set(lines)
    for key, (n, u) in got.items():
        assert n == lines[key] and u == pytest.approx(units[key])


def test_reason_by_product_matches_python(spark, data_root):
    from .compare import duckdb_result

    data_dir = f"{data_root}/odd"
    rows = duckdb_result(data_dir, ref.IMPUTED_REFUNDS)
    lines, units = Counter(), defaultdict(float)
    for product, reason, qty in zip(rows.product_id, rows.reason, rows.return_quantity):
        if product is None:
            continue
        text = None if reason is None or reason != reason else reason
        key = " ".join(unicodedata.normalize("NFKC", text).lower().split()) if text is not None else ""
        lines[(product, key or "unknown")] += 1
        units[(product, key or "unknown")] += qty
    got = {(r.product_id, r.reason_key): (r.lines, r.units) for r in jobs.return_reason_by_product(spark, data_dir).collect()}
    assert set(got) == set(lines)
    for k, (n, u) in got.items():
        assert n == lines[k] and u == pytest.approx(units[k])
