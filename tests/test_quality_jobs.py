"""Integrity report and JSON export checked with pandas and the json module."""

from __future__ import annotations

import json
from decimal import Decimal

import pandas as pd
import pyarrow.parquet as pq
import pytest

from docsync.plans import quality_jobs as J
from docsync.sources.schemas import SOURCE_TABLES
from docsync.sources.tables import SchemaMismatch, read_checked


def _hashable(v):
    if isinstance(v, (list, tuple)):
        return tuple(_hashable(x) for x in v)
    return v


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_integrity_report(spark, request, folder):
    root = request.getfixturevalue(folder)
    frames = {t: pd.read_parquet(f"{root}/{t}.parquet") for t in SOURCE_TABLES}
    want = {}
    for t, df in frames.items():
        rows = [tuple(_hashable(v) for v in r.values())
                for r in pq.read_table(f"{root}/{t}.parquet").to_pylist()]
        key = df.columns[0]
        want[(t, "rows")] = len(df)
        want[(t, "repeated_rows")] = len(rows) - len(set(rows))
        want[(t, "repeated_keys")] = len(df) - df[key].nunique(dropna=False)
        want[(t, "null_keys")] = int(df[key].isna().sum())
    refs = [("offers", "product_id", "products", "product_id", None),
            ("offers", "seller_id", "sellers", "seller_id", None),
            ("order_lines", "offer_id", "offers", "offer_id", None),
            ("special_prices", "offer_id", "offers", "offer_id", None),
            ("reviews", "product_id", "products", "product_id", None),
            ("product_categories", "product_id", "products", "product_id", None),
            ("product_categories", "category_id", "categories", "category_id", None),
            ("categories", "parent_id", "categories", "category_id", 0)]
    for child, col, parent, pcol, ignore in refs:
        vals = frames[child][col].dropna()
        if ignore is not None:
            vals = vals[vals != ignore]
        want[(child, f"{child}.{col}")] = int((~vals.isin(set(frames[parent][pcol].dropna()))).sum())
    got = {(r.table_name, r.check_name): r.bad_rows for r in J.source_integrity_report(spark, root).collect()}
    assert got == want


def test_schema_mismatch_fails(spark, tmp_path):
    path = str(tmp_path / "offers.parquet")
    spark.createDataFrame([(1, "x")], "offer_id int, sku string").write.parquet(path)
    with pytest.raises(SchemaMismatch):
        read_checked(spark, str(tmp_path), "offers")


def test_offer_json_export(spark, sf001):
    offers = {r.offer_id: r.asDict() for r in spark.read.parquet(f"{sf001}/offers.parquet").collect()}
    got = {r.offer_id: json.loads(r.json, parse_float=Decimal) for r in J.offer_json_export(spark, sf001).collect()}
    assert set(got) == set(offers)
    for oid, doc in got.items():
        row = offers[oid]
        assert set(doc) == set(row)
        for col, value in row.items():
            if value is None:
                assert doc[col] is None
            elif hasattr(value, "strftime"):
                assert doc[col] == value.strftime("%Y-%m-%d %H:%M:%S")
            elif isinstance(value, Decimal):
                assert Decimal(str(doc[col])) == value
            else:
                assert doc[col] == value
