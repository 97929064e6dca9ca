"""Place, attribute, basket, price and grocery jobs compared with reference SQL."""

from __future__ import annotations

import pytest

from docsync.grocery import jobs as G
from docsync.plans import attribute_jobs as A
from docsync.plans import change_jobs as C
from docsync.plans import offer_jobs as O
from docsync.plans import place_jobs as P
from tests.compare import assert_same_rows, duck_rows, spark_rows
from tests.conftest import duck_views

CASES = {
    "eligible_places": (P.eligible_places, P.ELIGIBLE_PLACES_SQL),
    "place_geojson": (P.place_geojson, P.PLACE_GEOJSON_SQL),
    "place_container_dag": (P.place_container_dag, P.CONTAINER_DAG_SQL),
    "place_related_list": (P.place_related_list, P.RELATED_LIST_SQL),
    "configurable_sibling_ids": (A.configurable_sibling_ids, A.SIBLING_IDS_SQL),
    "product_title_head": (A.product_title_head, A.TITLE_HEAD_SQL),
    "products_bought_together": (O.products_bought_together, O.BOUGHT_TOGETHER_SQL),
    "grocery_item_catalog": (G.grocery_item_catalog, G.ITEM_CATALOG_SQL),
    "offer_price_timeline": (O.offer_price_timeline, O.PRICE_TIMELINE_SQL),
    "indirect_document_changes": (C.indirect_document_changes, C.INDIRECT_CHANGES_SQL),
    "catalog_variants": (A.catalog_variants, A.VARIANTS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, name, folder):
    root = request.getfixturevalue(folder)
    job, sql = CASES[name]
    df = job(spark, root)
    want = duck_rows(duck_views(root), sql, df.columns)
    assert_same_rows(spark_rows(df), want, name)
