"""Declared schemas of the source tables.

Ids are bigint, flags and counts int, money decimal(18,4) and times
timestamp_ntz.  Jobs read with these schemas so that a changed source fails
loudly instead of flowing through with other types.
"""

from pyspark.sql import types as T

_MONEY = T.DecimalType(18, 4)
_TS = T.TimestampNTZType()
_L = T.LongType()
_I = T.IntegerType()
_S = T.StringType()


def _schema(*fields):
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


def _records(*fields):
    return T.ArrayType(_schema(*fields))


SCHEMAS = {
    "products": _schema(
        ("product_id", _L), ("model", _S), ("title", _S), ("description", _S),
        ("small_description", _S), ("color", _S), ("size", _S), ("brand", _S), ("weight", _S),
        ("model_name", _S), ("model_number", _S), ("manufacturer", _S), ("key_features", _S),
        ("video_url", _S), ("specifications", _S), ("meta_title", _S), ("meta_keyword", _S),
        ("meta_description", _S), ("is_configurable", _I), ("configurable_with", _S),
        ("weight_class_id", _I), ("status", _I), ("is_deleted", _I), ("created_at", _TS),
        ("modified_at", _TS)),
    "offers": _schema(
        ("offer_id", _L), ("product_id", _L), ("seller_id", _L), ("sku", _S),
        ("list_price", _MONEY), ("offer_price", _MONEY), ("transfer_price", _MONEY),
        ("cost_price", _MONEY), ("billing_price", _MONEY), ("promo_price", _MONEY),
        ("promo_from", _TS), ("promo_to", _TS), ("quantity", _I), ("max_quantity", _I),
        ("status", _I), ("is_cod", _I), ("shipping_charge", _MONEY), ("shipping_override", _MONEY),
        ("vat_percent", _MONEY), ("is_deleted", _I), ("created_at", _TS), ("modified_at", _TS)),
    "sellers": _schema(
        ("seller_id", _L), ("store_name", _S), ("seller_name", _S), ("crm_seller_id", _L),
        ("phones", _S), ("email", _S), ("city", _S), ("api_key", _S), ("status", _I),
        ("is_deleted", _I), ("created_at", _TS), ("modified_at", _TS)),
    "categories": _schema(
        ("category_id", _L), ("parent_id", _L), ("name", _S), ("level", _I), ("level_code", _S),
        ("status", _I), ("is_nav", _I), ("sort_order", _I), ("is_deleted", _I),
        ("created_at", _TS), ("modified_at", _TS)),
    "product_categories": _schema(("product_id", _L), ("category_id", _L)),
    "order_lines": _schema(
        ("line_id", _L), ("order_id", _L), ("offer_id", _L), ("quantity", _I), ("price", _MONEY),
        ("discount", _MONEY), ("points_earned", _I), ("order_status", _S), ("ordered_at", _TS)),
    "special_prices": _schema(
        ("special_id", _L), ("offer_id", _L), ("price", _MONEY), ("priority", _I),
        ("date_start", _TS), ("date_end", _S), ("flash_sale_id", _L), ("is_promo_price", _I)),
    "reviews": _schema(
        ("review_id", _L), ("product_id", _L), ("author", _S), ("text", _S), ("rating", _I),
        ("status", _I), ("added_at", _TS), ("modified_at", _TS)),
    "change_log": _schema(
        ("log_id", _L), ("feed", _S), ("product_id", _L), ("old_product_id", _L),
        ("offer_id", _L), ("logged_at", _TS)),
    "places": _schema(
        ("gid", _L), ("name", _S), ("archived", T.BooleanType()), ("center_lon", T.DoubleType()),
        ("center_lat", T.DoubleType()), ("bbox", T.ArrayType(T.DoubleType())),
        ("containers", T.ArrayType(_L)), ("related", T.ArrayType(_L)),
        ("synonyms", T.ArrayType(_S)), ("types", T.ArrayType(_S)), ("phone_prefix", _S),
        ("tags", T.ArrayType(_S)), ("created_on", _TS), ("updated_on", _TS)),
    "push_responses": _schema(
        ("response_id", _L), ("batch_id", _L), ("feed", _S), ("sent_at", _TS),
        ("sent_keys", T.ArrayType(_L)), ("sent_versions", T.ArrayType(_L)),
        ("http_status", _I), ("body", _S)),
    "settings": _schema(("setting_id", _L), ("kind", _S), ("field", _S), ("value", _S)),
    "grocery_variants": _schema(
        ("variant_id", _L), ("product_id", _L), ("brand_id", _L), ("brand_name", _S),
        ("brand_rules", _records(("category_id", _L), ("zone_id", _L), ("area_id", _L), ("priority", _I))),
        ("code", _S), ("title", _S), ("notes", _S), ("status", _I),
        ("media", _records(("url", _S), ("thumbnail_url", _S))), ("modified_at", _TS)),
    "grocery_items": _schema(
        ("item_id", _L), ("variant_id", _L), ("login_id", _L), ("zone_id", _L), ("customer_price", _MONEY),
        ("display_price", _MONEY), ("cost_price", _MONEY), ("billing_price", _MONEY), ("shipping_charge", _MONEY),
        ("deal_text", _S), ("max_quantity", _I), ("status", _I),
        ("delivery_days", _records(("days", _I), ("status", _I))),
        ("listings", _records(("listing_id", _L), ("serial_no", _I), ("vendor_id", _L), ("average_price", _MONEY),
                              ("display_price", _MONEY), ("customer_price", _MONEY), ("status", _I))),
        ("storefronts", _records(("storefront_id", _L), ("title", _S), ("start_at", _TS), ("end_at", _TS),
                                 ("status", _I), ("deal_text", _S))), ("modified_at", _TS)),
    "grocery_zones": _schema(
        ("zone_id", _L), ("code", _S), ("postal_codes", _S), ("place_gid", _L), ("city_gid", _L), ("state_gid", _L),
        ("country_gid", _L), ("areas", _records(("area_id", _L), ("place_gid", _L), ("status", _I))), ("status", _I)),
    "grocery_cart_lines": _schema(
        ("cart_line_id", _L), ("item_id", _L), ("order_id", _L), ("quantity", _I), ("total_price", _MONEY),
        ("added_at", _TS), ("user_id", _L), ("order_status", _S), ("order_updated_at", _TS)),
}

# The source tables of the marketplace, catalog and place documents, in a stable order.
SOURCE_TABLES = [
    "products", "offers", "sellers", "categories", "product_categories", "order_lines",
    "special_prices", "reviews", "change_log", "places", "push_responses", "settings",
]
