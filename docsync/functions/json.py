"""JSON expressions: arrays held in text, open attribute objects, export."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Timestamp text of exported documents: seconds, no fraction, no zone.
EXPORT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

EXPORT_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": EXPORT_TIME_FORMAT,
    "timestampFormat": EXPORT_TIME_FORMAT,
}


def _variant_text(v: Column) -> Column:
    """Text of a JSON value: strings as such, anything else in JSON spelling."""
    return F.when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string")) \
        .otherwise(F.to_json(v))


def _alone(col: Column) -> Column:
    """``col`` as the only element of a JSON array: text after a value breaks it."""
    return F.concat(F.lit("["), col, F.lit("]"))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once for the row, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), 0)


def json_array_texts(col: Column) -> Column:
    """Element texts when the whole of ``col`` is a JSON array, else NULL.

    Only text that begins like an array is parsed.
    """

    def texts(held: Column) -> Column:
        # The only element, unless text after the array began another one.
        elements = F.try_variant_get(F.get(held, 0), "$", "array<variant>")
        return F.when(F.size(held) == 1, F.transform(elements, _variant_text))

    held = F.try_variant_get(F.try_parse_json(_alone(col)), "$", "array<variant>")
    return F.when(F.ltrim(col, F.lit(" \t\r\n")).startswith("["), _once(held, texts))


def attribute_entries(col: Column) -> Column:
    """Entries of ``attributes`` in a JSON object text, ascending by name.

    Each entry is ``struct(name, value, values)``: strings go to ``value``,
    arrays to ``values`` (element texts), other JSON values to ``value`` in
    JSON spelling.  Of a repeated name the last entry counts.  Broken JSON or
    another shape gives NULL.
    """
    held = F.from_json(_alone(col), "array<struct<attributes: map<string, variant>>>")
    # A text that is not an object, or whose attributes are not an object,
    # gives a NULL map here.
    found = _once(held, lambda h: F.map_entries(F.when(F.size(h) == 1, F.get(h, 0)["attributes"])))
    last = _once(found, lambda all_: F.filter(all_, lambda e, i: ~F.exists(
        F.slice(all_, i + 2, F.size(all_)), lambda later: later.key == e.key)))
    entries = F.array_sort(last, lambda a, b: F.when(a.key < b.key, -1)
                           .when(a.key > b.key, 1).otherwise(0))

    def to_entry(e):
        kind = F.schema_of_variant(e.value)
        is_array = kind.startswith("ARRAY")
        return F.struct(
            e.key.alias("name"),
            F.when(is_array, F.lit(None).cast("string")).otherwise(_variant_text(e.value)).alias("value"),
            F.when(is_array, F.transform(F.try_variant_get(e.value, "$", "array<variant>"),
                                         _variant_text)).alias("values"),
        )

    return F.transform(entries, to_entry)


def to_export_json(col: Column) -> Column:
    """Render a struct as JSON with nulls kept and times as 'yyyy-MM-dd HH:mm:ss'."""
    return F.to_json(col, EXPORT_OPTIONS)
