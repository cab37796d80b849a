"""Reference implementations of product upserts and JSON attribute queries."""

import re
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal
from functools import partial
from operator import itemgetter
from statistics import fmean

from shelftide.queries.attributes import SAVED_LOOKUPS
from shelftide.queries.operations import WATCHED_BRANDS
from tests.brute_force.values import (
    INVALID,
    as_object,
    dumps,
    is_numeric,
    json_type,
    loads,
    deduplicate,
    select_columns,
    as_exact_type,
)


def patched(document, patch):
    if not isinstance(patch, dict):
        return patch
    unchanged_fields = {
        key: value for key, value in as_object(document).items() if key not in patch
    }
    return unchanged_fields | {
        key: patched(as_object(document).get(key), value)
        for key, value in patch.items()
        if value is not None
    }


def _shallow_merge(document, update):
    return as_object(document) | as_object(update)


def _valid_updates(tables):
    category_ids, competitor_ids = (
        {None, *(row["id"] for row in tables[name])}
        for name in ("categories", "competitors")
    )
    for update in deduplicate(tables["product_updates"], "ingest_seq"):
        sku = update["sku"]
        document = loads(update["attributes"])
        if (
            sku is None
            or update["name"] is None
            or not (update["attributes"] is None or isinstance(document, dict))
        ):
            continue
        if (
            update["category_id"] in category_ids
            and update["source_competitor_id"] in competitor_ids
        ):
            yield sku, update, document


def upserted_products(overwrite, merge, tables):
    products = {
        row["sku"]: row | dict(stored_id=row["id"], attributes=loads(row["attributes"]))
        for row in tables["products"]
    }
    for sku, update, document in _valid_updates(tables):
        if sku in products:
            products[sku] |= select_columns(update, overwrite) | dict(
                attributes=merge(products[sku]["attributes"], document)
            )
        else:
            products[sku] = update | dict(
                stored_id=None, attributes=document, first_seen_at=update["received_at"]
            )
        products[sku]["updated_at"] = update["received_at"]
    columns = "sku stored_id name category_id attributes source_competitor_id first_seen_at updated_at"
    return [
        select_columns(row | dict(attributes=dumps(row["attributes"])), columns)
        for row in products.values()
    ]


def product_change_log(tables):
    def flatten_fields(row):
        base_fields = select_columns(row, "name category_id source_competitor_id")
        attribute_fields = {
            f"attributes.{key}": dumps([value])[1:-1]
            for key, value in as_object(loads(row["attributes"])).items()
        }
        return {
            field: None if value is None else str(value)
            for field, value in base_fields.items()
        } | attribute_fields

    state_by_sku = {
        row["sku"]: flatten_fields(row)
        for row in sorted(tables["products"], key=lambda row: row["id"])
    }
    for sku, update, _ in _valid_updates(tables):
        old_state = state_by_sku.get(sku, {})
        for field, value in flatten_fields(update).items():
            if value != old_state.get(field):
                change = dict(
                    ingest_seq=update["ingest_seq"],
                    field=field,
                    sku=sku,
                    changed_at=update["received_at"],
                )
                yield change | dict(
                    is_insert=not old_state,
                    old_value=old_state.get(field),
                    new_value=value,
                )
        state_by_sku[sku] = old_state | flatten_fields(update)


def live_brand_counts(tables):
    def count_by_category_and_brand(products):
        parsed = (
            (row["category_id"], as_object(loads(row["attributes"])))
            for row in products
        )
        return Counter(
            (category_id, _to_text(attrs["brand"]) if "brand" in attrs else None)
            for category_id, attrs in parsed
        )

    before = count_by_category_and_brand(tables["products"])
    after = count_by_category_and_brand(
        upserted_products("name source_competitor_id", patched, tables)
    )
    for key in before | after:
        yield dict(
            category_id=key[0],
            brand=key[1],
            products_before=before[key],
            products_after=after[key],
        )


def brand_coverage_report(tables):
    latest_prices = {}
    timestamped_rows = [row for row in tables["price_history"] if row["scraped_at"]]
    for row in sorted(timestamped_rows, key=itemgetter("scraped_at", "id")):
        offer_price = row["price"] if row["in_stock"] and row["price"] > 0 else None
        latest_prices.setdefault(row["product_id"], {})[
            row["competitor_id"]
        ] = offer_price
    prices_by_brand_category = defaultdict(list)
    for product in upserted_products("name source_competitor_id", patched, tables):
        if (
            brand := as_object(loads(product["attributes"])).get("brand")
        ) in WATCHED_BRANDS:
            prices_by_brand_category[brand, product["category_id"]].append(
                latest_prices.get(product["stored_id"], {})
            )
    for (brand, category_id), product_prices in prices_by_brand_category.items():
        for competitor_id in set().union(*product_prices):
            carried = [prices for prices in product_prices if competitor_id in prices]
            offered = [prices for prices in carried if prices[competitor_id]]
            yield dict(
                brand=brand,
                category_id=category_id,
                competitor_id=competitor_id,
                brand_products=len(product_prices),
                carried_products=len(carried),
                offer_count=len(offered),
                cheapest_count=sum(
                    prices[competitor_id] == min(filter(None, prices.values()))
                    for prices in offered
                ),
                avg_offer_price=(
                    fmean(prices[competitor_id] for prices in offered)
                    if offered
                    else None
                ),
            )


def attributes_merge_patch(tables):
    target_category_ids = {
        row["id"] for row in tables["categories"] if row["name"] == "Audio Gear"
    }
    for product in tables["products"]:
        document = loads(product["attributes"])
        should_patch = (
            product["category_id"] in target_category_ids and document is not INVALID
        )
        document = (
            patched(document, {"warranty": "2 years"}) if should_patch else document
        )
        yield select_columns(product, "id sku") | dict(
            patched=should_patch, attributes=dumps(document)
        )


def _parse_documents(tables, **options):
    parsed = (
        (product, loads(product["attributes"], **options))
        for product in tables["products"]
    )
    return [
        (product, document) for product, document in parsed if document is not INVALID
    ]


def _get_attribute_values(tables, key):
    return [
        (product, document[key])
        for product, document in _parse_documents(tables)
        if key in as_object(document)
    ]


def _to_text(value):
    return value if isinstance(value, str) else dumps(value)


def _scalar_to_text(value):
    return (
        _to_text(value) if json_type(value) in ("string", "number", "boolean") else None
    )


def product_brands(tables):
    for product, brand in _get_attribute_values(tables, "brand"):
        yield select_columns(product, "id name category_id") | dict(
            brand=_to_text(brand)
        )


def product_color_arrays(tables):
    for product, colors in _get_attribute_values(tables, "colors"):
        if isinstance(colors, list):
            yield select_columns(product, "id name") | dict(colors_array=dumps(colors))


def products_with_color(tables):
    def has_red(value):
        return any(map(has_red, value)) if isinstance(value, list) else value == "Red"

    return [
        select_columns(product, "id name")
        for product, colors in _get_attribute_values(tables, "colors")
        if has_red(colors)
    ]


def product_specs(tables):
    for product, specs in _get_attribute_values(tables, "specs"):
        for position, spec in enumerate(as_exact_type(specs, list) or []):
            spec_fields = {
                f"spec_{key}": _scalar_to_text(as_object(spec).get(key))
                for key in ("name", "value")
            }
            yield dict(
                product_id=product["id"],
                position=position,
                product_name=product["name"],
                **spec_fields,
            )


def product_typed_attributes(tables):
    def try_cast_decimal(value, rounding_unit, limit):
        if not is_numeric(value) or abs(Decimal(value)) > limit:
            return None
        rounded = Decimal(value).quantize(Decimal(rounding_unit), ROUND_HALF_UP)
        return rounded if abs(rounded) < limit else None

    for (product, document), (_, decimal_document) in zip(
        _parse_documents(tables), _parse_documents(tables, parse_float=Decimal)
    ):
        review_count = try_cast_decimal(
            as_object(decimal_document).get("review_count"), "1", 2**31
        )
        yield select_columns(product, "id name") | dict(
            brand=_scalar_to_text(as_object(document).get("brand")),
            weight_g=try_cast_decimal(
                as_object(decimal_document).get("weight_g"), "0.01", 10**8
            ),
            rating_score=try_cast_decimal(
                as_object(decimal_document).get("rating_score"), "0.1", 100
            ),
            review_count=None if review_count is None else int(review_count),
        )


def products_by_attribute(tables):
    for product, document in _parse_documents(tables):
        for path, value in _walk_json(document, "[{}]"):
            if (path, _to_text(value)) in SAVED_LOOKUPS:
                yield dict(
                    attr_path=path,
                    **select_columns(product, "id sku name"),
                    attr_value=_to_text(value),
                )


def attribute_keys(tables):
    for product, document in _parse_documents(tables):
        if document not in ({}, []):
            yield dict(
                id=product["id"],
                available_attribute_keys=sorted(as_object(document)) or None,
            )


def attribute_rich_products(tables):
    for product, document in _parse_documents(tables):
        if len(as_exact_type(document, dict, list) or []) > 3:
            yield select_columns(product, "id name") | dict(
                attribute_count=len(document)
            )


def _walk_json(value, index_format, path="$"):
    yield path, value
    for key, child in as_object(value).items():
        yield from _walk_json(
            child,
            index_format,
            path + "." + (key if re.fullmatch(r"\w+", key, re.ASCII) else f'"{key}"'),
        )
    for index, child in enumerate(as_exact_type(value, list) or []):
        yield from _walk_json(child, index_format, path + index_format.format(index))


def attribute_value_search(tables):
    for product, document in _parse_documents(tables):
        if paths := [
            path for path, value in _walk_json(document, "[{}]") if value == "Apple"
        ]:
            yield select_columns(product, "id name") | dict(path_to_apple=min(paths))


def attribute_path_profile(tables):
    product_ids_by_path_type = defaultdict(list)
    for product, document in _parse_documents(tables):
        for path, value in _walk_json(document, "[*]"):
            product_ids_by_path_type[path, json_type(value)].append(product["id"])
    for (path, type_name), ids in product_ids_by_path_type.items():
        yield dict(
            attr_path=path,
            json_type=type_name,
            value_count=len(ids),
            product_count=len(set(ids)),
        )


EXPECTED = {
    "product_upsert_shallow": partial(
        upserted_products, "name category_id source_competitor_id", _shallow_merge
    ),
    "product_upsert_patch": partial(
        upserted_products, "name source_competitor_id", patched
    ),
    "product_upsert_bulk": partial(upserted_products, "name", patched),
    "product_change_log": product_change_log,
    "brand_coverage_report": brand_coverage_report,
    "live_brand_counts": live_brand_counts,
    "attributes_merge_patch": attributes_merge_patch,
    "product_brands": product_brands,
    "product_color_arrays": product_color_arrays,
    "products_with_color": products_with_color,
    "product_specs": product_specs,
    "product_typed_attributes": product_typed_attributes,
    "products_by_attribute": products_by_attribute,
    "attribute_keys": attribute_keys,
    "attribute_rich_products": attribute_rich_products,
    "attribute_value_search": attribute_value_search,
    "attribute_path_profile": attribute_path_profile,
}
