"""Reference implementations of the feed adapters and record cleaning rules."""

import math
from collections import Counter, defaultdict
from decimal import Decimal
from functools import partial

from tests.brute_force.values import (
    as_object,
    dumps,
    is_numeric,
    json_type,
    loads,
    deduplicate,
    select_columns,
    round_to_cents,
    as_exact_type,
)

RECORD_COLUMNS = "scraped_at source_id name price currency category in_stock description image_url attributes"
CLEAN_COLUMNS = "source scraped_at sku name price currency category in_stock attributes"


def get_supported_payloads(tables):
    return [
        row
        for row in deduplicate(tables["feed_payloads"], "payload_id")
        if row["feed_format"] in ("flat", "rich")
    ]


def parse_items(payload):
    """Return the payload's items, or None if its body cannot be parsed into a list of items."""
    body = loads(payload["body"])
    if payload["feed_format"] == "rich":
        body = body.get("products", []) if isinstance(body, dict) else None
    return as_exact_type(body, list)


def _get_reject_reason(item):
    if not isinstance(item, dict):
        return "not_object"
    reject_conditions = {
        "bad_id": as_exact_type(item.get("id"), str, int) is None,
        "no_title": "title" not in item,
        "bad_price": not is_numeric(item.get("price")),
    }
    return next(
        (reason for reason, is_rejected in reject_conditions.items() if is_rejected),
        None,
    )


def _flat_details(item, record):
    image_url = as_exact_type(item.get("image", ""), str)
    rating = {"rate": 0, "count": 0} | as_object(item.get("rating"))
    attributes = dict(
        description=record["description"],
        image_url=image_url,
        rating_score=rating["rate"],
        rating_count=rating["count"],
    )
    return dict(in_stock=True, image_url=image_url, attributes=attributes)


def _rich_details(item, _record):
    string_fields, numeric_fields, list_fields = (
        defaultdict(factory, item) for factory in (str, int, list)
    )
    meta = defaultdict(str, as_object(item.get("meta")))
    dimensions = defaultdict(int, as_object(item.get("dimensions")))
    attributes = dict(
        brand=string_fields["brand"],
        sku_original=string_fields["sku"],
        weight_g=numeric_fields["weight"],
        dimensions={key: dimensions[key] for key in ("width", "height", "depth")},
        warranty_info=string_fields["warrantyInformation"],
        shipping_info=string_fields["shippingInformation"],
        availability_status=string_fields["availabilityStatus"],
        return_policy=string_fields["returnPolicy"],
        minimum_order_qty=item.get("minimumOrderQuantity", 1),
        tags=list_fields["tags"],
        rating_score=numeric_fields["rating"],
        review_count=len(as_exact_type(list_fields["reviews"], list) or []),
        discount_pct=numeric_fields["discountPercentage"],
        thumbnail=string_fields["thumbnail"],
        images=list_fields["images"],
        barcode=meta["barcode"],
        qr_code=meta["qrCode"],
    )
    status = item.get("availabilityStatus")
    in_stock = status is None or str(status).lower() in ("in stock", "low stock")
    return dict(
        in_stock=in_stock,
        image_url=as_exact_type(string_fields["thumbnail"], str),
        attributes=attributes,
    )


def payload_records(payload):
    for position, item in enumerate(parse_items(payload) or []):
        if not _get_reject_reason(item):
            record = payload | dict(
                origin=payload["feed_format"],
                origin_id=payload["payload_id"],
                position=position,
                scraped_at=payload["fetched_at"],
                source_id=str(item["id"]),
                name=as_exact_type(item["title"], str),
                price=float(item["price"]),
                currency="USD",
                category=as_exact_type(item.get("category", "uncategorized"), str),
                description=as_exact_type(item.get("description", ""), str),
            )
            record |= (
                _flat_details if payload["feed_format"] == "flat" else _rich_details
            )(item, record)
            record["attributes"]["source_api"] = payload["host"]
            yield record


def catalog_records(tables):
    defaults = dict(
        currency="USD",
        category="",
        in_stock=True,
        description="",
        image_url="",
        attributes={},
    )
    allowed_types = defaultdict(
        lambda: [str], price=[int, float], in_stock=[bool], attributes=[dict]
    )
    for file in deduplicate(tables["catalog_files"], "file_id"):
        for source, entries in sorted(as_object(loads(file["body"])).items()):
            for position, entry in enumerate(as_exact_type(entries, list) or []):
                if as_object(entry).keys() >= {"source_id", "name", "price"}:
                    record = {
                        key: as_exact_type(value, *allowed_types[key])
                        for key, value in (defaults | entry).items()
                    }
                    if record["price"] is not None:
                        record["price"] = float(record["price"])
                    lineage = dict(
                        origin="catalog",
                        origin_id=file["file_id"],
                        file_id=file["file_id"],
                    )
                    yield record | lineage | dict(
                        position=position, source=source, scraped_at=file["loaded_at"]
                    )


def custom_records(tables):
    for row in deduplicate(tables["scraped_records"], "ingest_seq"):
        yield row | dict(
            origin="custom",
            origin_id=row["ingest_seq"],
            position=0,
            attributes=loads(row["attributes"]),
        )


def apply_cleaning_rules(records):
    for record in records:
        price = record["price"]
        name_tokens = (record["name"] or "").split()
        if (
            record["source_id"] is None
            or not name_tokens
            or price is None
            or not math.isfinite(price)
        ):
            continue
        if not 0 <= price < 1e9 or round_to_cents(price) > Decimal("99999999.99"):
            continue
        attributes = {
            key: value
            for key, value in as_object(record["attributes"]).items()
            if (value.strip() if isinstance(value, str) else value)
            not in (None, "", [])
        }
        if record["description"]:
            attributes |= dict(description_length=len(record["description"]))
        category = (
            (record["category"] or "uncategorized")
            .strip()
            .translate(str.maketrans("-_", "  "))
            .title()
        )
        yield record | dict(
            sku="-".join([record["source"].upper()[:3], record["source_id"]]),
            name=" ".join(name_tokens),
            price=round_to_cents(price),
            currency=record["currency"] or "USD",
            category=category,
            in_stock=record["in_stock"] is not False,
            attributes=attributes,
        )


def _format_output(records, columns):
    for row in records:
        attributes = None if row["attributes"] is None else dumps(row["attributes"])
        yield select_columns(row | dict(attributes=attributes), columns)


def feed_item_rejects(tables):
    rows = []
    for payload in get_supported_payloads(tables):
        items = parse_items(payload)
        reject_reasons = (
            [(-1, "unreadable_payload")]
            if items is None
            else enumerate(map(_get_reject_reason, items))
        )
        rows += [
            payload | dict(position=position, reason=reason)
            for position, reason in reject_reasons
            if reason
        ]
    return [
        select_columns(row, "payload_id position batch_id source reason")
        for row in rows
    ]


def records_of_format(feed_format, tables):
    payloads = (
        payload
        for payload in get_supported_payloads(tables)
        if payload["feed_format"] == feed_format
    )
    records = (row for payload in payloads for row in payload_records(payload))
    return _format_output(records, f"payload_id position source {RECORD_COLUMNS}")


def unified_source_records(tables):
    feed_records = [
        record
        for payload in get_supported_payloads(tables)
        for record in payload_records(payload)
    ]
    records = [*feed_records, *catalog_records(tables), *custom_records(tables)]
    return _format_output(
        apply_cleaning_rules(records), f"origin origin_id position {CLEAN_COLUMNS}"
    )


def feed_field_profile(tables):
    item_counts = Counter()
    timestamps_by_field = defaultdict(list)
    for payload in get_supported_payloads(tables):
        for item in parse_items(payload) or []:
            item_counts[payload["source"]] += isinstance(item, dict)
            for field, value in as_object(item).items():
                timestamps_by_field[payload["source"], field, json_type(value)].append(
                    payload["fetched_at"]
                )
    return [
        dict(
            source=source,
            field=field,
            json_type=type_name,
            item_count=len(timestamps),
            item_share=len(timestamps) / item_counts[source],
        )
        | dict(first_seen_at=min(timestamps), last_seen_at=max(timestamps))
        for (source, field, type_name), timestamps in timestamps_by_field.items()
    ]


EXPECTED = {
    "feed_item_rejects": feed_item_rejects,
    "flat_feed_records": partial(records_of_format, "flat"),
    "rich_feed_records": partial(records_of_format, "rich"),
    "catalog_file_records": lambda tables: _format_output(
        catalog_records(tables), f"file_id source position {RECORD_COLUMNS}"
    ),
    "clean_records": lambda tables: _format_output(
        apply_cleaning_rules(custom_records(tables)), f"ingest_seq {CLEAN_COLUMNS}"
    ),
    "unified_source_records": unified_source_records,
    "feed_field_profile": feed_field_profile,
}
