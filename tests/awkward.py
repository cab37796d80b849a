"""A small synthetic dataset with many edge cases. All malformed JSON in it is intentional.

The data is skewed: one price series, one SKU and one name each account for a large share of their
table. Price ties are common, and every nullable column contains nulls.
"""

import json
import random
from datetime import timedelta

from shelftide.queries.dashboard import SAVED_PRODUCT
from tests.support import day

SOURCES = ["Norvexa", "Brimlow Mart", "Ølvanta", "Norlund", "Zo"]
CATEGORIES = [
    "Audio Gear",
    "Kitchen Tools",
    "Children'S Footwear",
    "Uncategorized",
    "Unused",
]
PRODUCT_COUNT = 36
UNKNOWN_ID = 999

PRICES = "0.00 0.01 19.99 20.00 95.00 95.01 100.00 109.99 110.00 190.01 200.00 2000.00".split()
RAW_PRICES = [
    2.675,
    2.665,
    0.125,
    0.0,
    19.999,
    95.0,
    100.0,
    110.0,
    200.0,
    99999999.99,
    99999999.996,
    -0.001,
    3e8,
]
RAW_NAMES = [
    "Kettle",
    "  Steel   Kettle\n",
    "SÉVANTO　lamp 2-Pack",
    "😀 Mug",
    "Lamp",
    "",
    " \t ",
]
RAW_CATEGORIES = [
    "audio-gear",
    " kitchen_tools\t",
    "kid's-4k-TV",
    "",
    "  ",
    "-sale-",
    "家電a-b",
    "ΟΔΟΣ_ΑΣ",
    None,
]
MALFORMED_JSON = [
    None,
    "",
    '{"brand": "Vel',
    "404 Not Found",
    '{"a": 1} x',
    "[1]]",
    "<html>",
    "NaN",
]
NON_OBJECT_JSON = ["[]", "17", "null", '"Apple"', '["Apple", 1, null, {}, []]']
EDGE_CASE_VALUES = [
    None,
    True,
    0,
    3.0,
    4.85,
    "",
    "  ",
    "12.345",
    "1e3",
    "[]",
    "Apple",
    [],
    ["x", None],
    {},
    {"a": None},
]
DOCUMENTS = [
    '{"brand": "Velm\\u006fra", "colors": [["Blue", ["Red"]]], "origin": {"plant": {"line": 3.0}}, "z": 1e2}',
    '{"brand": null, "colors": [{"name": "Red"}, "}", "Dark Red", "\\"Red"], "weight_g": "99999999.995"}',
    '{"brand": {"b": 1, "a": [1.50]}, "colors": ["{", "Red"], "rating_score": 4.85, "review_count": "-2.5"}',
    '{"brand": 404, "colors": "Red", "rating_score": 99.95, "review_count": 3000000000, "weight_g": true}',
    '{"specs": [{"name": "Mass", "value": 4.0}, {"name": true}, 7, null, {"name": [], "value": " x "}], "colors": []}',
    '{"b": "\\u0041pple", "a": [{"gift wrap": {"é": ["apple", "Apple"]}}], "origin": {"plant": {"line": "3"}}}',
    '{"Brand": "Velmora", "specs": {"name": "x"}, "": "Apple", "é": 1, "weight_g": "5\\n"}',
    "{ }",
]


class EdgeCaseDataGenerator:
    """Generates all input tables from a random seed."""

    def __init__(self, seed):
        self.random = random.Random(seed)

    def tables(self):
        history = self.price_history()
        return dict(
            competitors=[
                dict(name=name, base_url=self.maybe("https://shop.example"))
                for name in SOURCES
            ],
            categories=[dict(name=name) for name in CATEGORIES],
            products=[
                self.product(product_id) for product_id in range(1, PRODUCT_COUNT + 1)
            ],
            price_history=history,
            price_alerts=[self.alert() for _ in range(60)],
            scrape_runs=[self.run() for _ in range(50)],
            feed_payloads=self.delivered(
                "payload_id", [self.payload(index) for index in range(48)]
            ),
            catalog_files=[self.catalog(index) for index in range(14)],
            scraped_records=self.delivered(
                "ingest_seq", [self.scraped_record() for _ in range(200)]
            ),
            product_updates=self.delivered(
                "ingest_seq", [self.product_update() for _ in range(200)]
            ),
            price_updates=self.delivered(
                "ingest_seq",
                [self.price_update(index, history) for index in range(300)],
            ),
            admin_requests=[self.request() for _ in range(60)],
        )

    def one_of(self, *choices):
        return self.random.choice(choices)

    def mostly(self, default, *alternatives):
        return default if self.random.random() < 0.85 else self.one_of(*alternatives)

    def maybe(self, value):
        return self.mostly(value, None)

    def product_id(self):
        return self.one_of(
            1,
            1,
            self.random.randint(2, 6),
            self.random.randint(2, PRODUCT_COUNT - 4),
            UNKNOWN_ID,
        )

    def competitor_id(self):
        return self.mostly(self.one_of(1, 1, 1, 2, 3), 4, UNKNOWN_ID)

    def time(self, start_day=-65, end_day=35):
        return day(self.random.randint(start_day * 4, end_day * 4) / 4)

    def delivered(self, sequence_column, rows):
        """Assign non-consecutive sequence numbers, duplicate some rows and randomize the order."""
        rows = [row | {sequence_column: 10 * index} for index, row in enumerate(rows)]
        rows += self.random.choices(rows, k=len(rows) // 10)
        return self.random.sample(rows, len(rows))

    def damaged(self, item):
        """Corrupt an object by dropping keys, substituting edge-case values or replacing it entirely."""
        corrupted = {
            key: self.mostly(value, value, *EDGE_CASE_VALUES)
            for key, value in item.items()
            if self.random.random() < 0.9
        }
        return self.mostly(corrupted, corrupted, corrupted, None, 5, [item], {})

    def patch(self, depth=2):
        def generate_value():
            return (
                self.patch(depth - 1)
                if depth and self.random.random() < 0.7
                else self.one_of(*EDGE_CASE_VALUES)
            )

        keys = self.random.sample(
            ["origin", "plant", "line", "brand", *"abcdefgh"], self.random.randint(0, 3)
        )
        return {key: generate_value() for key in keys}

    def product(self, product_id):
        attributes = {
            "barcode": self.mostly(f"B{product_id // 2}", "000", " ", 7),
            "sku_original": f"B{(product_id + 1) // 2}",
        }
        attributes["brand"] = ("Velmora", "Arvanto", "velmora")[product_id % 3]
        documents = [*DOCUMENTS, *MALFORMED_JSON, *NON_OBJECT_JSON]
        suffix = self.one_of("", "", " XL", " xl  XL", " Set", " 2-Pack Set")
        return dict(
            sku=f"{'NOR' if product_id < 20 else 'BRI'}-{product_id}",
            name=(
                self.mostly(SAVED_PRODUCT + suffix, *RAW_NAMES)
                if product_id > 1
                else SAVED_PRODUCT
            ),
            category_id=self.mostly(self.one_of(1, 1, 2, 3, 4), None, UNKNOWN_ID),
            attributes=(
                documents[product_id - 1]
                if product_id <= len(documents)
                else json.dumps(attributes)
            ),
            source_competitor_id=self.maybe(self.competitor_id()),
            first_seen_at=self.maybe(self.time(-120, 0)),
            updated_at=self.maybe(self.time()),
        )

    def offer(self):
        return dict(
            price=self.one_of("100.00", self.one_of(*PRICES), self.one_of(*PRICES)),
            currency=self.mostly("USD", "EUR", "usd", "", None),
            in_stock=self.maybe(self.random.random() < 0.5),
        )

    def price_history(self):
        keys = dict.fromkeys(
            (self.product_id(), self.competitor_id(), self.time()) for _ in range(700)
        )
        rows = [
            dict(
                product_id=product_id,
                competitor_id=competitor_id,
                scraped_at=self.maybe(scraped_at),
                **self.offer(),
            )
            for product_id, competitor_id, scraped_at in keys
        ]
        return [*rows, dict(product_id=PRODUCT_COUNT, competitor_id=2, price="5.00")]

    def price_update(self, index, history):
        new_row = dict(product_id=self.product_id(), competitor_id=self.competitor_id())
        new_row["scraped_at"] = self.mostly(
            self.time(30 + index // 10, 32 + index // 10), self.time()
        )
        update = self.mostly(new_row, self.one_of(*history)) | self.offer()
        return self.mostly(
            update, *(update | {column: None} for column in update)
        ) | dict(received_at=day(40))

    def alert(self):
        return dict(
            product_id=self.product_id(),
            alert_type=self.one_of(
                "price_drop", "price_drop", "out_of_stock", "Price_Drop", None
            ),
            pct_change=self.maybe(self.one_of("-10.00", "1900.00")),
            created_at=self.maybe(self.time(29, 31)),
        )

    def run(self):
        started_at = self.time(0, 3)
        return dict(
            competitor_id=self.maybe(self.competitor_id()),
            started_at=self.maybe(started_at),
            completed_at=self.maybe(
                started_at + timedelta(seconds=self.random.randint(1, 99))
            ),
            products_scraped=self.maybe(3),
            status=self.mostly(
                self.one_of("completed", "failed", "failed", "running"), None, "FAILED"
            ),
            error_message=self.one_of(None, "", "two\nlines ", "😀" * 40_000),
        )

    def listing(self):
        return dict(
            price=self.one_of(*RAW_PRICES),
            category=self.one_of(*RAW_CATEGORIES),
            description=self.one_of("", " ", "軽量 😀"),
        )

    def feed_item(self):
        return self.damaged(
            self.listing()
            | dict(
                id=self.mostly(self.product_id(), "7", 10**25, 5.0),
                title=self.one_of(*RAW_NAMES),
            )
            | dict(
                image="i.jpg",
                thumbnail="t.jpg",
                brand="Velmora",
                weight=1.50,
                tags=["a"],
                reviews=[{}, {}],
            )
            | dict(
                availabilityStatus=self.one_of(
                    "In Stock", "LOW STOCK", "Out of Stock", " in stock"
                )
            )
            | dict(
                rating=self.damaged(dict(rate=3.0, count=2)),
                meta=self.damaged(dict(barcode="1", qrCode="q")),
            )
            | dict(
                dimensions=self.damaged(dict(width=1, height=2.5, depth=3, unit="cm")),
                minimumOrderQuantity=2,
            )
        )

    def payload(self, index):
        feed_format = self.mostly(self.one_of("flat", "rich"), "xml", "FLAT", None)
        items = [self.feed_item() for _ in range(self.random.randint(0, 14))]
        body = (
            items
            if feed_format == "flat"
            else self.mostly({"products": items}, {}, {"products": None}, items)
        )
        return dict(
            batch_id=index // 6,
            source=self.one_of("Norvexa", "Norvexa", *SOURCES, "Straßenmarkt"),
            feed_format=feed_format,
            host=self.maybe("shop.example"),
            fetched_at=self.time(28, 36),
            body=self.mostly(
                json.dumps(body, indent=self.one_of(None, 1)),
                *MALFORMED_JSON,
                *NON_OBJECT_JSON,
            ),
        )

    def record(self):
        attributes = self.patch() | self.one_of({}, {"description_length": 1})
        product_fields = dict(
            source_id=str(self.product_id()),
            name=self.one_of(*RAW_NAMES),
            image_url="i.jpg",
        )
        return (
            self.offer() | self.listing() | product_fields | dict(attributes=attributes)
        )

    def catalog(self, index):
        sources = self.random.sample([*SOURCES, "Ustrel", ""], 3)
        body = {
            name: self.mostly(
                [self.damaged(self.record()) for _ in range(7)], [], {}, None
            )
            for name in sources
        }
        unusable_bodies = ["", "{}", "{}", "[]", '{"Zo": [']
        text = (
            unusable_bodies[index]
            if index < len(unusable_bodies)
            else json.dumps(body, indent=2, ensure_ascii=False)
        )
        return dict(file_name="catalog.json", loaded_at=self.time(33, 36), body=text)

    def scraped_record(self):
        record = self.record()
        record["attributes"] = self.mostly(
            json.dumps(record["attributes"]), *MALFORMED_JSON, *NON_OBJECT_JSON
        )
        record["price"] = self.mostly(
            record["price"], float("nan"), float("inf"), float("-inf"), -0.0
        )
        record = self.mostly(record, *(record | {column: None} for column in record))
        source = self.one_of("Norvexa", "Norvexa", "Norlund", "Zo", "ZO", "Plimsa")
        return record | dict(
            source=source,
            base_url=self.maybe("https://new.example"),
            scraped_at=self.time(25, 40),
        )

    def product_update(self):
        sku = self.one_of(
            "NOR-1",
            "NEW-1",
            f"NOR-{self.random.randint(1, 40)}",
            f"nor-{self.random.randint(1, 40)}",
        )
        return dict(
            sku=self.mostly(sku, sku, None),
            name=self.maybe(self.one_of(*RAW_NAMES)),
            category_id=self.mostly(self.one_of(1, 2, None), UNKNOWN_ID, 3),
            attributes=self.mostly(
                json.dumps(self.patch()),
                None,
                *MALFORMED_JSON,
                *NON_OBJECT_JSON,
                *DOCUMENTS,
            ),
            source_competitor_id=self.maybe(self.competitor_id()),
            received_at=self.time(31, 45),
        )

    def request(self):
        name = self.one_of(None, "Zo", "zo", "Zo ", "Olvanta", "Audio Gear", "Norvexa")
        args_by_type = {
            "add_competitor": dict(
                name=name, base_url=self.one_of(None, "https://a.example", "")
            ),
            "upsert_competitor": dict(
                name=name, base_url=self.one_of(None, "https://b.example", "")
            ),
            "add_category": dict(name=name),
            "delete_product": dict(
                product_id=self.one_of(None, 2, 3, PRODUCT_COUNT - 1, UNKNOWN_ID)
            ),
            "delete_competitor": dict(
                competitor_id=self.one_of(None, 2, 5, UNKNOWN_ID)
            ),
            "delete_category": dict(category_id=self.one_of(None, 1, UNKNOWN_ID)),
        }
        request_type = self.one_of(*args_by_type)
        return dict(
            request_type=request_type,
            requested_at=self.time(31, 45),
            **args_by_type[request_type],
        )
