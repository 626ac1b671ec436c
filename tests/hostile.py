"""Small adversarial tables with low-cardinality keys, frequent key collisions and malformed values.

All data is synthetic, and much of it is deliberately corrupted.
"""

from __future__ import annotations

import json
import math
import random
from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import utc

MAX_INT = 2**31 - 1
TEXTS = [
    None,
    "",
    " ",
    "NA",
    " NA",
    "null",
    "a,b",
    'say "hi"',
    '"',
    "back\\slash\\",
    "two\nlines",
    "cr\rhere",
    "crlf\r\nhere",
    "\0",
    "a\0b",
    "\ufeffmark",
    '""',
    "\\N",
    "long, " * 900,
    "#hash",
    "\u00a0pad\u3000",
    "\tTab\t",
    "ÄÖÜß",
    "😀",
    "～",
    "'quote",
]
BAD_NUMBERS = [
    None,
    "",
    " ",
    "NaN",
    "inf",
    "1d",
    "0x10",
    "21,5",
    "1e999",
    "٣",
    "1_0",
    "-",
    ".",
    "1e",
    "2 1",
]
NUMBERS = [
    "21.5",
    " 7 ",
    "+.5",
    "5.",
    "-0.005",
    "2.675",
    "0.125",
    "85.004",
    "85.005",
    "-40",
    "2.15e+01",
    "1E2",
    "3\n",
]
BAD_TIMES = [
    None,
    "",
    "12:30",
    "2026",
    "2026-02-30",
    "2026-04-01T24:00:00",
    "2026-04-01T10:00:60",
    "2026-04-01T10:00",
    "2026-4-1",
    "2026-04-01Z",
    "2026-04-01t10:00:00",
    "2026-04-01T10:00:00+0100",
    "2026-04-01T10:00:00.Z",
]
TIME_SUFFIXES = [
    "T00:00:00Z",
    " 23:59:59.999999",
    "T00:30:00.9+01:00",
    "T23:30:00-05:30",
    "T12:00:00",
    "T23:30:00Z ",
    "",
]
BAD_JSON_VALUES = [
    None,
    7,
    1.0,
    1e2,
    "7",
    "",
    True,
    [],
    {},
    [None],
    -1,
    0,
    MAX_INT,
    MAX_INT + 1,
    "2026-04-24",
    "Gold",
]
WORDS = "wireless Wireless camera CAMERAS batteries ties bus glass the of café CAFÉ usb-c 防水 12v ½ x² it's".split()


class AdversarialTables:
    """Seeded test data generator. Each table has a method that yields its rows as tuples in schema order."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def pick(self, *choices):
        return self.random.choice(choices)

    def mostly(self, common_values, rare_values, rare_probability: float = 0.12):
        return self.random.choice(
            rare_values if self.random.random() < rare_probability else common_values
        )

    def serials(self, count: int) -> list[int]:
        """Return unique, non-contiguous IDs in random order."""
        return self.random.sample(range(-count, 4 * count), count)

    def key(self, prefix: str, cardinality: int) -> str:
        """Return one of ``cardinality`` keys, skewed so that the first gets about a third of the draws."""
        return f"{prefix}{self.mostly(range(cardinality), [0], 1 / 3)}"

    def instant(self):
        return utc(2026, 4, 26) + timedelta(hours=self.random.randrange(0, 168, 12))

    def maybe(self, value):
        return self.mostly([value], [None], 0.3)

    def some(self, factory, max_size: int = 3) -> list:
        return [
            self.mostly([factory()], [None])
            for _ in range(self.random.randint(0, max_size))
        ]

    def time_text(self, day: date) -> str | None:
        return self.mostly([f"{day}{suffix}" for suffix in TIME_SUFFIXES], BAD_TIMES)

    def prose(self) -> str:
        return self.pick(" ", ", ", "\n").join(
            self.random.choices(WORDS, k=self.random.randint(0, 6))
        )

    def cart_items(self):
        return self.maybe(
            self.some(
                lambda: (self.maybe(self.key("P", 35)), self.pick(None, 0, 2, MAX_INT))
            )
        )

    def sensor_readings(self):
        days = [date(2026, 4, day) for day in range(6, 14)]
        for line_id in self.serials(900):
            file_date = self.pick(*days)
            boundary_values = (
                ["9999.994", "-9999.995"] if file_date == days[5] else ["9999.994"]
            )
            yield (
                line_id,
                file_date,
                self.mostly([self.key(self.pick("R", "R", " R", "r"), 90)], TEXTS),
                self.mostly(["S1", "s1", " S2"], TEXTS),
                self.mostly(["North", "north "], TEXTS, 0.3),
                self.mostly(NUMBERS + boundary_values, BAD_NUMBERS),
                self.mostly(NUMBERS, BAD_NUMBERS),
                self.pick(*TEXTS),
                self.mostly(["ok", " OK", "Warning"], TEXTS, 0.3),
                self.time_text(self.mostly(days[:4], [date(1969, 12, 31)], 0.03)),
            )

    def quake_feed(self):
        for _ in range(400):
            day = self.pick(
                date(2026, 3, 29),
                date(2026, 3, 31),
                *(date(2026, 4, day) for day in (1, 2, 23, 24)),
            )
            event_time = self.time_text(day + timedelta(self.mostly([0], [-1, 1, 22])))
            numbers = [
                self.mostly([*NUMBERS, "12", "-3", str(MAX_INT + 1)], BAD_NUMBERS)
                for _ in range(11)
            ]
            mag = self.mostly(NUMBERS, BAD_NUMBERS if day.day == 31 else [None, ""])
            texts = self.random.choices(TEXTS, k=7)
            event = self.mostly([self.key("e", 60)], TEXTS), self.time_text(
                date(2026, 4, 25)
            )
            fetched_at = utc(
                2026, 4, self.pick(*[19, 20, 25, 26, 27][: 1 + day.day % 5])
            )
            row = (day, fetched_at, event_time, *numbers[:3], mag, texts[0])
            row += (
                *numbers[3:7],
                texts[1],
                *event,
                *texts[2:4],
                *numbers[7:],
                *texts[4:],
            )
            yield from [row] * self.mostly([1], [2])

    def shop_customers(self):
        for i in range(20):
            tier = self.pick("gold", "platinum", "bronze")
            name = (self.pick(*TEXTS), self.maybe("Last"))
            address = (None, self.pick("Berlin", "berlin", None), "1", "DE")
            yield f"C{i}", f"m{i}@example.org", tier, name, address, None, [], self.instant()

    def shop_products(self):
        for i in range(30):
            tags = self.maybe(
                self.some(
                    lambda: self.pick(
                        "streaming", "Streaming", "featured", "the cameras"
                    )
                )
            )
            inventory = (
                self.pick(None, -2, 0, 3, 3, MAX_INT - 1),
                self.pick(None, 3),
                self.maybe("W"),
            )
            price = self.pick(1, 20, 2**20)
            catalog_fields = (
                self.prose(),
                "video",
                None,
                price,
                tags,
                self.maybe(self.prose()),
            )
            yield f"P{i}", *catalog_fields, inventory, self.pick(
                True, True, False
            ), self.instant()

    def order_item(self):
        category = self.pick("video", "Video", "", "😀", "～", None)
        return (
            self.maybe(self.key("P", 35)),
            None,
            category,
            self.pick(None, 0, 1, MAX_INT),
            self.pick(None, 5, 2**20),
        )

    def shop_orders(self):
        for i in range(160):
            status = self.pick("paid", "packed", "shipped", "Paid", "cancelled")
            totals = tuple(self.pick(None, 0, 5, MAX_INT) for _ in range(4))
            history = self.maybe(
                self.some(lambda: ("created", self.maybe(self.instant()), None))
            )
            ordered_at = self.instant() - timedelta(self.pick(10, 40))
            items = self.some(self.order_item)
            yield f"O{i}", self.key("C", 24), ordered_at, status, (
                None,
                "DE",
            ), items, totals, None, history

    def cart_sessions(self):
        for i in range(40):
            timestamps = self.maybe(self.instant()), self.maybe(self.instant())
            yield f"S{i}", self.maybe(self.key("C", 24)), self.cart_items(), *timestamps

    def damaged(self, value):
        if self.random.random() < 0.02:
            return self.pick(*BAD_JSON_VALUES)
        if isinstance(value, list):
            return [self.damaged(element) for element in value]
        if isinstance(value, dict):
            fields = self.random.sample(list(value.items()), len(value))
            return {
                self.mostly([name], [name.upper()], 0.01): self.damaged(field_value)
                for name, field_value in fields
            }
        return value

    def json_text(self, document) -> str | None:
        text = json.dumps(
            document,
            ensure_ascii=self.pick(True, False),
            indent=self.pick(None, None, 1),
        )
        malformed = [
            None,
            "",
            text[:-1],
            f"{text} x",
            f"{text}{text}",
            f"[{text}]",
            f"{text},1]",
            text.replace('"', "'"),
        ]
        return self.mostly([text, f" {text}\n"], malformed)

    def shop_inbox(self):
        address = {"city": "Köln", "country": ""}
        for line_id in self.serials(700):
            timestamp = self.mostly(
                [f"2026-04-24{suffix}" for suffix in TIME_SUFFIXES[:5]], BAD_TIMES, 0.05
            )
            item = {
                "sku": "P1",
                "name": "",
                "category": self.pick("a", "A"),
                "quantity": 2,
                "unit_price_eur": MAX_INT,
            }
            documents = {
                "customers": {
                    "customer_id": f"C{self.random.randrange(90)}",
                    "email": f"m{self.random.randrange(90)}@example.org",
                    "loyalty_tier": "gold",
                    "name": {"first": "", "last": "ß"},
                    "address": address,
                    "created_at": timestamp,
                },
                "products": {
                    "sku": self.key("P", 80),
                    "name": "n",
                    "category": "c",
                    "price_eur": 1,
                    "tags": ["t"],
                    "inventory": {"in_stock": 0, "reorder_level": 0, "warehouse": "w"},
                    "active": False,
                    "created_at": timestamp,
                },
                "orders": {
                    "order_id": f"O{self.random.randrange(140, 220)}",
                    "customer_id": "C1",
                    "status": "paid",
                    "items": [item] * self.pick(1, 2),
                    "totals": dict.fromkeys(
                        ["subtotal_eur", "shipping_eur", "tax_eur", "grand_total_eur"],
                        0,
                    ),
                    "shipping_address": address,
                    "ordered_at": timestamp,
                },
                "carts": {
                    "session_id": self.key("S", 60),
                    "items": [{"sku": "P1", "quantity": 1}],
                    "extra": 1,
                },
            }
            collection = self.pick(
                "customers", "customers", "products", "orders", "orders", "carts"
            )
            target_collection = self.mostly(
                [collection], [collection.title(), "orders"], 0.04
            )
            yield line_id, target_collection, self.json_text(
                self.damaged(documents[collection])
            )

    def shop_updates(self):
        for update_id in self.serials(900):
            collection, prefix = self.pick(
                ("products", "P"), ("orders", "O"), ("carts", "S")
            )
            key = self.mostly([self.key(prefix, 50)], [None, "", "unknown"])
            stock_delta = self.pick(None, -1, -1, -3, 2, 0, MAX_INT, -MAX_INT - 1)
            product = stock_delta, self.pick(None, "", "featured", "Featured")
            order = self.pick("paid", "shipped", "cancelled", "PAID", None), self.pick(
                *TEXTS
            )
            cart = (
                self.maybe(self.key("C", 24)),
                self.cart_items(),
                self.pick(None, self.instant()),
            )
            target_collection = self.mostly([collection], ["Carts"], 0.02)
            yield update_id, target_collection, key, self.maybe(
                self.instant()
            ), *product, *order, *cart

    def shop_searches(self):
        yield 1000, " ".join(WORDS * 2)
        yield from (
            (search_id, self.maybe(self.prose())) for search_id in self.serials(30)
        )

    def patients(self):
        for row_id in [5, 10, *self.random.sample(range(11, 400), 180)]:
            birth_date = self.maybe(
                date(2026 - self.pick(-1, 17, 18, 25, 29, 30, 64, 65), 12, 31)
            )
            sex = self.pick(
                "männlich",
                "ma\u0308nnlich",
                "weiblich",
                "weiblich",
                None,
                f"one-off {row_id}",
            )
            blood_group = self.pick("0+", "O+", "AB+", " AB+", None)
            health_fields = (
                self.maybe(self.pick(150, 1800)),
                self.maybe(self.pick(85, 86)),
                self.pick(True, False, None),
            )
            bmi = self.pick(None, math.nan, 18.4, 18.5, 24.9, 25.0, 30.0, 30.1)
            texts = self.random.choices(TEXTS, k=11)
            personal_fields = row_id, *texts[:4], birth_date, sex, *texts[4:7]
            yield *personal_fields, blood_group, None, texts[7], *health_fields, texts[
                8
            ], None, bmi, *texts[9:]

    def weather_messages(self):
        for offset in self.serials(400):
            temperature = self.mostly(
                [0, -40, 21.6, -0.04, 1e2, 10**12], [None, "21", [1], {}, True], 0.3
            )
            invalid_forecasts = [{}, {"current": 1}, {"Current": {}}, 3]
            forecast = self.mostly(
                [{"current": {"temperature_2m": temperature}}], invalid_forecasts
            )
            payload = self.mostly(
                [self.json_text(forecast)],
                ['{"current": {"temperature_2m": 1e999}}'],
                0.02,
            )
            partition = self.pick(0, 1, 2**40)
            produced_at = utc(2026, 4, 27 if partition else 29) + timedelta(
                minutes=offset + self.pick(0, 1500)
            )
            yield offset + 2**33, partition, self.mostly(
                ["a", "A"], TEXTS
            ), produced_at, payload

    def model_samples(self):
        for sample_id in self.serials(400):
            label = self.pick(0.0, 0.0, 1.0)
            features = self.random.gauss(label, 1), self.random.gauss(
                500 + 40 * label, 50
            )
            corrupted_features = [
                self.mostly([value], [None, math.nan, math.inf, 0.0], 0.05)
                for value in features
            ]
            sample_set = self.pick("train", "train", "test", "new", "Test")
            yield sample_id, sample_set, *corrupted_features, self.mostly(
                [label], [None, 2.0]
            )


def write_adversarial_tables(output_dir: Path, like: str, seed: int = 1) -> str:
    """Write adversarial tables to ``output_dir``, using the schemas of same-named tables in the ``like`` directory."""
    tables = AdversarialTables(seed)
    for reference_path in sorted(Path(like).glob("*.parquet")):
        if hasattr(tables, reference_path.stem):
            schema = pq.read_schema(reference_path)
            rows = [
                dict(zip(schema.names, row, strict=True))
                for row in getattr(tables, reference_path.stem)()
            ]
            pq.write_table(
                pa.Table.from_pylist(rows, schema), output_dir / reference_path.name
            )
    return str(output_dir)
