"""Generate small input tables with realistic edge cases.

All data is synthetic, including the names, the addresses and the deliberately corrupted JSON.
Values are sampled from small pools, so ties, nulls and duplicates are common. One hot key accounts
for a third of the rows, and timestamps and log positions are out of order relative to offsets.
"""

import json
import random
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wakeline.sources import tables
from wakeline.sources.files import InputTable

START = datetime(2024, 3, 9, tzinfo=timezone.utc)
START_MS = int(START.timestamp()) * 1000

PRODUCT_IDS = ["hot"] * 16 + [
    "Hot",
    "hot ",
    "",
    "é",
    *[f"p{number}" for number in range(28)],
]
CUSTOMER_IDS = [7] * 8 + [0, -3, 2**40, *range(10, 24)]
WORDS = (
    "product Product products product's by-product product_line prodcut pröduct ＰＲＯＤＵＣＴ"
    " stainless steel stainless,\tSTEEL copper oak glass kettle lamp 10.50 霧棚灯 é 🔧"
).split(" ") + ['"quoted"\\', "line\nbreak\x01 "]
FINITE_NUMBERS = [
    0.0,
    -137.25,
    5e-4,
    0.001,
    9.99,
    10.0,
    21.0,
    0.1 + 0.2,
    100.0,
    500.0,
    1e7,
    1.25e7,
    2e23,
]
NUMBERS = [*FINITE_NUMBERS, None, float("nan"), float("inf"), float("-inf")]
# 2024-03-10 02:30, which falls in the daylight saving gap of the test session's time zone.
DST_GAP_MICROS = 1710037800123456
EPOCH_MICROS = [
    None,
    0,
    -2750,
    -1000,
    999,
    -(10**15) - 1,
    DST_GAP_MICROS,
    DST_GAP_MICROS + 543,
    4 * 10**15,
]

MALFORMED_ENVELOPES = [
    "",
    " ",
    "null",
    "[]",
    "7",
    '"text"',
    "{}",
    '{"payload":null}',
    '{"payload":[]}',
    '{"payload":{}}',
    '{"payload":{"op":"c","after":7}}',
    '{"payload":{"op":7,"after":{"id":"p1"}}}',
    '{"payload":"x","op":"c","after":{"id":"p1"}}',
    "{'payload':{'op':'c','after':{'id':'p1'}}}",
]
PATCH_VALUES = {
    "is_deleted": [True, False, False, None, "true", 1],
    "description": ["product A", "", None, "7", 7, {"a": 1}],
    "note": ["first", "second", "third", "", None, ["x"], True],
    "Note": ["ignored"],
    "value": [1, 2.5, 1e30, "-12.50", "7", None, "1e3", " 7", "7\n", "NaN", "", True],
    "derived": [4, "0.5", None, [1]],
    "timestamp": [
        *[
            1710037800123,
            -1,
            None,
            1.0,
            "1710037800123",
            "2024-03-10",
            "2024-02-30",
            "2024-3-1",
        ],
        *["2024-03-10T02:30:00", "2024-03-10T02:30", "2024-03-10T02:30:00.123456Z"],
        *["1969-12-31T23:59:59.5-03:30", "2024-03-10T25:00:00", "last week", False],
    ],
}


class EdgeCaseTables:
    """Generate rows for every input table from a single seed."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def build(self) -> dict[InputTable, list[tuple]]:
        """Return each table's rows, shuffled and with duplicates where the table allows them."""
        unique_ids = sorted(set(PRODUCT_IDS))
        return {
            tables.PRODUCT_TOPIC: self.repeated(self.topic(self.product_payloads())),
            tables.CUSTOMER_TOPIC: self.repeated(self.topic(self.customer_payloads())),
            tables.PRODUCT_ROWS: [
                self.product_row(id) for id in self.random.sample(unique_ids, 20)
            ]
            + [self.product_row(f"quiet{number}") for number in range(60)],
            tables.INDEX_DOCS: [
                self.document(id) for id in self.random.sample(unique_ids, 24)
            ]
            + [self.document(f"quiet{number}") for number in range(20, 420)],
            tables.DOC_PATCHES: self.repeated(
                [self.patch(seq) for seq in range(-20, 380)]
            ),
            tables.SAVED_QUERIES: [
                self.saved_query(query_id) for query_id in range(80)
            ],
            tables.ORDER_CHANGES: self.repeated(
                [self.order_change(pos) for pos in range(300)]
            ),
            tables.SERVER_LOG: self.repeated(
                [
                    self.log_entry(server, pos)
                    for server in ("a", "b")
                    for pos in range(200)
                ]
            ),
            tables.CONSUMER_COMMITS: [self.commit(seq) for seq in range(60)],
            tables.CLICK_LOG: self.repeated(self.clicks()),
            tables.LONG_TEXTS: [
                (doc_id, self.text(most=doc_id**2)) for doc_id in range(40)
            ],
        }

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def repeated(self, rows: list[tuple]) -> list[tuple]:
        rows = (
            rows
            + self.random.choices(rows, k=len(rows) // 5)
            + [rows[0]] * (len(rows) // 3)
        )
        return self.random.sample(rows, len(rows))

    def time(self) -> datetime:
        """Return a timestamp in one of a few bursts over four days, often on a window boundary."""
        return START + timedelta(
            hours=self.pick([0, 24, 36, 48, 72, 84]),
            minutes=self.pick([0, 0, 1, 10, 20, 30, 31, 61]),
            seconds=self.pick([0, 0, 0, 2, 3, 59]),
            microseconds=self.pick([0, 0, 0, -1, 1, 999_500]),
        )

    def text(self, most: int = 6) -> str | None:
        words = self.random.choices(WORDS, k=self.random.randint(0, most))
        return None if self.chance(0.1) else " ".join(words)

    def row_time(self) -> datetime | None:
        micros = self.pick(EPOCH_MICROS)
        return (
            None
            if micros is None
            else datetime(1970, 1, 1) + timedelta(microseconds=micros)
        )

    def product_row(self, id: str) -> tuple:
        return id, self.text(2), self.pick(NUMBERS), self.row_time()

    def document(self, id: str) -> tuple:
        value = self.pick(NUMBERS)
        derived = (
            value * 2 if value is not None and self.chance(0.7) else self.pick(NUMBERS)
        )
        is_deleted = self.pick([False, False, False, None, True])
        return id, is_deleted, self.text(), value, self.row_time(), derived, self.text()

    def source(self, position_field: str, position: int) -> dict | None:
        source = {
            "table": self.pick(["products", None]),
            position_field: self.pick(
                [position] * 20 + [None, str(position), position + 0.5]
            ),
            "ts_ms": self.pick(
                [int(self.time().timestamp() * 1000)] * 20 + [None, "soon"]
            ),
        }
        return None if self.chance(0.02) else source

    def op(self) -> str | None:
        return self.pick([*"cuuuurd"] * 6 + ["t", "m", "U", "", None])

    def product_payloads(self) -> list[dict]:
        payloads, row = [], {}
        for _ in range(500):
            if not row or self.chance(0.8):
                row = {
                    "id": self.pick([*PRODUCT_IDS, None]),
                    "description": self.text(4),
                    "value": self.pick(
                        FINITE_NUMBERS * 3 + [7, None, None, "7", "NaN", True, [1]]
                    ),
                    "timestamp": self.pick(EPOCH_MICROS * 4 + [1.0, "0"]),
                }
                row.pop(self.pick([*row, *[None] * 20]), None)
            op = self.op()
            images = {"before": row}
            if op != "d":
                images = {"after": row, "before": self.pick([None, 7])}
            source = self.source(
                "lsn", len(payloads) // 4 + self.pick([0, 0, 0, -9, 9])
            )
            payloads.append({**images, "source": source, "op": op})
        return payloads

    def customer_row(self, id: object) -> dict:
        fields = {
            "first_name": ["Ada", "ada", "Ada ", None],
            "last_name": ["Vole", None],
            "email": ["a@mail.example", "b@mail.example"],
            "postcode": [11016, "11016", "007", None],
            "opt_in": [True, False],
            "visits": [1, -2, 2**62],
            "score": [1.5, 2.0, 3, True],
            "Email": ["c@mail.example"],
            "odd `name`.x": ["x", {"nested": 1}, [1]],
            "fax": [None],
        }
        return {"id": id} | {
            name: self.pick(fields[name]) for name in fields if self.chance(0.8)
        }

    def customer_payloads(self) -> list[dict]:
        payloads, rekeyed_id = [], 100
        for position in range(220):
            if self.chance(0.3):
                old_id = rekeyed_id
                rekeyed_id = self.pick([100, 101, 102, 103])
                changes = (
                    [("d", old_id), ("c", rekeyed_id)] if old_id != rekeyed_id else []
                )
            elif self.chance(0.4):
                changes = [
                    (op, self.pick(CUSTOMER_IDS))
                    for op in self.pick(["dc", "dc", "ddc"])
                ]
            else:
                changes = [(self.op(), self.pick([*CUSTOMER_IDS, None, "7", 7.0]))]
            for op, id in changes:
                payload = {
                    "before": (
                        self.customer_row(id) if op == "d" or self.chance(0.7) else None
                    ),
                    "after": None if op == "d" else self.customer_row(id),
                    "source": self.source("pos", position),
                    "op": op,
                }
                payloads += [payload] * self.pick([1, 1, 1, 2])
        return payloads

    def envelope(self, payload: dict) -> str | None:
        wrapped = {"schema": {"fields": [1]}, "payload": payload}
        text = json.dumps(wrapped, indent=self.pick([None, 1]))
        if self.chance(0.82):
            return text
        corrupted = [
            text[:-1],
            text[: len(text) // 2],
            text + "}",
            text + text,
            f"[{text}]",
        ]
        unwrapped = json.dumps(
            payload | self.pick([{}, {"payload": None}]), ensure_ascii=False
        )
        return self.pick(
            [None, unwrapped, self.pick(corrupted), self.pick(MALFORMED_ENVELOPES)]
        )

    def topic(self, payloads: list[dict]) -> list[tuple]:
        offsets = {0: 2**33, 1: 2**33, 5: 2**33 + 40}
        records = []
        for payload in payloads:
            partition = self.pick(list(offsets))
            offsets[partition] += self.pick([1] * 8 + [2, 5])
            key = self.pick([*PRODUCT_IDS, None])
            envelope = self.envelope(payload)
            records.append(
                (partition, offsets[partition], "topic", key, envelope, self.time())
            )
        return records

    def patch(self, seq: int) -> tuple:
        names = self.random.sample(
            [*PATCH_VALUES, "note", "timestamp"], self.pick([0, 1, 1, 2, 3])
        )
        text = json.dumps({name: self.pick(PATCH_VALUES[name]) for name in names})
        if self.chance(0.08):
            text = self.pick(
                [None, "", "[]", "null", text[:-1], text + "x", f"[{text}]"]
            )
        return (
            seq,
            self.pick([*PRODUCT_IDS, "quiet30", "new", None]),
            "desk",
            text,
            self.time(),
        )

    def saved_query(self, query_id: int) -> tuple:
        terms = [
            "product",
            "Product",
            "steel",
            "oak",
            "kettle",
            "s",
            "stainless steel",
            "",
            None,
        ]

        def make_clause() -> list | None:
            return (
                None
                if self.chance(0.05)
                else self.random.choices(terms, k=self.pick(range(5)))
            )

        clauses = [make_clause() for _ in range(self.pick([0, 1, 1, 2, 2, 3]))]
        subscriber = self.pick(["team", None])
        return query_id, subscriber, self.pick([clauses] * 8 + [[["oak"]]] * 3 + [None])

    def order_change(self, position: int) -> tuple:
        def make_image() -> dict | None:
            fields = {
                "customer_id": self.pick([*CUSTOMER_IDS, 999, None]),
                "product_id": self.pick([*PRODUCT_IDS[10:24], None, None]),
                "quantity": self.pick([None, 0, 1, -1, 2**31 - 1, -(2**31)]),
                "order_date": self.pick([None, date(1969, 1, 1), date(2024, 3, 9)]),
            }
            return None if self.chance(0.1) else fields

        order_id = self.pick([1, self.random.randrange(80), self.random.randrange(80)])
        return (
            position,
            order_id,
            self.pick("cuuurd"),
            self.time(),
            make_image(),
            make_image(),
        )

    def log_entry(self, server: str, position: int) -> tuple:
        tx_id = position // 3 + self.pick([0, 0, 0, 1])
        table = self.pick(["stock", "stock", "Stock", "a/b=c %", "größe", "", None])
        return (
            position,
            server,
            self.pick(["postgresql"] * 5 + ["mysql"] * 3 + ["MySQL"]),
            self.pick(["inventory"] * 5 + ["public"]),
            self.pick(["public"] * 5 + ["inventory", None]),
            table,
            tx_id,
            2 + tx_id % 3,
            self.time(),
            self.op() or "x",
            self.pick(["1", "1", "2", "3", "4", "5", "6", "", None]),
            self.row_image(position),
            self.row_image(position),
        )

    def row_image(self, position: int) -> str | None:
        id = self.pick(
            [1, 1, "1", 2, "02", "", 'é"', 2**70, 1.5, True, None, *range(3, 9)]
        )
        extra = self.pick(
            [{}, {}, {"is_deleted": True}, {"x": 1.0, "y": [None, {"z": "%s}"}]}]
        )
        text = json.dumps({"n": position, "id": id, "gap": None, **extra})
        malformed = [
            None,
            "",
            "{}",
            "[]",
            json.dumps(text),
            text[:-1],
            f'{text},"op":"d"',
        ]
        return self.pick(malformed) if self.chance(0.2) else text

    def commit(self, seq: int) -> tuple:
        offset = 2**33 + self.random.randrange(-5, 320)
        return (
            seq,
            self.pick(["indexer", "archiver"]),
            self.pick([0, 1, 9]),
            offset,
            self.time(),
        )

    def clicks(self) -> list[tuple]:
        rows = {}
        for _ in range(600):
            event_ts = self.time() - timedelta(days=20_000 * self.chance(0.02))
            lag = timedelta(
                seconds=self.pick([-2, 0, 0, 0.0015, 1, 3, 4, 63, 400, 5000])
            )
            click_id = self.random.randrange(450)
            arrival_ts = event_ts + lag
            rows[click_id, arrival_ts] = (
                click_id,
                self.pick([*PRODUCT_IDS, "quiet30", "unknown", None]),
                self.pick([1, 1, 1, None, *range(2, 30)]),
                self.pick(["web", "web", "Web", "", None]),
                None if self.chance(0.05) else event_ts,
                arrival_ts,
            )
        return list(rows.values())


def append_rows(data_dir: Path, table: InputTable, rows: list[tuple]) -> None:
    """Append rows to a table as a new Parquet file. Requires an active Spark session."""
    schema = to_arrow_schema(StructType.fromDDL(table.schema))
    table_dir = Path(table.path(str(data_dir)))
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], schema
    )
    pq.write_table(
        arrow_table, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    )
