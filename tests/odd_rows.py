"""Generate a small random landing dataset with many ties, boundary values, nulls, duplicates and rule violations.

All names, contact details, comments and malformed values are synthetic test data.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import count

from tests.landings import parse_timestamp, master_data_entry, lines, order, product

# Month ends, cutoff dates, and the hour skipped by daylight saving time.
TIMESTAMPS = [
    "2024-02-29",
    "2024-03-31 02:30",
    "2025-01-01",
    "2025-07-01",
    "2025-10-03",
    "2025-12-01",
    "2026-01-01",
]
MALFORMED_TIMESTAMPS = [
    "",
    "soon",
    "2025-02-30",
    "0000-00-00",
    "0000-01-01",
    "2025-1-5",
    " 2025-01-05",
    "2025-01-05\n",
]
MALFORMED_TIMESTAMPS += [
    "2025-01-05 24:00:00",
    "2025-01-05T10:00:00",
    "2025-01-05 10:00",
    "2025-01-05 10:00:60",
]
LOCATIONS = [
    ("01001", "Berlin"),
    ("01002", "Hamburg"),
    ("01003", "Brandenburg"),
    ("01004", "Berlin"),
]
LOCATIONS += [
    ("01001", "Hamburg"),
    ("01005", "berlin"),
    ("01006", None),
    (None, "Bavaria"),
    ("010011", "Berlin"),
]
WAREHOUSES = ["North", "South", "West", "SÖUTH", None]
TEAMS = [
    ("A", "Sales"),
    ("B", "Sales"),
    ("C", "HR"),
    ("A", "Sales"),
    (None, "Sales"),
    ("D", None),
    ("E", "sales"),
]
DEPARTMENTS = ["Toys", "Café", "unknown", "cafe", "Toys", None, "Empty"]
STATUSES = {
    "order_status": ["Pending", "Shipped", "Delivered", "Cancelled", "Pending", None],
    "payment_status": ["Unpaid", "Paid", "Refunded", "x" * 51],
    "shipment_status": ["In Transit", "Delivered", "Returned", "delivered"],
    "return_status": ["Requested", "Refunded", "Rejected"],
}
COMMENTS = [
    "broke at once",
    "works well",
    " ",
    "",
    None,
    'a,"b"\\n\r\n\\',
    r"\N",
    "ü" * 32_768,
    "u" * 65_535,
]


class RandomRowGenerator(random.Random):
    def mostly(self, default, *edge_cases, rate=0.08):
        return self.choice(edge_cases) if self.random() < rate else default

    def key(self, max_id: int, *edge_cases):
        """Return a random key, usually between 1 and ``max_id`` and heavily skewed towards 1."""
        return self.mostly(
            self.mostly(self.randint(1, max_id), 1, rate=0.2),
            max_id + 50,
            -3,
            *edge_cases,
            rate=0.05,
        )

    def money(self) -> Decimal:
        edge_cases = ["0", "-4.05", "0.01", "50", "50.01", "350", "350.01"]
        return Decimal(
            self.mostly(
                self.choice(["1.00", "1.01", "2.50", "19.99", "40"]),
                *edge_cases,
                rate=0.2,
            )
        )

    def time(self) -> datetime:
        seconds = self.choice(
            [-3600, -1801, -1800, -1, 0, 0, 1, 900, 1800, 1801, 3600, 3601]
        )
        return parse_timestamp(self.choice(TIMESTAMPS)) + timedelta(
            self.mostly(0, -30, -1, 1, 5, rate=0.3), seconds
        )

    def time_text(self, timestamp: datetime) -> str | None:
        formatted = self.choice(
            [f"{timestamp:%Y-%m-%d %H:%M:%S}", f"{timestamp:%Y-%m-%d}"]
        )
        return self.mostly(formatted, None, *MALFORMED_TIMESTAMPS, rate=0.25)

    def text(self, default: str, max_length: int, *edge_cases) -> str | None:
        return self.mostly(
            default,
            "",
            default.upper(),
            f"{default} ",
            "😀" * max_length,
            "x" * (max_length + 1),
            *edge_cases,
        )

    def status(self, *statuses: str) -> str:
        return self.text(self.choice(statuses), 50)

    def postal_code(self) -> str | None:
        return self.mostly(f"0100{self.randint(1, 4)}", None, "1001", "010011", "null")

    def warehouse_id(self, *edge_cases) -> int | None:
        return self.mostly(self.randint(101, 105), 1, 999, *edge_cases)

    def feed(self, rows: list[dict]) -> list[dict]:
        with_duplicates = rows + self.choices(rows, k=len(rows) // 8)
        return self.sample(with_duplicates, len(with_duplicates))

    def person(self, person_id: int, *edge_cases) -> dict:
        shared_email_id = self.randint(1, 30)
        shared_phone_id = self.randint(1, 30)
        emails = [
            f"É{shared_email_id}@X.example",
            f" e{shared_email_id}@x.example",
            " ",
        ]
        return {
            "first_name": self.text(self.choice(["Ada", "Bo"]), 100, *edge_cases),
            "last_name": self.text("Quill", 100, *edge_cases),
            "telephone": self.mostly(
                f"+999 1{person_id:04d}",
                "000",
                f"999-1{shared_phone_id:04d}",
                *edge_cases,
                rate=0.15,
            ),
            "email": self.mostly(
                f"e{person_id}@x.example", *emails, *edge_cases, rate=0.15
            ),
            "address": self.text("Lane 1", 200, None),
            "postal_code": self.postal_code(),
        }

    def master_data(self) -> list[dict]:
        ids = count(1000)
        rows = [
            master_data_entry(entity, next(ids), status_name=name)
            for entity, names in STATUSES.items()
            for name in names
        ]
        for code, state in LOCATIONS:
            rows.append(
                master_data_entry(
                    "locations",
                    next(ids),
                    postal_code=code,
                    city=f"Town {state}",
                    state=state,
                )
            )
        rows.append(
            master_data_entry(
                "Locations",
                next(ids),
                postal_code="1001",
                city="Ghost",
                state="Berlin",
                team_type="None",
            )
        )
        for n in range(1, 21):
            team_id = self.mostly(self.randint(201, 206), None, 1)
            rows.append(
                master_data_entry(
                    "employees", n, **self.person(n, None), team_id=team_id
                )
            )
        for n, name in enumerate(WAREHOUSES, 101):
            rows.append(
                master_data_entry(
                    "warehouses",
                    n,
                    warehouse_name=name,
                    postal_code=self.postal_code(),
                    state="Nowhere",
                )
            )
        for n, (name, team_type) in enumerate(TEAMS, 201):
            warehouse_id = self.mostly(None, 101, 1)
            rows.append(
                master_data_entry(
                    "teams",
                    n,
                    team_name=name,
                    team_type=team_type,
                    postal_code="01002",
                    warehouse_id=warehouse_id,
                )
            )
        return rows + [
            master_data_entry("prod_department", n, department_name=name)
            for n, name in enumerate(DEPARTMENTS, 301)
        ]

    def product(self, product_id: int) -> dict:
        department_id = self.mostly(self.randint(301, 306), 999, 1)
        return product(product_id, department_id, self.money()) | {
            "product_name": self.text("lamp", 100)
        }

    def order(self, order_id: int) -> dict:
        status = self.status(
            "Delivered", "Delivered", "Pending", "Shipped", "Cancelled"
        )
        return order(
            order_id,
            1 if order_id == 26 else self.key(40),
            self.time(),
            status,
            self.key(20),
        )

    def line(self) -> tuple:
        quantity = self.mostly(self.randint(1, 4), 0, -2, 90)
        return (
            self.mostly(self.key(240), 26, rate=0.01),
            self.key(24),
            quantity,
            self.money(),
        )

    def shipment(self, shipment_id: int) -> dict:
        created_at = self.time()
        delivered_at = created_at + timedelta(
            self.randint(-1, 8), self.choice([0, -1, 7200])
        )
        return {
            "shipment_id": shipment_id,
            "order_id": self.key(240),
            "warehouse_id": self.warehouse_id(),
            "current_status": self.status("Delivered", "In Transit", "Returned"),
            "created_at": created_at,
            "delivered_at": self.mostly(delivered_at, None, rate=0.25),
        }

    def update(self, update_id: int, shipment: dict) -> dict:
        return {
            "update_id": update_id,
            "shipment_id": self.mostly(shipment["shipment_id"], None, 999),
            "delivered_at": self.time_text(
                shipment["created_at"] + timedelta(self.randint(-1, 7))
            ),
            "issued_at": self.time(),
        }

    def payment(self, payment_id: int, order_row: dict) -> dict:
        delay = timedelta(
            seconds=self.choice([-1, 0, 60, 3600, 3601]), microseconds=self.mostly(0, 1)
        )
        return {
            "payment_id": payment_id,
            "order_id": self.mostly(order_row["order_id"], None, 999, 2, 3, rate=0.25),
            "payment_method": self.text(
                self.choice(["card", "transfer"]), 50, None, "unknown"
            ),
            "created_at": self.mostly(order_row["created_at"] + delay, None),
            "amount": self.mostly(self.money(), None),
            "current_status": self.mostly(
                self.status("Paid", "Paid", "Unpaid", "Refunded"), None
            ),
        }

    def stock_count(self, write_id: int) -> dict:
        return {
            "product_id": self.key(24, None),
            "warehouse_id": self.warehouse_id(None),
            "quantity_on_hand": self.mostly(
                self.randint(0, 6), None, -2, -(2**31), rate=0.25
            ),
            "reorder_threshold": self.mostly(self.randint(2, 5), None, -1, 2**31 - 1),
            "updated_at": self.mostly(self.time_text(self.time()), None, rate=0.2),
            "write_id": write_id,
        }

    def review(self, write_id: int) -> dict:
        return {
            "review_id": self.mostly(
                write_id, None, self.randint(1, 200), self.randint(1, 200)
            ),
            "customer_id": self.key(40, None),
            "product_id": self.key(24, None),
            "rating": self.mostly(self.randint(1, 5), 0, 6, None),
            "review_comment": self.mostly(
                self.choice(COMMENTS[:2]), *COMMENTS, rate=0.2
            ),
            "created_at": self.mostly(self.time(), None, rate=0.03),
            "updated_at": self.mostly(self.time(), None, rate=0.03),
            "batch_id": self.randint(1, 140),
            "write_id": write_id,
        }

    def order_return(self, return_id: int) -> dict:
        return {
            "return_id": return_id,
            "order_id": self.key(240),
            "warehouse_id": self.warehouse_id(),
            "created_at": self.time(),
            "return_status": self.status(
                "Refunded", "Refunded", "Requested", "Rejected"
            ),
            "refund_amount": self.mostly(self.money(), None),
        }

    def return_item(self, write_id: int) -> dict:
        return {
            "return_id": self.key(70, None),
            "orderitem_id": self.key(60, None, 9999),
            "quantity": self.mostly(self.randint(1, 2), None, 0, -1, 5, 10, rate=0.2),
            "reason": self.text(
                self.choice(["Größe", " too late", "not given"]), 200, None, "  "
            ),
            "batch_id": self.randint(1, 150),
            "write_id": write_id,
        }


def generate_edge_case_rows(seed: int) -> dict[str, list[dict]]:
    rng = RandomRowGenerator(seed)

    def generate_rows(row_factory, num_rows: int) -> list:
        return [row_factory(row_id) for row_id in range(1, num_rows + 1)]

    orders = generate_rows(rng.order, 240)
    shipments = generate_rows(rng.shipment, 260)
    return {
        "master_data": rng.master_data(),
        "customers": generate_rows(lambda n: {"customer_id": n, **rng.person(n)}, 40),
        "products": generate_rows(rng.product, 28),
        "customer_orders": orders,
        "orderitems": lines(*[rng.line() for _ in range(700)]),
        "shipments": shipments,
        "order_returns": generate_rows(rng.order_return, 80),
        "inventory": rng.feed(generate_rows(rng.stock_count, 200)),
        "payments": rng.feed(
            generate_rows(lambda n: rng.payment(n, rng.choice(orders)), 300)
        ),
        "shipment_updates": rng.feed(
            generate_rows(lambda n: rng.update(n, rng.choice(shipments[:120])), 240)
        ),
        "reviews": rng.feed(generate_rows(rng.review, 200)),
        "returnitems": rng.feed(generate_rows(rng.return_item, 220)),
    }
