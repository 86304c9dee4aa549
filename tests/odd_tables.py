"""Edge-case input tables that a load must handle. All data, including malformed text, is synthetic.

The tables contain nulls, unknown IDs, duplicate deliveries, dates on and beyond every boundary, and
hot keys that account for a third of a table's rows.
"""

from __future__ import annotations

from datetime import date, timedelta
from random import Random

from tests.samples import Rows, invoice_id

EDGE_CASE_DATES = (
    "0019-03-05 2009-12-31 2010-01-01 2020-03-01 2020-03-31 2020-10-01 2020-12-31 2021-01-03 "
    "2021-01-04 2021-06-30 2021-07-01 2021-09-30 2021-10-01 2021-12-31 2030-01-01 2030-01-02"
).split()
INVALID_INVOICE_IDS = [
    None,
    "",
    "100-00-0001 ",
    "10-00-0001",
    "100-00-0001\n",
    "１００-００-０００１",
]
HOLIDAYS = ["2009-01-01", "2021-07-04", "2021-12-31", "2021-12-31"]
BRANCHES = [
    ("A", "Aville"),
    ("A", "Aville"),
    ("A", "Beeton"),
    ("B  ", ""),
    ("Ж", "aville"),
    ("B", "Beeton"),
]
PRODUCT_LINES = ["Food", "Toys", 'Tea, "fine"', "Food", "Éclairs", "food "]
PRICES = ["10.00", "10.01", "20.00", "0.00", "3.33", "999999.99", "-1.50"]
MARGINS = ["12.5", "4.761904762", "-3.000000001", "0"]

# (typical values, edge-case values) for each text field of an export.
RAW_SALE_VALUES = {
    "branch_name": (["A", "B"], ["a", " A", "Ж", "Z"]),
    "branch_city": (["Aville", "Beeton"], ["aville", "Côte, d'Or"]),
    "customer_type": (["Member", "Normal"], ["member", "Member ", "VIP"]),
    "gender": (["Female", "Male"], ["F", "MALE"]),
    "product_line": (PRODUCT_LINES, ["Garden", "x" * 3000, "\U0001f375", "～"]),
    "unit_price": (
        PRICES,
        ["10", " 10.005 ", "7.77", "12,50", "1e3", ".5", "100000000", " "],
    ),
    "quantity": (["1", "2", "7"], ["-3", "0", " 007 ", "+5", "2.0", "2147483648", "٣"]),
    "invoice_date": (
        ["3/1/2021", "07/04/2021", "12/31/2021"],
        [
            "2/30/2020",
            "2/29/2020",
            " 1/2/2030",
            "3/5/0019",
            "2021-03-01",
            "1/1/21",
            "13/1/2021",
        ],
    ),
    "invoice_time": (
        ["12:30", "9:05:07"],
        ["24:00", "7:5", " 0:00 ", "23:59:60", "12:30\t"],
    ),
    "payment": (["Cash", "Credit card", "Ewallet"], ["cash", "Cheque", "Cash "]),
    "gross_margin_percentage": (MARGINS, ["12.5000000004", "1000", "12%", "-0"]),
    "rating": (["7.5", "4", "10"], ["10.04", "10.05", "6.25", "-1", "99.95", "n/a"]),
}
HEADER = (
    "Invoice ID,Branch,City,Customer type,Gender,Product line,Unit price,Quantity,Date,Time,"
    "Payment,Gross margin percentage,Rating"
)


class EdgeCaseRowGenerator(Random):
    """Seeded random generator for test rows."""

    def mostly(self, typical: object, *edge_cases: object, rate: float = 0.1) -> object:
        return self.choice(edge_cases) if self.random() < rate else typical

    def key(self, num_ids: int, *edge_cases: object) -> object:
        """Return one of `num_ids` IDs, or occasionally an edge case. ID 1 gets about a third of rows."""
        return self.mostly(
            self.mostly(self.randint(1, num_ids), 1, rate=1 / 3), 2**40, *edge_cases
        )

    def day(self) -> object:
        typical_date = date(2021, 5, 1) + timedelta(self.randrange(245))
        return self.mostly(typical_date, None, None, *EDGE_CASE_DATES, rate=0.25)

    def validity(self) -> dict[str, object]:
        return {
            "effective_from": self.mostly(
                "2019-01-01", "2020-12-31", "2021-07-01", rate=0.3
            ),
            "effective_to": self.mostly(
                "5999-12-31", "2020-12-31", "2021-09-30", rate=0.3
            ),
        }

    def arrival(self) -> dict[str, object]:
        timestamps = [
            "2020-12-31 23:59:59",
            "2021-01-01",
            "2021-08-01",
            "2021-11-02",
            "2023-01-01",
        ]
        return {"received_at": self.choice(timestamps)}

    def invoice(self, number: int, *null_values: None) -> dict[str, object]:
        return {
            "invoice_id": invoice_id(number),
            "branch_id": self.key(6, None),
            "customer_id": self.key(40, *null_values),
            "product_id": self.key(20, *null_values),
            "quantity": self.mostly(self.randint(1, 12), 0, -9, 400, *null_values),
            "invoice_date": self.day(),
            "invoice_time": self.mostly(
                f"{self.randint(8, 12):02d}:30:00", None, "", "24:00:00"
            ),
            "payment": self.mostly(
                self.choice(RAW_SALE_VALUES["payment"][0]), None, "", 'a,"b"\r\n '
            ),
            "rating": self.mostly(
                f"{self.uniform(3, 10):.1f}", None, None, "-1.0", "10.1"
            ),
        }

    def sale(self) -> dict[str, object]:
        number = self.mostly(self.randint(500, 1000), 999, rate=1 / 3)
        raw_fields = {
            field: self.mostly(self.choice(typical), None, "", *edge_cases, rate=0.07)
            for field, (typical, edge_cases) in RAW_SALE_VALUES.items()
        }
        return {
            "invoice_id": self.mostly(invoice_id(number), *INVALID_INVOICE_IDS),
            **raw_fields,
        }

    def csv_line(self, column_slice: slice) -> str:
        def format_field(text: str | None) -> str:
            text = (text or "").replace("\n", " ")
            skip_quoting = self.random() < 0.9 and not set(text) & set('",')
            return text if skip_quoting else '"' + text.replace('"', '""') + '"'

        line = ",".join(
            map(format_field, [*self.sale().values(), "note"][column_slice])
        )
        return self.mostly(
            line, "", line[:30], f"{line},", f'{line}"', line.replace(",", ";")
        )

    def redelivered(self, id_column: str, rows: list[dict]) -> list[dict]:
        rows_with_ids = [
            {id_column: 2**33 + 7 * index, **row} for index, row in enumerate(rows)
        ]
        rows_with_duplicates = (
            rows_with_ids + self.choices(rows_with_ids, k=20) + [rows_with_ids[0]] * 30
        )
        self.shuffle(rows_with_duplicates)
        return rows_with_duplicates


def make_edge_case_tables(seed: int = 1) -> dict[str, Rows]:
    rng = EdgeCaseRowGenerator(seed)
    file_layouts = {
        "plain.csv": (HEADER, slice(13)),
        "reversed.csv": (
            ", ".join(reversed(HEADER.upper().split(","))),
            slice(12, None, -1),
        ),
        "no rating.csv": ('"' + '","'.join(HEADER.split(",")[:12]) + '"', slice(12)),
        "named twice.csv": (f"{HEADER},branch", slice(14)),
        "bad header.csv": (f'"{HEADER}', slice(13)),
    }
    export_lines = [
        {
            "file_name": name,
            "line_no": n,
            "line_text": header if n == 1 else rng.csv_line(column_slice),
        }
        for name, (header, column_slice) in file_layouts.items()
        for n in range(1, 60)
    ]
    export_lines.append(
        {"file_name": "no header.csv", "line_no": 2, "line_text": "a,b"}
    )

    feed = [
        rng.invoice(rng.mostly(rng.randint(450, 750), 7, rate=1 / 3), None)
        for _ in range(300)
    ]
    feed = [
        {**row, "invoice_id": rng.mostly(row["invoice_id"], *INVALID_INVOICE_IDS)}
        for row in feed
    ]
    customer_updates = [
        {
            "customer_id": rng.key(48, None),
            "customer_type": rng.mostly(
                rng.choice(["Member", "Normal"]), None, "member"
            ),
            "gender": rng.mostly("Female", "Male", None, "F"),
            "changed_on": rng.day(),
        }
        for _ in range(500)
    ]
    product_updates = [
        {
            "product_id": rng.key(24, None),
            "unit_price": rng.mostly(rng.choice(PRICES), None),
            "gross_margin_percentage": rng.mostly("12.5", None, *MARGINS),
            "changed_on": rng.day(),
        }
        for _ in range(400)
    ]

    def make_load_log_entry(load_date: date) -> dict[str, object]:
        return {
            "load_date": load_date,
            "start_date_nds": rng.mostly(
                load_date - timedelta(rng.randint(1, 6)), None, load_date
            ),
            "end_date_nds": rng.mostly(load_date - timedelta(1), None),
            "status": rng.mostly(
                "ok", "OK", "ok ", "disk full", "\U0001f4a5", rate=0.3
            ),
        }

    def simulate_delivery(id_column: str, rows: list[dict]) -> list[dict]:
        return rng.redelivered(id_column, [row | rng.arrival() for row in rows])

    def make_customer() -> dict[str, object]:
        attributes = {
            name: rng.choice(RAW_SALE_VALUES[name][0])
            for name in ("customer_type", "gender")
        }
        return attributes | rng.validity()

    def make_product() -> dict[str, object]:
        return {
            "product_line_id": rng.randint(1, len(PRODUCT_LINES) + 1),
            "unit_price": rng.choice(PRICES),
            "gross_margin_percentage": rng.choice(MARGINS),
            **rng.validity(),
        }

    sales = [
        {"row_id": 2**35 - 3 * n, **rng.sale(), **rng.arrival()} for n in range(500)
    ]
    return {
        "export_lines": export_lines,
        "raw_invoices": sales,
        "nds_invoice": [rng.invoice(number) for number in range(600)]
        + [{"invoice_id": ""}],
        "nds_branch": [
            {"branch_name": name, "branch_city": city} for name, city in BRANCHES
        ],
        "nds_customer": [{}, *(make_customer() for _ in range(43))],
        "nds_product_line": [{"product_line_name": name} for name in PRODUCT_LINES],
        "nds_product": [{}, *(make_product() for _ in range(21))],
        "invoice_feed": simulate_delivery("feed_id", feed),
        "customer_updates": simulate_delivery("update_id", customer_updates),
        "product_updates": simulate_delivery("update_id", product_updates),
        "load_log": [
            make_load_log_entry(date(2021, 6, 1) + timedelta(rng.randrange(170)))
            for _ in range(60)
        ],
        "holidays": [{"holiday_date": day} for day in HOLIDAYS],
    }
