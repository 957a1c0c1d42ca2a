"""Small tables of edge cases found in sheets and logs. All names, contacts and malformed lines are synthetic.

Values are drawn from short lists so that ties, duplicates and nulls occur in every combination. Keys are skewed:
the first value of each key accounts for over a third of the rows.
"""

import csv
import io
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

from leadloom.sources.schemas import TABS
from tests.support import at, write_tables

SENT_KEYS = ["always_on", "Été_sale", "", "a", "ab", "spring_1", "spring_2"]
SENT_KEYS += [f"promo_{n:03d}" for n in range(0, 90, 7)]
UNMATCHED_KEYS = ["alwayson", "ete_sale", "b", "sprnig_1", "promo_001", "search"]
UNMATCHED_KEYS += [
    f"https://shop.example/?utm_campaign={name}"
    for name in ("A&x=1", "%C3%A9t%C3%A9_sale+", "%zz", "")
]
SOURCES = [
    "gupshup",
    "WhatsApp",
    " whtsapp",
    "web-whatsapp",
    "Emailer\t",
    "rcs_promo",
    "web-push",
    "search",
    "",
]
MEDIUMS = ["crm", "whatsapp", "\xa0Newsletter", "RCS", "push", ""]
SEND_CHANNELS = [
    "Gupshup",
    "WhatsApp Promo",
    "Email + WhatsApp",
    "Emailer",
    "E-mail",
    "rcs ",
    "Web Push",
    "SMS",
    "",
]
BRANDS = [
    "Aurum",
    " AURUM ",
    "o'NEIL 24H-pro",
    "élan/noir",
    "ÉLAN/Noir\u2003",
    "b.k.  tor",
    "",
    " ",
    *"XYZ",
]
STATUSES = [
    "Open",
    "open",
    "Qualified",
    "QUALIFIED",
    " Qualified",
    "Unqualified",
    "Duplicate",
    "",
]
AMOUNTS = ["100", "-100", "250.50", " 1.5E+3 ", ".25", "7.", "+40", "0", "9000"]
AMOUNTS += ["1,200", "12d", "NaN", "1e999", "n/a", ""]
PHONES = [
    "+9990000000001",
    "999 000-000-0001",
    "12345",
    "n/a",
    *(f"00999 70000000{n:02d}" for n in range(25)),
]
MALFORMED_DATES = [
    "04/03/2025",
    "04-03-2025 10:00",
    "31-02-2025",
    "2024-05",
    "2025-03-04 24:00:00",
    "45412",
    "",
]
DATE_FORMATS = [
    "{0:%Y-%m-%d}",
    "{0:%d-%m-%Y}",
    "\xa0{0.day}-{0.month}-{0.year}\n",
    "{0.year}-{0.month}-{0.day} 9:5:7",
    "{0:%Y-%m-%d}T23:59:59.9999999Z",
    "{0:%Y-%m-%d}T02:00:00+05:30",
    "{0:%Y-%m-%d} 22:00:00.5-03:00",
]
ANCHOR_DAYS = [
    date(2024, 2, 29),
    date(2024, 6, 1),
    date(2025, 2, 28),
    date(2025, 3, 31),
    date(2025, 5, 31),
]
DAY_OFFSETS = [
    -31,
    -1,
    0,
    0,
    1,
    2,
    7,
    8,
    15,
    16,
    30,
    31,
    45,
    46,
    60,
    61,
    75,
    76,
    90,
    91,
]
SECOND_OFFSETS = [
    0,
    0,
    -0.000001,
    0.5,
    900,
    3600,
    4 * 3600,
    12 * 3600,
    20 * 3600,
    86400,
    86400.000001,
]


class _RowFactory(Random):
    def cell(self, values):
        return None if self.random() < 0.1 else self.choice(values)

    def key(self, values):
        return values[0] if self.random() < 0.35 else self.cell(values)

    def utm(self, keys):
        key = self.key(keys)
        return key and self.choice([key, key.upper(), f"\t{key}\xa0"])

    def day(self) -> date:
        return self.choice(ANCHOR_DAYS) + timedelta(self.choice(DAY_OFFSETS))

    def date_text(self):
        return (
            self.cell(MALFORMED_DATES)
            if self.random() < 0.15
            else self.choice(DATE_FORMATS).format(self.day())
        )

    def instant(self, base_time: datetime | None = None) -> datetime:
        return (base_time or at(self.day().isoformat())) + timedelta(
            seconds=self.choice(SECOND_OFFSETS)
        )

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.sample(rows, len(rows) // 10) + rows[:1] * 20
        return self.sample(rows, len(rows))

    def send(self) -> dict:
        return {
            "send_code": self.key([f"S{n}" for n in range(50)]),
            "send_month": self.cell(["2025-03", "2025-04"]),
            "business": self.cell(["Online", "online", "Boutique"]),
            "channel": self.cell(SEND_CHANNELS),
            "master_campaign_name": self.choice(["Summer", "Été", None, None]),
            "utm_campaign_name": self.utm([*SENT_KEYS, "idle"]),
            "brand_name": self.cell(BRANDS),
            "sent_date": self.choice([None, self.day(), *ANCHOR_DAYS[2:]]),
            "spend": self.cell(AMOUNTS),
            **{
                name: self.cell([0, -1, 1, 3, 40])
                for name in ("sent", "delivered", "open_count", "click_count")
            },
        }

    def enquiry(self) -> dict:
        return {
            "lead_number": self.key([f"L{n}" for n in range(120)]),
            "lead_phone": self.key(PHONES),
            "lead_email": self.cell(
                ["none", "", *(f" Person{n}@Mail.example" for n in range(400))]
            ),
            "lead_source": self.cell(["Chat", "Store Visit"]),
            "marketing_source": self.key(SOURCES),
            "marketing_medium": self.key(MEDIUMS),
            "close_date": self.date_text(),
            "final_utm_campaign": self.utm(SENT_KEYS + UNMATCHED_KEYS),
            "city_name": self.cell(
                [
                    '"',
                    'a,"b"',
                    "two\nlines",
                    "\r\n",
                    "back\\",
                    '\\"',
                    "#1",
                    " NA ",
                    "null",
                    "007",
                ]
            ),
        }

    def lead(self) -> dict:
        return self.enquiry() | {
            "lead_id": self.key(range(-3, 300)),
            "lead_created_at": self.date_text(),
            "lead_brand": self.key(BRANDS),
            "lead_status": self.cell(STATUSES),
            "lead_sub_status": self.cell(["New", "Follow Up"]),
            "lead_updated_at": self.cell(
                [at("2025-03-31"), self.instant().replace(microsecond=0)]
            ),
        }

    def invoice_line(self) -> dict:
        return self.enquiry() | {
            "created": self.date_text(),
            "lead_brand__brand_name": self.cell(BRANDS),
            "invoice_number": self.key(
                ["A", "A1", "A_1", "", *(f"I{n}" for n in range(70))]
            ),
            "invoice_model_number": self.cell(["2", "12", "1_2", "NA", ""]),
            "invoice_costomer_number": self.key(
                ["WALK-IN", "", *(f"C{n}" for n in range(60))]
            ),
            "invoice_brand_name": self.key(BRANDS),
            "invoice_billing_amount": self.key(AMOUNTS),
            "invoice_type": self.cell(["Retail", "Return"]),
            "date_of_invoice": self.date_text(),
        }

    def message(self, message_id: int) -> dict:
        sent_at = self.instant()
        return {
            "message_id": message_id,
            "recipient_phone": self.key(PHONES),
            "utm_campaign_name": self.utm(SENT_KEYS[:8] + UNMATCHED_KEYS[:1]),
            "channel": self.key(["whatsapp", "email", "Email", "sms", ""]),
            "sent_at": self.cell([sent_at]),
            "delivered_at": self.cell([self.instant(sent_at)]),
            "read_at": self.choice([None, None, self.instant(sent_at)]),
            "error_code": self.choice([None, None, None, "unreachable", "opted_out"]),
        }

    def receipt(self, receipt_id: int, messages: list[dict]) -> dict:
        message = self.key(messages) or {
            "message_id": self.choice([None, -1]),
            "sent_at": None,
        }
        return {
            "receipt_id": receipt_id,
            "message_id": message["message_id"],
            "receipt_type": self.key(
                ["clicked", "read", "delivered", "failed", "Clicked"]
            ),
            "event_at": self.cell([self.instant(message["sent_at"])]),
            "received_at": self.instant(),
        }

    def change(self, change_id: int) -> dict:
        return self.lead() | {
            "change_id": change_id,
            "lead_id": self.key(range(-3, 400, 5)) or 0,
            "change_type": self.choice(
                ["insert", "update", "update", "delete", "DELETE"]
            ),
            "changed_at": self.choice([at("2025-03-31"), self.instant()]),
        }

    def holdout(self, holdout_id: int) -> dict:
        return {
            "holdout_id": holdout_id,
            "utm_campaign_name": self.utm(SENT_KEYS[:9]),
            "phone": self.key(PHONES),
            "withheld_at": self.cell([self.instant()]),
        }

    def export(self, export_id: int, tab: str) -> list[dict]:
        columns = TABS.get(tab, TABS["sends"]).fieldNames()
        titles = [column.replace("_", " ").title() for column in columns]
        header = self.choice(
            [
                "\ufeff" + ",".join(titles),
                _to_csv_line([*titles, "Extra"]),
                _to_csv_line(titles[::-1]),
                '"cut',
            ]
        )
        make_row = {"leads": self.lead, "invoices": self.invoice_line}.get(
            tab, self.send
        )
        lines = [
            header,
            *(
                self.line(make_row(), columns, header)
                for _ in range(self.choice([0, 40, 40, 40]))
            ),
        ]
        metadata = {
            "export_id": export_id,
            "tab_name": tab,
            "exported_at": at(self.choice(ANCHOR_DAYS).isoformat()),
        }
        return [
            metadata | {"line_no": line_no, "line_text": text}
            for line_no, text in enumerate(lines, start=1)
        ]

    def line(self, row: dict, columns: list[str], header: str) -> str:
        cells = [
            f"{cell:%Y-%m-%d %H:%M:%S}" if isinstance(cell, datetime) else cell
            for cell in map(row.get, columns)
        ]
        if self.random() < 0.7:
            return _to_csv_line(cells)
        bad_values = [
            "1,200",
            "12.5",
            " 7",
            "+7",
            "9" * 19,
            "2025-02-30",
            "2025-3-4",
            "2025-03-04 24:00:00",
        ]
        bad_cells = [
            self.choice(bad_values) if self.random() < 0.3 else cell for cell in cells
        ]
        csv_line = _to_csv_line(cells)
        bad_lines = [
            csv_line + ',"cut',
            'a"b,' + csv_line,
            '"a"b,' + csv_line,
            header,
            "",
            ",,,",
            '"",""',
            csv_line + ",,",
        ]
        return self.choice(
            [
                *bad_lines,
                _to_csv_line(cells[:5]),
                _to_csv_line([*cells, "", "extra"]),
                *[_to_csv_line(bad_cells)] * 5,
            ]
        )


def _to_csv_line(cells: list) -> str:
    buffer = io.StringIO()
    csv.writer(buffer).writerow(cells)
    return buffer.getvalue().removesuffix("\r\n")


def write_edge_case_tables(directory: Path, seed: int) -> str:
    factory = _RowFactory(seed)
    messages = [factory.message(message_id) for message_id in range(700)]
    tabs = [*TABS, *TABS, *TABS, "notes"]
    return write_tables(
        directory,
        campaign_raw=factory.with_repeats([*(factory.send() for _ in range(70)), {}]),
        leads_raw=factory.with_repeats([*(factory.lead() for _ in range(600)), {}]),
        invoice_raw=factory.with_repeats(
            [*(factory.invoice_line() for _ in range(400)), {}]
        ),
        message_log=factory.with_repeats(messages),
        message_receipts=[
            factory.receipt(receipt_id, messages) for receipt_id in range(500)
        ],
        lead_changes=factory.with_repeats(
            [factory.change(change_id) for change_id in range(300)]
        ),
        sheet_lines=[
            line
            for export_id, tab in enumerate(tabs)
            for line in factory.export(export_id, tab)
        ],
        campaign_holdouts=factory.with_repeats(
            [factory.holdout(holdout_id) for holdout_id in range(150)]
        ),
    )
