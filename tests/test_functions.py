"""Test edge cases of the column parsing and formatting functions. All values, including phone numbers, are synthetic."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from leadloom.functions import buckets, cells, channels, dates, measures, text
from tests.support import at


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def check(request, spark):
    """Return a function that asserts an expression's outputs in a non-UTC session, with ANSI mode on and off."""
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "America/St_Johns")
    session.conf.set("spark.sql.ansi.enabled", request.param)

    def check_cases(expression, input_types: str, cases: dict) -> None:
        schema = ", ".join(
            f"c{position} {data_type}"
            for position, data_type in enumerate(input_types.split())
        )
        df = session.createDataFrame(
            [case if isinstance(case, tuple) else (case,) for case in cases], schema
        )
        results = df.select(expression(*map(F.col, df.columns))).collect()
        assert {case: row[0] for case, row in zip(cases, results)} == cases

    return check_cases


def test_parse_date(check):
    march_4_inputs = [
        "2025-03-04",
        "2025-3-4",
        "04-03-2025",
        "\t4-3-2025\xa0",
        "2025-03-04 0:0:0",
        "2025-03-04T23:59:59.99999999Z",
        "2025-03-05T05:29:59+05:30",
        "2025-03-04 05:30:00+5:30",
        " 2025-03-03 21:00:00.5-03:00\n",
    ]
    invalid = [
        *(
            None,
            "",
            "2024",
            "2024-05",
            "45412",
            "#REF!",
            "04/03/2025",
            "04-03-25",
            "04-03-2025 10:00:00",
        ),
        *(
            "29-02-2025",
            "2025-13-01",
            "2025-03-04 10:00",
            "2025-03-04 24:00:00",
            "2025-03-04 10:00:60",
            "2025-03-04Z",
        ),
        *(
            "2025-03-04  10:00:00",
            "2025-03-04 10:00:00 UTC",
            "2025-03-04T10:00:00+25:00",
            "today",
            "٢٠٢٥-03-04",
        ),
    ]
    cases = (
        dict.fromkeys(march_4_inputs, date(2025, 3, 4))
        | dict.fromkeys(invalid)
        | {"29-02-2024": date(2024, 2, 29)}
    )
    check(cells.parse_date, "string", cases)


def test_parse_number(check):
    valid = {
        "7": 7.0,
        "-3.5": -3.5,
        ".5": 0.5,
        "5.": 5.0,
        "+0": 0.0,
        "1E+3": 1000.0,
        "\xa01e-2\n": 0.01,
    }
    invalid = [
        None,
        "",
        ".",
        "-",
        "1,200",
        "12d",
        "1f",
        "0x10",
        "NaN",
        "Infinity",
        "1e999",
        "1e",
        "¤12",
        "1 2",
    ]
    check(cells.parse_number, "string", valid | dict.fromkeys(invalid))


def test_strict_integer_parsing(check):
    valid = {"-007": -7, str(2**63 - 1): 2**63 - 1, str(-(2**63)): -(2**63)}
    check(
        cells.strict_integer,
        "string",
        valid | dict.fromkeys([str(2**63), "+1", " 1", "1\n", "1.0", "1,200"]),
    )


def test_key_normalization(check):
    check(
        text.normalize,
        "string",
        {
            " \tÉté Sale\xa0\u3000\n": "été sale",
            " ": "",
            "\u200bx": "\u200bx",
            None: None,
        },
    )


def test_display_names(check):
    cases = {
        " o'NEIL 24H-pro": "O'neil 24h-Pro",
        "(élan)/a_b  c\xa0d": "(Élan)/A_B  C\xa0D",
        "a=b": "A=b",
        " ": "",
    }
    delimiter_cases = {
        f"a{delimiter}b": f"A{delimiter}B" for delimiter in text.WORD_DELIMITERS
    }
    check(text.display_name, "string", cases | delimiter_cases | {None: None})


def test_phone_normalization(check):
    cases = {
        "+999 000-000-0012": "0000000012",
        "9999999999": "9999999999",
        "999999999": None,
        "n/a": None,
        None: None,
    }
    check(lambda phone: text.format_phone(text.phone_id(phone)), "string", cases)


def test_crm_channels(check):
    cases = {
        (" Gupshup", "email"): "WhatsApp",
        ("whtsapp", None): "WhatsApp",
        ("WhatsApp", ""): "WhatsApp",
        ("whatsapp", None): None,
        ("whatsapp", "WhatsApp "): None,
        ("web-whatsapp", "crm"): None,
        (None, "Emailer"): "Email",
        ("rcs", "newsletter"): "Email",
        ("web-push", "my_rcs"): "RCS",
        ("web-push", None): "Push Notification",
        ("app", "push"): None,
    }
    check(channels.crm_channel, "string string", cases)


def test_send_channels(check):
    cases = {
        "Email + WhatsApp": "WhatsApp",
        "EMAILER": "Email",
        "rcs push": "RCS",
        "E-mail": None,
        None: None,
    }
    check(channels.send_channel, "string", cases)


def test_campaign_aging_buckets(check):
    ranges = [(0, 1), (2, 7), (8, 15), (16, 30), (31, 45), (46, 60), (61, 75), (76, 90)]
    cases = {
        day: f"D{first}-D{last}" for first, last in ranges for day in (first, last)
    }
    aging = buckets.CAMPAIGN_AGING
    check(
        lambda days: aging.label(aging.order(days)),
        "int",
        cases | {-1: "Pre-Campaign", 91: "D90+", None: "D90+"},
    )


def test_monthly_aging_buckets(check):
    cases = {
        None: "Old Campaign",
        -1: "Old Campaign",
        0: "D0-D1",
        30: "D16-D30",
        31: "D30+",
    }
    check(
        lambda days: buckets.MONTHLY_AGING.label(buckets.MONTHLY_AGING.order(days)),
        "int",
        cases,
    )


def test_daypart_hour_and_weekday_labels(check):
    dayparts = {
        None: "Late Night",
        3: "Late Night",
        4: "Early Morning",
        11: "Morning",
        12: "Afternoon",
        23: "Night",
    }
    check(
        lambda hour: buckets.daypart_label(buckets.daypart_order(hour)), "int", dayparts
    )
    check(
        buckets.hour_label,
        "int",
        {0: "12 AM", 11: "11 AM", 12: "12 PM", 13: "1 PM", None: None},
    )
    check(buckets.weekday_name, "int", {1: "Sunday", 7: "Saturday", None: None})


def test_timestamp_fields_are_extracted_in_utc(check):
    before_epoch = at("1969-12-31 23:59:59.5")
    sunday = at("2025-06-01 00:00:00")
    check(
        dates.utc_date,
        "timestamp",
        {before_epoch: date(1969, 12, 31), sunday: date(2025, 6, 1), None: None},
    )
    check(dates.utc_hour, "timestamp", {before_epoch: 23, sunday: 0})
    check(dates.utc_weekday, "timestamp", {before_epoch: 4, sunday: 1})


def test_month_label_and_month_start(check):
    check(dates.month_label, "date", {date(2024, 9, 30): "Sep'24", None: None})
    assert dates.month_start(date(2025, 1, 31), -3) == date(2024, 10, 1)


def test_percentages_ratios_and_sale_keys(check):
    check(
        measures.percent,
        "bigint bigint",
        {(9, 32): 28.13, (201, 20000): 1.01, (1, 3): 33.33, (0, 0): None},
    )
    check(
        measures.ratio, "bigint bigint", {(1, 4): 0.25, (1, 0): None, (None, 2): None}
    )
    check(
        measures.sale_key,
        "string string",
        {("A", "1"): "A_1", ("A", None): "A_NA", (None, "1"): None},
    )
    check(
        measures.bare_sale_key,
        "string string",
        {("A1", "2"): "A12", ("A", "12"): "A12", ("A", None): None},
    )
