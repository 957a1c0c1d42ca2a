"""Test ingestion of spreadsheet exports. All records, including the malformed ones, are synthetic."""

import csv
from datetime import date

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from leadloom.jobs.refresh import Refresh
from leadloom.sources.csv_folder import read_csv_folder
from leadloom.sources.sheets import ingest_tab, split_record
from leadloom.sources.tables import read_table
from tests.support import (
    query_duckdb,
    assert_same_rows,
    make_input_dataframe,
    write_tables,
)


def test_split_record_follows_csv_grammar(spark):
    long_field = 'a "quoted", part\n' * 5000
    cases = {
        "": [None],
        ' a ,,"",NA': [" a ", None, None, "NA"],
        '"a,b","say ""hi""","""",c\\': ["a,b", 'say "hi"', '"', "c\\"],
        '"{}",x'.format(long_field.replace('"', '""')): [long_field, "x"],
        **dict.fromkeys(['"open', 'a"b', '"a"b', '"a" ,b', ' "a"', '"a\\"b"', '"a"\n']),
    }
    lines = spark.createDataFrame([(line,) for line in cases], "line string")
    assert dict(lines.select("line", split_record(F.col("line"))).collect()) == cases


def test_malformed_lines_are_quarantined_with_reason(spark, warehouse):
    raw_lines = [
        "Send Code",
        "S1,,,,,,,2025-03-04,-12",
        "S2,,,,,,,04-03-2025",
        'S3,,,,,,,,7,"1,200"',
        'S4,"cut',
    ]
    rows = (
        {"export_id": 1, "line_no": n, "tab_name": "sends", "line_text": text}
        for n, text in enumerate(raw_lines, 1)
    )
    ingest_tab(make_input_dataframe(spark, "sheet_lines", *rows), "sends", warehouse)
    accepted = warehouse.read("sends_sheet").select("line_no", "sent_date", "sent")
    assert accepted.collect() == [(2, date(2025, 3, 4), -12)]
    assert dict(
        warehouse.read("sends_sheet_rejects").select("line_text", "reason").collect()
    ) == {
        raw_lines[2]: "unreadable sent_date",
        raw_lines[3]: "unreadable delivered",
        raw_lines[4]: "unclosed or stray quote",
    }


def test_csv_round_trip_preserves_values(spark, awkward_dir, tmp_path):
    rows = pq.read_table(f"{awkward_dir}/invoice_raw.parquet").to_pylist()
    for file_index, quoting in enumerate([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]):
        with open(
            tmp_path / f"export-{file_index}.csv", "w", newline="", encoding="utf-8-sig"
        ) as file:
            writer = csv.writer(file, quoting=quoting, lineterminator="\n")
            writer.writerow(f"Title {position}" for position in range(30))
            writer.writerows([*row.values(), None, None] for row in rows[file_index::2])
    expected = query_duckdb(
        awkward_dir, "select nullif(columns('.*'), '') as \"\\0\" from invoice_raw"
    )
    assert_same_rows(read_csv_folder(spark, str(tmp_path), "invoices"), expected)


def test_reads_csv_table_from_data_dir_and_quarantines_invalid_rows(
    spark, tmp_path, warehouse, caplog
):
    write_tables(tmp_path)
    (tmp_path / "campaign_raw.parquet").unlink()
    (tmp_path / "campaign_raw.csv").write_bytes(
        b'Send Code\r\nS1,,,,,,,2025-03-04,12\r\nS2,,,,,,,,"1,200"\r\n'
    )
    sends = read_table(spark, str(tmp_path), "campaign_raw").select(
        "send_code", "sent_date", "sent"
    )
    assert (
        sends.collect() == [("S1", date(2025, 3, 4), 12)]
        and "unreadable sent" in caplog.text
    )
    Refresh.of_folder(spark, str(tmp_path), warehouse.root.path)
    rejects = warehouse.read("sends_csv_rejects").select(
        "send_code", "sent", "file", "reason"
    )
    assert rejects.collect() == [("S2", "1,200", "campaign_raw.csv", "unreadable sent")]
