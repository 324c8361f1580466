"""Tests for price file parsing and landing. All files are synthetic, and some are deliberately malformed."""

import csv
from io import StringIO
from random import Random

import pytest
from pricelens.sources import price_files
from pricelens.sources.archive import PRICE_FIELDS, SCHEMAS
from pricelens.sources.landing import (
    land_deliveries,
    land_files,
    list_files,
    scan_files,
)
from pricelens.storage.tables import literal_table
from tests.building import LANDED_AT, write_files
from tests.comparing import assert_rows

FIELD_VALUES = [
    "1",
    " x ",
    "",
    "NA",
    "#date",
    "a,b",
    "a\nb",
    "a\r\nb",
    "\n\n\n\n\n",
    '"',
    '""',
    '",\n"',
    "é\\",
    '\n",x,"\n',
]


def make_random_csv(rng: Random) -> str:
    tags = [
        "#date",
        "#extra",
        *(f"#{name.lower()}" for name in rng.sample(list(PRICE_FIELDS)[1:], 4)),
    ]
    rng.shuffle(tags)
    line_end = rng.choice(["\n", "\r\n"])
    content = StringIO()
    content.write(rng.choice(["\ufeffcaption", "", '"open caption']) + line_end)
    writer = csv.writer(
        content,
        lineterminator=line_end,
        quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
    )
    writer.writerow(tags)
    for _ in range(rng.randrange(80)):
        writer.writerow(rng.choices(FIELD_VALUES, k=rng.randrange(9)))
        content.write(
            rng.choice(
                ["", "", "", f'5" pipe,stray"{line_end}', f'a 2" nail{line_end}']
            )
        )
    return content.getvalue()


def parse_with_csv_module(name: str, content: str) -> list[tuple]:
    reader = csv.reader(StringIO(content.split("\n", 1)[1], newline=""))
    records = []
    field_names = [tag[1:].upper() for tag in next(reader)]
    line_no = 3
    for record in reader:
        row = {
            field: text
            for field, text in zip(field_names, record)
            if text not in price_files.NULL_VALUES
        }
        if record and not row.get("DATE", "").startswith("#"):
            records.append((name, line_no, *map(row.get, PRICE_FIELDS)))
        line_no = reader.line_num + 2
    return records


@pytest.mark.parametrize(
    "whole_file_bytes", [10**6, 600], ids=["read whole", "read in pieces"]
)
def test_parsed_records_match_csv_module(
    spark, tmp_path, monkeypatch, configure, whole_file_bytes
):
    monkeypatch.setattr(price_files, "WHOLE_FILE_BYTES", whole_file_bytes)
    monkeypatch.setattr(price_files, "LINES_PER_PIECE", 3)
    configure("spark.sql.files.maxPartitionBytes", 500)
    files = {f"{seed}.csv": make_random_csv(Random(seed)) for seed in range(25)}
    folder = write_files(tmp_path, files)

    records = price_files.PriceFiles(
        spark, [folder], list_files(spark, folder)
    ).records.collect()

    sorted_records = sorted(records, key=lambda row: row[:2])
    expected = [
        record
        for name in sorted(files)
        for record in parse_with_csv_module(name, files[name])
    ]
    assert [(*row[:2], *row[3:]) for row in sorted_records] == expected


def test_splits_stay_small_when_every_chunk_starts_mid_record(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(price_files, "WHOLE_FILE_BYTES", 0)
    monkeypatch.setattr(price_files, "LINES_PER_PIECE", 4)
    monkeypatch.setattr(
        price_files,
        "parse_price_files",
        lambda df: df.selectExpr("content", "NULL problem"),
    )
    folder = write_files(
        tmp_path,
        {"a.csv": "caption\n#date,#value\n" + '2020-01-15,"two\nlines"\n' * 100},
    )
    splits = price_files.PriceFiles(
        spark, [folder], list_files(spark, folder)
    ).records.collect()
    record_counts = [split.content.count('2020-01-15,"two\nlines"') for split in splits]
    assert (sum(record_counts), max(record_counts)) == (100, 2)


def test_long_field_is_not_truncated(spark):
    long_value = 'a "quoted", long\nremark ' * 40_000
    content = (
        'caption\n#date,#loc+market+name\n2020-01-15,"'
        + long_value.replace('"', '""')
        + '"\n'
    )
    files = literal_table(
        spark, [("long.csv", LANDED_AT, content)], SCHEMAS["price_files"]
    )
    assert [
        row.loc_market_name for row in price_files.parse_price_files(files).collect()
    ] == [long_value]


def test_landing_preserves_file_names_and_prevents_path_traversal(spark, tmp_path):
    names = [
        "../up.csv",
        "_hidden",
        ".dot",
        "a b+c%41[1]{x}*?.csv",
        "c:\\x",
        "é.gz",
        "x._COPYING_",
        "米" * 80,
    ]
    files = literal_table(
        spark,
        [(name, f"in {name}") for name in names],
        "source_file string, content string",
    )
    folder = str(tmp_path / "in box [1] 100%")
    land_files(files, folder)
    assert_rows(
        scan_files(spark, folder).selectExpr("source_file", "string(content)"),
        files.collect(),
    )
    assert [path.name for path in tmp_path.iterdir()] == ["in box [1] 100%"]


def test_land_deliveries_does_not_overwrite_existing_files(spark, sample_dir, tmp_path):
    with pytest.raises(FileExistsError):
        land_deliveries(
            spark, sample_dir, write_files(tmp_path, {"prices/mine.csv": "keep"})
        )
