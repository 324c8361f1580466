"""Test that study outputs match the standalone queries for both native and third-party exports."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from pricelens.columns import RATE
from pricelens.jobs import studies
from pricelens.plans import forecasts, models, warehouse
from pricelens.sources.exact_csv import write_csv
from pricelens.sources.export import EXPORTED_RATE, REQUIRED_COLUMNS, import_csv
from pricelens.storage.scratch import materialize
from pricelens.storage.tables import Store
from tests.building import write_files
from tests.comparing import assert_matches_sql, assert_rows
from tests.test_plans_against_sql import SQL_BY_QUERY

HEADER = ",".join(REQUIRED_COLUMNS)
# A synthetic price record.
RECORD = '2020-01-15,2020,Isle,South,"Mar,""ket""",Rice,"",40,,50,100,40'


def test_study_tables_match_queries_on_mixed_schema_export(spark, odd_dir, tmp_path):
    export = str(tmp_path / "export")
    report = str(tmp_path / "report")
    prices = materialize(
        models.enriched_prices(spark, odd_dir).withColumnRenamed(RATE, EXPORTED_RATE)
    )
    write_csv(prices.filter("price_php < 100").select(sorted(prices.columns)), export)
    uppercase_columns = (
        col(name).alias(name.upper()) for name in reversed(REQUIRED_COLUMNS)
    )
    write_csv(
        prices.filter("price_php >= 100").select(
            lit("a\nb").alias("Notes, if any"), *uppercase_columns
        ),
        export,
    )
    studies.run_exchange_rate_study(spark, export, report)
    studies.run_inflation_forecast_study(spark, export, report)

    sql_by_name = {query.__name__: sql for query, sql in SQL_BY_QUERY.items()}
    tables = Store(spark, report).read_all()
    assert len(tables) == 23
    for name, df in tables.items():
        if name in sql_by_name:
            assert_matches_sql(df, sql_by_name[name], odd_dir)
        else:
            assert_rows(
                df, getattr(forecasts, name)(spark, odd_dir).collect(), margin=1e-4
            )


def test_exchange_rate_study_scans_parsed_prices_twice(
    spark, sample_dir, monkeypatch, written
):
    price_files = set()
    original_fn = studies._exchange_rate_results

    def capture_input_files(prices, islands):
        price_files.update(prices.inputFiles())
        return original_fn(prices, islands)

    monkeypatch.setattr(studies, "_exchange_rate_results", capture_input_files)
    warehouse.exchange_rate_study(spark, sample_dir)
    assert sum(not price_files.isdisjoint(df.inputFiles()) for df in written) == 2


def test_import_csv_handles_quoted_headers_bom_and_crlf(spark, tmp_path):
    quoted_header = ",".join(f'"{name.title()}"' for name in REQUIRED_COLUMNS)
    files = {
        "a.csv": f"\ufeff{quoted_header}\r\n{RECORD}\r\n",
        "b.csv": f"line_no,{HEADER}\n7,{RECORD}",
        "c.csv": HEADER,
    }
    df = import_csv(spark, write_files(tmp_path, files))
    expected_values = ('Mar,"ket"', "", None, 40.0)
    result = df.select(
        "line_no",
        "market_name",
        "commodity_category",
        "price_usd",
        "price_to_cpi_ratio",
    )
    assert_rows(result, [(None, *expected_values), (7, *expected_values)])


@pytest.mark.parametrize(
    ("header", "complaint"),
    [
        (HEADER.replace("price_usd", "usd"), "lacks the column price_usd"),
        (f"{HEADER},PRICE_PHP", "repeats the column price_php"),
    ],
)
def test_invalid_header_error_includes_file_and_column(
    spark, tmp_path, header, complaint
):
    with pytest.raises(ValueError, match=f"bad.csv {complaint}"):
        import_csv(
            spark, write_files(tmp_path, {"good.csv": HEADER, "bad.csv": header})
        )


def test_import_csv_raises_on_type_mismatch(spark, tmp_path):
    with pytest.raises(
        PySparkException, match="a.csv has 'forty' in the double column price_php"
    ):
        import_csv(
            spark,
            write_files(
                tmp_path, {"a.csv": f"{HEADER}\n{RECORD.replace('40', 'forty', 1)}"}
            ),
        ).collect()
