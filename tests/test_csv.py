"""Test CSV round trips, and compare strict loading with a pure-Python reference parser."""

import ast
import csv
import re
from collections import Counter
from datetime import date
from decimal import Decimal
from fractions import Fraction
from itertools import product

import pytest
from pyspark.sql.types import ArrayType, DateType, DecimalType, IntegerType, LongType

from pricefall import Star, catalog
from pricefall.plans import queries
from pricefall.plans.csv_loads import LedgerArchive
from pricefall.reports.queries import dataset_profile
from pricefall.session import configured
from pricefall.sources import files, schemas
from pricefall.sources.csv_lines import parse_lines, read_lines, normalize_table_lines
from pricefall.sources.csv_tables import read_csv, write_csv
from pricefall.sources.schemas import DATE, INT, RATE, TEXT, columns
from tests.support.compare import assert_same_table, run_sql
from tests.support.example import DIMENSIONS
from tests.support.faults import stopping_at
from tests.support.tables import (
    create_arrow_table,
    list_data_files,
    create_dataframe,
    collect_as_map,
    read_rows,
    sale,
    write_data_dir,
)

# Characters that CSV tools are known to mangle.
EDGE_CASE_CHARS = ['"', ",", " ", "\t", "\n", "\r", "\\", "#", "'", "é", "👓", " ", "a"]


def parse_line_strict(line, schema, required):
    """Parse a CSV line into typed values keyed by column name, or return None if it is invalid."""
    try:
        fields = next(csv.reader([line], strict=True))
        field_patterns = (
            re.escape('"{}"'.format(field.replace('"', '""')))
            + ("" if '"' in field else f"|{re.escape(field)}")
            for field in fields
        )
        if not re.fullmatch(
            ",".join(f"(?:{pattern})" for pattern in field_patterns), line
        ):
            return None
        values = {
            column.name: parse_value(text, column.dataType)
            for column, text in zip(schema, fields, strict=True)
        }
    except (csv.Error, ValueError):
        return None
    return values if all(values[name] is not None for name in required) else None


def parse_value(text, data_type):
    if text == "":
        return None
    if isinstance(data_type, DateType):
        is_valid = date.fromisoformat(text).isoformat() == text
        value = date.fromisoformat(text)
    elif isinstance(data_type, IntegerType | LongType):
        limit = 2**31 if isinstance(data_type, IntegerType) else 2**63
        value = int(text)
        is_valid = re.fullmatch("-?[0-9]+", text) and -limit <= value < limit
    elif isinstance(data_type, DecimalType):
        value = float(text)
        unscaled = Fraction(text) * 10**data_type.scale
        is_valid = (
            re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text)
            and unscaled.denominator == 1
            and abs(unscaled) < 10**data_type.precision
        )
    elif isinstance(data_type, ArrayType):
        return (
            "|".join(ast.literal_eval(text))
            if text.startswith("[") and "None" not in text
            else None
        )
    else:
        return text
    if not is_valid:
        raise ValueError(text)
    return value


def read_record_lines(data_dir, table, schema):
    return [
        row
        for row in read_rows(data_dir, table)
        if row["line_text"] not in ("", ",".join(schema.names))
    ]


def test_ledger_load_matches_reference_parser(spark, data_dir):
    expected = Counter()
    for line in read_record_lines(
        data_dir, schemas.LEDGER_CSV_LINES, schemas.SALE_SCHEMA
    ):
        values = parse_line_strict(
            line["line_text"],
            schemas.SALE_SCHEMA,
            ["transaction_id", "transaction_date"],
        )
        parse_result = (
            (True, None, *values.values())
            if values
            else (False, line["line_text"], *[None] * len(schemas.SALE_SCHEMA))
        )
        expected[(line["file_name"], *parse_result)] += 1
    assert (
        Counter(map(tuple, queries.load_fact_csv(spark, data_dir).collect()))
        == expected
    )


def test_dimension_load_matches_reference_parser(spark, data_dir, tmp_path):
    expected, promotions_in_file_order = Counter(), []
    for table in schemas.DIMENSIONS:
        schema = table.pick(*(name for name in table.columns if name != "priority"))
        amount_column = next(
            field.name for field in schema if isinstance(field.dataType, DecimalType)
        )
        output_columns = (
            schema.names[0],
            amount_column,
            "start_date",
            "end_date",
            "eligible_families",
        )
        lines = read_record_lines(data_dir, schemas.DIMENSION_CSV_LINES, schema)
        for _, text in sorted(
            (row["line_id"], row["line_text"])
            for row in lines
            if table.name in row["file_name"]
        ):
            values = parse_line_strict(text, schema, schema.names[:1])
            parse_result = (
                (True, None, *map(values.get, output_columns))
                if values
                else (False, text, *[None] * len(output_columns))
            )
            expected[(f"{table.name}.csv", *parse_result)] += 1
            if values and table is schemas.PROMOTIONS:
                promotions_in_file_order.append(values["promo_id"])
    assert (
        Counter(
            map(
                tuple,
                queries.load_dimension_csv(spark, data_dir, str(tmp_path)).collect(),
            )
        )
        == expected
    )
    promotions_df = Star.from_parquet(spark, str(tmp_path)).promotions
    assert collect_as_map(promotions_df, "priority", "promo_id") == dict(
        enumerate(promotions_in_file_order, 1)
    )


def test_rejected_lines_include_rejection_reason(spark):
    # Synthetic test data with intentionally malformed lines.
    expected_reasons = {
        'K,"2024-02-29","-0",099999999.99990': None,
        'K,"open,,1,1': "bad quoting",
        'K"K,,1,1': "bad quoting",
        "K,,1": "wrong field count",
        "K,,1,1" + ",x" * 20_000: "wrong field count",
        '"",,1,1': "bad key",
        "K,2025-02-29,1,1": "bad day",
        "K,,2147483648,1": "bad count",
        "K,,1.0,1": "bad count",
        "K,,1,1.00001": "bad price",
        "K,,1,100000000": "bad price",
    }
    lines_df = create_dataframe(
        spark,
        schemas.LEDGER_CSV_LINES,
        [(1, "f", text) for text in [*expected_reasons, "", "key,day,count,price"]],
    )
    parsed_df = parse_lines(
        lines_df, columns(key=TEXT, day=DATE, count=INT, price=RATE), required=("key",)
    )
    assert collect_as_map(parsed_df, "line_text", "reason") == expected_reasons


def test_parse_lines_preserves_special_characters(spark):
    texts = [
        "".join(chars)
        for length in (1, 2, 3)
        for chars in product(EDGE_CASE_CHARS, repeat=length)
    ]
    encoded_to_text = {'"{}"'.format(text.replace('"', '""')): text for text in texts}
    encoded_to_text |= {text: text for text in texts if not set(text) & set('",\r\n')}
    lines_df = create_dataframe(
        spark,
        schemas.LEDGER_CSV_LINES,
        [(1, field, f"{field},{field}") for field in encoded_to_text],
    )
    parsed_df = parse_lines(lines_df, columns(first=TEXT, last=TEXT), required=())
    assert collect_as_map(parsed_df, "file_name", "first") == encoded_to_text
    assert collect_as_map(parsed_df, "file_name", "last") == encoded_to_text


def test_csv_round_trip_preserves_strings_and_arrays(spark, tmp_path):
    texts = [
        "".join(chars)
        for length in (1, 2, 3)
        for chars in product(EDGE_CASE_CHARS, repeat=length)
    ]
    records = [(text, text, [text, None, ""]) for text in texts] + [
        ("empty", "", []),
        ("missing", None, None),
    ]
    promotions_df = create_dataframe(spark, schemas.PROMOTIONS, records)
    write_csv(promotions_df, str(tmp_path))
    assert_same_table(
        read_csv(spark, str(tmp_path), promotions_df.schema).toArrow(),
        promotions_df.toArrow(),
    )


def test_read_csv_rejects_mismatched_header(spark, tmp_path):
    (tmp_path / "swapped.csv").write_text("last,first\na,b\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(spark, str(tmp_path), columns(first=TEXT, last=TEXT)).collect()


def test_star_export_matches_source_and_overwrites_previous_export(
    spark, data_dir, awkward_dir, tmp_path
):
    queries.export_star_csv(spark, awkward_dir, str(tmp_path))
    control_totals = queries.export_star_csv(spark, data_dir, str(tmp_path)).collect()
    source = Star.from_parquet(spark, data_dir)
    exported = Star.from_csv(spark, str(tmp_path))
    expected = []
    for table in schemas.STAR_TABLES:
        source_table = source.read(table).toArrow()
        assert_same_table(exported.read(table).toArrow(), source_table)
        for field in table.schema:
            non_empty_values = [
                value
                for value in source_table[field.name].to_pylist()
                if value not in (None, "")
            ]
            char_count = (
                sum(map(len, non_empty_values)) if field.dataType == TEXT else None
            )
            total = (
                float(sum(non_empty_values))
                if isinstance(field.dataType, IntegerType | LongType | DecimalType)
                else None
            )
            expected.append(
                (
                    table.name,
                    field.name,
                    len(source_table),
                    len(non_empty_values),
                    char_count,
                    total,
                )
            )
    assert Counter(map(tuple, control_totals)) == Counter(expected)


def test_line_ids_increase_across_file_splits(spark, tmp_path):
    lines = [str(number) * (number % 3) for number in range(2000)]
    (tmp_path / "long.csv").write_text("\n".join(lines) + "\n")
    with configured(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        rows = sorted(read_lines(spark, str(tmp_path)).collect())
    assert [row.line_text for row in rows] == lines
    assert len({row.line_id for row in rows}) == len(lines)


def test_ledger_files_load_exactly_once_after_interrupted_run(spark, tmp_path):
    def create_lines_df(*file_names):
        texts = ["T1,2022-03-14" + "," * 26, "made up to be rejected"]
        records = [(1, name, text) for name in file_names for text in texts]
        return normalize_table_lines(
            create_dataframe(spark, schemas.LEDGER_CSV_LINES, records)
        )

    archive = LedgerArchive(spark, str(tmp_path))
    archive.load(create_lines_df("a.csv"))
    with stopping_at(files, "write_note"):
        archive.load(create_lines_df("a.csv", "b.csv", "c.csv"))
    assert archive.sales().count() == 1
    archive.load(create_lines_df("a.csv", "b.csv"))
    files_before_rerun = list_data_files(tmp_path)
    archive.load(create_lines_df("b.csv", "a.csv"))
    assert list_data_files(tmp_path) == files_before_rerun
    assert archive.sales().count() == 2
    assert collect_as_map(archive.quarantine(), "file_name", "reason") == dict.fromkeys(
        ["a.csv", "b.csv"], "wrong field count"
    )


def test_import_from_directory_matches_import_from_line_tables(
    spark, sample_dir, tmp_path
):
    for table in (schemas.LEDGER_CSV_LINES, schemas.DIMENSION_CSV_LINES):
        for line in sorted(
            read_rows(sample_dir, table), key=lambda row: row["line_id"]
        ):
            with open(tmp_path / line["file_name"], "a", encoding="utf-8") as file:
                print(line["line_text"], file=file)
    profile = queries.import_csv_star(spark, sample_dir, csv_dir=str(tmp_path)).first()
    assert profile == queries.import_csv_star(spark, sample_dir).first()
    lines = read_record_lines(sample_dir, schemas.LEDGER_CSV_LINES, schemas.SALE_SCHEMA)
    sales = [
        parse_line_strict(
            line["line_text"],
            schemas.SALE_SCHEMA,
            ["transaction_id", "transaction_date"],
        )
        for line in lines
    ]
    revenues = [Decimal(str(sale["net_revenue"])) for sale in sales if sale]
    assert (profile.transactions, profile.net_revenue) == (
        len(revenues),
        float(sum(revenues)),
    )


def deliver(folder, **records):
    """Write one CSV file per table, omitting booking timestamps and priorities and formatting lists as Python literals."""
    folder.mkdir(exist_ok=True)
    for table in (table for table in schemas.STAR_TABLES if table.name in records):
        with open(
            folder / f"{table.name}.csv", "w", newline="", encoding="utf-8"
        ) as file:
            writer = csv.DictWriter(file, table.delivered.names, extrasaction="ignore")
            writer.writeheader()
            writer.writerows(create_arrow_table(table, records[table.name]).to_pylist())
    return str(folder)


def test_files_with_same_name_are_identified_by_directory_and_content(spark, tmp_path):
    def load_and_collect_ids(folder, *ids):
        csv_dir = deliver(
            tmp_path / folder, fact_transactions=[sale(number) for number in ids]
        )
        lines_df = queries.load_fact_csv(
            spark, str(tmp_path), str(tmp_path / "archive"), csv_dir
        )
        return sorted(int(row.transaction_id) for row in lines_df.collect())

    assert load_and_collect_ids("january", 1, 2) == [1, 2]
    assert load_and_collect_ids("february", 3, 4) == [1, 2, 3, 4]
    assert load_and_collect_ids("copy of january", 1, 2) == [1, 2, 3, 4]
    assert load_and_collect_ids("february", 3, 5) == [1, 2, 3, 5]


def test_star_round_trip_preserves_data_and_overwrites_previous_export(
    spark, sample_dir, awkward_dir, tmp_path
):
    for data_dir in (awkward_dir, sample_dir):
        queries.export_star_csv(spark, data_dir, str(tmp_path / "csv"))
        profile_df = queries.import_csv_star(
            spark, data_dir, str(tmp_path / "star"), str(tmp_path / "csv")
        )
    assert profile_df.first() == dataset_profile(spark, sample_dir).first()
    source = Star.from_parquet(spark, sample_dir)
    imported = Star.from_parquet(spark, str(tmp_path / "star"))
    for table in schemas.STAR_TABLES:
        assert_same_table(
            imported.read(table).select(table.columns).toArrow(),
            source.read(table).toArrow(),
        )


def test_reports_read_source_csv_layout(spark, tmp_path):
    csv_dir = deliver(
        tmp_path / "csv", fact_transactions=[sale(1), sale(2)], **DIMENSIONS
    )
    assert collect_as_map(
        Star.from_csv(spark, csv_dir).promotions, "priority", "promo_id"
    ) == {n: f"M{n}" for n in (1, 2, 3, 4)}
    reports_df = queries.export_summary_reports(spark, str(tmp_path), csv_dir=csv_dir)
    assert (
        collect_as_map(reports_df, "report", "net_revenue")["pricing_recommendations"]
        == 162
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.import_csv_star,
        queries.export_summary_reports,
        queries.report_csv_archive,
    ],
)
def test_missing_table_error_includes_file_name(spark, tmp_path, query):
    incomplete_dimensions = {
        name: rows for name, rows in DIMENSIONS.items() if name != "dim_products"
    }
    with pytest.raises(FileNotFoundError, match="dim_products.csv"):
        query(
            spark,
            str(tmp_path),
            csv_dir=deliver(
                tmp_path / "csv", fact_transactions=[sale(1)], **incomplete_dimensions
            ),
        )


def test_reports_from_malformed_files_use_only_valid_records(spark, data_dir, tmp_path):
    def read_valid_records(lines_table, table, required):
        lines = sorted(
            read_record_lines(data_dir, lines_table, table.delivered),
            key=lambda line: line["line_id"],
        )
        matching_lines = (
            line
            for line in lines
            if table is schemas.LEDGER or line["file_name"] == f"{table.name}.csv"
        )
        return [
            *filter(
                None,
                (
                    parse_line_strict(line["line_text"], table.delivered, required)
                    for line in matching_lines
                ),
            )
        ]

    records = {
        "fact_transactions": read_valid_records(
            schemas.LEDGER_CSV_LINES, schemas.LEDGER, schemas.SALE_SCHEMA.names[:2]
        )
    }
    for table in (schemas.PRODUCTS, schemas.PROMOTIONS, schemas.COMPETITORS):
        rows = read_valid_records(schemas.DIMENSION_CSV_LINES, table, table.columns[:1])
        first_row_by_key = {
            row[table.columns[0]]: row | {"eligible_families": None}
            for row in reversed(rows)
        }
        records[table.name] = (
            rows if table is schemas.COMPETITORS else list(first_row_by_key.values())
        )
    valid_dir = write_data_dir(tmp_path / "sound", **records)

    reports_df = queries.report_csv_archive(spark, data_dir, str(tmp_path))
    for report, query_name, metric in [
        ("quarterly_kpi_summary", "quarterly_summary", "rebate_pct_rev"),
        ("monthly_trend", "monthly_trend", "asp"),
        ("product_family_analysis", "family_summary", "competitor_avg"),
        ("distributor_scorecard", "distributor_scorecard", "revenue_share"),
        ("pricing_recommendations", "price_opportunities", "gap_pct"),
        ("promotion_roi", "promotion_summary", "net_roi"),
    ]:
        expected = run_sql(
            catalog.get_reference_sql(catalog.queries()[query_name]), valid_dir
        )
        actual = (
            reports_df.where(f"report = '{report}'")
            .withColumnRenamed("value", metric)
            .toArrow()
        )
        common_columns = [
            column for column in actual.column_names if column in expected.column_names
        ]
        assert_same_table(
            actual.select(common_columns), expected.select(common_columns)
        )
    assert (
        spark.read.parquet(f"{tmp_path}/ledger/outcome=rejected")
        .where("reason IS NOT NULL")
        .count()
        > 0
    )
