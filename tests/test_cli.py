"""Tests for the command-line interface."""

import pytest

from pricefall import catalog
from pricefall.cli import main
from tests.support.example import write_example
from tests.support.tables import collect_as_map


def test_help_describes_every_query(capsys):
    for arguments in ([], *([name] for name in catalog.queries())):
        with pytest.raises(SystemExit) as exc_info:
            main([*arguments, "--help"])
        assert exc_info.value.code == 0
        assert all(name in capsys.readouterr().out for name in arguments)


def test_passes_options_to_query_and_saves_result(spark, tmp_path):
    main(
        [
            "contract_renewals",
            write_example(tmp_path),
            "--as-of",
            "2025-06-30",
            "--save",
            f"{tmp_path}/out.csv",
        ]
    )
    saved_df = spark.read.csv(f"{tmp_path}/out.csv", header=True)
    assert collect_as_map(saved_df, "contract_id", "state") == {
        "C1": "Active",
        "C2": "Pending",
    }


@pytest.mark.usefixtures("spark")
def test_runs_ad_hoc_sql_on_star_schema(tmp_path, capsys):
    main(
        [
            "sql",
            write_example(tmp_path),
            "SELECT max(product_name) AS last_product FROM dim_products",
        ]
    )
    assert "Gamma Three" in capsys.readouterr().out


@pytest.mark.usefixtures("spark")
def test_save_does_not_overwrite_existing_path(tmp_path):
    with pytest.raises(SystemExit, match="exists already"):
        main(["contract_renewals", write_example(tmp_path), "--save", str(tmp_path)])
    assert (tmp_path / "dim_contracts.parquet").exists()
