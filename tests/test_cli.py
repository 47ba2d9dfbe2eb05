"""End-to-end CLI tests, from CSV exports to reports."""

from __future__ import annotations

import pytest

from tests.support import make_export_csv, make_customer_overrides
from tillhouse.cli import main


@pytest.fixture
def exports(tmp_path):
    path = tmp_path / "purchases.csv"
    path.write_text(
        make_export_csv(*make_customer_overrides(), {"promo_code_used": "Y"})
    )
    return str(path)


@pytest.fixture
def result_of(spark, tmp_path_factory):
    def run_cli(*args):
        output_path = str(tmp_path_factory.mktemp("result") / "rows")
        assert main([*args, "--output", output_path]) == 0
        return spark.read.parquet(output_path)

    return run_cli


def test_invalid_data_prints_error_and_exits_with_status_1(warehouse, exports, capsys):
    assert main(["run", warehouse.root, exports, "--strict"]) == 1
    assert "1 for promo_code_used" in capsys.readouterr().err
    assert main(["validate", warehouse.root]) == 1
    assert "lacks the tables transactions, dim_customer" in capsys.readouterr().err


def test_help_lists_queries_with_descriptions(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    assert "Give total revenue" in capsys.readouterr().out
