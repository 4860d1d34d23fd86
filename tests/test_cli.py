"""CLI tests, using files with upper-case headers to match the warehouse export format."""

import pandas as pd
import pytest

from sundown import cli, plans
from tests.support import sql_frame

QUICK_RUN_ARGS = [
    "--models",
    "gb,lasso",
    "--trees",
    "2",
    "--candidates",
    "1",
    "--selection",
    "lasso",
    "--target",
    "DAYS",
]


@pytest.fixture(scope="module")
def files(tiny, tmp_path_factory):
    csv_dir = tmp_path_factory.mktemp("files")
    period_filters = {
        "training": "< 202501",
        "january": "= 202501",
        "february": "= 202502",
    }
    for name, condition in period_filters.items():
        pdf = sql_frame(
            tiny,
            f"SELECT * EXCLUDE (row_id) FROM feedback_rows WHERE prod_yr_mth {condition}",
        )
        pdf = pdf.rename(
            columns={"disco_duration": "days", "prediction": "guess"}
        ).rename(columns=str.upper)
        pdf.drop(columns=["DAYS"] if name == "february" else []).to_csv(
            csv_dir / f"{name}.csv", index=False
        )
    return csv_dir


def test_list_command_shows_every_query(capsys):
    cli.main(["list"])
    output = capsys.readouterr().out
    assert all(f"  {name} " in output for name in plans.get_all_queries())


def test_query_command_saves_result(spark, tiny, tmp_path):
    cli.main(
        [
            "query",
            "model_metrics",
            "--data",
            tiny,
            "--output",
            str(tmp_path),
            "--save",
            f"{tmp_path}/result",
        ]
    )
    assert (
        pd.read_parquet(tmp_path / "result").is_best.any()
        and (tmp_path / "model_metrics").exists()
    )
