"""End-to-end CLI tests, from importing synthetic CSV downloads to saving study results."""

from __future__ import annotations

import os
from datetime import date, timedelta

import pytest

from quotemill.__main__ import main
from quotemill.jobs import discover_jobs
from quotemill.plans.prices import load_prices
from quotemill.sources.tables import read_closes
from tests.compare import to_sorted_pandas


def test_list_prints_every_job_with_full_sentence_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == sorted(discover_jobs())
    assert [line for line in lines if not line.endswith(".")] == []


def test_imports_downloads_and_builds_feature_table(spark, tmp_path):
    downloads_dir, data_dir, output_dir = (
        tmp_path / name for name in ("downloads", "data", "result")
    )
    downloads_dir.mkdir()
    lines = "".join(
        f"{date(2020, 1, 1) + timedelta(day)},{day + 1},0\n" for day in range(210)
    )
    (downloads_dir / "^A B+=X.csv").write_text(
        f"Price,Close,Volume\nTicker,X,X\nDate,,\n{lines}"
    )
    (downloads_dir / "OTHER.csv").write_text(f"Date,Close,Volume\n{lines}")
    (downloads_dir / "^A B+=X__fix.csv").write_text(
        "Date,Close\n2020-07-18,0.5\n2020-07-19,null\n"
    )
    os.utime(downloads_dir / "^A B+=X.csv", (0, 0))

    main(["import", str(downloads_dir), str(data_dir)])
    scope_args = ["--symbols", "^A B+=X", "--end", "2020-07-22"]
    main(
        [
            "run",
            "prepare_features",
            str(data_dir),
            *scope_args,
            "--save",
            str(output_dir),
        ]
    )
    assert to_sorted_pandas(spark.read.parquet(str(output_dir))).close_px.tolist() == [
        0.5,
        201,
        202,
    ]

    (downloads_dir / "OTHER__new.csv").write_text(
        "Date,Close\n2020-01-01,7\n2021-01-01,8\n"
    )
    main(["import", str(downloads_dir), str(data_dir)])
    assert read_closes(spark, str(data_dir)).count() == 2 * 210 + 2
    closes = to_sorted_pandas(
        load_prices(spark, str(data_dir)).where("symbol = 'OTHER'")
    ).close_px
    assert closes.tolist() == [7, *range(2, 211), 8]


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["tick_rsi", "anywhere", "--symbols", "A"], "does not take --symbols"),
        (
            ["regime_study", "anywhere", "--min-support", "0.1"],
            "does not take --min-support",
        ),
        (["tick_rsi", "nowhere"], "ticks.parquet"),
    ],
)
def test_invalid_arguments_exit_with_error_message(spark, arguments, message):
    with pytest.raises(SystemExit, match=message):
        main(["run", *arguments])
