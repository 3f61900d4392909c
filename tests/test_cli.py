import re
from dataclasses import replace
from pathlib import Path

import pytest

from modelyard import cli
from modelyard.plans.passengers import passenger_csv_export
from tests.support.tables import read_output_rows

README = Path(__file__).parents[1].joinpath("README.md").read_text(encoding="utf-8")


def test_cli_runs_job(spark, awkward_dir, out_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    cli.main(
        [
            "death_rate_by_sex",
            awkward_dir,
            "--out",
            out_dir,
            "--result",
            f"{tmp_path}/result",
        ]
    )
    for report in (
        read_output_rows(out_dir, "report"),
        read_output_rows(tmp_path, "result"),
    ):
        formatted_rates = {row["sex_label"]: row["death_text"] for row in report}
        assert formatted_rates == {"Nam": "60.00%", "Nữ": None}


def test_readme_operators_example_runs(spark, tiny_dir, out_dir, capsys):
    passenger_csv_export(spark, tiny_dir, out_dir)
    (example,) = (
        code for code in re.findall(r"(?s)```python(.*?)```", README) if "csv" in code
    )
    exec(example, {"spark": spark, "path": f"{out_dir}/passengers_csv"})
    assert "weighted avg" in capsys.readouterr().out


def test_help_and_readme_list_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    for text in (capsys.readouterr().out, README):
        assert set(cli.discover_jobs()) <= set(re.findall(r"\w+", text))


def test_cli_parses_image_formats():
    argv = [
        "convert_images_to_png",
        "data",
        "--out",
        "o",
        "--pictures",
        "png",
        "tiff",
        "--format",
        "csv",
    ]
    options = cli.build_parser(cli.discover_jobs()).parse_args(argv)
    assert cli._job_arguments(options) == {"out_dir": "o", "formats": ["png", "tiff"]}
