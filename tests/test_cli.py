"""End-to-end CLI tests, from a CSV export to price predictions."""

import json
import shlex

import pytest

from nightrate.cli import main
from nightrate.jobs.index import discover_jobs
from tests.support import market
from tests.support.awkward import to_csv_text
from tests.support.by_hand import is_clean
from tests.support.tables import listing

pytestmark = pytest.mark.usefixtures("spark")


def nightrate(arguments: str) -> int:
    return main(shlex.split(arguments))


def write(path, text):
    path.write_text(text)
    return path


@pytest.fixture
def export(tmp_path):
    return write(tmp_path / "export.csv", to_csv_text(market.listings()))


def test_train_promote_and_predict(spark, export, tmp_path, work_dir, capsys):
    work_dir_arg = f"--work-dir {work_dir}"
    config = write(tmp_path / "city.toml", 'model_name = "city"')
    rf_config = write(tmp_path / "forest.json", '{"n_estimators": 6, "max_depth": 9}')
    settings = f"--config {config} --rf-config {rf_config} --set forest.max_depth=5"
    assert nightrate(f"run {work_dir_arg} --source {export} {settings}") == 0
    assert "models:/city/1" in capsys.readouterr().out
    gate_stage_cmd = (
        f"run {work_dir_arg} --config {config} --steps test_regression_model"
    )
    assert nightrate(f"{gate_stage_cmd} --set gate.max_mae=0.01") == 1

    assert nightrate(f"promote {work_dir_arg} city 1 Production --alias champion") == 0
    clean_csv = write(
        tmp_path / "clean.csv", to_csv_text(filter(is_clean, market.listings()))
    )
    capsys.readouterr()
    assert (
        nightrate(
            f"gate {work_dir_arg} --model models:/city/Production --data {clean_csv}"
        )
        == 0
    )
    assert json.loads(capsys.readouterr().out)["verdict"] == "passed"
    renamed_csv = write(
        tmp_path / "renamed.csv", clean_csv.read_text().replace(",price,", ",rate,", 1)
    )
    gate_cmd = f"gate {work_dir_arg} --model models:/city/1 --data {renamed_csv}"
    assert (nightrate(f"{gate_cmd} --target rate"), nightrate(gate_cmd)) == (0, 2)

    output = tmp_path / "estimates"
    champion_args = f"{work_dir_arg} --model models:/city@champion"
    assert nightrate(f"predict {champion_args} --data {export} --output {output}") == 0
    predictions_df = spark.read.csv(str(output), header=True).dropna()
    assert predictions_df.count() == len(market.listings())

    assert (
        nightrate(f"export {work_dir_arg} clean:v0 --output {tmp_path}/exported") == 0
    )
    assert nightrate(f"check --data {tmp_path}/exported --baseline {export}") == 0


def test_check_exit_codes(export, tmp_path):
    clean_csv = write(
        tmp_path / "clean.csv", to_csv_text(filter(is_clean, market.listings()))
    )
    assert nightrate(f"check --data {clean_csv} --baseline {export}") == 0
    assert nightrate(f"check --data {export} --baseline {export}") == 1
    assert nightrate(f"check --data {tmp_path}/absent.csv --baseline {export}") == 2


@pytest.mark.parametrize(
    ("prices", "returned", "exit_code"),
    [
        ([50.0, 200.0], '{"predictions": [[55], [190]]}', 0),
        ([50.0, 200.0], "predictions\n190\n55\n", 1),
        (None, "predictions\n55\n190\n", 2),
        ([50.0, 200.0], None, 3),
        ([50.0, 200.0], "low,high\n1,2\n3,4\n", 4),
    ],
)
def test_gate_file_exit_codes(tmp_path, prices, returned, exit_code):
    data_path = tmp_path / "test.csv"
    predictions_path = tmp_path / "returned"
    if prices:
        write(data_path, to_csv_text(listing(1, price=price) for price in prices))
    if returned:
        write(predictions_path, returned)
    assert (
        nightrate(f"gate-file --data {data_path} --predictions {predictions_path}")
        == exit_code
    )


def test_job_accepts_settings_and_job_options(spark, market_data, tmp_path):
    output = tmp_path / "split"
    options = "--option val_size=7 --set cleaning.min_price=200"
    job_cmd = f"job fixed_count_split --data-dir {market_data}"
    assert nightrate(f"{job_cmd} {options} --output {output}") == 0
    n_clean = sum(is_clean(row, min_price=200) for row in market.listings())
    split_counts = dict(
        spark.read.parquet(str(output)).groupBy("side").count().collect()
    )
    assert split_counts == {"val": 7, "train": n_clean - 7}


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        ("no_such_job", "there is no job"),
        ("category_counts --set n_terms=3", "doesn't take settings"),
        ("basic_cleaning --set cleaning.min_prize=3", "unknown setting"),
    ],
)
def test_invalid_job_arguments_print_error(market_data, capsys, arguments, complaint):
    assert nightrate(f"job {arguments} --data-dir {market_data}") == 2
    assert complaint in capsys.readouterr().err


def test_lists_all_jobs_with_descriptions(capsys):
    assert nightrate("jobs") == 0
    listed_jobs = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert listed_jobs.keys() == discover_jobs().keys()
