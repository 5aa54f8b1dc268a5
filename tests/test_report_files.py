"""Report files as they lie in the store, and forecasts from saved models."""

from __future__ import annotations

import datetime as dt
import json
from pathlib import Path

import pytest

from barsmith.plans import evaluation, models
from barsmith.plans.common import table
from barsmith.session import new_run_dir
from barsmith.sources import files


def _lines(folder: str, suffix: str) -> list[Path]:
    return sorted(Path(folder.removeprefix("file:")).rglob(f"part-*{suffix}"))


def test_metric_lines_keep_their_name(spark):
    path = new_run_dir(spark, "metric-lines")
    points = spark.createDataFrame([(dt.datetime(2024, 1, 1), "rows", 1.0, {"a": "b"})], "timestamp timestamp, name string, value double, tags map<string,string>")
    files.append_metric_points(points, path)
    lines = [json.loads(line) for file in _lines(path, ".json") for line in file.read_text().splitlines()]
    assert [line["name"] for line in lines] == ["rows"]
    assert files.read_metric_points(spark, path).first().name == "rows"


def test_one_prediction_file_for_each_group(spark):
    path = new_run_dir(spark, "prediction-files")
    rows = [(t, "short", 1, dt.date(2024, 1, 1) + dt.timedelta(d), 0.1, 0.2) for t in "ABC" for d in range(200)]
    predictions = spark.createDataFrame(rows, "ticker string, horizon string, run_id long, date date, pred double, actual double").repartition(8)
    files.write_prediction_csv(predictions, path)
    assert len(_lines(path, ".csv")) == 3


def test_forecast_with_saved_models_fits_nothing(spark, data_dir, monkeypatch):
    tables = f"{data_dir}/sf0.001"
    run_dir = new_run_dir(spark, "saved-models")
    _, records = models.train_and_save(spark, models.saved_split(spark, tables, run_dir), run_dir, num_trees=3)
    monkeypatch.setattr(models, "train_and_save", None)
    saved = {horizon: path for _, horizon, _, path, _ in records}
    assert models.run_latest_forecast(spark, tables, saved).count() == models.run_forecast_comparison(spark, tables, saved).count() * 2


def _csv_files(folder: Path, *texts: str) -> str:
    for n, text in enumerate(texts):
        part = folder / f"ticker=T{n}" / "horizon=short" / "run_id=1"
        part.mkdir(parents=True)
        (part / "rows.csv").write_text(text)
    return str(folder)


def test_each_prediction_file_is_read_by_its_own_header(spark, tmp_path):
    path = _csv_files(
        tmp_path,
        "date,pred,actual\n2024-01-02,1.5,2.5\n2024-01-03,,2.5\n",
        " actual , date,pred\n2.5,2024-01-02,1.5\n",
        'note,date,actual,pred\n"a, b",2024-01-02,2.5,NaN\n',
        "date,pred,actual\n",
    )
    got = sorted((r.ticker, r.date.day, str(r.pred), r.actual) for r in files.read_prediction_csv(spark, path).collect())
    assert got == [("T0", 2, "1.5", 2.5), ("T0", 3, "None", 2.5), ("T1", 2, "1.5", 2.5), ("T2", 2, "nan", 2.5)]


@pytest.mark.parametrize("odd", ["date,pred\n2024-01-02,1.5\n", "2024-01-02,1.5,2.5\n"])
def test_one_file_without_a_required_column_fails(spark, tmp_path, odd):
    path = _csv_files(tmp_path, "date,pred,actual\n2024-01-02,1.5,2.5\n", odd)
    with pytest.raises(ValueError, match="actual"):
        files.read_prediction_csv(spark, path)


def test_json_reports_carry_the_summary_and_a_sample(spark, data_dir):
    root = f"{data_dir}/odd"
    summary = {(r.ticker, r.horizon): r for r in evaluation.run_evaluation_summary(spark, root).collect()}
    logged = {(r.ticker, r.horizon, r.date) for r in table(spark, root, "prediction_log").collect()}
    reports = evaluation.run_json_reports(spark, root).collect()
    assert {(r.ticker, r.horizon) for r in reports} == set(summary) and len(reports) == len(summary)
    for r in reports:
        own, dates = summary[r.ticker, r.horizon], [row.date for row in r["sample"]]
        assert (r.rows_total, r.rows_test, r.model and r.model.mae) == (own.rows_total, own.rows_test, own.model_mae)
        assert dates == sorted(dates) and len(dates) <= 15 and {(r.ticker, r.horizon, d) for d in dates} <= logged
    assert any(r["sample"] for r in reports)
