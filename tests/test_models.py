"""Evaluate the models on held-out data."""

import math
import random
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel

from crewledger.operators import models
from crewledger.sources.schemas import LENGTH_COLUMNS
from crewledger.sources.versions import get_latest_version
from tests.sample_books import JOB_TYPES, read_rows, write_ledger_tables


@pytest.fixture(scope="module")
def planted_dir(tmp_path_factory):
    """Write a synthetic ledger with a known signal for each model, plus some nulls and outliers."""
    rng = random.Random(0)
    # Comment and material mix for each job type.
    type_profiles = {
        1: ("новый магазин", [3, 5, 2, 0, 0]),
        3: ("swap a camera", [1, 0, 0, 0, 0]),
        4: ("noisy recorder", [0, 0, 1, 0, 1]),
        5: ("dig a trench", [1, 0, 0, 4, 0]),
    }
    # Demand has a steady upward trend, with no jobs on weekends.
    days = [
        date(2021, 10, 1) + timedelta(i) for i in range(273) for _ in range(1 + i // 50)
    ]
    schedule = [
        (day, type_id) for day in days if day.weekday() < 5 for type_id in type_profiles
    ]

    jobs = []
    for i, (day, type_id) in enumerate(schedule):
        (comment, mix), metres, town = (
            type_profiles[type_id],
            rng.randrange(20, 100),
            rng.choice("AB"),
        )
        job = {
            "id": i,
            "job_id": i,
            "job_date": day,
            "type_id": type_id,
            "job_comment": comment,
        }
        job |= {
            name: ratio * metres + rng.randrange(2)
            for name, ratio in zip(LENGTH_COLUMNS, mix)
        }
        job |= {"address": f"{town}, Main row, {i}", "camera": rng.randrange(10)}
        job["is_paid"] = rng.random() < (0.95 if town == "A" else 0.35)
        job["job_cost"] = Decimal(
            200 * metres + 900 * job["camera"] + rng.randrange(2000)
        )
        if i % 9 == 0:
            null_column = rng.choice(
                ["job_date", "address", "job_comment", "is_paid", "job_cost", "av"]
            )
            job[null_column] = None
        if i % 301 == 0:
            job["utp"] = rng.choice([32767, -5])
        jobs.append(job)

    requests = [
        {
            **job,
            "request_id": job["id"],
            "type_name": JOB_TYPES[job["type_id"] - 1]["type_name"],
        }
        for job in jobs[::5]
    ]
    requests.append({"request_id": -1, "job_comment": "unheard of", "camera": -(2**31)})
    # Jobs that are also sent as requests get no materials, which keeps them out of training.
    materials = [job for job in jobs if job["id"] % 5]
    tables = {
        "jobs": jobs,
        "expendables": materials,
        "costs": jobs,
        "job_requests": requests,
    }
    return write_ledger_tables(
        tmp_path_factory.mktemp("planted"), job_types=JOB_TYPES, **tables
    )


@pytest.fixture(params=["realistic", "planted"])
def folder(request, data_dir, planted_dir):
    return planted_dir if request.param == "planted" else str(data_dir / "sf0.1")


def test_predicted_costs_beat_median_baseline(spark, folder, tmp_path):
    predictions = models.predict_manual_costs(spark, folder, str(tmp_path)).toPandas()
    version = get_latest_version(spark, str(tmp_path))

    cost = predictions.job_cost.astype(float)
    is_test = predictions.split_name == "test"
    mae = (cost - predictions.predicted_cost)[is_test].abs().mean()
    baseline_mae = (
        (cost - cost[predictions.split_name == "train"].median())[is_test].abs().mean()
    )
    assert is_test.sum() >= 100 and mae <= 0.45 * baseline_mae
    assert read_rows(version, "figures")[0]["mean_error"] == pytest.approx(mae)
    assert PipelineModel.load(f"{version}/model").stages[-2].numFeatures == 7


def test_risk_ranks_unpaid_jobs_and_is_calibrated(spark, folder, tmp_path):
    predictions = models.predict_unpaid_jobs(spark, folder, str(tmp_path)).toPandas()
    metrics = read_rows(get_latest_version(spark, str(tmp_path)), "figures")[0]

    test_set = predictions[predictions.split_name == "test"]
    unpaid = test_set.unpaid.astype(bool)
    auc = (test_set.risk.rank()[unpaid].mean() - (unpaid.sum() + 1) / 2) / (
        ~unpaid
    ).sum()
    assert auc >= 0.72
    assert abs(test_set.risk.mean() - unpaid.mean()) <= 0.05
    assert metrics["area_under_roc"] == pytest.approx(auc, abs=0.01)


def test_suggested_types_beat_majority_class_baseline(spark, folder, tmp_path):
    predictions = models.suggest_job_type(spark, folder, str(tmp_path)).toPandas()
    version = get_latest_version(spark, str(tmp_path))

    labeled = predictions.dropna(subset="stated_type_id")
    accuracy = (labeled.stated_type_id == labeled.suggested_type_id).mean()
    assert accuracy >= labeled.stated_type_id.value_counts(normalize=True).max() + 0.4
    assert read_rows(version, "figures")[0]["accuracy"] == pytest.approx(accuracy)

    requests_df = spark.read.parquet(f"{folder}/job_requests.parquet")
    saved_model = PipelineModel.load(f"{version}/model")
    rescored = saved_model.transform(
        requests_df.select("request_id", models.type_features())
    )
    rescored = {
        i: int(type_id)
        for i, type_id in rescored.select("request_id", "suggestion").collect()
    }
    assert rescored == dict(zip(predictions.request_id, predictions.suggested_type_id))


def test_forecast_beats_daily_mean_baseline(spark, folder, tmp_path):
    forecast = models.forecast_daily_jobs(spark, folder, str(tmp_path)).toPandas()
    metrics = read_rows(get_latest_version(spark, str(tmp_path)), "figures")[0]

    jobs = pd.DataFrame(read_rows(folder, "jobs")).dropna(subset="job_date")
    history = jobs[jobs.job_date < date(2022, 4, 1)]
    daily_mean = (
        history.type_id.value_counts()
        / (date(2022, 4, 1) - history.job_date.min()).days
    )
    mae = (forecast.actual_jobs - forecast.forecast_jobs).abs().mean()
    baseline_mae = (
        (forecast.actual_jobs - forecast.type_id.map(daily_mean)).abs().mean()
    )
    assert len(forecast) == 91 * len(daily_mean) and forecast.actual_jobs.sum() == len(
        jobs
    ) - len(history)
    assert mae <= 0.4 * baseline_mae
    assert metrics == pytest.approx(
        {"mean_error": mae, "baseline_mean_error": baseline_mae}
    )


def test_kit_centroids_are_means_of_assigned_profiles(spark, folder, tmp_path):
    assignments = models.cluster_material_profiles(
        spark, folder, str(tmp_path)
    ).toPandas()
    kits = read_rows(get_latest_version(spark, str(tmp_path)), "kits")

    lengths = pd.DataFrame(read_rows(folder, "expendables")).set_index("job_id")[
        LENGTH_COLUMNS
    ]
    lengths = lengths[(lengths >= 0).all(axis=1) & (lengths.sum(axis=1) > 0)]
    assert sorted(assignments.job_id) == sorted(lengths.index)
    profiles = lengths.div(lengths.sum(axis=1), axis=0).loc[assignments.job_id]
    offsets = profiles - profiles.groupby(assignments.kit.values).transform("mean")
    assert assignments.distance.values == pytest.approx(
        np.linalg.norm(offsets, axis=1), abs=1e-9
    )
    assert {
        kit["kit"]: kit["jobs"] for kit in kits
    } == assignments.kit.value_counts().to_dict()
    assert set(assignments.kit) <= {0, 1, 2, 3}
    assert (assignments.distance**2).sum() <= 0.1 * (
        (profiles - profiles.mean()) ** 2
    ).values.sum()


def test_held_out_labels_do_not_leak_into_training(spark, messy, messy_dir, tmp_path):
    dated_jobs = [job for job in messy["jobs"] if job["job_date"]]
    held_out_ids = {job["id"] for job in dated_jobs if job["job_date"].day >= 25}
    altered_tables = {
        "jobs": [
            {**j, "is_paid": False} if j["id"] in held_out_ids else j
            for j in messy["jobs"]
        ],
        "costs": [
            {**cost, "job_cost": Decimal(1)} if cost["job_id"] in held_out_ids else cost
            for cost in messy["costs"]
        ],
    }
    altered_dir = write_ledger_tables(tmp_path, **{**messy, **altered_tables})

    for job in (models.predict_manual_costs, models.predict_unpaid_jobs):
        before = {row[0]: row[-1] for row in job(spark, messy_dir).collect()}
        after = {row[0]: row[-1] for row in job(spark, altered_dir).collect()}
        assert after == pytest.approx(before)
        assert all(math.isfinite(value) and value >= 0 for value in before.values())


def test_models_handle_single_job_with_extreme_values(spark, messy, tmp_path):
    input_dir = write_ledger_tables(
        tmp_path,
        job_types=JOB_TYPES,
        jobs=[{"id": 1, "type_id": 5, "job_date": date(2022, 3, 1), "is_paid": True}],
        expendables=[{"id": 1, "job_id": 1, **dict.fromkeys(LENGTH_COLUMNS, 32767)}],
        costs=[{"id": 1, "job_id": 1, "job_cost": Decimal(-5)}],
        job_requests=messy["job_requests"],
    )

    assert models.predict_manual_costs(spark, input_dir).first().predicted_cost == 0
    assert 0 < models.predict_unpaid_jobs(spark, input_dir).first().risk < 0.5
    assert {row[-1] for row in models.suggest_job_type(spark, input_dir).collect()} == {
        5
    }
    assert models.cluster_material_profiles(spark, input_dir).collect() == [
        (1, 5 * 32767, 0, 0.0)
    ]
    forecast = [
        row.forecast_jobs
        for row in models.forecast_daily_jobs(spark, input_dir).collect()
    ]
    assert len(forecast) == 91 and all(0 <= job_count <= 1 for job_count in forecast)


def test_cost_model_learns_rare_costly_material_and_scores_raw_rows_after_reload(
    spark, tmp_path
):
    rng = random.Random(1)
    jobs = []
    for i in range(3000):
        job = {
            "id": i,
            "job_id": i,
            "type_id": 5,
            "job_date": date(2021, 1, 1 + i % 31),
        }
        job |= {
            "utp": rng.randrange(100),
            "av": rng.randrange(50, 100) if i % 143 == 0 else 0,
        }
        jobs.append(job | {"job_cost": 500 + 10 * job["utp"] + 20_000 * job["av"]})
    input_dir = write_ledger_tables(
        tmp_path / "in", jobs=jobs, expendables=jobs, costs=jobs
    )

    rows = models.predict_manual_costs(spark, input_dir, str(tmp_path)).collect()

    assert all(
        row.predicted_cost == pytest.approx(float(row.job_cost), rel=0.01)
        for row in rows
    )
    schema = ", ".join(
        f"{name} int" for name in [*LENGTH_COLUMNS, "camera", "crew_size"]
    )
    raw_df = spark.createDataFrame([(50, None, -3, None, None, None, None)], schema)
    saved_model = PipelineModel.load(
        f"{get_latest_version(spark, str(tmp_path))}/model"
    )
    assert saved_model.transform(raw_df).first().predicted_cost == pytest.approx(
        1000, rel=0.01
    )


def test_clustering_separates_similar_profiles(spark, tmp_path):
    uniform = dict.fromkeys(LENGTH_COLUMNS, 1000)
    rows = [
        {"id": i, "job_id": i, **uniform, LENGTH_COLUMNS[i % 4]: 1003}
        for i in range(200)
    ]

    input_dir = write_ledger_tables(tmp_path, expendables=rows)
    assignments = models.cluster_material_profiles(spark, input_dir).collect()

    assert (
        len({(row.job_id % 4, row.kit) for row in assignments})
        == len({row.kit for row in assignments})
        == 4
    )


def test_forecast_uses_old_history_and_tolerates_mistyped_year(spark, tmp_path):
    def compute_mean_forecast(name, days):
        jobs = [{"id": i, "type_id": 1, "job_date": day} for i, day in enumerate(days)]
        forecast_df = models.forecast_daily_jobs(
            spark, write_ledger_tables(tmp_path / name, jobs=jobs)
        )
        return np.mean([row.forecast_jobs for row in forecast_df.collect()])

    days = [date(2022, 3, 31) - timedelta(days_ago) for days_ago in range(4 * 365)]

    assert compute_mean_forecast(
        "mistyped", [*days * 3, date(202, 5, 1)]
    ) == pytest.approx(3, rel=0.02)
    assert compute_mean_forecast("once busier", days * 3 + days[3 * 365 :] * 6) < 2.8


def test_metrics_are_published_with_insufficient_training_data(spark, tmp_path):
    paid_jobs = [
        dict(id=day, type_id=5, job_date=date(2021, 1, day), is_paid=True)
        for day in (1, 30)
    ]
    input_dir = write_ledger_tables(tmp_path / "in", jobs=paid_jobs)

    for job in (
        models.predict_manual_costs,
        models.predict_unpaid_jobs,
        models.suggest_job_type,
    ):
        job(spark, input_dir, str(tmp_path / job.__name__))

        assert (
            len(
                read_rows(
                    get_latest_version(spark, str(tmp_path / job.__name__)), "figures"
                )
            )
            == 1
        )
