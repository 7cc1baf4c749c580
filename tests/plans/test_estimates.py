"""Compare approximate aggregates with exact values and evaluate models on holdout data."""

from datetime import date, datetime
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.plans.cafes import jobs as cafe_jobs
from tallyhouse.plans.cafes.forecast import forecast_checks
from tallyhouse.plans.cafes.tables import aggregate_daily_checks
from tallyhouse.plans.delivery import duckdb_sql, logs, report_jobs, risk
from tallyhouse.sources.inputs import read_input, read_inputs
from tallyhouse.sources.warehouse import Warehouse
from tests.support import (
    assert_matches_sql,
    make_df,
    collect_sorted,
    run_sql,
    make_input_df,
)


def test_daily_audience_approximates_exact_counts_on_sample_data(spark, rough_dir):
    exact_sql = """SELECT log_date, count(*), count(DISTINCT visitor_uuid), count(DISTINCT user_id)
               FROM user_logs WHERE log_date IS NOT NULL GROUP BY 1 ORDER BY 1"""
    expected = [
        (
            day,
            n_rows,
            *(
                pytest.approx(count, rel=0.03, abs=min(count, 1))
                for count in distinct_counts
            ),
        )
        for day, n_rows, *distinct_counts in run_sql(exact_sql, rough_dir).fetchall()
    ]
    assert (
        collect_sorted(report_jobs.food_daily_visitors_approx(spark, rough_dir))
        == expected
    )


def test_daily_audience_is_within_tolerance_at_high_cardinality(spark):
    logs_df = spark.range(600_000).selectExpr(
        "DATE '2021-01-01' AS log_date",
        "string(id % 300000) AS visitor_uuid",
        "string(NULL) AS user_id",
    )
    assert collect_sorted(
        logs.estimate_daily_audience(logs_df), "visitors", "users"
    ) == [(pytest.approx(300_000, rel=0.03), 0)]


def test_payment_quantiles_are_observed_values_within_rank_tolerance(spark, samples):
    data_dir = f"{samples}/sf0.1"
    amounts_sql = f"""SELECT city_id, list(payment_sum) FROM {duckdb_sql.BOOKED_PAYMENTS} JOIN food_orders USING (order_id)
                  WHERE payment_sum IS NOT NULL GROUP BY 1"""
    amounts_by_city = dict(run_sql(amounts_sql, data_dir).fetchall())
    for row in report_jobs.food_payment_quantiles(spark, data_dir).collect():
        amounts = amounts_by_city.pop(row.city_id)
        assert (row.n_payments, row.min_payment, row.max_payment) == (
            len(amounts),
            min(amounts),
            max(amounts),
        )
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert estimate in amounts
            assert sum(amount < estimate for amount in amounts) <= (
                quantile + 0.005
            ) * len(amounts)
            assert sum(amount <= estimate for amount in amounts) >= (
                quantile - 0.005
            ) * len(amounts)
    assert not amounts_by_city


def test_risk_scores_meet_auc_threshold_on_holdout_orders(spark, samples, output_dir):
    data_dir = f"{samples}/sf0.1"
    scored_df = report_jobs.food_unpaid_risk(spark, data_dir, output_dir)
    labels_sql = """SELECT order_id, NOT EXISTS (FROM order_statuses s WHERE s.order_id = o.order_id AND status_id = 2)
                       AS unpaid
                FROM food_orders o WHERE order_dt >= DATE '2021-10-01'"""
    assert_matches_sql(scored_df.drop("risk"), labels_sql, data_dir)

    metrics = Warehouse(spark, output_dir).read("unpaid_risk_quality").first()
    unpaid_scores, paid_scores = (
        np.array(collect_sorted(scored_df.where(condition), "risk"))
        for condition in ("unpaid", "NOT unpaid")
    )
    assert metrics.roc_auc == pytest.approx(
        (unpaid_scores > paid_scores.T).mean()
        + (unpaid_scores == paid_scores.T).mean() / 2
    )
    assert metrics.roc_auc >= 0.68
    assert metrics.mean_risk == pytest.approx(metrics.unpaid_share, abs=0.02)


def test_risk_scores_are_independent_of_holdout_labels_and_partitioning(
    spark, rough_dir
):
    cutoff = date(2021, 10, 1)
    labelled_df = risk.label_orders(
        *read_inputs(spark, rough_dir, "food_orders", "order_statuses")
    )
    flipped_df = labelled_df.withColumn(
        "unpaid", F.expr(f"unpaid != (order_dt >= DATE '{cutoff}')")
    ).repartition(5)
    expected_df, actual_df = (
        risk.score_orders(df, cutoff).drop("unpaid") for df in (labelled_df, flipped_df)
    )
    assert collect_sorted(expected_df) == collect_sorted(actual_df)


@pytest.mark.parametrize(("months", "expected"), [((11,), 0.5), ((1, 11), 1.0)])
def test_risk_scores_with_empty_or_single_class_training_set(months, expected):
    orders_df = make_input_df(
        "food_orders",
        *(
            {"order_id": month, "order_dt": datetime(2021, month, 1)}
            for month in months
        ),
    )
    labelled_df = risk.label_orders(orders_df, make_input_df("order_statuses"))
    assert collect_sorted(risk.score_orders(labelled_df, date(2021, 10, 1))) == [
        (11, True, expected)
    ]


def test_forecast_outperforms_per_cafe_mean_baseline(
    spark, samples, output_dir, caplog
):
    caplog.set_level("INFO", logger="tallyhouse")
    data_dir = f"{samples}/sf0.01"
    forecast_df = cafe_jobs.cafe_check_forecast(spark, data_dir, output_dir)
    holdout_sql = """SELECT cafe_name, report_date, max(avg_check) AS actual,
                     avg(actual) FILTER (year(report_date) < 2023) OVER (PARTITION BY cafe_name) AS baseline
              FROM cafe_reports WHERE cafe_name IS NOT NULL AND avg_check IS NOT NULL GROUP BY 1, 2
              QUALIFY baseline IS NOT NULL AND year(report_date) >= 2023"""
    assert_matches_sql(
        forecast_df.drop("predicted"),
        f"SELECT * EXCLUDE (baseline) FROM ({holdout_sql})",
        data_dir,
    )

    [(baseline_error,)] = run_sql(
        f"SELECT avg(abs(actual - baseline)) FROM ({holdout_sql})", data_dir
    ).fetchall()
    model_error = forecast_df.selectExpr("avg(abs(actual - predicted))").first()[0]
    assert model_error < 0.65 * baseline_error
    metrics = Warehouse(spark, output_dir).read("check_forecast_errors").first()
    assert (metrics.model_error, metrics.baseline_error) == pytest.approx(
        (model_error, baseline_error)
    )
    assert str(metrics.model_error) in caplog.text


def test_forecasts_are_independent_of_holdout_values_and_partitioning(spark, rough_dir):
    cutoff = date(2023, 1, 1)
    checks_df = aggregate_daily_checks(read_input(spark, rough_dir, "cafe_reports"))
    zeroed_df = checks_df.withColumn(
        "avg_check", F.expr("if(year(report_date) < 2023, avg_check, avg_check * 0)")
    )
    expected_df, actual_df = (
        forecast_checks(df, cutoff).drop("actual")
        for df in (checks_df, zeroed_df.repartition(5))
    )
    assert collect_sorted(expected_df) == collect_sorted(actual_df)


def test_zero_check_lowers_forecast_but_null_check_does_not():
    def predict_with_check(avg_check):
        rows = [
            ("a", date(2022, 1, day), Decimal(100) if day != 15 else avg_check)
            for day in range(1, 30)
        ]
        rows.append(("a", date(2023, 1, 7), 1))
        checks_df = make_df(
            "cafe_name string, report_date date, avg_check decimal(6,2)", rows
        )
        return forecast_checks(checks_df, date(2023, 1, 1)).first().predicted

    assert 0 < predict_with_check(Decimal(0)) < 99 < predict_with_check(None) < 101


def test_forecasts_are_finite_and_non_negative_for_extreme_histories():
    histories = {"zero": (0, -5), "soaring": ("0.01", 9999)}
    days = (date(2000, 1, 1), date(2020, 1, 1))
    rows = [
        (name, day, Decimal(check))
        for name, checks in histories.items()
        for day, check in zip(days, checks)
    ]
    rows += [(name, date(9999, 1, 1), Decimal(1)) for name in (*histories, "new")]
    checks_df = make_df(
        "cafe_name string, report_date date, avg_check decimal(6,2)", rows
    )
    forecast_df = forecast_checks(checks_df, date(2023, 1, 1))
    assert collect_sorted(forecast_df, "cafe_name", "predicted") == [
        ("soaring", 9999.99),
        ("zero", 0),
    ]


@pytest.mark.parametrize(
    "job",
    [
        cafe_jobs.cafe_check_forecast,
        report_jobs.food_unpaid_risk,
        report_jobs.food_payment_quantiles,
        report_jobs.food_daily_visitors_approx,
    ],
)
def test_empty_input_returns_no_estimates(spark, empty_dir, job):
    assert job(spark, empty_dir).isEmpty()
