"""Tests for flight jobs with no SQL equivalent, and for the output files of jobs that have one."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import AnalysisException

from tablewright.plans.flights import delays, exports, profiles, study
from tablewright.plans.flights.reports import read_flights
from tests import brute_force
from tests.support import assert_rows_equal, read_pandas_table


@pytest.fixture(scope="module")
def flights(odd_data):
    return read_pandas_table(odd_data, "flights")


def assert_close_quartiles(actual, values: pd.Series):
    values = values.dropna()
    assert actual.n == len(values)
    for probability, quartile in zip(
        (0.25, 0.5, 0.75), (actual.q1, actual.median, actual.q3)
    ):
        if values.empty:
            assert quartile is None
        else:
            assert (values == quartile).any()
            assert (values < quartile).sum() <= (probability + 0.001) * len(values) + 1
            assert (values <= quartile).sum() >= (probability - 0.001) * len(values) - 1


def test_approximate_profile_is_within_error_bounds(spark, small_data):
    flights_pdf = read_pandas_table(small_data, "flights")
    flights_pdf["speed"] = flights_pdf.distance / (
        flights_pdf.air_time.replace(0, np.nan) / 60
    )
    actual_rows = profiles.flights_approx_profile(spark, small_data).collect()
    assert len(actual_rows) == 25
    for row in actual_rows:
        values = flights_pdf[row.column_name]
        assert_close_quartiles(row, values)
        assert (
            abs(row.distinct_values - values.nunique()) <= 0.05 * values.nunique() + 2
        )
        expected = (values.isna().mean(), values.mean(), values.min(), values.max())
        assert (
            row.missing_share,
            row.mean,
            row.min_value,
            row.max_value,
        ) == pytest.approx(expected)


def test_approximate_airport_stats_are_within_error_bounds(spark, odd_data, flights):
    groups = flights.groupby(["flight_year", "flight_month", "origin"])
    actual_rows = delays.flights_approx_origin_quartiles(spark, odd_data).collect()
    assert len(actual_rows) == groups.ngroups
    for row in actual_rows:
        group = groups.get_group(row[:3])
        assert_close_quartiles(row, group.arr_delay)
        assert row.aircraft == pytest.approx(group.tail_number.nunique(), rel=0.05)


def test_delay_qq_plot_matches_brute_force(spark, odd_data, flights):
    expected = brute_force.probability_plot(flights.arr_delay.dropna())
    assert_rows_equal(delays.flights_delay_qq_points(spark, odd_data), expected)


def test_delay_lowess_matches_brute_force(spark, odd_data, flights):
    points = flights.dropna(subset=["crs_dep_time", "arr_delay"])
    minutes = (60 * (points.crs_dep_time // 100) + points.crs_dep_time % 100).to_numpy(
        int
    )
    series = {
        "delay": points.arr_delay.clip(0).to_numpy(),
        "log_delay": np.log1p(points.arr_delay.clip(0).to_numpy()),
    }
    expected = [
        (name, *point)
        for name, values in series.items()
        for point in brute_force.lowess(minutes, values).items()
    ]
    assert_rows_equal(delays.flights_delay_lowess(spark, odd_data), expected)


def test_sample_is_consistent_across_table_and_csv_sources(
    spark, odd_data, flights, tmp_path
):
    flights.to_csv(tmp_path / "flights.csv", index=False)
    table_sample = (
        exports.flights_sample_export(spark, odd_data)
        .toPandas()
        .set_index("row_id")
        .sort_index()
    )
    assert abs(len(table_sample) - len(flights) / 100) <= 4 * math.sqrt(
        len(flights) / 100
    )
    expected = flights.set_index("row_id").loc[table_sample.index, table_sample.columns]
    pd.testing.assert_frame_equal(table_sample, expected, check_dtype=False)

    exports.export_sample(spark, f"{tmp_path}/flights.csv", f"{tmp_path}/out")
    (csv_sample,) = map(pd.read_csv, tmp_path.glob("out/single_file/*.csv"))
    assert list(csv_sample) == list(flights) and sorted(csv_sample.row_id) == list(
        table_sample.index
    )
    assert not any(
        "row_id" in path.read_text() for path in tmp_path.glob("out/sample/*.csv")
    )
    with pytest.raises(AnalysisException, match="already exists"):
        exports.export_sample(spark, f"{tmp_path}/flights.csv", f"{tmp_path}/out")


@pytest.mark.parametrize("size", [700, exports.EXPLORATION_ROWS])
def test_fixed_size_sample_returns_requested_number_of_distinct_rows(
    spark, odd_data, flights, monkeypatch, size
):
    monkeypatch.setattr(exports, "EXPLORATION_ROWS", size)
    sample_pdf = exports.flights_fixed_size_sample(spark, odd_data).toPandas()
    assert len(sample_pdf) == sample_pdf.row_id.nunique() == min(size, len(flights))


def test_sorted_export_is_globally_sorted_across_part_files(
    spark, odd_data, flights, tmp_path, many_slices
):
    exports.export_sorted(spark, read_flights(spark, odd_data), str(tmp_path))
    parts = [pd.read_csv(path) for path in sorted(tmp_path.glob("*.csv"))]
    assert len(parts) > 1
    assert list(pd.concat(parts).row_id) == list(
        flights.sort_values(["dep_delay", "row_id"]).row_id
    )


def test_study_publishes_all_charts_from_monthly_files(
    spark, odd_data, flights, tmp_path
):
    exports.export_months(read_flights(spark, odd_data), f"{tmp_path}/months")
    monthly_counts = exports.load_months(spark, f"{tmp_path}/months").report[
        "rows_per_month"
    ]
    assert {
        month["flight_month"]: month["count"] for month in monthly_counts
    } == flights.flight_month.value_counts().to_dict()

    result = study.run_study(
        spark, f"{tmp_path}/months", f"{tmp_path}/study", sample_rows=50
    )
    assert sorted(path.name for path in (tmp_path / "study").iterdir()) == sorted(
        result.report["published"]
    )
    assert len(pd.read_parquet(tmp_path / "study/sample")) == 50
    stats_pdf = result.table.toPandas()
    assert not stats_pdf.drop(columns="value").duplicated().any()

    march_pdf = flights[flights.flight_month == 3]
    march_stats = stats_pdf[stats_pdf.flight_month == 3]
    totals = march_stats.groupby(["chart", "series", "statistic"]).value.sum()
    assert totals["profile", "arr_delay", "median"] == march_pdf.arr_delay.median()
    assert totals["profile", "log_arr_delay", "mean"] == pytest.approx(
        np.log1p(march_pdf.arr_delay.clip(0)).mean()
    )
    assert totals["histograms", "dep_delay", "n"] == march_pdf.dep_delay.count()
    assert (
        totals["category_counts", "day_of_week", "n"] == march_pdf.day_of_week.count()
    )
    assert totals["routes", :, "n_flights"].sum() == len(
        march_pdf.dropna(subset=["origin", "dest"])
    )
    route_pdf = march_pdf.dropna(subset=["origin", "dest"])
    weekday_counts = (
        march_stats[march_stats.statistic == "weekday_counts"]
        .groupby("point")
        .value.sum()
    )
    assert weekday_counts.tolist() == [
        (route_pdf.day_of_week == day).sum() for day in range(1, 8)
    ]
    assert totals["routes", :, "arr_delay_bins"].sum() == route_pdf.arr_delay.count()
    assert (
        totals["route_grids", :, "above_diagonal"].sum()
        == (route_pdf.arr_delay > route_pdf.dep_delay.clip(0)).sum()
    )
    assert totals["delay_time_grids", "log_delay", "n"] == len(
        march_pdf.dropna(subset=["crs_dep_time", "arr_delay"])
    )
    for name in ("nas_delay", "cancellation_code"):
        assert totals["missing_shares", name, "missing_share"] == round(
            march_pdf[name].isna().mean(), 2
        )
    assert totals["scatter_density", "distance/air_time", "n"] == len(
        march_pdf.dropna(subset=["distance", "air_time"])
    )
    origin_delays = (
        pd.read_parquet(tmp_path / "study/delay_by_origin")
        .dropna()
        .set_index("origin")
        .mean_dep_delay
    )
    assert origin_delays.to_dict() == pytest.approx(
        flights.groupby("origin").dep_delay.mean().dropna().to_dict()
    )
    points = march_pdf.dropna(subset=["crs_dep_time", "arr_delay"])
    minutes = (60 * (points.crs_dep_time // 100) + points.crs_dep_time % 100).to_numpy(
        int
    )
    curve = brute_force.lowess(minutes, points.arr_delay.clip(0).to_numpy())
    assert totals["delay_trend", "delay", "fitted"] == pytest.approx(
        sum(curve.values())
    )
