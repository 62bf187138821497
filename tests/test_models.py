"""Test models and estimators against brute-force references, synthetic data and holdout sets."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr, localtimestamp

from hearthline.analytics import comovement, markets
from hearthline.analytics.cleaning import clean_index, clean_series, clean_survey
from hearthline.analytics.monthly import monthly_values, flag_spikes
from hearthline.analytics.panel import build_panel
from hearthline.catalog import ERAS
from hearthline.functions.dates import month_start
from hearthline.models import (
    downturn,
    events,
    forecast,
    market_types,
    panel_effects,
    regimes,
    survey_estimates,
)
from hearthline.plans import models, prices
from hearthline.plans.statements import build_statement
from hearthline.session import create_small_table
from hearthline.sources.tables import read_staged, read_table
from tests.support import assert_same_rows, make_input_df, run_sql, to_tuples


@pytest.fixture(params=["shared_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def run_reference_sql(name: str, data_dir: str) -> pd.DataFrame:
    return run_sql(build_statement(name), data_dir).to_pandas()


def load_annual_values(data_dir: str) -> pd.DataFrame:
    """Return mean ZHVI with one row per region and one column per year."""
    values = run_reference_sql("monthly_values", data_dir)
    return (
        values.groupby(["region_id", (values.month_no - 1) // 12]).zhvi.mean().unstack()
    )


def load_log_growth(data_dir: str, first_year: int) -> pd.DataFrame:
    return (
        np.log(load_annual_values(data_dir)[list(range(first_year, 2025))].dropna())
        .diff(axis=1)
        .iloc[:, 1:]
    )


def median_relative_error(estimates, actual: pd.Series) -> float:
    return (estimates / actual - 1).abs().median()


def assert_finite_positive(values: pd.Series) -> None:
    assert len(values) and (np.isfinite(values) & (values > 0)).all()


def make_synthetic_values(spark, growth_by_region: np.ndarray):
    """Build monthly index values, starting in January 2000, from each region's log growth rates."""
    levels = 100_000 * np.exp(np.cumsum(growth_by_region, axis=1))
    rows = [
        (region, 24_000 + month, float(level))
        for (region, month), level in np.ndenumerate(levels)
    ]
    return create_small_table(
        spark, rows, {"region_id": "bigint", "month": "int", "zhvi": "double"}
    )


def test_tiling_preserves_metro_peers_and_clusters(spark, data_dir):
    values = monthly_values(read_table(spark, data_dir, "index_staged"))
    codes = read_table(spark, data_dir, "region_codes")
    assert_same_rows(
        comovement.metro_peers(values, codes, tile_rows=3),
        run_sql(build_statement("metro_peers"), data_dir),
    )
    clusters = comovement.cluster_regions(values, codes, tile_rows=3)
    assert_same_rows(
        clusters, run_sql(build_statement("comovement_clusters"), data_dir)
    )


def test_metro_peers_break_ties_by_lowest_id(spark):
    values = make_synthetic_values(
        spark, np.tile(np.random.default_rng(1).normal(0, 0.01, 60), (9, 1))
    )
    codes = make_input_df(
        spark, "region_codes", [{"region_id": n, "metro_id": 1} for n in range(9)]
    )
    peers = comovement.metro_peers(values, codes, tile_rows=4).where(
        "region_id IN (1, 8)"
    )
    expected = [(1, 1, 0), (1, 2, 2), (1, 3, 3), (8, 1, 0), (8, 2, 1), (8, 3, 2)]
    assert_same_rows(peers.select("region_id", "place", "peer_id"), expected)


def expand_by_area(df: pd.DataFrame) -> pd.DataFrame:
    df = df.dropna(subset="obs_date").assign(
        year=lambda x: [day.year for day in x.obs_date]
    )
    return pd.concat(
        [
            df.assign(area_name=df.state_name.fillna("(unknown)")),
            df.assign(area_name="(all)"),
        ]
    )


def test_value_bands_have_rank_error_within_one_percent(spark, data_dir):
    groups = (
        expand_by_area(
            run_reference_sql("clean_index", data_dir).query("0 < zhvi < inf")
        )
        .groupby(["year", "area_name"])
        .zhvi
    )
    bands = to_tuples(prices.approx_value_bands(spark, data_dir))
    assert sorted(row[:2] for row in bands) == sorted(groups.groups)
    for year, area, count, *estimates in bands:
        values = groups.get_group((year, area))
        assert count == len(values)
        for quantile, estimate in zip((0.35, 0.5, 0.65), estimates):
            assert (values < estimate).sum() <= (quantile + 0.01) * count + 1
            assert (values <= estimate).sum() >= (quantile - 0.01) * count - 1


def test_value_bands_approximate_quantiles_on_large_input(spark):
    index = spark.range(1, 300_001).selectExpr(
        "DATE '2020-01-31' AS obs_date",
        "string(id % 3) AS state_name",
        "double(id) AS zhvi",
    )
    for _, area, count, *estimates in to_tuples(markets.value_bands(index)):
        assert count == (300_000 if area == "(all)" else 100_000)
        assert estimates == pytest.approx([105_000, 150_000, 195_000], abs=1500)


def test_small_region_counts_are_exact(spark, data_dir):
    df = expand_by_area(
        run_reference_sql("clean_index", data_dir).dropna(subset="region_id")
    )
    expected = [
        (
            int(year),
            area,
            group[group.year == year].region_id.nunique(),
            group[group.year <= year].region_id.nunique(),
        )
        for area, group in df.groupby("area_name")
        for year in group.year.unique()
    ]
    assert_same_rows(prices.approx_region_counts(spark, data_dir), expected)


def test_large_region_counts_are_within_tolerance_and_ignore_duplicates(spark):
    index = spark.range(200_000).selectExpr(
        "id AS region_id",
        "make_date(2000 + id % 2, 1, 1) AS obs_date",
        "'A' AS state_name",
        "1d AS zhvi",
    )
    counts = sorted(to_tuples(markets.estimate_region_counts(index)))
    for year, _, yearly_count, cumulative_count in counts:
        assert (yearly_count, cumulative_count) == pytest.approx(
            (100_000, 100_000 * (year - 1999)), rel=0.05
        )
    assert (
        sorted(
            to_tuples(markets.estimate_region_counts(index.union(index).repartition(3)))
        )
        == counts
    )


def test_fixed_effects_residuals_sum_to_zero_by_region_and_year(spark, data_dir):
    fit = models.region_year_effects(spark, data_dir).toPandas()
    panel = run_reference_sql("affordability_panel", data_dir).query(
        "price_to_income_ratio > 0"
    )
    ratios = panel.groupby(["region_name", "year"]).price_to_income_ratio.mean()
    assert fit.set_index(["region_name", "year"]).ratio.to_dict() == pytest.approx(
        ratios.to_dict()
    )
    residual = np.log(fit.ratio / fit.region_level / fit.year_factor)
    assert (
        max(
            residual.groupby(fit[key]).sum().abs().max()
            for key in ("region_name", "year")
        )
        < 1e-9
    )
    assert set(fit[fit.year == fit.year.min()].year_factor) == {1}


def test_year_factors_start_at_one_in_each_connected_component(spark):
    rows = [
        ("a", 2010, 2.0),
        ("a", 2014, 4.0),
        ("b", 2012, 3.0),
        ("b", 2016, 9.0),
        ("c", 2018, 5.0),
        ("d", 2014, 6.0),
    ]
    panel = create_small_table(
        spark,
        rows,
        {"region_name": "string", "year": "int", "price_to_income_ratio": "double"},
    )
    fitted = [(2.0, 1.0), (2.0, 2.0), (3.0, 1.0), (3.0, 3.0), (5.0, 1.0), (3.0, 2.0)]
    assert_same_rows(
        panel_effects.fit_region_year_effects(panel),
        [(*row, *fit) for row, fit in zip(rows, fitted)],
    )


def test_trends_match_dense_least_squares_solution(spark, odd_dir):
    trends = models.index_trend_cycle(spark, odd_dir).toPandas()
    actual = dict(list(trends.sort_values("month_start").groupby("region_id")))
    values = run_reference_sql("monthly_values", odd_dir)
    histories = {
        region: group for region, group in values.groupby("region_id") if len(group) > 1
    }
    assert actual.keys() == histories.keys()
    for region, group in histories.items():
        offsets = (group.month_no - group.month_no.min()).to_numpy()
        identity = np.eye(offsets.max() + 1)
        design = np.vstack([identity[offsets], 360 * np.diff(identity, 2, axis=0)])
        trend = np.exp(
            np.linalg.lstsq(design, np.pad(np.log(group.zhvi), (0, len(identity) - 2)))[
                0
            ]
        )
        cycle = np.full(len(trend), np.nan)
        cycle[offsets] = group.zhvi / trend[offsets]
        np.testing.assert_allclose(
            actual[region][["trend_value", "cycle_factor"]].T, [trend, cycle], rtol=1e-7
        )


def test_price_factors_match_svd(spark, data_dir):
    growth = load_log_growth(data_dir, 2000)
    _, singular_values, components = np.linalg.svd(
        growth - growth.mean(), full_matrices=False
    )
    result = (
        models.price_factors(spark, data_dir)
        .toPandas()
        .sort_values(["component", "year"])
    )
    assert result.year.tolist() == [*range(2001, 2025)] * 3
    expected_loadings = [
        component * np.sign(max(component, key=abs)) for component in components[:3]
    ]
    np.testing.assert_allclose(result.loading, np.ravel(expected_loadings), atol=1e-7)
    np.testing.assert_allclose(
        result.variance_share,
        np.repeat(singular_values[:3] ** 2 / (singular_values**2).sum(), 24),
    )


def test_similar_markets_match_exact_nearest_neighbors(spark, data_dir):
    growth = load_log_growth(data_dir, 2014)
    result = (
        models.approx_similar_markets(spark, data_dir).toPandas().sort_values("place")
    )
    assert set(result.region_id) == set(growth.index)
    for region, group in result.groupby("region_id"):
        distances = (
            ((growth.drop(region) - growth.loc[region]) ** 2).sum(axis=1) ** 0.5
        ).nsmallest(5)
        assert group.neighbor_id.tolist() == distances.index.tolist()
        np.testing.assert_allclose(group.distance, distances)


def test_market_similarity_is_scale_invariant(spark):
    rows = [
        {
            "region_id": n,
            "obs_date": date(year, 1, 1),
            "zhvi": (1 + n / 7) * (year - 2000) ** 0.5,
        }
        for n in range(12)
        for year in range(2014, 2025)
    ]
    result = market_types.find_similar_markets(
        make_input_df(spark, "index_staged", rows)
    ).where("region_id = 11")
    assert_same_rows(result, [(11, n + 1, n, 0.0) for n in range(5)])


def test_segments_converge_near_best_kmeans_restart(spark, shared_dir):
    result = (
        models.market_segments(spark, shared_dir)
        .toPandas()
        .set_index("region_id")
        .sort_index()
    )
    factors = (
        run_reference_sql("era_growth", shared_dir)
        .pivot(index="region_id", columns="era", values="yearly_factor")
        .dropna()
    )
    points = factors[list(ERAS)].to_numpy()
    np.testing.assert_allclose(result[list(ERAS)], points)

    def squared_distances(segments: np.ndarray) -> np.ndarray:
        centroids = np.array(
            [
                points[segments == segment].mean(axis=0)
                for segment in np.unique(segments)
            ]
        )
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    def compute_kmeans_cost(seed: int) -> float:
        segments = np.random.default_rng(seed).integers(5, size=len(points))
        for _ in range(40):
            segments = squared_distances(segments).argmin(axis=1)
        return squared_distances(segments).min(axis=1).sum()

    distances = squared_distances(result.segment.to_numpy())
    assert set(result.segment) == set(range(5))
    assert (distances.argmin(axis=1) == result.segment).mean() >= 0.99
    assert distances.min(axis=1).sum() <= 1.1 * min(
        map(compute_kmeans_cost, range(100))
    )


@pytest.mark.parametrize("distinct", [1, 4, 5])
def test_up_to_k_distinct_points_get_separate_segments(spark, distinct):
    rows = [
        {
            "region_id": n,
            "obs_date": date(year, 1, 1),
            "zhvi": 1e6 ** (n % distinct) if year == 2006 else 1.0,
        }
        for n in range(20)
        for year in (2003, 2006, 2011, 2019, 2024)
    ]
    segments = market_types.cluster_markets(make_input_df(spark, "index_staged", rows))
    assert_same_rows(
        segments.select("region_id", "segment"), [(n, n % distinct) for n in range(20)]
    )


def test_home_value_model_beats_index_baseline(spark, shared_dir):
    result = models.home_value_model(spark, shared_dir).toPandas()
    baseline = median_relative_error(result.zhvi, result.actual_value)
    assert (
        median_relative_error(result.predicted_value, result.actual_value)
        <= 0.5 * baseline
    )


def test_home_value_predictions_have_no_holdout_leakage(spark, odd_dir):
    series, survey, index = read_staged(spark, odd_dir)
    perturbed_survey = survey.withColumn(
        "median_home_value", expr("median_home_value * if(survey_year >= 2022, 3, 1)")
    )
    original, perturbed = (
        survey_estimates.predict_home_values(
            build_panel(series, df, index), clean_index(index)
        )
        for df in (survey, perturbed_survey)
    )
    assert_same_rows(perturbed.drop("actual_value"), original.drop("actual_value"))
    assert_finite_positive(original.toPandas().predicted_value)
    holdout = run_reference_sql("affordability_panel", odd_dir).query(
        "year >= 2022 and median_home_value > 0 and 0 < zhvi < inf"
    )
    means = holdout.groupby(
        ["region_name", "year", "zhvi"], as_index=False
    ).median_home_value.mean()
    assert_same_rows(
        original.drop("predicted_value"), list(means.itertuples(index=False))
    )


def test_rent_imputation_beats_median_baseline_on_holdout(spark, shared_dir):
    splits = dict(
        list(
            models.suppressed_rent_imputation(spark, shared_dir)
            .toPandas()
            .groupby("row_role")
        )
    )
    test = splits["test"]
    baseline = median_relative_error(
        splits["train"].actual_rent.median(), test.actual_rent
    )
    assert (
        median_relative_error(test.predicted_rent, test.actual_rent) <= 0.4 * baseline
    )
    assert set(test.year) == {2018} and splits["impute"].actual_rent.isna().all()


def test_rent_predictions_have_no_holdout_leakage(spark, odd_dir):
    survey = read_table(spark, odd_dir, "survey_staged")
    masked_survey = survey.withColumn(
        "median_gross_rent", expr("if(survey_year = 2018, NULL, median_gross_rent)")
    )
    original, masked = (
        survey_estimates.impute_rents(clean_survey(df)).drop("row_role", "actual_rent")
        for df in (survey, masked_survey)
    )
    assert_same_rows(masked, original)
    assert_finite_positive(original.toPandas().predicted_rent)


@pytest.mark.parametrize("year", [2024, 2018, 2010])
def test_forecasts_beat_naive_baseline(spark, shared_dir, year):
    result = models.index_forecast(spark, shared_dir, year).toPandas()
    baseline = median_relative_error(result.origin_value, result.actual_value)
    assert (
        median_relative_error(result.forecast_value, result.actual_value)
        <= 0.8 * baseline
    )


def test_forecasts_have_no_lookahead_bias(spark, odd_dir):
    index = read_table(spark, odd_dir, "index_staged")
    full = forecast.forecast_year(index)
    truncated = forecast.forecast_year(index.where("year(obs_date) < 2024"))
    assert_same_rows(truncated.drop("actual_value"), full.drop("actual_value"))
    assert_finite_positive(full.toPandas().forecast_value)
    expected = [
        (
            region,
            date(2024, month, 1),
            zhvi_by_month[date(2023, 12, 1)],
            zhvi_by_month.get(date(2024, month, 1)),
        )
        for region, group in run_reference_sql("monthly_values", odd_dir).groupby(
            "region_id"
        )
        for zhvi_by_month in [dict(zip(group.month_start, group.zhvi))]
        if date(2023, 12, 1) in zhvi_by_month
        and sum(day.year < 2024 for day in zhvi_by_month) >= 36
        for month in range(1, 13)
    ]
    assert_same_rows(full.drop("forecast_value"), expected)


def test_downturn_risk_meets_auc_threshold(spark, shared_dir):
    result = models.downturn_risk_model(spark, shared_dir).toPandas()
    risks = {label: scores.to_numpy() for label, scores in result.groupby("fell").risk}
    assert (risks[True][:, None] > risks[False]).mean() >= 0.85
    assert result.risk.between(0, 1).all()


def test_downturn_risk_has_no_lookahead_bias(spark, odd_dir):
    values = monthly_values(read_table(spark, odd_dir, "index_staged"))
    full = downturn.predict_downturn_risk(values)
    truncated = downturn.predict_downturn_risk(values.where("month < 2018 * 12"))
    assert_same_rows(truncated.drop("fell"), full.where("year = 2017").drop("fell"))
    annual = load_annual_values(odd_dir).stack().to_dict()
    expected = [
        (
            region,
            year,
            annual[region, year + 1] < value if (region, year + 1) in annual else None,
        )
        for (region, year), value in annual.items()
        if year >= 2017
    ]
    assert_same_rows(full.drop("risk"), expected)


def test_phase_detection_is_robust_to_seasonality_noise_and_spikes(spark):
    growth_rates = np.repeat([0.002, 0.01, -0.005, 0.002], [60, 40, 50, 90])
    seasonality = 0.002 * np.sin(np.arange(240) * np.pi / 6)
    growth = np.array(
        [growth_rates + seasonality, 0.002 + seasonality]
    ) + np.random.default_rng(2).normal(0, 0.0015, (2, 240))
    growth[0, 200:202] += np.log(10), -np.log(10)
    values = make_synthetic_values(spark, np.vstack([growth, np.zeros(240)])).where(
        "month % 50 <> 30"
    )
    phases = (
        regimes.detect_market_phases(values)
        .toPandas()
        .sort_values("phase_no")
        .groupby("region_id")
    )
    assert phases.regime.agg(list).tolist() == [
        ["calm", "boom", "bust", "calm"],
        ["calm"],
        ["calm"],
    ]
    np.testing.assert_allclose(
        phases.get_group(0).month_count, [59, 40, 50, 90], atol=3
    )


def test_only_transient_outliers_are_flagged_as_spikes(spark):
    cases = {
        "tenfold": ([5, 5, 50, 5, 5], [2]),
        "two tenths in a row": ([5, 5, 5, 0.5, 0.5, 5, 5, 5], [3, 4]),
        "at both ends": ([50, 5, 5, 5, 0.5], [0, 4]),
        "a jump that lasts": ([5, 5, 5, 50, 50, 50], []),
        "a collapse": ([625, 625, 125, 25, 5, 1, 1], []),
        "exactly double": ([5, 5, 10, 5, 5], []),
        "too short to tell": ([5, 50], []),
    }
    rows = [
        (name, month, float(zhvi))
        for name, (levels, _) in cases.items()
        for month, zhvi in enumerate(levels)
    ]
    values = create_small_table(
        spark, rows, {"region_id": "string", "month": "int", "zhvi": "double"}
    )
    expected_spikes = [
        (name, month) for name, (_, months) in cases.items() for month in months
    ]
    flagged = flag_spikes(values)
    assert_same_rows(
        flagged.where("is_slip").select("region_id", "month"), expected_spikes
    )
    assert [row.growth for row in flagged.where("region_id = 'tenfold'").collect()] == [
        None,
        0,
        None,
        None,
        0,
    ]
    assert flag_spikes(values, slip_factor=np.inf).where("is_slip").isEmpty()


@pytest.mark.parametrize("noise", [0, 0.002])
def test_steep_crash_is_detected_as_bust_and_event_effect(spark, noise):
    growth = np.random.default_rng(5).normal(0.003, noise, (1, 300))
    growth[0, 96:108] = np.log(0.94)
    growth[0, 119:121] += np.log(10), -np.log(10)
    values = make_synthetic_values(spark, growth)
    (bust,) = regimes.detect_market_phases(values).where("regime = 'bust'").collect()
    assert (bust.first_month, bust.last_month) == (date(2008, 1, 1), date(2008, 12, 1))
    assert bust.yearly_factor == pytest.approx(0.94**12)

    series = clean_series(make_input_df(spark, "series_staged", []))
    codes = make_input_df(spark, "region_codes", [])
    effects = dict(
        events.estimate_event_effects(values, series, codes)
        .select("year", "effect")
        .collect()
    )
    assert [effects[2008], effects[2009]] == pytest.approx(
        [0.94**12 / np.exp(0.036) - 1] * 2, abs=0.02
    )


def test_steep_decline_counts_as_momentum_in_risk_and_forecast(spark):
    growth = np.random.default_rng(6).normal(0, 0.005, (30, 1)).repeat(288, axis=1)
    growth[0, :], growth[0, -12:] = 0.003, -0.06
    values = make_synthetic_values(spark, growth)
    assert (
        downturn.predict_downturn_risk(values)
        .where("region_id = 0 AND year = 2023")
        .first()
        .risk
        > 0.99
    )
    index = values.withColumns(
        {"obs_date": month_start(col("month")), "loaded_at": localtimestamp()}
    )
    june = (
        forecast.forecast_year(index)
        .where("region_id = 0 AND month_start = '2024-06-01'")
        .first()
    )
    assert june.forecast_value < 0.9 * june.origin_value


def test_metro_sensitivity_recovers_slope_of_volatile_region(spark):
    growth = np.random.default_rng(7).normal(0, 0.025, 300) * np.array(
        [[2], [1], [1], [1]]
    )
    growth[0, 150:152] += np.log(10), -np.log(10)
    codes = make_input_df(
        spark, "region_codes", [{"region_id": n, "metro_id": 1} for n in range(4)]
    )
    result = markets.compute_metro_sensitivity(
        make_synthetic_values(spark, growth), codes
    )
    assert_same_rows(result.where("region_id = 0"), [(0, 1, 297, 2.0, 1.0)])


def test_extreme_double_values_do_not_drop_regions(spark):
    extremes = {
        (0, 2006): 1e308,
        (0, 2019): 1e308,
        (1, 2003): 5e-324,
        (1, 2006): 1e308,
        (1, 2020): 5e-324,
    }
    rows = [
        {
            "region_id": n,
            "obs_date": date(year, month, 1),
            "zhvi": extremes.get((n, year), (year - 1990.0) ** (n / 9)),
        }
        for n in range(8)
        for year in range(2000, 2025)
        for month in (1, 2)
    ]
    index = make_input_df(spark, "index_staged", rows)
    segments = market_types.cluster_markets(index).toPandas()
    neighbors = market_types.find_similar_markets(index).toPandas()
    assert len(segments) == 8 and segments.segment.nunique() == 5
    assert len(neighbors) == 40 and np.isfinite(neighbors.distance).all()
    assert (
        np.isfinite(market_types.compute_price_factors(index).toPandas().loading).sum()
        == 72
    )


def test_event_effects_recover_injected_shock_and_zero_elsewhere(spark):
    growth = np.random.default_rng(3).normal(0.003, 0.0005, (40, 300))
    growth[:20, 96:108] += np.log(0.7) / 12
    codes = make_input_df(
        spark, "region_codes", [{"region_id": n, "state_fips": "01"} for n in range(30)]
    )
    series = clean_series(make_input_df(spark, "series_staged", []))
    result = events.estimate_event_effects(
        make_synthetic_values(spark, growth), series, codes
    ).toPandas()
    true_effect = np.where(
        (result.region_id < 20) & result.year.between(2008, 2011), -0.3, 0
    )
    assert len(result) == 400
    np.testing.assert_allclose(result.effect, true_effect, atol=0.025)
    assert (
        0.85
        <= (
            (result.effect_low <= true_effect) & (true_effect <= result.effect_high)
        ).mean()
        < 1
    )


def test_phases_are_contiguous(spark, odd_dir):
    phases = (
        models.market_regime_detection(spark, odd_dir)
        .toPandas()
        .sort_values("phase_no")
    )
    assert_finite_positive(phases.yearly_factor)
    for _, group in phases.groupby("region_id"):
        first, last = (
            np.array(group[column], "datetime64[M]").astype(int)
            for column in ("first_month", "last_month")
        )
        assert group.phase_no.tolist() == list(range(1, len(group) + 1))
        assert (last - first + 1 == group.month_count).all() and (
            first[1:] == last[:-1] + 1
        ).all()
        assert (group.regime != group.regime.shift()).all()


def test_event_effects_on_edge_cases_are_finite_and_within_interval(spark, odd_dir):
    result = models.event_effect_estimates(spark, odd_dir).toPandas()
    assert_finite_positive(result.expected_value)
    assert result.effect.between(result.effect_low, result.effect_high).all()
    assert not result.duplicated(["region_id", "event", "year"]).any()


def test_event_effects_control_for_mortgage_rates(spark):
    rng = np.random.default_rng(4)
    rate_changes = rng.normal(0, 0.1, 300) + np.where(
        np.arange(300) // 12 == 22, 0.4, 0
    )
    rate_rows = [
        {
            "obs_date": date(2000 + month // 12, month % 12 + 1, 1).isoformat(),
            "mortgage30us": str(rate),
        }
        for month, rate in enumerate(6 + np.cumsum(rate_changes))
    ]
    values = make_synthetic_values(
        spark, rng.normal(0.003, 0.0002, (10, 300)) - 0.02 * rate_changes
    )
    series = clean_series(make_input_df(spark, "series_staged", rate_rows))
    codes = make_input_df(spark, "region_codes", [])
    np.testing.assert_allclose(
        events.estimate_event_effects(values, series, codes).toPandas().effect,
        np.zeros(100),
        atol=0.01,
    )
