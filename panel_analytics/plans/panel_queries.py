"""Panel analyses over the stored ``area_income`` table.

Each function takes a session and the folder holding the tables, reads the
table, keeps the valid rows (year 2010-2100, income and population positive)
where the analysis is defined on the clean panel, and returns the lazy result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panel_analytics import schema as S
from panel_analytics.operators import aggregates as A
from panel_analytics.operators import clusters as CL
from panel_analytics.operators import etl as E
from panel_analytics.operators import growth as G
from panel_analytics.operators import inequality as I
from panel_analytics.operators import measures as M
from panel_analytics.operators import outliers as O
from panel_analytics.operators import panel as P
from panel_analytics.operators import quality as Q
from panel_analytics.operators import ranking as R
from panel_analytics.operators import sketches as K
from panel_analytics.operators import trend as TR
from panel_analytics.session import new_run_dir
from panel_analytics.sources.tables import area_income


def panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The valid panel rows of ``area_income``."""
    return P.valid_panel(area_income(spark, data_dir))


def typed_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The valid panel rows whose income fits the typed table."""
    return P.typed_panel(area_income(spark, data_dir))


def latest_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: the greatest year; null when the panel is empty."""
    return P.latest_period(panel(spark, data_dir))


def latest_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """The panel rows of the latest year, all columns as stored."""
    return P.latest_slice(panel(spark, data_dir))


def scatter_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Income-versus-population points of the latest year, one per row."""
    return P.scatter_latest(panel(spark, data_dir))


def mean_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: the unweighted mean income of the latest year (null when empty)."""
    return A.mean_latest(panel(spark, data_dir))


def weighted_mean_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: the population-weighted mean income of the latest year."""
    return A.weighted_mean_latest(panel(spark, data_dir))


def mean_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unweighted mean income per year, in year order."""
    return A.mean_by_period(panel(spark, data_dir))


def weighted_mean_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population-weighted mean income per year, in year order."""
    return A.weighted_mean_by_period(panel(spark, data_dir))


def national_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simple and population-weighted mean income side by side, per year."""
    return A.national_trend(panel(spark, data_dir))


def mean_by_period_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unweighted mean income per year and region, ordered by year then region."""
    return A.mean_by_period_group(panel(spark, data_dir))


def weighted_mean_by_period_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population-weighted mean income per year and region."""
    return A.weighted_mean_by_period_group(panel(spark, data_dir))


def group_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean income with one row per year and one column per region."""
    return A.group_pivot(panel(spark, data_dir))


def mean_by_group_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean income per region in the latest year of the whole table."""
    return A.mean_by_group_latest(panel(spark, data_dir))


def mean_by_entity_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """One mean income per state and year, with the number of rows behind it."""
    return A.mean_by_entity_period(panel(spark, data_dir))


def total_income_by_region_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recomputed total income (sum of income x population) and population per year and region."""
    return A.total_income_by_region_period(panel(spark, data_dir))


def mean_ratio_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of income / reference wage per year, unrounded, over rows with a positive wage."""
    return A.mean_ratio_by_period(panel(spark, data_dir))


def dispersion_by_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample standard deviation of each state's income over all its rows and years."""
    return A.dispersion_by_entity(panel(spark, data_dir))


def entity_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """States by mean income in the latest year, highest first, then by state."""
    return R.entity_ranking(panel(spark, data_dir))


def entity_group_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """(state, region) pairs by mean income in the latest year; a state under two regions gives two rows."""
    return R.entity_group_ranking(panel(spark, data_dir))


def top_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ``n`` states of the latest-year ranking."""
    return R.top_entities(panel(spark, data_dir), 10)


def top_row_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """State and income of the single highest-income row of the latest year."""
    return R.top_row_latest(panel(spark, data_dir))


def bottom_row_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """State and income of the single lowest-income row of the latest year."""
    return R.bottom_row_latest(panel(spark, data_dir))


def top_entity_with_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every state tied for the highest latest-year mean, joined by ', ', with that mean."""
    return R.top_entity_with_ties(panel(spark, data_dir))


def bottom_entity_with_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every state tied for the lowest latest-year mean, joined by ', ', with that mean."""
    return R.bottom_entity_with_ties(panel(spark, data_dir))


def top_dispersion(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``n`` states whose income varies most, nulls last, ties by state."""
    return R.top_dispersion(panel(spark, data_dir), 12)


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ``n`` rows in state and year order (then every other column)."""
    return R.preview(panel(spark, data_dir), 5)


def previous_period_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each state-year mean beside the mean of that state's previous observed year."""
    return G.previous_period_mean(panel(spark, data_dir))


def growth_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Growth of each state's mean income in the latest year; states without a previous year kept."""
    return G.growth_latest(panel(spark, data_dir))


def growth_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent change from the previous row of the same state, for every row, without averaging."""
    return G.growth_series(panel(spark, data_dir))


def top_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``n`` highest row-level growth rates of the latest year, rows without a previous value dropped."""
    return G.top_growth(panel(spark, data_dir), 10)


def region_growth_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each region and year: mean income, previous observed year's mean and growth."""
    return G.region_growth_series(panel(spark, data_dir))


def area_growth_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Growth of each area's mean income in the latest year, across gaps."""
    return G.area_growth_latest(panel(spark, data_dir))


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record: latest year, mean income to 2 places, highest and lowest single rows."""
    return M.kpi_summary(panel(spark, data_dir))


def overview_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four overview cards of the latest year in one row."""
    return M.overview_kpis(panel(spark, data_dir))


def measures_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """The overview measures per value of ``by``, each group using its own latest year."""
    return M.measures_by(panel(spark, data_dir), S.GROUP)


def within_state_area_dispersion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread of area incomes inside each state and year: count, sample sd, coefficient of variation."""
    return TR.within_state_area_dispersion(panel(spark, data_dir))


def between_state_dispersion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread of the state mean incomes in each year (a null state counts as one state)."""
    return TR.between_state_dispersion(panel(spark, data_dir))


def state_trend_slope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares slope of each state's yearly mean income (income per year)."""
    return TR.state_trend_slope(panel(spark, data_dir))


def income_forecast_next_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each state's trend line extended to the year after the panel's latest year."""
    return TR.income_forecast_next_year(panel(spark, data_dir))


def approx_income_quantiles_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deciles and quartiles (p10, p25, p50, p75, p90) of area income per year."""
    return K.approx_income_quantiles_by_period(panel(spark, data_dir))


def approx_distinct_areas_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct areas per state (relative standard error ``rsd``)."""
    return K.approx_distinct_areas_by_state(panel(spark, data_dir))


def panel_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Areas that skip years between their first and last valid year, with the missing years."""
    return Q.panel_gap_report(panel(spark, data_dir))


# Quality checks read every raw row, repeats and invalid rows included.

def check_period_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose year is null or outside ``lo``-``hi`` (the bounds pass)."""
    return Q.check_period_range(area_income(spark, data_dir))


def check_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose value is null, NaN, zero or negative, one rule ``<column>_positive`` per column."""
    return Q.check_positive(area_income(spark, data_dir))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls per panel column, as the typed table's not-null constraints would count them."""
    return Q.check_not_null(area_income(spark, data_dir))


def check_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values that do not fit the typed table: text too long or numbers beyond their decimal precision."""
    return Q.check_types(area_income(spark, data_dir))


def validate_income_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations per rule in one pass, plus rule 'any': rows failing at least one rule."""
    return Q.validate_income_rows(area_income(spark, data_dir))


def quarantine_invalid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write clean rows and quarantined rows (with reasons) as two tables; return the quarantine."""
    out = new_run_dir(spark, "quarantine_invalid_rows")
    return Q.write_quarantine(area_income(spark, data_dir), out)


def duplicate_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area-year keys delivered more than once: row count, distinct records, conflict flag."""
    return Q.duplicate_rows_report(area_income(spark, data_dir))


def region_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """States recorded under more than one region value (exact text), with those values."""
    return Q.region_consistency_check(area_income(spark, data_dir))


def baseline_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Years recorded with more than one reference wage, with the row count of each wage."""
    return Q.baseline_consistency_check(area_income(spark, data_dir))


def derived_column_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored ratio and total against the values recomputed from income, wage and population."""
    return Q.derived_column_audit(area_income(spark, data_dir))


def derive_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Income in reference wages for every raw row, as decimal(10,2)."""
    return E.derive_ratio(area_income(spark, data_dir)).select("registro", S.RATIO)


def derive_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated total income for every raw row, to 2 places."""
    return E.derive_total(area_income(spark, data_dir)).select("registro", S.TOTAL)


def state_trajectory_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(uf, grupo, n_anos)``: the cluster of each state's trajectory shape (k-means, ``k`` groups)."""
    return CL.state_trajectory_clusters(panel(spark, data_dir))


def region_trend_slope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares slope of each region's yearly mean income (income per year)."""
    return TR.region_trend_slope(panel(spark, data_dir))


def weighted_growth_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Growth of each state's population-weighted mean income in the latest year."""
    return G.weighted_growth_latest(panel(spark, data_dir))


def regional_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each region's share of the year's population and of its estimated total income."""
    return A.regional_shares(panel(spark, data_dir))


def state_rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each state's place by mean income in every year and its move since the previous one."""
    return R.state_rank_changes(typed_panel(spark, data_dir))


def income_inequality_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each year's Theil index, split between and within regions."""
    return I.income_inequality_split(typed_panel(spark, data_dir))


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of the trend-line forecast and of repeating the last mean, for every past year."""
    return TR.forecast_backtest(typed_panel(spark, data_dir))


def growth_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each state adds to each year's change of the national weighted mean income."""
    return G.growth_contributions(typed_panel(spark, data_dir))


def income_outlier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records over ten times, or under a tenth of, their area's median income."""
    return O.income_outlier_report(panel(spark, data_dir))


def population_income_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incomes that 10, 25, 50, 75 and 90 percent of each year's population do not exceed."""
    return I.population_income_quantiles(panel(spark, data_dir))
