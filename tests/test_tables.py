"""Jobs over the test tables compared with their reference SQL run by DuckDB."""

import pytest

from climgrid.plans import awards, climate, maps, pages, quality, trends, zonal

from .conftest import assert_matches_sql

CASES = [
    (climate.anomaly_map_job, climate.ANOMALY_MAP_SQL),
    (climate.anomaly_map_inclusive_end_job, climate.ANOMALY_MAP_INCLUSIVE_END_SQL),
    (climate.seasonal_anomaly_job, climate.SEASONAL_ANOMALY_SQL),
    (climate.annual_anomaly_job, climate.ANNUAL_ANOMALY_SQL),
    (climate.monthly_anomaly_series_job, climate.MONTHLY_ANOMALY_SERIES_SQL),
    (climate.subset_box_job, climate.SUBSET_BOX_SQL),
    (climate.grid_completeness_job, climate.GRID_COMPLETENESS_SQL),
    (climate.subset_request_job, climate.SUBSET_REQUEST_SQL),
    (maps.anomaly_map_packed_job, maps.ANOMALY_MAP_PACKED_SQL),
    (maps.merge_variables_job, maps.MERGE_VARIABLES_SQL),
    (maps.anomaly_figure_layers_job, maps.ANOMALY_FIGURE_LAYERS_SQL),
    (maps.grid_to_rows_job, maps.GRID_TO_ROWS_SQL),
    (zonal.zonal_anomaly_map_job, zonal.ZONAL_ANOMALY_MAP_SQL),
    (zonal.zonal_anomaly_series_job, zonal.ZONAL_ANOMALY_SERIES_SQL),
    (quality.landing_audit_job, quality.LANDING_AUDIT_SQL),
    (quality.conform_schema_job, quality.CONFORM_SCHEMA_SQL),
    (awards.contract_totals_by_origin_job, awards.CONTRACT_TOTALS_BY_ORIGIN_SQL),
    (awards.recipient_totals_job, awards.RECIPIENT_TOTALS_SQL),
    (awards.top_recipients_job, awards.TOP_RECIPIENTS_SQL),
    (awards.award_amount_quarantine_job, awards.AWARD_AMOUNT_QUARANTINE_SQL),
]


@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, sf_medium, job, sql):
    assert_matches_sql(job(spark, sf_medium), sf_medium, sql)


#: Statements that compare all pairs, or jobs that store whole tables first.
HEAVY_CASES = [
    (awards.recipient_spelling_groups_job, awards.RECIPIENT_SPELLING_GROUPS_SQL),
    (trends.index_correlation_maps_job, trends.INDEX_CORRELATION_MAPS_SQL),
    (pages.answer_page_requests, pages.ANSWER_PAGE_REQUESTS_SQL),
]


@pytest.mark.parametrize("job, sql", HEAVY_CASES, ids=[c[0].__name__ for c in HEAVY_CASES])
def test_heavy_job_matches_reference_sql(spark, sf_small, job, sql):
    assert_matches_sql(job(spark, sf_small), sf_small, sql)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_flagship_on_small_and_odd_tables(spark, data_root, folder):
    import os
    path = os.path.join(data_root, folder)
    assert_matches_sql(climate.anomaly_map_job(spark, path), path, climate.ANOMALY_MAP_SQL)
