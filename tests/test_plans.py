"""Physical plans: pushed filters, pruned columns, few exchanges, no Python in the hot path."""

from climgrid.plans import awards, climate, maps, quality, zonal


def plan_text(df):
    """The final adaptive plan after running the query."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def test_flagship_plan(spark, sf_small):
    text = plan_text(climate.anomaly_map_job(spark, sf_small))
    assert "PushedFilters: [IsNotNull(time), GreaterThanOrEqual(time,1995-01-01T00:00)" in text
    assert "ReadSchema: struct<latitude:double,longitude:double,time:timestamp_ntz,t2m:double," in text
    assert "u10" not in text
    assert "ArrowEvalPython" not in text and "BatchEvalPython" not in text and "PythonUDF" not in text
    # one shuffle, on the cell, serves both the resolution and the means
    assert text.count("Exchange") == 1 and "Exchange hashpartitioning(latitude" in text


def test_difference_reads_two_months(spark, sf_small, capsys):
    climate.field_difference_job(spark, sf_small, first="1980-01-01", second="2019-01-01").explain("formatted")
    text = capsys.readouterr().out
    assert "LessThan(time,1980-02-01T00:00)" in text and "GreaterThanOrEqual(time,2019-01-01T00:00)" in text


def test_zonal_map_plan_prunes_variables(spark, sf_small):
    text = plan_text(zonal.zonal_anomaly_map_job(spark, sf_small))
    assert "ReadSchema: struct<level:double,latitude:double,longitude:double,time:timestamp_ntz,t:double," in text
    assert "o3" not in text


def test_award_totals_single_pass(spark, sf_small):
    text = plan_text(awards.contract_totals_by_origin_job(spark, sf_small))
    assert text.count("Scan parquet") == 1
    assert "ReadSchema: struct<total_dollars_obligated:string,country_of_product_or_service_origin:string>" in text


def test_grid_jobs_resolve_their_month_once(spark, sf_small):
    # the landed rows are read by the checkpoint alone, not again for the field or an axis
    for job in (maps.grid_to_rows_job, maps.orient_grid_job, maps.flatten_grid_job):
        text = plan_text(job(spark, sf_small))
        assert "Scan parquet" not in text and "Scan ExistingRDD" in text


def test_landing_audit_exchanges_on_the_cell_and_on_the_object(spark, sf_small):
    text = plan_text(quality.landing_audit_job(spark, sf_small))
    assert text.count("Exchange hashpartitioning(") == 2
    assert "Exchange hashpartitioning(latitude" in text and "Exchange hashpartitioning(source_file" in text
