"""Physical-plan properties the design relies on."""

from tidewater.jobs import frames, history, warehouse
from tidewater.plans.chain import Chain
from tidewater.plans.staging import stg_joins


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_gold_broadcasts_lookups_and_has_no_python(spark, sf_dir):
    plan = _plan(warehouse.gold_current_state(spark, sf_dir))
    assert "BroadcastHashJoin" in plan
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_latest_per_key_limits_before_the_shuffle(spark, sf_dir):
    plan = _plan(warehouse.bronze_messages(spark, sf_dir))
    assert "WindowGroupLimit" in plan
    # AQE wraps the plan; the partial limit sits below the exchange.
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(warehouse.bronze_messages(spark, sf_dir))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    exchange = plan.index("Exchange hashpartitioning")
    assert "WindowGroupLimit" in plan[exchange:] and "Partial" in plan[exchange:]


def test_field_completeness_scans_once(spark, sf_dir):
    plan = _plan(history.raw_field_completeness(spark, sf_dir))
    assert plan.count("FileScan parquet") == 1


def test_frames_are_parsed_once(spark, sf_dir):
    plan = _plan(frames.keyed_messages(spark, sf_dir))
    assert plan.count("VariantExpressionEvalUtils.parseJson(") == 1


def test_running_fusion_splits_vessels_by_chunk(spark, sf_dir):
    plan = _plan(frames.running_vessel_states(spark, sf_dir))
    assert "__chunk" in plan and "EvalPython" not in plan


def test_gold_reads_the_raw_table_twice(spark, sf_dir):
    plan = _plan(warehouse.gold_current_state(spark, sf_dir))
    assert plan.count("raw_vessel_records.parquet") == 2


def test_vessel_records_equal_the_joined_staging_tables(spark, sf_dir, odd_dir):
    for tables in (sf_dir, odd_dir):
        c = Chain.from_tables(spark, tables)
        joined = stg_joins(c.stg_messages, c.stg_positions, c.stg_ships, c.stg_status, c.stg_destinations)
        got = c.stg_joins
        assert got.schema.simpleString() == joined.schema.simpleString()
        assert got.count() > 0 and got.exceptAll(joined).isEmpty() and joined.exceptAll(got).isEmpty()
