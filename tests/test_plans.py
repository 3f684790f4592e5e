"""Physical plans: pushdown, partial aggregation, checked broadcasts, no Python."""

import pytest

from support import data_folder
from sortiekit.plans import ingest_queries as I
from sortiekit.plans import model_queries as M
from sortiekit.plans import report_queries as R


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


REPORTS = ["weight_by_weapon_type", "top_weapon_types_by_weight", "weight_by_country_and_year", "weight_by_target_type",
           "weight_by_weapon_class", "aircraft_role_summary", "unknown_weapon_codes", "weapon_unit_weight_check",
           "weighted_point_grid", "attribute_point_grid_counts", "top_target_cells_by_weight", "monthly_delivery_series",
           "aircraft_weapon_mix", "approx_weight_quantiles", "coordinate_quality_report", "mission_date_quality",
           "exact_duplicate_records", "resent_records", "weapon_class_grid", "aircraft_mission_function_mix",
           "takeoff_base_summary", "late_arrival_report", "weapon_layer_bounds", "target_cell_weapon_mix",
           "mission_function_by_year", "country_weapon_class_by_year", "weapons_near_places"]


def test_places_travel_to_the_records(spark):
    assert "Inner, BuildRight" in _plan(R.weapons_near_places(spark, data_folder("sf0.001")))


@pytest.mark.parametrize("name", REPORTS)
def test_reports_stay_in_the_jvm_and_aggregate_before_shuffling(spark, name):
    plan = _plan(getattr(R, name)(spark, data_folder("sf0.001")))
    assert "Python" not in plan and "ArrowEval" not in plan
    if "Exchange hashpartitioning" in plan:
        assert "partial_" in plan, "an aggregation must fold rows per task before the shuffle"


@pytest.mark.parametrize("name", ["weight_by_weapon_class", "aircraft_role_summary", "weapon_unit_weight_check",
                                  "country_weapon_class_by_year"])
def test_glossary_joins_meet_aggregates_not_records(spark, name):
    plan = _plan(getattr(R, name)(spark, data_folder("sf0.001")))
    assert "BroadcastHashJoin" in plan
    join_at = plan.index("BroadcastHashJoin")
    assert "partial_" in plan[join_at:], "records are folded per code before they meet the glossary"


def test_grids_push_the_weapon_filter_into_the_scan(spark):
    plan = _plan(R.weighted_point_grid(spark, data_folder("sf0.001")))
    assert "PushedFilters: [IsNotNull(WEAPONTYPE), EqualTo(WEAPONTYPE,GP BOMB 500 LB (M1))" in plan


def test_csv_parsing_has_no_python(spark):
    plan = _plan(I.csv_malformed_lines(spark, data_folder("sf0.001")))
    assert "Python" not in plan


def test_vocabulary_counts_are_partial(spark):
    plan = _plan(M.category_vocabulary(spark, data_folder("sf0.001")))
    assert "partial_count" in plan and "Python" not in plan


def test_csv_predictions_go_to_one_file_only_if_asked(spark, monkeypatch):
    monkeypatch.setattr(M, "saved_model_path", lambda *_: "model")
    monkeypatch.setattr(M.models, "predict_job", lambda *_, single_file, **__: single_file)
    folder = data_folder("sf0.001")
    assert not M.csv_predict_aircraft(spark, folder)
    assert M.csv_predict_aircraft(spark, folder, single_file=True)
