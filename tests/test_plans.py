"""Physical plans: no Cartesian products, no row-at-a-time Python, scans
read only the columns a query uses."""

import contextlib
import io
import os

import pytest

from paddock import jobs

# Jobs whose plans are checked; streaming and writing jobs are covered by
# their own tests.
BATCH_JOBS = [
    "avg_pit_stop", "pit_stop_by_finish", "pit_stop_by_finish_literal", "with_driver_codes", "age_extremes",
    "age_extremes_literal", "win_extremes", "win_extremes_literal", "age_range_by_race", "age_range_by_race_literal",
    "pit_stop_rank", "pit_stop_extremes", "fill_driver_codes", "win_loss_record", "win_loss_leaders",
    "podium_streaks", "rolling_form", "retirement_rate", "driver_career_summary", "nationality_by_decade",
    "age_at_first_win", "grid_to_finish_gain", "driver_points_share", "season_summary", "teammate_head_to_head",
    "driver_code_collisions", "season_driver_standings", "points_rescored", "championship_clinch",
    "standings_reconciliation", "constructor_season_points", "race_calendar_gaps", "fastest_lap_per_race",
    "circuit_lap_record", "lap_time_consistency", "pit_stop_strategy", "stint_lengths", "lap_position_changes",
    "laps_led", "gap_to_leader", "laps_since_pit", "pit_time_loss", "first_lap_gains", "results_lap_check",
    "lap_time_repair", "approx_lap_time_quantiles", "sampled_laps", "qualifying_times", "qualifying_pole_gap",
    "pit_stop_typing", "orphan_reference_audit", "duplicate_row_audit", "driver_name_duplicates",
]
# Windows without a partition key, allowed only over small bounded inputs:
# yearly rows, or the rows left after a top-k limit.
UNPARTITIONED_WINDOW_OK = {"age_trend_by_year", "preview_top_n", "youngest_winners_top_k"}


def _top_level_lists(text: str) -> list[str]:
    depth, groups, current = 0, [], []
    for ch in text:
        if ch == "[":
            depth += 1
            if depth == 1:
                current = []
                continue
        elif ch == "]":
            depth -= 1
            if depth == 0:
                groups.append("".join(current))
                continue
        if depth >= 1:
            current.append(ch)
    return groups


def unpartitioned_windows(plan: str) -> list[str]:
    """Arguments of Window nodes that have no partition key: after the
    functions they list only an ordering, never the keys."""
    lines = plan.splitlines()
    found = []
    for i, line in enumerate(lines):
        if line.startswith("(") and line.split(") ", 1)[-1].strip() == "Window":
            args = next((x for x in lines[i + 1:] if x.startswith("Arguments:")), "")
            groups = _top_level_lists(args)
            if len(groups) == 2 and (" ASC" in groups[1] or " DESC" in groups[1]):
                found.append(args)
    return found


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", BATCH_JOBS + sorted(UNPARTITIONED_WINDOW_OK))
def test_plan_shape(spark, name):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    plan = _plan(getattr(jobs, name)(spark, base))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan
    if name != "driver_name_duplicates":
        assert "ArrowEvalPython" not in plan
    if name in UNPARTITIONED_WINDOW_OK:
        assert unpartitioned_windows(plan)
    else:
        assert not unpartitioned_windows(plan)


def test_scan_prunes_columns(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    plan = _plan(jobs.pit_stop_by_finish(spark, base))
    assert "ReadSchema: struct<result_id:bigint,race_id:bigint,driver_id:bigint,position_order:int,published_at:timestamp_ntz>" in plan
