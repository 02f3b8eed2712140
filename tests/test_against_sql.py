"""Every job with check SQL returns exactly what the SQL states."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows, duck_frame
from touchline import jobs
from touchline.oracle import oracle_queries

ALL = sorted(oracle_queries())
# Jobs checked on the dirty copy of the tables too (nulls, repeats, bad text).
ODD = ["validate_sources", "typed_match_scan", "typed_player_scan", "typed_fixture_scan",
       "quarantine_bad_lines", "process_matches", "rolling_features", "rolling_form_prior",
       "head_to_head_asof", "season_stats_asof", "engineer_features", "team_name_variants",
       "latest_fixture_schedule", "current_team_form", "sort_by_date", "point_in_time_features",
       "reconcile_match_files", "result_corrections", "league_tables", "scaling_stats_by_year"]


@pytest.mark.parametrize("name", ALL)
def test_tiny(spark, tiny_dir, name):
    expected = duck_frame(tiny_dir, oracle_queries()[name])
    assert_same_rows(getattr(jobs, name)(spark, tiny_dir), expected)


@pytest.mark.parametrize("name", ODD)
def test_odd(spark, odd_dir, name):
    expected = duck_frame(odd_dir, oracle_queries()[name])
    assert_same_rows(getattr(jobs, name)(spark, odd_dir), expected)
