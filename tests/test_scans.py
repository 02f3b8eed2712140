"""Jobs read only the tables and columns they need."""

from __future__ import annotations

from tests.compare import rows_moved
from touchline import jobs
from touchline.sources.catalog import distinct_lines


def test_season_year_reads_four_columns(spark, tiny_dir):
    plan = jobs.season_year(spark, tiny_dir)._jdf.queryExecution().executedPlan().toString()
    assert "Referee" not in plan and "player_lines" not in plan


def test_only_repeated_lines_move(spark):
    rows = [(i // 50, i % 50, f"note {i}" if i % 3 else None) for i in range(1000)]
    repeated = rows[:7] + rows[:3] + [(0, 0, "another note")]
    lines = spark.createDataFrame(rows + repeated, "file_id bigint, line_no int, note string")
    assert sorted(map(repr, map(tuple, distinct_lines(lines).collect()))) == sorted(map(repr, {*rows, *repeated}))
    assert rows_moved(distinct_lines(lines), "note") <= 17
