"""Header CSV output reads back to the same values."""

from __future__ import annotations

import uuid

import pytest
from touchline.plans.process import process_csv_folders
from touchline.session import run_dir


def test_folders_become_the_processed_table(spark, tmp_path):
    # Made-up results, one with unreadable goals.
    for folder, text in (("matches", "Date,HomeTeam,AwayTeam,FTHG,FTAG\n01/02/2020,Manchester City,Hull,2.0,NA\n"
                          "01/02/2020,Hull,York,x,1\n"), ("squads", "Player,Team,Goals,Assists\nA,Man City,3,1\nB,Man City,3,1\n")):
        (tmp_path / folder).mkdir()
        (tmp_path / folder / "f.csv").write_text(text)
    out = run_dir(spark, "folders")
    got = process_csv_folders(spark, str(tmp_path / "matches"), str(tmp_path / "squads"), out).collect()
    assert [(r.source, str(r.Date), r.HomeTeam, r.FTHG, r.FTAG, r.HomeTeamGoals, r.AwayTeamGoals) for r in got] == [
        ("f.csv", "2020-02-01", "Man City", 2, None, 6, None)]
    assert [r.reason for r in spark.read.parquet(f"{out}/quarantine").collect()] == ["bad_goals"]
    with pytest.raises(ValueError, match="no valid season file"):
        process_csv_folders(spark, str(tmp_path / "squads"), str(tmp_path / "squads"), out)
