"""Raw feeds to the processed match table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators.clean import (
    drop_quarantined,
    join_player_totals,
    quarantine_bad_lines,
    standardize_names,
    team_player_totals,
)
from touchline.session import materialize, read_table, run_dir
from touchline.functions.text import count_from_text
from touchline.sources.catalog import (
    REQUIRED_COLUMNS,
    file_status,
    typed_match_columns,
    typed_match_scan,
    typed_player_scan,
    valid_files,
)
from touchline.sources.csv import read_csv_folder

PROCESSED_COLUMNS = [
    "file_id", "line_no", "Div", "Date", "Time", "HomeTeam", "AwayTeam", "FTHG", "FTAG",
    "HTHG", "HTAG", "Referee", "HS", "AS", "B365H", "B365D", "B365A", "Attendance",
    "HomeTeamGoals", "HomeTeamAssists", "AwayTeamGoals", "AwayTeamAssists",
]


class Feeds:
    """The four raw feed tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.match_lines = read_table(spark, data_dir, "match_lines")
        self.player_lines = read_table(spark, data_dir, "player_lines")
        self.fixture_lines = read_table(spark, data_dir, "fixture_lines")
        self.season_files = read_table(spark, data_dir, "season_files")


def require_valid_match_files(season_files: DataFrame) -> None:
    """Fail when no catalogued match file is usable."""
    if valid_files(season_files, "matches").limit(1).count() == 0:
        raise ValueError("no valid match file: every season file is unreadable or lacks a required column")


def union_seasons(match_lines: DataFrame, season_files: DataFrame) -> DataFrame:
    """Typed lines of every valid season file, names standardised, by column name."""
    require_valid_match_files(season_files)
    return standardize_names(typed_match_scan(match_lines, season_files))


def processed_matches(match_lines: DataFrame, season_files: DataFrame,
                      player_lines: DataFrame, typed_raw: DataFrame | None = None) -> DataFrame:
    """The processed match table, lazily: valid, typed, unquarantined lines with
    standardised names and both clubs' squad totals. ``typed_raw`` may pass an
    already computed raw-keeping typed scan."""
    require_valid_match_files(season_files)
    if typed_raw is None:
        typed_raw = typed_match_scan(match_lines, season_files, keep_raw=True)
    typed = drop_quarantined(typed_raw).drop("loaded_at")
    totals = team_player_totals(typed_player_scan(player_lines, season_files))
    return join_player_totals(standardize_names(typed), totals).select(*PROCESSED_COLUMNS)


def match_results(match_lines: DataFrame, season_files: DataFrame) -> DataFrame:
    """Key, Date, HomeTeam, AwayTeam, FTHG and FTAG of the processed table,
    lazily and without reading squads or any other column."""
    require_valid_match_files(season_files)
    typed = typed_match_scan(match_lines, season_files, keep_raw=True,
                             only=("Date", "HomeTeam", "AwayTeam", "FTHG", "FTAG"))
    return standardize_names(drop_quarantined(typed).drop("loaded_at")).select(
        "file_id", "line_no", "Date", "HomeTeam", "AwayTeam", "FTHG", "FTAG")


def quarantine(match_lines: DataFrame, season_files: DataFrame) -> DataFrame:
    """Lines of valid files with unreadable date or goal text."""
    return quarantine_bad_lines(typed_match_scan(match_lines, season_files, keep_raw=True))


def process_matches(feeds: Feeds, out_dir: str) -> DataFrame:
    """Write the processed table (ordered by Date nulls last, file_id, line_no)
    to ``out_dir``/processed, the quarantine to ``out_dir``/quarantine and the files
    it skips to ``out_dir``/skipped_files, replacing earlier output; return the
    processed table as read back."""
    require_valid_match_files(feeds.season_files)
    skipped = file_status(feeds.season_files).where("status <> 'ok' and kind in ('matches', 'players')")
    skipped.write.mode("overwrite").parquet(f"{out_dir}/skipped_files")
    # Both outputs come from one typed scan, written once.
    typed = materialize(typed_match_scan(feeds.match_lines, feeds.season_files, keep_raw=True),
                        run_dir(feeds.spark, "typed"))
    quarantine_bad_lines(typed).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    table = processed_matches(feeds.match_lines, feeds.season_files, feeds.player_lines, typed)
    (table.orderBy(F.col("Date").asc_nulls_last(), "file_id", "line_no")
     .write.mode("overwrite").parquet(f"{out_dir}/processed"))
    return feeds.spark.read.parquet(f"{out_dir}/processed")


def process_csv_folders(spark: SparkSession, match_dir: str, squad_dir: str, out_dir: str) -> DataFrame:
    """The processed match table of a folder of season files and one of squad files.

    Every line counts, equal ones too; ``source`` names its file. Writes processed,
    quarantine and skipped_files below ``out_dir``, replacing earlier output, and
    returns the processed table as read back. Fails without a valid season file.
    """
    columns = ["Div", "Date", "Time", "HomeTeam", "AwayTeam", "FTHG", "FTAG", "HTHG", "HTAG", "Referee", "HS", "AS",
               "B365H", "B365D", "B365A", "Attendance"]
    lines, skipped = read_csv_folder(spark, match_dir, columns, REQUIRED_COLUMNS["matches"])
    squads, skipped_squads = read_csv_folder(spark, squad_dir, ["Team", "Goals", "Assists"], REQUIRED_COLUMNS["players"])
    skipped.union(skipped_squads).write.mode("overwrite").parquet(f"{out_dir}/skipped_files")
    if lines.isEmpty():
        raise ValueError(f"no valid season file with lines in {match_dir}")
    keyed = lines.withColumns({"file_id": F.col("source"), "line_no": F.lit(None).cast("int")})
    typed = materialize(keyed.select(*typed_match_columns(), F.col("Date").alias("raw_date"), F.col("FTHG").alias("raw_fthg"),
                                     F.col("FTAG").alias("raw_ftag")), run_dir(spark, "typed"))
    quarantine_bad_lines(typed).drop("line_no").withColumnRenamed("file_id", "source") \
        .write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    totals = team_player_totals(squads.select("Team", *[count_from_text(c).alias(c) for c in ("Goals", "Assists")]))
    table = join_player_totals(standardize_names(drop_quarantined(typed)), totals)
    table.select(F.col("file_id").alias("source"), *PROCESSED_COLUMNS[2:]).write.mode("overwrite").parquet(f"{out_dir}/processed")
    return spark.read.parquet(f"{out_dir}/processed")
