"""The catalogue of delivered files and typed scans of their lines.

Each line table holds CSV fields as text. A file is usable only when its header
holds the columns its kind requires; lines of other files are skipped by every
job. A line delivered twice (same file_id and line_no) is read once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.text import (
    attendance_from_text,
    count_from_text,
    date_from_text,
    decimal_from_text,
)

# Columns each kind of file must have in its header (case-sensitive, any order).
REQUIRED_COLUMNS = {
    "matches": ["Date", "HomeTeam", "AwayTeam", "FTHG", "FTAG"],
    "players": ["Player", "Team", "Goals", "Assists"],
    "fixtures": ["Date", "HomeTeam", "AwayTeam"],
}

LINE_KEY = ["file_id", "line_no"]

# Slots that mark where repeated lines may be; see distinct_lines.
HASH_SLOTS = 1 << 24


def _required_for_kind() -> F.Column:
    expr = F.when(F.lit(False), F.array().cast("array<string>"))
    for kind, names in REQUIRED_COLUMNS.items():
        expr = expr.when(F.col("kind") == kind, F.array(*[F.lit(n) for n in names]))
    return expr.otherwise(F.array().cast("array<string>"))


def file_status(season_files: DataFrame) -> DataFrame:
    """Status of each catalogued file from its header alone.

    Columns: file_id, path, kind, division, season, delivered_at, status,
    missing_columns. No line table is read.
    """
    required = _required_for_kind()
    missing = F.filter(required, lambda n: ~F.array_contains(F.col("header"), n))
    return season_files.select(
        "file_id", "path", "kind", "division", "season", "delivered_at",
        F.when(F.col("header").isNull(), F.lit("unreadable"))
        .when(F.size(missing) > 0, F.lit("missing_columns"))
        .otherwise(F.lit("ok")).alias("status"),
        F.when(F.col("header").isNotNull() & (F.size(missing) > 0), missing)
        .otherwise(F.array().cast("array<string>")).alias("missing_columns"),
    )


def valid_files(season_files: DataFrame, kind: str) -> DataFrame:
    """file_id (and catalogue fields) of files of ``kind`` with status 'ok'."""
    return (file_status(season_files)
            .filter((F.col("kind") == kind) & (F.col("status") == "ok"))
            .select("file_id", "division", "season", "delivered_at"))


def validate_sources(season_files: DataFrame, match_lines: DataFrame,
                     player_lines: DataFrame, fixture_lines: DataFrame) -> DataFrame:
    """One row per catalogued file: status, missing required columns, line count.

    n_lines counts distinct line numbers delivered for the file in the line
    table of its kind. The count is a two-level aggregate, partial on each
    executor, so no file's lines meet in one task before being reduced.
    """
    lines = (match_lines.select(*LINE_KEY, F.lit("matches").alias("kind"))
             .unionByName(player_lines.select(*LINE_KEY, F.lit("players").alias("kind")))
             .unionByName(fixture_lines.select(*LINE_KEY, F.lit("fixtures").alias("kind"))))
    counts = (lines.distinct()
              .groupBy("file_id", "kind").agg(F.count(F.lit(1)).alias("n_lines")))
    status = file_status(season_files)
    return (status.join(counts, ["file_id", "kind"], "left")
            .select("file_id", "path", "kind", "status", "missing_columns",
                    F.coalesce(F.col("n_lines"), F.lit(0)).cast("bigint").alias("n_lines")))


def distinct_lines(lines: DataFrame) -> DataFrame:
    """``lines.distinct()`` for tables in which few rows repeat.

    Only hashes of all rows are shuffled. Rows that share a slot with a repeated hash
    are compared in full; the others are unique and stay where they are.
    """
    mark = F.xxhash64(*lines.columns)
    repeated = lines.groupBy(mark.alias("_mark")).count().where(F.col("count") > 1)
    # At most HASH_SLOTS rows, however many lines repeat.
    slots = F.broadcast(repeated.select(F.pmod("_mark", F.lit(HASH_SLOTS)).alias("_slot")).distinct())
    placed = lines.withColumn("_slot", F.pmod(mark, F.lit(HASH_SLOTS)))
    return (placed.join(slots, "_slot", "left_anti").drop("_slot")
            .union(placed.join(slots, "_slot", "left_semi").drop("_slot").distinct()))


def lines_of_valid_files(lines: DataFrame, season_files: DataFrame, kind: str) -> DataFrame:
    """Lines of valid files of ``kind``, each (file_id, line_no) once.

    Repeated deliveries of a line are identical in every column. They are removed
    before parsing, so each line is parsed once.
    """
    # The planner broadcasts the valid-file list when its estimated size (from
    # the catalogue's file size) is under spark.sql.autoBroadcastJoinThreshold,
    # and sort-merges it otherwise; no extra job is spent on counting.
    ok = valid_files(season_files, kind).select("file_id")
    usable = lines.join(ok, "file_id", "left_semi")
    # A table read in few parts is dealt over all cores for parsing, at the cost of a shuffle.
    few = 2 * lines.rdd.getNumPartitions() <= lines.sparkSession.sparkContext.defaultParallelism
    return usable.distinct() if few else distinct_lines(usable)


def typed_match_columns(only: tuple[str, ...] | None = None) -> list:
    """Key and parsed columns of a match line; with ``only``, just those named."""
    parsed = {"Div": F.col("Div"), "Date": date_from_text("Date"), "Time": F.col("Time"),
              "HomeTeam": F.col("HomeTeam"), "AwayTeam": F.col("AwayTeam")}
    parsed |= {c: count_from_text(F.col(c)) for c in ("FTHG", "FTAG", "HTHG", "HTAG")}
    parsed |= {"Referee": F.col("Referee"), "HS": count_from_text("HS"), "AS": count_from_text("AS")}
    parsed |= {c: decimal_from_text(c) for c in ("B365H", "B365D", "B365A")}
    parsed["Attendance"] = attendance_from_text("Attendance")
    return ["file_id", "line_no", *[c.alias(name) for name, c in parsed.items() if only is None or name in only]]


def typed_match_scan(match_lines: DataFrame, season_files: DataFrame,
                     keep_raw: bool = False, only: tuple[str, ...] | None = None) -> DataFrame:
    """Match lines of valid season files with every value parsed from its text.

    Team names, division, time and referee stay exactly as delivered. With
    ``keep_raw`` the delivered Date/FTHG/FTAG text and loaded_at are kept as
    raw_date, raw_fthg, raw_ftag, loaded_at (for quarantine and streaming).
    ``only`` names the columns to return; others are neither read nor compared
    when repeated lines are removed.
    """
    raw = ["Date", "FTHG", "FTAG", "loaded_at"] if keep_raw else []
    if only is not None:
        match_lines = match_lines.select("file_id", "line_no", *dict.fromkeys([*only, *raw]))
    cols = typed_match_columns(only)
    if keep_raw:
        cols += [F.col("Date").alias("raw_date"), F.col("FTHG").alias("raw_fthg"),
                 F.col("FTAG").alias("raw_ftag"), "loaded_at"]
    return lines_of_valid_files(match_lines, season_files, "matches").select(*cols)


def typed_player_scan(player_lines: DataFrame, season_files: DataFrame) -> DataFrame:
    """Squad lines of valid squad files with counts parsed; names as delivered."""
    lines = lines_of_valid_files(player_lines, season_files, "players")
    return lines.select(
        "file_id", "line_no", "Player", "Team", "Pos",
        count_from_text("Age").alias("Age"), count_from_text("MP").alias("MP"),
        count_from_text("Goals").alias("Goals"), count_from_text("Assists").alias("Assists"),
    )


def typed_fixture_scan(fixture_lines: DataFrame, season_files: DataFrame,
                       keep_loaded_at: bool = False) -> DataFrame:
    """Fixture lines of valid fixture files with dates parsed; text kept as date_text."""
    lines = lines_of_valid_files(fixture_lines, season_files, "fixtures")
    cols = ["file_id", "line_no", "Div", date_from_text("Date").alias("Date"),
            F.col("Date").alias("date_text"), "Time", "HomeTeam", "AwayTeam"]
    if keep_loaded_at:
        cols.append("loaded_at")
    return lines.select(*cols)
