"""Check SQL (DuckDB dialect) stating what the deterministic jobs return.

Each statement reads the feed tables as views named match_lines,
player_lines, fixture_lines and season_files. They are brute-force
restatements (plain windows, correlated lookups, whole-table aggregates) used
by the tests to check the Spark jobs, which compute the same results with
skew-safe, distributed plans.
"""

from __future__ import annotations

# Club-name aliases (long name, short name), whole-value and case-sensitive.
ALIASES = [
    ("Manchester United", "Man United"),
    ("Manchester City", "Man City"),
    ("Tottenham", "Tottenham Hotspur"),
    ("Newcastle", "Newcastle United"),
]
WINDOWS = (3, 5, 10)
H2H = ["H2H_HomeGoals_Mean", "H2H_HomeGoals_Std", "H2H_Matches", "H2H_AwayGoals_Mean",
       "H2H_AwayGoals_Std", "H2H_HomeWinRate", "H2H_AwayWinRate", "H2H_DrawRate"]
ROLLING = ([f"{s}TeamForm_{n}" for n in WINDOWS for s in ("Home", "Away")]
           + [f"{s}Team{k}_{n}" for n in WINDOWS for s in ("Home", "Away")
              for k in ("ScoringRate", "ConcedingRate")])
SEASON = ["Season", "SeasonHomeGoals", "SeasonHomeWinRate", "SeasonAwayGoals", "SeasonAwayWinRate"]
FEATURES = ROLLING + H2H + SEASON


def _name(c: str) -> str:
    cases = " ".join(f"WHEN '{a}' THEN '{b}'" for a, b in ALIASES)
    return f"(CASE {c} {cases} ELSE {c} END)"


def _count(c: str) -> str:
    return (rf"(CASE WHEN regexp_full_match(trim({c}), '[0-9]+(\.0)?') "
            rf"THEN TRY_CAST(regexp_extract(trim({c}), '^([0-9]+)', 1) AS INTEGER) END)")


def _decimal(c: str) -> str:
    return (rf"(CASE WHEN regexp_full_match(trim({c}), '([0-9]+(\.[0-9]*)?|\.[0-9]+)') "
            rf"THEN TRY_CAST(trim({c}) AS DOUBLE) END)")


def _attendance(c: str) -> str:
    return (rf"(CASE WHEN regexp_full_match(trim({c}), '([0-9]{{1,3}}(,[0-9]{{3}})+|[0-9]+)') "
            rf"THEN TRY_CAST(replace(trim({c}), ',', '') AS BIGINT) END)")


def _date(c: str) -> str:
    return (f"(CASE WHEN regexp_full_match({c}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') "
            f"THEN CAST(try_strptime({c}, '%d/%m/%Y') AS DATE) "
            f"WHEN regexp_full_match({c}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{2}}') "
            f"THEN CAST(try_strptime(substr({c}, 1, 6) || '20' || substr({c}, 7, 2), '%d/%m/%Y') AS DATE) "
            f"WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) END)")


def _bad_goal(c: str) -> str:
    t = f"trim({c})"
    return (rf"coalesce({t} IS NOT NULL AND {t} <> '' AND {t} NOT IN ('NA', 'N/A', 'NaN', 'nan', 'null') "
            rf"AND NOT regexp_full_match({t}, '[0-9]+(\.0)?'), false)")


FILE_STATUS = """
file_status AS (
  SELECT file_id, path, kind, division, season, delivered_at,
    CASE WHEN header IS NULL THEN 'unreadable'
         WHEN len(list_filter(req, lambda x: NOT list_contains(header, x))) > 0 THEN 'missing_columns'
         ELSE 'ok' END AS status,
    CASE WHEN header IS NOT NULL AND len(list_filter(req, lambda x: NOT list_contains(header, x))) > 0
         THEN list_filter(req, lambda x: NOT list_contains(header, x)) ELSE CAST([] AS VARCHAR[]) END AS missing_columns
  FROM (SELECT *, CASE kind WHEN 'matches' THEN ['Date', 'HomeTeam', 'AwayTeam', 'FTHG', 'FTAG']
                            WHEN 'players' THEN ['Player', 'Team', 'Goals', 'Assists']
                            WHEN 'fixtures' THEN ['Date', 'HomeTeam', 'AwayTeam']
                            ELSE CAST([] AS VARCHAR[]) END AS req
        FROM season_files) s
)"""

TYPED = f"""
ml AS (
  SELECT DISTINCT * FROM match_lines
  WHERE file_id IN (SELECT file_id FROM file_status WHERE kind = 'matches' AND status = 'ok')
),
typed AS (
  SELECT file_id, line_no, Div, {_date('Date')} AS Date, Time, HomeTeam, AwayTeam,
    {_count('FTHG')} AS FTHG, {_count('FTAG')} AS FTAG, {_count('HTHG')} AS HTHG, {_count('HTAG')} AS HTAG,
    Referee, {_count('HS')} AS HS, {_count('"AS"')} AS "AS",
    {_decimal('B365H')} AS B365H, {_decimal('B365D')} AS B365D, {_decimal('B365A')} AS B365A,
    {_attendance('Attendance')} AS Attendance,
    Date AS raw_date, FTHG AS raw_fthg, FTAG AS raw_ftag, loaded_at
  FROM ml
),
typed_q AS (
  SELECT *,
    CASE WHEN coalesce(raw_date IS NOT NULL AND raw_date <> '' AND Date IS NULL, false) THEN 'bad_date'
         WHEN {_bad_goal('raw_fthg')} OR {_bad_goal('raw_ftag')} THEN 'bad_goals' END AS reason
  FROM typed
)"""

PLAYERS = f"""
pl AS (
  SELECT DISTINCT * FROM player_lines
  WHERE file_id IN (SELECT file_id FROM file_status WHERE kind = 'players' AND status = 'ok')
),
typed_players AS (
  SELECT file_id, line_no, Player, Team, Pos, {_count('Age')} AS Age, {_count('MP')} AS MP,
         {_count('Goals')} AS Goals, {_count('Assists')} AS Assists
  FROM pl
),
totals AS (
  SELECT Team, CAST(coalesce(sum(Goals), 0) AS BIGINT) AS Goals, CAST(coalesce(sum(Assists), 0) AS BIGINT) AS Assists
  FROM (SELECT {_name('Team')} AS Team, Goals, Assists FROM typed_players) p
  WHERE Team IS NOT NULL GROUP BY Team
)"""

PROCESSED = f"""
processed AS (
  SELECT t.file_id, t.line_no, t.Div, t.Date, t.Time, {_name('t.HomeTeam')} AS HomeTeam,
    {_name('t.AwayTeam')} AS AwayTeam, t.FTHG, t.FTAG, t.HTHG, t.HTAG, t.Referee, t.HS, t."AS",
    t.B365H, t.B365D, t.B365A, t.Attendance,
    h.Goals AS HomeTeamGoals, h.Assists AS HomeTeamAssists, a.Goals AS AwayTeamGoals, a.Assists AS AwayTeamAssists
  FROM typed_q t
  LEFT JOIN totals h ON h.Team = {_name('t.HomeTeam')}
  LEFT JOIN totals a ON a.Team = {_name('t.AwayTeam')}
  WHERE t.reason IS NULL
),
flagged AS (
  SELECT *,
    CASE WHEN FTHG IS NOT NULL AND FTAG IS NOT NULL AND FTHG > FTAG THEN 1 ELSE 0 END AS HomeTeamWin,
    CASE WHEN FTHG IS NOT NULL AND FTAG IS NOT NULL AND FTHG < FTAG THEN 1 ELSE 0 END AS AwayTeamWin,
    CASE WHEN FTHG IS NOT NULL AND FTAG IS NOT NULL AND FTHG = FTAG THEN 1 ELSE 0 END AS Draw,
    CAST(year(Date) AS INTEGER) AS Season
  FROM processed
)"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(parts)


BASE = _with(FILE_STATUS, TYPED, PLAYERS, PROCESSED)

# Per venue: club column and the source of each rate.
_VENUES = {
    "Home": ("HomeTeam", {"Form": "HomeTeamWin", "ScoringRate": "FTHG", "ConcedingRate": "FTAG"}),
    "Away": ("AwayTeam", {"Form": "AwayTeamWin", "ScoringRate": "FTAG", "ConcedingRate": "FTHG"}),
}


def _rolling_select() -> tuple[str, str]:
    cols, wins = [], []
    for side, (team, src) in _VENUES.items():
        for n in WINDOWS:
            w = f"{side.lower()}{n}"
            wins.append(f"{w} AS (PARTITION BY {team} ORDER BY Date ASC NULLS LAST, file_id, line_no "
                        f"ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)")
            for rate, s in src.items():
                cols.append(f"CASE WHEN {team} IS NOT NULL AND count({s}) OVER {w} = {n} "
                            f"THEN avg({s}) OVER {w} END AS {side}Team{rate}_{n}")
    return ", ".join(cols), ", ".join(wins)


_RCOLS, _RWINS = _rolling_select()
ROLLED = f"""
rolled AS (
  SELECT file_id, line_no, Date, HomeTeam, AwayTeam, {_RCOLS}
  FROM flagged WINDOW {_RWINS}
)"""

H2H_STATS = """
h2h AS (
  SELECT HomeTeam, AwayTeam, avg(FTHG) AS H2H_HomeGoals_Mean, stddev_samp(FTHG) AS H2H_HomeGoals_Std,
    count(FTHG) AS H2H_Matches, avg(FTAG) AS H2H_AwayGoals_Mean, stddev_samp(FTAG) AS H2H_AwayGoals_Std,
    avg(HomeTeamWin) AS H2H_HomeWinRate, avg(AwayTeamWin) AS H2H_AwayWinRate, avg(Draw) AS H2H_DrawRate
  FROM flagged WHERE HomeTeam IS NOT NULL AND AwayTeam IS NOT NULL GROUP BY HomeTeam, AwayTeam
)"""

SEASON_STATS = """
season_stats AS (
  SELECT Season, HomeTeam, avg(FTHG) AS SeasonHomeGoals, avg(HomeTeamWin) AS SeasonHomeWinRate
  FROM flagged WHERE Season IS NOT NULL AND HomeTeam IS NOT NULL GROUP BY Season, HomeTeam
)"""

FEATURES_RAW = f"""
features_raw AS (
  SELECT f.file_id, f.line_no, f.Date, f.HomeTeam, f.AwayTeam, f.FTHG, f.FTAG, f.HomeTeamWin, f.AwayTeamWin, f.Draw,
    {", ".join(f"r.{c}" for c in ROLLING)},
    {", ".join(f"h.{c}" for c in H2H)},
    f.Season, sh.SeasonHomeGoals, sh.SeasonHomeWinRate,
    sa.SeasonHomeGoals AS SeasonAwayGoals, sa.SeasonHomeWinRate AS SeasonAwayWinRate
  FROM flagged f
  JOIN rolled r ON r.file_id = f.file_id AND r.line_no = f.line_no
  LEFT JOIN h2h h ON h.HomeTeam = f.HomeTeam AND h.AwayTeam = f.AwayTeam
  LEFT JOIN season_stats sh ON sh.Season = f.Season AND sh.HomeTeam = f.HomeTeam
  LEFT JOIN season_stats sa ON sa.Season = f.Season AND sa.HomeTeam = f.AwayTeam
),
filled AS (
  SELECT file_id, line_no, Date, HomeTeam, AwayTeam, CAST(coalesce(FTHG, 0) AS INTEGER) AS FTHG,
    CAST(coalesce(FTAG, 0) AS INTEGER) AS FTAG, HomeTeamWin, AwayTeamWin, Draw,
    {", ".join(f"CAST(coalesce({c}, 0) AS DOUBLE) AS {c}" for c in FEATURES)}
  FROM features_raw
)"""

FEATURE_BASE = _with(FILE_STATUS, TYPED, PLAYERS, PROCESSED, ROLLED, H2H_STATS, SEASON_STATS, FEATURES_RAW)


def _scaled(c: str) -> str:
    return (f"CASE WHEN min({c}) OVER () = max({c}) OVER () THEN 0.0 "
            f"ELSE ({c} - avg({c}) OVER ()) / stddev_pop({c}) OVER () END + 0.0 AS {c}")


PROCESSED_COLUMNS = ("file_id, line_no, Div, Date, Time, HomeTeam, AwayTeam, FTHG, FTAG, HTHG, HTAG, Referee, "
                     'HS, "AS", B365H, B365D, B365A, Attendance, HomeTeamGoals, HomeTeamAssists, '
                     "AwayTeamGoals, AwayTeamAssists")

# ---------------------------------------------------------------- statements

VALIDATE_SOURCES = _with(FILE_STATUS) + """
, lines AS (
  SELECT file_id, 'matches' AS kind, line_no FROM match_lines
  UNION SELECT file_id, 'players', line_no FROM player_lines
  UNION SELECT file_id, 'fixtures', line_no FROM fixture_lines
)
SELECT s.file_id, s.path, s.kind, s.status, s.missing_columns,
  CAST((SELECT count(DISTINCT l.line_no) FROM lines l WHERE l.file_id = s.file_id AND l.kind = s.kind) AS BIGINT)
    AS n_lines
FROM file_status s"""

TYPED_MATCH_SCAN = _with(FILE_STATUS, TYPED) + """
SELECT file_id, line_no, Div, Date, Time, HomeTeam, AwayTeam, FTHG, FTAG, HTHG, HTAG, Referee, HS, "AS",
  B365H, B365D, B365A, Attendance FROM typed"""

TYPED_PLAYER_SCAN = _with(FILE_STATUS, PLAYERS) + "\nSELECT * FROM typed_players"

TYPED_FIXTURE_SCAN = _with(FILE_STATUS) + f"""
, fl AS (
  SELECT DISTINCT * FROM fixture_lines
  WHERE file_id IN (SELECT file_id FROM file_status WHERE kind = 'fixtures' AND status = 'ok')
)
SELECT file_id, line_no, Div, {_date('Date')} AS Date, Date AS date_text, Time, HomeTeam, AwayTeam FROM fl"""

STANDARDIZE_NAMES = _with(FILE_STATUS, TYPED) + f"""
SELECT file_id, line_no, {_name('HomeTeam')} AS HomeTeam, {_name('AwayTeam')} AS AwayTeam FROM typed"""

PARSE_DATES = _with(FILE_STATUS, TYPED) + """
SELECT file_id, line_no, raw_date AS date_text, Date,
  coalesce(raw_date IS NOT NULL AND raw_date <> '' AND Date IS NULL, false) AS bad FROM typed"""

UNION_SEASONS = _with(FILE_STATUS, TYPED) + f"""
SELECT file_id, line_no, Div, Date, Time, {_name('HomeTeam')} AS HomeTeam, {_name('AwayTeam')} AS AwayTeam,
  FTHG, FTAG, HTHG, HTAG, Referee, HS, "AS", B365H, B365D, B365A, Attendance FROM typed"""

QUARANTINE_BAD_LINES = _with(FILE_STATUS, TYPED) + """
SELECT file_id, line_no, reason, raw_date, raw_fthg, raw_ftag FROM typed_q WHERE reason IS NOT NULL"""

TEAM_PLAYER_TOTALS = _with(FILE_STATUS, PLAYERS) + "\nSELECT Team, Goals, Assists FROM totals"

JOIN_PLAYER_TOTALS = _with(FILE_STATUS, TYPED, PLAYERS) + f"""
SELECT t.file_id, t.line_no, {_name('t.HomeTeam')} AS HomeTeam, {_name('t.AwayTeam')} AS AwayTeam,
  h.Goals AS HomeTeamGoals, h.Assists AS HomeTeamAssists, a.Goals AS AwayTeamGoals, a.Assists AS AwayTeamAssists
FROM typed t
LEFT JOIN totals h ON h.Team = {_name('t.HomeTeam')}
LEFT JOIN totals a ON a.Team = {_name('t.AwayTeam')}"""

PROCESS_MATCHES = BASE + f"\nSELECT {PROCESSED_COLUMNS} FROM processed"

SORT_BY_DATE = BASE + """
SELECT file_id, line_no, Date, row_number() OVER (ORDER BY Date ASC NULLS LAST, file_id, line_no) AS row_pos
FROM processed"""

OUTCOME_FLAGS = BASE + "\nSELECT file_id, line_no, HomeTeamWin, AwayTeamWin, Draw FROM flagged"

SEASON_YEAR = BASE + "\nSELECT file_id, line_no, Season FROM flagged"

TARGET_LABEL = BASE + """
SELECT file_id, line_no, CASE WHEN coalesce(FTHG, 0) > coalesce(FTAG, 0) THEN 1 ELSE 0 END AS Target
FROM processed"""


def _rolling_statement(cols: list[str]) -> str:
    return _with(FILE_STATUS, TYPED, PLAYERS, PROCESSED, ROLLED) + \
        f"\nSELECT file_id, line_no, {', '.join(cols)} FROM rolled"


ROLLING_FORM = _rolling_statement([f"{s}TeamForm_{n}" for n in WINDOWS for s in ("Home", "Away")])
ROLLING_SCORING_RATE = _rolling_statement([f"{s}TeamScoringRate_{n}" for n in WINDOWS for s in ("Home", "Away")])
ROLLING_CONCEDING_RATE = _rolling_statement(
    [f"{s}TeamConcedingRate_{n}" for n in WINDOWS for s in ("Home", "Away")])
ROLLING_FEATURES = _rolling_statement(ROLLING)

_PRIOR_COLS = []
for _side, (_team, _src) in _VENUES.items():
    _cols = [f"{_side}Team{r}_{n}" for r in _src for n in WINDOWS]
    _PRIOR_COLS.append((_side, _team, _cols))

ROLLING_FORM_PRIOR = _with(FILE_STATUS, TYPED, PLAYERS, PROCESSED, ROLLED) + "\nSELECT f.file_id, f.line_no, " + \
    ", ".join(f"CASE WHEN f.Date IS NOT NULL THEN {c[:4].lower()}.{c} END AS {c}" for c in ROLLING) + \
    "\nFROM rolled f" + "".join(
        f"""
LEFT JOIN LATERAL (
  SELECT {", ".join(cols)} FROM rolled g
  WHERE g.{team} = f.{team} AND g.Date < f.Date
  ORDER BY g.Date DESC, g.file_id DESC, g.line_no DESC LIMIT 1
) {s.lower()} ON true""" for s, team, cols in _PRIOR_COLS)

HEAD_TO_HEAD_STATS = _with(FILE_STATUS, TYPED, PLAYERS, PROCESSED, H2H_STATS) + "\nSELECT * FROM h2h"

JOIN_HEAD_TO_HEAD = _with(FILE_STATUS, TYPED, PLAYERS, PROCESSED, H2H_STATS) + \
    f"\nSELECT f.file_id, f.line_no, {', '.join('h.' + c for c in H2H)} FROM flagged f " \
    "LEFT JOIN h2h h ON h.HomeTeam = f.HomeTeam AND h.AwayTeam = f.AwayTeam"

SEASON_HOME_STATS = _with(FILE_STATUS, TYPED, PLAYERS, PROCESSED, SEASON_STATS) + "\nSELECT * FROM season_stats"

JOIN_SEASON_STATS = _with(FILE_STATUS, TYPED, PLAYERS, PROCESSED, SEASON_STATS) + """
SELECT f.file_id, f.line_no, f.Season, sh.SeasonHomeGoals, sh.SeasonHomeWinRate,
  sa.SeasonHomeGoals AS SeasonAwayGoals, sa.SeasonHomeWinRate AS SeasonAwayWinRate
FROM flagged f
LEFT JOIN season_stats sh ON sh.Season = f.Season AND sh.HomeTeam = f.HomeTeam
LEFT JOIN season_stats sa ON sa.Season = f.Season AND sa.HomeTeam = f.AwayTeam"""

HEAD_TO_HEAD_ASOF = BASE + """
SELECT f.file_id, f.line_no,
  CASE WHEN s.n > 0 THEN s.hm END AS H2H_HomeGoals_Mean, CASE WHEN s.n > 0 THEN s.hs END AS H2H_HomeGoals_Std,
  CASE WHEN s.n > 0 THEN s.m END AS H2H_Matches, CASE WHEN s.n > 0 THEN s.am END AS H2H_AwayGoals_Mean,
  CASE WHEN s.n > 0 THEN s.a_s END AS H2H_AwayGoals_Std, CASE WHEN s.n > 0 THEN s.hw END AS H2H_HomeWinRate,
  CASE WHEN s.n > 0 THEN s.aw END AS H2H_AwayWinRate, CASE WHEN s.n > 0 THEN s.dr END AS H2H_DrawRate
FROM flagged f
LEFT JOIN LATERAL (
  SELECT count(*) AS n, avg(FTHG) AS hm, stddev_samp(FTHG) AS hs, count(FTHG) AS m, avg(FTAG) AS am,
    stddev_samp(FTAG) AS a_s, avg(HomeTeamWin) AS hw, avg(AwayTeamWin) AS aw, avg(Draw) AS dr
  FROM flagged g WHERE g.HomeTeam = f.HomeTeam AND g.AwayTeam = f.AwayTeam AND g.Date < f.Date
) s ON true"""

SEASON_STATS_ASOF = BASE + """
SELECT f.file_id, f.line_no, f.Season,
  CASE WHEN h.n > 0 THEN h.g END AS SeasonHomeGoals, CASE WHEN h.n > 0 THEN h.w END AS SeasonHomeWinRate,
  CASE WHEN a.n > 0 THEN a.g END AS SeasonAwayGoals, CASE WHEN a.n > 0 THEN a.w END AS SeasonAwayWinRate
FROM flagged f
LEFT JOIN LATERAL (
  SELECT count(*) AS n, avg(FTHG) AS g, avg(HomeTeamWin) AS w FROM flagged x
  WHERE x.HomeTeam = f.HomeTeam AND x.Season = f.Season AND x.Date < f.Date
) h ON true
LEFT JOIN LATERAL (
  SELECT count(*) AS n, avg(FTHG) AS g, avg(HomeTeamWin) AS w FROM flagged x
  WHERE x.HomeTeam = f.AwayTeam AND x.Season = f.Season AND x.Date < f.Date
) a ON true"""

FILL_NUMERIC = FEATURE_BASE + \
    f"\nSELECT file_id, line_no, FTHG, FTAG, HomeTeamWin, AwayTeamWin, Draw, {', '.join(FEATURES)} FROM filled"

STANDARD_SCALE = FEATURE_BASE + f"\nSELECT file_id, line_no, {', '.join(_scaled(c) for c in FEATURES)} FROM filled"

ENGINEER_FEATURES = FEATURE_BASE + \
    "\nSELECT file_id, line_no, Date, HomeTeam, AwayTeam, FTHG, FTAG, HomeTeamWin, AwayTeamWin, Draw, " + \
    ", ".join(_scaled(c) for c in FEATURES) + " FROM filled"

TRAINING_SET = FEATURE_BASE + \
    f"\nSELECT file_id, line_no, {', '.join(_scaled(c) for c in FEATURES)}, " \
    "CASE WHEN FTHG > FTAG THEN 1 ELSE 0 END AS Target FROM filled"

SCALING_STATS = FEATURE_BASE + "\n" + "\nUNION ALL\n".join(
    f"SELECT {i + 1} AS position, '{c}' AS feature, avg({c}) AS mean, stddev_pop({c}) AS std, "
    f"min({c}) AS min, max({c}) AS max FROM filled" for i, c in enumerate(FEATURES))

SELECT_FEATURES = FEATURE_BASE + "\n" + "\nUNION ALL\n".join(
    f"SELECT {i + 1} AS position, '{c}' AS feature FROM (SELECT 1 FROM filled LIMIT 1) one"
    for i, c in enumerate(FEATURES))

LATEST_FIXTURE_SCHEDULE = _with(FILE_STATUS) + f"""
, fl AS (
  SELECT DISTINCT * FROM fixture_lines
  WHERE file_id IN (SELECT file_id FROM file_status WHERE kind = 'fixtures' AND status = 'ok')
), fx AS (
  SELECT file_id, line_no, loaded_at, Div, {_date('Date')} AS Date, {_name('HomeTeam')} AS HomeTeam,
         {_name('AwayTeam')} AS AwayTeam FROM fl
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY Div, HomeTeam, AwayTeam
                               ORDER BY loaded_at DESC, file_id DESC, line_no DESC) AS rn,
         count(*) OVER (PARTITION BY Div, HomeTeam, AwayTeam) AS n_versions
  FROM fx WHERE HomeTeam IS NOT NULL AND AwayTeam IS NOT NULL
)
SELECT Div, HomeTeam, AwayTeam, Date, file_id, line_no, n_versions FROM ranked WHERE rn = 1"""

FIXTURES_WITHOUT_HISTORY = BASE + f"""
, fl AS (
  SELECT DISTINCT * FROM fixture_lines
  WHERE file_id IN (SELECT file_id FROM file_status WHERE kind = 'fixtures' AND status = 'ok')
), fx AS (
  SELECT file_id, line_no, {_date('Date')} AS Date, {_name('HomeTeam')} AS HomeTeam,
         {_name('AwayTeam')} AS AwayTeam FROM fl
), flags AS (
  SELECT file_id, line_no, HomeTeam, AwayTeam,
    NOT EXISTS (SELECT 1 FROM processed p WHERE p.HomeTeam = fx.HomeTeam AND p.Date < fx.Date) AS home_missing,
    NOT EXISTS (SELECT 1 FROM processed p WHERE p.AwayTeam = fx.AwayTeam AND p.Date < fx.Date) AS away_missing
  FROM fx WHERE Date IS NOT NULL
)
SELECT * FROM flags WHERE home_missing OR away_missing"""

HOT_TEAM_DETECTION = BASE + """
, sides AS (
  SELECT 'home' AS side, HomeTeam AS team FROM processed WHERE HomeTeam IS NOT NULL
  UNION ALL SELECT 'away', AwayTeam FROM processed WHERE AwayTeam IS NOT NULL
), counts AS (
  SELECT side, team, count(*) AS approx_lines FROM sides GROUP BY side, team
)
SELECT side, team, approx_lines FROM counts
WHERE approx_lines >= 0.01 * (SELECT count(*) FROM sides s WHERE s.side = counts.side)"""

_CUR = [f"{n}_{w}" for n in ("form", "scoring_rate", "conceding_rate") for w in WINDOWS]
_CUR_SRC = {"Home": [f"HomeTeam{r}_{w}" for r in ("Form", "ScoringRate", "ConcedingRate") for w in WINDOWS],
            "Away": [f"AwayTeam{r}_{w}" for r in ("Form", "ScoringRate", "ConcedingRate") for w in WINDOWS]}
CURRENT_TEAM_FORM = _with(FILE_STATUS, TYPED, PLAYERS, PROCESSED, ROLLED) + "\n" + "\nUNION ALL\n".join(
    f"""SELECT team, '{side.lower()}' AS venue, last_date, {", ".join(_CUR)} FROM (
  SELECT {side}Team AS team, Date AS last_date,
    {", ".join(f"{s} AS {d}" for s, d in zip(_CUR_SRC[side], _CUR))},
    row_number() OVER (PARTITION BY {side}Team ORDER BY Date DESC, file_id DESC, line_no DESC) AS rn
  FROM rolled WHERE {side}Team IS NOT NULL AND Date IS NOT NULL) x WHERE rn = 1"""
    for side in ("Home", "Away"))

TEAM_NAME_VARIANTS = """
WITH names AS (
  SELECT DISTINCT 'm' AS t, file_id, line_no, 'HomeTeam' AS c, HomeTeam AS name FROM match_lines
  UNION SELECT DISTINCT 'm', file_id, line_no, 'AwayTeam', AwayTeam FROM match_lines
  UNION SELECT DISTINCT 'p', file_id, line_no, 'Team', Team FROM player_lines
), mapped AS (
  SELECT """ + _name("name") + """ AS spelling FROM names WHERE name IS NOT NULL
), per AS (
  SELECT spelling, lower(trim(nfc_normalize(spelling))) AS group_key, count(*) AS n_lines FROM mapped GROUP BY spelling
)
SELECT spelling, group_key, n_lines FROM per
WHERE group_key IN (SELECT group_key FROM per GROUP BY group_key HAVING count(*) >= 2)"""


_PIT_ROLLING = ", ".join(f"{c[:4].lower()}.{c} AS {c}" for c in ROLLING)
_PIT_LATERALS = "".join(f"""
  LEFT JOIN LATERAL (
    SELECT {", ".join(cols)} FROM rolled g
    WHERE g.{team} = f.{team} AND g.Date < f.Date
    ORDER BY g.Date DESC, g.file_id DESC, g.line_no DESC LIMIT 1
  ) {s.lower()} ON true""" for s, team, cols in _PRIOR_COLS)

POINT_IN_TIME_FEATURES = _with(FILE_STATUS, TYPED, PLAYERS, PROCESSED, ROLLED) + f"""
, pit AS (
  SELECT f.file_id, f.line_no, f.Date, f.HomeTeam, f.AwayTeam, f.FTHG, f.FTAG, f.HomeTeamWin, f.AwayTeamWin, f.Draw,
    {_PIT_ROLLING},
    CASE WHEN p.n > 0 THEN p.hm END AS H2H_HomeGoals_Mean, CASE WHEN p.n > 0 THEN p.hs END AS H2H_HomeGoals_Std,
    CASE WHEN p.n > 0 THEN p.m END AS H2H_Matches, CASE WHEN p.n > 0 THEN p.am END AS H2H_AwayGoals_Mean,
    CASE WHEN p.n > 0 THEN p.a_s END AS H2H_AwayGoals_Std, CASE WHEN p.n > 0 THEN p.hw END AS H2H_HomeWinRate,
    CASE WHEN p.n > 0 THEN p.aw END AS H2H_AwayWinRate, CASE WHEN p.n > 0 THEN p.dr END AS H2H_DrawRate,
    f.Season,
    CASE WHEN sh.n > 0 THEN sh.g END AS SeasonHomeGoals, CASE WHEN sh.n > 0 THEN sh.w END AS SeasonHomeWinRate,
    CASE WHEN sa.n > 0 THEN sa.g END AS SeasonAwayGoals, CASE WHEN sa.n > 0 THEN sa.w END AS SeasonAwayWinRate
  FROM flagged f{_PIT_LATERALS}
  LEFT JOIN LATERAL (
    SELECT count(*) AS n, avg(FTHG) AS hm, stddev_samp(FTHG) AS hs, count(FTHG) AS m, avg(FTAG) AS am,
      stddev_samp(FTAG) AS a_s, avg(HomeTeamWin) AS hw, avg(AwayTeamWin) AS aw, avg(Draw) AS dr
    FROM flagged g WHERE g.HomeTeam = f.HomeTeam AND g.AwayTeam = f.AwayTeam AND g.Date < f.Date
  ) p ON true
  LEFT JOIN LATERAL (
    SELECT count(*) AS n, avg(FTHG) AS g, avg(HomeTeamWin) AS w FROM flagged x
    WHERE x.HomeTeam = f.HomeTeam AND x.Season = f.Season AND x.Date < f.Date
  ) sh ON true
  LEFT JOIN LATERAL (
    SELECT count(*) AS n, avg(FTHG) AS g, avg(HomeTeamWin) AS w FROM flagged x
    WHERE x.HomeTeam = f.AwayTeam AND x.Season = f.Season AND x.Date < f.Date
  ) sa ON true
  WHERE f.Date IS NOT NULL
), filled AS (
  SELECT file_id, line_no, Date, HomeTeam, AwayTeam, CAST(coalesce(FTHG, 0) AS INTEGER) AS FTHG,
    CAST(coalesce(FTAG, 0) AS INTEGER) AS FTAG, HomeTeamWin, AwayTeamWin, Draw,
    {", ".join(f"CAST(coalesce({c}, 0) AS DOUBLE) AS {c}" for c in FEATURES)},
    row_number() OVER (ORDER BY Date, file_id, line_no) AS rp, count(*) OVER () AS n_all
  FROM pit
), stats AS (
  SELECT {", ".join(f"avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}, min({c}) AS lo_{c}, max({c}) AS hi_{c}"
                    for c in FEATURES)}
  FROM filled WHERE rp <= n_all - ceil(0.2 * n_all)
)
SELECT file_id, line_no, Date, HomeTeam, AwayTeam, FTHG, FTAG, HomeTeamWin, AwayTeamWin, Draw,
  {", ".join(f"CASE WHEN lo_{c} = hi_{c} OR s_{c} = 0 THEN 0.0 ELSE ({c} - m_{c}) / s_{c} END + 0.0 AS {c}"
             for c in FEATURES)}
FROM filled, stats"""


RECONCILE_MATCH_FILES = _with(FILE_STATUS, TYPED) + """
, delivered AS (SELECT file_id, count(*) AS n, count(DISTINCT line_no) AS lines FROM match_lines GROUP BY 1),
bad AS (SELECT file_id, count(*) AS n FROM typed_q WHERE reason IS NOT NULL GROUP BY 1),
good AS (SELECT file_id, count(*) AS n FROM typed_q WHERE reason IS NULL GROUP BY 1),
files AS (SELECT file_id FROM match_lines UNION SELECT file_id FROM season_files WHERE kind = 'matches')
SELECT file_id, coalesce(s.status, 'uncatalogued') AS status, coalesce(d.n, 0) AS n_delivered,
  coalesce(d.n - d.lines, 0) AS n_copies,
  CASE WHEN s.status = 'ok' AND s.kind = 'matches' THEN 0 ELSE coalesce(d.lines, 0) END AS n_skipped,
  coalesce(b.n, 0) AS n_quarantined, coalesce(g.n, 0) AS n_processed
FROM files LEFT JOIN file_status s USING (file_id) LEFT JOIN delivered d USING (file_id)
  LEFT JOIN bad b USING (file_id) LEFT JOIN good g USING (file_id)"""

RESULT_CORRECTIONS = _with(FILE_STATUS, TYPED) + """
, pairs AS (
  SELECT file_id AS newer, lag(file_id) OVER (PARTITION BY division, season ORDER BY delivered_at, file_id) AS older
  FROM file_status WHERE kind = 'matches' AND status = 'ok' AND division IS NOT NULL
), usable AS (SELECT file_id, line_no, FTHG, FTAG FROM typed_q WHERE reason IS NULL),
new_lines AS (SELECT newer, older, line_no, FTHG, FTAG FROM pairs JOIN usable ON file_id = newer WHERE older IS NOT NULL),
old_lines AS (SELECT newer, older, line_no, FTHG, FTAG FROM pairs JOIN usable ON file_id = older)
SELECT coalesce(n.newer, o.newer) AS file_id, coalesce(n.older, o.older) AS previous_file_id,
  coalesce(n.line_no, o.line_no) AS line_no,
  CASE WHEN o.newer IS NULL THEN 'added' WHEN n.newer IS NULL THEN 'removed' ELSE 'amended' END AS change,
  o.FTHG AS old_fthg, o.FTAG AS old_ftag, n.FTHG AS new_fthg, n.FTAG AS new_ftag
FROM new_lines n FULL JOIN old_lines o ON n.newer = o.newer AND n.line_no = o.line_no
WHERE o.newer IS NULL OR n.newer IS NULL OR n.FTHG IS DISTINCT FROM o.FTHG OR n.FTAG IS DISTINCT FROM o.FTAG"""


LEAGUE_TABLES = _with(FILE_STATUS, TYPED) + f"""
, newest AS (
  SELECT file_id, division, season FROM file_status WHERE kind = 'matches' AND status = 'ok'
  QUALIFY row_number() OVER (PARTITION BY division, season ORDER BY delivered_at DESC, file_id DESC) = 1
), played AS (
  SELECT n.division, n.season, {_name("HomeTeam")} AS home, {_name("AwayTeam")} AS away, FTHG, FTAG
  FROM typed_q q JOIN newest n ON q.file_id = n.file_id WHERE reason IS NULL
), sides AS (
  SELECT division, season, home AS team, away AS opponent, FTHG AS own, FTAG AS other FROM played
  UNION ALL SELECT division, season, away, home, FTAG, FTHG FROM played
), clubs AS (
  SELECT division, season, team, count(*) AS played, count(*) FILTER (own > other) AS won,
    count(*) FILTER (own = other) AS drawn, count(*) FILTER (own < other) AS lost,
    CAST(sum(own) AS BIGINT) AS goals_for, CAST(sum(other) AS BIGINT) AS goals_against
  FROM sides WHERE own IS NOT NULL AND other IS NOT NULL AND team <> opponent GROUP BY ALL)
SELECT division, season, team,
  rank() OVER (PARTITION BY division, season
    ORDER BY 3 * won + drawn DESC, goals_for - goals_against DESC, goals_for DESC) AS position,
  played, won, drawn, lost, goals_for, goals_against, 3 * won + drawn AS points
FROM clubs"""

SCALING_STATS_BY_YEAR = FEATURE_BASE + """
, dated AS (SELECT *, year(Date) AS y FROM filled), years AS (SELECT DISTINCT y AS upto FROM dated)
""" + "\nUNION ALL\n".join(
    f"SELECT upto AS year, {i + 1} AS position, '{c}' AS feature, count(*) AS n_rows, avg({c}) AS mean, "
    f"stddev_pop({c}) AS std, min({c}) AS min, max({c}) AS max "
    "FROM years JOIN dated ON upto IS NULL OR y <= upto GROUP BY upto" for i, c in enumerate(FEATURES))


def oracle_queries() -> dict[str, str]:
    """Job name -> check SQL."""
    return {
        "validate_sources": VALIDATE_SOURCES,
        "typed_match_scan": TYPED_MATCH_SCAN,
        "typed_player_scan": TYPED_PLAYER_SCAN,
        "typed_fixture_scan": TYPED_FIXTURE_SCAN,
        "standardize_names": STANDARDIZE_NAMES,
        "parse_dates": PARSE_DATES,
        "union_seasons": UNION_SEASONS,
        "quarantine_bad_lines": QUARANTINE_BAD_LINES,
        "team_player_totals": TEAM_PLAYER_TOTALS,
        "join_player_totals": JOIN_PLAYER_TOTALS,
        "process_matches": PROCESS_MATCHES,
        "sort_by_date": SORT_BY_DATE,
        "outcome_flags": OUTCOME_FLAGS,
        "season_year": SEASON_YEAR,
        "target_label": TARGET_LABEL,
        "rolling_form": ROLLING_FORM,
        "rolling_scoring_rate": ROLLING_SCORING_RATE,
        "rolling_conceding_rate": ROLLING_CONCEDING_RATE,
        "rolling_features": ROLLING_FEATURES,
        "rolling_form_prior": ROLLING_FORM_PRIOR,
        "head_to_head_stats": HEAD_TO_HEAD_STATS,
        "join_head_to_head": JOIN_HEAD_TO_HEAD,
        "season_home_stats": SEASON_HOME_STATS,
        "join_season_stats": JOIN_SEASON_STATS,
        "head_to_head_asof": HEAD_TO_HEAD_ASOF,
        "season_stats_asof": SEASON_STATS_ASOF,
        "fill_numeric": FILL_NUMERIC,
        "standard_scale": STANDARD_SCALE,
        "engineer_features": ENGINEER_FEATURES,
        "training_set": TRAINING_SET,
        "scaling_stats": SCALING_STATS,
        "select_features": SELECT_FEATURES,
        "latest_fixture_schedule": LATEST_FIXTURE_SCHEDULE,
        "fixtures_without_history": FIXTURES_WITHOUT_HISTORY,
        "hot_team_detection": HOT_TEAM_DETECTION,
        "current_team_form": CURRENT_TEAM_FORM,
        "team_name_variants": TEAM_NAME_VARIANTS,
        "point_in_time_features": POINT_IN_TIME_FEATURES,
        "reconcile_match_files": RECONCILE_MATCH_FILES,
        "result_corrections": RESULT_CORRECTIONS,
        "league_tables": LEAGUE_TABLES,
        "scaling_stats_by_year": SCALING_STATS_BY_YEAR,
    }
