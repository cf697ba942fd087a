"""Reference SQL (DuckDB dialect) stating what queries return.

Each constant is one self-contained statement over views named after the
input tables.  They restate the rules independently of the Spark plans (a
different engine and, for rounding, integer arithmetic instead of decimals),
so tests compare every job that has one with its statement.
"""

from __future__ import annotations

# Current balls: valid rows, names trimmed (empty -> null), latest recorded_at per delivery_id.
CURRENT_BALLS_CTE = """
valid AS (
  SELECT delivery_id, match_id, innings, over_no, ball_in_over,
         nullif(trim(batsman), '') AS batsman, nullif(trim(non_striker), '') AS non_striker,
         nullif(trim(bowler), '') AS bowler, runs, is_wicket, dismissal_kind,
         nullif(trim(player_out), '') AS player_out, recorded_at
  FROM deliveries
  WHERE runs IN (0, 1, 2, 3, 4, 6) AND innings IN (1, 2) AND over_no BETWEEN 1 AND 20
    AND ball_in_over BETWEEN 1 AND 6 AND nullif(trim(batsman), '') IS NOT NULL
),
cur AS (
  SELECT * EXCLUDE (rn), (over_no - 1) * 6 + ball_in_over AS ball_number FROM (
    SELECT *, row_number() OVER (PARTITION BY delivery_id ORDER BY recorded_at DESC) AS rn FROM valid)
  WHERE rn = 1
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(c.strip() for c in ctes) + "\n"


def _half_up(num: str, den: str) -> str:
    """round(num / den, 2) half up, for non-negative integers, as a double (null when den = 0)."""
    return f"(CASE WHEN ({den}) <> 0 THEN ((200 * ({num}) + ({den})) // (2 * ({den}))) / 100.0 END)"


def _half_even(num: str, den: str) -> str:
    """round(num / den, 2) half to even, for non-negative integers, as a double."""
    q = f"((100 * ({num})) // ({den}))"
    rem = f"(100 * ({num}) - {q} * ({den}))"
    return (f"(({q} + CASE WHEN 2 * {rem} > ({den}) THEN 1 "
            f"WHEN 2 * {rem} = ({den}) AND {q} % 2 = 1 THEN 1 ELSE 0 END) / 100.0)")


def _scaled(num: str, den: str) -> str:
    """num / den as an integer scaled by 10^18 (floor)."""
    return f"(({num})::HUGEINT * 1000000000000000000 // ({den}))"


def _mean_half_even(scaled_sum: str, n: str) -> str:
    """Half-even rounding at 2 places of a mean held as a sum of 10^18-scaled values.

    A value within 1e-9 of a half-way point (in hundredths) counts as a tie.
    """
    x = f"(({scaled_sum}) / ({n}) / 10000000000000000.0)"
    return (f"((CASE WHEN abs({x} - floor({x}) - 0.5) < 1e-9 THEN floor({x}) + floor({x}) % 2 "
            f"ELSE floor({x} + 0.5) END) / 100.0)")


CODE_POINT_SUM = "list_sum(list_transform(string_split({n}, ''), lambda c: unicode(c)))"


def _batter_cluster(n: str) -> str:
    s = CODE_POINT_SUM.format(n=n)
    return f"(CASE WHEN {s} % 23 <> 0 THEN ({s} % 10)::INTEGER END)"


def _bowler_cluster(n: str) -> str:
    s = CODE_POINT_SUM.format(n=n)
    return f"(CASE WHEN {s} % 11 <> 9 THEN ({s} % 7)::INTEGER END)"


BOWLER_WICKET = "is_wicket AND dismissal_kind IS DISTINCT FROM 'run out'"

INNINGS_TOTALS_SQL = _with(CURRENT_BALLS_CTE) + """
SELECT match_id, innings, sum(runs)::BIGINT AS runs,
       count(*) FILTER (WHERE is_wicket)::BIGINT AS wickets, count(*)::BIGINT AS balls
FROM cur GROUP BY match_id, innings"""

INNINGS_SEQUENCES_SQL = _with(CURRENT_BALLS_CTE) + """
SELECT match_id, innings,
       list(runs ORDER BY ball_number, delivery_id) AS runs_by_ball,
       coalesce(list(ball_number ORDER BY ball_number) FILTER (WHERE is_wicket), []::INTEGER[]) AS wicket_balls
FROM cur GROUP BY match_id, innings"""

RUNNING_TOTALS_SQL = _with(CURRENT_BALLS_CTE) + """
SELECT delivery_id, match_id, innings, ball_number::INTEGER AS ball_number, runs,
       (sum(runs) OVER w)::BIGINT AS score, (sum(is_wicket::INTEGER) OVER w)::BIGINT AS wickets_so_far
FROM cur
WINDOW w AS (PARTITION BY match_id, innings ORDER BY ball_number, delivery_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

OVER_BY_OVER_SCORES_SQL = _with(CURRENT_BALLS_CTE, """
o AS (SELECT match_id, innings, over_no, sum(runs)::BIGINT AS runs_in_over,
             count(*) FILTER (WHERE is_wicket)::BIGINT AS wickets_in_over
      FROM cur GROUP BY match_id, innings, over_no)""", """
fb AS (SELECT match_id, innings, over_no, bowler FROM (
         SELECT *, row_number() OVER (PARTITION BY match_id, innings, over_no
                                      ORDER BY ball_in_over, delivery_id) AS r FROM cur) WHERE r = 1)""") + """
SELECT o.match_id, o.innings, o.over_no, fb.bowler, runs_in_over, wickets_in_over,
       (sum(runs_in_over) OVER w)::BIGINT AS score_after, (sum(wickets_in_over) OVER w)::BIGINT AS wickets_after
FROM o JOIN fb ON o.match_id = fb.match_id AND o.innings = fb.innings AND o.over_no = fb.over_no
WINDOW w AS (PARTITION BY o.match_id, o.innings ORDER BY o.over_no
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

OVER_NUMBER_RUN_RATES_SQL = _with(CURRENT_BALLS_CTE, """
o AS (SELECT match_id, innings, over_no, sum(runs) AS r, count(*) FILTER (WHERE is_wicket) AS w
      FROM cur GROUP BY match_id, innings, over_no)""") + """
SELECT over_no, count(*)::BIGINT AS innings, sum(r) / count(*) AS avg_runs, sum(w) / count(*) AS avg_wickets
FROM o GROUP BY over_no"""

BATTING_SCORECARDS_SQL = _with(CURRENT_BALLS_CTE, """
f AS (SELECT match_id, innings, batsman AS player_name, sum(runs)::BIGINT AS runs, count(*)::BIGINT AS balls,
             count(*) FILTER (WHERE runs = 4)::BIGINT AS fours, count(*) FILTER (WHERE runs = 6)::BIGINT AS sixes,
             count(*) FILTER (WHERE runs = 0 AND NOT is_wicket)::BIGINT AS dots
      FROM cur GROUP BY match_id, innings, batsman)""", """
o AS (SELECT match_id, innings, player_out AS player_name, dismissal_kind FROM (
        SELECT *, row_number() OVER (PARTITION BY match_id, innings, player_out
                                     ORDER BY ball_number, delivery_id) AS r
        FROM cur WHERE player_out IS NOT NULL) WHERE r = 1)""") + """
SELECT f.match_id, f.innings, f.player_name, runs, balls, fours, sixes, dots,
       o.player_name IS NOT NULL AS out, o.dismissal_kind
FROM f LEFT JOIN o ON f.match_id = o.match_id AND f.innings = o.innings AND f.player_name = o.player_name"""

BOWLING_SCORECARDS_SQL = _with(CURRENT_BALLS_CTE, f"""
ov AS (SELECT match_id, innings, bowler, over_no, count(*) AS balls, sum(runs) AS runs,
              count(*) FILTER (WHERE {BOWLER_WICKET}) AS wickets, count(*) FILTER (WHERE runs = 0) AS dots,
              count(DISTINCT ball_in_over) AS nb
       FROM cur WHERE bowler IS NOT NULL GROUP BY match_id, innings, bowler, over_no)""") + """
SELECT match_id, innings, bowler AS player_name, sum(balls)::BIGINT AS balls, sum(runs)::BIGINT AS runs,
       sum(wickets)::BIGINT AS wickets, sum(dots)::BIGINT AS dots,
       count(*) FILTER (WHERE nb = 6 AND runs = 0)::BIGINT AS maidens
FROM ov GROUP BY match_id, innings, bowler"""

PARTNERSHIPS_SQL = _with(CURRENT_BALLS_CTE) + """
SELECT match_id, innings, least(batsman, non_striker) AS player_a, greatest(batsman, non_striker) AS player_b,
       sum(runs)::BIGINT AS runs, count(*)::BIGINT AS balls
FROM cur WHERE batsman IS NOT NULL AND non_striker IS NOT NULL
GROUP BY match_id, innings, least(batsman, non_striker), greatest(batsman, non_striker)"""

BATTING_STATS_SQL = _with(CURRENT_BALLS_CTE, """
f AS (SELECT batsman AS player_name, sum(runs) AS runs, count(*) AS balls FROM cur GROUP BY batsman)""", """
o AS (SELECT player_out AS player_name, count(*) AS outs FROM cur WHERE player_out IS NOT NULL GROUP BY player_out)""") + f"""
SELECT f.player_name, runs::BIGINT AS runs, balls::BIGINT AS balls, coalesce(outs, 0)::BIGINT AS outs,
       {_half_up('runs', 'coalesce(outs, 0)')} AS batting_average,
       {_half_up('100 * runs', 'balls')} AS strike_rate
FROM f LEFT JOIN o ON f.player_name = o.player_name"""

BOWLING_STATS_SQL = _with(CURRENT_BALLS_CTE, f"""
s AS (SELECT bowler AS player_name, sum(runs) AS r, count(*) AS b,
             count(*) FILTER (WHERE {BOWLER_WICKET}) AS w
      FROM cur WHERE bowler IS NOT NULL GROUP BY bowler)""") + f"""
SELECT player_name, r::BIGINT AS runs_conceded, b::BIGINT AS balls, w::BIGINT AS wickets, b / 6 AS overs,
       {_half_up('r', 'w')} AS bowling_average, {_half_up('6 * r', 'b')} AS economy_rate,
       {_half_up('b', 'w')} AS bowling_strike_rate
FROM s"""

_PAIR_COUNTS_CTE = """
pc AS (SELECT batsman, bowler, count(*) AS b,
              count(*) FILTER (WHERE runs = 0) AS n0, count(*) FILTER (WHERE runs = 1) AS n1,
              count(*) FILTER (WHERE runs = 2) AS n2, count(*) FILTER (WHERE runs = 3) AS n3,
              count(*) FILTER (WHERE runs = 4) AS n4, count(*) FILTER (WHERE runs = 6) AS n6,
              count(*) FILTER (WHERE is_wicket AND player_out = batsman) AS t
       FROM cur WHERE batsman IS NOT NULL AND bowler IS NOT NULL GROUP BY batsman, bowler)"""

_RUNS = (0, 1, 2, 3, 4, 6)

PAIR_OUTCOMES_SQL = _with(CURRENT_BALLS_CTE, _PAIR_COUNTS_CTE) + (
    "SELECT batsman, bowler, b::BIGINT AS balls, "
    + ", ".join(f"n{r} / b AS P{r}" for r in _RUNS) + " FROM pc")

PAIR_DISMISSALS_SQL = _with(CURRENT_BALLS_CTE, _PAIR_COUNTS_CTE) + """
SELECT batsman, bowler, t::BIGINT AS no_of_times, b::BIGINT AS no_of_balls, t / b AS p_out, 1 - t / b AS p_not_out
FROM pc WHERE t >= 1"""

PAIR_SURVIVAL_ALL_PAIRS_SQL = _with(CURRENT_BALLS_CTE, _PAIR_COUNTS_CTE) + """
SELECT batsman, bowler, t::BIGINT AS no_of_times, b::BIGINT AS no_of_balls, t / b AS p_out, 1 - t / b AS p_not_out
FROM pc"""

PAIR_MATCHUP_TABLE_SQL = _with(CURRENT_BALLS_CTE, _PAIR_COUNTS_CTE) + (
    "SELECT batsman, bowler, "
    + ", ".join(f"{_half_even(f'n{r}', 'b')} AS P{r}" for r in _RUNS)
    + f", CASE WHEN t >= 1 THEN {_half_even('b - t', 'b')} END AS p_not_out FROM pc")

CLUSTER_MATCHUP_TABLE_SQL = _with(CURRENT_BALLS_CTE, _PAIR_COUNTS_CTE, f"""
cl AS (SELECT *, {_bowler_cluster('bowler')} AS bowler_cluster, {_batter_cluster('batsman')} AS batsman_cluster
       FROM pc)""", """
sums AS (SELECT bowler_cluster, batsman_cluster, count(*) AS n,
                """ + ", ".join(f"sum({_scaled(f'n{r}', 'b')}) AS s{r}" for r in _RUNS) + f""",
                count(*) FILTER (WHERE t >= 1) AS nd,
                sum(CASE WHEN t >= 1 THEN {_scaled('b - t', 'b')} END) AS sd
         FROM cl WHERE bowler_cluster IS NOT NULL AND batsman_cluster IS NOT NULL
         GROUP BY bowler_cluster, batsman_cluster)""") + (
    "SELECT bowler_cluster, batsman_cluster, "
    + ", ".join(f"{_mean_half_even(f's{r}', 'n')} AS P{r}" for r in _RUNS)
    + f", CASE WHEN nd > 0 THEN {_mean_half_even('sd', 'nd')} END AS p_not_out FROM sums")

BATTER_OUTCOME_RATES_SQL = _with(CURRENT_BALLS_CTE) + """
SELECT batsman AS player_name, count(*)::BIGINT AS balls,
       count(*) FILTER (WHERE runs = 0 AND NOT is_wicket) / count(*) AS dot_share,
       count(*) FILTER (WHERE runs IN (4, 6)) / count(*) AS boundary_share,
       count(*) FILTER (WHERE player_out = batsman) / count(*) AS dismissal_rate
FROM cur GROUP BY batsman"""

BOWLER_OUTCOME_RATES_SQL = _with(CURRENT_BALLS_CTE) + f"""
SELECT bowler AS player_name, count(*)::BIGINT AS balls,
       count(*) FILTER (WHERE runs = 0) / count(*) AS dot_share,
       count(*) FILTER (WHERE runs IN (4, 6)) / count(*) AS boundary_share,
       count(*) FILTER (WHERE {BOWLER_WICKET}) / count(*) AS wicket_rate
FROM cur WHERE bowler IS NOT NULL GROUP BY bowler"""

DISMISSAL_KIND_COUNTS_SQL = _with(CURRENT_BALLS_CTE) + """
SELECT bowler AS player_name, coalesce(dismissal_kind, 'unknown') AS dismissal_kind, count(*)::BIGINT AS wickets
FROM cur WHERE is_wicket AND bowler IS NOT NULL GROUP BY bowler, coalesce(dismissal_kind, 'unknown')"""

PLAYER_MATCH_COUNTS_SQL = _with(CURRENT_BALLS_CTE, """
ap AS (SELECT DISTINCT match_id, unnest([batsman, non_striker, bowler]) AS player_name FROM cur)""") + """
SELECT player_name, count(DISTINCT ap.match_id)::BIGINT AS matches, min(m.season) AS first_season,
       max(m.season) AS last_season
FROM ap LEFT JOIN matches m ON ap.match_id = m.match_id
WHERE player_name IS NOT NULL GROUP BY player_name"""

BATTER_FORM_ROLLING_SQL = _with(CURRENT_BALLS_CTE, """
pm AS (SELECT batsman AS player_name, c.match_id, m.start_at, sum(runs)::BIGINT AS runs, count(*)::BIGINT AS balls
       FROM cur c JOIN matches m ON c.match_id = m.match_id GROUP BY batsman, c.match_id, m.start_at)""") + """
SELECT player_name, match_id, start_at,
       (row_number() OVER (PARTITION BY player_name ORDER BY start_at, match_id))::INTEGER AS innings_no,
       runs, balls,
       (sum(runs) OVER (PARTITION BY player_name ORDER BY start_at, match_id
                        ROWS BETWEEN 4 PRECEDING AND CURRENT ROW))::BIGINT AS rolling_runs_5
FROM pm"""

TOP_MATCHUPS_SQL = _with(CURRENT_BALLS_CTE, """
p AS (SELECT batsman, bowler, count(*)::BIGINT AS balls, sum(runs)::BIGINT AS runs,
             count(*) FILTER (WHERE is_wicket AND player_out = batsman)::BIGINT AS dismissals
      FROM cur WHERE batsman IS NOT NULL AND bowler IS NOT NULL GROUP BY batsman, bowler)""") + """
SELECT * FROM (
  SELECT (row_number() OVER (ORDER BY balls DESC, runs DESC, batsman, bowler))::INTEGER AS rank,
         batsman, bowler, balls, runs, dismissals FROM p)
WHERE rank <= 20"""

SEASON_BATTING_LEADERS_SQL = _with(CURRENT_BALLS_CTE, """
s AS (SELECT m.season, batsman AS player_name, sum(runs)::BIGINT AS runs, count(*)::BIGINT AS balls
      FROM cur c JOIN matches m ON c.match_id = m.match_id GROUP BY m.season, batsman)""") + """
SELECT season, rank, player_name, runs, balls FROM (
  SELECT *, (row_number() OVER (PARTITION BY season ORDER BY runs DESC, balls, player_name))::INTEGER AS rank
  FROM s) WHERE rank <= 10"""

SEASON_BOWLING_LEADERS_SQL = _with(CURRENT_BALLS_CTE, f"""
s AS (SELECT m.season, bowler AS player_name, count(*) FILTER (WHERE {BOWLER_WICKET})::BIGINT AS wickets,
             sum(runs)::BIGINT AS runs_conceded, count(*)::BIGINT AS balls
      FROM cur c JOIN matches m ON c.match_id = m.match_id WHERE bowler IS NOT NULL GROUP BY m.season, bowler)""") + """
SELECT season, rank, player_name, wickets, runs_conceded, balls FROM (
  SELECT *, (row_number() OVER (PARTITION BY season ORDER BY wickets DESC, runs_conceded, player_name))::INTEGER
         AS rank FROM s) WHERE rank <= 10"""

TEAM_SEASON_RUNS_SQL = _with(CURRENT_BALLS_CTE, """
inn AS (SELECT c.match_id, c.innings, m.season, m.team1_id, m.team2_id, sum(runs) AS runs, count(*) AS balls,
               count(*) FILTER (WHERE is_wicket) AS wickets
        FROM cur c JOIN matches m ON c.match_id = m.match_id
        GROUP BY c.match_id, c.innings, m.season, m.team1_id, m.team2_id)""", """
sides AS (SELECT season, CASE WHEN innings = 1 THEN team1_id ELSE team2_id END AS team_id, TRUE AS batting,
                 runs, balls, wickets FROM inn
          UNION ALL
          SELECT season, CASE WHEN innings = 1 THEN team2_id ELSE team1_id END, FALSE, runs, balls, wickets FROM inn)""") + """
SELECT season, team_id, count(*) FILTER (WHERE batting)::BIGINT AS innings_batted,
       coalesce(sum(runs) FILTER (WHERE batting), 0)::BIGINT AS runs_scored,
       coalesce(sum(balls) FILTER (WHERE batting), 0)::BIGINT AS balls_faced,
       coalesce(sum(wickets) FILTER (WHERE batting), 0)::BIGINT AS wickets_lost,
       coalesce(sum(runs) FILTER (WHERE NOT batting), 0)::BIGINT AS runs_conceded,
       coalesce(sum(wickets) FILTER (WHERE NOT batting), 0)::BIGINT AS wickets_taken
FROM sides GROUP BY season, team_id"""

VENUE_FIRST_INNINGS_SQL = _with(CURRENT_BALLS_CTE, """
t AS (SELECT c.match_id, nullif(trim(m.venue), '') AS venue, sum(runs) AS runs
      FROM cur c JOIN matches m ON c.match_id = m.match_id
      WHERE c.innings = 1 AND m.status = 'completed' GROUP BY c.match_id, m.venue)""") + """
SELECT venue, count(*)::BIGINT AS innings, avg(runs) AS avg_runs, max(runs)::BIGINT AS max_runs
FROM t WHERE venue IS NOT NULL GROUP BY venue"""

MISSING_BALL_REPORT_SQL = _with(CURRENT_BALLS_CTE, """
per AS (SELECT match_id, innings, max(ball_number) AS last_ball, list(DISTINCT ball_number) AS seen
        FROM cur GROUP BY match_id, innings)""", """
gaps AS (SELECT match_id, innings, last_ball,
                list_filter(range(1, last_ball + 1), lambda x: NOT list_contains(seen, x)) AS missing FROM per)""") + """
SELECT match_id, innings, last_ball::INTEGER AS last_ball, len(missing)::INTEGER AS n_missing,
       missing::INTEGER[] AS missing
FROM gaps WHERE len(missing) > 0"""

STRIKE_ROTATION_CHECK_SQL = _with(CURRENT_BALLS_CTE, """
last_of AS (SELECT * FROM cur QUALIFY row_number() OVER (
                PARTITION BY match_id, innings, ball_number ORDER BY delivery_id DESC) = 1)""", """
chk AS (SELECT cur.*, p.delivery_id AS p_id,
               CASE WHEN (p.runs % 2 = 1) <> (p.ball_in_over = 6) THEN p.non_striker ELSE p.batsman END AS expected_batsman
        FROM cur JOIN last_of p ON p.match_id = cur.match_id AND p.innings = cur.innings AND p.ball_number = cur.ball_number - 1
        WHERE NOT p.is_wicket AND p.batsman IS NOT NULL AND p.non_striker IS NOT NULL)""") + """
SELECT delivery_id, p_id AS previous_delivery_id, match_id, innings, ball_number::INTEGER AS ball_number,
       batsman, expected_batsman
FROM chk WHERE batsman IS DISTINCT FROM expected_batsman"""

QUARANTINE_DELIVERIES_SQL = """
SELECT * FROM (
  SELECT *, CASE WHEN runs IS NULL THEN 'runs_null'
                 WHEN runs NOT IN (0, 1, 2, 3, 4, 6) THEN 'runs_range'
                 WHEN innings IS NULL OR innings NOT IN (1, 2) THEN 'innings_range'
                 WHEN over_no IS NULL OR over_no NOT BETWEEN 1 AND 20 THEN 'over_range'
                 WHEN ball_in_over IS NULL OR ball_in_over NOT BETWEEN 1 AND 6 THEN 'ball_range'
                 WHEN nullif(trim(batsman), '') IS NULL THEN 'batsman_missing' END AS reason
  FROM deliveries) WHERE reason IS NOT NULL"""

_VALID_RAW = ("runs IN (0, 1, 2, 3, 4, 6) AND innings IN (1, 2) AND over_no BETWEEN 1 AND 20 "
              "AND ball_in_over BETWEEN 1 AND 6 AND nullif(trim(batsman), '') IS NOT NULL")

DUPLICATE_DELIVERY_REPORT_SQL = f"""
WITH g AS (SELECT *, count(*) AS n, coalesce({_VALID_RAW}, FALSE) AS ok FROM deliveries GROUP BY ALL),
pm AS (SELECT match_id, sum(n)::BIGINT AS rows, count(*)::BIGINT AS distinct_rows,
              coalesce(sum(n) FILTER (WHERE NOT ok), 0)::BIGINT AS invalid_rows FROM g GROUP BY match_id),
cb AS (SELECT match_id, count(*) AS corrected_balls FROM (
         SELECT match_id, delivery_id FROM g WHERE ok GROUP BY match_id, delivery_id
         HAVING count(DISTINCT recorded_at) >= 2) GROUP BY match_id)
SELECT pm.match_id, rows, distinct_rows, rows - distinct_rows AS exact_repeats,
       coalesce(corrected_balls, 0)::BIGINT AS corrected_balls, invalid_rows
FROM pm LEFT JOIN cb ON pm.match_id = cb.match_id"""

LATE_DELIVERY_REPORT_SQL = f"""
WITH clean AS (SELECT DISTINCT delivery_id, match_id, innings, over_no, ball_in_over,
                      nullif(trim(batsman), '') AS batsman, nullif(trim(non_striker), '') AS non_striker,
                      nullif(trim(bowler), '') AS bowler, runs, is_wicket, dismissal_kind,
                      nullif(trim(player_out), '') AS player_out, recorded_at
               FROM deliveries WHERE {_VALID_RAW}),
d AS (SELECT c.match_id, floor((epoch_us(c.recorded_at) - epoch_us(m.start_at)) / 1000000)::BIGINT AS delay
      FROM clean c JOIN matches m ON c.match_id = m.match_id)
SELECT match_id, count(*)::BIGINT AS late_rows, max(delay)::BIGINT AS max_delay_seconds
FROM d WHERE delay > 21600 GROUP BY match_id"""

_FIGURE = "regexp_full_match(trim({c}), '-?[0-9]+(\\.[0-9]+)?')"


def _figure(c: str) -> str:
    return f"(CASE WHEN {_FIGURE.format(c=c)} THEN trim({c})::DOUBLE END)"


def _clean_records(table: str, figures: tuple[str, ...], preference: tuple[str, ...]) -> str:
    typed = ", ".join(f"{_figure(c)} AS {c}" for c in figures)
    usable = " AND ".join(f"{c} IS NOT NULL" for c in figures)
    order = ", ".join(f"{c} DESC" for c in preference)
    return f"""
WITH t AS (SELECT nullif(trim(player_name), '') AS player_name, {typed} FROM {table}),
u AS (SELECT DISTINCT * FROM t WHERE player_name IS NOT NULL AND {usable})
SELECT {', '.join(('player_name',) + figures)} FROM (
  SELECT *, row_number() OVER (PARTITION BY player_name ORDER BY {order}) AS r FROM u) WHERE r = 1"""


CLEAN_BATTING_RECORDS_SQL = _clean_records(
    "batting_records", ("runs_scored", "balls_faced", "times_out", "batting_average", "strike_rate"),
    ("balls_faced", "runs_scored", "times_out", "batting_average", "strike_rate"))

CLEAN_BOWLING_RECORDS_SQL = _clean_records(
    "bowling_records", ("runs_conceded", "wickets_taken", "overs_bowled", "bowling_average", "economy_rate",
                        "bowling_strike_rate"),
    ("overs_bowled", "runs_conceded", "wickets_taken", "bowling_average", "economy_rate", "bowling_strike_rate"))

RESOLVE_PLAYER_NAMES_SQL = _with(CURRENT_BALLS_CTE, """
names AS (SELECT DISTINCT unnest([batsman, non_striker, bowler, player_out]) AS player_name FROM cur)""", """
reg AS (SELECT nullif(trim(player_name), '') AS player_name, count(*) AS n, min(player_id) AS player_id
        FROM players GROUP BY nullif(trim(player_name), ''))""") + """
SELECT names.player_name, reg.player_id, coalesce(reg.n, 0)::INTEGER AS n_matches
FROM names LEFT JOIN reg ON names.player_name = reg.player_name WHERE names.player_name IS NOT NULL"""

BATTER_VS_BOWLER_CLUSTER_SQL = _with(CURRENT_BALLS_CTE, f"""
c AS (SELECT batsman, {_bowler_cluster('bowler')} AS bowler_cluster, runs, is_wicket, player_out
      FROM cur WHERE bowler IS NOT NULL)""", """
s AS (SELECT batsman AS player_name, bowler_cluster, count(*) AS b, sum(runs) AS r,
             count(*) FILTER (WHERE is_wicket AND player_out = batsman) AS d
      FROM c WHERE bowler_cluster IS NOT NULL GROUP BY batsman, bowler_cluster)""") + f"""
SELECT player_name, bowler_cluster, b::BIGINT AS balls, r::BIGINT AS runs, d::BIGINT AS dismissals,
       {_half_up('100 * r', 'b')} AS strike_rate
FROM s"""

BOWLER_VS_BATTER_CLUSTER_SQL = _with(CURRENT_BALLS_CTE, f"""
c AS (SELECT bowler, {_batter_cluster('batsman')} AS batsman_cluster, runs, is_wicket, dismissal_kind
      FROM cur WHERE bowler IS NOT NULL)""", f"""
s AS (SELECT bowler AS player_name, batsman_cluster, count(*) AS b, sum(runs) AS r,
             count(*) FILTER (WHERE {BOWLER_WICKET}) AS w
      FROM c WHERE batsman_cluster IS NOT NULL GROUP BY bowler, batsman_cluster)""") + f"""
SELECT player_name, batsman_cluster, b::BIGINT AS balls, r::BIGINT AS runs, w::BIGINT AS wickets,
       {_half_up('6 * r', 'b')} AS economy_rate
FROM s"""

DRAW_BALL_OUTCOMES_SQL = _with(CURRENT_BALLS_CTE, _PAIR_COUNTS_CTE, """
pt AS (SELECT batsman, bowler, """ + ", ".join(f"{_half_even(f'n{r}', 'b')} AS P{r}" for r in _RUNS) + """ FROM pc)""",
    """
d AS (SELECT c.delivery_id,
             ('0x' || substr(md5('42|draw|' || c.delivery_id::VARCHAR), 1, 8))::BIGINT / 4294967296.0 AS u,
             pt.P0, pt.P1, pt.P2, pt.P3, pt.P4, pt.P6
      FROM cur c JOIN pt ON c.batsman = pt.batsman AND c.bowler = pt.bowler)""") + """
SELECT delivery_id, u,
       (CASE WHEN P0 > u THEN 0 WHEN P0 + P1 > u THEN 1 WHEN P0 + P1 + P2 > u THEN 2
             WHEN P0 + P1 + P2 + P3 > u THEN 3 WHEN P0 + P1 + P2 + P3 + P4 > u THEN 4
             WHEN P0 + P1 + P2 + P3 + P4 + P6 > u THEN 6 ELSE 0 END)::INTEGER AS drawn_runs
FROM d"""

REFERENCE_SQL = {
    "innings_totals": INNINGS_TOTALS_SQL,
    "innings_sequences": INNINGS_SEQUENCES_SQL,
    "running_totals": RUNNING_TOTALS_SQL,
    "over_by_over_scores": OVER_BY_OVER_SCORES_SQL,
    "over_number_run_rates": OVER_NUMBER_RUN_RATES_SQL,
    "batting_scorecards": BATTING_SCORECARDS_SQL,
    "bowling_scorecards": BOWLING_SCORECARDS_SQL,
    "partnerships": PARTNERSHIPS_SQL,
    "batting_stats": BATTING_STATS_SQL,
    "bowling_stats": BOWLING_STATS_SQL,
    "pair_outcomes": PAIR_OUTCOMES_SQL,
    "pair_dismissals": PAIR_DISMISSALS_SQL,
    "pair_survival_all_pairs": PAIR_SURVIVAL_ALL_PAIRS_SQL,
    "pair_matchup_table": PAIR_MATCHUP_TABLE_SQL,
    "cluster_matchup_table": CLUSTER_MATCHUP_TABLE_SQL,
    "batter_outcome_rates": BATTER_OUTCOME_RATES_SQL,
    "bowler_outcome_rates": BOWLER_OUTCOME_RATES_SQL,
    "dismissal_kind_counts": DISMISSAL_KIND_COUNTS_SQL,
    "player_match_counts": PLAYER_MATCH_COUNTS_SQL,
    "batter_form_rolling": BATTER_FORM_ROLLING_SQL,
    "top_matchups": TOP_MATCHUPS_SQL,
    "season_batting_leaders": SEASON_BATTING_LEADERS_SQL,
    "season_bowling_leaders": SEASON_BOWLING_LEADERS_SQL,
    "team_season_runs": TEAM_SEASON_RUNS_SQL,
    "venue_first_innings": VENUE_FIRST_INNINGS_SQL,
    "missing_ball_report": MISSING_BALL_REPORT_SQL,
    "strike_rotation_check": STRIKE_ROTATION_CHECK_SQL,
    "quarantine_deliveries": QUARANTINE_DELIVERIES_SQL,
    "duplicate_delivery_report": DUPLICATE_DELIVERY_REPORT_SQL,
    "late_delivery_report": LATE_DELIVERY_REPORT_SQL,
    "clean_batting_records": CLEAN_BATTING_RECORDS_SQL,
    "clean_bowling_records": CLEAN_BOWLING_RECORDS_SQL,
    "resolve_player_names": RESOLVE_PLAYER_NAMES_SQL,
    "batter_vs_bowler_cluster": BATTER_VS_BOWLER_CLUSTER_SQL,
    "bowler_vs_batter_cluster": BOWLER_VS_BATTER_CLUSTER_SQL,
    "draw_ball_outcomes": DRAW_BALL_OUTCOMES_SQL,
}


# -- score sheets ------------------------------------------------------------

_WS = "chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)"


def _fields(line_no: int, lines: str = "lines") -> str:
    return (f"list_transform(string_split(coalesce({lines}[{line_no}], ''), ','), "
            f"lambda f: trim(f, {_WS}))")


def _int(text: str) -> str:
    return f"(CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') THEN TRY_CAST({text} AS INTEGER) END)"


def _names(line_no: int) -> str:
    return f"list_filter({_fields(line_no)}, lambda f: f <> '')"


SHEET_LINES_CTE = r"""
split_sheets AS (
  SELECT *, CASE WHEN raw[-1] = '' THEN raw[1:len(raw) - 1] ELSE raw END AS lines
  FROM (SELECT *, regexp_split_to_array(content, '\r?\n') AS raw FROM match_sheets)
)"""

LATEST_SHEETS_CTE = """
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY uploaded_at DESC, sheet_id DESC) AS r
                 FROM split_sheets) WHERE r = 1
)"""

_WELL_FORMED = f"len(lines) >= 13 AND coalesce(regexp_full_match({_fields(1)}[1], '[+-]?[0-9]+'), FALSE)"


def _innings_select(no: int, team: int, order: int, bowlers: int, score: int, wkt: int, balls: int) -> str:
    return (f"SELECT match_id, sheet_id, {_int(_fields(1) + '[1]')} AS season, {no} AS innings, "
            f"nullif({_fields(team)}[1], '') AS team, {_names(order)} AS batting_order, "
            f"{_names(bowlers)} AS bowlers, {_int(_fields(score) + '[2]')} AS actual_runs, "
            f"{_int(_fields(wkt) + '[2]')} AS actual_wickets, {_int(_fields(balls) + '[2]')} AS actual_balls "
            f"FROM latest WHERE {_WELL_FORMED}")


PARSED_SHEETS_CTE = ("\nparsed AS (\n" + _innings_select(1, 2, 4, 5, 6, 7, 8) + "\nUNION ALL\n"
                     + _innings_select(2, 3, 9, 10, 11, 12, 13) + "\n)")

_SHEETS = (SHEET_LINES_CTE, LATEST_SHEETS_CTE, PARSED_SHEETS_CTE)

PARSE_MATCH_SHEETS_SQL = _with(*_SHEETS) + "SELECT * FROM parsed"

QUARANTINE_MATCH_SHEETS_SQL = _with(SHEET_LINES_CTE) + f"""
SELECT sheet_id, match_id, file_name, len(lines)::INTEGER AS n_lines,
       CASE WHEN len(lines) < 13 THEN 'short' ELSE 'season' END AS reason
FROM split_sheets WHERE NOT ({_WELL_FORMED})"""

_LINEUPS_CTE = """
lineups AS (SELECT match_id, innings, (generate_subscripts(batting_order, 1))::INTEGER AS position,
                   unnest(batting_order) AS player_name FROM parsed)"""

_OVERS_CTE = """
sheet_overs AS (SELECT match_id, innings, (generate_subscripts(bowlers, 1))::INTEGER AS over_no,
                       unnest(bowlers) AS bowler FROM parsed)"""

EXPLODE_LINEUPS_SQL = _with(*_SHEETS, _LINEUPS_CTE) + "SELECT * FROM lineups"

SHEET_OVERS_SQL = _with(*_SHEETS, _OVERS_CTE) + "SELECT * FROM sheet_overs"

_RESULTS_CTE = """
results AS (
  SELECT a.match_id, a.season, a.team AS team1, a.actual_runs AS runs1, b.team AS team2, b.actual_runs AS runs2,
         CASE WHEN a.actual_runs > b.actual_runs THEN a.team WHEN b.actual_runs > a.actual_runs THEN b.team
              ELSE 'BOTH' END AS winner,
         abs(a.actual_runs - b.actual_runs)::INTEGER AS margin
  FROM parsed a JOIN parsed b ON a.match_id = b.match_id AND a.innings = 1 AND b.innings = 2
  WHERE a.actual_runs IS NOT NULL AND b.actual_runs IS NOT NULL)"""

MATCH_RESULTS_SQL = _with(*_SHEETS, _RESULTS_CTE) + "SELECT * FROM results"

SEASON_STANDINGS_SQL = _with(*_SHEETS, _RESULTS_CTE, """
sides AS (SELECT season, team1 AS team, winner FROM results UNION ALL SELECT season, team2, winner FROM results)""") + """
SELECT season, team, count(*)::BIGINT AS played, count(*) FILTER (WHERE winner = team)::BIGINT AS won,
       count(*) FILTER (WHERE winner <> team AND winner <> 'BOTH')::BIGINT AS lost,
       count(*) FILTER (WHERE winner = 'BOTH')::BIGINT AS tied
FROM sides GROUP BY season, team"""

BACKTEST_MATCHES_SQL = _with(*_SHEETS, """
m AS (SELECT a.match_id, a.team AS team1, b.team AS team2, a.actual_runs AS actual1, b.actual_runs AS actual2,
             (7 * len(a.bowlers))::INTEGER AS predicted1,
             (7 * least(len(b.bowlers), len(a.bowlers) + 1))::INTEGER AS predicted2
      FROM parsed a JOIN parsed b ON a.match_id = b.match_id AND a.innings = 1 AND b.innings = 2
      WHERE a.actual_runs IS NOT NULL AND b.actual_runs IS NOT NULL)""", """
w AS (SELECT *, CASE WHEN actual1 > actual2 THEN team1 WHEN actual2 > actual1 THEN team2 ELSE 'BOTH' END AS actual_winner,
             CASE WHEN predicted1 > predicted2 THEN team1 WHEN predicted2 > predicted1 THEN team2 ELSE 'BOTH' END
               AS predicted_winner FROM m)""") + """
SELECT match_id, team1, team2, actual1, actual2, actual_winner, predicted1, predicted2, predicted_winner,
       actual_winner = predicted_winner AS agree FROM w"""

RECONCILE_SHEETS_WITH_FEED_SQL = _with(CURRENT_BALLS_CTE, *_SHEETS, """
feed AS (SELECT match_id, innings, sum(runs)::BIGINT AS feed_runs, count(*) FILTER (WHERE is_wicket)::BIGINT AS feed_wickets,
                count(*)::BIGINT AS feed_balls FROM cur GROUP BY match_id, innings)""") + """
SELECT coalesce(p.match_id, f.match_id) AS match_id, coalesce(p.innings, f.innings) AS innings,
       p.actual_runs, f.feed_runs, p.actual_wickets, f.feed_wickets, p.actual_balls, f.feed_balls,
       p.actual_runs - f.feed_runs AS extras_gap,
       CASE WHEN p.match_id IS NULL THEN 'feed_only' WHEN f.match_id IS NULL THEN 'sheet_only'
            WHEN p.actual_wickets = f.feed_wickets AND p.actual_balls = f.feed_balls
                 AND p.actual_runs - f.feed_runs >= 0 THEN 'ok' ELSE 'mismatch' END AS status
FROM parsed p FULL JOIN feed f ON p.match_id = f.match_id AND p.innings = f.innings"""

LINEUP_CONSISTENCY_CHECK_SQL = _with(CURRENT_BALLS_CTE, *_SHEETS, _LINEUPS_CTE, """
at_crease AS (SELECT match_id, innings, unnest(list_distinct([batsman, non_striker])) AS player_name, delivery_id
              FROM cur)""") + """
SELECT a.match_id, a.innings, a.player_name, count(*)::BIGINT AS balls
FROM at_crease a
WHERE a.player_name IS NOT NULL
  AND EXISTS (SELECT 1 FROM parsed p WHERE p.match_id = a.match_id AND p.innings = a.innings)
  AND NOT EXISTS (SELECT 1 FROM lineups l WHERE l.match_id = a.match_id AND l.innings = a.innings
                  AND l.player_name = a.player_name)
GROUP BY a.match_id, a.innings, a.player_name"""

BOWLER_OVER_CHECK_SQL = _with(CURRENT_BALLS_CTE, *_SHEETS, _OVERS_CTE, """
fo AS (SELECT match_id, innings, over_no, list_sort(list(DISTINCT bowler)) AS feed_bowlers
       FROM cur WHERE bowler IS NOT NULL GROUP BY match_id, innings, over_no)""") + """
SELECT fo.match_id, fo.innings, fo.over_no, so.bowler AS sheet_bowler, fo.feed_bowlers
FROM fo LEFT JOIN sheet_overs so ON fo.match_id = so.match_id AND fo.innings = so.innings AND fo.over_no = so.over_no
WHERE EXISTS (SELECT 1 FROM parsed p WHERE p.match_id = fo.match_id AND p.innings = fo.innings)
  AND (so.bowler IS NULL OR fo.feed_bowlers <> [so.bowler])"""

RUNS_BY_BATTING_POSITION_SQL = _with(CURRENT_BALLS_CTE, *_SHEETS, _LINEUPS_CTE, """
cards AS (SELECT match_id, innings, batsman AS player_name, sum(runs) AS runs, count(*) AS balls
          FROM cur GROUP BY match_id, innings, batsman)""") + """
SELECT position, count(*)::BIGINT AS innings_batted, sum(c.runs)::BIGINT AS runs, sum(c.balls)::BIGINT AS balls,
       sum(c.runs) / count(*) AS runs_per_innings
FROM lineups l JOIN cards c ON l.match_id = c.match_id AND l.innings = c.innings AND l.player_name = c.player_name
GROUP BY position"""

UNKNOWN_PLAYER_NAMES_SQL = _with(CURRENT_BALLS_CTE, *_SHEETS, """
fn AS (SELECT DISTINCT unnest([batsman, non_striker, bowler, player_out]) AS player_name FROM cur)""", """
sn AS (SELECT DISTINCT unnest(list_concat(batting_order, bowlers)) AS player_name FROM parsed)""", """
known AS (SELECT DISTINCT nullif(trim(player_name), '') AS player_name FROM players)""", """
names AS (SELECT player_name FROM fn UNION SELECT player_name FROM sn)""") + """
SELECT n.player_name, n.player_name IN (SELECT player_name FROM fn WHERE player_name IS NOT NULL) AS in_feed,
       n.player_name IN (SELECT player_name FROM sn WHERE player_name IS NOT NULL) AS in_sheets
FROM names n
WHERE n.player_name IS NOT NULL
  AND n.player_name NOT IN (SELECT player_name FROM known WHERE player_name IS NOT NULL)"""

# -- matchup resolution ------------------------------------------------------

_PAIR_TABLE_CTE = """
pt AS (SELECT batsman, bowler, """ + ", ".join(f"{_half_even(f'n{r}', 'b')} AS P{r}" for r in _RUNS) + f""",
              CASE WHEN t >= 1 THEN {_half_even('b - t', 'b')} END AS p_not_out FROM pc)"""

_CELL_TABLE_CTE = (
    "\ncl AS (SELECT *, " + _bowler_cluster("bowler") + " AS bowler_cluster, " + _batter_cluster("batsman")
    + " AS batsman_cluster FROM pc),\nsums AS (SELECT bowler_cluster, batsman_cluster, count(*) AS n, "
    + ", ".join(f"sum({_scaled(f'n{r}', 'b')}) AS s{r}" for r in _RUNS)
    + f", count(*) FILTER (WHERE t >= 1) AS nd, sum(CASE WHEN t >= 1 THEN {_scaled('b - t', 'b')} END) AS sd "
    "FROM cl WHERE bowler_cluster IS NOT NULL AND batsman_cluster IS NOT NULL "
    "GROUP BY bowler_cluster, batsman_cluster),\ncells AS (SELECT bowler_cluster, batsman_cluster, "
    + ", ".join(f"{_mean_half_even(f's{r}', 'n')} AS P{r}" for r in _RUNS)
    + f", CASE WHEN nd > 0 THEN {_mean_half_even('sd', 'nd')} END AS p_not_out FROM sums)")


def _uniform(key: str) -> str:
    return f"(('0x' || substr(md5({key}), 1, 8))::BIGINT / 4294967296.0)"


def _resolve(requests: str) -> str:
    """Resolved probabilities for a relation ``req`` with batsman and bowler columns."""
    bat = f"coalesce({_batter_cluster('req.batsman')}, floor(10 * {_uniform(chr(39) + '42|bat|' + chr(39) + ' || req.batsman')})::INTEGER)"
    bowl = f"coalesce({_bowler_cluster('req.bowler')}, floor(7 * {_uniform(chr(39) + '42|bowl|' + chr(39) + ' || req.bowler')})::INTEGER)"
    shares = ", ".join(f"CASE WHEN pt.batsman IS NOT NULL THEN pt.P{r} ELSE c.P{r} END AS P{r}" for r in _RUNS)
    return f"""
SELECT req.*, {shares},
       CASE WHEN pt.batsman IS NOT NULL AND pt.p_not_out IS NOT NULL THEN pt.p_not_out ELSE c.p_not_out END AS p_not_out,
       CASE WHEN pt.batsman IS NOT NULL AND pt.p_not_out IS NOT NULL THEN 'pair'
            WHEN pt.batsman IS NOT NULL AND c.bowler_cluster IS NOT NULL THEN 'patched'
            WHEN pt.batsman IS NULL AND c.bowler_cluster IS NOT NULL THEN 'cluster'
            ELSE 'unresolved' END AS prob_source
FROM {requests} req
LEFT JOIN pt ON req.batsman = pt.batsman AND req.bowler = pt.bowler
LEFT JOIN cells c ON c.bowler_cluster = {bowl} AND c.batsman_cluster = {bat}"""


RESOLVE_MATCHUPS_SQL = _with(CURRENT_BALLS_CTE, _PAIR_COUNTS_CTE, _PAIR_TABLE_CTE, _CELL_TABLE_CTE, *_SHEETS, """
requests AS (SELECT DISTINCT match_id, innings, batsman, bowler FROM (
               SELECT match_id, innings, unnest(batting_order) AS batsman, list_distinct(bowlers) AS bl FROM parsed),
             unnest(bl) AS u(bowler))""") + _resolve("requests")

RUNNING_SURVIVAL_SQL = _with(CURRENT_BALLS_CTE, _PAIR_COUNTS_CTE, _PAIR_TABLE_CTE, _CELL_TABLE_CTE, """
balls AS (SELECT delivery_id, match_id, innings, batsman, bowler, ball_number FROM cur WHERE bowler IS NOT NULL)""",
    "resolved AS (" + _resolve("balls") + ")", """
prod AS (SELECT *, list_reduce(list(coalesce(p_not_out, 1.0)) OVER (PARTITION BY match_id, innings, batsman
                   ORDER BY ball_number, delivery_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                   lambda a, b: a * b) AS survival
         FROM resolved)""") + """
SELECT delivery_id, match_id, innings, batsman, ball_number::INTEGER AS ball_number, p_not_out, survival,
       survival < 0.05 AND coalesce(lag(survival) OVER (PARTITION BY match_id, innings, batsman
                                                        ORDER BY ball_number, delivery_id) >= 0.05, TRUE) AS first_below
FROM prod"""

# -- profiles and training rows ----------------------------------------------

_PROFILES_CTE = (BATTING_STATS_SQL.split("SELECT f.player_name")[0].replace("WITH ", "", 1).rstrip().rstrip(",")
                 + ",\nbat_stats AS (SELECT f.player_name, runs, balls, coalesce(outs, 0) AS outs, "
                 + _half_up("runs", "coalesce(outs, 0)") + " AS batting_average, "
                 + _half_up("100 * runs", "balls") + " AS strike_rate FROM f LEFT JOIN o ON f.player_name = o.player_name)"
                 + f""",
bowl_stats AS (SELECT bowler AS player_name, count(*) FILTER (WHERE {BOWLER_WICKET}) AS wickets,
                      {_half_up('sum(runs)', f"count(*) FILTER (WHERE {BOWLER_WICKET})")} AS bowling_average
               FROM cur WHERE bowler IS NOT NULL GROUP BY bowler),
reg AS (SELECT nullif(trim(player_name), '') AS player_name, min(player_id) AS player_id FROM players
        GROUP BY nullif(trim(player_name), '')),
bat_prof AS (SELECT {_batter_cluster('s.player_name')} AS cluster, reg.player_id, s.player_name,
                    coalesce(batting_average, 0.0) AS average, strike_rate
             FROM bat_stats s LEFT JOIN reg ON s.player_name = reg.player_name
             WHERE {_batter_cluster('s.player_name')} IS NOT NULL),
bowl_prof AS (SELECT {_bowler_cluster('s.player_name')} AS cluster, reg.player_id, s.player_name,
                     wickets::BIGINT AS wickets, coalesce(bowling_average, 0.0) AS average
              FROM bowl_stats s LEFT JOIN reg ON s.player_name = reg.player_name
              WHERE {_bowler_cluster('s.player_name')} IS NOT NULL)""")

BATTER_PROFILES_SQL = "WITH " + _PROFILES_CTE + "\nSELECT * FROM bat_prof"

BOWLER_PROFILES_SQL = "WITH " + _PROFILES_CTE + "\nSELECT * FROM bowl_prof"

OVER_TRAINING_ROWS_SQL = "WITH " + _PROFILES_CTE + """,
ov AS (SELECT match_id, innings, over_no, sum(runs)::INTEGER AS runs,
              count(*) FILTER (WHERE is_wicket)::INTEGER AS wickets FROM cur GROUP BY match_id, innings, over_no),
fb AS (SELECT match_id, innings, over_no, batsman, non_striker, bowler FROM (
         SELECT *, row_number() OVER (PARTITION BY match_id, innings, over_no ORDER BY ball_in_over, delivery_id) AS r
         FROM cur) WHERE r = 1)
SELECT ov.match_id, ov.innings, ov.over_no,
       s.cluster AS striker_cluster, s.average AS striker_average, s.strike_rate AS striker_strike_rate,
       n.cluster AS non_striker_cluster, n.average AS non_striker_average, n.strike_rate AS non_striker_strike_rate,
       w.cluster AS bowler_cluster, w.wickets::DOUBLE AS bowler_wickets, w.average AS bowler_average,
       ov.runs, ov.wickets
FROM ov JOIN fb ON ov.match_id = fb.match_id AND ov.innings = fb.innings AND ov.over_no = fb.over_no
JOIN bat_prof s ON fb.batsman = s.player_name
JOIN bat_prof n ON fb.non_striker = n.player_name
JOIN bowl_prof w ON fb.bowler = w.player_name"""

RECONCILE_BATTING_RECORDS_SQL = ("WITH provider AS (" + CLEAN_BATTING_RECORDS_SQL.strip() + "),\n"
                                 + BATTING_STATS_SQL.strip().removeprefix("WITH ").replace(
                                     "\nSELECT f.player_name", ",\nfeed AS (SELECT f.player_name", 1)
                                 + """)
SELECT coalesce(p.player_name, f.player_name) AS player_name, p.runs_scored AS provider_runs, f.runs AS feed_runs,
       p.balls_faced AS provider_balls, f.balls AS feed_balls, p.times_out AS provider_outs, f.outs AS feed_outs,
       CASE WHEN p.player_name IS NULL THEN 'feed_only' WHEN f.player_name IS NULL THEN 'provider_only'
            ELSE 'both' END AS status
FROM provider p FULL JOIN feed f ON p.player_name = f.player_name""")

# -- the clean and current ball tables ---------------------------------------

_FEED_COLUMNS = ("delivery_id, match_id, innings, over_no, ball_in_over, batsman, non_striker, bowler, runs, "
                 "is_wicket, dismissal_kind, player_out, recorded_at")

INGEST_DELIVERIES_SQL = _with(CURRENT_BALLS_CTE) + f"SELECT DISTINCT {_FEED_COLUMNS} FROM valid"

CURRENT_BALLS_SQL = _with(CURRENT_BALLS_CTE) + f"SELECT {_FEED_COLUMNS} FROM cur"

STREAM_LIVE_SCORES_SQL = _with(CURRENT_BALLS_CTE) + """
SELECT match_id, innings, sum(runs)::BIGINT AS runs, count(*) FILTER (WHERE is_wicket)::BIGINT AS wickets,
       count(*)::BIGINT AS balls, max(recorded_at) AS last_recorded_at
FROM cur GROUP BY match_id, innings"""

STREAM_MATCHUP_COUNTS_SQL = _with(CURRENT_BALLS_CTE) + """
SELECT batsman, bowler, count(*)::BIGINT AS balls, sum(runs)::BIGINT AS runs,
       count(*) FILTER (WHERE is_wicket AND player_out = batsman)::BIGINT AS dismissals
FROM cur WHERE batsman IS NOT NULL AND bowler IS NOT NULL GROUP BY batsman, bowler"""

REFERENCE_SQL.update({
    "parse_match_sheets": PARSE_MATCH_SHEETS_SQL,
    "quarantine_match_sheets": QUARANTINE_MATCH_SHEETS_SQL,
    "explode_lineups": EXPLODE_LINEUPS_SQL,
    "sheet_overs": SHEET_OVERS_SQL,
    "match_results": MATCH_RESULTS_SQL,
    "season_standings": SEASON_STANDINGS_SQL,
    "backtest_matches": BACKTEST_MATCHES_SQL,
    "reconcile_sheets_with_feed": RECONCILE_SHEETS_WITH_FEED_SQL,
    "lineup_consistency_check": LINEUP_CONSISTENCY_CHECK_SQL,
    "bowler_over_check": BOWLER_OVER_CHECK_SQL,
    "runs_by_batting_position": RUNS_BY_BATTING_POSITION_SQL,
    "unknown_player_names": UNKNOWN_PLAYER_NAMES_SQL,
    "resolve_matchups": RESOLVE_MATCHUPS_SQL,
    "running_survival": RUNNING_SURVIVAL_SQL,
    "batter_profiles": BATTER_PROFILES_SQL,
    "bowler_profiles": BOWLER_PROFILES_SQL,
    "over_training_rows": OVER_TRAINING_ROWS_SQL,
    "reconcile_batting_records": RECONCILE_BATTING_RECORDS_SQL,
    "ingest_deliveries": INGEST_DELIVERIES_SQL,
    "upsert_deliveries": CURRENT_BALLS_SQL,
    "stream_ingest_deliveries": CURRENT_BALLS_SQL,
    "stream_live_scores": STREAM_LIVE_SCORES_SQL,
    "stream_matchup_counts": STREAM_MATCHUP_COUNTS_SQL,
})


# -- fixed centroids ---------------------------------------------------------

_BAT_FIGURES = ("runs_scored", "balls_faced", "times_out", "batting_average", "strike_rate")
_BOWL_FIGURES = ("runs_conceded", "wickets_taken", "overs_bowled", "bowling_average", "economy_rate",
                 "bowling_strike_rate")


def _nearest_fixed(role: str, points: str, figures: tuple[str, ...], k: int) -> str:
    d2 = " + ".join(f"(p.{f} - c.{f}) * (p.{f} - c.{f})" for f in figures)
    return f"""
{role}_c AS (SELECT (row_number() OVER (ORDER BY player_name) - 1)::INTEGER AS id, * FROM {points}
             ORDER BY player_name LIMIT {k}),
{role}_d AS (SELECT p.player_name, c.id, {d2} AS d2 FROM {points} p CROSS JOIN {role}_c c),
{role}_best AS (SELECT player_name, id, d2 FROM (
                  SELECT *, row_number() OVER (PARTITION BY player_name ORDER BY d2, id) AS r FROM {role}_d)
                WHERE r = 1)"""


_FIXED_CTES = ("WITH bat AS (" + CLEAN_BATTING_RECORDS_SQL.strip() + "),\nbowl AS ("
               + CLEAN_BOWLING_RECORDS_SQL.strip() + ")," + _nearest_fixed("batting", "bat", _BAT_FIGURES, 10)
               + "," + _nearest_fixed("bowling", "bowl", _BOWL_FIGURES, 7) + "\n")

ASSIGN_CLUSTERS_FIXED_SQL = _FIXED_CTES + """
SELECT 'batting' AS role, player_name, id AS cluster, sqrt(d2) AS distance FROM batting_best
UNION ALL
SELECT 'bowling', player_name, id, sqrt(d2) FROM bowling_best"""

CLUSTERING_COST_FIXED_SQL = _FIXED_CTES + """
SELECT 'batting' AS role, 10 AS k, count(*)::BIGINT AS n_rows, sum(d2) AS cost FROM batting_best
HAVING count(*) > 0
UNION ALL
SELECT 'bowling', 7, count(*)::BIGINT, sum(d2) FROM bowling_best HAVING count(*) > 0"""

REFERENCE_SQL.update({
    "assign_clusters_fixed": ASSIGN_CLUSTERS_FIXED_SQL,
    "clustering_cost_fixed": CLUSTERING_COST_FIXED_SQL,
})


# -- queries beyond the core list ------------------------------------------

BALLS_AFTER_INNINGS_END_SQL = _with(CURRENT_BALLS_CTE, """
pre AS (SELECT *, coalesce(sum(runs) OVER w, 0)::BIGINT AS runs_before,
               coalesce(sum(is_wicket::INTEGER) OVER w, 0)::BIGINT AS wickets_before
        FROM cur WINDOW w AS (PARTITION BY match_id, innings ORDER BY ball_number, delivery_id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))""", """
tgt AS (SELECT match_id, sum(runs)::BIGINT AS target FROM pre WHERE innings = 1 AND wickets_before < 10
        GROUP BY match_id)""", """
marked AS (SELECT pre.*, CASE WHEN innings = 2 THEN tgt.target END AS target
           FROM pre LEFT JOIN tgt ON pre.match_id = tgt.match_id)""") + """
SELECT delivery_id, match_id, innings, ball_number::INTEGER AS ball_number, runs_before, wickets_before, target,
       CASE WHEN wickets_before >= 10 THEN 'tenth_wicket' ELSE 'target_passed' END AS reason
FROM marked WHERE wickets_before >= 10 OR runs_before > target"""

CLUSTER_MATCHUP_CSV_SQL = ("WITH t AS (" + CLUSTER_MATCHUP_TABLE_SQL.strip() + ")\n"
                           "SELECT (row_number() OVER (ORDER BY bowler_cluster, batsman_cluster) - 1)::BIGINT AS index, "
                           "* FROM t")

REFERENCE_SQL.update({
    "balls_after_innings_end": BALLS_AFTER_INNINGS_END_SQL,
    "cluster_matchup_csv": CLUSTER_MATCHUP_CSV_SQL,
})


PHASE_RUN_RATES_SQL = _with(CURRENT_BALLS_CTE, """
per AS (SELECT match_id, innings,
               CASE WHEN over_no <= 6 THEN 'powerplay' WHEN over_no <= 15 THEN 'middle' ELSE 'death' END AS phase,
               count(*) AS balls, sum(runs) AS runs, count(*) FILTER (WHERE is_wicket) AS wickets,
               count(*) FILTER (WHERE runs = 0 AND NOT is_wicket) AS dots
        FROM cur GROUP BY ALL)""", """
s AS (SELECT m.season, CASE WHEN p.innings = 1 THEN m.team1_id ELSE m.team2_id END AS team_id, phase,
             count(*) AS innings, sum(balls) AS balls, sum(runs) AS runs, sum(wickets) AS wickets, sum(dots) AS dots
      FROM per p JOIN matches m ON p.match_id = m.match_id GROUP BY ALL)""") + f"""
SELECT season, team_id, phase, innings::BIGINT AS innings, balls::BIGINT AS balls, runs::BIGINT AS runs,
       wickets::BIGINT AS wickets, dots::BIGINT AS dots, {_half_up('6 * runs', 'balls')} AS run_rate
FROM s"""

REFERENCE_SQL["phase_run_rates"] = PHASE_RUN_RATES_SQL

PLAYER_FIGURES_BEFORE_MATCH_SQL = _with(CURRENT_BALLS_CTE, f"""
b AS (SELECT cur.*, m.start_at, {BOWLER_WICKET} AS w FROM cur JOIN matches m ON m.match_id = cur.match_id)""", """
seen AS (SELECT DISTINCT match_id, start_at, unnest([batsman, non_striker, bowler]) AS player_name FROM b)""", """
bat AS (SELECT s.match_id, s.player_name, sum(b.runs) AS r, count(*) AS n
        FROM seen s JOIN b ON b.batsman = s.player_name AND b.start_at < s.start_at GROUP BY ALL)""", """
gone AS (SELECT s.match_id, s.player_name, count(*) AS o
         FROM seen s JOIN b ON b.player_out = s.player_name AND b.start_at < s.start_at GROUP BY ALL)""", """
bowl AS (SELECT s.match_id, s.player_name, sum(b.runs) AS rc, count(*) AS nb, count(*) FILTER (WHERE b.w) AS wk
         FROM seen s JOIN b ON b.bowler = s.player_name AND b.start_at < s.start_at GROUP BY ALL)""", """
f AS (SELECT s.match_id, s.player_name, s.start_at, coalesce(r, 0) AS r, coalesce(n, 0) AS n, coalesce(o, 0) AS o,
             coalesce(rc, 0) AS rc, coalesce(nb, 0) AS nb, coalesce(wk, 0) AS wk
      FROM seen s LEFT JOIN bat USING (match_id, player_name) LEFT JOIN gone USING (match_id, player_name)
                  LEFT JOIN bowl USING (match_id, player_name) WHERE s.player_name IS NOT NULL)""") + f"""
SELECT match_id, player_name, start_at, r::BIGINT AS runs, n::BIGINT AS balls, o::BIGINT AS outs,
       {_half_up('r', 'o')} AS batting_average, {_half_up('100 * r', 'n')} AS strike_rate,
       rc::BIGINT AS runs_conceded, nb::BIGINT AS balls_bowled, wk::BIGINT AS wickets,
       {_half_up('rc', 'wk')} AS bowling_average, {_half_up('6 * rc', 'nb')} AS economy_rate
FROM f"""

REFERENCE_SQL["player_figures_before_match"] = PLAYER_FIGURES_BEFORE_MATCH_SQL


def reference_sql() -> dict[str, str]:
    """Query name to its reference statement."""
    return dict(REFERENCE_SQL)
