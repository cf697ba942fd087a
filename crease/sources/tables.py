"""Declared schemas and readers for the input tables.

Tables are Parquet datasets named ``<base>/<name>.parquet`` (a single file or
a folder of part files).  Reading with a declared schema keeps the types
stable across files and lets Spark prune columns and push filters into the
scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

DELIVERIES_SCHEMA = T.StructType([
    T.StructField("delivery_id", T.LongType()),
    T.StructField("match_id", T.LongType()),
    T.StructField("innings", T.IntegerType()),
    T.StructField("over_no", T.IntegerType()),
    T.StructField("ball_in_over", T.IntegerType()),
    T.StructField("batsman", T.StringType()),
    T.StructField("non_striker", T.StringType()),
    T.StructField("bowler", T.StringType()),
    T.StructField("runs", T.IntegerType()),
    T.StructField("is_wicket", T.BooleanType()),
    T.StructField("dismissal_kind", T.StringType()),
    T.StructField("player_out", T.StringType()),
    T.StructField("recorded_at", T.TimestampType()),
])

MATCHES_SCHEMA = T.StructType([
    T.StructField("match_id", T.LongType()),
    T.StructField("season", T.IntegerType()),
    T.StructField("start_at", T.TimestampType()),
    T.StructField("venue", T.StringType()),
    T.StructField("team1_id", T.LongType()),
    T.StructField("team2_id", T.LongType()),
    T.StructField("stage", T.StringType()),
    T.StructField("status", T.StringType()),
])

MATCH_SHEETS_SCHEMA = T.StructType([
    T.StructField("sheet_id", T.LongType()),
    T.StructField("match_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("content", T.StringType()),
    T.StructField("uploaded_at", T.TimestampType()),
])

PLAYERS_SCHEMA = T.StructType([
    T.StructField("player_id", T.LongType()),
    T.StructField("player_name", T.StringType()),
    T.StructField("full_name", T.StringType()),
    T.StructField("team_id", T.LongType()),
    T.StructField("role", T.StringType()),
    T.StructField("bats", T.StringType()),
    T.StructField("bowls", T.StringType()),
    T.StructField("born", T.DateType()),
    T.StructField("registered_at", T.TimestampType()),
])

TEAMS_SCHEMA = T.StructType([
    T.StructField("team_id", T.LongType()),
    T.StructField("team_name", T.StringType()),
    T.StructField("short_name", T.StringType()),
    T.StructField("home_venue", T.StringType()),
    T.StructField("official_name", T.StringType()),
    T.StructField("founded", T.IntegerType()),
])

BATTING_RECORD_FIELDS = ("player_name", "runs_scored", "balls_faced", "times_out",
                         "batting_average", "strike_rate")
BOWLING_RECORD_FIELDS = ("player_name", "runs_conceded", "wickets_taken", "overs_bowled",
                         "bowling_average", "economy_rate", "bowling_strike_rate")

# Provider records arrive as text: every column is a string until parsed.
BATTING_RECORDS_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in BATTING_RECORD_FIELDS])
BOWLING_RECORDS_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in BOWLING_RECORD_FIELDS])

SCHEMAS = {
    "deliveries": DELIVERIES_SCHEMA,
    "matches": MATCHES_SCHEMA,
    "match_sheets": MATCH_SHEETS_SCHEMA,
    "players": PLAYERS_SCHEMA,
    "teams": TEAMS_SCHEMA,
    "batting_records": BATTING_RECORDS_SCHEMA,
    "bowling_records": BOWLING_RECORDS_SCHEMA,
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))
