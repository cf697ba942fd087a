"""Uploaded score sheets: one text file per match, parsed into innings rows.

A sheet has 13 comma-separated lines: season; the two teams; then for each
innings the batting order, the bowler of each over, and the official score,
wickets and balls.  Lines may end in CRLF, fields are padded with empty
values, and a match may be uploaded again later; the latest upload counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.functions.columns import WHITESPACE

MIN_LINES = 13
INTEGER_RE = r"^[+-]?[0-9]+$"

# Line numbers (1-based) of each innings' team, batting order, bowlers, score, wickets, balls.
INNINGS_LINES = {
    1: {"team": 2, "order": 4, "bowlers": 5, "score": 6, "wkt": 7, "balls": 8},
    2: {"team": 3, "order": 9, "bowlers": 10, "score": 11, "wkt": 12, "balls": 13},
}


def sheet_files(spark, folder: str) -> DataFrame:
    """Score-sheet files in a folder as upload rows, one per file, read whole.

    ``match_id`` is the first run of digits in the file name, ``uploaded_at``
    the file's modification time and ``sheet_id`` a hash of its path; the
    result has the columns of the uploaded-sheets table.
    """
    files = spark.read.text(folder, wholetext=True).select(
        F.col("value").alias("content"),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_modification_time").alias("uploaded_at"))
    name = F.element_at(F.split("_path", "/"), -1)
    digits = F.regexp_extract(name, r"([0-9]+)", 1)
    return files.select(F.xxhash64("_path").alias("sheet_id"),
                        F.nullif(digits, F.lit("")).try_cast("long").alias("match_id"),
                        name.alias("file_name"), "content", "uploaded_at")


def sheet_file_innings(spark, folder: str) -> DataFrame:
    """One row per innings of every well-formed score-sheet file in a folder, known by ``file_name``.

    Each file counts, so a match that was uploaded again appears once per upload."""
    return parse_sheets(sheet_files(spark, folder), latest_only=False, keys=["file_name"])


def sheet_lines(content: Column | str = "content") -> Column:
    """Lines of a sheet: split on LF, a CR before it dropped, a final empty line ignored."""
    c = F.col(content) if isinstance(content, str) else content
    raw = F.split(c, "\r?\n")
    return F.when(F.element_at(raw, -1) == "", F.slice(raw, 1, F.size(raw) - 1)).otherwise(raw)


def line_fields(lines: Column, line_no: int) -> Column:
    """Trimmed comma-separated fields of one line (empty array when the line is absent)."""
    line = F.coalesce(F.try_element_at(lines, F.lit(line_no)), F.lit(""))
    return F.transform(F.split(line, ","), lambda f: F.trim(f, F.lit(WHITESPACE)))


def _field(lines: Column, line_no: int, pos: int) -> Column:
    return F.try_element_at(line_fields(lines, line_no), F.lit(pos))


def _as_int(text: Column) -> Column:
    return F.when(text.rlike(INTEGER_RE), text.try_cast("int"))


def _names(lines: Column, line_no: int) -> Column:
    return F.filter(line_fields(lines, line_no), lambda f: f != "")


def with_lines(sheets: DataFrame) -> DataFrame:
    return sheets.withColumn("_lines", sheet_lines())


def malformed_reason(lines: Column | None = None) -> Column:
    """``short`` below 13 lines, ``season`` when line 1 does not start with an integer, else null."""
    lines = F.col("_lines") if lines is None else lines
    season = _field(lines, 1, 1)
    return (F.when(F.size(lines) < MIN_LINES, F.lit("short"))
            .when(~F.coalesce(season.rlike(INTEGER_RE), F.lit(False)), F.lit("season")))


def latest_uploads(sheets: DataFrame) -> DataFrame:
    """The latest upload of each match (ties on time go to the larger sheet_id)."""
    cols = [c for c in sheets.columns if c != "match_id"]
    return (sheets.groupBy("match_id")
            .agg(F.max_by(F.struct(*cols), F.struct("uploaded_at", "sheet_id")).alias("_s"))
            .select("match_id", *[F.col(f"_s.{c}").alias(c) for c in cols]))


def quarantine_sheets(sheets: DataFrame) -> DataFrame:
    """Every upload that cannot be parsed, with its line count and reason."""
    s = with_lines(sheets)
    return (s.select("sheet_id", "match_id", "file_name",
                     F.size("_lines").cast("int").alias("n_lines"),
                     malformed_reason().alias("reason"))
            .filter(F.col("reason").isNotNull()))


def parse_sheets(sheets: DataFrame, latest_only: bool = True, keys: Sequence[str] = ("match_id", "sheet_id")) -> DataFrame:
    """One row per match innings from the latest well-formed upload, or from every one.

    Columns: the ``keys`` of the upload, season, innings, team, batting_order,
    bowlers, actual_runs, actual_wickets, actual_balls.
    """
    s = with_lines(latest_uploads(sheets) if latest_only else sheets)
    s = s.filter(malformed_reason().isNull())
    lines = F.col("_lines")
    innings = []
    for no, ln in INNINGS_LINES.items():
        innings.append(F.struct(
            F.lit(no).alias("innings"),
            F.nullif(_field(lines, ln["team"], 1), F.lit("")).alias("team"),
            _names(lines, ln["order"]).alias("batting_order"),
            _names(lines, ln["bowlers"]).alias("bowlers"),
            _as_int(_field(lines, ln["score"], 2)).alias("actual_runs"),
            _as_int(_field(lines, ln["wkt"], 2)).alias("actual_wickets"),
            _as_int(_field(lines, ln["balls"], 2)).alias("actual_balls"),
        ))
    return (s.select(*keys,
                     _as_int(_field(lines, 1, 1)).alias("season"),
                     F.inline(F.array(*innings))))


def lineup_positions(parsed: DataFrame) -> DataFrame:
    """One row per batting-order entry: (match_id, innings, position, player_name)."""
    return parsed.select("match_id", "innings",
                         F.posexplode("batting_order").alias("_pos", "player_name")) \
        .select("match_id", "innings", (F.col("_pos") + 1).cast("int").alias("position"),
                "player_name")


def listed_overs(parsed: DataFrame) -> DataFrame:
    """One row per listed over: (match_id, innings, over_no, bowler)."""
    return parsed.select("match_id", "innings",
                         F.posexplode("bowlers").alias("_pos", "bowler")) \
        .select("match_id", "innings", (F.col("_pos") + 1).cast("int").alias("over_no"), "bowler")
