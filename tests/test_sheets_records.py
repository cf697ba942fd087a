"""Score-sheet parsing and provider-record cleaning on hand-made inputs."""

from __future__ import annotations

import datetime as dt

from crease.sources import records, sheets
from crease.sources.tables import BATTING_RECORDS_SCHEMA, BOWLING_RECORDS_SCHEMA, MATCH_SHEETS_SCHEMA

PAD = "," * 16


def sheet_text(season="2024", score1="150", score2="148", order1="A ,B,,C", bowlers1="X,Y,X",
               crlf=False, cut_after=None):
    lines = [f"{season}{PAD}", "Team One,1", "Team Two ,2", order1 + PAD, bowlers1 + PAD,
             f"score,{score1}", "wkt,3", "balls,120", "D,E" + PAD, "Y,X" + PAD, f"score,{score2}",
             "wkt,", "balls,x"]
    if cut_after:
        lines = lines[:cut_after]
    sep = "\r\n" if crlf else "\n"
    return sep.join(lines) + sep


def uploads(spark, rows):
    t = dt.datetime(2024, 5, 1)
    data = [(sid, mid, f"{mid}.csv", text, t + dt.timedelta(hours=h)) for sid, mid, text, h in rows]
    return spark.createDataFrame(data, MATCH_SHEETS_SCHEMA)


def test_parse_sheet_fields_and_crlf(spark):
    df = uploads(spark, [(1, 10, sheet_text(crlf=True), 0)])
    rows = {r.innings: r for r in sheets.parse_sheets(df).collect()}
    one, two = rows[1], rows[2]
    assert (one.season, one.team, one.batting_order, one.bowlers) == (2024, "Team One", ["A", "B", "C"], ["X", "Y", "X"])
    assert (one.actual_runs, one.actual_wickets, one.actual_balls) == (150, 3, 120)
    assert (two.team, two.batting_order, two.actual_runs, two.actual_wickets, two.actual_balls) == (
        "Team Two", ["D", "E"], 148, None, None)


def test_latest_upload_wins_even_when_malformed(spark):
    df = uploads(spark, [(1, 10, sheet_text(score1="150"), 0), (2, 10, sheet_text(score1="155"), 5),
                         (3, 11, sheet_text(), 0), (4, 11, sheet_text(cut_after=8), 3)])
    parsed = sheets.parse_sheets(df).collect()
    assert {(r.match_id, r.innings, r.sheet_id, r.actual_runs) for r in parsed} == {
        (10, 1, 2, 155), (10, 2, 2, 148)}


def test_quarantine_reasons_and_line_counts(spark):
    df = uploads(spark, [(1, 10, sheet_text(), 0), (2, 11, sheet_text(cut_after=8), 0),
                         (3, 12, sheet_text(season="twenty"), 0), (4, 13, sheet_text(crlf=True), 0)])
    got = sorted((r.sheet_id, r.n_lines, r.reason) for r in sheets.quarantine_sheets(df).collect())
    assert got == [(2, 8, "short"), (3, 13, "season")]


def test_lineups_and_overs_are_positional(spark):
    parsed = sheets.parse_sheets(uploads(spark, [(1, 10, sheet_text(), 0)]))
    lineup = sorted(tuple(r) for r in sheets.lineup_positions(parsed).collect())
    assert lineup[:3] == [(10, 1, 1, "A"), (10, 1, 2, "B"), (10, 1, 3, "C")]
    overs = sorted(tuple(r) for r in sheets.listed_overs(parsed).collect())
    assert overs == [(10, 1, 1, "X"), (10, 1, 2, "Y"), (10, 1, 3, "X"), (10, 2, 1, "Y"), (10, 2, 2, "X")]


def test_batting_records_parse_and_pick_one_per_name(spark):
    rows = [
        (" Ann ", "100", "80", "4", "25", "125"),
        ("Ann", "100", "90", "4", "25", "111.11"),      # more balls: wins
        ("Ann", "100", "90", "4", "25", "111.11"),      # identical repeat
        ("Bob", "1,024", "900", "10", "102.4", "113.78"),  # bad text: unusable
        ("Cid", "50", "40", None, "50", "125"),          # cut short: unusable
        ("Dee", "-", "1", "1", "0", "0"),                # dash: unusable
        ("Eve", " 12 ", "10", "0", "", "120"),           # never out: no average, unusable
        ("Fay", "12.5", "10", "1", "12.5", "125"),
    ]
    df = spark.createDataFrame(rows, BATTING_RECORDS_SCHEMA)
    got = {r.player_name: tuple(r)[1:] for r in records.clean_batting_records(df).collect()}
    assert got == {"Ann": (100.0, 90.0, 4.0, 25.0, 111.11), "Fay": (12.5, 10.0, 1.0, 12.5, 125.0)}


def test_bowling_records_drop_wicketless_and_bad_overs(spark):
    rows = [("Gus", "396", "20", "43.4", "19.8", "9.12", "13.02"),
            ("Hal", "47", "0", "4", "", "11.75", ""),
            ("Ivo", "90", "3", "9..1", "30", "9.8", "18.3"),
            ("Gus", "300", "15", "40", "20", "7.5", "16")]
    df = spark.createDataFrame(rows, BOWLING_RECORDS_SCHEMA)
    got = {r.player_name: (r.overs_bowled, r.runs_conceded) for r in records.clean_bowling_records(df).collect()}
    assert got == {"Gus": (43.4, 396.0)}


def test_sheet_files_read_whole_files_from_a_folder(spark, tmp_path):
    folder = tmp_path / "sheets"
    folder.mkdir()
    (folder / "45.csv").write_text(sheet_text(crlf=True))
    (folder / "46.csv").write_text(sheet_text(cut_after=5))
    uploads_df = sheets.sheet_files(spark, str(folder))
    got = {r.file_name: r.match_id for r in uploads_df.collect()}
    assert got == {"45.csv": 45, "46.csv": 46}
    parsed = sheets.parse_sheets(uploads_df).collect()
    assert {(r.match_id, r.innings) for r in parsed} == {(45, 1), (45, 2)}
    assert [r.reason for r in sheets.quarantine_sheets(uploads_df).collect()] == ["short"]
