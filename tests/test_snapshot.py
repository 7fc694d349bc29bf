"""Test building the house snapshot from source files with synthetic defects."""

import pytest

from ridgepole import schemas
from ridgepole.frames import create_local_df
from ridgepole.operators.extracts import check_extracts
from ridgepole.plans.snapshot import ensure_snapshot
from ridgepole.schemas import VALUES
from ridgepole.sources.csv_files import read_extracts
from tests.builders import Stopped, fail_during_write
from tests.compare import assert_rows_equal

HEADER = ",".join(VALUES)
ONES = ",".join("1" * 13)
CSV_CONTENTS = {
    9: f'\r\n" MEDV ",Notes,{HEADER.upper()}\r\n7e0,"a,""b""",{ONES},99\r\n\r\nn/a,,{ONES},99\r\n1,2\r\n',
    2: f"{HEADER}\n{ONES}, 5 \n \n{ONES}, 5 ",
    3: "crim,zn\n1,2\n1,2,3",
    4: HEADER,
    5: "\n",
    6: None,
}


@pytest.fixture
def extracts(spark):
    return create_local_df(
        spark,
        [(file_id, f"{file_id}.csv", body) for file_id, body in CSV_CONTENTS.items()],
        schemas.EXTRACTS,
    )


def test_extracts_are_validated_against_expected_columns(extracts):
    expected = [
        (9, f"medv,notes,{HEADER}", "", True, 3, 1),
        (2, HEADER, "", True, 3, 1),
        (3, "crim,zn", ",".join(VALUES[2:]), False, 2, 1),
        (4, HEADER, "", True, 0, 0),
        (5, "", HEADER, False, 0, 0),
        (6, "", HEADER, False, 0, 0),
    ]
    assert_rows_equal(check_extracts(extracts, VALUES), expected)


def test_snapshot_assigns_ids_by_file_and_line_and_quarantines_invalid_input(
    extracts, tmp_path
):
    snapshot = ensure_snapshot(extracts, str(tmp_path), "registry office")
    assert_rows_equal(
        snapshot.houses().select("house_id", "medv"),
        [(0, 5.0), (1, 5.0), (2, 7.0), (3, None)],
    )
    assert_rows_equal(snapshot.rejected_lines(), [(2, 2, " "), (9, 3, "1,2")])
    assert_rows_equal(
        snapshot.refused_files().selectExpr("file_id", "size(missing)"),
        [(3, 12), (5, 14), (6, 14)],
    )
    manifest = snapshot.manifest
    assert (manifest.source, manifest.target, manifest.rows) == (
        "registry office",
        "medv",
        4,
    )
    assert manifest.columns == snapshot.houses().columns


def test_snapshot_is_reused_unless_forced(extracts, tmp_path):
    initial_snapshot = ensure_snapshot(extracts, str(tmp_path), "first")
    assert (
        ensure_snapshot(extracts.limit(0), str(tmp_path), "second") == initial_snapshot
    )
    assert (
        ensure_snapshot(
            extracts.limit(0), str(tmp_path), "second", force=True
        ).manifest.rows
        == 0
    )
    assert initial_snapshot.houses().count() == 4


def test_failed_manifest_write_keeps_previous_snapshot_active(
    extracts, tmp_path, monkeypatch
):
    initial_snapshot = ensure_snapshot(extracts.limit(0), str(tmp_path), "first")
    fail_during_write(monkeypatch, "manifest.json")
    with pytest.raises(Stopped):
        ensure_snapshot(extracts, str(tmp_path), "second", force=True)
    assert ensure_snapshot(extracts, str(tmp_path), "second") == initial_snapshot
    assert (
        ensure_snapshot(extracts, str(tmp_path), "second", force=True).manifest.rows
        == 4
    )


def test_extracts_can_be_read_from_directory(spark, tmp_path):
    for file_id, body in CSV_CONTENTS.items():
        (tmp_path / f"{file_id}.csv").write_bytes((body or "").encode())
    snapshot = ensure_snapshot(
        read_extracts(spark, str(tmp_path)), str(tmp_path / "snapshot"), "folder"
    )
    assert_rows_equal(
        snapshot.houses().select("house_id", "medv"),
        [(0, 5.0), (1, 5.0), (2, 7.0), (3, None)],
    )
