"""Tests for restoring archived lines to a drop folder."""

from pathlib import Path

import pytest

from tests.building import make_df
from wardlake.sources import drop_folder
from wardlake.sources.dataset import INPUT_SCHEMAS
from wardlake.sources.drop_folder import DropFolder
from wardlake.sources.files import Location

FILES = {
    "events/vitals/a b%41.json": "één\n\nthree\r\n",
    "events/vitals/nested/b.json": "x\n",
    "uploads/monitoring/c.csv": "head\nrow\n",
}


def make_landing_lines(spark, files):
    lines = [
        (0, path, line_no, text)
        for path, content in files.items()
        for line_no, text in enumerate(content.split("\n")[:-1])
    ]
    return make_df(spark, INPUT_SCHEMAS["landing_lines"], lines[::-1])


def read_restored_files(root):
    paths = {name: Path(root.uri, name) for name in FILES}
    return {
        name: path.read_bytes().decode()
        for name, path in paths.items()
        if path.exists()
    }


def test_replay_restores_files_in_batches_on_executors(spark, root, monkeypatch):
    monkeypatch.setattr(
        Location, "move_to", lambda *_: pytest.fail("a file was moved singly")
    )
    snapshots = []
    DropFolder(root).replay(
        make_landing_lines(spark, FILES),
        2,
        lambda: snapshots.append(read_restored_files(root)),
    )
    assert snapshots == [dict(list(FILES.items())[:2]), FILES]


def test_rename_fallback_for_unmounted_file_systems_restores_same_files(spark, root):
    drop_folder._restore_by_renaming(make_landing_lines(spark, FILES), root)
    assert read_restored_files(root) == FILES


def test_rejects_path_traversal_before_writing_any_files(spark, root):
    with pytest.raises(ValueError, match="leaves the drop folder"):
        DropFolder(root).replay(
            make_landing_lines(spark, FILES | {"x/../../y": "z\n"}), 2, lambda: None
        )
    assert read_restored_files(root) == {}
