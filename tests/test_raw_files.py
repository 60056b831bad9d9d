"""Loading from raw files: prefixes, odd names and empty files.  The files are made up for the test."""

from __future__ import annotations

import json

import pytest

from tests import fixtures
from tests.compare import assert_same_rows
from tunestar.plans.common import new_warehouse
from tunestar.plans.loading import load_raw_files

LINE, DOC = fixtures.EVENT_LINES[0], fixtures.SONG_DOCS[0][1]
FILES = {
    "log_data/2018/a.json": f"{LINE}\n\n{LINE}\n", "log_data/2018/_x.json": f"{LINE}\r\n{LINE}", "log_data/.y/z b": f"{LINE}\n",
    "log_data_more/c.txt": f"{LINE}\n", "log_data/empty.json": "", "log_data/blank.json": " \n\n", "other/d.json": f"{LINE}\n",
    "song_data/A/1.json": DOC, "song_data/A/_2.json": DOC, "song_data/empty.json": "", "song_data/B/3.json": "{",
}


@pytest.fixture
def root(tmp_path):
    for key, text in FILES.items():
        (tmp_path / key).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / key).write_bytes(text.encode())
    (tmp_path / "paths.json").write_text(json.dumps({"jsonpaths": fixtures.EVENT_PATHS}))
    return str(tmp_path)


def test_every_file_with_the_prefix_is_loaded_and_counted(spark, root):
    wh = new_warehouse(spark, "raw")
    logs = {"log_data/2018/a.json": 2, "log_data/2018/_x.json": 2, "log_data/.y/z b": 1, "log_data_more/c.txt": 1,
            "log_data/empty.json": 0, "log_data/blank.json": 0}
    songs = {"song_data/A/1.json": 1, "song_data/A/_2.json": 1, "song_data/empty.json": 0, "song_data/B/3.json": 0}
    expected = [("staging_events", k, n, n, 0) for k, n in logs.items()] + [("staging_songs", k, 1, n, 1 - n) for k, n in songs.items()]
    assert_same_rows(load_raw_files(wh, root, f"{root}/paths.json").collect(), expected)
    assert (wh.read("staging_events").count(), wh.read("staging_songs").count()) == (6, 2)
    inside = load_raw_files(wh, root, f"{root}/paths.json", "log_data/2018/_", "song_data/A/1").collect()
    assert_same_rows(inside, [("staging_events", "log_data/2018/_x.json", 2, 2, 0), ("staging_songs", "song_data/A/1.json", 1, 1, 0)])
    with pytest.raises(FileNotFoundError):
        load_raw_files(wh, root, f"{root}/paths.json", "log_dat/")
    assert wh.read("staging_events").count() == 2
