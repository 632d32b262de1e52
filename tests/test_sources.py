"""Sources and sinks: write-then-read round trips, each in a new temporary folder."""

import os
import tempfile
import uuid
from shelfwise.sources.payload_files import read_payload_files
from shelfwise.sources.saved_lists import parse_saved_lists, read_saved_list_files

DERBY = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


def _folder():
    return tempfile.mkdtemp(prefix="shelfwise-io-")


def test_saved_list_files(spark):
    folder = _folder()
    with open(os.path.join(folder, "17.txt"), "w", encoding="utf-8") as fh:
        fh.write(" 0 :5\n 1 :6\n")
    lists = read_saved_list_files(spark, folder)
    got = [(r.list_id, r.pos, r.book_id) for r in parse_saved_lists(lists).collect()]
    assert got == [(17, 1, 5), (17, 2, 6)]


def test_payload_files(spark):
    folder = _folder()
    # Payload bodies made up for the test.
    files = {"100.txt": '{"title":"x"}', "101.txt": "", "102.txt": "  \n", "notes.txt": "x",
             "103.json": "{}"}
    for name, body in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write(body)
    os.utime(os.path.join(folder, "100.txt"), (1_700_000_000, 1_700_000_000))
    rows = {r.book_id: r for r in read_payload_files(spark, folder).collect()}
    assert set(rows) == {100, 102}
    assert rows[102].body == "  \n"
    assert int(rows[100].fetched_at.timestamp()) == 1_700_000_000
