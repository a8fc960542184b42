"""Tests for reading text files with line numbers."""

import io

from spokework.sources import text
from spokework.sources.text import iter_line_batches, read_lines
from spokework.storage import files
from tests.raw_files import write_file
from tests.support import collect_sorted_rows


def test_line_numbers_are_contiguous_across_file_splits(spark, configure, tmp_path):
    configure("spark.sql.files.maxPartitionBytes", 4000)
    configure("spark.sql.files.openCostInBytes", 0)
    lines_by_file = {
        "a.csv": [f"line {n}" * (n % 5) for n in range(3000)],
        "b.csv": ["x" * 9000, "y"],
    }
    for name, lines in lines_by_file.items():
        write_file(tmp_path, name, "\n".join(lines) + "\n")
    assert collect_sorted_rows(
        read_lines(spark, str(tmp_path), list(lines_by_file))
    ) == [
        (name, line_number, line)
        for name in lines_by_file
        for line_number, line in enumerate(lines_by_file[name], 1)
    ]


def test_handles_special_file_names_and_mixed_line_endings(spark, tmp_path):
    data_dir = tmp_path / "my data+100%"
    file_names = [
        "a b/ü+1%20.csv",
        "[x]{y}*?.csv",
        "_dir/c.csv",
        "_hidden.csv",
        "d/.e.csv",
        "f:g.csv",
    ]
    for name in file_names:
        write_file(data_dir, name, b"one\r\n\ntw\ro\n\xff")
    assert files.list_files_recursive(spark, str(data_dir)) == sorted(file_names)
    assert collect_sorted_rows(read_lines(spark, str(data_dir), file_names)) == [
        (name, line_number, line)
        for name in sorted(file_names)
        for line_number, line in enumerate(["one", "", "tw\ro", "\ufffd"], 1)
    ]


def test_reads_hidden_file_in_blocks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(text, "BLOCK_BYTES", 7)
    lines = ["x" * (n % 17) for n in range(60)]
    write_file(tmp_path, "_a.csv", "\n".join(lines))
    lines_df = read_lines(spark, str(tmp_path), ["_a.csv"])
    assert collect_sorted_rows(lines_df, "line_number", "line_text") == list(
        enumerate(lines, 1)
    )


def test_opens_only_requested_files(spark, tmp_path):
    for name in ("top.csv", "a/wanted.csv", "a/other.csv"):
        write_file(tmp_path, name, name)
    write_file(tmp_path, "a/unreadable.gz", "deliberately not gzip")
    lines_df = read_lines(spark, str(tmp_path), ["top.csv", "a/wanted.csv"])
    assert collect_sorted_rows(lines_df, "line_text") == [
        ("a/wanted.csv",),
        ("top.csv",),
    ]


def test_empty_file_list_and_empty_files_return_no_rows(spark, tmp_path):
    write_file(tmp_path, "empty.csv", "")
    assert read_lines(spark, str(tmp_path), []).count() == 0
    assert read_lines(spark, str(tmp_path), ["empty.csv"]).count() == 0


def test_line_splitting_is_independent_of_chunk_size(monkeypatch):
    for chunk_size in (1, 2, 5, 100):
        monkeypatch.setattr(files, "CHUNK_BYTES", chunk_size)
        for line_ending in (b"", b"\n"):
            batches = iter_line_batches(
                io.BytesIO(b"first\n\nthird line" + line_ending)
            )
            rows = [
                tuple(row.values()) for batch in batches for row in batch.to_pylist()
            ]
            assert rows == [(1, b"first"), (2, b""), (3, b"third line")]
