"""Helpers for reading and writing text files without Spark."""

import csv
from collections.abc import Mapping, Sequence
from pathlib import Path


def write_text_files(directory: Path, files: Mapping[str, Sequence[str]]) -> str:
    """Write each list of lines to a file and return the directory path."""
    directory.mkdir(parents=True, exist_ok=True)
    for name, lines in files.items():
        (directory / name).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    return str(directory)


def text_lines(directory: Path | str) -> list[str]:
    """Read the lines from a directory's part files, in file name order."""
    part_files = sorted(Path(directory).glob("part-*"))
    return "".join(
        part_file.read_text(encoding="utf-8") for part_file in part_files
    ).split("\n")[:-1]


def csv_records(directory: Path | str) -> list[dict[str, str]]:
    """Read the records from a directory's CSV part files, in file name order."""
    records = []
    for part_file in sorted(Path(directory).glob("part-*.csv")):
        with part_file.open(newline="", encoding="utf-8") as file:
            records.extend(csv.DictReader(file))
    return records
