"""Write test tables as the raw files that the end-to-end jobs read."""

import csv
import math
from collections.abc import Mapping, Sequence
from pathlib import Path

from traitlens.schema import MEASUREMENTS, TRAITS

HEADERS = {
    "vloggers": ("gender.csv", ["vlogId", "gender"]),
    "trait_scores": ("scores.csv", ["vlogId", *TRAITS]),
    "audiovisual": (
        "audiovisual.csv",
        ["vlogId", *(m.replace("_", ".") for m in MEASUREMENTS)],
    ),
}
WORD_LIST_HEADERS = {
    "stop_words": ["word", "lexicon"],
    "emotion_lexicon": ["word", "sentiment"],
    "polarity_lexicon": ["word", "sentiment"],
    "valence_lexicon": ["word", "valence"],
}


def write_raw_files(
    folder: Path, tables: Mapping[str, Sequence[tuple]], null_value: str
) -> Path:
    """Write transcripts, side files and word lists to a folder."""
    for file_path, _, text, _ in tables["transcripts"]:
        if text is not None:
            write_file(folder / "transcripts" / file_path, text)
    for table, (file_name, header) in HEADERS.items():
        rows = [
            [_fill_missing(value, null_value) for value in row] for row in tables[table]
        ]
        _write_csv(folder / file_name, [header, *rows], " ")
    for table, header in WORD_LIST_HEADERS.items():
        _write_csv(folder / f"{table}.csv", [header, *tables[table]], ",")
    return folder


def write_file(path: Path, text: str) -> str:
    """Write text to a file, preserving line endings, and return the path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())
    return str(path)


def _fill_missing(value: object, null_value: str) -> object:
    if isinstance(value, float) and not math.isfinite(value):
        return {"nan": "NaN", "inf": "Inf", "-inf": "-Inf"}[str(value)]
    return null_value if value is None else value


def _write_csv(path: Path, rows: Sequence[Sequence], delimiter: str) -> None:
    with path.open("w", encoding="utf-8", newline="") as file:
        # Quoting distinguishes an empty string from an empty field, which is read as null.
        csv.writer(file, delimiter=delimiter, quoting=csv.QUOTE_NONNUMERIC).writerows(
            rows
        )
