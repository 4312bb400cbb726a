"""Write readings as CSV input and read published forecasts, without Spark."""

from __future__ import annotations

import csv
from datetime import datetime
from pathlib import Path

from coilcast.furnace import TARGET


def write_csv(path: Path, rows: list[dict], sensors=(TARGET, "feed_C2H6")) -> str:
    path.parent.mkdir(exist_ok=True)
    with path.open("w", newline="") as file:
        writer = csv.writer(file)
        writer.writerow(["coil", *sensors, "pass", "Timestamp"])
        for row in rows:
            values = [row[sensor.lower()] for sensor in sensors]
            writer.writerow([row["coil"], *values, row["pass"], row["ts"]])
    return str(path)


def read_csv(output_dir: str) -> list[tuple]:
    rows = []
    for part_file in Path(output_dir).glob("*.csv"):
        header, *lines = csv.reader(part_file.read_text().splitlines())
        assert header == ["Pass", "Coil", "Timestamp", "Prediction"]
        rows += [
            (*x[:2], datetime.strptime(x[2], "%Y-%m-%d %H:%M:%S"), float(x[3]))
            for x in lines
        ]
    return rows
