"""Nine sample bars for one instrument and the expected report from 2021-12-17 onward."""

from pathlib import Path

from tests.support import CSV_HEADER

# Columns: date, time, start price, end price, min price, max price, volume.
TRADES = [
    ("2021-12-15", "12:00", 20.19, 18.45, 18.20, 20.33, 877),
    ("2021-12-16", "15:00", 18.27, 21.19, 18.27, 21.34, 987),
    ("2021-12-17", "13:00", 20.21, 18.27, 18.21, 20.42, 633),
    ("2021-12-17", "14:00", 18.27, 21.19, 18.27, 21.34, 455),
    ("2021-12-18", "07:00", 20.58, 19.27, 18.89, 20.58, 9066),
    ("2021-12-18", "08:00", 19.27, 21.14, 19.27, 21.14, 1220),
    ("2021-12-19", "07:00", 23.58, 23.58, 23.58, 23.58, 1035),
    ("2021-12-19", "08:00", 23.58, 24.22, 23.31, 24.34, 1028),
    ("2021-12-19", "09:00", 24.22, 22.21, 22.21, 25.01, 1523),
]
BARS = [("A", "M", *trade) for trade in TRADES]

EXPECTED_REPORT = [
    ("A", "2021-12-17", 20.21, 18.27, 18.21, 21.34, 1088, 10.62),
    ("A", "2021-12-18", 20.58, 19.27, 18.89, 21.14, 10286, 1.83),
    ("A", "2021-12-19", 23.58, 24.22, 22.21, 25.01, 3586, 14.58),
]


def write_source_files(source_dir: Path) -> str:
    """Write each bar as an hourly CSV file under ``source_dir``."""
    for row in BARS:
        day, hour = row[2], row[3][:2]
        (source_dir / day).mkdir(parents=True, exist_ok=True)
        record = ",".join(map(str, row))
        (source_dir / day / f"{day}_h{hour}.csv").write_text(
            f"{CSV_HEADER}\n{record}\n"
        )
    return str(source_dir)
