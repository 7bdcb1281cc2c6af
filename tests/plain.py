"""Plain Python reference implementations of the catalogue's parsing rules, for brute-force checks of the analyses."""

from datetime import datetime

import pyarrow.parquet as pq
import regex


def read_raw_rows(data_dir: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/raw_titles.parquet").to_pylist()


def trimmed(text: str | None) -> str:
    return regex.sub(r"\A\p{White_Space}+|\p{White_Space}+\Z", "", text or "")


def items(text: str | None) -> list[str]:
    return list(dict.fromkeys(filter(None, map(trimmed, (text or "").split(",")))))


def parse_people(*name_lists: str | None) -> set[str]:
    return {name for text in name_lists for name in items(text)} - {"Unknown"}


def words(text: str | None) -> set[str]:
    return set(regex.findall(r"[\p{L}\p{N}_]+", (text or "").lower()))


def parse_first_number(text: str | None) -> int | None:
    match = regex.search("[0-9]+", text or "")
    return match and int(match[0])


def year_added(row: dict) -> int | None:
    match = regex.fullmatch(
        r"([A-Za-z]+) +([0-9]{1,2}), *([0-9]{4})", trimmed(row["date_added"])
    )
    for month_format in ("%B", "%b") if match else ():
        try:
            return datetime.strptime(
                " ".join(match.groups()), f"{month_format} %d %Y"
            ).year
        except ValueError:
            continue
    return None
