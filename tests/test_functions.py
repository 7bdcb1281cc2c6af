"""Test column expressions against expected values computed by hand or in plain Python."""

import calendar
import itertools
from datetime import date

import pyarrow as pa
import regex
from pyspark.sql.functions import col, md5

from showloom.functions import (
    dates,
    lists,
    numbers,
    text,
    titles,
    with_column_no_pushdown,
)


def evaluate(spark, column_fn, values, data_type=pa.string()):
    df = spark.createDataFrame(pa.table({"value": pa.array(values, data_type)}))
    return dict(df.select("value", column_fn(col("value"))).collect())


def assert_maps(spark, column_fn, expected, data_type=pa.string()):
    assert evaluate(spark, column_fn, list(expected), data_type) == expected


def generate_all_strings(alphabet, max_length):
    return [
        "".join(chars)
        for length in range(max_length + 1)
        for chars in itertools.product(alphabet, repeat=length)
    ]


def test_whitespace_matches_unicode_definition():
    assert regex.findall(r"\p{White_Space}", "".join(map(chr, range(0x3100)))) == list(
        text.WHITE_SPACE
    )


def test_strip_and_is_blank_match_python(spark):
    values = generate_all_strings(" \t\xa0\u3000a~!é\u200b\x1f", 3) + list(
        text.WHITE_SPACE
    )
    assert_maps(
        spark,
        text.strip,
        {None: None, **{value: value.strip(text.WHITE_SPACE) for value in values}},
    )
    assert_maps(
        spark,
        text.is_blank,
        {None: True, **{value: not value.strip(text.WHITE_SPACE) for value in values}},
    )


def test_list_parsing_matches_python(spark):
    all_items = {
        value: [item.strip(text.WHITE_SPACE) for item in value.split(",")]
        for value in generate_all_strings([",", " ", "\xa0", "\n", "a", "😀"], 5)
    }
    distinct_items = {
        value: list(dict.fromkeys(filter(None, items)))
        for value, items in all_items.items()
    }
    assert_maps(spark, lists.all_items, {None: None, **all_items})
    assert_maps(spark, lists.distinct_items, {None: None, **distinct_items})
    assert_maps(
        spark,
        lists.first_item,
        {value: next(iter(items), None) for value, items in distinct_items.items()},
    )


def test_parses_valid_dates_and_returns_null_for_invalid_days(spark):
    expected = {}
    for year, month, day in itertools.product(
        (1900, 2000, 2019, 2020), range(1, 13), range(33)
    ):
        expected_date = (
            date(year, month, day)
            if 1 <= day <= calendar.monthrange(year, month)[1]
            else None
        )
        expected[f"{calendar.month_name[month]} {day}, {year}"] = expected_date
        expected[f"\u3000{calendar.month_abbr[month].upper()}  {day:02},{year}\t"] = (
            expected_date
        )
    assert_maps(spark, dates.parse_long_date, expected)


def test_unsupported_date_formats_return_null(spark):
    invalid_dates = [
        *(
            None,
            "",
            " ",
            "0",
            "2021",
            "2021-09-25",
            "3/4/2021",
            "Sept 3, 2018",
            "Marc 3, 2018",
            "March3, 2018",
        ),
        *(
            "March 3 2018",
            "March 3 , 2018",
            "March 003, 2018",
            "March 3, 18",
            "March 3, 20188",
            "March\t3, 2018",
        ),
        *(
            "March ٣, 2018",
            "Auguſt 3, 2018",
            "March 3, 2018 x",
            "x March 3, 2018",
            "March 3, 0000",
        ),
    ]
    assert_maps(spark, dates.parse_long_date, dict.fromkeys(invalid_dates))


def test_iso_date_parsing_is_strict(spark):
    expected = {
        " 2021-09-05\xa0": date(2021, 9, 5),
        **dict.fromkeys(["2021-9-5", "2021-02-30", "2021-09-05T1", None]),
    }
    assert_maps(spark, dates.parse_iso_date, expected)


def test_splits_duration_into_number_and_unit(spark):
    assert_maps(
        spark,
        text.first_number,
        {"1h 35min": 1, "007": 7, "-3": 3, "٣": None, "9" * 30: None, None: None},
    )
    assert_maps(
        spark,
        text.remove_digits,
        {"1h 35min": "h min", " 90 ": "", "2 Seasons": "Seasons", None: None},
    )


def test_sequel_keywords_match_whole_words_only(spark):
    sequels = dict.fromkeys(
        ["Harbor 2", "harbor ii", "The V Files", "Again!", "Catch-2", "SEASON"], True
    )
    non_sequels = dict.fromkeys(
        ["Harbor 22", "Harbor 6", "Againé", "V_2", "Seasons", "Vivid", None], False
    )
    assert_maps(spark, titles.is_sequel, sequels | non_sequels)


def test_franchise_base_strips_one_suffix(spark):
    suffixed_titles = [
        "Harbor 2",
        "Harbor: Dawn",
        "Harbor VOL.3",
        "Harbor volume 12",
        "Harbor\u3000Part Two",
        "Harbor ٣",
    ]
    unchanged_titles = {
        name: name for name in ("Harbor II", "Harbor:Dawn", "2012", "Harbor Partners")
    }
    assert_maps(
        spark,
        titles.franchise_base,
        {
            **dict.fromkeys(suffixed_titles, "Harbor"),
            **unchanged_titles,
            "Harbor 2: Dawn": "Harbor 2",
        },
    )


def test_bin_bounds_are_inclusive(spark):
    def make_label_fn(bins):
        return lambda value: numbers.bin_label(numbers.bin_number(value, bins), bins)

    gaps = {
        -1: None,
        0: "<1yr",
        2: "2yr",
        3: "3-4yr",
        4: "3-4yr",
        5: "5-7yr",
        19: "12-19yr",
        99: "20yr+",
        100: None,
    }
    assert_maps(spark, make_label_fn(titles.GAP_BINS), gaps, pa.int64())
    seasons = {
        0: None,
        1: "1 Season",
        4: "4+ Seasons",
        100: "4+ Seasons",
        101: None,
        None: None,
    }
    assert_maps(spark, make_label_fn(titles.SEASON_GROUPS), seasons, pa.int64())


def test_expensive_expression_is_not_duplicated_by_predicate_pushdown(spark, capsys):
    df = with_column_no_pushdown(
        spark.range(9), "digest", md5(col("id").cast("string"))
    )
    df.where(col("digest").between("1", "9")).explain()
    assert capsys.readouterr().out.count("md5(") == 1
