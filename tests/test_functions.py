import random
import unicodedata
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from tallyhouse.functions import money
from tallyhouse.functions.labels import clean_label
from tallyhouse.functions.parsing import parse_date, parse_number, parse_timestamp
from tallyhouse.functions.ratios import format_percent
from tallyhouse.settings import Period
from tests.builders import make_df


def apply_to_texts(spark, column_fn, texts) -> dict:
    df = make_df(spark, "text string", [[text] for text in texts])
    return dict(df.select("text", column_fn("text")).collect())


def test_parses_valid_numbers(spark):
    cases = {
        " 5 ": 5,
        "+5": 5,
        "5.": 5,
        ".5": 0.5,
        "5e-2": 0.05,
        "-1E3": -1000,
        "\t\v7\f\r\n": 7,
    }
    assert apply_to_texts(spark, parse_number, cases) == cases


def test_invalid_numbers_parse_to_null(spark):
    texts = [
        None,
        "",
        ".",
        "nan",
        "Infinity",
        "5d",
        "1e400",
        "-1e400",
        "$5",
        "5,50",
        "0x1p3",
    ]
    texts += [
        "1 2",
        "1e",
        "\N{FULLWIDTH DIGIT TWO}",
        "\N{NO-BREAK SPACE}5",
        "5\x00",
        "9" * 50_000,
    ]
    assert apply_to_texts(spark, parse_number, texts) == dict.fromkeys(texts)


def test_parsed_timestamps_preserve_wall_clock_time(spark):
    cases = {
        "2024-02-29": datetime(2024, 2, 29),
        " 2025-03-09 02:30\n": datetime(2025, 3, 9, 2, 30),
        "2025-03-01T23:30Z": datetime(2025, 3, 1, 23, 30),
        "2025-03-01T23:30:05-08:00": datetime(2025, 3, 1, 23, 30, 5),
        "2025-03-01T23:59:59.9999999999+05:30": datetime(
            2025, 3, 1, 23, 59, 59, 999_999
        ),
    }
    assert apply_to_texts(spark, parse_timestamp, cases) == cases


def test_invalid_timestamps_parse_to_null(spark):
    texts = [
        None,
        "",
        "2025",
        "10:00:00",
        "2025-02-29",
        "0000-01-01",
        "2025-3-1",
        "2025-03-01Z",
    ]
    texts += [
        f"2025-03-01{t}"
        for t in ("T", "T10", "T24:00", "T10:60", "T10:00:60", "  10:00")
    ]
    texts += [
        "2025-03-01T10:00:00.",
        "2025-03-01T10:00.5",
        "2025-03-01t10:00",
        "01/03/2025",
    ]
    assert apply_to_texts(spark, parse_timestamp, texts) == dict.fromkeys(texts)


def test_date_parsing_is_strict(spark):
    cases = {
        "2025-03-01": date(2025, 3, 1),
        "2025-03-01\n": None,
        "2025-04-31": None,
        "": None,
    }
    assert apply_to_texts(spark, parse_date, cases) == cases


def test_labels_are_stripped_and_title_cased(spark):
    cases = {
        None: None,
        " \t": "",
        "  wEST  ": "West",
        "\N{NO-BREAK SPACE}pet  CARE\N{IDEOGRAPHIC SPACE}": "Pet  Care",
        "o'neil's x-ray 3d TV": "O'Neil'S X-Ray 3D Tv",
        "a| b|c |": "A| B|C |",
        "élite\nЗИМА限定x🌿y": "Élite\nЗима限定X🌿Y",
        "STRAßE ßa maß": "Straße Ssa Maß",
        "ΟΔΟΣ ΟΔΟΣ-Σ": "Οδος Οδος-Σ",
        "a|x |ß| \N{LATIN SMALL LIGATURE FI}NE": "A|X |Ss| Fine",
    }
    assert apply_to_texts(spark, clean_label, cases) == cases


def test_labels_match_python_title_case_on_random_text(spark):
    rng = random.Random(6)
    characters = "aZxX  |-'3\t\néÑзЗ限🌿\N{NO-BREAK SPACE}\N{COMBINING ACUTE ACCENT}$\\"
    texts = {"".join(rng.choices(characters, k=rng.randrange(12))) for _ in range(3000)}
    texts.add("".join(rng.choices(characters, k=200_000)))
    assert apply_to_texts(spark, clean_label, texts) == {
        text: text.strip().title() for text in texts
    }


def test_labels_use_full_unicode_case_mapping(spark):
    cased_categories = ("Lu", "Ll", "Lt")
    letters = [
        c
        for c in map(chr, range(0x10000))
        if unicodedata.ucd_3_2_0.category(c) in cased_categories
    ]
    texts = [f"{c}x {c} x{c}x" for c in letters if c.upper() != c.lower()]
    assert apply_to_texts(spark, clean_label, texts) == {
        text: text.title() for text in texts
    }


def round_to_cents(amount: Decimal) -> float:
    return float(amount.quantize(Decimal("0.01"), ROUND_HALF_UP))


def test_totals_match_decimal_arithmetic_regardless_of_partitioning(spark):
    rng = random.Random(1)
    scales = [10**4, 10**7, 10**14]
    rows = [
        (n % 200, rng.randint(-(s := rng.choice(scales)), s) * 5 / 10**6)
        for n in range(2000)
    ]
    exact_totals = {
        key: sum(Decimal(str(x)) for k, x in rows if k == key) for key in range(200)
    }
    for num_partitions in (1, 7):
        grouped = (
            make_df(spark, "key int, x double", rows)
            .repartition(num_partitions)
            .groupBy("key")
        )
        actual = grouped.agg(F.array(money.total("x"), money.average("x"))).collect()
        assert dict(actual) == {
            key: [round_to_cents(x), round_to_cents(x / 10)]
            for key, x in exact_totals.items()
        }


@pytest.mark.parametrize(
    ("amounts", "total", "average"),
    [
        ([1.005], 1.01, 1.01),
        ([-1.005], -1.01, -1.01),
        ([0.0049996], 0.01, 0.01),
        ([0.014999, 0.0, 0.0], 0.01, 0.0),
        ([1e20, 1e20], 2e20, 1e20),
        ([1e300, 5.0], 1e300, 5e299),
        ([1e17, 5.0, 10.0, -1e17], 15.0, 3.75),
        ([], 0.0, None),
    ],
)
def test_money_rounds_rows_to_six_decimals_and_totals_half_up(
    spark, amounts, total, average
):
    df = make_df(spark, "x double", [[amount] for amount in amounts])
    assert tuple(df.agg(money.total("x"), money.average("x")).first()) == (
        total,
        average,
    )


def test_amount_comparison_has_half_cent_tolerance(spark):
    df = make_df(spark, "a double, b double", [(10.005, 10.0), (10.0, 10.005001)])
    actual = df.select(money.amounts_differ(F.col("a"), F.col("b"))).collect()
    assert [flag for (flag,) in actual] == [False, True]


def test_formats_currency_as_dollars_and_cents(spark):
    df = make_df(spark, "x double", [[1234567.5], [-0.125], [None]])
    formatted = [text for (text,) in df.select(money.format_currency("x")).collect()]
    assert formatted == ["$1,234,567.50", "-$0.13", None]


def test_percentages_round_half_up(spark):
    df = make_df(
        spark, "part long, whole long", [(1, 16), (0, 3), (3, 3), (10**17, 3 * 10**17)]
    )
    formatted = df.select(format_percent("part", "whole", 1)).collect()
    assert [text for (text,) in formatted] == ["6.3%", "0.0%", "100.0%", "33.3%"]


def test_period_bounds_labels_and_validation():
    assert Period.month(2024, 2) == Period(date(2024, 2, 1), date(2024, 2, 29))
    assert Period.month(2024, 2).label == "February 2024"
    assert (
        Period(date(2024, 2, 1), date(2024, 2, 3)).label == "2024-02-01 to 2024-02-03"
    )
    with pytest.raises(ValueError, match="before it starts"):
        Period(date(2024, 2, 2), date(2024, 2, 1))
