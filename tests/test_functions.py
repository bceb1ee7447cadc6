"""Tests for column expressions. The malformed cell values and message bodies are synthetic."""

import math
import re
import statistics
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql.functions import col, lit

from opsloom.functions import calendar, cells, numeric, text, vectors
from opsloom.functions.draws import KeyedRandom
from opsloom.functions.ids import format_id
from opsloom.operators.injection import generate_seeded_rows


@pytest.fixture
def apply(spark):
    """Apply a single-column expression to a list of values and collect the results."""

    def evaluate(column_func, values, data_type="string"):
        df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
        return [result for (result,) in df.select(column_func(col("value"))).collect()]

    return evaluate


def test_numbers_are_parsed_strictly(apply):
    assert apply(cells.parse_number, ["-180.5", " 2.01E3 ", "+7", "1e-999"]) == [
        -180.5,
        2010.0,
        7.0,
        0.0,
    ]
    invalid = [
        None,
        "",
        "NaN",
        "Infinity",
        "1,02",
        "1987 psi",
        ".5",
        "5.",
        "12d",
        "0x1p3",
        "1e999",
        "1\n",
        "\t1",
        "١",
    ]
    assert set(apply(cells.parse_number, invalid)) == {None}


def test_timestamps_are_parsed_strictly(apply):
    assert apply(
        cells.parse_time,
        ["2024-02-29", " 2025-03-09T02:30:00.5 ", "2025-01-01 23:59:59.000001"],
    ) == [
        datetime(2024, 2, 29),
        datetime(2025, 3, 9, 2, 30, 0, 500000),
        datetime(2025, 1, 1, 23, 59, 59, 1),
    ]
    suffixes = [
        " 24:00:00",
        " 10:00:60",
        " 10:00",
        "T10:00:00Z",
        " 10:00:00.1234567",
        " 10:00:00.",
        "\n",
    ]
    invalid = [
        "2025",
        "2025-1-1",
        "2025-02-29",
        "0000-01-01",
        *("2025-01-01" + suffix for suffix in suffixes),
    ]
    assert set(apply(cells.parse_time, invalid)) == {None}


def test_code_lists_are_parsed_strictly_and_round_trip(apply):
    assert apply(cells.parse_code_list, ["[]", " [ ] ", "['a1' , \"B\",'a1']"]) == [
        [],
        [],
        ["a1", "B", "a1"],
    ]
    invalid = ["['a',]", "[a]", "['a\"]", "['']", "['a' 'b']", "['a', 'b", "none"]
    assert set(apply(cells.parse_code_list, invalid)) == {None}
    code_lists = [None, [], ["P0087"], [f"U{number}" for number in range(50_000)]]
    assert (
        apply(
            lambda codes: cells.parse_code_list(cells.format_code_list(codes)),
            code_lists,
            "array<string>",
        )
        == code_lists
    )


def test_calendar_ignores_daylight_saving_and_rounds_half_away_from_zero(apply):
    # In the session time zone, daylight saving time skips 02:00 to 03:00 on this Sunday.
    start = calendar.timestamp_ntz_literal(datetime(2024, 3, 10, 1, 59, 59))
    assert apply(
        lambda seconds: calendar.add_seconds(start, seconds),
        [0.49, 0.5, 2.5, -0.5, None],
        "double",
    ) == [
        datetime(2024, 3, 10, 1, 59, 59),
        datetime(2024, 3, 10, 2, 0, 0),
        datetime(2024, 3, 10, 2, 0, 2),
        datetime(2024, 3, 10, 1, 59, 58),
        None,
    ]
    assert apply(
        lambda days: calendar.days_between(start, calendar.add_days(start, days)),
        [1],
        "int",
    ) == [1.0]
    assert apply(
        lambda days: calendar.day_of_week(calendar.add_days(start, days)), [0, 6], "int"
    ) == [0, 6]


def test_clamp_preserves_null_and_percentages_round_half_up(apply):
    assert apply(
        lambda value: numeric.clamp(value, 0.0, 1.0), [-1.0, 0.5, 2.0, None], "double"
    ) == [0, 0.5, 1, None]
    assert apply(
        lambda count: numeric.percentage(count, lit(20_000)), [201, 1, 20_000], "bigint"
    ) == [1.01, 0.01, 100]


def test_percentages_are_exact_for_large_counts(apply):
    total = 2 * 10**13
    counts = [201 * 10**9 - 1, 201 * 10**9]
    assert apply(
        lambda count: numeric.percentage(count, lit(total)), counts, "bigint"
    ) == [1.0, 1.01]


def test_word_and_sentence_tokenization(apply):
    assert apply(text.words, ["ÉTÉ-café_5.5 包み👍", "?!", None]) == [
        ["été", "café", "5", "5", "包み"],
        [],
        None,
    ]
    assert apply(
        text.sentences, [" One.  Two 5.5 kg!\nThree?! four\t", " \n", "a. b", None]
    ) == [
        ["One.", "Two 5.5 kg!", "Three?!", "four"],
        [],
        ["a. b"],
        None,
    ]


def test_vector_validation_and_l2_distance(apply):
    values = [[3.0, 4.0], [3.0], [3.0, None], [math.nan, 1.0], [1.0, -math.inf], None]
    assert (
        apply(lambda vector: vectors.is_valid_vector(vector, 2), values, "array<float>")
        == [True] + [False] * 5
    )
    distances = apply(
        lambda vector: vectors.l2_distance(vector, lit([0.0, 0.0])),
        values[:3],
        "array<float>",
    )
    assert distances == [5.0, None, None]


def test_keyed_random_values_match_distributions_and_are_independent(spark):
    rng, row_count = KeyedRandom("id"), 40_000
    columns = [
        rng.integer("die", 1, 6),
        rng.category("channel", {"never": 0, "a": 7, "b": 3, "not at all": 0}),
        rng.normal("noise", 10, 2),
        rng.uniform("share", 2, 4),
        rng.uuid("id"),
    ]
    integers, categories, normal_values, uniform_values, uuids = zip(
        *spark.range(row_count).select(*columns).collect()
    )
    pair_counts = Counter(zip(integers, categories))
    assert set(pair_counts) == {
        (value, category) for value in range(1, 7) for category in "ab"
    }
    assert all(
        abs(count / row_count - {"a": 0.7, "b": 0.3}[category] / 6) < 0.007
        for (_, category), count in pair_counts.items()
    )
    assert (
        statistics.mean(normal_values),
        statistics.stdev(normal_values),
    ) == pytest.approx((10, 2), abs=0.05)
    assert 2 <= min(uniform_values) < 2.01 and 3.99 < max(uniform_values) < 4
    assert len(set(uuids)) == row_count
    assert all(
        re.fullmatch(r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}", uuid)
        for uuid in uuids
    )


def test_keyed_random_depends_on_seed_and_null_positions(spark):
    df = spark.createDataFrame([("x", None), (None, "x")], "a string, b string")
    random_df = df.select(
        KeyedRandom("a", "b").ticket("t"),
        KeyedRandom("a", "b", seed=1).ticket("t"),
        KeyedRandom("a", "b").uuid("t"),
    )
    assert len({value for row in random_df.collect() for value in row}) == 6


@pytest.mark.parametrize("weights", [{}, {"a": 0}, {"a": 2, "b": -1}])
def test_invalid_weights_are_rejected(spark, weights):
    with pytest.raises(ValueError, match="Weights"):
        KeyedRandom("id").category("channel", weights)


def test_seeded_rows_are_stable_when_row_count_increases(spark):
    small_df, large_df = (
        generate_seeded_rows(
            spark, count, lambda rng: {"die": rng.integer("die", 1, 6)}
        )
        for count in (10, 1_000)
    )
    assert (
        small_df.columns == ["id", "die"]
        and small_df.collect() == large_df.collect()[:10]
    )


def test_format_id_fills_placeholders_sequentially(apply):
    ids = apply(
        lambda number: format_id(number, "WO-?#"),
        [0, 9, 10, 259, 260, -1, None],
        "bigint",
    )
    assert ids == ["WO-A0", "WO-A9", "WO-B0", "WO-Z9", None, None, None]
