"""Example-based tests for the scalar column functions."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from lotwatch.functions import dates, offers, spelling, tasks, text, urls
from tests.support import make_timestamp

EXAMPLES = {
    text.number: {
        "от 2 350 000 ₽": 2_350_000,
        "1 000 – 2 000": 10_002_000,
        "9" * 18: 10**18 - 1,
        "9" * 19: None,
        "٤٢": None,
        "": None,
        None: None,
    },
    text.plain_integer: {
        " 2023 ": 2023,
        "007": 7,
        "2023\u00a0": None,
        "2023\n": None,
        "-1": None,
        "1" * 10: None,
    },
    text.leading_count: {
        "1 234 567": 1_234_567,
        "12 шт., 3 новых": 12,
        "1  2": 1,
        "нет": 0,
        None: 0,
        "9" * 19: None,
    },
    text.plain_spaces: {"1.6\u00a0л\u2009 / МТ": "1.6 л / МТ"},
    text.decimal_comma: {
        2.0: "2,0",
        1.6: "1,6",
        10.0: "10,0",
        1e7: "10000000,0",
        0.0001: "0,0001",
        None: "",
    },
    offers.plausible_price: {
        "9 999": None,
        "10 000": 10_000,
        "0999999999": 999_999_999,
        "1000000000": None,
    },
    offers.mileage_km: {
        "45000 км": 45_000,
        "45 000 км": None,
        "120 моточасов": None,
        "12345678 км": None,
    },
    tasks.site_source: {
        "Кар.Тест": "a",
        "картест": "a",
        "ДОСКА": "b",
        "доска ": None,
        None: None,
    },
    tasks.recipients: {
        " A@x.example , a@x.example,,": "A@x.example,a@x.example",
        "": "",
    },
    urls.is_car_section: {
        "https://a.example/north/cars/aro": True,
        "https://a.example/cars": False,
    },
    urls.is_dealer_list: {
        "https://agency.a.example": True,
        "/diler/1": True,
        "https://a.example": False,
    },
    dates.utc_date: {
        make_timestamp(8, 23.9): date(2024, 1, 8),
        make_timestamp(9): date(2024, 1, 9),
    },
    dates.utc_monday: {
        make_timestamp(14, 23.9): date(2024, 1, 8),
        make_timestamp(15): date(2024, 1, 15),
    },
    spelling.model_family: {
        "Aro One II Рестайлинг": "aro one",
        "Aro One ": "aro one",
        "Aro X I": "aro x",
    },
    spelling.modification_key: {
        "Седан / 120 квт / 163 л.с.": "163л.с./седан",
        "седан/0/163 л.с.": "163л.с./седан",
    },
    spelling.horsepower: {
        "седан / 1.5 л / 137 л.с. / бензин": 137,
        "кузов 18.1 м3": None,
    },
}


@pytest.mark.parametrize("function", EXAMPLES, ids=lambda function: function.__name__)
def test_function_examples(spark, function):
    input_df = spark.createDataFrame(
        [(value,) for value in EXAMPLES[function]], ["value"]
    )
    assert [
        row[0] for row in input_df.select(function(F.col("value"))).collect()
    ] == list(EXAMPLES[function].values())


def evaluate(spark, *columns):
    return tuple(spark.range(1).select(*columns).first())


def test_query_parameter_is_added_once_with_correct_separator(spark):
    url_columns = [
        urls.with_parameter(F.lit(url), "view", "list")
        for url in ("/a", "/a?b=1", "/a?view=map")
    ]
    assert evaluate(spark, *url_columns) == (
        "/a?view=list",
        "/a?b=1&view=list",
        "/a?view=map",
    )


def test_query_string_is_replaced_from_source_url(spark):
    url_columns = [
        urls.with_query_from(F.lit("/model?from=top"), F.lit(source_url))
        for source_url in ("/mark?a=1?b", "/mark")
    ]
    assert evaluate(spark, *url_columns) == ("/model?a=1?b", "/model")


def test_format_modification_requires_all_parts(spark):
    complete = offers.format_modification(F.lit("Седан"), F.lit("1.6/Бензин"))
    incomplete = offers.format_modification(F.lit("Седан"), F.lit(None).cast("string"))
    assert evaluate(spark, complete, incomplete) == ("седан / 1.6 / бензин", None)


def test_report_names_include_run_date(spark):
    run_date = date(2024, 2, 5)
    names = tasks.comparison_name(
        F.lit("100%s"), F.lit("ДОСКА"), run_date
    ), tasks.detail_name(F.lit(None), run_date)
    assert evaluate(spark, *names) == (
        "Сравнение 100%s (доска) 05.02.2024",
        "Объявления  05.02.2024",
    )


def test_leading_count_handles_long_input_without_stack_overflow(spark):
    assert evaluate(spark, text.leading_count(F.lit("1 " * 50_000))) == (None,)
