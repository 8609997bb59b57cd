"""Known errors, nearest values and drift on small rows made up for the tests."""

import datetime as dt
import random

from estatespark.operators.drift import column_drift
from estatespark.operators.history import add_known_errors


def test_only_sales_recorded_before_the_date_are_known(spark):
    day = lambda month, n: dt.date(2016, month, n)
    noon = lambda month, n: dt.datetime(2016, month, n, 12)
    rows = [(1, 7.0, day(1, 5), noon(1, 20), 0.1), (2, 7.0, day(1, 10), noon(1, 12), 0.3),
            (3, 7.0, day(1, 15), noon(1, 16), 0.2), (4, 7.0, day(2, 1), noon(2, 2), 0.0),
            (5, None, day(3, 1), noon(2, 20), 9.0), (6, 8.0, day(3, 1), noon(2, 20), 5.0), (7, 8.0, day(3, 1), None, None)]
    sales = spark.createDataFrame(
        rows, "id int, city double, transactiondate date, recorded_at timestamp, logerror double")
    found = {r["id"]: r for r in add_known_errors(sales, {"city": "city", "all": None}).collect()}
    assert [found[i]["city_sales"] for i in range(1, 8)] == [0, 0, 1, 3, 0, 0, 1]
    errors = [found[i]["city_error"] for i in range(1, 8)]
    assert [e if e is None else round(e, 9) for e in errors] == [None, None, 0.3, 0.2, None, None, 5.0]
    assert [found[i]["all_sales"] for i in range(1, 8)] == [0, 0, 1, 3, 5, 5, 6]  # a sale isn't known to itself
    assert add_known_errors(sales.limit(0), {"all": None}).count() == 0


PLACES = "id int, part int, a double, b double, v double"


def test_drift_of_numbers_and_text(spark):
    schema = "n double, t string, empty double"
    train = spark.createDataFrame([(1.0, "1", None), (3.0, "3", None), (None, None, None)], schema)
    score = spark.createDataFrame([(2.0, "2", 1.0), (2.0, "2", 1.0)], schema)
    for one, other in ((train, score), (score, train)):
        found = {r["column_name"]: r for r in column_drift(one, other, ["n", "t", "empty"]).collect()}
        assert (found["n"]["gap"], found["t"]["gap"], found["empty"]["gap"]) == (0.5, 1.0, None)
    assert found["n"]["score_values"] == 2 and abs(found["n"]["score_null_share"] - 1 / 3) < 1e-12
