import random
from datetime import date, datetime, timedelta
from math import nan

import pytest
from pyspark.sql.functions import array, lit

from gaintree import InvalidDataError, usable_points
from gaintree.sources.frames import create_local_df
from gaintree.training.columns import ColumnEncoding, ColumnTree
from gaintree.training.growth import grow_node_table
from tests import brute_force
from tests.helpers import assert_rows, utc

DDL = "id int, `net.price` double, day date, seen timestamp, city string, features string, target int"
FEATURES = ["net.price", "day", "seen", "city", "features"]

# Sorted by Unicode code point, which differs from UTF-16 order.
CITIES = ["", " a", "B", "a", "a ", "é", "～", "\U0001f600"]


def random_rows(n_rows, seed, cities):
    rng = random.Random(seed)
    for row_id in range(n_rows):
        price = rng.random()
        n_days = rng.randrange(30)
        micros = rng.randrange(30)
        city = rng.choice(cities)
        target = int(
            price + n_days / 30 + micros / 30 + (city > "a") + rng.random() > 2.5
        )
        times = date(1969, 12, 20) + timedelta(n_days), utc(2025, 4, 5, 14) + timedelta(
            microseconds=micros
        )
        yield row_id, price, *times, city, rng.choice(cities), target


@pytest.fixture(scope="module")
def trained(spark, tmp_path_factory):
    rows = list(random_rows(200, 0, CITIES))
    encoding = ColumnEncoding(
        create_local_df(spark, [*rows, (200, 1.0, *rows[0][2:4], None, "x", 1)], DDL),
        FEATURES,
    )
    model_path = str(tmp_path_factory.mktemp("model") / "nodes")
    encoding.save(
        grow_node_table(usable_points(encoding.points("target"), 5), 4),
        "mine",
        model_path,
    )
    reference_tree = brute_force.grow([(row[1:6], row[6], 1.0) for row in rows])
    return ColumnTree.load(spark.read.parquet(model_path), "mine"), reference_tree


def test_saved_model_resolves_columns_by_name_and_classifies_unseen_values(
    spark, trained
):
    model, reference_tree = trained
    rows = [
        *random_rows(300, 1, [*CITIES, "A", "a  ", "zz", "\U0001f601"]),
        (300, nan, None, None, None, None, None),
    ]
    df = create_local_df(spark, rows, DDL).select(
        "features", "seen", "city", "id", "day", "`net.price`"
    )
    assert any(model.texts)
    assert_rows(
        model.classify(df, ["id"]),
        [(row[0], *brute_force.route(reference_tree, row[1:6])) for row in rows],
    )


def test_timestamp_ntz_columns_yield_same_predictions(spark, trained):
    model, reference_tree = trained
    rows = list(random_rows(100, 2, CITIES))
    ntz_rows = [
        (
            *row[:2],
            datetime(*row[2].timetuple()[:3]),
            row[3].replace(tzinfo=None),
            *row[4:],
        )
        for row in rows
    ]
    df = create_local_df(
        spark,
        ntz_rows,
        DDL.replace("timestamp", "timestamp_ntz").replace("date", "timestamp_ntz"),
    )
    assert_rows(
        model.classify(df, ["id"]),
        [(row[0], *brute_force.route(reference_tree, row[1:6])) for row in rows],
    )


def test_error_names_missing_or_incompatible_column(spark, trained):
    model = trained[0]
    df = create_local_df(spark, [], DDL)
    with pytest.raises(InvalidDataError, match="no column 'city'"):
        model.classify(df.drop("city"), ["id"])
    with pytest.raises(InvalidDataError, match="'day' must hold a time, not a number"):
        model.classify(df.withColumn("day", lit(1)), ["id"])
    with pytest.raises(
        InvalidDataError, match="'tags' of type array<int> cannot be a feature"
    ):
        ColumnEncoding(df.withColumn("tags", array("id")), ["tags"])
