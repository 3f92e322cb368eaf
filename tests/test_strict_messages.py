"""Messages that look valid but are not, all made up for these tests."""

from newsflow.functions.dates import parse_message_date, parse_strict
from newsflow.functions.json_fields import parse_object
from newsflow.operators.learn import predict_categories, train_category_model


def test_only_one_json_object_is_accepted(spark):
    texts = ['{"a":1}', ' {"a":[1]} ', '{"a":1}]', '{"a":1}] junk', '{"a":1}}', '{"a":1},"b":{}', '{"a":1},{}', "[]", "{", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    accepted = {r.i for r in rows.filter(parse_object(rows.t).isNotNull()).collect()}
    assert accepted == {0, 1}


def test_dates_name_a_real_second_and_nothing_follows(spark):
    texts = ["2025-05-01 10:00:59", "2025-05-01 10:00:60", "2025-05-01 10:00:00\n", "2025-02-30 10:00:00"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    for parse in (parse_message_date, parse_strict):
        assert [r[0] is not None for r in rows.select(parse(rows.t)).collect()] == [True, False, False, False]


def test_categories_are_predicted_without_the_other_label_in_training(spark, sf01):
    stored = spark.read.parquet(f"{sf01}/article_store.parquet")
    model = train_category_model(stored.filter("category in ('AI', '보안', '로봇', '반도체')"))
    assert predict_categories(model, stored).count() == stored.count()
