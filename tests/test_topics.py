from pyspark.sql import functions as F

from newsflow.operators import topics
from newsflow.plans import jobs
from newsflow.sources import lake


def test_topics_agree_with_the_stored_categories(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.1"
    found = jobs.discover_topics(spark, root, out=scratch)
    articles = jobs.scan_articles(spark, root).select("id", "category")
    sizes = found.join(articles, "id").groupBy("topic", "category").count().groupBy("topic").agg(
        F.max("count").alias("named"), F.sum("count").alias("all"))
    total = sizes.agg(F.sum("named") / F.sum("all"), F.sum("all")).first()
    assert total[0] >= 0.45 and total[1] == articles.count()
    assert found.filter("topic not between 0 and 19 or weight <= 0 or weight > 1").count() == 0
    terms = lake.current_dataset(spark, f"{scratch}/terms", "topic int, rank int, term string, weight double")
    assert {tuple(r) for r in terms.groupBy("topic").count().collect()} == {(t, 10) for t in range(20)}


def test_articles_without_terms(spark):
    """Made-up articles: two themes, one of stop terms only, one without any term."""
    rows = [(i, None, "ocean wave tide" if i % 2 else "piston engine gear") for i in range(40)] + [(100, "The", None), (101, None, "...")]
    articles = spark.createDataFrame(rows, "id long, title string, content string")
    split = topics.with_terms(articles, spark.createDataFrame([("the",)], "term string"))
    found = {r.id: (r.topic, r.weight) for r in topics.assign_topics(topics.learn_topics(split, 2), split).collect()}
    assert found[100] == (0, 0.5) and found[101] == (None, None)
