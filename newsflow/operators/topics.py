"""Themes of the stored news, learned without labels.

Latent Dirichlet allocation (Blei et al., 2003) over the terms of title and content.
Spark learns it in passes over small shares of the articles, so training time doesn't
depend on holding the corpus in memory, and labelling an article is a map over its row.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsflow.functions.text import terms

VOCABULARY = 50_000  # most frequent terms that topics are made of
PASSES = 100
ARTICLES_A_PASS = 20_000  # about; smaller tables are read in tenths
FEW = 0.02  # prior of topics in an article and of terms in a topic: few of either, as news has one theme or two


def with_terms(articles: DataFrame, stop_terms: DataFrame) -> DataFrame:
    """Adds ``found``, whether title or content hold a term, and ``terms`` without the stop terms."""
    text = F.concat_ws(" ", "title", "content")
    stops = stop_terms.agg(F.coalesce(F.collect_set(F.lower("term")), F.array().cast("array<string>"))).scalar()
    split = articles.withColumn("terms", terms(text)).withColumn("found", F.size("terms") > 0)
    longer = split.withColumn("terms", F.filter("terms", lambda t: F.length(t) > 1))
    return longer.withColumn("terms", F.array_except("terms", stops))


def learn_topics(articles: DataFrame, k: int = 20, seed: int = 7) -> PipelineModel:
    """Topics of rows with a ``terms`` column.

    An article counts a term once: what a theme is about shows in which terms occur together,
    not in how often one article repeats them. Terms in more than a third of the articles tell
    no themes apart. In a table of a hundred articles or more a term counts from its second
    article on. Without any term there is nothing to learn, and Spark raises an error.
    """
    total = articles.count()
    counter = CountVectorizer(inputCol="terms", outputCol="features", vocabSize=VOCABULARY, binary=True,
                              minDF=2.0 if total >= 100 else 1.0, maxDF=max(float(total // 3), 2.0)).fit(articles)
    counted = counter.transform(articles).select("features").persist()
    share = min(0.1, ARTICLES_A_PASS / max(total, 1))
    topics = LDA(k=k, maxIter=PASSES, optimizer="online", subsamplingRate=share, seed=seed, learningOffset=10.0,
                 docConcentration=[FEW], topicConcentration=FEW, optimizeDocConcentration=False).fit(counted)
    counted.unpersist()
    return PipelineModel(stages=[counter, topics])


def assign_topics(model: PipelineModel, articles: DataFrame) -> DataFrame:
    """``(id, topic, weight)``: each article's strongest topic and its share; null without any term.

    An article of which the topics know no term belongs to all of them alike; it gets the first.
    """
    k = model.stages[1].getK()
    shares = F.transform(vector_to_array("topicDistribution"), lambda x: F.greatest(x, F.lit(0.0)))
    scored = model.transform(articles).select("id", "found", shares.alias("shares")).withColumn("best", F.array_max("shares"))
    known = F.col("best") > 0
    topic = F.when(known, F.array_position("shares", F.col("best")) - 1).otherwise(0)
    weight = F.when(known, F.least("best", F.lit(1.0))).otherwise(1.0 / k)
    return scored.select("id", F.when(F.col("found"), topic.cast("int")).alias("topic"), F.when(F.col("found"), weight).alias("weight"))


def topic_terms(model: PipelineModel, count: int = 10) -> DataFrame:
    """``(topic, rank, term, weight)``: the terms that mark each topic.

    They are those whose share in the topic is largest against their share in all topics,
    weighted by that share, so that terms common to every theme stay behind.
    """
    counter, topics = model.stages
    described = topics.describeTopics(50 * count).select("topic", F.inline(F.arrays_zip("termIndices", "termWeights")))
    vocabulary = described.sparkSession.createDataFrame(list(enumerate(counter.vocabulary)), "termIndices int, term string")
    lift = F.col("termWeights") * F.log1p(F.col("termWeights") / F.avg("termWeights").over(Window.partitionBy("termIndices")))
    ranks = Window.partitionBy("topic").orderBy(F.desc("lift"), "termIndices")
    return (described.withColumn("lift", lift).withColumn("rank", F.row_number().over(ranks)).filter(F.col("rank") <= count)
            .join(vocabulary, "termIndices").select("topic", "rank", "term", F.col("termWeights").alias("weight")))
