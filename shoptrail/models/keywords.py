"""Category prediction for search keywords."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    sha2,
    when,
)

from shoptrail.functions.text import normalize_keyword
from shoptrail.models.holdout import is_training
from shoptrail.operators.ranking import most_frequent_value
from shoptrail.operators.search import get_search_outcomes
from shoptrail.operators.skew import LookupTable
from shoptrail.sources.workspace import materialize

# A word has several overlapping trigrams, which together should not outweigh the word itself.
_TRIGRAM_WEIGHT = 0.15
# Pseudocount of clicks on other categories, to avoid overconfidence in terms seen only once or twice.
_VOTE_SMOOTHING = 2


def _explode_terms(df: DataFrame) -> DataFrame:
    """Explode each keyword into one row per distinct `term`: its full text, words and character trigrams."""
    return (
        df.withColumn("text", normalize_keyword(col("search_keyword")))
        .selectExpr(
            "*",
            """stack(2,
                false, array_append(split(text, ' '), text),
                true, regexp_extract_all(concat(' ', text, ' '), '(?s)(?=(...))')) as (is_trigram, terms)""",
        )
        .select(
            *df.columns, "is_trigram", explode(array_distinct("terms")).alias("term")
        )
    )


def fit_term_votes(examples: DataFrame) -> DataFrame:
    """Return the category most often clicked after each term, with a confidence-weighted `vote`."""
    keyword_counts = examples.groupBy("search_keyword", "next_category").agg(
        count("*").alias("n")
    )
    term_counts = (
        _explode_terms(keyword_counts)
        .groupBy("is_trigram", "term", "next_category")
        .agg(F.sum("n").alias("n"))
    )
    confidence = F.max("n") / (F.sum("n") + _VOTE_SMOOTHING)
    vote = F.pow(confidence, 2) * when(col("is_trigram"), _TRIGRAM_WEIGHT).otherwise(
        1.0
    )
    # Decimal sums are order-independent, which keeps tie-breaking deterministic.
    return term_counts.groupBy("is_trigram", "term").agg(
        most_frequent_value("next_category", "n").alias("category"),
        vote.cast("decimal(8, 7)").alias("vote"),
    )


def predict_categories(actions: DataFrame, cutoff: str) -> DataFrame:
    """Train on searches before `cutoff` that led to a click, and predict the category of later ones.

    The prediction is a weighted vote over the keyword's terms, so it tolerates unseen phrasings and
    typos. A keyword with no known term falls back to the most frequent category overall.
    """
    examples = get_search_outcomes(actions, "action_date").filter(
        isnotnull("next_category")
    )
    examples = materialize(
        examples.select("seq", "action_date", "search_keyword", "next_category"),
        "searches",
    )
    training = examples.filter(is_training(cutoff))
    # Use a hash as the join key to avoid shuffling a long keyword with each of its terms.
    holdout = examples.filter(~is_training(cutoff)).withColumn(
        "digest", sha2("search_keyword", 256)
    )
    terms = _explode_terms(holdout.select("digest", "search_keyword").distinct()).drop(
        "search_keyword"
    )
    predictions = (
        LookupTable(fit_term_votes(training), ["is_trigram", "term"])
        .join(terms)
        .groupBy("digest", "category")
        .agg(F.sum("vote").alias("votes"))
        .groupBy("digest")
        .agg(most_frequent_value("category", "votes").alias("category"))
    )
    fallback = (
        training.groupBy("next_category")
        .count()
        .agg(most_frequent_value("next_category", "count"))
        .scalar()
    )
    return (
        LookupTable(predictions, ["digest"])
        .join(holdout, "left")
        .select(
            "seq",
            "search_keyword",
            col("next_category").alias("actual_category"),
            coalesce("category", fallback).alias("predicted_category"),
        )
    )
