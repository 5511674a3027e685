"""Correlation, ridge regression and logistic regression of sentiment and moderation results."""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    exp,
    greatest,
    length,
    lit,
    log,
    log1p,
    sqrt,
    try_divide,
    zeroifnull,
)

from chatlens.functions.logits import sigmoid
from chatlens.functions.moderation import category_indicators, category_scores
from chatlens.functions.statistics import correlation
from chatlens.operators.comparisons import filter_labelled_scores
from chatlens.operators.reshape import pad_missing_groups
from chatlens.operators.sentiment import FULL_TEXT, scored_messages
from chatlens.operators.skew import running_totals
from chatlens.schema import CATEGORIES, SCORE
from chatlens.sources.scratch import materialize
from chatlens.sources.small import create_small_df

_COEFFICIENTS_SCHEMA = "term string, row_count long, coefficient double"
_LOGISTIC_TERMS = ("intercept", "sentiment", "log_length")
_MAX_NEWTON_STEPS = 100
_CONVERGENCE_TOLERANCE = 1e-7


def score_sentiment_correlation(conversations: DataFrame) -> DataFrame:
    """Compute Pearson and Spearman correlations between each category score and message sentiment.

    Expects the output of with_message_scores. Ranks are exact, and ties get their average rank.
    """
    arrays = {category: category_scores(category) for category in CATEGORIES}
    messages = scored_messages(conversations, lists=arrays).select(SCORE, *CATEGORIES)
    pairs = (
        materialize(messages, "scores")
        .unpivot(SCORE, None, "category", "confidence")
        .dropna()
    )
    pearson = (
        pad_missing_groups(pairs, category=CATEGORIES)
        .groupBy("category")
        .agg(
            count(SCORE).alias("pair_count"),
            correlation(col(SCORE), col("confidence")).alias("pearson"),
        )
    )
    return pearson.join(_rank_correlation(pairs), "category", "left")


def sentiment_regression(scored: DataFrame, penalty: float = 1.0) -> DataFrame:
    """Fit a ridge regression of the score on the eleven category indicators.

    The intercept is not penalised. Rows with the same categories have identical features, so
    Spark aggregates the corpus to at most 2,048 counts and sums, from which the twelve normal
    equations are solved exactly.
    """
    aggregates = (
        scored.select(*category_indicators(), SCORE)
        .groupBy(*CATEGORIES)
        .agg(count(SCORE), zeroifnull(F.sum(SCORE)))
    )
    table = np.array(aggregates.collect(), dtype=float).reshape(
        -1, len(aggregates.columns)
    )
    design = np.column_stack([np.ones(len(table)), table[:, :-2]])
    row_counts, sums = table[:, -2], table[:, -1]

    gram = design.T @ (design * row_counts[:, None])
    active = gram.diagonal() > 0
    penalised = gram + np.diag([0.0] + [penalty] * len(CATEGORIES))
    coefficients = np.zeros(len(active))
    coefficients[active] = np.linalg.solve(
        penalised[active][:, active], (design.T @ sums)[active]
    )
    term_counts = gram.diagonal().astype(int).tolist()
    terms = zip(("intercept", *CATEGORIES), term_counts, coefficients.tolist())
    return create_small_df(scored.sparkSession, terms, _COEFFICIENTS_SCHEMA)


def flag_logistic_regression(scored: DataFrame, penalty: float = 1.0) -> DataFrame:
    """Fit a logistic regression of the toxicity label on the score and log text length.

    An L2 penalty on the two slopes, (a * a + b * b) * penalty / 2, is added to the summed loss.
    Texts are scored once; each Newton step is one aggregation over counts per score and length.
    """
    counts = (
        filter_labelled_scores(scored)
        .groupBy(
            col(SCORE).cast("double").alias("sentiment"),
            log(length(FULL_TEXT)).alias("log_length"),
        )
        .agg(count("*").alias("rows"), count_if("flagged").alias("toxic"))
    )
    counts = materialize(counts, "cells").withColumn("intercept", lit(1.0))
    n_rows, n_toxic = counts.agg(
        zeroifnull(F.sum("rows")), zeroifnull(F.sum("toxic"))
    ).first()
    coefficients = [None] * len(_LOGISTIC_TERMS)
    if 0 < n_toxic < n_rows:
        initial_weights = np.array([np.log(n_toxic / (n_rows - n_toxic)), 0.0, 0.0])
        coefficients = _fit_newton_raphson(
            counts, initial_weights, np.array([0.0, penalty, penalty])
        ).tolist()
    terms = [
        (term, n_rows, value) for term, value in zip(_LOGISTIC_TERMS, coefficients)
    ]
    return create_small_df(scored.sparkSession, terms, _COEFFICIENTS_SCHEMA)


def _rank_correlation(pairs: DataFrame) -> DataFrame:
    # Ranks are centred on zero, so their correlation reduces to a ratio of sums of products.
    tie_count, rank = col("count"), col("rank")
    window = Window.partitionBy("category")
    running_count = F.sum(tie_count).over(window.orderBy(SCORE))
    total_count = F.sum(tie_count).over(window)
    # At most 20,001 scores in each of the eleven categories, so this is safe to broadcast.
    score_ranks = pairs.groupBy("category", SCORE).count()
    score_ranks = score_ranks.withColumn(
        "rank", _centred_rank(running_count, tie_count, total_count)
    )
    confidence_totals = (
        pairs.join(broadcast(score_ranks.drop("count")), ["category", SCORE])
        .groupBy("category", "confidence")
        .agg(
            count("*").alias("count"),
            F.sum(rank).alias("rank"),
            F.sum(rank * rank).alias("squares"),
        )
    )
    confidence_rank = _centred_rank(col("running_count"), tie_count, col("total_count"))
    denominator = sqrt(
        F.sum(tie_count * confidence_rank * confidence_rank) * F.sum("squares")
    )
    return (
        running_totals(confidence_totals, ["count"], ["confidence"], ["category"])
        .groupBy("category")
        .agg(try_divide(F.sum(confidence_rank * rank), denominator).alias("spearman"))
    )


def _centred_rank(
    running_count: Column, tie_count: Column, total_count: Column
) -> Column:
    return running_count - (tie_count + total_count) / 2


def _fit_newton_raphson(
    counts: DataFrame, weights: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    best_loss, step = np.inf, np.zeros_like(weights)
    for _ in range(_MAX_NEWTON_STEPS):
        candidate = weights + step
        loss, gradient, hessian = _logistic_loss(counts, candidate)
        loss += penalties @ candidate**2 / 2
        if loss > best_loss * (1 + 1e-9):
            step /= 2
            continue
        weights, best_loss = candidate, loss
        step = -np.linalg.solve(
            hessian + np.diag(penalties), gradient + penalties * weights
        )
        if abs(step).max() < _CONVERGENCE_TOLERANCE:
            return weights + step
    raise ArithmeticError("the logistic regression did not converge")


def _logistic_loss(
    counts: DataFrame, weights: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the negative log-likelihood, its gradient and its Hessian at the given weights."""
    features = [col(term) for term in _LOGISTIC_TERMS]
    n_rows, n_toxic, logit, probability = map(col, ("rows", "toxic", "logit", "chance"))
    softplus = greatest(logit, lit(0.0)) + log1p(exp(-F.abs(logit)))
    error = n_rows * probability - n_toxic
    curvature = n_rows * probability * (1 - probability)
    loss, gradient, hessian = (
        counts.withColumn(
            "logit", sum(x * weight for x, weight in zip(features, weights.tolist()))
        )
        .withColumn("chance", sigmoid(logit))
        .agg(
            F.sum(n_rows * softplus - n_toxic * logit),
            array(*[F.sum(error * x) for x in features]),
            array(*[F.sum(curvature * x * y) for x in features for y in features]),
        )
        .first()
    )
    return loss, np.array(gradient), np.reshape(hessian, (len(weights), -1))
