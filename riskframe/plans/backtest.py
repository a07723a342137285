"""Walk-forward backtest comparing weekly retraining with a frozen model trained only on historical data."""

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.models.base import FitSpec, Learner, fit_all
from riskframe.operators.auc import exact_auc
from riskframe.operators.dedup import deduplicate_by_key
from riskframe.plans.cleaning import build_point_in_time_cleaner
from riskframe.plans.features import prepare
from riskframe.plans.publishing import with_week_start
from riskframe.plans.scoring import Preprocessor, Scorer
from riskframe.plans.training import Split
from riskframe.session import run_concurrently
from riskframe.sources.scratch import materialize, working_tables

_MODEL_VARIANTS = ("frozen", "retrained")
# Zero-based index of the first week in which a row is available for training.
_AVAILABLE_FROM_COLUMN = "_known_from"


def backtest(history: DataFrame, feed: DataFrame, learner: Learner) -> DataFrame:
    """Score each new labelled submission with the frozen model and with a model retrained on all preceding weeks.

    Imputation values, category encodings and medians are refitted for each model. Each row also includes both models'
    AUC for its week.
    """
    spark = history.sparkSession

    def train_as_of(week_index: int) -> tuple[Scorer, int]:
        fills, cleaned = clean_as_of(week_index)
        matrix = prepare(cleaned, is_stored=True)
        data = Split.of(matrix, test_share=0).training
        return Scorer(
            Preprocessor(fills, matrix.encoding), *fit_all(data, [FitSpec(learner)])
        ), sum(data.label_counts())

    def score(scorer: Scorer, df: DataFrame, alias: str) -> DataFrame:
        return scorer.score_cleaned(scorer.preparation.clean(df)).select(
            "id", "label", F.col("score").alias(alias)
        )

    def score_week(week: date, scorer: Scorer, n_train: int) -> DataFrame:
        scores = score(
            scorer, new_submissions.filter(F.col("week_start") == week), "retrained"
        )
        return store(
            scores.withColumns(
                {"week_start": F.lit(week), "n_train": F.lit(n_train).cast("bigint")}
            )
        )

    with working_tables(spark) as store:
        labelled = deduplicate_by_key(
            with_week_start(feed).filter(F.isnotnull("defaulted")), "id"
        )
        new_submissions = store(
            labelled.join(history, "id", "left_anti").select(
                *history.columns, "week_start"
            )
        )
        # With no new submissions, the frozen model is still fitted but scores no rows.
        weeks = sorted(
            row[0] for row in new_submissions.select("week_start").distinct().collect()
        ) or [date.today()]
        indexed = new_submissions.withColumn(
            _AVAILABLE_FROM_COLUMN, F.array_position(F.lit(weeks), F.col("week_start"))
        )
        loans = history.withColumn(_AVAILABLE_FROM_COLUMN, F.lit(0)).unionByName(
            indexed.drop("week_start")
        )
        clean_as_of = build_point_in_time_cleaner(loans, _AVAILABLE_FROM_COLUMN, store)
        trained = run_concurrently(
            spark,
            (partial(train_as_of, week_index) for week_index in range(len(weeks))),
        )
        jobs = (
            partial(score_week, week, *model)
            for week, model in zip(weeks, trained, strict=True)
        )
        retrained_scores = reduce(DataFrame.unionByName, run_concurrently(spark, jobs))
        frozen_scorer, _ = trained[0]
        scores = materialize(
            retrained_scores.join(
                score(frozen_scorer, new_submissions, "frozen").drop("label"), "id"
            )
        )

    variant_scores = scores.unpivot(
        ["week_start", "label"], list(_MODEL_VARIANTS), "rival", "score"
    )
    auc_columns = (
        F.max(F.when(F.col("rival") == variant, F.col("auc"))).alias(f"{variant}_auc")
        for variant in _MODEL_VARIANTS
    )
    weekly_auc = (
        exact_auc(variant_scores, ["week_start", "rival"])
        .groupBy("week_start")
        .agg(*auc_columns)
    )
    score_columns = (
        F.col(variant).alias(f"{variant}_score") for variant in _MODEL_VARIANTS
    )
    scores_with_auc = scores.join(F.broadcast(weekly_auc), "week_start")
    return scores_with_auc.select(
        "id", "week_start", "label", "n_train", *score_columns, *weekly_auc.columns[1:]
    )
