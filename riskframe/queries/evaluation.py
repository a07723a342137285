"""Model evaluation queries over logged scores. Rows without a score are skipped unless stated otherwise."""

from pyspark.sql import DataFrame, SparkSession

from riskframe.operators import auc, curves
from riskframe.operators.classification import count_outcomes, evaluate, filter_scored
from riskframe.operators.isotonic import calibrate
from riskframe.operators.selection import rank_candidates
from riskframe.plans import evaluation
from riskframe.plans.cleaning import clean
from riskframe.queries.inputs import history
from riskframe.sources.tables import read_table
from riskframe.sources.warehouse import Warehouse

_BY_MODEL = ["model"]
_LOAN_COLUMN_ALIASES = {
    "n_rows": "n_loans",
    "positives": "n_defaults",
    "positive_rate": "default_rate",
}


def _read_holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "holdout_scores").select(
        "model", "id", "label", "score"
    )


def _select_auc_columns(metrics: DataFrame, name: str) -> DataFrame:
    return metrics.select("model", "positives", "negatives", "auc").toDF(
        "model", "n_defaulted", "n_performing", name
    )


def predict_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every logged row with its predicted class, which is null if the score is missing."""
    return evaluation.decisions(_read_holdout_scores(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix, including cells with a zero count."""
    return evaluation.confusion(
        count_outcomes(_read_holdout_scores(spark, data_dir), _BY_MODEL)
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's per-class precision, recall, F1 and support, with accuracy and macro/weighted averages."""
    return evaluation.per_class(
        count_outcomes(_read_holdout_scores(spark, data_dir), _BY_MODEL)
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact area under the ROC curve."""
    return _select_auc_columns(
        auc.exact_auc(filter_scored(_read_holdout_scores(spark, data_dir)), _BY_MODEL),
        "auc",
    )


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's AUC to within 0.002, for routine checks on very large score logs."""
    return _select_auc_columns(
        auc.estimated_auc(
            filter_scored(_read_holdout_scores(spark, data_dir)), _BY_MODEL
        ),
        "auc_estimate",
    )


def bootstrap_auc_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a 95% confidence interval for each model's AUC, to distinguish real differences from noise."""
    return auc.bootstrap_interval(
        _read_holdout_scores(spark, data_dir), "model", ["id"]
    )


def model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the comparison table: each model's AUC and its precision, recall and F1 per class."""
    report = evaluation.report(
        evaluate(_read_holdout_scores(spark, data_dir), _BY_MODEL)
    )
    return evaluation.publish_report(Warehouse.temporary(spark), report).drop(
        "generated_at"
    )


def select_best_candidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each model family's best candidate in a logged tuning run by mean AUC across folds."""
    return rank_candidates(read_table(spark, data_dir, "fold_scores"))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every point on each model's ROC and precision-recall curves."""
    return curves.curve_points(_read_holdout_scores(spark, data_dir), _BY_MODEL)


def cutoff_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report accepted loans, their defaults and the exposure for each model and cutoff."""
    return evaluation.acceptance_by_cutoff(
        _read_holdout_scores(spark, data_dir), history(spark, data_dir)
    )


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threshold that maximizes each model's F1 on defaults, since recall is low at 0.5."""
    return curves.best_f1_threshold(_read_holdout_scores(spark, data_dir), _BY_MODEL)


def probability_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's log loss, Brier score and average precision."""
    return curves.probability_quality(
        _read_holdout_scores(spark, data_dir), _BY_MODEL
    ).withColumnsRenamed(_LOAN_COLUMN_ALIASES)


def score_decile_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's gains table: the defaults captured in each score decile."""
    return curves.gains(
        _read_holdout_scores(spark, data_dir), _BY_MODEL, ["id"]
    ).withColumnsRenamed(_LOAN_COLUMN_ALIASES)


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's predicted probabilities with the observed default rates."""
    return curves.calibration(
        _read_holdout_scores(spark, data_dir), _BY_MODEL
    ).withColumnsRenamed(_LOAN_COLUMN_ALIASES)


def recalibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged score with its calibrated default probability, using isotonic regression."""
    return calibrate(_read_holdout_scores(spark, data_dir), _BY_MODEL)


def segment_model_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's performance across education, employment, family status and loan purpose segments."""
    cleaned = clean(history(spark, data_dir))
    return evaluation.quality_by_segment(_read_holdout_scores(spark, data_dir), cleaned)


def model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pair of models on the loans both scored: disagreements, which model is correct, and AUCs."""
    return evaluation.agreement(_read_holdout_scores(spark, data_dir))
