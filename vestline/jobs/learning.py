"""Jobs that train the models and record their evaluation metrics."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vestline.models import benefits, imputation
from vestline.models.imputation import TrainingLimits
from vestline.models.representatives import (
    MAX_ERROR,
    MAX_REPRESENTATIVES,
    select_representatives,
)
from vestline.operators.projection import get_latest_portfolio
from vestline.sources.replies import get_latest_benefit_replies
from vestline.sources.store import Replace, Store, Upsert
from vestline.tables import (
    BENEFIT_FALLBACKS,
    CONTRACT_SNAPSHOTS,
    IMPUTATION_EXCEPTIONS,
    MODEL_SCORES,
    REPRESENTATIVE_CONTRACTS,
    SWAP_QUOTES,
)

_log = logging.getLogger(__name__)


def train_quote_imputation(
    store: Store, limits: TrainingLimits = TrainingLimits()
) -> DataFrame:
    """Estimate each calibration quote from its quote set and record the held-out error.

    Quotes that ``limits`` excluded from training, or that have no model estimate, are written
    to the ``imputation_exceptions`` table.
    """
    estimates = imputation.estimate_quotes(store.read(SWAP_QUOTES), limits=limits)
    exceptions = Replace(
        IMPUTATION_EXCEPTIONS, estimates.where("implausible OR fell_back")
    )
    _record_score(
        store, "quote_imputation", imputation.held_out_error(estimates), exceptions
    )
    return estimates


def train_benefit_surrogate(
    store: Store, replies: DataFrame, min_payments: int = benefits.MIN_PAYMENTS
) -> DataFrame:
    """Predict each benefit returned by the external model and record the held-out error.

    Contracts whose product and sex group has fewer than ``min_payments`` training payments are
    written to the ``benefit_fallbacks`` table.
    """
    latest_replies = get_latest_benefit_replies(replies)
    observed_payments = benefits.get_observed_payments(
        latest_replies, store.read(CONTRACT_SNAPSHOTS)
    )
    predictions = benefits.predict_benefits(observed_payments, min_payments)
    fallback_predictions = predictions.where(
        F.col("learned_from") != benefits.PRODUCT_AND_SEX_LEVEL
    )
    fallbacks = Replace(
        BENEFIT_FALLBACKS,
        fallback_predictions.select(*BENEFIT_FALLBACKS.columns).distinct(),
    )
    _record_score(
        store,
        "benefit_stand_in",
        benefits.compute_held_out_error(predictions),
        fallbacks,
    )
    return predictions


def store_representatives(
    store: Store,
    basis: DataFrame,
    limit: int = MAX_REPRESENTATIVES,
    max_error: float = MAX_ERROR,
) -> None:
    """Replace the representative contracts with a new selection from the latest portfolio.

    Fails and leaves the table unchanged if no selection within ``limit`` satisfies ``max_error``.
    """
    portfolio = get_latest_portfolio(store.read(CONTRACT_SNAPSHOTS), basis)
    representatives = select_representatives(portfolio.contracts, limit, max_error)
    store.commit(Replace(REPRESENTATIVE_CONTRACTS, representatives))


def _record_score(
    store: Store, model_name: str, score: DataFrame, exceptions: Replace
) -> None:
    store.commit(
        Upsert(MODEL_SCORES, score.withColumn("model", F.lit(model_name))), exceptions
    )
    row = store.read(MODEL_SCORES).where(F.col("model") == model_name).first()
    _log.info(
        "%s: %s is %s on %d held-out rows",
        model_name,
        row.metric,
        row.error,
        row.n_held_out,
    )
