"""Jobs for predicting which products each bank customer will add next month."""

from tabwright.plans.bank.baselines import popularity_backtest, repeat_offer_precision
from tabwright.plans.bank.evaluation import (
    boosting_curve,
    naive_bayes_scores,
    product_auc,
    recommender_comparison,
    target_count_sweep,
    training_month_backtest,
)
from tabwright.plans.bank.features import (
    customer_features,
    holdout_split,
    multi_month_training_set,
    scoring_matrix,
)
from tabwright.plans.bank.holdings import (
    added_products,
    additions_by_month,
    lagged_holdings,
    product_popularity,
    retained_customers,
    top_products_by_province,
)
from tabwright.plans.bank.load import load_snapshots
from tabwright.plans.bank.profiles import (
    approximate_distinct_counts,
    approximate_income_quantiles,
    customer_profile,
    income_histogram,
    income_medians,
    numeric_summary,
    value_counts,
)
from tabwright.plans.bank.recommend import (
    recommend_full_refit,
    recommend_multi_month,
    recommend_naive_bayes,
    recommend_next_products,
    recommend_with_provinces,
)

__all__ = [
    "added_products",
    "additions_by_month",
    "approximate_distinct_counts",
    "approximate_income_quantiles",
    "boosting_curve",
    "customer_features",
    "customer_profile",
    "holdout_split",
    "income_histogram",
    "income_medians",
    "lagged_holdings",
    "load_snapshots",
    "multi_month_training_set",
    "naive_bayes_scores",
    "numeric_summary",
    "popularity_backtest",
    "product_auc",
    "product_popularity",
    "recommend_full_refit",
    "recommend_multi_month",
    "recommend_naive_bayes",
    "recommend_next_products",
    "recommend_with_provinces",
    "recommender_comparison",
    "repeat_offer_precision",
    "retained_customers",
    "scoring_matrix",
    "target_count_sweep",
    "top_products_by_province",
    "training_month_backtest",
    "value_counts",
]
