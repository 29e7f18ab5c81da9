"""Default-risk features as SQL expressions over cleaned applications. No feature uses an id."""

from loanloom import recipe
from loanloom.functions.sql import literal

_CATEGORIES = ("name_contract_type", "name_income_type", "name_education_type")

MAIN_FEATURES = {name: name for name in recipe.MAIN_RISK_COLUMNS}

# Feature names have the form "<source column>[:<suffix>]".
APPLICATION_FEATURES = {
    **MAIN_FEATURES,
    # Clip to [0, 1] so that a single outlier cannot distort standardisation.
    **{score: f"least(1, greatest(0, {score}))" for score in recipe.EXTERNAL_SCORES},
    # Cleaning imputes missing scores as 0, so flag them to distinguish them from the worst scores.
    **{f"{score}:missing": f"int({score} = 0)" for score in recipe.EXTERNAL_SCORES},
    "days_employed:unemployed": "flag_unemployed",
    "amt_annuity:share_of_income": (
        "least(1, greatest(0, try_divide(amt_annuity, amt_income_total)))"
    ),
    "region_rating": "region_rating",
    "cnt_enquiries_year": "cnt_enquiries_year",
    **{
        f"{column}:{value}": f"int({column} <=> {literal(value)})"
        for column in _CATEGORIES
        for value in recipe.CATEGORY_RULES[recipe.TRAIN][column][1:]
    },
}

# Log-transform so that a catch-all applicant id with very many credits cannot dominate the scale.
CREDIT_RECORD_FEATURES = {
    **APPLICATION_FEATURES,
    "n_credits": "log1p(n_credits)",
    "n_active": "log1p(n_active)",
    "n_overdue": "log1p(n_overdue)",
    "total_debt": "log1p(greatest(total_debt, 0))",
    "n_arrears:share_of_months": "n_arrears / greatest(n_months, 1)",
    "worst_status": "worst_status",
    "worst_recent_status": "worst_recent_status",
}


def source_column(feature: str) -> str:
    """Return the name of a feature's source column."""
    return feature.partition(":")[0]
