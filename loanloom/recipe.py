"""Table names, keys, cleaning constants and allowed categories for the lending dataset."""

TRAIN = "application_train"
TEST = "application_test"
BUREAU = "bureau"
BALANCE = "bureau_balance"

APPLICATION_TABLES = (TRAIN, TEST)
# In load order: parent tables before child tables.
SOURCE_TABLES = (TRAIN, TEST, BUREAU, BALANCE)
# Source table -> its name in a later full snapshot.
LATER_EXPORT_TABLES = {table: f"later_{table}" for table in SOURCE_TABLES}

APPLICATION_FEED = "application_feed"
BUREAU_CHANGES = "bureau_changes"
BALANCE_UPDATES = "balance_updates"
CSV_RECORDS = "csv_records"
RULES_TABLE = "category_rules"

APPLICANT = "sk_id_curr"
CREDIT = "sk_id_bureau"
MONTH = "months_balance"
LABEL = "target"
IS_LABELLED = f"{LABEL} IN (0, 1)"
FREE_TEXT_COLUMN = "officer_note"

PRIMARY_KEYS = {
    TRAIN: (APPLICANT,),
    TEST: (APPLICANT,),
    BUREAU: (CREDIT,),
    BALANCE: (CREDIT, MONTH),
}
# (child table, parent table, join key)
FOREIGN_KEYS = ((BUREAU, TRAIN, APPLICANT), (BALANCE, BUREAU, CREDIT))

AMOUNT_PREFIX = "amt_"
CAPPED_AMOUNTS = ("amt_income_total", "amt_credit", "amt_annuity")
CAP_QUANTILE = 0.99
EXTERNAL_SCORES = ("ext_score_1", "ext_score_2", "ext_score_3")
MAIN_RISK_COLUMNS = (*CAPPED_AMOUNTS, "days_birth", "days_employed", *EXTERNAL_SCORES)

UNKNOWN_GENDER = "XNA"
# Sentinel value the source system writes to days_employed for unemployed or retired applicants.
UNEMPLOYED_SENTINEL = 365243

# Monthly status codes: C (closed), X (unknown), and days-past-due buckets 0 (not overdue) to 5.
STATUS_CODES = ("C", "X", "0", "1", "2", "3", "4", "5")
UNKNOWN_STATUS = "X"

# Default allowed values for categorical columns, used when no rules table is provided.
_APPLICATION_CATEGORIES = {
    "name_contract_type": ("Cash loans", "Revolving loans"),
    "code_gender": ("M", "F", "XNA"),
    "flag_own_car": ("Y", "N"),
    "flag_own_realty": ("Y", "N"),
    "name_type_suite": (
        "Unaccompanied",
        "Family",
        "Spouse, partner",
        "Children",
        "Other_B",
        "Other_A",
        "Group of people",
    ),
    "name_income_type": (
        "Working",
        "Commercial associate",
        "Pensioner",
        "State servant",
        "Unemployed",
        "Student",
        "Businessman",
        "Maternity leave",
    ),
    "name_education_type": (
        "Secondary / secondary special",
        "Higher education",
        "Incomplete higher",
        "Lower secondary",
        "Academic degree",
    ),
    "name_family_status": (
        "Single / not married",
        "Married",
        "Civil marriage",
        "Separated",
        "Widow",
        "Unknown",
    ),
    "name_housing_type": (
        "House / apartment",
        "With parents",
        "Municipal apartment",
        "Rented apartment",
        "Office apartment",
        "Co-op apartment",
    ),
    "occupation_type": (),
    "weekday_appr_process_start": (
        "MONDAY",
        "TUESDAY",
        "WEDNESDAY",
        "THURSDAY",
        "FRIDAY",
        "SATURDAY",
        "SUNDAY",
    ),
    "organization_type": (),
}
CATEGORY_RULES = {
    TRAIN: _APPLICATION_CATEGORIES,
    TEST: _APPLICATION_CATEGORIES,
    BUREAU: {
        "credit_active": ("Active", "Closed", "Sold", "Bad debt"),
        "credit_currency": ("currency 1", "currency 2", "currency 3", "currency 4"),
    },
    BALANCE: {"status": STATUS_CODES},
}
