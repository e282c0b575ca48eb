"""Schemas for input tables that can also arrive as text files, which carry no type information."""

SEARCH_RESULTS_SCHEMA = (
    "query_text string, result_page int, result_position int, url string"
)

ACCOUNT_DELAY_COLUMNS = ("pay_0", "pay_2", "pay_3", "pay_4", "pay_5", "pay_6")
ACCOUNT_BILL_COLUMNS = tuple(f"bill_amt{month}" for month in range(1, 7))
ACCOUNT_PAYMENT_COLUMNS = tuple(f"pay_amt{month}" for month in range(1, 7))
ACCOUNT_COLUMN_TYPES = dict.fromkeys(
    (
        *("account_id", "limit_bal", "sex", "education", "marriage", "age"),
        *ACCOUNT_DELAY_COLUMNS,
        *ACCOUNT_BILL_COLUMNS,
        *ACCOUNT_PAYMENT_COLUMNS,
        "default_next_month",
    ),
    "bigint",
)

RUN_MEASUREMENT_COLUMNS = (
    *("size_m", "size_k", "size_n", "cpu_count", "cpu_mhz", "cache_kb", "cache_line"),
    *(f"bench_{number:02d}" for number in range(1, 61)),
)
RUN_NUMERIC_STRING_COLUMNS = ("mem_freq", "mem_trfc")
RUN_CATEGORICAL_COLUMNS = ("mem_type", "os_name", "cpu_model", "cpu_arch")
RUN_COLUMN_TYPES = {
    "run_id": "bigint",
    **dict.fromkeys(RUN_MEASUREMENT_COLUMNS, "double"),
    **dict.fromkeys((*RUN_NUMERIC_STRING_COLUMNS, *RUN_CATEGORICAL_COLUMNS), "string"),
    "run_seconds": "double",
}

COMPLAINT_CATEGORICAL_COLUMNS = (
    "product",
    "sub_product",
    "issue",
    "sub_issue",
    "company",
    "state_code",
    "zipcode",
    "consumer_consent_provided",
    "submitted_via",
)
COMPLAINT_OUTCOME_COLUMNS = ("company_response", "timely_response", "consumer_disputed")
COMPLAINT_COLUMN_TYPES = {
    "complaint_id": "bigint",
    "date_received": "date",
    **dict.fromkeys(
        (*COMPLAINT_CATEGORICAL_COLUMNS, *COMPLAINT_OUTCOME_COLUMNS, "narrative"),
        "string",
    ),
}
