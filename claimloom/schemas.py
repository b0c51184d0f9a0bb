"""Column names, keys and declared schemas of the input and stored tables."""

from collections.abc import Iterable

DIAGNOSIS_COLUMNS = [f"icd9_dgns_cd_{slot}" for slot in range(1, 11)]
PROCEDURE_COLUMNS = [f"icd9_prcdr_cd_{slot}" for slot in range(1, 11)]
CODE_COLUMNS = DIAGNOSIS_COLUMNS + PROCEDURE_COLUMNS

# The string fields of a claim record, in vendor feed order.
CLAIM_FIELDS = [
    "desynpuf_id",
    "clm_id",
    "clm_from_dt",
    "clm_thru_dt",
    "prvdr_num",
    "clm_pmt_amt",
    "nch_prmry_pyr_clm_pd_amt",
    "clm_utlzn_day_cnt",
    "clm_drg_cd",
    *CODE_COLUMNS,
    "clm_rmrk_txt",
    "updated_at",
]

# The 32 fields of a yearly enrollment file, in header order.
ENROLLMENT_FIELDS = """
    desynpuf_id bene_birth_dt bene_death_dt bene_sex_ident_cd bene_race_cd bene_esrd_ind
    sp_state_code bene_county_cd
    bene_hi_cvrage_tot_mons bene_smi_cvrage_tot_mons bene_hmo_cvrage_tot_mons plan_cvrg_mos_num
    sp_alzhdmta sp_chf sp_chrnkidn sp_cncr sp_copd sp_depressn sp_diabetes sp_ischmcht
    sp_osteoprs sp_ra_oa sp_strketia
    medreimb_ip benres_ip pppymt_ip medreimb_op benres_op pppymt_op
    medreimb_car benres_car pppymt_car
""".split()

# Sentinel claim year for claims without a parseable start date. They are retained but never scored.
UNDATED_YEAR = 1900

# The risk model scores condition categories 1 through MAX_CATEGORY.
MAX_CATEGORY = 177

FEED_FIELDS = ["feed_seq", *CLAIM_FIELDS]
RAW_KEY = ["desynpuf_id", "clm_id"]
# Sort key for records without a feed_seq, based on their arrival position.
ARRIVAL = "arrival_key"
# Columns added to the vendor's fields by the export load, the page reader and cleaning, respectively.
EXPORT_COLUMNS = ("file_id", "feed_seq", "updated_at", ARRIVAL)
PAGE_COLUMNS = ("page_id", "pull_id", "line_no", "record_no", "feed_seq", ARRIVAL)
CLEANED_COLUMNS = """
    patient_id_hash claim_id claim_start_date claim_end_date claim_payment_amount primary_payer_paid_amount
    utilization_days length_of_stay_days is_payment_adjustment claim_year
""".split()

PATIENT = "patient_id_hash"
CLAIM_KEY = [PATIENT, "claim_id"]
PATIENT_CLAIM_YEAR = [PATIENT, "claim_year"]
PATIENT_PAYMENT_YEAR = [PATIENT, "payment_year"]
SCORE_COLUMNS = ["demographic_weight", "disease_weight", "raw_raf_score"]

MONEY = "decimal(18,2)"
MONEY_TOTAL = "decimal(28,2)"
POINTS = "decimal(18,3)"
POINTS_TOTAL = "decimal(28,3)"


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier so that dots, spaces and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def string_schema(names: Iterable[str]) -> str:
    """Build a DDL schema that declares each of the given columns as a string."""
    return ", ".join(f"{quoted(name)} string" for name in names)


def column_name(field: str, reserved_names: Iterable[str] = ()) -> str:
    """Convert a vendor field to a lowercase column name, prefixed with ``vendor_`` if it is empty or reserved."""
    name = field.lower()
    return (
        f"vendor_{name}"
        if name in ("", *CLEANED_COLUMNS, *reserved_names) or name.startswith("_")
        else name
    )


def field_name(column: str) -> str:
    """Return the uppercase export field name for a column, reversing ``column_name``."""
    unprefixed = column.removeprefix("vendor_")
    return (
        unprefixed if column_name(unprefixed, EXPORT_COLUMNS) == column else column
    ).upper()


def vendor_spelling(column: str) -> str:
    """Return the vendor's JSON key for a column."""
    return column if column == "updated_at" else column.upper()


def flag_column(category: int) -> str:
    """Return the name of a category's 0/1 column in the wide flag tables."""
    return f"hcc_{category}"


def feed_schema(extra_fields: Iterable[str] = ()) -> str:
    """Build the claims feed schema: a sequence number, the known fields and any extra pass-through fields."""
    return f"feed_seq bigint, {string_schema([*CLAIM_FIELDS, *extra_fields])}"


def extra_field_names(columns: Iterable[str]) -> list[str]:
    """Return the feed columns that are not in the declared schema."""
    return [name for name in columns if name.lower() not in FEED_FIELDS]


FEED = feed_schema()
ENROLLMENT = (
    f"desynpuf_id string, file_year int, {string_schema(ENROLLMENT_FIELDS[1:])}"
)
ENROLLMENT_FILES = "file_id bigint, file_name string, body string"
EXPORT_FILES = (
    "file_id bigint, file_name string, delivered_at timestamp_ntz, body string"
)
PAGES = (
    "page_id bigint, pull_id bigint, page_no int, total_pages int, total_records bigint, "
    "landed_at timestamp_ntz, body string"
)
LOAD_RUNS = "run_id bigint, started_at timestamp_ntz, finished_at timestamp_ntz, run_status string"

CROSSWALK = "icd9_code string, cc_category int"
HIERARCHY = "parent_hcc int, excluded_hcc int"
WEIGHTS = (
    f"factor_code string, weight {POINTS}, model_type string, variable_code string"
)

SILVER = (
    "patient_id_hash string, claim_id string, feed_seq bigint, claim_start_date date, "
    f"claim_end_date date, prvdr_num string, claim_payment_amount {MONEY}, "
    f"primary_payer_paid_amount {MONEY}, utilization_days string, clm_drg_cd string, "
    f"{string_schema(CODE_COLUMNS)}, clm_rmrk_txt string, updated_at string, "
    "length_of_stay_days int, is_payment_adjustment boolean, claim_year int"
)
STAGED_CLAIMS = (
    "claim_id string, patient_id_hash string, claim_year int, claim_start_date date, "
    f"claim_end_date date, {string_schema(DIAGNOSIS_COLUMNS)}, claim_payment_amount double"
)
STAGED_BENEFICIARIES = (
    "patient_id_hash string, file_year int, bene_birth_dt date, bene_sex_ident_cd string, "
    "bene_smi_cvrage_tot_mons int"
)
DEMOGRAPHICS = (
    "patient_id_hash string, payment_year int, age int, sex_code string, model_type string, "
    "base_demographic_variable_code string"
)
CONDITION_FLAGS = "patient_id_hash string, claim_year int, " + ", ".join(
    f"{flag_column(category)} int" for category in range(1, MAX_CATEGORY + 1)
)
RISK_SCORES = (
    f"patient_id_hash string, payment_year int, demographic_weight {POINTS}, "
    f"disease_weight {POINTS}, raw_raf_score {POINTS}"
)
READMISSION_LABELS = (
    "patient_id_hash string, claim_year int, stay_count bigint, readmission_count bigint, "
    "readmitted_30d int"
)
READMISSION_ALERTS = (
    "patient_id_hash string, claim_id string, claim_year int, claim_start_date date, "
    "prev_claim_id string, prev_end_date date, gap_days int"
)
READMISSION_PREDICTIONS = (
    f"patient_id_hash string, payment_year int, raw_raf_score {POINTS}, probability double, "
    "outreach_level int"
)
