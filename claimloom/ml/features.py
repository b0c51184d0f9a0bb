"""The model's eleven features: three scores, six age band indicators and two sex indicators."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from claimloom.functions.bands import MODEL_AGE_BANDS, model_age_band
from claimloom.operators.readmissions import LABEL
from claimloom.schemas import PATIENT_PAYMENT_YEAR, SCORE_COLUMNS

_AGE_INDICATORS = {f"age_band_{band}": band for band in MODEL_AGE_BANDS}
_SEX_INDICATORS = {"sex_code_f": "F", "sex_code_m": "M"}
INDICATORS = (*_AGE_INDICATORS, *_SEX_INDICATORS)
FEATURES = (*SCORE_COLUMNS, *INDICATORS)


def with_indicators(scored_df: DataFrame) -> DataFrame:
    """One-hot encode age band and sex. The categories are fixed, so training and scoring get the same columns."""
    band = model_age_band(col("age"))
    return scored_df.withColumns(
        {name: (band == value).cast("int") for name, value in _AGE_INDICATORS.items()}
        | {
            name: (col("sex_code") == value).cast("int")
            for name, value in _SEX_INDICATORS.items()
        }
    )


def build_feature_table(examples_df: DataFrame) -> DataFrame:
    """Return the key, features (in model order) and label for each labelled patient-year."""
    scores = (col(name).cast("double") for name in SCORE_COLUMNS)
    return with_indicators(examples_df).select(
        *PATIENT_PAYMENT_YEAR, *scores, *INDICATORS, LABEL
    )
