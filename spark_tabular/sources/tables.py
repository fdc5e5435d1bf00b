"""Table names, column families and loading of the raw Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Vital signs of the hourly panel, in table order.
VITALS = ["Heartrate", "RRate", "ABPm", "ABPs", "ABPd", "SpO2", "Temp", "SBP", "DBP", "MAP", "EtCO2"]

# Laboratory values of the hourly panel, in table order.
LABS = ["BUN", "Lactate", "Hgb", "Hct", "Glucose", "Potassium", "Calcium", "Chloride", "Creatinine",
        "Magnesium", "Phosphate", "pH", "PaCO2", "FiO2", "HCO3", "WBC", "Platelets", "PTT", "BaseExcess",
        "Fibrinogen", "AST", "Alkalinephos", "Bilirubin_total", "Bilirubin_direct", "TroponinI", "SaO2"]

# All 37 measures, in table order.
MEASURES = VITALS + LABS

# Tests whose later ordering is predicted, in output order.
TEST_LABELS = ["LABEL_BaseExcess", "LABEL_Fibrinogen", "LABEL_AST", "LABEL_Alkalinephos", "LABEL_Bilirubin_total",
               "LABEL_Lactate", "LABEL_TroponinI", "LABEL_SaO2", "LABEL_Bilirubin_direct", "LABEL_EtCO2"]
SEPSIS_LABEL = "LABEL_Sepsis"
BINARY_LABELS = TEST_LABELS + [SEPSIS_LABEL]
# Vitals whose mean over later hours is predicted, in output order.
VITAL_LABELS = ["LABEL_RRate", "LABEL_ABPm", "LABEL_SpO2", "LABEL_Heartrate"]
ALL_LABELS = BINARY_LABELS + VITAL_LABELS

# The four vitals laid out step by step in the series recipe.
SERIES_VITALS = ["RRate", "ABPm", "SpO2", "Heartrate"]

# Letters of the site sequences, in the fixed encoding order.
ALPHABET = "RHKDESTNQCUGPAILMFWYV"

REGRESSION_FEATURES = [f"x{i}" for i in range(1, 14)]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))
