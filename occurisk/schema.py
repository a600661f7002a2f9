"""Column names, types and fixed vocabularies of the occupation-risk tables.

Every other module refers to columns through these names, so a schema change
is made here once.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Identity and delivery columns of a raw record.
RECORD_ID = "record_id"
SOURCE_FILE = "source_file"
SURVEYED_AT = "surveyed_at"
LANDED_AT = "landed_at"

# Free-text columns that validation requires.
TEXT_COLUMNS = ("job_role", "industry", "education_level")
TOOL_COLUMN = "ai_tool_availability"
UNKNOWN_TOOL = "Unknown"

# The six zero-to-one scores, in file order.
SCORE_COLUMNS = (
    "automation_risk_score",
    "task_repetition_level",
    "creativity_requirement",
    "physical_labor_level",
    "analytical_complexity",
    "social_interaction_level",
)

# The eight economic measures used by the role reports, in file order.
ECONOMIC_COLUMNS = (
    "avg_salary_usd",
    "experience_required_years",
    "job_demand_index",
    "job_growth_rate",
    "skill_complexity_score",
    "training_hours_needed",
    "ai_dependency_current",
    "ai_dependency_future",
)

# All fourteen numeric text columns, in file order.
MEASURE_COLUMNS = SCORE_COLUMNS + ECONOMIC_COLUMNS

# Measures stored as whole numbers in the curated table.
INT_COLUMNS = ("avg_salary_usd", "experience_required_years", "training_hours_needed")

# Raw column order of a landed record.
RAW_COLUMNS = (
    (RECORD_ID,)
    + TEXT_COLUMNS
    + (TOOL_COLUMN,)
    + MEASURE_COLUMNS
    + (SOURCE_FILE, SURVEYED_AT, LANDED_AT)
)

# Percentage column derived from each score.
PCT_COLUMNS = {
    "automation_risk_score": "automation_risk_pct",
    "task_repetition_level": "task_repetition_pct",
    "creativity_requirement": "creativity_requirement_pct",
    "physical_labor_level": "physical_labor_pct",
    "analytical_complexity": "analytical_complexity_pct",
    "social_interaction_level": "social_interaction_pct",
}
RISK_PCT = "automation_risk_pct"
RISK_LEVEL = "risk_level"
EXPOSURE_PCT = "automation_exposure_pct"
DOMAIN = "domain"

# Derived columns appended to a curated row, in order.
DERIVED_COLUMNS = (
    DOMAIN,
    RISK_PCT,
    RISK_LEVEL,
    "task_repetition_pct",
    "creativity_requirement_pct",
    "physical_labor_pct",
    "analytical_complexity_pct",
    "social_interaction_pct",
    EXPOSURE_PCT,
)

CURATED_COLUMNS = RAW_COLUMNS + DERIVED_COLUMNS
QUARANTINE_COLUMNS = RAW_COLUMNS + (DOMAIN,)

# Inclusive validity ranges of the checked measures.
RANGE_RULES = (
    ("automation_risk_score", 0.0, 1.0),
    ("task_repetition_level", 0.0, 1.0),
    ("creativity_requirement", 0.0, 1.0),
    ("physical_labor_level", 0.0, 1.0),
    ("analytical_complexity", 0.0, 1.0),
    ("social_interaction_level", 0.0, 1.0),
    ("avg_salary_usd", 30000.0, 180000.0),
    ("experience_required_years", 0.0, 14.0),
)

# Role taxonomy: business domain -> lower-cased role titles. Roles outside it
# fall into DEFAULT_DOMAIN.
DOMAIN_ROLES = {
    "Finance & Business": ("accountant", "business analyst", "consultant", "product manager"),
    "Data & Tech": ("data analyst", "software engineer", "ux designer"),
    "Healthcare": ("doctor", "nurse"),
    "Engineering & Maintenance": ("civil engineer", "electrician", "mechanic", "plumber"),
    "Legal & Compliance": ("lawyer",),
    "Marketing & Creative": ("marketing specialist", "graphic designer"),
    "HR & Support": ("hr specialist", "customer support"),
    "Education": ("teacher",),
    "Sales": ("sales manager",),
}
DEFAULT_DOMAIN = "Other"

# Risk bands on the unrounded percentage: Low up to LOW_MAX, Medium up to
# MEDIUM_MAX, High above.
LOW_MAX = 30.0
MEDIUM_MAX = 70.0
RISK_LEVELS = ("Low", "Medium", "High")

# Quality grades of a quarantine ratio.
WARNING_RATIO = 0.10
CRITICAL_RATIO = 0.20

# The five risk factors as labelled in reports, in display order:
# (factor_no, label, percentage column).
FACTORS = (
    (1, "Répétitivité", "task_repetition_pct"),
    (2, "Créativité", "creativity_requirement_pct"),
    (3, "Travail physique", "physical_labor_pct"),
    (4, "Complexité analytique", "analytical_complexity_pct"),
    (5, "Interaction sociale", "social_interaction_pct"),
)

# Columns of the two data blocks of an advice prompt.
HIGH_BLOCK_COLUMNS = (
    "job_role", "automation_risk_pct", "task_repetition_pct", "creativity_requirement_pct",
)
LOW_BLOCK_COLUMNS = (
    "job_role", "automation_risk_pct", "creativity_requirement_pct",
    "analytical_complexity_pct", "social_interaction_pct",
)

# Advice section header rules, tested on the lower-cased line; the first rule
# that matches wins: (section_no, line prefixes, contained phrases).
SECTION_RULES = (
    (1, ("1.",), ("personnes exposées",)),
    (2, ("2.",), ("entreprises",)),
    (3, ("3.",), ("postes à préserver", "postes a preserver")),
)

# Display titles of the advice sections.
SECTION_TITLES = {
    1: "People most exposed",
    2: "What companies can automate",
    3: "Roles to preserve",
}


def raw_schema() -> T.StructType:
    """Schema of `job_records`: measures and texts as landed text."""
    fields = [T.StructField(RECORD_ID, T.LongType())]
    fields += [T.StructField(c, T.StringType()) for c in TEXT_COLUMNS + (TOOL_COLUMN,)]
    fields += [T.StructField(c, T.StringType()) for c in MEASURE_COLUMNS]
    fields += [
        T.StructField(SOURCE_FILE, T.StringType()),
        T.StructField(SURVEYED_AT, T.TimestampType()),
        T.StructField(LANDED_AT, T.TimestampType()),
    ]
    return T.StructType(fields)


def quarantine_schema() -> T.StructType:
    """Schema of rejected rows: parsed doubles, cleaned texts and domain."""
    fields = [T.StructField(RECORD_ID, T.LongType())]
    fields += [T.StructField(c, T.StringType()) for c in TEXT_COLUMNS + (TOOL_COLUMN,)]
    fields += [T.StructField(c, T.DoubleType()) for c in MEASURE_COLUMNS]
    fields += [
        T.StructField(SOURCE_FILE, T.StringType()),
        T.StructField(SURVEYED_AT, T.TimestampType()),
        T.StructField(LANDED_AT, T.TimestampType()),
        T.StructField(DOMAIN, T.StringType()),
    ]
    return T.StructType(fields)


def curated_schema() -> T.StructType:
    """Schema of curated rows, in output order."""
    fields = []
    for f in quarantine_schema().fields:
        if f.name in INT_COLUMNS:
            fields.append(T.StructField(f.name, T.IntegerType()))
        else:
            fields.append(f)
    fields.append(T.StructField(RISK_PCT, T.DoubleType()))
    fields.append(T.StructField(RISK_LEVEL, T.StringType()))
    for c in DERIVED_COLUMNS[3:]:
        fields.append(T.StructField(c, T.DoubleType()))
    return T.StructType(fields)
