"""Feed column names and cutoff dates for the training, test and scoring periods."""

from datetime import date

# Numeric measures of a daily report, in feed order.
MEASURES = (
    "total_cases",
    "new_cases",
    "new_cases_smoothed",
    "total_deaths",
    "new_deaths",
    "new_deaths_smoothed",
    "total_cases_per_million",
    "new_cases_per_million",
    "new_cases_smoothed_per_million",
    "total_deaths_per_million",
    "new_deaths_per_million",
    "new_deaths_smoothed_per_million",
    "reproduction_rate",
    "icu_patients",
    "icu_patients_per_million",
    "hosp_patients",
    "hosp_patients_per_million",
    "weekly_icu_admissions",
    "weekly_icu_admissions_per_million",
    "weekly_hosp_admissions",
    "weekly_hosp_admissions_per_million",
    "total_tests",
    "new_tests",
    "total_tests_per_thousand",
    "new_tests_per_thousand",
    "new_tests_smoothed",
    "new_tests_smoothed_per_thousand",
    "positive_rate",
    "tests_per_case",
    "total_vaccinations",
    "people_vaccinated",
    "people_fully_vaccinated",
    "new_vaccinations",
    "new_vaccinations_smoothed",
    "total_vaccinations_per_hundred",
    "people_vaccinated_per_hundred",
    "people_fully_vaccinated_per_hundred",
    "new_vaccinations_smoothed_per_million",
    "stringency_index",
)

# Static attributes of a location, in feed order.
STATIC_COLUMNS = (
    "population",
    "population_density",
    "median_age",
    "aged_65_older",
    "aged_70_older",
    "gdp_per_capita",
    "cardiovasc_death_rate",
    "diabetes_prevalence",
    "handwashing_facilities",
    "hospital_beds_per_thousand",
    "life_expectancy",
    "human_development_index",
)

NUMERIC_COLUMNS = (*MEASURES, *STATIC_COLUMNS)

# The columns every fact table is expected to have; tests_units follows the last testing measure.
_TESTS_UNITS_INDEX = MEASURES.index("tests_per_case") + 1
DECLARED_COLUMNS = (
    "location",
    "date",
    *MEASURES[:_TESTS_UNITS_INDEX],
    "tests_units",
    *MEASURES[_TESTS_UNITS_INDEX:],
)

# Column order for typed tables: key and categorical columns first, then numeric columns.
REPORTED_COLUMNS = ("tests_units", *MEASURES)
FACT_COLUMNS = ("location", "date", *REPORTED_COLUMNS)
LOCATION_COLUMNS = ("location", "continent", *STATIC_COLUMNS)
PANEL_COLUMNS = ("continent", *FACT_COLUMNS, *STATIC_COLUMNS)

# Maps each ratio feature to its (numerator, denominator) columns.
RATIOS = {
    "daily_death_ratio": ("new_deaths", "total_deaths"),
    "case_test_ratio": ("total_cases", "total_tests"),
    "hosp_patient_ratio": ("hosp_patients", "total_cases"),
    "icu_patient_ratio": ("icu_patients", "hosp_patients"),
}

# Predictors for the simple linear regressions of the target.
PREDICTORS = ("positive_rate", "tests_per_case")

CASE_MEAN = "new_cases_avg_3g"

# Sentinel category for a null continent or test unit.
MISSING = "__missing__"

# Models train before TEST_START, are tested up to FORECAST_START and score up to SCORING_END.
TEST_START = date(2022, 4, 1)
FORECAST_START = date(2022, 11, 1)
SCORING_END = date(2022, 11, 7)
