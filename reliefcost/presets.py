"""Column lists and constants of the disaster-cost pipeline.

These names are fixed by the public bulk-download schemas of the three raw
tables (declarations, funded projects and disaster summaries); the operators
themselves are column-generic and take these lists as arguments.
"""

from __future__ import annotations

KEY = "disasterNumber"
TARGET = "totalObligatedAmountPa"
RAW_TABLES = ("declarations", "public_assistance", "disaster_summaries")

# Bookkeeping columns of the bulk download, dropped before any cleaning.
META_COLUMNS = (
    "hash",
    "id",
    "lastRefresh",
    "lastIAFilingDate",
    "declarationRequestNumber",
    "femaDeclarationString",
    "incidentId",
    "designatedIncidentTypes",
)

# Date columns parsed in each raw table.
DATE_COLUMNS = {
    "declarations": (
        "declarationDate",
        "incidentBeginDate",
        "incidentEndDate",
        "disasterCloseoutDate",
    ),
    "public_assistance": ("declarationDate",),
    "disaster_summaries": (
        "declarationDate",
        "incidentBeginDate",
        "incidentEndDate",
        "disasterCloseoutDate",
    ),
}

# Programme flags of declarations, stored as True/False text.
FLAG_COLUMNS = (
    "ihProgramDeclared",
    "iaProgramDeclared",
    "paProgramDeclared",
    "hmProgramDeclared",
    "tribalRequest",
)

# Lower-case name fragments that mark a money column, per table.
PROJECT_MONEY_KEYWORDS = ("amount", "obligated", "cost")
SUMMARY_MONEY_KEYWORDS = ("amount", "obligated", "approved")

PROJECT_MONEY_COLUMNS = (
    "projectAmount",
    "federalShareObligated",
    "totalObligated",
    "mitigationAmount",
)
SUMMARY_MONEY_COLUMNS = (
    "totalNumberIaApproved",
    "totalAmountIhpApproved",
    "totalAmountHaApproved",
    "totalAmountOnaApproved",
    "totalObligatedAmountPa",
    "totalObligatedAmountCatAb",
    "totalObligatedAmountCatC2g",
    "totalObligatedAmountHmgp",
)

# Declaration roll-up: which columns take the first non-null value by date,
# which take the earliest or latest date, and what is counted.
ROLLUP_FIRST = (
    "state",
    "declarationType",
    "fyDeclared",
    "incidentType",
    "region",
    "paProgramDeclared",
    "iaProgramDeclared",
    "hmProgramDeclared",
    "tribalRequest",
)
ROLLUP_MIN = ("declarationDate", "incidentBeginDate")
ROLLUP_MAX = ("incidentEndDate",)
ROLLUP_ORDER = "declarationDate"
ROLLUP_COUNT = ("designatedArea", "numDesignatedAreas")
ROLLUP_COLUMNS = (
    "state",
    "declarationType",
    "declarationDate",
    "fyDeclared",
    "incidentType",
    "incidentBeginDate",
    "incidentEndDate",
    "region",
    "paProgramDeclared",
    "iaProgramDeclared",
    "hmProgramDeclared",
    "tribalRequest",
    "numDesignatedAreas",
)

# Summary columns starting with one of these would repeat declaration facts.
SUMMARY_EXCLUDED_PREFIXES = (
    "state",
    "declarationType",
    "declarationDate",
    "incidentType",
    "incidentBeginDate",
    "incidentEndDate",
    "region",
    "fyDeclared",
)

# Cost columns filled with 0 after the joins, in the order the cleaning lists them.
COST_COLUMNS = (
    "totalObligated",
    "totalObligatedAmountPa",
    "projectAmount",
    "federalShareObligated",
    "mitigationAmount",
    "totalObligatedAmountCatC2g",
    "totalAmountIhpApproved",
    "totalNumberIaApproved",
    "totalAmountHaApproved",
    "totalAmountOnaApproved",
    "totalObligatedAmountCatAb",
    "totalObligatedAmountHmgp",
)
LOAD_DATE_COLUMNS = ("iaLoadDate", "paLoadDate")
PROJECT_COUNT = "numProjects"
PROJECT_COUNTED = "pwNumber"
VALID_FLAG = "paProgramDeclared"

# Feature preparation.
CATEGORY_COLUMNS = ("incidentType", "declarationType", "state")
INT_FLAG_COLUMNS = (
    "paProgramDeclared",
    "iaProgramDeclared",
    "hmProgramDeclared",
    "tribalRequest",
)
ID_COLUMNS = ("disasterNumber", "region", "fyDeclared", "numDesignatedAreas")
TEXT_FILL = "UNKNOWN"

# Exploratory profile presets.
PROFILE_CATEGORIES = ("incidentType", "declarationType", "state", "region")
MEDIAN_CATEGORIES = ("incidentType", "state", "declarationType", "region")
LOG_COLUMNS = (
    "totalAmountIhpApproved",
    "totalAmountHaApproved",
    "totalAmountOnaApproved",
    "totalObligatedAmountPa",
    "totalObligatedAmountCatAb",
    "totalObligatedAmountCatC2g",
    "totalObligatedAmountHmgp",
    "projectAmount",
    "federalShareObligated",
    "totalObligated",
    "mitigationAmount",
    "numProjects",
    "numDesignatedAreas",
)
TREND_FEATURES = (
    "numDesignatedAreas",
    "numProjects",
    "totalObligatedAmountHmgp",
    "totalAmountIhpApproved",
    "federalShareObligated",
    "totalObligated",
)
PIVOT_ROW = "incidentType"
PIVOT_FLAG = "hmProgramDeclared"
PIVOT_LABELS = ("hm_not_declared", "hm_declared")

# Raw funded-project profile presets.
PROJECT_CATEGORIES = (
    "incidentType",
    "damageCategoryCode",
    "projectSize",
    "stateAbbreviation",
    "county",
)

# Parts of the cost target, left out of the cost model's inputs.
TARGET_PARTS = (
    "totalObligatedAmountPa",
    "totalObligatedAmountCatAb",
    "totalObligatedAmountCatC2g",
)

# Columns of the merged table, in order.
MERGED_COLUMNS = (
    "disasterNumber",
    *ROLLUP_COLUMNS,
    *SUMMARY_MONEY_COLUMNS,
    *PROJECT_MONEY_COLUMNS,
    "numProjects",
)
MERGED_NUMERIC_COLUMNS = (
    "disasterNumber",
    "fyDeclared",
    "region",
    "numDesignatedAreas",
    *SUMMARY_MONEY_COLUMNS,
    *PROJECT_MONEY_COLUMNS,
    "numProjects",
)

# Columns of the raw tables that hold numbers; all others are text, money of unsure form included.
RAW_NUMBER_TYPES = {
    **dict.fromkeys(("disasterNumber", "fyDeclared", "region", "placeCode", "declarationRequestNumber"), "bigint"),
    **dict.fromkeys(("pwNumber", "countyCode", "stateNumberCode"), "bigint"),
    "totalNumberIaApproved": "double",
}

# Types of the merged table's columns, for reading it from CSV; the rest is text.
MERGED_TYPES = {
    **dict.fromkeys(("disasterNumber", "fyDeclared", "region", "numDesignatedAreas", "numProjects"), "bigint"),
    **dict.fromkeys((*SUMMARY_MONEY_COLUMNS, *PROJECT_MONEY_COLUMNS), "double"),
    **dict.fromkeys(("declarationDate", "incidentBeginDate", "incidentEndDate"), "timestamp_ntz"),
    **dict.fromkeys(("paProgramDeclared", "iaProgramDeclared", "hmProgramDeclared", "tribalRequest"), "boolean"),
}
