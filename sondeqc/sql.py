"""DuckDB reference SQL of the queries that plain SQL can state, by query name.

Each statement runs over the input tables registered as views under their
names; tests compare it with the Spark result.
"""

from sondeqc.operators.audits import LABEL_AUDIT_ROLES_SQL
from sondeqc.operators.clean import CANONICAL_PARAMETER_SQL, CLEAN_AUDITS_SQL, CLEAN_CHECKS_SQL, CLEAN_SITES_SQL
from sondeqc.operators.readings import FAHRENHEIT_SQL, UNPIVOT_PARAMETERS_SQL
from sondeqc.sources.logger_csv import READ_LOGGER_CSV_SQL


def reference_sql() -> dict[str, str]:
    return {
        "clean_sites": CLEAN_SITES_SQL,
        "clean_audits": CLEAN_AUDITS_SQL,
        "clean_checks": CLEAN_CHECKS_SQL,
        "label_audit_roles": LABEL_AUDIT_ROLES_SQL,
        "canonicalize_parameter": CANONICAL_PARAMETER_SQL,
        "unpivot_parameters": UNPIVOT_PARAMETERS_SQL,
        "fahrenheit_to_celsius": FAHRENHEIT_SQL,
        "read_logger_csv": READ_LOGGER_CSV_SQL,
    }
