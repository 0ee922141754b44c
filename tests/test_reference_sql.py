"""Spark results against DuckDB reference SQL over the sf0.01 and odd tables."""

import math

import duckdb
import pytest

from sondeqc.plans import outputs as o
from sondeqc.sql import reference_sql

TABLES = ["site_sheet", "field_audits", "calibration_checks", "parameter_info", "logger_sheets", "csv_lines"]
QUERIES = {
    "clean_sites": o.clean_sites,
    "clean_audits": o.clean_audits,
    "clean_checks": o.clean_checks,
    "label_audit_roles": o.label_audit_roles,
    "canonicalize_parameter": o.canonicalize_parameter_codes,
    "unpivot_parameters": o.unpivot_parameters,
    "fahrenheit_to_celsius": o.fahrenheit_readings,
    "read_logger_csv": o.read_csv_readings,
}


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=lambda r: tuple((x is None, str(x)) for x in r))


_CONNECTIONS = {}


def _duck(data_dir, folder):
    """A DuckDB connection with the input tables of ``folder`` as views under their names."""
    if folder not in _CONNECTIONS:
        con = duckdb.connect()
        for t in TABLES:
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{folder}/{t}.parquet'")
        _CONNECTIONS[folder] = con
    return _CONNECTIONS[folder]


# sf0.01 carries the volume; odd carries nulls, repeated rows and repeated keys
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_reference_sql(spark, data_dir, folder, name):
    got = QUERIES[name](spark, f"{data_dir}/{folder}")
    want = _duck(data_dir, folder).sql(reference_sql()[name]).fetchall()
    assert _rows(got.collect()) == _rows(want)
