"""Column-level helpers: clocks and zones, ids and text, grades."""

from sondeqc.functions.grades import (apply_submitted, combine_audit_check, is_valid_grade, ladder,
                                      valid_value, worst)
from sondeqc.functions.text import blank_to_null, is_number_text, join_non_null, make_id, nan_to_null, normalize_id
from sondeqc.functions.timeutil import (DEFAULT_ZONE, add_minutes, add_seconds, civil_date, civil_to_utc,
                                        combine_date_time, diff_micros, format_hm, format_mdy, format_ymd,
                                        format_ymdhm, is_daylight, parse_clock_seconds, spans_offset_change,
                                        time_bucket, utc_offset_minutes, utc_to_civil, zone_label)

__all__ = [
    "DEFAULT_ZONE", "add_minutes", "add_seconds", "apply_submitted", "blank_to_null", "civil_date", "civil_to_utc",
    "combine_audit_check", "combine_date_time", "diff_micros", "format_hm", "format_mdy", "format_ymd",
    "format_ymdhm", "is_daylight", "is_number_text", "is_valid_grade", "join_non_null", "ladder", "make_id",
    "nan_to_null", "normalize_id", "parse_clock_seconds", "spans_offset_change", "time_bucket",
    "utc_offset_minutes", "utc_to_civil", "valid_value", "worst", "zone_label",
]
