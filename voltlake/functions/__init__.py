"""Column-level functions: text, time, number and GPS parsing."""

from voltlake.functions.columns import (SENTINELS, calendar_columns, clip,
                                        finite, normalize_id, null_sentinels,
                                        parse_duration_hours, parse_gps,
                                        parse_iso_time, parse_report_time,
                                        round_half_up, split_make_model,
                                        to_number)

__all__ = [
    "SENTINELS", "calendar_columns", "clip", "finite", "normalize_id",
    "null_sentinels", "parse_duration_hours", "parse_gps", "parse_iso_time",
    "parse_report_time", "round_half_up", "split_make_model", "to_number",
]
