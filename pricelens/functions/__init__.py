"""Column expressions shared by every job (pure ``pyspark.sql.Column`` code)."""

from pricelens.functions.names import (
    ascii_name,
    decode_file_name,
    decode_query_value,
    file_stem,
    last_segment,
    percent_encode,
    query_param,
    strip_query,
)
from pricelens.functions.identifiers import first_or_null, id_text, id_text_list, join_codes, whole_number
from pricelens.functions.dates import ymd_date, iso_date

__all__ = [
    "ascii_name",
    "decode_file_name",
    "decode_query_value",
    "file_stem",
    "first_or_null",
    "id_text",
    "id_text_list",
    "iso_date",
    "join_codes",
    "last_segment",
    "percent_encode",
    "query_param",
    "strip_query",
    "whole_number",
    "ymd_date",
]
