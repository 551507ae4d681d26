"""DuckDB SQL equivalents of the queries in `extracts`."""

from wattsleuth.plans.inputs_sql import READINGS, RECENT, YYYYMM, month

NUMBER_PATTERN = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"


def _split_fields(line_expr: str) -> str:
    return f"""list_transform(
        regexp_extract_all({line_expr} || ';', '("(?:[^"]|"")*"|[^;]*);', 1),
        lambda f: if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f))"""


def _get_field(*aliases: str) -> str:
    positions = ", ".join(f"list_position(names, '{alias}')" for alias in aliases)
    return f"nullif(fields[coalesce({positions})], '')"


def _parse_number(text_expr: str, sql_type: str = "DOUBLE") -> str:
    return f"if(regexp_full_match({text_expr}, '{NUMBER_PATTERN}'), TRY_CAST({text_expr} AS {sql_type}), NULL)"


def _is_parse_failure(text_expr: str, parsed_expr: str) -> str:
    return f"trim({text_expr}, ' ') NOT IN ('', 'NaN') AND {parsed_expr} IS NULL"


PARSED_LINES = f"""(
    WITH headers AS (
        SELECT file_name, min(line_no) AS header_line,
               {_split_fields("lower(ltrim(arg_min(line_text, line_no), chr(65279)))")} AS names
        FROM extract_lines GROUP BY file_name
    ), texts AS (
        SELECT file_name, line_no, line_text,
               list_has_any(names, ['ca', 'inskey']) AND list_has_any(names, ['period', 'period2'])
                   AND list_has_any(names, ['kwh_total', 'kwh_tot']) AS usable,
               line_no > header_line AND trim(line_text, ' ') <> '' AS is_data,
               len(fields) - len(names) AS extra,
               {_get_field("ca", "inskey")} AS key_text, {_get_field("period", "period2")} AS period_text,
               {_get_field("kwh_total", "kwh_tot")} AS kwh_text, {_get_field("inspected")} AS label_text,
               {_get_field("office_code")} AS office_code, {_get_field("trsg", "id")} AS trsg,
               {_get_field("mru")} AS mru, {_get_field("installation")} AS installation
        FROM (SELECT DISTINCT *, {_split_fields("line_text")} AS fields FROM extract_lines)
        JOIN headers USING (file_name)
    )
    SELECT *, TRY_CAST(trunc({_parse_number("key_text", "DECIMAL(38, 18)")}) AS BIGINT) AS ca,
           {month("period_text")} AS period,
           if(isfinite({_parse_number("kwh_text")}), {_parse_number("kwh_text")}, NULL) AS kwh_total,
           CASE {_parse_number("label_text")} WHEN 0 THEN 0 WHEN 1 THEN 1 END AS inspected
    FROM texts)"""

READ_READINGS = f"""
SELECT file_name, line_no, ca, period, kwh_total, inspected, office_code, trsg, mru, installation
FROM {PARSED_LINES} WHERE usable AND is_data AND extra <= 0
"""

QUARANTINE_BAD_LINES = f"""
SELECT * FROM (
    SELECT file_name, line_no, unnest(if(extra > 0, ['too_many_fields'], [
               if(extra < 0, 'too_few_fields', NULL),
               if({_is_parse_failure("key_text", "ca")}, 'bad_key', NULL),
               if({_is_parse_failure("period_text", "period")}, 'bad_period', NULL),
               if({_is_parse_failure("kwh_text", "kwh_total")}, 'bad_kwh', NULL),
               if({_is_parse_failure("label_text", "inspected")}, 'bad_label', NULL)
           ])) AS fault, line_text
    FROM {PARSED_LINES} WHERE usable AND is_data
) WHERE fault IS NOT NULL
"""

VALIDATE_EXTRACT_FILES = f"""
SELECT file_name, count(*) FILTER (is_data) AS data_lines,
       if(usable, count(*) FILTER (overlong), NULL) AS overlong_lines,
       if(usable, count(*) FILTER (malformed), NULL) AS malformed_periods,
       if(usable, min(line_no) FILTER (overlong OR malformed), NULL) AS first_bad_line,
       CASE WHEN NOT usable THEN 'missing_column' WHEN data_lines = 0 THEN 'no_rows'
            WHEN overlong_lines > 0 THEN 'too_many_fields'
            WHEN malformed_periods > 0 THEN 'bad_period' ELSE 'accepted' END AS verdict
FROM (
    SELECT *, is_data AND extra > 0 AS overlong,
           is_data AND extra <= 0 AND trim(period_text, ' ') <> '' AND period IS NULL AS malformed
    FROM {PARSED_LINES}
) GROUP BY file_name, usable
"""

PARSE_PERIOD = f"""
SELECT row_no, period_text, period, {YYYYMM} AS period_yyyymm,
       CASE WHEN period IS NOT NULL THEN 'valid'
            WHEN coalesce(trim(period_text, ' '), '') = '' THEN 'absent'
            ELSE 'malformed' END AS status
FROM {READINGS}
"""

MERGE_RECENT_READINGS = f"""
SELECT 'readings' AS source_table, row_no, ca, period, kwh_total, inspected, 'kept' AS merge_action
FROM {READINGS} ANTI JOIN {RECENT} USING (ca, period)
UNION ALL
SELECT 'recent_readings', row_no, ca, period, kwh_total, inspected,
       if(known, 'replaced', 'inserted')
FROM {RECENT}
LEFT JOIN (SELECT DISTINCT ca, period, true AS known FROM {READINGS}) USING (ca, period)
WHERE ca IS NOT NULL AND period IS NOT NULL
"""
