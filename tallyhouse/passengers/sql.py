"""DuckDB reference queries for validating the passenger results in tests. Not used by any job."""

from tallyhouse.retail.sql import parse_csv_sql, parse_integer_sql

_COLUMNS = {
    "passenger_id": "BIGINT",
    "survived": "INT",
    "pclass": "INT",
    "name": "VARCHAR",
    "sex": "VARCHAR",
    "age": "DOUBLE",
    "sibsp": "INT",
    "parch": "INT",
    "ticket": "VARCHAR",
    "fare": "DOUBLE",
    "cabin": "VARCHAR",
    "embarked": "VARCHAR",
}
_RECORDS = parse_csv_sql("passenger_files", "decode(content)")
_DECIMAL_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)"
_FLOAT_PATTERN = rf"{_DECIMAL_PATTERN}([eE][+-]?\d+)?"


def _cast_field(field: str, sql_type: str) -> str:
    if sql_type == "DOUBLE":
        double_expr = (
            f"TRY_CAST(regexp_extract({field}, '^{_FLOAT_PATTERN}$') AS DOUBLE)"
        )
        return f"if(isfinite({double_expr}), {double_expr}, NULL)"
    return field if sql_type == "VARCHAR" else parse_integer_sql(field, sql_type)


_TYPED_FIELDS = [
    f"{_cast_field(f'fields[{position}]', sql_type)} AS {name}"
    for position, (name, sql_type) in enumerate(_COLUMNS.items(), start=1)
]
PARSED_PASSENGERS = f"(SELECT {', '.join(_TYPED_FIELDS)} FROM ({_RECORDS}))"


def clean_manifest_sql(manifest: str) -> str:
    """Build SQL that imputes age and embarkation port, and drops identifying columns and incomplete rows."""
    return f"""
        WITH known AS (
            SELECT survived, pclass, sex, if(isnan(age), NULL, age) AS age, sibsp, parch,
                   if(isnan(fare), NULL, fare) AS fare, embarked
            FROM {manifest}),
        filled AS (
            SELECT * REPLACE (
                coalesce(age, (SELECT median(age) FROM known)) AS age,
                coalesce(embarked, (SELECT embarked FROM known WHERE embarked IS NOT NULL
                                    GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)) AS embarked)
            FROM known)
        SELECT * FROM filled WHERE COLUMNS(*) IS NOT NULL"""


def class_sex_report_sql(manifest: str) -> str:
    """Build SQL for the passenger count, mean age and survivor count by class and sex."""
    return f"""
        SELECT pclass, sex, count(*) AS passengers, avg(age) AS avg_age, sum(survived)::BIGINT AS survivors
        FROM ({clean_manifest_sql(manifest)}) GROUP BY ALL"""


def statistics_sql(expr: str, table: str) -> str:
    """Build SQL for an expression's descriptive statistics. Mean-centring keeps stddev precise for large ids."""
    double_expr = f"({expr})::DOUBLE"
    return f"""
        avg({expr}) AS mean, stddev_samp({double_expr} - (SELECT avg({expr}) FROM {table})) AS stddev,
        min({double_expr}) AS min_value, quantile_cont({double_expr}, 0.25) AS q1, quantile_cont({double_expr}, 0.5) AS median,
        quantile_cont({double_expr}, 0.75) AS q3, max({double_expr}) AS max_value"""


def _column_profile_sql(name: str, sql_type: str) -> str:
    double_expr = (
        "NULL::DOUBLE"
        if sql_type == "VARCHAR"
        else f"if(isnan({name}::DOUBLE), NULL, {name}::DOUBLE)"
    )
    null_count = f"count(*) - count({name if sql_type == 'VARCHAR' else double_expr})"
    return f"""
        SELECT '{name}' AS column_name, count(*) AS row_count, {null_count} AS null_count,
               100 * ({null_count}) / nullif(count(*), 0) AS null_pct, {statistics_sql(double_expr, "passenger_manifest")}
        FROM passenger_manifest"""


PASSENGER_INGEST = rf"""
    WITH records AS MATERIALIZED ({_RECORDS}),
    cells AS (SELECT unnest(fields) AS cell, unnest(range(1, len(fields) + 1)) AS position FROM records),
    named AS (SELECT unnest({list(_COLUMNS)}) AS column_name, unnest(range(1, 13))::INT AS position),
    judged AS (
        SELECT column_name, named.position,
               CASE WHEN bool_and(regexp_full_match(cell, '[+-]?\d+')) THEN 'integer'
                    WHEN bool_and(regexp_full_match(cell, '{_DECIMAL_PATTERN}')) THEN 'float' ELSE 'text' END AS inferred_type,
               (SELECT count(*) FROM records) AS row_count, count(cell) AS filled, sum(length(cell)) AS chars
        FROM named LEFT JOIN cells USING (position) GROUP BY 1, 2)
    SELECT * EXCLUDE (filled, chars), row_count - filled AS null_count,
           if(inferred_type = 'text', coalesce(chars, 0), NULL)::BIGINT AS total_chars
    FROM judged"""

PASSENGER_PROFILE = " UNION ALL ".join(
    _column_profile_sql(name, sql_type) for name, sql_type in _COLUMNS.items()
)
PASSENGER_CLEAN = clean_manifest_sql("passenger_manifest")
CLASS_SEX_REPORT = class_sex_report_sql("passenger_manifest")

PASSENGER_FEATURES = f"""
    SELECT *,
           CASE WHEN age <= 0 THEN NULL WHEN age <= 18 THEN 'Crianca' WHEN age <= 35 THEN 'Jovem'
                WHEN age <= 60 THEN 'Adulto' WHEN age <= 100 THEN 'Idoso' END AS age_band,
           CASE WHEN fare <= 0 THEN NULL WHEN fare <= 10 THEN 'Baixa' WHEN fare <= 30 THEN 'Media'
                WHEN fare <= 100 THEN 'Alta' WHEN fare <= 1000 THEN 'Premium' END AS fare_band,
           sibsp::BIGINT + parch + 1 AS family_size, (sibsp::BIGINT + parch = 0)::INT AS is_alone
    FROM ({PASSENGER_CLEAN})"""

SURVIVAL_SUMMARY = f"""
    SELECT unnest(['Taxa_Geral', 'Sobreviventes', 'Nao_Sobreviventes']) AS metric,
           unnest([rate, survivors, passengers - survivors])::DOUBLE AS value
    FROM (SELECT 100 * avg(survived) AS rate, coalesce(sum(survived), 0) AS survivors, count(*) AS passengers
          FROM ({PASSENGER_CLEAN}))"""

SURVIVAL_RATES = f"""
    SELECT dimension, group_value, 100 * avg(survived) AS rate_pct, count(*) AS passengers
    FROM (SELECT survived, unnest(['pclass', 'sex', 'age_band']) AS dimension,
                 unnest([pclass::VARCHAR, sex, age_band]) AS group_value
          FROM ({PASSENGER_FEATURES}))
    WHERE group_value IS NOT NULL GROUP BY ALL"""

CLASS_SEX_SUMMARY = f"""
    SELECT pclass, sex, avg(survived) AS survival_rate, count(*) AS passengers,
           avg(age) AS avg_age, avg(fare) AS avg_fare
    FROM ({PASSENGER_CLEAN}) GROUP BY ALL"""

PORT_SUMMARY = f"""
    SELECT embarked, avg(survived) AS survival_rate, count(*) AS passengers, avg(fare) AS avg_fare
    FROM ({PASSENGER_CLEAN}) GROUP BY ALL"""

DECLARED_TABLES = {
    "passenger_features": PASSENGER_FEATURES,
    "survival_summary": SURVIVAL_SUMMARY,
    "class_sex_summary": CLASS_SEX_SUMMARY,
}

PASSENGER_LOAD_CHECK = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, {column_count} AS column_count, count(*) AS expected_rows,
               count(*) AS loaded_rows, true AS ok
        FROM ({query})"""
    for (name, query), column_count in zip(
        DECLARED_TABLES.items(), (12, 2, 6), strict=True
    )
)
