"""DuckDB reference queries that validate the house profiling and feature Spark jobs."""

from __future__ import annotations

from tabwright.plans.houses.schema import (
    AMENITY_COLUMNS,
    CATEGORICAL_COLUMNS,
    GRADE_COLUMNS,
    NUMERIC_COLUMNS,
)

_SALE_VALUES_CTE = f"""
sale_values AS (
    SELECT * FROM (
        SELECT id, COLUMNS({[*NUMERIC_COLUMNS, "mssubclass", "saleprice"]})::double FROM house_train)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE id)))
)"""

_HOUSES_CTE = """
houses AS (
    SELECT 'train' AS subset, * FROM house_train WHERE grlivarea < 4000
    UNION ALL BY NAME SELECT 'test' AS subset, * FROM house_test
)"""

_SKEWNESS = (
    "if(min(value) < max(value), avg(centred ** 3) / avg(centred ** 2) ** 1.5, NULL)"
)


def _encode_grade(grade: str) -> str:
    levels = (
        ["Fa", "TA", "Gd", "Ex"]
        if grade == "exterqual"
        else ["Po", "Fa", "TA", "Gd", "Ex"]
    )
    return f"coalesce(list_position({levels}, {grade}), 0)"


def _one_hot_encode(category: str) -> str:
    return f"""list_transform(
        {category}_levels,
        lambda level: (level IS NOT DISTINCT FROM {category}::varchar)::double)"""


def _category_levels(category: str) -> str:
    text = f"{category}::varchar"
    return f"list(DISTINCT {text} ORDER BY {text}) FILTER ({text} <> 'NA') AS {category}_levels"


NUMERIC_SUMMARY = f"""
WITH {_SALE_VALUES_CTE}
SELECT column_name, count(value) AS non_null, avg(value) AS mean, stddev_samp(value) AS deviation,
       min(value) AS minimum, quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50,
       quantile_cont(value, 0.75) AS q75, max(value) AS maximum, {_SKEWNESS} AS skew
FROM (SELECT *, value - avg(value) OVER (PARTITION BY column_name) AS centred FROM sale_values)
GROUP BY column_name"""

CORRELATIONS = f"""
WITH {_SALE_VALUES_CTE},
paired AS (
    SELECT a.column_name AS target, b.column_name AS feature, count(a.value + b.value) AS pairs,
           nullif(corr(a.value, b.value), 'NaN') AS correlation
    FROM sale_values a JOIN sale_values b ON a.id = b.id AND a.column_name <> b.column_name
    GROUP BY ALL
)
SELECT *, row_number() OVER (
    PARTITION BY target ORDER BY round(abs(correlation), 12) DESC NULLS LAST, feature)::int AS place
FROM paired"""

DESKEWED_NUMBERS = f"""
WITH {_HOUSES_CTE},
cells AS (
    SELECT * FROM (SELECT subset, id, COLUMNS({list(NUMERIC_COLUMNS)})::double FROM houses)
    UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (subset, id))))
), skews AS (
    SELECT feature, {_SKEWNESS} AS skew
    FROM (SELECT *, value - avg(value) OVER (PARTITION BY feature) AS centred
          FROM cells WHERE subset = 'train')
    GROUP BY feature
)
SELECT subset, id, feature,
       coalesce(skew > 0.75 AND min(value) OVER (PARTITION BY feature) > -1, false) AS logged,
       if(logged, ln(1 + value), value) AS amount
FROM cells JOIN skews USING (feature)"""

FEATURE_MATRIX = f"""
WITH {_HOUSES_CTE}, levels AS (SELECT {", ".join(map(_category_levels, CATEGORICAL_COLUMNS))} FROM houses)
SELECT subset, id, ln(1 + saleprice) AS log_price,
       ([{", ".join(f"coalesce({name}, avg({name}) OVER (), 0)" for name in NUMERIC_COLUMNS)}]
        || [{", ".join(map(_encode_grade, GRADE_COLUMNS))}]
        || {" || ".join(map(_one_hot_encode, CATEGORICAL_COLUMNS))}
        || [if(centralair = 'Y', 1, 0), {", ".join(f"if({name} <> 'NA', 1, 0)" for name in AMENITY_COLUMNS)}]
       )::double[] AS features
FROM houses, levels"""

STANDARD_SCALED = f"""
WITH cells AS (
    SELECT subset, id, unnest(features) AS value, generate_subscripts(features, 1) AS position
    FROM ({FEATURE_MATRIX})
), stats AS (
    SELECT position, avg(value) AS mean, if(min(value) < max(value), stddev_pop(value), 1) AS scale
    FROM cells WHERE subset = 'train' GROUP BY position
)
SELECT subset, id, list((value - mean) / scale ORDER BY position) AS scaled
FROM cells JOIN stats USING (position) GROUP BY subset, id"""
