"""DuckDB SQL reference queries for the bank reports, used to cross-check the Spark jobs."""

from __future__ import annotations

from tabwright.plans.bank.schema import (
    CORE_TARGETS,
    CUSTOMER_COLUMNS,
    PRODUCTS,
    WIDE_TARGETS,
)

_SNAPSHOTS_CTE = "snapshots AS (SELECT DISTINCT * FROM bank_snapshots)"

# One row per customer, month and product.
_FLAGS_CTE = f"""
{_SNAPSHOTS_CTE},
flags AS (
    SELECT ncodpers, fecha_dato, cod_prov, year(fecha_dato) * 12 + month(fecha_dato) AS month,
           unnest({list(PRODUCTS)}) AS product,
           unnest(range({len(PRODUCTS)})) AS position,
           coalesce(unnest([{", ".join(PRODUCTS)}]) = 1, false)::int AS held
    FROM snapshots
),
changes AS (
    SELECT now.*, coalesce(last.held, 0) AS held_before,
           greatest(now.held - coalesce(last.held, 0), 0) AS added
    FROM flags now
    LEFT JOIN flags last
        ON (last.ncodpers, last.position, last.month + 1) = (now.ncodpers, now.position, now.month)
    WHERE now.fecha_dato > (SELECT min(fecha_dato) FROM snapshots)
),
holdings AS (
    SELECT ncodpers, fecha_dato, month, list(held ORDER BY position) AS held FROM flags GROUP BY ALL
)"""

_EMPTY_HOLDINGS = f"list_resize([]::int[], {len(PRODUCTS)}, 0)"


def _parse_number(column: str, pattern: str = "[+-]?[0-9]+") -> str:
    return f"if(regexp_full_match(trim({column}), '{pattern}'), trim({column}), NULL)::double"


_INCOME = _parse_number("renta", r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)")

_AGE_BAND = """
CASE WHEN age IS NULL THEN 'NA' WHEN age < 18 THEN '<18' WHEN age < 25 THEN '18-25'
     WHEN age < 35 THEN '25-35' WHEN age < 45 THEN '35-45' WHEN age < 55 THEN '45-55'
     WHEN age < 65 THEN '55-65' ELSE '>65' END"""


def _clean_profiles_query(table: str) -> str:
    """Build the query for cleaned profiles, with income before and after imputation."""
    return f"""
WITH parsed AS (
    SELECT ncodpers, fecha_dato, year(fecha_dato) * 12 + month(fecha_dato) AS month,
           if(ind_empleado IN ('N', 'S'), 0, 1) AS employee, if(sexo = 'H', 0, 1) AS sex,
           {_parse_number("age")} AS age, {_parse_number("antiguedad")} AS seniority,
           if(indfall = 'S', 1, 0) AS deceased, coalesce(ind_actividad_cliente, 0) AS active,
           {_INCOME} AS known_income, coalesce(left(segmento, 2), '02') AS segment,
           coalesce(tiprel_1mes, 'I') AS relation
    FROM (SELECT DISTINCT * FROM {table})
), unsigned AS (
    SELECT * REPLACE (
        if(seniority < 0, max(seniority) OVER (PARTITION BY fecha_dato), seniority) AS seniority)
    FROM parsed
), filled AS (
    SELECT * REPLACE (coalesce(age, median(age) OVER month) AS age,
                      coalesce(seniority, median(seniority) OVER month) AS seniority)
    FROM unsigned WINDOW month AS (PARTITION BY fecha_dato)
), banded AS (SELECT *, {_AGE_BAND} AS age_band FROM filled)
SELECT * REPLACE (coalesce(age, 0) AS age, coalesce(seniority, 0) AS seniority),
       coalesce(known_income, median(known_income) OVER peers) AS filled_income,
       coalesce(filled_income, 0) AS income
FROM banded WINDOW peers AS (PARTITION BY fecha_dato, age_band, segment)"""


_PROFILES_CTE = f"profiles AS ({_clean_profiles_query('bank_snapshots')})"


def _levels_cte(months: str, relation_filter: str = "true") -> str:
    return f"""
levels AS (
    SELECT list(DISTINCT relation ORDER BY relation) FILTER ({relation_filter}) AS relations,
           list(DISTINCT segment ORDER BY segment) AS segments
    FROM profiles WHERE fecha_dato IN ({months})
)"""


def _lag_joins(num_lags: int) -> str:
    return " ".join(
        f"LEFT JOIN holdings h{k} ON (h{k}.ncodpers, h{k}.month + {k}) = (p.ncodpers, p.month)"
        for k in range(1, num_lags + 1)
    )


def _feature_vector(num_lags: int) -> str:
    lags = " || ".join(
        f"coalesce(h{k}.held, {_EMPTY_HOLDINGS})" for k in range(1, num_lags + 1)
    )
    return f"""
    ([employee, sex, age, seniority, deceased, active, income]
     || list_transform(relations, lambda level: (level = relation)::double)
     || list_transform(segments, lambda level: (level = segment)::double)
     || {lags})::double[]"""


def _average_precision(predicted: str) -> str:
    hits = f"""list_filter(range(1, least(len({predicted}), 7) + 1), lambda i:
        list_contains(actual, {predicted}[i]) AND list_position({predicted}, {predicted}[i]) = i)"""
    return f"""coalesce(
        list_sum(list_transform({hits}, lambda place, n: n / place)) / least(len(actual), 7), 0)"""


ADDED_PRODUCTS = f"""
WITH {_FLAGS_CTE}
SELECT ncodpers, fecha_dato,
       coalesce(list(product ORDER BY position) FILTER (changes.added = 1), []) AS added,
       sum(changes.added)::int AS added_count
FROM changes GROUP BY ncodpers, fecha_dato"""

ADDITIONS_BY_MONTH = f"""
WITH {_FLAGS_CTE}
SELECT fecha_dato, product, sum(added)::bigint AS additions,
       (sum(sum(added)) OVER (PARTITION BY fecha_dato ORDER BY position) - sum(added))::bigint
           AS stacked_below
FROM changes GROUP BY fecha_dato, product, position"""

LAGGED_HOLDINGS = f"""
WITH {_FLAGS_CTE}
SELECT p.ncodpers, p.fecha_dato,
       {", ".join(f"coalesce(h{k}.held, {_EMPTY_HOLDINGS}) AS lag{k}" for k in range(1, 6))}
FROM holdings p {_lag_joins(5)}"""

RETAINED_CUSTOMERS = """
WITH visits AS (SELECT DISTINCT ncodpers, fecha_dato FROM bank_snapshots),
sizes AS (SELECT fecha_dato, count(*) AS customers FROM visits GROUP BY ALL)
SELECT now.fecha_dato, count(*) AS customers,
       coalesce(any_value(sizes.customers), 0) AS previous_customers,
       count(last.ncodpers) AS retained
FROM visits now
LEFT JOIN visits last
    ON last.ncodpers = now.ncodpers AND date_diff('month', last.fecha_dato, now.fecha_dato) = 1
LEFT JOIN sizes ON date_diff('month', sizes.fecha_dato, now.fecha_dato) = 1
WHERE now.fecha_dato > (SELECT min(fecha_dato) FROM visits)
GROUP BY now.fecha_dato"""

PRODUCT_POPULARITY = f"""
WITH {_FLAGS_CTE},
targets AS (
    SELECT *, list_position({list(CORE_TARGETS)}, product) AS target_no
    FROM changes WHERE fecha_dato = '2015-06-28' AND target_no IS NOT NULL
)
SELECT product, sum(added)::bigint AS additions,
       row_number() OVER (ORDER BY sum(added) DESC, target_no)::int AS place,
       avg(added) AS prevalence,
       sum(added) / (SELECT nullif(count(DISTINCT ncodpers), 0) FROM targets WHERE added = 1)
           AS adder_share,
       (SELECT avg(added) FROM targets) AS overall_prevalence
FROM targets GROUP BY product, target_no"""

TOP_PRODUCTS_BY_PROVINCE = f"""
WITH {_FLAGS_CTE},
counts AS (
    SELECT coalesce(cod_prov, 99) AS province, product, position, count(*) AS additions
    FROM changes WHERE added = 1 GROUP BY ALL
)
SELECT province,
       row_number() OVER (PARTITION BY province ORDER BY additions DESC, position DESC)::int
           AS place,
       product, additions
FROM counts QUALIFY place <= 7"""

REPEAT_OFFER_PRECISION = f"""
WITH {_FLAGS_CTE},
lists AS (
    SELECT ncodpers,
           coalesce(list(product ORDER BY position)
               FILTER (added = 1 AND fecha_dato = '2016-05-28'), []) AS actual,
           coalesce(list(product ORDER BY fecha_dato DESC, position)
               FILTER (added = 1 AND fecha_dato < '2016-05-28'), [])[:7] AS predicted
    FROM changes GROUP BY ncodpers HAVING bool_or(fecha_dato = '2016-05-28')
)
SELECT *, {_average_precision("predicted")} AS average_precision FROM lists"""

POPULARITY_BACKTEST = f"""
WITH {_FLAGS_CTE},
popularity AS (SELECT month + 1 AS month, product, sum(added) AS score FROM changes GROUP BY ALL),
lists AS (
    SELECT fecha_dato, list(product) FILTER (added = 1) AS actual,
           list(product ORDER BY score DESC, position DESC) AS ranking,
           list(product ORDER BY score DESC, position DESC) FILTER (held_before = 0) AS unheld
    FROM changes LEFT JOIN popularity USING (month, product)
    WHERE fecha_dato > (SELECT min(fecha_dato) FROM changes)
    GROUP BY fecha_dato, ncodpers
)
SELECT fecha_dato, count(*) AS customers, avg({_average_precision("ranking")}) AS map7,
       avg({_average_precision("unheld")}) AS map7_unheld
FROM lists GROUP BY fecha_dato"""

CUSTOMER_FEATURES = f"""
WITH {_PROFILES_CTE}
SELECT ncodpers, fecha_dato, employee, sex, age, seniority, deceased, active, income,
       age_band, segment, relation
FROM profiles"""

SCORING_MATRIX = f"""
WITH {_FLAGS_CTE}, {_PROFILES_CTE}, {_levels_cte("'2015-06-28'")}
SELECT p.ncodpers, {_feature_vector(5)} AS features
FROM levels, ({_clean_profiles_query("bank_scoring")}) p {_lag_joins(5)}"""

MULTI_MONTH_TRAINING_SET = f"""
WITH {_FLAGS_CTE}, {_PROFILES_CTE}, {_levels_cte("'2015-05-28', '2015-06-28'", "relation <> 'R'")},
labels AS (
    SELECT ncodpers, fecha_dato,
           list(added ORDER BY list_position({list(WIDE_TARGETS)}, product)) AS targets
    FROM changes
    WHERE fecha_dato IN ('2015-05-28', '2015-06-28') AND product IN {WIDE_TARGETS}
    GROUP BY ALL HAVING max(added) = 1
)
SELECT p.ncodpers, p.fecha_dato, {_feature_vector(1)} AS features, targets
FROM levels, profiles p JOIN labels USING (ncodpers, fecha_dato) {_lag_joins(1)}"""

HOLDOUT_SPLIT = """
WITH draws AS (
    SELECT DISTINCT ncodpers, md5('0:' || ncodpers) AS draw, draw[:8] < '33333333' AS held_out
    FROM bank_snapshots WHERE fecha_dato = '2015-06-28'
), ranked AS (SELECT *, row_number() OVER (PARTITION BY held_out ORDER BY draw) AS n FROM draws)
SELECT ncodpers, held_out, if(n <= if(held_out, 20000, 100000), n, NULL)::int AS sample_rank
FROM ranked"""


def _naive_bayes_cte(extra_examples: str) -> str:
    """Build CTEs for the naive Bayes ``scores`` of holdout customers and ``extra_examples``."""
    return f"""
{_FLAGS_CTE}, {_PROFILES_CTE}, {_levels_cte("'2015-06-28'")},
examples AS (
    SELECT if(md5('0:' || p.ncodpers)[:8] < '33333333', 'validation', 'train') AS subset,
           p.ncodpers, {_feature_vector(1)} AS features
    FROM levels, profiles p {_lag_joins(1)} WHERE p.fecha_dato = '2015-06-28'
    {extra_examples}
), bits AS (
    SELECT subset, ncodpers, unnest(features) > 0 AS is_set,
           generate_subscripts(features, 1) AS feature
    FROM examples
), labels AS (
    SELECT ncodpers, product, added FROM changes
    WHERE fecha_dato = '2015-06-28' AND product IN {WIDE_TARGETS}
), model AS (
    SELECT product, added, feature, count(*) AS members,
           (count_if(is_set) + 1) / (count(*) + 2) AS chance
    FROM bits JOIN labels USING (ncodpers) WHERE subset = 'train' GROUP BY ALL
), joint AS (
    SELECT subset, ncodpers, product, added,
           ln(max(members)) + sum(ln(if(is_set, chance, 1 - chance))) AS evidence
    FROM bits JOIN model USING (feature) WHERE subset <> 'train' GROUP BY ALL
), scores AS (
    SELECT subset, ncodpers, product, sum(added * exp(evidence)) / sum(exp(evidence)) AS probability
    FROM joint GROUP BY ALL
)"""


NAIVE_BAYES_SCORES = f"""
WITH {_naive_bayes_cte("")}
SELECT ncodpers, product, probability, added FROM scores JOIN labels USING (ncodpers, product)"""

_SCORING_EXAMPLES = f"""
UNION ALL SELECT 'test', p.ncodpers, {_feature_vector(1)}
FROM levels, ({_clean_profiles_query("bank_scoring")}) p {_lag_joins(1)}"""

NAIVE_BAYES_RECOMMENDATIONS = f"""
WITH {_naive_bayes_cte(_SCORING_EXAMPLES)}
SELECT subset, ncodpers,
       array_to_string(list(product ORDER BY printf('%.8e', probability)::double DESC,
           list_position({list(WIDE_TARGETS)}, product) DESC)[:7], ' ') AS added_products
FROM scores GROUP BY subset, ncodpers"""

PRODUCT_AUC = f"""
WITH rounded AS (SELECT product, added, round(probability, 10) AS p FROM ({NAIVE_BAYES_SCORES})),
areas AS (
    SELECT product, avg((sign(yes.p - no.p) + 1) / 2) AS auc,
           avg(((yes.p > 0.5)::int - (no.p > 0.5)::int + 1) / 2) AS auc_of_labels
    FROM rounded yes JOIN rounded no USING (product)
    WHERE yes.added = 1 AND no.added = 0 GROUP BY product
)
SELECT product, sum(added)::bigint AS positives, sum(1 - added)::bigint AS negatives,
       auc, auc_of_labels
FROM rounded LEFT JOIN areas USING (product) GROUP BY ALL"""

CUSTOMER_PROFILE = f"""
WITH {_SNAPSHOTS_CTE},
counts AS (
    SELECT column_name, value, count(*) AS n
    FROM (SELECT COLUMNS({list(CUSTOMER_COLUMNS)})::varchar
          FROM snapshots WHERE fecha_dato = '2016-05-28')
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    GROUP BY ALL
)
SELECT column_name, sum(n)::bigint AS row_count,
       coalesce(sum(n) FILTER (value IS NOT NULL), 0)::bigint AS non_null,
       count(value) AS distinct_values,
       first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value,
       coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count
FROM counts GROUP BY column_name"""

VALUE_COUNTS = f"""
WITH {_SNAPSHOTS_CTE},
latest AS (
    SELECT * REPLACE ({_parse_number("age")} AS age) FROM snapshots WHERE fecha_dato = '2016-05-28'
), fields AS (
    SELECT ind_empleado, ind_nuevo, indrel_1mes, tiprel_1mes, sexo, segmento, indfall,
           ind_actividad_cliente::varchar AS ind_actividad_cliente, cod_prov::varchar AS cod_prov,
           {_AGE_BAND} AS age_band
    FROM latest
)
SELECT field_name, field_value, count(*) AS customers
FROM fields UNPIVOT INCLUDE NULLS (field_value FOR field_name IN (COLUMNS(*))) GROUP BY ALL"""

INCOME_MEDIANS = f"""
WITH {_PROFILES_CTE}
SELECT fecha_dato, age_band, segment, count(*) AS customers, count(known_income) AS known,
       median(known_income) AS median_income
FROM profiles GROUP BY ALL"""

INCOME_HISTOGRAM = f"""
WITH {_PROFILES_CTE},
incomes AS (
    SELECT * FROM (
        SELECT unnest(['known', 'filled']) AS stage, unnest([known_income, filled_income]) AS amount
        FROM profiles WHERE fecha_dato = '2016-05-28')
    WHERE amount < 500000
), spans AS (
    SELECT stage, if(min(amount) = max(amount), 0.5, 0) AS margin,
           min(amount) - margin AS low, max(amount) + margin AS high
    FROM incomes GROUP BY stage
), bins AS (
    SELECT stage, n::int AS bin_no, low + (n - 1) * ((high - low) / 20) AS lower_edge,
           low + n * ((high - low) / 20) AS upper_edge
    FROM spans, range(1, 21) numbers(n)
)
SELECT bins.*, count(amount) AS customers
FROM bins LEFT JOIN incomes
    ON incomes.stage = bins.stage AND amount >= lower_edge AND (amount < upper_edge OR bin_no = 20)
GROUP BY ALL"""
