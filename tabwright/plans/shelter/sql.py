"""The shelter features and neighbour vote in DuckDB SQL, as an independent check of the jobs."""

from __future__ import annotations

from tabwright.plans.shelter.features import BREED_KEYWORDS, COLOR_KEYWORDS, FEATURES
from tabwright.plans.shelter.schema import OUTCOMES

_ANIMALS_CTE = """
animals AS (
    SELECT 'train' AS subset, * FROM shelter_train
    UNION ALL BY NAME SELECT 'test' AS subset, * FROM shelter_test
)"""


def _tokenize(text: str) -> str:
    return (
        rf"regexp_extract_all(lower(coalesce({text}, '')), '[\p{{L}}\p{{N}}_]{{2,}}')"
    )


def _label_encode(column: str) -> str:
    levels = f"(SELECT list(DISTINCT {column} ORDER BY {column}) FROM words WHERE subset = 'train')"
    return f"coalesce(list_position({levels}, {column}), 0) - 1 AS {column}"


def _keyword_counts(text: str, keywords: list[str]) -> str:
    matching = f"list_filter({_tokenize(text)}, lambda token: token = keyword)"
    return f"list_transform({keywords}, lambda keyword: len({matching})::int)"


ANIMAL_FEATURES = rf"""
WITH {_ANIMALS_CTE},
words AS (
    SELECT *, coalesce(animaltype, '') AS animal,
           CASE WHEN sexuponoutcome LIKE '%Male%' THEN 'Male'
                WHEN sexuponoutcome LIKE '%Female%' THEN 'Female' ELSE 'Unknown' END AS sex,
           CASE WHEN sexuponoutcome LIKE '%Intact%' THEN 'Intact'
                WHEN regexp_matches(sexuponoutcome, 'Neutered|Spayed') THEN 'NonIntact'
                ELSE 'Unknown' END AS intact,
           if(regexp_full_match(ageuponoutcome, '[0-9]+ [\p{{L}}\p{{N}}_]+'), ageuponoutcome, '1')
               AS age,
           if(length(datetime) = 19, try_strptime(datetime, '%Y-%m-%d %H:%M:%S'), NULL) AS moment
    FROM animals
)
SELECT subset, row_pos, {_label_encode("animal")},
       split_part(age, ' ', 1)::double
           * CASE WHEN age LIKE '%day%' THEN 1 WHEN age LIKE '%week%' THEN 7
                  WHEN age LIKE '%month%' THEN 30 WHEN age LIKE '%year%' THEN 365 ELSE 1 END
           AS age_days,
       {_label_encode("intact")}, if(name <> '', 1, 0) AS has_name, {_label_encode("sex")},
       if(breed LIKE '%Mix%', 1, 0) AS mixed, coalesce(month(moment), -1)::int AS month,
       coalesce(isodow(moment) - 1, -1)::int AS weekday, coalesce(hour(moment), -1)::int AS hour
FROM words"""

STRATIFIED_SPLIT = """
WITH drawn AS (
    SELECT row_pos, outcometype, md5('0:' || row_pos) AS draw,
           row_number() OVER (PARTITION BY outcometype ORDER BY draw)
               <= 3 * count(*) OVER (PARTITION BY outcometype) // 10 AS held_out
    FROM shelter_train
)
SELECT row_pos, outcometype, held_out,
       if(held_out, NULL, ntile(6) OVER (PARTITION BY outcometype, held_out ORDER BY draw) - 1)::int
           AS fold
FROM drawn"""

OUTCOME_CROSSTABS = f"""
WITH cells AS (
    SELECT * FROM (
        SELECT outcometype, coalesce(COLUMNS(['animaltype', 'sexuponoutcome']), ''),
               COLUMNS(['intact', 'has_name', 'mixed', 'month', 'weekday', 'hour'])::varchar
        FROM shelter_train JOIN ({ANIMAL_FEATURES}) USING (row_pos) WHERE subset = 'train')
    UNPIVOT (feature_value FOR feature IN (COLUMNS(* EXCLUDE outcometype)))
)
SELECT feature, feature_value, outcomes.outcometype,
       count_if(cells.outcometype = outcomes.outcometype)::bigint AS animals
FROM cells, (SELECT DISTINCT outcometype FROM shelter_train) outcomes GROUP BY ALL"""

TOKEN_COUNTS = f"""
WITH {_ANIMALS_CTE},
tokens AS (
    SELECT subset, row_pos, field_name, unnest({_tokenize("text")}) AS token
    FROM animals UNPIVOT (text FOR field_name IN (breed, color))
), vocabulary AS (
    SELECT *, (row_number() OVER (PARTITION BY field_name ORDER BY token) - 1)::int AS token_index
    FROM (SELECT DISTINCT field_name, token FROM tokens WHERE subset = 'train')
)
SELECT subset, row_pos, field_name, token, token_index, count(*)::int AS occurrences
FROM tokens JOIN vocabulary USING (field_name, token) GROUP BY ALL"""

KEYWORD_COUNTS = f"""
WITH {_ANIMALS_CTE}
SELECT subset, row_pos, {_keyword_counts("breed", BREED_KEYWORDS)} AS breed_counts,
       {_keyword_counts("color", COLOR_KEYWORDS)} AS color_counts,
       len({_tokenize("color")})::int AS color_words
FROM animals"""

_OUTCOME_SHARES = ", ".join(
    f"sum(if(outcometype = '{name}', weight, 0)) / sum(weight) AS {name.lower()}"
    for name in OUTCOMES
)

NEIGHBOR_OUTCOMES = f"""
WITH examples AS (
    SELECT * FROM ({ANIMAL_FEATURES}) JOIN ({STRATIFIED_SPLIT}) USING (row_pos)
    WHERE subset = 'train'
), pairs AS (
    SELECT a.row_pos, b.row_pos AS neighbor, b.outcometype,
           sqrt({" + ".join(f"(a.{name} - b.{name}) ** 2" for name in FEATURES)}) AS distance
    FROM examples a, examples b WHERE a.held_out AND NOT b.held_out
    QUALIFY row_number() OVER (PARTITION BY a.row_pos ORDER BY distance, neighbor) <= 30
), votes AS (
    SELECT *, if(min(distance) OVER (PARTITION BY row_pos) = 0, (distance = 0)::int, 1 / distance)
                  AS weight
    FROM pairs
)
SELECT row_pos, {_OUTCOME_SHARES} FROM votes GROUP BY row_pos"""

PREDICTION_METRICS = f"""
WITH marked AS (
    SELECT outcometype, [{", ".join(name.lower() for name in OUTCOMES)}] AS shares,
           list_transform(shares, lambda share: round(share, 9)) AS rounded,
           list_position({list(OUTCOMES)}, outcometype) AS truth,
           list_position(rounded, list_max(rounded)) = truth AS hit
    FROM ({NEIGHBOR_OUTCOMES}) JOIN shelter_train USING (row_pos)
)
SELECT coalesce(marked.outcometype, 'all') AS outcometype, count(*) AS animals,
       count_if(hit)::bigint AS correct, avg(hit::int) AS accuracy,
       avg(-ln(greatest(shares[truth], 1e-15))) AS log_loss
FROM marked GROUP BY ROLLUP (marked.outcometype)"""
