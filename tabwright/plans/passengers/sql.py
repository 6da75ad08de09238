"""DuckDB reference queries that validate the passenger feature Spark jobs."""

from __future__ import annotations

_PASSENGERS_CTE = """
passengers AS (
    SELECT 'train' AS subset, * FROM passenger_train
    UNION ALL BY NAME SELECT 'test' AS subset, * FROM passenger_test
)"""

PASSENGER_FEATURES = f"""
WITH {_PASSENGERS_CTE},
ports AS (
    SELECT subset, embarked, count(*) AS n FROM passengers WHERE embarked IS NOT NULL GROUP BY ALL
),
usual AS (SELECT subset, first(embarked ORDER BY n DESC, embarked) AS port FROM ports GROUP BY ALL)
SELECT subset, passengerid, pclass, coalesce(age, median(age) OVER (PARTITION BY subset), 0) AS age,
       sibsp, parch, coalesce(fare, median(fare) OVER (PARTITION BY subset, pclass), 0) AS fare,
       coalesce(list_position(
           (SELECT list(embarked ORDER BY embarked) FROM ports WHERE subset = 'train'),
           coalesce(embarked, usual.port)), 0) - 1 AS port,
       if(sex = 'female', 1, 0) AS gender,
       CASE WHEN name LIKE '%Mr%' THEN 1 WHEN name LIKE '%Miss%' THEN 3 ELSE 0 END AS title
FROM passengers LEFT JOIN usual USING (subset)"""

POLYNOMIAL_FEATURES = f"""
SELECT subset, passengerid,
       [1::double] || x || flatten(
           list_transform(x, lambda a, i: list_transform(x[i:], lambda b: a * b))) AS expanded
FROM (SELECT *, [pclass, age, sibsp, parch, fare, port, gender, title] AS x
      FROM ({PASSENGER_FEATURES}))"""

FAMILY_AND_DECK = """
WITH decks AS (SELECT *, if(cabin <> '', left(cabin, 1), '0') AS deck FROM passenger_train),
coded AS (
    SELECT *, list_position(
        (SELECT list(DISTINCT deck ORDER BY deck) FROM decks WHERE deck <> '0'), deck) AS code
    FROM decks
)
SELECT passengerid, sibsp + parch AS family_size,
       coalesce(age, median(age) OVER (), 0) * pclass AS age_class, parch * parch AS parch_squared,
       if(sex = 'female', parch, 0) AS mother, deck, coalesce(code, 0) AS deck_code,
       coalesce(code, median(code) OVER (PARTITION BY pclass)) AS deck_filled
FROM coded"""

NAME_TFIDF = rf"""
WITH {_PASSENGERS_CTE},
names AS (
    SELECT *, regexp_extract_all(lower(name), '[\p{{L}}\p{{N}}_]{{2,}}') AS words FROM passengers
), counts AS (
    SELECT subset, passengerid, term, count(*) AS tf
    FROM names,
         unnest(words || list_transform(words[2:], lambda word, i: words[i] || ' ' || word)) t(term)
    GROUP BY ALL
), vocabulary AS (
    SELECT term, count(*) AS df FROM counts WHERE subset = 'train' GROUP BY term HAVING df >= 2
), raw AS (
    SELECT *, (1 + ln(tf)) * (1 + ln((1 + (SELECT count(*) FROM passenger_train)) / (1 + df))) AS w
    FROM counts JOIN vocabulary USING (term)
)
SELECT subset, passengerid, term,
       w / sqrt(sum(w * w) OVER (PARTITION BY subset, passengerid)) AS weight
FROM raw"""
