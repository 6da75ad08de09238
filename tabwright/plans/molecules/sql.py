"""DuckDB reference query that validates the naive Bayes blending Spark job."""

BLENDED_PROBABILITIES = """
WITH usable AS (
    SELECT *, if(activity IS NULL, NULL,
                 ntile(5) OVER (PARTITION BY activity ORDER BY md5('300373:' || row_pos)) - 1)::int
                  AS fold
    FROM molecules WHERE len(descriptors) = 400 AND list_count(descriptors) = 400
), bits AS (
    SELECT row_pos, activity, fold, unnest(descriptors) > 0 AS is_set,
           generate_subscripts(descriptors, 1) AS position
    FROM usable
), models AS (
    SELECT left_out, activity AS class, position, count(*) AS members,
           (count_if(is_set) + 1) / (count(*) + 2) AS chance
    FROM bits JOIN range(-1, 5) variants(left_out) ON fold <> left_out GROUP BY ALL
), joint AS (
    SELECT row_pos, fold, class,
           ln(max(members)) + sum(ln(if(is_set, chance, 1 - chance))) AS evidence
    FROM bits JOIN models ON models.position = bits.position AND left_out = coalesce(fold, -1)
    GROUP BY ALL
), odds AS (
    SELECT *, exp(evidence - max(evidence) OVER (PARTITION BY row_pos)) AS weight FROM joint
)
SELECT row_pos, if(fold IS NULL, 'test', 'train') AS subset, fold,
       sum(class * weight) / sum(weight) AS probability
FROM odds GROUP BY row_pos, fold"""
