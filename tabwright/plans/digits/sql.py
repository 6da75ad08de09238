"""Image scaling and brute-force neighbours in DuckDB SQL, as an independent check of the jobs."""

from __future__ import annotations

_IMAGES_CTE = """
images AS (
    SELECT * REPLACE (pixels::double[] AS pixels) FROM (
        SELECT 'train' AS subset, * FROM digit_train
        UNION ALL BY NAME
        SELECT 'test' AS subset, *, row_number() OVER (ORDER BY row_pos) AS image_id
        FROM digit_test)
    WHERE len(pixels) = 784 AND list_count(pixels) = 784
)"""

_SPLIT_CTE = f"""
{_IMAGES_CTE},
drawn AS (
    SELECT *, md5('11:' || row_pos) AS draw,
           row_number() OVER (PARTITION BY label ORDER BY draw)
               <= count(*) OVER (PARTITION BY label) // 5 AND subset = 'train' AS held_out
    FROM images
), fitting AS (
    SELECT *, ntile(3) OVER (PARTITION BY label ORDER BY draw) AS fold
    FROM drawn WHERE subset = 'train' AND NOT held_out
)"""

MINMAX_SCALED = f"""
WITH {_IMAGES_CTE},
cells AS (
    SELECT subset, row_pos, unnest(pixels) AS value, generate_subscripts(pixels, 1) AS position
    FROM images
), ranges AS (
    SELECT position, min(value) AS low, max(value) AS high
    FROM cells WHERE subset = 'train' GROUP BY position
)
SELECT subset, row_pos,
       list(if(high > low, (value - low) / (high - low), 0) ORDER BY position) AS scaled
FROM cells JOIN ranges USING (position) GROUP BY subset, row_pos"""

NEAREST_NEIGHBORS = f"""
WITH {_IMAGES_CTE},
pairs AS (
    SELECT a.row_pos AS test_pos, b.row_pos AS train_pos, b.label,
           list_distance(a.pixels, b.pixels) AS distance
    FROM images a, images b WHERE a.subset = 'test' AND b.subset = 'train'
)
SELECT test_pos,
       row_number() OVER (PARTITION BY test_pos ORDER BY distance, train_pos)::int AS place,
       train_pos, label, distance
FROM pairs QUALIFY place <= 5"""

NEIGHBOR_LABELS = f"""
WITH {_SPLIT_CTE},
nearest AS (
    SELECT if(a.held_out, 'validation', 'test') AS subset, a.row_pos, a.image_id, b.label,
           list_distance(a.pixels, b.pixels) AS distance
    FROM drawn a, fitting b WHERE a.held_out OR a.subset = 'test'
    QUALIFY row_number() OVER (PARTITION BY a.subset, a.row_pos ORDER BY distance, b.row_pos) <= 5
), votes AS (
    SELECT subset, row_pos, image_id, label, count_if(distance = 0) AS matches,
           if(matches > 0, 0, sum(1 / distance)) AS weight
    FROM nearest GROUP BY subset, row_pos, image_id, label
)
SELECT subset, row_pos, image_id,
       first(label ORDER BY matches DESC, weight DESC, label) AS predicted
FROM votes GROUP BY ALL"""

NEIGHBOR_GRID_SEARCH = f"""
WITH {_SPLIT_CTE},
ranked AS (
    SELECT a.row_pos, a.fold, a.label AS truth, b.label, row_number() OVER (
        PARTITION BY a.row_pos ORDER BY list_distance(a.pixels, b.pixels), b.row_pos) AS place
    FROM fitting a JOIN fitting b ON a.fold <> b.fold QUALIFY place <= 16
), votes AS (
    SELECT k, row_pos, fold, truth, label, count(*) AS n
    FROM ranked JOIN unnest([2, 4, 8, 16]) choices(k) ON place <= k GROUP BY ALL
), hits AS (
    SELECT k, fold, (first(label ORDER BY n DESC, label) = truth)::int AS hit
    FROM votes GROUP BY k, row_pos, fold, truth
), folds AS (SELECT k, sum(hit) AS hits, avg(hit) AS accuracy FROM hits GROUP BY k, fold)
SELECT k, sum(hits)::bigint AS correct, avg(accuracy) AS cv_accuracy,
       row_number() OVER (ORDER BY round(cv_accuracy, 9) DESC, k) = 1 AS is_best
FROM folds GROUP BY k"""
