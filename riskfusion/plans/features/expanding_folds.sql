-- uses: labelled_days
WITH numbered AS (
    SELECT *, dense_rank() OVER (ORDER BY fecha) - 1 AS day_no, count(DISTINCT fecha) OVER () AS n FROM labelled_days
), folds AS (
    SELECT *, n - (6 - fold) * 60 AS first_tested FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS fold FROM numbered)
)
SELECT fold, area_id, fecha, if(day_no < first_tested, 'train', 'test') AS role, target
FROM folds
WHERE first_tested > 0 AND day_no < first_tested + 60
