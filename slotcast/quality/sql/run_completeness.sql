WITH visits AS (
    SELECT dag_run_id, city_id, min(ingested_at) AS ingested_at, count(DISTINCT dt) >= 40 AS complete
    FROM raw_forecasts WHERE dag_run_id IS NOT NULL AND city_id IS NOT NULL GROUP BY ALL
), runs AS (
    SELECT dag_run_id, lag(dag_run_id) OVER in_order AS previous_run_id, count(*) AS cities,
        count(*) FILTER (complete) AS complete_cities, count(*) FILTER (NOT complete) AS short_cities,
        list(city_id) AS these, coalesce(lag(list(city_id)) OVER in_order, []) AS those
    FROM visits GROUP BY dag_run_id
    WINDOW in_order AS (ORDER BY min(ingested_at) NULLS LAST, dag_run_id)
)
SELECT * EXCLUDE (these, those), len(these) - len(list_intersect(these, those)) AS new_cities,
    len(those) - len(list_intersect(these, those)) AS lost_cities
FROM runs
