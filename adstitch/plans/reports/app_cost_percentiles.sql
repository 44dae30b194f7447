WITH apps AS (
    SELECT app_id, count(*) AS total,
           coalesce(list_sort(list(billable_cost) FILTER (billable_cost > 0)), []) AS prices
    FROM requests GROUP BY app_id
)
SELECT app_id, len(prices) AS priced, total - priced AS unpriced,
       prices[(priced * 50 + 99) // 100] AS p50,
       prices[(priced * 90 + 99) // 100] AS p90,
       prices[(priced * 99 + 99) // 100] AS p99,
       len([price FOR price IN prices IF price > 20 * p50]) AS outliers
FROM apps
