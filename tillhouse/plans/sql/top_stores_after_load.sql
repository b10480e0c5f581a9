WITH loaded_sales AS {{upsert_sales}}, loaded_stores AS {{upsert_stores}}
SELECT * FROM (
    WITH fact_sales AS (FROM loaded_sales), dim_stores AS (FROM loaded_stores)
    FROM {{report_top_stores}}
)
