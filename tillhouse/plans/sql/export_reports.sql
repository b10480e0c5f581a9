WITH texts AS (
    SELECT report, row_no, coalesce(COLUMNS(* EXCLUDE (report, row_no))::VARCHAR, '') AS "\0"
    FROM {{report_rows}}
), records AS (
    SELECT report, row_no, [snapshot_date, report_date] || CASE report
        WHEN 'output_1_batches' THEN [total_processed, valid_rows, ignored_rows]
        WHEN 'output_2_daily_sales'
            THEN [active_stores, total_sales, avg_sales, mtd_sales_accumulated]
        ELSE [rnk, total, store_token, store_name] END AS fields
    FROM texts
)
SELECT report, row_no AS record_no,
       array_to_string(
           [if(regexp_matches(field, '[,"\r\n]'), '"' || replace(field, '"', '""') || '"', field)
            FOR field IN fields], ',') AS record_text
FROM records
UNION ALL VALUES
    ('output_1_batches', 0, 'snapshot_date,batch_date,total_processed,valid_rows,ignored_rows'),
    ('output_2_daily_sales', 0,
     'snapshot_date,transaction_date,active_stores,total_sales,avg_sales,mtd_sales_accumulated'),
    ('output_3_top_stores', 0, 'snapshot_date,t_date,rnk,total,store_token,store_name')
