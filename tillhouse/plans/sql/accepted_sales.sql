SELECT * EXCLUDE (broken) FROM {{judged_sales}} WHERE len(broken) = 0
