WITH figures AS (
    SELECT data_type, cancer_group, year, sex, area AS territory,
           bool_or(level = 'territory') AS in_store, bool_or(level = 'release') AS in_release,
           max(case_count) FILTER (level = 'territory') AS previous_count,
           last(case_count ORDER BY line_no) FILTER (level = 'release') AS released
    FROM parsed_statistics
    WHERE level != 'district' AND COLUMNS('data_type|cancer_group|year|sex|area') IS NOT NULL
    GROUP BY ALL
)
SELECT data_type, cancer_group, year, sex, territory,
       if(in_release, released, previous_count) AS case_count, previous_count,
       CASE WHEN NOT in_release THEN 'kept'
            WHEN NOT in_store THEN 'inserted'
            WHEN released IS NOT DISTINCT FROM previous_count THEN 'unchanged'
            ELSE 'revised' END AS change
FROM figures
